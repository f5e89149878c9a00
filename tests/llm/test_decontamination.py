from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from yearbook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)
from yearbook.llm.jobs import benchmark_contamination
from yearbook.llm.templates import SlotType, Tokens, classify_slots

# These benchmark questions are synthetic.
QUESTION_TEMPLATE = "{} walks {} {} with {} and then {} runs {} {} while {} rests. How many {} has {} gone beyond {}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 4, "miles", "Bob", "miles", "Alice", "Bob"
)
SHORT_QUESTION = "Which river flows through old Lisbon?"
PASSAGE = prose(1, 60)
NUMBERS = " ".join(map(str, range(100, 120)))
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, PASSAGE),
    (4, NUMBERS),
    (5, "one"),
    (6, None),
    (7, ""),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return create_df(spark, rows, "item_id bigint, text string")


def surround_with_filler(text):
    return f"{prose(2, 40)} {text} {prose(3, 40)}"


def test_classifies_tokens_by_slot_type():
    slots = classify_slots(
        Tokens(["The cost for Émile is $1,200.50 or five km, 3m by A. m", "7", "m"])
    )
    assert "".join(
        "-" if slot == SlotType.LITERAL else SlotType(slot).name[:2] + " "
        for slot in slots
    ).split() == [
        "---NA",
        "-UN",
        "NU",
        "-NU",
        "UN",
        "NU",
        "UN",
        "---NU",
        "-",
    ]


def test_flags_copies_and_template_variants_but_not_inconsistent_slots(
    spark, either_size
):
    cases = {
        surround_with_filler(ORIGINAL_QUESTION): (1, 0),
        surround_with_filler(ORIGINAL_QUESTION.upper().replace(" ", " —\n")): (1, 0),
        surround_with_filler(ORIGINAL_QUESTION.lower()): (1, 0),
        surround_with_filler(
            QUESTION_TEMPLATE.format(
                "Zoë",
                "2.5",
                "km",
                "Raj",
                "Zoë",
                "nine",
                "km",
                "Raj",
                "km",
                "Zoë",
                "Raj",
            )
        ): (1, 11),
        surround_with_filler(
            QUESTION_TEMPLATE.format(
                "Zoë", 7, "km", "Raj", "Kim", 8, "hours", "Lee", "grams", "Max", "Ida"
            )
        ): (None, None),
        surround_with_filler(
            QUESTION_TEMPLATE.format(7, "Zoë", "km", 8, 7, "Raj", "km", 8, "km", 7, 8)
        ): (None, None),
        surround_with_filler("Which river flows through old Vienna?"): (2, 1),
        surround_with_filler(" ".join(PASSAGE.split()[20:33])): (3, 0),
        surround_with_filler(" ".join(PASSAGE.split()[20:32])): (None, None),
        f"{prose(4, 300_000)} {PASSAGE}": (3, 0),
        surround_with_filler(NUMBERS): (4, 0),
        surround_with_filler(" ".join(map(str, range(500, 540)))): (None, None),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, None)),
    }
    results = (
        flag_contamination(documents(spark, enumerate(cases)), benchmark(spark))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_id, row.changed_slots) for row in results] == list(cases.values())
    assert all(
        row.contaminated == (row.item_id is not None) == row.n_items for row in results
    )


def test_windows_do_not_cross_document_boundaries(spark):
    question_halves = [(1, "Which river flows"), (2, "through old Lisbon?")]
    assert (
        find_leaks(
            documents(spark, question_halves).coalesce(1), benchmark(spark)
        ).collect()
        == []
    )


def test_deduplicates_matches_and_breaks_ties_by_lowest_item_id(spark):
    docs = documents(spark, [(1, f"{SHORT_QUESTION} so {SHORT_QUESTION}")] * 2)
    benchmark_df = benchmark(spark, [(9, SHORT_QUESTION), (8, SHORT_QUESTION)])
    assert sorted(collect_rows(find_leaks(docs, benchmark_df))) == [
        (1, 8, 6, 1.0, 0),
        (1, 9, 6, 1.0, 0),
    ]
    assert (
        collect_rows(flag_contamination(docs, benchmark_df), "n_items", "item_id")
        == [(2, 8)] * 2
    )


def test_filters_rows_by_text_regardless_of_doc_id(spark):
    clean_rows = [(1, prose(5, 30)), (1, prose(5, 30)), (None, prose(6, 30)), (2, None)]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (1, ORIGINAL_QUESTION), (None, PASSAGE)])
    )
    filtered_rows = assert_columns_pass_through(
        drop_contaminated(docs, with_conflicting_columns(benchmark(spark))), docs
    )
    assert Counter(row[:2] for row in filtered_rows) == Counter(clean_rows)


def test_empty_tables(spark):
    assert flag_contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_sample_contamination_flags_match_substring_search(spark, sample_dir):
    benchmark_texts = [
        text.casefold() for (text,) in stored(sample_dir, "benchmark", "text")
    ]
    rows = stored(sample_dir, "documents", "doc_id", "text")
    expected = {
        doc_id: any(map(text.casefold().__contains__, benchmark_texts))
        for doc_id, text in rows
    }
    assert (
        dict(
            collect_rows(
                benchmark_contamination(spark, sample_dir), "doc_id", "contaminated"
            )
        )
        == expected
    )
