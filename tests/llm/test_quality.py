import random
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    get_physical_plan,
    prose,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from yearbook.llm.jobs import repetition_quality
from yearbook.llm.quality import evaluate_quality, filter_by_quality


def compute_reference_metrics(doc_id, text):
    words = split_words(text)

    def find_words_in_repeated_ngrams(n):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        covered_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }
        return [words[position] for position in covered_positions]

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    n_repeated_words = len(find_words_in_repeated_ngrams(8))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        line_counts.total() - len(line_counts),
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
        sum(
            (count - 1) * len("".join(split_words(line)))
            for line, count in line_counts.items()
        ),
        *(len("".join(find_words_in_repeated_ngrams(n))) for n in (2, 3, 5, 10)),
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é",
        "#",
        "the",
        "longer-than-eight",
        "z" * 60,
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) * rng.choice([1, 1, 3])
        for _ in range(300)
    ]
    long_text = prose(2, 250_000, vocabulary=30)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, long_text]),
        (None, "no id"),
        (7, "shared id"),
        (7, "shared id"),
    ]
    metrics_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    ).drop("kept")
    assert_same_rows(
        collect_rows(metrics_df), [compute_reference_metrics(*row) for row in rows]
    )


def test_each_rule_rejects_violating_documents(spark):
    passage, line = prose(3, 15), "a" * 90 + "\n"
    texts = {
        "prose": prose(1, 300),
        "twenty words": prose(1, 20),
        "nineteen words": prose(1, 19),
        "thirty percent repeated": f"{passage} {prose(4, 70, 10**6)} {passage}",
        "more repeated": f"{passage} {prose(4, 69, 10**6)} {passage}",
        "stutter": " ".join(
            f"{word} {word} {word} {word}" for word in prose(5, 40).split()
        ),
        "repeated lines": "".join(f"{prose(seed, 10)}\n{line}" for seed in range(5)),
        "symbols": prose(6, 100).replace(" ", "### "),
    }
    quality_df = evaluate_quality(documents(spark, enumerate(texts.values()))).orderBy(
        "doc_id"
    )
    assert dict(zip(texts, collect_rows(quality_df, "base_failed", "kept"))) == {
        "prose": (False, True),
        "twenty words": (False, True),
        "nineteen words": (True, False),
        "thirty percent repeated": (False, True),
        "more repeated": (True, False),
        "stutter": (False, False),
        "repeated lines": (False, False),
        "symbols": (False, False),
    }


def test_filter_preserves_columns_and_evaluates_udf_once_without_shuffle(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, prose(1, 50)), (2, None), (None, prose(2, 50))])
    )
    filtered_df = filter_by_quality(docs)
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert [row.doc_id for row in assert_columns_pass_through(filtered_df, docs)] == [
        1,
        None,
    ]


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_predictions_agree_with_sample_labels(spark, sample_dir):
    predictions = dict(
        collect_rows(repetition_quality(spark, sample_dir), "doc_id", "kept")
    )
    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label in stored(sample_dir, "labels", "doc_id", "quality")
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
