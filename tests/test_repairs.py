"""Test proposed repairs against brute-force and hand-computed results. The misspelt names are synthetic."""

import random
from collections import Counter

from tests.support import assert_same_rows, create_df, collect_rows
from yearbook.plans.repairs import (
    match_names,
    fuzzy_match_names,
    propose_rescalings,
    rank_with_canonical_names,
)
from yearbook.schema import FIRST_YEAR, PERCENT_GROWTH, ID_COLUMNS, LAST_YEAR


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def closest(name: str, known_counts: Counter, is_typed: bool = False) -> tuple:
    def normalize(text: str) -> str:
        return "".join(
            filter(str.isalnum, text.lower().replace("é", "e" if is_typed else "é"))
        )

    candidates = [
        known for known in known_counts if normalize(known) and normalize(name)
    ]
    scored = sorted(
        (edit_distance(normalize(name), normalize(known)), -known_counts[known], known)
        for known in candidates
    )
    if not scored or scored[0][0] > (
        min(2, len(normalize(name)) // 3) if is_typed else 1
    ):
        return None, None, None
    return scored[0][2], scored[0][0], scored[1][0] == scored[0][0]


def test_match_names_agrees_with_brute_force(spark, either_size):
    rng = random.Random(6)
    names = [
        "".join(rng.choices("abcABé\U0001d44e ,", k=rng.randrange(7)))
        for _ in range(500)
    ]
    known_counts = Counter(rng.choices(names[:60], k=200))
    name_counts = Counter(names)
    matches = match_names(
        create_df(spark, [(name,) for name in [*names, None]], "country_name string"),
        create_df(
            spark, [(name,) for name in known_counts.elements()], "country_name string"
        ),
    )
    expected = [
        (name, count, *closest(name, known_counts))
        for name, count in name_counts.items()
        if name not in known_counts
    ]
    assert {row[3:] for row in expected} == {
        (None, None),
        (0, False),
        (0, True),
        (1, False),
        (1, True),
    }
    assert_same_rows(collect_rows(matches), expected)


def test_fuzzy_match_names_agrees_with_brute_force(spark):
    rng = random.Random(7)
    names = [
        "".join(rng.choices("abeABé ,", k=rng.randrange(14))) for _ in range(400)
    ] + ["pasted text " * 9000]
    known_counts = Counter(rng.choices(names[:60], k=200))
    name_counts = Counter(names)
    matches = fuzzy_match_names(
        create_df(spark, [(name,) for name in [*names, None]], "country_name string"),
        create_df(
            spark, [(name,) for name in known_counts.elements()], "country_name string"
        ),
    )
    unknown_names = [name for name in name_counts if name not in known_counts]
    expected = [
        (name, name_counts[name], *closest(name[:99], known_counts, is_typed=True))
        for name in unknown_names
    ]
    assert {row[3] for row in expected} == {None, 0, 1, 2}
    assert_same_rows(collect_rows(matches), expected)


def test_rescales_only_isolated_unit_or_sign_errors(spark):
    series = {
        "fraction": [50.0, 0.5, 52.0],
        "sign": [8.0, -8.5, 9.0],
        "real jump": [10.0, 30.0, 11.0],
        "new level": [1.0, 100.0, 101.0],
        "zeros": [0.0, 5.0, 0.0, 5.0],
    }
    rows = [
        (name, "X", year, value)
        for name, values in series.items()
        for year, value in enumerate(values, 2010)
    ]
    proposals = collect_rows(
        propose_rescalings(create_df(spark, rows)),
        "country_name",
        "year",
        "factor",
        "repaired",
    )
    assert sorted(proposals) == [
        ("fraction", 2011, 100.0, 50.0),
        ("sign", 2011, -1.0, 8.5),
    ]


def test_renamed_country_is_ranked_over_full_history(spark):
    history = [
        ("Old", "OLD", "1990", "10"),
        ("New", "OLD", "2000", "15"),
        ("New", "NEW", "2010", "30"),
    ]
    rows = [
        (row_id, name, code, "", "X", *observation)
        for row_id, (name, code, *observation) in enumerate(history)
    ]
    string_fields = ", ".join(
        f"{name} string" for name in [*ID_COLUMNS, "year", "value"]
    )
    ranking = rank_with_canonical_names(
        create_df(spark, rows, f"row_id bigint, {string_fields}"), {"X": "x"}
    )
    assert collect_rows(
        ranking, "country_name", FIRST_YEAR, LAST_YEAR, PERCENT_GROWTH
    ) == [("New", 1990, 2010, 200.0)]
