"""Test report rendering on synthetic data."""

import re

from tests.support import create_df, collect_rows
from yearbook.operators.digest import ranking_digest
from yearbook.operators.growth import compute_series_growth
from yearbook.operators.peers import build_standings
from yearbook.plans.policy_report import policy_report_text, render_reports
from yearbook.sources.tables import Tables

CATALOG = {
    "READ": "adult_reading",
    "LOAD": "class_size",
    "FUND": "funding",
    "FLOW": "migration",
}

# First and last value of each series.
SERIES_ENDPOINTS = {
    ("A", "READ"): (50.0, 60.0),
    ("A", "LOAD"): (20.0, 30.0),
    ("A", "FUND"): (4.0, 4.0),
    ("A", "FLOW"): (0.0, 1.0),
    ("B|C", "READ"): (80.0, 82.0),
    ("B|C", "LOAD"): (30.0, 15.0),
}


def small_panel(spark):
    return create_df(
        spark,
        [
            (*key, year, value)
            for key, endpoints in SERIES_ENDPOINTS.items()
            for year, value in zip((2010, 2015), endpoints)
        ],
    )


def test_report_includes_standings_trends_and_recommendations(spark):
    requests = create_df(
        spark,
        [(1, "A", ["B|C", "Nowhere"])],
        "request_id bigint, focus_country string, peer_countries array<string>",
    )
    directions = [("READ", True), ("LOAD", False), ("FUND", True)]
    specs = create_df(
        spark, directions, "indicator_code string, higher_is_better boolean"
    )
    report = (
        render_reports(
            requests, build_standings(small_panel(spark), CATALOG), CATALOG, specs
        )
        .first()
        .report
    )

    lines = report.splitlines()
    assert lines[0] == "# Education report: A"
    assert "| A | 2010 to 2015 | 50.00 | 60.00 | 20.00% | 1 of 2 |" in lines
    assert r"| B\|C | 2010 to 2015 | 80.00 | 82.00 | 2.50% | 2 of 2 |" in lines
    assert "| A | 2010 to 2015 | 0.00 | 1.00 | undefined | unranked |" in lines
    assert (
        "- Accelerated (5% or more): class size (50.00%), adult reading (20.00%)"
        in lines
    )
    assert "- Stagnant (within 1% of no change): funding (0.00%)" in lines
    # Lower is better for class size, so an increase is reported as a setback.
    assert [line.split("**")[1] for line in lines[-3:]] == [
        "Reverse the setback in class size.",
        "Restart progress in funding.",
        "Close the gap in adult reading.",
    ]
    assert lines[-1].endswith(r"Study the policies of B\|C (82.00).")


def test_every_request_produces_complete_report(spark, either_size, odd_dir):
    reports = collect_rows(policy_report_text(spark, odd_dir), "request_id", "report")
    request_ids = set(collect_rows(Tables(spark, odd_dir).requests, "request_id"))
    assert sorted((request_id,) for request_id, _ in reports) == sorted(request_ids)
    for _, report in reports:
        assert re.findall(r"^## (\d)", report, re.MULTILINE) == ["1", "2", "3"]
        assert re.findall(r"^(\d)\. \*\*", report, re.MULTILINE) == ["1", "2", "3"]


def test_digest_truncates_ties_at_top_n(spark):
    rows = [
        (name, "X", year, value)
        for name in "cba"
        for year, value in ((2010, 12800.0), (2011, 12801.0))
    ]
    digest = ranking_digest(
        compute_series_growth(create_df(spark, [*rows, ("zero", "X", 2010, 0.0)])),
        top_n=2,
    )
    assert collect_rows(digest) == [("X", 3, "1;a;0.007813\n1;b;0.007813")]
