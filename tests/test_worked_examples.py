"""Test jobs on small synthetic inputs against hand-computed results: ties, zero baselines, gaps, single-year series."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.support import assert_same_rows, arrow_to_tuples, write_parquet_table
from yearbook.jobs import all_jobs
from yearbook.schema import PUBLISHED_YEARS, RANKING_COLUMNS

ID_HEADER = "Country Name,Country Code,Indicator Name,Indicator Code"
LN2 = math.log(2)


def cells(indicator_code="X", first_year=2010, **values_by_country):
    """Build panel rows, one series per country. None yields a row with a null value; an ellipsis skips the year."""
    return [
        (name, None, None, indicator_code, year, value)
        for name, values in values_by_country.items()
        for year, value in enumerate(values, first_year)
        if value is not ...
    ]


def long_rows(*csv_lines):
    rows = ([field or None for field in line.split(",")] for line in csv_lines)
    return [
        (row_id, name, "c", "n", *rest, None)
        for row_id, (name, *rest) in enumerate(rows, 1)
    ]


def make_wide_row(row_id, name, indicator_code, values_by_year):
    return (
        row_id,
        name,
        "c",
        "n",
        indicator_code,
        *map(values_by_year.get, PUBLISHED_YEARS),
        None,
    )


def lines(**files):
    return [
        (name, *line)
        for name, text in files.items()
        for line in enumerate(text.split("\n"), 1)
    ]


def make_timestamp(day):
    return datetime(2017, 1, day)


def make_revision(revision_id, name, year, value, issued, received=None, kind="set"):
    return (
        revision_id,
        name,
        "X",
        year,
        value,
        kind,
        make_timestamp(issued),
        make_timestamp(received or issued),
    )


def profiles(**countries):
    return [(name, None, *attributes) for name, attributes in countries.items()]


def make_indicator_spec(indicator_code, higher_is_better=True, topic="outcome"):
    return indicator_code, None, topic, None, None, higher_is_better


CATALOG_TABLES = {"indicator_catalog": [("X", "x")]}
REPORT_REQUEST_TABLES = {
    "report_requests": [
        (1, make_timestamp(5), "A", ["B", "C", "B", "A", None, "D"]),
        (2, make_timestamp(1), "A", None),
    ]
}
REVISION_TABLES = {
    "panel_values": cells(A=[10, 10], B=[4, None], C=[8]),
    "panel_revisions": [
        make_revision(1, "A", 2011, 20, issued=2, received=9),
        make_revision(2, "A", 2011, 5, issued=1, received=5),
        make_revision(2, "A", 2011, 5, issued=1, received=5),
        make_revision(4, "B", 2011, 4, issued=3),
        make_revision(3, "B", 2011, 9, issued=3, kind="withdraw"),
        make_revision(5, "C", 2010, 7, issued=6, kind="withdraw"),
        make_revision(6, "C", 2010, 7, issued=7, kind="Set"),
    ],
}
RANKING_TABLES = {
    "panel_values": cells(B=[1, 2], A=[2, None, 4], C=[0, 1], D=[3])
    + cells("Y", A=[1, 9]),
    **CATALOG_TABLES,
}

EXAMPLES = {
    "extract_header_check": (
        {
            "extract_lines": lines(
                a=f'{ID_HEADER},2010,\nx\n\n1,2,3,4,5,6,7\n"x',
                b="Year,Year,country name\nx",
                c='"x',
            )
        },
        [
            ("a", "wide", 6, 1, [], [], True, 3, 2),
            (
                "b",
                "long",
                3,
                0,
                [*ID_HEADER.split(","), "Value"],
                ["Year"],
                False,
                1,
                None,
            ),
            (
                "c",
                "long",
                0,
                0,
                [*ID_HEADER.split(","), "Year", "Value"],
                [],
                False,
                0,
                None,
            ),
        ],
    ),
    "malformed_line_quarantine": (
        {
            "extract_lines": lines(
                a=f'{ID_HEADER},2010\n"a,b",c,d,e,1\na,b,c,d,1,\n"x\n\ny"\nshort',
                b="Year\n1,2",
            )
        },
        [
            ("a", 3, "too_many_fields", 5, 6, "a,b,c,d,1,"),
            ("a", 4, "broken_quoting", 5, None, '"x'),
            ("a", 6, "broken_quoting", 5, None, 'y"'),
        ],
    ),
    "ranking_lineage": (
        {
            "extract_lines": lines(
                a=f"{ID_HEADER},2010,2011\nA,,,X,,8\nB,,,X,,",
                b=f"{ID_HEADER},Year,Value\nA,,,X,2010,2",
            ),
            **CATALOG_TABLES,
        },
        [
            ("A", "X", "first", 2010, 5.0, "a", 2, "series_median", 2, 1),
            ("A", "X", "last", 2011, 8.0, "a", 2, "observed", None, 0),
            ("B", "X", "first", 2010, 3.5, "a", 3, "year_median", 2, 0),
            ("B", "X", "last", 2011, 8.0, "a", 3, "year_median", 1, 0),
        ],
    ),
    "flag_endpoints": (
        {"panel_values": cells(A=[None, 1, 2, math.inf], B=[3])},
        [
            ("A", "X", 2011, 1.0, 2011, 2012, True, False),
            ("A", "X", 2012, 2.0, 2011, 2012, False, True),
            ("B", "X", 2010, 3.0, 2010, 2010, True, True),
        ],
    ),
    "cleaning_reconciliation": (
        {
            "indicator_long": long_rows(
                "A,X,1,", "A,X,1,4", "A, X,2,6", "B,X,2,", "B,X,3,", "A,X,x,1", "A,,1,1"
            )
        },
        [("X", 6, 1, 1, 1, 1, 1, 1), (None, 1, 1, 0, 0, 0, 0, 0)],
    ),
    "duplicate_conflicts": (
        {
            "indicator_long": long_rows(
                "A,X,1,",
                "A,X,1.9,1.5",
                " A,X,1,1.50",
                "A,X,1,7",
                "B,X,1,",
                "B,X,1,",
                "C,X,1,1",
            )
        },
        [
            ("A", "X", 1, 4, 2, 1.5, 7.0, 1, None, True),
            ("B", "X", 1, 2, 0, None, None, 5, None, False),
        ],
    ),
    "nameless_rows_audit": (
        {
            "indicator_long": long_rows(
                "A,X,1,1",
                "A,X,2,2",
                "B,X,1,1",
                "B,X,2,9",
                ",X,1,1",
                "NA,X,2,3",
                ",X,,5",
            ),
            **CATALOG_TABLES,
        },
        [("A", "X", 0, 100.0, 2, 100.0, 3), ("nan", "X", 2, None, None, 200.0, 2)],
    ),
    "release_diff": (
        {
            "indicator_long": long_rows(
                "A,X,1,1",
                "A,X,2,",
                "A,X,2,2",
                "A,X,3,3",
                "A,X,4,5",
                "A,X,6,",
                "A,X,7,inf",
            ),
            "panel_values": cells(first_year=1, A=[1, 2, None, 4, 5, ..., None]),
        },
        [
            ("A", "X", 2, "blanked", 2.0, None),
            ("A", "X", 3, "filled", None, 3.0),
            ("A", "X", 4, "revised", 4.0, 5.0),
            ("A", "X", 5, "removed", 5.0, None),
            ("A", "X", 6, "added", None, None),
        ],
    ),
    "wide_long_reconciliation": (
        {
            "indicator_wide": [
                make_wide_row(1, "A", "X", {2010: "1", 2012: "3"}),
                make_wide_row(2, "A", "X", {2010: "9", 2011: "2"}),
            ],
            "indicator_long": long_rows(
                "A,X,2010,", "A,X,2010,1.0", "A,X,2011,4.5", "a,X,2010,1", "A,Y,2010,1"
            ),
        },
        [("X", 1, 1, 1, 1, 2.5), ("Y", 0, 0, 0, 1, None)],
    ),
    "revision_bias": (REVISION_TABLES, [("X", 3, 1, 1, 1, 0, 10.0, 10.0, 1.0)]),
    "cell_version_history": (
        REVISION_TABLES,
        [
            (
                2,
                "A",
                "X",
                2011,
                1,
                "set",
                5.0,
                10.0,
                make_timestamp(1),
                make_timestamp(2),
                False,
            ),
            (1, "A", "X", 2011, 2, "set", 20.0, 5.0, make_timestamp(2), None, True),
            (
                3,
                "B",
                "X",
                2011,
                1,
                "withdraw",
                None,
                None,
                make_timestamp(3),
                make_timestamp(3),
                False,
            ),
            (4, "B", "X", 2011, 2, "set", 4.0, None, make_timestamp(3), None, True),
            (
                5,
                "C",
                "X",
                2010,
                1,
                "withdraw",
                None,
                8.0,
                make_timestamp(6),
                None,
                True,
            ),
        ],
    ),
    "outdated_reports": (
        {**REVISION_TABLES, **REPORT_REQUEST_TABLES, **CATALOG_TABLES},
        [
            (1, "A", "X", True, -50.0, "declining", 100.0, "accelerated"),
            (1, "C", "X", False, 0.0, "stagnant", None, "undefined"),
            (2, "A", "X", True, 0.0, "stagnant", 100.0, "accelerated"),
        ],
    ),
    "window_growth_ranking": (
        {
            "panel_values": cells(A=[2, 6], B=[1], C=[None], D=[0], E=[5])
            + cells(first_year=2015, A=[None], B=[2], C=[None], D=[3]),
            **CATALOG_TABLES,
        },
        [
            ("A", "X", 2.0, 4.0, 100.0, 1, 1),
            ("B", "X", 1.0, 2.0, 100.0, 1, 0),
            ("C", "X", 1.5, 3.0, 100.0, 1, 2),
            ("D", "X", 0.0, 3.0, None, None, 0),
        ],
    ),
    "annualised_growth_ranking": (
        {
            "panel_values": cells(
                A=[100, ..., 121], B=[10, 11], C=[4, 2], D=[1], E=[-1, -2]
            )
        },
        [
            ("A", "X", 2, 10.0, 1),
            ("B", "X", 1, 10.0, 1),
            ("C", "X", 1, -50.0, 3),
            ("D", "X", 0, None, None),
            ("E", "X", 1, None, None),
        ],
    ),
    "rolling_growth_ranking": (
        {
            "panel_values": cells(A=[1, 4], B=[2], C=[0], D=[None])
            + cells(first_year=2015, A=[2, 2], B=[4], C=[1], D=[1])
        },
        [
            ("A", "X", 2015, 100.0, 1, 2),
            ("B", "X", 2015, 100.0, 1, 2),
            ("C", "X", 2015, None, None, 2),
            ("A", "X", 2016, -50.0, 1, 1),
        ],
    ),
    "regional_growth_ranking": (
        {
            "panel_values": cells(A=[1, 2], B=[2], C=[0, 1], D=[1, 4]),
            "country_profiles": profiles(
                A=("N", None, 1), B=("N", None, 1), C=("S", None, 1)
            ),
        },
        [
            ("A", "X", "N", 100.0, 2, 1, 50.0),
            ("B", "X", "N", 0.0, 3, 2, 50.0),
            ("C", "X", "S", None, None, None, None),
            ("D", "X", None, 300.0, 1, None, None),
        ],
    ),
    "yearly_level_ranks": (
        {
            "panel_values": cells(A=[1, 3], B=[1, None, 9], C=[2, 2]),
            "indicator_specs": [make_indicator_spec("X", False)],
        },
        [
            ("A", "X", 2010, 1.0, 1, 3, None),
            ("B", "X", 2010, 1.0, 1, 3, None),
            ("C", "X", 2010, 2.0, 3, 3, None),
            ("A", "X", 2011, 3.0, 2, 2, -1),
            ("C", "X", 2011, 2.0, 1, 2, 2),
            ("B", "X", 2012, 9.0, 1, 1, None),
        ],
    ),
    "league_mobility": (
        {
            "panel_values": cells(first_year=2000, A=[5], B=[5], C=[1])
            + cells(A=[2], B=[1]),
            "indicator_specs": [],
        },
        [("X", 1, 1, 1, 0.5), ("X", 1, 3, 1, 0.5)],
    ),
    "country_scorecard": (
        {
            "panel_values": cells(A=[1, 3], B=[3], C=[0, 1])
            + cells("Y", A=[9, 5], B=[2])
            + cells("Z", C=[1]),
            "indicator_catalog": [("X", "x"), ("Y", "y"), ("Z", "z")],
            "indicator_specs": [
                make_indicator_spec("X"),
                make_indicator_spec("Y", False),
                make_indicator_spec("Z", None),
            ],
        },
        [
            ("A", 2, 0.75, 1.0, 2),
            ("B", 2, 1.0, (1 / 3 + 1 / 2) / 2, 1),
            ("C", 1, 1 / 3, 2 / 3, 3),
        ],
    ),
    "regional_median_imputation": (
        {
            "panel_values": cells(A=[None, 2], B=[None], C=[8], D=[None, ..., None]),
            "country_profiles": profiles(
                A=("N", None, 1), B=("N", None, 1), C=(None, None, 1), D=(None, None, 1)
            ),
        },
        [
            ("A", "X", 2010, 2.0, "series_median"),
            ("B", "X", 2010, 2.0, "region_median"),
            ("D", "X", 2010, 5.0, "year_median"),
            ("D", "X", 2012, None, "unfilled"),
        ],
    ),
    "interpolated_panel": (
        {
            "panel_values": cells(
                first_year=2011,
                A=[None, 1, None, 5],
                B=[..., ..., ..., 0, ..., 4],
                C=[None],
            )
        },
        [
            ("A", "X", 2012, 1.0, "observed"),
            ("A", "X", 2013, 3.0, "interpolated"),
            ("A", "X", 2014, 5.0, "observed"),
            ("A", "X", 2015, 5.0, "carried"),
            ("B", "X", 2014, 0.0, "observed"),
            ("B", "X", 2015, 2.0, "interpolated"),
        ],
    ),
    # Only A in 2010 has both estimates: a series median of 5 and a year median of 2.
    "imputation_backtest": (
        {"panel_values": cells(A=[1, 4, 6], B=[1], C=[3])},
        [("X", 1, 4.0, 1.0, 4.0)],
    ),
    "imputation_rank_shift": (
        {"panel_values": cells(A=[None, 1, 3], B=[1, 2], C=[None]), **CATALOG_TABLES},
        [
            ("A", "X", 50.0, 200.0, 2, 1, -1, True, False),
            ("B", "X", 100.0, 100.0, 1, 2, 1, False, False),
            ("C", "X", 0.0, None, 3, None, None, True, True),
        ],
    ),
    "series_gaps": (
        {"panel_values": cells(A=[None, 1, math.nan, ..., 2, 3, ..., 4, None], B=[1])},
        [
            ("A", "X", 2012, 2013, 2, 1, 1.0, 2.0),
            ("A", "X", 2016, 2016, 1, 0, 3.0, 4.0),
        ],
    ),
    "series_outliers": (
        {
            "panel_values": cells(
                A=[1, 2, 3, 4, 13], B=[1, 1, 1, 1, 99], C=[1, 2, 3, 99]
            )
        },
        [("A", "X", 2014, 13.0, 3.0, 6.745, True)],
    ),
    "year_over_year_change": (
        {"panel_values": cells(A=[0, None, 2, ..., ..., 3])},
        [
            ("A", "X", 2010, 0.0, None, None, None, 0.0),
            ("A", "X", 2012, 2.0, 2010, 2.0, None, 1.0),
            ("A", "X", 2015, 3.0, 2012, 1.0, 50.0, 2.5),
        ],
    ),
    "growth_spells": (
        {
            "panel_values": cells(
                A=[1, 2, 4, 100, 101, 100, 99], B=[9, 8, 7, None, 6, 5], C=[0, 0, 0, 0]
            )
        },
        [
            ("A", "X", 2010, 2013, "accelerated", 1.0, 100.0),
            ("A", "X", 2013, 2016, "stagnant", 100.0, 99.0),
        ],
    ),
    "indicator_year_coverage": (
        {
            "panel_values": cells(A=[1, None], B=[..., None, None])
            + cells("Y", C=[None], D=[2])
        },
        [
            ("X", 2010, 1, 1, 0, 0, 0, 0.25),
            ("X", 2011, 2, 0, 1, 1, 0, 0.0),
            ("X", 2012, 1, 0, 0, 0, 1, 0.0),
            ("Y", 2010, 2, 1, 0, 1, 0, 0.25),
        ],
    ),
    "region_income_rollup": (
        {
            "panel_values": cells(A=[1], B=[5], C=[9]),
            "country_profiles": profiles(A=("N", "low", 3), B=("N", None, 1)),
        },
        [
            ("X", 2010, "region_income", "N", "low", 1, 1.0, 1.0),
            ("X", 2010, "region_income", "N", "unknown", 1, 5.0, 5.0),
            ("X", 2010, "region_income", "unknown", "unknown", 1, 9.0, None),
            ("X", 2010, "region", "N", None, 2, 3.0, 2.0),
            ("X", 2010, "region", "unknown", None, 1, 9.0, None),
            ("X", 2010, "income", None, "low", 1, 1.0, 1.0),
            ("X", 2010, "income", None, "unknown", 2, 7.0, 5.0),
            ("X", 2010, "world", None, None, 3, 5.0, 2.0),
        ],
    ),
    "indicator_inequality": (
        {
            "panel_values": cells(
                A=[0, 1e308, 0, -1], B=[8, 1e308, 0, 1], C=[0], D=[99]
            ),
            "country_profiles": profiles(
                A=(None, None, 1), B=(None, None, 1), C=("S", None, 2), D=("S", None, 0)
            ),
        },
        [("X", 2010, 3, 0.75, 2 * LN2, LN2, LN2), ("X", 2011, 2, 0.0, 0.0, 0.0, 0.0)],
    ),
    "peer_gap_history": (
        {
            "panel_values": cells(A=[5, 2, 1, 3, 9], B=[2, 2, 2, 2], C=[None, 4]),
            **REPORT_REQUEST_TABLES,
            **CATALOG_TABLES,
        },
        [
            ("A", "B", "X", 4, 2010, 2013, 3.0, 1.0, 2, 2, True),
            ("A", "C", "X", 1, 2011, 2011, -2.0, -2.0, 0, 0, False),
        ],
    ),
    "peer_catch_up": (
        {
            "panel_values": cells(A=[1, ..., 5], B=[10], C=[9, 5], D=[4]),
            **REPORT_REQUEST_TABLES,
            **CATALOG_TABLES,
        },
        [
            ("A", "B", "X", 5.0, 2.0, 2.5),
            ("A", "C", "X", 0.0, 2.0, 0.0),
            ("A", "D", "X", -1.0, 2.0, None),
        ],
    ),
    "ranking_preview": (
        RANKING_TABLES,
        [
            (1, "A", "X", 2010, 2012, 2.0, 4.0, 2.0, 100.0, "x", 1),
            (2, "B", "X", 2010, 2011, 1.0, 2.0, 1.0, 100.0, "x", 1),
            (3, "D", "X", 2010, 2010, 3.0, 3.0, 0.0, 0.0, "x", 3),
            (4, "C", "X", 2010, 2011, 0.0, 1.0, 1.0, None, "x", None),
        ],
    ),
    "report_payload": (
        {"panel_values": cells(A=[0, 0.0078125], B=[-2e23]), **CATALOG_TABLES},
        [
            (
                2,
                f"{' '.join(RANKING_COLUMNS)} 0 B X 2010 2010 {-2 * 10**23}.000000 {-2 * 10**23}.000000 0.000000 "
                "0.000000 x 1 1 A X 2010 2011 0.000000 0.007813 0.007813 NaN x <NA>",
            )
        ],
    ),
    "spending_outcome_correlation": (
        {
            "panel_values": cells("S", A=[1], B=[2], C=[3])
            + cells(A=[1, 7, 1], B=[3, 7, 2], C=[2, 7]),
            "indicator_specs": [
                make_indicator_spec("S", topic="spending"),
                make_indicator_spec("X"),
            ],
        },
        [("S", "X", 0, 3, 3, 0.5), ("S", "X", 1, 3, 3, None)],
    ),
    "spending_efficiency_frontier": (
        {
            "panel_values": cells("S", A=[2], B=[1], C=[1], D=[3], E=[4])
            + cells(A=[5], B=[5], C=[5], D=[8], E=[2]),
            "indicator_catalog": [("S", "s"), ("X", "x")],
            "indicator_specs": [
                make_indicator_spec("S", topic="spending"),
                make_indicator_spec("X", False),
            ],
        },
        [
            ("S", "X", 2010, "A", 2.0, 5.0, "B", 0.0, False),
            ("S", "X", 2010, "B", 1.0, 5.0, "B", 0.0, True),
            ("S", "X", 2010, "C", 1.0, 5.0, "B", 0.0, True),
            ("S", "X", 2010, "D", 3.0, 8.0, "B", 3.0, False),
            ("S", "X", 2010, "E", 4.0, 2.0, "E", 0.0, True),
        ],
    ),
    "series_trend_forecast": (
        {"panel_values": cells(A=[1, 3, 2], B=[4, None, 4, 4], C=[1, 2])},
        [("A", "X", 3, 0.5, 0.25, 2017, 5.0), ("B", "X", 3, 0.0, None, 2018, 4.0)],
    ),
    "growth_convergence": (
        {
            "panel_values": cells(
                A=[1, ..., 8], B=[2, ..., 8], C=[4, ..., 8], D=[0, 1], E=[5]
            )
            + cells("Y", A=[1, 2])
        },
        [("X", 3, -0.5, LN2 * math.sqrt(2 / 3), 0.0)],
    ),
}


def run_on(spark, folder, name, tables):
    """Run a job with only its required input tables and return the result as tuples."""
    for table_name, rows in tables.items():
        write_parquet_table(folder / f"{table_name}.parquet", table_name, rows)
    return arrow_to_tuples(all_jobs()[name](spark.newSession(), str(folder)).toArrow())


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        folder = tmp_path_factory.mktemp("examples")
        yield {
            name: pool.submit(run_on, spark, folder / name, name, tables)
            for name, (tables, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_computed_result(runs, name):
    assert_same_rows(runs[name].result(), EXAMPLES[name][1])


def test_reports_do_not_require_indicator_specs(spark, tmp_path):
    reports = run_on(
        spark,
        tmp_path,
        "policy_report_text",
        {**RANKING_TABLES, **REPORT_REQUEST_TABLES},
    )
    assert len(reports) == 2 and all(
        "100.00%" in report and "\n3. " in report for *_, report in reports
    )
