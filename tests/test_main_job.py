"""End-to-end tests from extract to ranking, using synthetic data with hand-computed expected results."""

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    create_df,
    read_csv_parts,
    collect_rows,
    run_sql,
    sql_of,
    arrow_to_tuples,
)
from yearbook.operators import catalog as catalogs
from yearbook.operators.clean import clean_panel, drop_empty_rows, typed_observations
from yearbook.operators.growth import growth_ranking
from yearbook.operators.impute import (
    drop_unfilled,
    impute_observations,
    filter_finite_cells,
)
from yearbook.operators.peers import compare_to_peers
from yearbook.operators.reshape import pivot_years, unpivot_years
from yearbook.plans import exports, extracts, rankings, steps
from yearbook.plans.extracts import load_panel, read_ranking, run_pipeline
from yearbook.schema import (
    OBSERVATION_KEY,
    ID_COLUMNS,
    ID_HEADERS,
    RANKING_COLUMNS,
    SERIES_KEY,
)
from yearbook.sources.csv_files import scan_csv
from yearbook.sources.tables import Tables

CATALOG = {"X": "x_label", "Y": "y_label"}
CSV_JOBS = [
    extracts.wide_csv_to_ranking,
    extracts.long_csv_to_ranking,
    extracts.clean_wide_panel,
    extracts.clean_long_panel,
]

LONG_CSV = """Country Name,Country Code,Indicator Name,Indicator Code,Year,Value
A,AAA,Metric X,X,2010,10
A,AAA,Metric X,X,2012,20
" B ",BBB,Metric X,X,2010,
B,BBB,Metric X,X,2011,4
B,BBB,Metric X,X,2012,8
C,CCC,Metric X,X,2010,..
C,CCC,Metric X,X,2012,
D,DDD,Metric X,X,2010,0
D,DDD,Metric X,X,2012,5
E,EEE,Metric X,X,2010,
E,EEE,Metric X,X,2010,30
E,EEE,Metric X,X,2012,50
F,FFF,Metric X,X,2010,1
F,FFF,Metric X,X,2012.7,2
G,GGG,Metric X,X,2011,7
H,HHH,Metric X,X,2010,-10
H,HHH,Metric X,X,2012,-5
A,AAA,Metric X,X,abc,99
A,AAA,Metric Y,Y,2010,
A,AAA,Metric Z,Z,2010,1
,,Metric Z,Z,2010,3
,,,,,
"""

EXPECTED_RANKING = [
    ("A", "X", 2010, 2012, 10.0, 20.0, 10.0, 100.0, "x_label", 1),
    # Tied with A; the fractional year is truncated.
    ("F", "X", 2010, 2012, 1.0, 2.0, 1.0, 100.0, "x_label", 1),
    # The initial value is imputed with the series median of 4 and 8.
    ("B", "X", 2010, 2012, 6.0, 8.0, 2.0, 2 / 6 * 100, "x_label", 3),
    # Deduplication keeps the first 2010 row, even though it is imputed and the second is observed.
    ("E", "X", 2010, 2012, 40.0, 50.0, 10.0, 25.0, "x_label", 4),
    # Imputed with year medians, which include series-median imputations and duplicate rows.
    ("C", "X", 2010, 2012, 6.0, 6.5, 0.5, 0.5 / 6 * 100, "x_label", 5),
    ("G", "X", 2011, 2011, 7.0, 7.0, 0.0, 0.0, "x_label", 6),
    ("H", "X", 2010, 2012, -10.0, -5.0, 5.0, -50.0, "x_label", 7),
    ("D", "X", 2010, 2012, 0.0, 5.0, 5.0, None, "x_label", None),
]


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "long.csv"
    path.write_text(LONG_CSV)
    return str(path)


def test_pipeline_end_to_end(spark, either_size, source, tmp_path):
    output_dir = tmp_path / "ranking"
    (output_dir / "_temporary").mkdir(parents=True)
    (output_dir / "part-99999-left-by-a-stopped-run.csv").write_text("stale")
    assert (
        collect_rows(run_pipeline(spark, source, str(output_dir), CATALOG))
        == EXPECTED_RANKING
    )

    header, records = read_csv_parts(output_dir)
    assert header == ["\ufeffcountry_name", *RANKING_COLUMNS[1:]]
    assert records == [
        ["" if field is None else str(field) for field in row]
        for row in EXPECTED_RANKING
    ]
    assert_same_rows(
        collect_rows(read_ranking(spark, str(output_dir))),
        EXPECTED_RANKING,
        tolerance=0,
    )


def test_individual_steps_match_pipeline_ranking(spark, source):
    selected_df = catalogs.select_indicators(load_panel(spark, source), CATALOG)
    assert collect_rows(growth_ranking(selected_df, CATALOG)) == EXPECTED_RANKING


def test_failed_run_preserves_previous_ranking(spark, source, tmp_path):
    run_pipeline(spark, source, str(tmp_path / "ranking"), CATALOG)
    (tmp_path / "bad.csv").write_text(LONG_CSV.replace("Country Code", "Code"))
    with pytest.raises(ValueError, match="Missing required column: Country Code"):
        run_pipeline(
            spark, str(tmp_path / "bad.csv"), str(tmp_path / "ranking"), CATALOG
        )
    assert len(read_csv_parts(tmp_path / "ranking")[1]) == len(EXPECTED_RANKING)


def test_rejects_output_path_containing_input(spark, source, tmp_path):
    with pytest.raises(ValueError, match="must not contain"):
        run_pipeline(spark, source, str(tmp_path))


def test_wide_input_drops_tagged_and_blank_headers(spark, tmp_path):
    path = tmp_path / "wide.csv"
    path.write_text(
        ",".join(ID_HEADERS)
        + ",2010 [YR2010],2011,2012,2013,\nA,NA,Metric,X,99,1,,2,\n"
    )
    expected = [
        ("A", None, "Metric", "X", year, value)
        for year, value in ((2011, 1.0), (2012, 1.5), (2013, 2.0))
    ]
    assert_same_rows(collect_rows(load_panel(spark, str(path))), expected)


def test_clean_panel_fills_null_names_with_placeholder(spark, source):
    panel_df = clean_panel(scan_csv(spark, source), null_text="nan").filter(
        "indicator_code = 'Z'"
    )
    assert sorted(collect_rows(panel_df, "country_name", "value")) == [
        ("A", 1.0),
        ("nan", 3.0),
    ]


def test_pipeline_fills_null_names_with_placeholder(spark, source, tmp_path):
    ranking_df = run_pipeline(
        spark, source, str(tmp_path / "ranking"), {"Z": "z"}, null_text="nan"
    )
    assert collect_rows(ranking_df, "country_name", "valor_final") == [
        ("A", 1.0),
        ("nan", 3.0),
    ]


def test_pipeline_quarantines_rows_with_too_many_fields(spark, tmp_path):
    malformed_line = "Korea, South,KOR,Metric X,X,2010,1"
    (tmp_path / "in.csv").write_text(LONG_CSV + malformed_line)
    assert (
        collect_rows(
            run_pipeline(spark, f"{tmp_path}/in.csv", f"{tmp_path}/ranking", CATALOG)
        )
        == EXPECTED_RANKING
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/ranking/_set_aside")
    assert collect_rows(quarantined_df) == [
        ("in.csv", 24, "too_many_fields", 6, 7, malformed_line)
    ]
    assert read_ranking(spark, f"{tmp_path}/ranking").count() == len(EXPECTED_RANKING)


@pytest.mark.parametrize("split_bytes", [2**20, 20])
def test_names_differing_by_line_ending_stay_distinct_at_any_split_size(
    spark, tmp_path, split_bytes
):
    csv_body = '\n"B\r\nC",b,n,X,2010,1\n"B\nC",b,n,X,2011,2\n'
    (tmp_path / "in.csv").write_bytes((LONG_CSV.splitlines()[0] + csv_body).encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        ranking_df = run_pipeline(
            spark, f"{tmp_path}/in.csv", f"{tmp_path}/ranking", CATALOG
        )
    assert collect_rows(ranking_df, "country_name", "crescimento_percentual") == [
        ("B\nC", 0.0),
        ("B\r\nC", 0.0),
    ]


@pytest.mark.parametrize("job", CSV_JOBS)
def test_csv_jobs_do_not_depend_on_input_splits(spark, odd_dir, job):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        assert_matches_sql(job(spark, odd_dir), sql_of(job), odd_dir)


def test_year_columns_may_mix_string_and_numeric_types(spark):
    schema = (
        ", ".join(f"{name} string" for name in ID_COLUMNS)
        + ", `2010` string, `2011` double"
    )
    panel_df = clean_panel(create_df(spark, [("A", "a", "n", "X", "..", 0.1)], schema))
    assert sorted(collect_rows(panel_df, "year", "value")) == [(2010, 0.1), (2011, 0.1)]


def test_drops_only_fully_empty_rows(spark, source):
    assert (
        drop_empty_rows(scan_csv(spark, source)).count()
        == len(LONG_CSV.splitlines()) - 2
    )


def test_clean_panel_is_idempotent(spark, source):
    panel_df = load_panel(spark, source)
    assert_same_rows(
        collect_rows(clean_panel(panel_df)), collect_rows(panel_df), tolerance=0
    )


def test_wide_and_long_formats_produce_same_panel(spark, odd_dir):
    wide_df = Tables(spark, odd_dir).wide_extract
    long_df = unpivot_years(wide_df, ["row_id", *ID_COLUMNS])
    assert_same_rows(
        *(collect_rows(clean_panel(df, "row_id")) for df in (wide_df, long_df)),
        tolerance=0,
    )


def test_imputation_preserves_observed_values(spark, either_size, odd_dir):
    observations_df = typed_observations(Tables(spark, odd_dir).long_extract)
    observed_rows = collect_rows(drop_unfilled(observations_df), "row_id", "value")
    assert set(observed_rows) < set(
        collect_rows(impute_observations(observations_df), "row_id", "value")
    )


def test_cleaning_does_not_depend_on_partitioning(spark, odd_dir):
    extract_df = Tables(spark, odd_dir).long_extract
    assert_same_rows(
        *(
            collect_rows(clean_panel(extract_df.repartition(n), "row_id"))
            for n in (1, 7)
        ),
        tolerance=0,
    )


def test_joined_catalog_matches_inlined_catalog(
    spark, either_size, odd_dir, monkeypatch
):
    tables = Tables(spark, odd_dir)
    expected = collect_rows(
        catalogs.select_indicators(filter_finite_cells(tables.panel), tables.catalog)
    )
    monkeypatch.setattr(catalogs, "MAX_INLINE_CODES", 2)
    joined_df = catalogs.select_indicators(
        filter_finite_cells(tables.panel), tables.stored("indicator_catalog")
    )
    assert_same_rows(collect_rows(joined_df), expected)


def test_compares_country_to_peers(spark, source):
    ranking_df = growth_ranking(load_panel(spark, source), CATALOG)
    expected = [("A", "D", "X", 15.0, None, None), ("A", "E", "X", -30.0, 75.0, -3)]
    assert_same_rows(
        collect_rows(
            compare_to_peers(ranking_df, "A", ["E", "D", "A", "E", "Nowhere"])
        ),
        expected,
    )


def test_pivot_unpivot_round_trip(spark):
    rows = [
        ("A", "X", 2010, 1.0),
        ("A", "X", 2012, None),
        ("B", "X", 2011, 2.0),
        ("B", "X", 1999, 3.0),
    ]
    unpivoted_df = unpivot_years(
        pivot_years(create_df(spark, rows), SERIES_KEY, [2010, 2011]), SERIES_KEY
    )
    assert_same_rows(
        collect_rows(unpivoted_df),
        [rows[0], rows[2], ("A", "X", 2011, None), ("B", "X", 2010, None)],
    )


def test_wide_export_contains_all_finite_values(spark, odd_dir, tmp_path):
    exports.wide_csv_export(spark, odd_dir, str(tmp_path))
    header, records = read_csv_parts(tmp_path)
    assert header == [*ID_HEADERS, *map(str, range(1970, 2016))]
    fields = (
        (row[0], row[3], year, text)
        for row in records
        for year, text in zip(header[4:], row[4:])
    )
    exported_rows = [
        (country, code, int(year), float(text))
        for country, code, year, text in fields
        if text
    ]
    expected_df = filter_finite_cells(Tables(spark, odd_dir).panel).filter(
        "year BETWEEN 1970 AND 2015"
    )
    assert_same_rows(exported_rows, collect_rows(expected_df), tolerance=0)


def test_sorted_export_preserves_order_across_part_files(spark, odd_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows = sorted(
            collect_rows(
                exports.sorted_panel_export(spark, odd_dir, str(tmp_path)),
                "position",
                *OBSERVATION_KEY,
            )
        )
    assert len(list(tmp_path.glob("part-*"))) > 1
    records = read_csv_parts(tmp_path)[1]
    assert rows == [
        (position, row[0], row[3], int(row[4]))
        for position, row in enumerate(records, 1)
    ]


@pytest.mark.parametrize(
    "job",
    [
        rankings.growth_ranking,
        steps.sort_panel,
        steps.sort_ranking,
        steps.preview_ranking,
    ],
)
def test_sort_order_matches_reference_sql(spark, odd_dir, job):
    assert collect_rows(job(spark, odd_dir)) == arrow_to_tuples(
        run_sql(sql_of(job), odd_dir)
    )
