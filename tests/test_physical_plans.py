"""Physical plan properties that job performance depends on."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import force_large_data_paths
from yearbook.models import trends
from yearbook.operators.impute import impute_series_median
from yearbook.operators.sizing import is_small, source_bytes
from yearbook.operators.skew import skew_join
from yearbook.plans import imputation, peers, rankings, reports, series, steps
from yearbook.settings import SMALL_INPUT_BYTES
from yearbook.sources.scratch import materialize


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job, mode: str = "simple") -> str:
        job(spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (steps.typed_observations, 0),
        (steps.select_indicators, 0),
        (steps.unpivot_years, 0),
        (steps.pivot_years, 1),
        (steps.clean_panel, 2),
        (series.series_gaps, 1),
        (series.series_outliers, 1),
        (series.year_over_year_change, 1),
        (series.growth_spells, 1),
        (imputation.interpolated_panel, 1),
        (trends.trend_breaks, 1),
        (rankings.growth_ranking, 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(plan_of, job, shuffles):
    plan = plan_of(job)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_catalog_and_finite_value_filters_are_pushed_down(plan_of):
    plan = plan_of(reports.ranking_preview, "formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert (
        "In(indicator_code" in pushed_filters
        and "LessThan(obs_value,Infinity)" in pushed_filters
    )
    assert (
        "ReadSchema: struct<country_name:string,indicator_code:string,obs_year:bigint,obs_value:double>"
        in plan
    )


@pytest.mark.parametrize(
    "job", [steps.dedup_keep_first, reports.ranking_digest, reports.ranking_preview]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search("WindowGroupLimit .* Partial", plan_of(job))


def test_highly_compressed_input_avoids_broadcast_and_window(spark, capsys):
    value_expr = "if(id % 1000000 = 0, NULL, double(id div 1000000)) AS value"
    df = materialize(
        spark.range(20_000_000).selectExpr(
            "'A' AS country_name", "'I' AS indicator_code", value_expr
        )
    )
    assert source_bytes(df) < SMALL_INPUT_BYTES.default and not is_small(df)
    skew_join(
        spark.range(9).selectExpr("string(id) AS country_name"),
        df,
        ["country_name"],
        "left",
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out
    impute_series_median(df).explain()
    assert "Window" not in capsys.readouterr().out


def test_input_with_repeated_long_strings_is_not_small(spark):
    df = materialize(
        spark.range(2000).select(F.repeat(F.lit("x"), 100_000).alias("footnote"))
    )
    assert source_bytes(df) < SMALL_INPUT_BYTES.default and not is_small(df)


@pytest.mark.parametrize(
    "job", [rankings.growth_ranking, rankings.rolling_growth_ranking]
)
def test_large_groups_are_ranked_in_slices(spark, plan_of, job):
    with force_large_data_paths(spark, slice_rows=20):
        windows = re.findall(r"Window \[.*", plan_of(job))
    assert windows and all("_slice" in window for window in windows)


def test_large_data_imputation_joins_only_missing_values_to_medians(spark, plan_of):
    with force_large_data_paths(spark, slice_rows=10**6):
        plan = plan_of(imputation.median_imputation)
    assert plan.count("SortMergeJoin") == 1 and not re.search("Window|Broadcast", plan)


def test_large_data_peer_join_salts_skewed_keys(spark, plan_of):
    with force_large_data_paths(spark, slice_rows=50):
        assert re.search(
            r"SortMergeJoin \[peer_country.*_salt", plan_of(peers.compare_to_peers)
        )
