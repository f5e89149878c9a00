"""Tests for the models and sketches, checked against brute-force pandas implementations and held-out values."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    as_arrow,
    assert_same_rows,
    create_df,
    parametrize_jobs,
    collect_rows,
    run_sql,
    arrow_to_tuples,
)
from yearbook.models import stagnation
from yearbook.models.clusters import (
    cluster_shapes,
    normalise_series_shapes,
    trajectory_clusters,
)
from yearbook.models.fixed_effects import fit_fixed_effects, spending_fixed_effects
from yearbook.models.gap_model import learned_gap_imputation, predict_gaps
from yearbook.models.polish import median_polish_imputation
from yearbook.models.stagnation import predict_stagnation, stagnation_risk
from yearbook.models.standing import (
    composite_index,
    find_similar_countries,
    score_first_component,
    similar_countries,
)
from yearbook.models.trends import find_trend_breaks
from yearbook.models.uncertainty import rank_uncertainty
from yearbook.plans import sketches
from yearbook.plans.steps_sql import TYPED_OBSERVATIONS
from yearbook.schema import OBSERVATION_KEY, INDICATOR_YEAR_KEY, SERIES_KEY
from yearbook.sources.tables import Tables


def load_panel(data_dir: str, chosen_only: bool = False) -> pd.DataFrame:
    panel = pd.read_parquet(f"{data_dir}/panel_values.parquet").rename(
        columns={"obs_year": "year"}
    )
    panel["value"] = panel["obs_value"].where(np.isfinite(panel["obs_value"]))
    if chosen_only:
        catalog = pd.read_parquet(f"{data_dir}/indicator_catalog.parquet")
        panel = panel[panel["indicator_code"].isin(catalog["indicator_code"])]
    return panel[[*OBSERVATION_KEY, "value"]].sort_values(
        OBSERVATION_KEY, ignore_index=True
    )


def load_latest_values(data_dir: str) -> pd.DataFrame:
    return (
        load_panel(data_dir, chosen_only=True)
        .dropna()
        .groupby(SERIES_KEY)["value"]
        .last()
        .unstack()
    )


def load_finite_observations(data_dir: str) -> pd.DataFrame:
    observations = run_sql(TYPED_OBSERVATIONS, data_dir).to_pandas()
    return observations[np.isfinite(observations["value"])]


def to_indexed_pandas(data, index_cols) -> pd.DataFrame:
    return (
        as_arrow(data)
        .to_pandas()
        .set_index(index_cols, verify_integrity=True)
        .sort_index()
    )


def assert_near_quantile(estimate: float, values: pd.Series, level: float) -> None:
    sorted_values = np.sort(values)
    count = len(values)
    min_rank = math.floor((level - 0.01) * count)
    max_rank = math.ceil((level + 0.01) * count) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, count) - 1]
    )


@parametrize_jobs(sketches.approx_year_quantiles)
def test_approximate_quantiles_are_within_one_percentile(result, data_dir):
    result = to_indexed_pandas(result, INDICATOR_YEAR_KEY).to_dict("index")
    groups = load_finite_observations(data_dir).groupby(INDICATOR_YEAR_KEY)["value"]
    assert {
        key: row["observations"] for key, row in result.items()
    } == groups.size().to_dict()
    for key, values in groups:
        for name, level in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert_near_quantile(result[key][name], values, level)


@parametrize_jobs(sketches.approx_distinct_coverage)
def test_approximate_coverage_counts_small_groups_exactly(result, data_dir):
    observations = load_finite_observations(data_dir).assign(
        decade=lambda pdf: pdf["year"] // 10 * 10
    )
    expected = []
    for keys in (["indicator_code", "decade"], ["indicator_code"], ["decade"]):
        counts = (
            observations.groupby(keys, as_index=False)["country_name"]
            .agg(["size", "nunique"])
            .to_dict("records")
        )
        expected += [
            (row.get("indicator_code"), row.get("decade"), row["size"], row["nunique"])
            for row in counts
        ]
    assert_same_rows(arrow_to_tuples(result), expected)


def test_approximate_coverage_ignores_duplicates_at_high_cardinality(spark):
    extract_df = spark.range(150_000).selectExpr(
        "string(id) AS country_name",
        "'' AS country_code",
        "'' AS indicator_name",
        "'X' AS indicator_code",
        "1995 + id % 10 AS year",
        "1D AS value",
    )
    without_duplicates, with_duplicates = (
        set(
            collect_rows(
                sketches.profile_coverage(df), "indicator_code", "decade", "countries"
            )
        )
        for df in (extract_df.coalesce(1), extract_df.union(extract_df))
    )
    assert without_duplicates == with_duplicates
    for _, decade, country_count in without_duplicates:
        assert country_count == pytest.approx(75_000 if decade else 150_000, rel=0.03)


@parametrize_jobs(sketches.approx_median_imputation)
def test_approximate_imputation_keeps_series_medians_exact(result, data_dir):
    panel = load_panel(data_dir)
    panel["median"] = panel.groupby(SERIES_KEY)["value"].transform("median")
    imputed_values = panel["value"].fillna(panel["median"]).dropna()
    values_by_indicator_year = dict(
        list(imputed_values.groupby([panel[name] for name in INDICATOR_YEAR_KEY]))
    )
    gaps = panel[panel["value"].isna()].set_index(OBSERVATION_KEY)

    result = to_indexed_pandas(result, OBSERVATION_KEY)
    pd.testing.assert_series_equal(
        result["series_median"], gaps["median"], check_names=False, check_exact=True
    )
    for (_, code, year), median, method, value in result.itertuples():
        if not math.isnan(median):
            assert (method, value) == ("series_median", median)
        elif (code, year) in values_by_indicator_year:
            assert method == "year_median"
            assert_near_quantile(value, values_by_indicator_year[code, year], 0.5)
        else:
            assert method == "unfilled" and math.isnan(value)


@parametrize_jobs(sketches.approx_growth_percentile)
def test_approximate_percentiles_are_accurate_and_monotonic(result, data_dir):
    endpoints = (
        load_panel(data_dir)
        .dropna()
        .groupby(SERIES_KEY)["value"]
        .agg(["first", "last"])
        .query("first != 0")
    )
    growth = (endpoints["last"] - endpoints["first"]) / endpoints["first"] * 100
    result = to_indexed_pandas(result, SERIES_KEY)
    assert result["growth_percent"].to_dict() == growth.to_dict()
    exact_percentiles = growth.groupby("indicator_code").rank(method="max", pct=True)
    assert (result["percentile"] - exact_percentiles).abs().max() <= 0.006
    for _, group in result.groupby("indicator_code"):
        sorted_group = group.sort_values(
            ["growth_percent", "percentile"], ascending=[True, False]
        )
        assert sorted_group["percentile"].is_monotonic_increasing


@parametrize_jobs(similar_countries)
def test_similar_countries_are_nearest_neighbours(result, data_dir):
    profiles = load_latest_values(data_dir).rank(method="max", pct=True).fillna(0.5)
    result = to_indexed_pandas(result, ["country_name", "position"])
    assert list(result.index) == list(product(profiles.index, range(1, 6)))
    for country, profile in profiles.iterrows():
        distances = np.sqrt(((profiles.drop(country) - profile) ** 2).sum(axis=1))
        actual = result.loc[country]
        assert actual["neighbour"].is_unique
        assert list(actual["distance"]) == pytest.approx(
            list(distances[actual["neighbour"]])
        )
        assert list(actual["distance"]) == pytest.approx(list(distances.nsmallest(5)))


@parametrize_jobs(composite_index)
def test_composite_index_matches_first_principal_component(result, data_dir):
    latest = load_latest_values(data_dir)
    latest = latest.loc[:, latest.nunique() > 1].dropna(how="all")
    z_scores = ((latest - latest.mean()) / latest.std(ddof=0)).fillna(0)
    _, singular_values, components = np.linalg.svd(z_scores, full_matrices=False)
    scores = z_scores @ (components[0] * np.sign(components[0].sum()))
    explained_variance_ratio = float(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )
    expected = [
        (*row, explained_variance_ratio)
        for row in zip(latest.index, latest.count(axis=1), scores)
    ]
    assert_same_rows(arrow_to_tuples(result), expected)


@parametrize_jobs(median_polish_imputation)
def test_median_polish_matches_matrix_implementation(result, data_dir):
    expected = []
    for code, group in load_panel(data_dir).groupby("indicator_code"):
        matrix = group.dropna().pivot(
            index="country_name", columns="year", values="value"
        )
        if matrix.empty:
            continue
        year_effects = pd.Series(0.0, matrix.columns)
        for _ in range(10):
            country_effects = (matrix - year_effects).median(axis=1)
            year_effects = matrix.sub(country_effects, axis=0).median(axis=0)
        median_country_effect = country_effects.median()
        for country, _, year, _ in group[group["value"].isna()].itertuples(index=False):
            effects = float(country_effects.get(country, median_country_effect)), float(
                year_effects.get(year, 0.0)
            )
            expected.append((country, code, year, *effects, sum(effects)))
    assert_same_rows(arrow_to_tuples(result), expected)


@parametrize_jobs(spending_fixed_effects)
def test_fixed_effects_match_dummy_variable_regression(result, data_dir):
    panel = load_panel(data_dir, chosen_only=True).dropna()
    specs = pd.read_parquet(f"{data_dir}/indicator_specs.parquet").set_index(
        "indicator_code"
    )
    topics = panel["indicator_code"].map(specs["topic"])
    lagged_spending = panel[topics == "spending"].assign(
        year=lambda pdf: pdf["year"] + 3
    )
    pairs = lagged_spending.merge(
        panel[topics == "outcome"], on=["country_name", "year"]
    )
    expected = []
    for codes, group in pairs.groupby(["indicator_code_x", "indicator_code_y"]):
        regressors = pd.get_dummies(
            group[["value_x", "country_name", "year"]],
            columns=["country_name", "year"],
            dtype=float,
        )
        slope = np.linalg.lstsq(regressors, group["value_y"], rcond=1e-10)[0][0]
        expected.append(
            (*codes, len(group), group["country_name"].nunique(), float(slope))
        )
    assert expected
    assert_same_rows(arrow_to_tuples(result), expected)


@pytest.mark.parametrize(("twist", "slope"), [(0.0, None), (1.0, 2.0)])
def test_fixed_effects_slope_requires_residual_variation(spark, twist, slope):
    rows = []
    # The countries form two groups with disjoint year ranges.
    for country, step in product(range(6), range(4)):
        year = 1990 + step + 10 * (country % 2)
        spending = 0.1 * country + 0.3 * step**2 + twist * country * step
        outcome = 2 * spending + 1e4 * country - step
        rows += [
            (str(country), "S", year, spending),
            (str(country), "O", year + 3, outcome),
        ]
    specs_df = create_df(
        spark,
        [("S", "spending"), ("O", "outcome")],
        "indicator_code string, topic string",
    )
    assert_same_rows(
        collect_rows(fit_fixed_effects(create_df(spark, rows), specs_df)),
        [("S", "O", 24, 6, slope)],
    )


def test_outliers_after_trend_break_do_not_affect_preceding_slope(spark):
    values = [0.1 * step for step in range(6)] + [1e15] * 6
    breaks_df = find_trend_breaks(
        create_df(
            spark, [("a", "X", year, value) for year, value in enumerate(values, 2000)]
        )
    )
    assert_same_rows(
        collect_rows(breaks_df), [("a", "X", 2006, 0.1, 0.0)], tolerance=1e-12
    )


@parametrize_jobs(rank_uncertainty)
def test_rank_intervals_match_monte_carlo_simulation(result, data_dir):
    rng, num_draws = np.random.default_rng(4), 4000
    growth_samples, missing_counts = {}, {}
    for key, values in load_panel(data_dir, chosen_only=True).groupby(SERIES_KEY)[
        "value"
    ]:
        if values.notna().any():
            endpoints = values.iloc[[0, -1]]
            first, last = (
                rng.choice(values.dropna() if math.isnan(x) else [x], num_draws)
                for x in endpoints
            )
            growth_samples[key] = (
                np.divide(
                    last - first,
                    first,
                    out=np.full(num_draws, -np.inf),
                    where=first != 0,
                )
                * 100
            )
            missing_counts[key] = endpoints.isna().sum()
    simulated_ranks = (
        pd.DataFrame(growth_samples)
        .T.groupby(level=1)
        .rank(method="min", ascending=False)
    )
    bounds = simulated_ranks.quantile(
        [0.01, 0.1, 0.9, 0.99], axis=1, interpolation="nearest"
    ).T

    result = to_indexed_pandas(result, SERIES_KEY)
    assert result["missing_endpoints"].to_dict() == missing_counts
    assert (result["rank_low"] <= result["rank_high"]).all()
    low_in_bounds = result["rank_low"].between(bounds[0.01], bounds[0.1])
    high_in_bounds = result["rank_high"].between(bounds[0.9], bounds[0.99])
    assert (low_in_bounds & high_in_bounds).mean() >= 0.97


@parametrize_jobs(trajectory_clusters)
def test_clusters_are_compact_and_converged_with_correct_centroid_distances(
    result, data_dir
):
    shapes = {}
    for key, group in (
        load_panel(data_dir, chosen_only=True).dropna().groupby(SERIES_KEY)
    ):
        years, values = group["year"], group["value"]
        if len(values) >= 5 and values.nunique() > 1:
            scaled = (values - values.min()) / (values.max() - values.min())
            shapes[key] = np.interp(
                np.linspace(years.min(), years.max(), 10), years, scaled
            )
    shapes = pd.DataFrame(shapes).T

    result = to_indexed_pandas(result, SERIES_KEY)
    assert list(result.index) == list(shapes.index)
    centroids = shapes.groupby(result["cluster"].to_numpy()).mean()
    assert list(centroids.index) == list(range(6))
    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result["distance"]) == pytest.approx(
        distances[np.arange(len(shapes)), result["cluster"]], abs=1e-8
    )
    assert (distances.argmin(axis=1) == result["cluster"]).mean() >= 0.99
    assert (result["distance"] ** 2).sum() <= 0.45 * (
        (shapes - shapes.mean()) ** 2
    ).sum().sum()


def test_clusters_do_not_depend_on_partitioning(spark, sample_dir):
    shapes_df = normalise_series_shapes(Tables(spark, sample_dir).panel)
    expected, actual = (
        collect_rows(cluster_shapes(shapes_df.repartition(n)), *SERIES_KEY, "cluster")
        for n in (1, 5)
    )
    assert sorted(expected) == sorted(actual)


def test_fewer_shapes_than_clusters(spark):
    rows = [
        (name, "X", 2000 + step, float(sign * step))
        for name, sign in zip("abc", (1, 1, -1))
        for step in range(5)
    ]
    result = to_indexed_pandas(
        cluster_shapes(normalise_series_shapes(create_df(spark, rows))), "country_name"
    )
    assert result["cluster"]["a"] == result["cluster"]["b"] != result["cluster"]["c"]
    assert result["distance"].max() < 1e-8


@parametrize_jobs(learned_gap_imputation)
def test_learned_imputation_covers_missing_and_held_out_values(result, data_dir):
    panel = load_panel(data_dir)
    is_held_out = (panel["year"] + panel["country_name"].str.len()) % 10 == 0
    panel["known"] = panel["value"].mask(is_held_out)
    series_median, indicator_median = (
        panel.groupby(key)["known"].transform("median")
        for key in (SERIES_KEY, "indicator_code")
    )
    expected = panel.assign(
        actual=panel["value"], baseline=series_median.fillna(indicator_median)
    )
    expected = expected[panel["known"].isna() & indicator_median.notna()].set_index(
        OBSERVATION_KEY
    )[["actual", "baseline"]]

    result = to_indexed_pandas(result, OBSERVATION_KEY)
    pd.testing.assert_frame_equal(
        result[["actual", "baseline"]], expected, check_exact=True
    )
    assert np.isfinite(result["predicted"]).all()


@parametrize_jobs(learned_gap_imputation, tables=["sample"])
def test_learned_imputation_outperforms_series_median_on_held_out_values(result):
    held_out = to_indexed_pandas(result, OBSERVATION_KEY).dropna()
    errors = (
        held_out[["predicted", "baseline"]]
        .sub(held_out["actual"], axis=0)
        .abs()
        .groupby("indicator_code")
    )
    mae = errors.mean()[errors.size() >= 100]
    assert (mae["predicted"] / mae["baseline"]).mean() <= 0.6


def test_held_out_values_do_not_leak_into_learned_imputation(spark, odd_dir):
    panel_df = Tables(spark, odd_dir).panel
    is_held_out = F.col("year") % 4 == 0
    altered_df = panel_df.withColumn(
        "value", F.when(is_held_out, 1e6).otherwise(F.col("value"))
    )
    expected, actual = (
        collect_rows(predict_gaps(df, is_held_out), *OBSERVATION_KEY, "predicted")
        for df in (panel_df, altered_df)
    )
    assert sorted(expected) == sorted(actual)


@parametrize_jobs(stagnation_risk)
def test_stagnation_risk_ranks_stalled_series_higher(result, data_dir):
    wide = load_panel(data_dir).pivot(index=SERIES_KEY, columns="year", values="value")
    wide = wide[wide[2010].fillna(0) != 0]
    growth = ((wide[2015] - wide[2010]) / wide[2010] * 100).dropna()

    result = to_indexed_pandas(result, SERIES_KEY)
    assert result["base_value"].to_dict() == wide[2010].to_dict()
    assert result["stalled"].dropna().to_dict() == (growth <= 1).to_dict()
    assert result["risk"].between(0, 1).all()
    stalled_risks, growing_risks = (
        result["risk"][result["stalled"].eq(label)].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(stalled_risks[:, None] - growing_risks).mean() + 1) / 2 >= 0.75


def test_future_values_do_not_leak_into_stagnation_risk(spark, odd_dir):
    panel_df = Tables(spark, odd_dir).panel
    history_df = panel_df.where("year <= 2010")
    actual, expected = (
        collect_rows(predict_stagnation(df), *SERIES_KEY, "risk")
        for df in (panel_df, history_df)
    )
    assert_same_rows(actual, expected, tolerance=1e-9)


def test_stagnation_risk_is_one_half_without_history(spark):
    assert collect_rows(
        predict_stagnation(create_df(spark, [("a", "X", 2010, 2.0)]))
    ) == [("a", "X", 2.0, None, 0.5)]


def test_country_profiles_support_large_catalogs(spark):
    catalog_df = spark.range(600).selectExpr(
        "string(id) AS indicator_code", "'label' AS indicador_amigavel"
    )
    panel_df = create_df(
        spark,
        [
            (name, str(code), 2010, float(ord(name)))
            for name in "ABC"
            for code in range(550)
        ],
    )
    neighbours = collect_rows(
        find_similar_countries(panel_df, catalog_df).where("country_name = 'A'")
    )
    assert_same_rows(
        neighbours,
        [("A", 1, "B", math.sqrt(550) / 3), ("A", 2, "C", math.sqrt(550) * 2 / 3)],
    )
    expected_scores = [
        (name, 550, sign * math.sqrt(550 * 1.5), 1.0)
        for name, sign in zip("ABC", (-1, 0, 1))
    ]
    assert_same_rows(
        collect_rows(score_first_component(panel_df, catalog_df)), expected_scores
    )


def test_rare_shapes_form_clusters_among_many_duplicates(spark):
    shape_expr = (
        "transform(sequence(0, 9), axis -> double(axis = least(id, 9))) AS shape"
    )
    shapes_df = spark.range(200_000).selectExpr(
        "string(id) AS country_name", "'X' AS indicator_code", shape_expr
    )
    assert sorted(
        collect_rows(cluster_shapes(shapes_df).select("cluster").distinct())
    ) == [(i,) for i in range(6)]


def test_stagnation_fit_converges_or_logs_warning(spark, odd_dir, monkeypatch, caplog):
    panel_df = Tables(spark, odd_dir).panel
    risks = collect_rows(predict_stagnation(panel_df))
    assert "not settled" not in caplog.text
    monkeypatch.setattr(stagnation, "FIT_TOLERANCE", 1e-12)
    assert_same_rows(collect_rows(predict_stagnation(panel_df)), risks, tolerance=1e-3)
    monkeypatch.setattr(stagnation, "MAX_FIT_STEPS", 2)
    predict_stagnation(panel_df)
    assert "not settled" in caplog.text
