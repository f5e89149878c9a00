"""Approximate profiling with mergeable sketches, using a single pass and bounded state per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.measures import is_finite
from yearbook.jobs import job
from yearbook.operators.clean import typed_observations
from yearbook.operators.growth import compute_series_growth
from yearbook.operators.impute import (
    ORIGIN,
    YEAR_MEDIAN,
    fill_from,
    impute_gaps_by_series,
    union_observed_cells,
)
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join, with_count_below
from yearbook.schema import (
    OBSERVATION_KEY,
    PERCENT_GROWTH,
    INDICATOR_KEY,
    INDICATOR_YEAR_KEY,
    SERIES_KEY,
)
from yearbook.sources.scratch import materialize
from yearbook.sources.tables import Tables

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 1000

# Distinct counts are exact up to 2**14 values, and have a standard error of 0.8% above that.
DISTINCT_SKETCH_BITS = 14


def _finite_observations(extract: DataFrame) -> DataFrame:
    return typed_observations(extract).filter(is_finite(F.col("value")))


def profile_quantiles(extract: DataFrame) -> DataFrame:
    """Compute the observation count and approximate 10th, 50th and 90th percentiles per indicator and year."""
    percentiles = F.percentile_approx("value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _finite_observations(extract)
        .groupBy(*INDICATOR_YEAR_KEY)
        .agg(
            F.count("*").alias("observations"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ),
        )
    )


def profile_coverage(extract: DataFrame) -> DataFrame:
    """Count observations and approximate distinct countries per indicator and decade, with subtotals for each.

    The subtotals merge the sketches of the finer-grained groups to avoid rescanning the input.
    """
    decade = F.try_subtract("year", F.pmod("year", F.lit(10))).alias("decade")
    sketch = F.theta_sketch_agg(F.xxhash64("country_name"), DISTINCT_SKETCH_BITS)
    partial_aggs = (
        _finite_observations(extract)
        .groupBy(*INDICATOR_KEY, decade)
        .agg(F.count("*").alias("observations"), sketch.alias("names"))
    )
    groups = partial_aggs.groupingSets(
        [[*INDICATOR_KEY, "decade"], INDICATOR_KEY, ["decade"]],
        *INDICATOR_KEY,
        "decade",
    )
    return groups.agg(
        F.sum("observations").alias("observations"),
        F.theta_sketch_estimate(F.theta_union_agg("names", DISTINCT_SKETCH_BITS)).alias(
            "countries"
        ),
    )


def impute_approx_median(panel: DataFrame) -> DataFrame:
    """Impute gaps with the exact series median, falling back to the approximate indicator-year median."""
    gaps = materialise_if_large(impute_gaps_by_series(panel))
    estimate = F.percentile_approx("value", 0.5, QUANTILE_ACCURACY).alias("estimate")
    # Sketches depend on input order, so materialize the estimates to keep them stable across retries.
    estimates = materialize(
        union_observed_cells(gaps, panel).groupBy(*INDICATOR_YEAR_KEY).agg(estimate)
    )
    gaps = gaps.withColumn("series_median", F.col("value"))
    imputed = fill_from(
        skew_join(gaps, estimates, INDICATOR_YEAR_KEY, "left"), "estimate", YEAR_MEDIAN
    )
    return imputed.select(
        *OBSERVATION_KEY, "series_median", F.col(ORIGIN).alias("origin"), "value"
    )


def estimate_growth_percentiles(
    panel: DataFrame, num_quantiles: int = 250
) -> DataFrame:
    """Estimate, for each series, the fraction of its indicator's series with equal or lower growth.

    Each series is ranked against an array of `num_quantiles` quantile boundaries, which avoids a sort.
    """
    series = (
        compute_series_growth(panel)
        .select(*SERIES_KEY, F.col(PERCENT_GROWTH).alias("growth_percent"))
        .dropna()
    )
    series = materialise_if_large(series).withColumn(
        "slowness", -F.col("growth_percent")
    )
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_quantiles}D' for i in range(1, num_quantiles + 1))})"
    )
    quantiles = F.percentile_approx("slowness", probabilities, QUANTILE_ACCURACY).alias(
        "ladder"
    )
    bounds = materialize(series.groupBy(*INDICATOR_KEY).agg(quantiles))
    ranked = with_count_below(
        skew_join(series, bounds, INDICATOR_KEY),
        "ladder",
        "slowness",
        num_quantiles,
        "faster",
    )
    return ranked.select(
        *SERIES_KEY,
        "growth_percent",
        (1 - F.col("faster") / num_quantiles).alias("percentile"),
    )


@job
def approx_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the long extract with approximate 10th, 50th and 90th percentiles per indicator and year."""
    return profile_quantiles(Tables(spark, data_dir).long_extract)


@job
def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct countries reporting each indicator, per decade and overall."""
    return profile_coverage(Tables(spark, data_dir).long_extract)


@job
def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the panel's gaps with the exact series median, falling back to an approximate cross-country median."""
    return impute_approx_median(Tables(spark, data_dir).panel)


@job
def approx_growth_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each country's growth within each indicator."""
    return estimate_growth_percentiles(Tables(spark, data_dir).panel)
