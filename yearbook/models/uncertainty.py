"""Uncertainty intervals for growth ranks, modelling a missing endpoint as a draw from its series' values.

Conditional on a series' growth, the number of other series it ties or outranks is a sum of independent Bernoulli
variables. Its mean and variance are cumulative sums over all possible growth values, so one sorted pass replaces
hundreds of Monte Carlo rankings.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.functions.measures import percent_change
from yearbook.jobs import job
from yearbook.operators.catalog import filter_indicators
from yearbook.operators.impute import nullify_non_finite
from yearbook.operators.ordering import with_running_sums
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import INDICATOR_KEY, SERIES_KEY
from yearbook.sources.scratch import materialize
from yearbook.sources.tables import Tables

# Consecutive Fibonacci numbers, defining a lattice that samples value pairs evenly when both endpoints are missing.
LATTICE_POINTS, LATTICE_STRIDE = 233, 144


def _build_growth_distribution(panel: DataFrame) -> DataFrame:
    """Return each series' possible growth values g, with P(growth < g) as `below` and P(growth <= g) as `up_to`."""
    series = (
        nullify_non_finite(panel)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list("value")).alias("values"),
            F.min_by("value", "year").alias("first"),
            F.max_by("value", "year").alias("last"),
        )
    )
    num_missing = F.col("first").isNull().cast("bigint") + F.col("last").isNull().cast(
        "bigint"
    )
    num_values, draw = F.size("values"), F.col("draw")
    num_draws = (
        F.when(num_missing == 0, 1)
        .when(num_missing == 1, num_values)
        .otherwise(LATTICE_POINTS)
    )

    def sample_value(draw_index: Column) -> Column:
        return F.get(
            "values", ((draw_index + 0.5) * num_values / num_draws).cast("int")
        )

    paired_draw = F.when(
        num_missing == 2, draw * LATTICE_STRIDE % LATTICE_POINTS
    ).otherwise(draw)
    growth = percent_change(
        F.coalesce("first", sample_value(draw)),
        F.coalesce("last", sample_value(paired_draw)),
    )
    outcomes = (
        series.filter(num_values > 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(0), num_draws - 1)))
        .groupBy(
            *SERIES_KEY,
            num_missing.alias("missing_endpoints"),
            num_draws.alias("draws"),
            F.coalesce(growth, F.lit(-math.inf)).alias("growth"),
        )
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*SERIES_KEY).orderBy("growth")
    )
    cdf_cols = {
        "below": (running_count - F.col("count")) / F.col("draws"),
        "up_to": running_count / F.col("draws"),
    }
    return outcomes.withColumns(cdf_cols).drop("count", "draws")


def _beaten_count_cdf(count: Column) -> Column:
    """Return the probability that a series ties or outranks at most `count` others, marginalised over its `outcomes`."""

    def add_outcome(acc: Column, outcome: Column) -> Column:
        z = F.try_divide(count + 0.5 - outcome["mean"], outcome["spread"])
        # A logistic function with this slope approximates the normal CDF to within 0.01.
        normal_cdf = 1 / (1 + F.exp(-1.702 * z))
        probability = (
            F.when(count < outcome["fewest"], 0.0)
            .when(count >= outcome["most"], 1.0)
            .otherwise(normal_cdf)
        )
        return acc + outcome["chance"] * probability

    return F.aggregate("outcomes", F.lit(0.0), add_outcome)


def _beaten_count_quantile(probability: float) -> Column:
    """Find a quantile of the number of other series that a series ties or outranks, using binary search."""

    def bisect(bounds: Column, _: Column) -> Column:
        midpoint = F.shiftright(bounds[0] + bounds[1], 1)
        return (
            F.when(bounds[0] == bounds[1], bounds)
            .when(
                _beaten_count_cdf(midpoint) >= probability, F.array(bounds[0], midpoint)
            )
            .otherwise(F.array(midpoint + 1, bounds[1]))
        )

    initial_bounds = F.array(
        F.array_min("outcomes.fewest"), F.array_max("outcomes.most")
    )
    steps = F.ceil(F.log2(initial_bounds[1] - initial_bounds[0] + 1))
    return F.aggregate(F.sequence(F.lit(0), steps), initial_bounds, bisect)[0]


def estimate_rank_intervals(panel: DataFrame, tail_prob: float = 0.05) -> DataFrame:
    """Estimate each series' growth rank interval, excluding `tail_prob` per tail. A zero baseline ranks last."""
    below, up_to = F.col("below"), F.col("up_to")
    is_lowest = (below == 0).cast("bigint")
    is_highest = (up_to == 1).cast("bigint")
    running_sums = with_running_sums(
        _build_growth_distribution(panel),
        INDICATOR_KEY,
        F.col("growth"),
        mean=up_to - below,
        variance=up_to * (1 - up_to) - below * (1 - below),
        fewest=is_highest,
        most=is_lowest,
    )
    # The running sums include the series itself, so subtract its own contribution.
    outcome = F.struct(
        (up_to - below).alias("chance"),
        (F.col("mean") - up_to).alias("mean"),
        F.sqrt(F.greatest(F.col("variance") - up_to * (1 - up_to), F.lit(1e-9))).alias(
            "spread"
        ),
        (F.col("fewest") - is_highest).alias("fewest"),
        (F.col("most") - 1).alias("most"),
    )
    series = running_sums.groupBy(*SERIES_KEY, "missing_endpoints").agg(
        F.sort_array(F.collect_list(outcome)).alias("outcomes")
    )
    bounds = {
        "at_best": _beaten_count_quantile(1 - tail_prob),
        "at_worst": _beaten_count_quantile(tail_prob),
    }
    series = materialize(series.withColumns(bounds).drop("outcomes"))
    return skew_join(
        series,
        materialise_if_large(series.groupBy(*INDICATOR_KEY).count()),
        INDICATOR_KEY,
    ).select(
        *SERIES_KEY,
        "missing_endpoints",
        (F.col("count") - F.col("at_best")).alias("rank_low"),
        (F.col("count") - F.col("at_worst")).alias("rank_high"),
    )


@job
def rank_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a growth rank interval for each country, reflecting the uncertainty of imputed endpoints."""
    tables = Tables(spark, data_dir)
    return estimate_rank_intervals(filter_indicators(tables.panel, tables.catalog))
