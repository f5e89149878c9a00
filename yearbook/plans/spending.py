"""Correlation and efficiency analysis of spending and outcome indicators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.measures import by_year, varies
from yearbook.jobs import job
from yearbook.operators.catalog import filter_indicators
from yearbook.operators.impute import filter_finite_cells
from yearbook.operators.ordering import with_running_min
from yearbook.operators.sizing import shuffle_partitions
from yearbook.operators.skew import skew_join
from yearbook.schema import INDICATOR_KEY, SERIES_KEY
from yearbook.sources.tables import Tables

INDICATOR_PAIR_KEYS = ["spending_code", "outcome_code"]


def join_spending_outcomes(
    panel: DataFrame, specs: DataFrame, lags: Iterable[int]
) -> DataFrame:
    """Join finite spending values to the same country's outcomes `lag_years` later. `year` is the outcome year.

    Each series is shuffled as a single row, and years and lags are exploded after the join. A country has at most
    one series per indicator in `specs`, which bounds the fan-out per join key.
    """

    def get_topic_series(topic: str) -> DataFrame:
        codes = specs.filter(F.col("topic") == topic).select(*INDICATOR_KEY)
        series = (
            skew_join(filter_finite_cells(panel), codes, INDICATOR_KEY)
            .groupBy(*SERIES_KEY)
            .agg(by_year())
        )
        return series.toDF("country_name", f"{topic}_code", f"{topic}_by_year")

    spending = get_topic_series("spending").repartition(
        shuffle_partitions(panel), "country_name"
    )
    return (
        spending.join(get_topic_series("outcome"), "country_name")
        .select("*", F.explode("spending_by_year").alias("year", "spending"))
        .withColumn("lag_years", F.explode(F.lit(list(lags)).cast("array<bigint>")))
        .withColumn("year", F.col("year") + F.col("lag_years"))
        .withColumn("outcome", F.col("outcome_by_year")[F.col("year")])
        .filter(F.col("outcome").isNotNull())
        .drop("spending_by_year", "outcome_by_year")
    )


def correlate_spending_outcomes(
    panel: DataFrame, specs: DataFrame, max_lag: int = 5, min_pairs: int = 3
) -> DataFrame:
    """Compute the Pearson correlation per spending-outcome pair and lag, pooled over all countries and years."""
    stddev_product = F.stddev_pop("spending") * F.stddev_pop("outcome")
    correlation = F.try_divide(F.covar_pop("spending", "outcome"), stddev_product)
    pairs = join_spending_outcomes(panel, specs, range(max_lag + 1))
    correlations = pairs.groupBy(*INDICATOR_PAIR_KEYS, "lag_years").agg(
        F.count("*").alias("pairs"),
        F.count_distinct("country_name").alias("countries"),
        F.when(varies("spending") & varies("outcome"), correlation).alias(
            "correlation"
        ),
    )
    return correlations.filter(F.col("pairs") >= min_pairs)


def find_efficiency_frontier(panel: DataFrame, specs: DataFrame) -> DataFrame:
    """For each country and year, find the country with the best outcome at equal or lower spending.

    Uses a running minimum ordered by spending to avoid a pairwise self-join.
    """
    directions = specs.select(
        F.col("indicator_code").alias("outcome_code"), "higher_is_better"
    )
    pairs = skew_join(
        join_spending_outcomes(panel, specs, [0]), directions, ["outcome_code"]
    )
    spending = F.col("spending")
    outcome = F.col("outcome")
    outcome_sort_key = F.when(~F.col("higher_is_better"), outcome).otherwise(-outcome)
    candidate = F.struct(
        outcome_sort_key.alias("demerit"), "spending", "country_name", "outcome"
    )
    return with_running_min(
        pairs, [*INDICATOR_PAIR_KEYS, "year"], spending, candidate, "model"
    ).select(
        *INDICATOR_PAIR_KEYS,
        "year",
        "country_name",
        spending,
        outcome,
        F.col("model.country_name").alias("model_country"),
        F.abs(F.col("model.outcome") - outcome).alias("shortfall"),
        (
            (F.col("model.spending") == spending) & (F.col("model.outcome") == outcome)
        ).alias("on_frontier"),
    )


@job
def spending_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each spending indicator with each outcome indicator at lags of up to five years."""
    tables = Tables(spark, data_dir)
    return correlate_spending_outcomes(tables.panel, tables.specs)


@job
def spending_efficiency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country and year, find the country with the best outcome at equal or lower spending."""
    tables = Tables(spark, data_dir)
    return find_efficiency_frontier(
        filter_indicators(tables.panel, tables.catalog), tables.specs
    )
