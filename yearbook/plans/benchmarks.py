"""Cross-country statistics for each indicator and year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.jobs import job
from yearbook.operators.impute import nullify_non_finite, filter_finite_cells
from yearbook.operators.ordering import with_running_sums
from yearbook.operators.quantiles import quantiles
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import INDICATOR_YEAR_KEY, SERIES_KEY
from yearbook.sources.tables import Tables

SUMMARY_QUANTILES = {
    "min_value": 0.0,
    "lower_quartile": 0.25,
    "median_value": 0.5,
    "upper_quartile": 0.75,
    "max_value": 1.0,
}

# Maps each rollup level to the country attributes it groups by.
ROLLUP_LEVELS = {
    "region_income": ("region_name", "income_group"),
    "region": ("region_name",),
    "income": ("income_group",),
    "world": (),
}


def measure_coverage(panel: DataFrame) -> DataFrame:
    """Count reported cells per indicator and year, and missing cells that the series or year median could impute."""
    cells = nullify_non_finite(panel)
    empty_series = (
        cells.groupBy(*SERIES_KEY)
        .agg(F.count("value").alias("reported"))
        .filter("reported = 0")
    )
    empty_series_cells = cells.filter(F.col("value").isNull()).join(
        empty_series, SERIES_KEY, "left_semi"
    )
    counts = (
        cells.groupBy(*INDICATOR_YEAR_KEY)
        .agg(F.count("*").alias("listed"), F.count("value").alias("reported"))
        .join(
            empty_series_cells.groupBy(*INDICATOR_YEAR_KEY).agg(
                F.count("*").alias("unknown")
            ),
            INDICATOR_YEAR_KEY,
            "left",
        )
    )
    empty_series_count = F.zeroifnull("unknown")
    nonempty_series_count = F.col("listed") - empty_series_count
    country_count = panel.agg(F.count_distinct("country_name")).scalar()
    return counts.select(
        *INDICATOR_YEAR_KEY,
        "listed",
        "reported",
        (nonempty_series_count - F.col("reported")).alias("series_fillable"),
        F.when(nonempty_series_count > 0, empty_series_count)
        .otherwise(0)
        .alias("year_fillable"),
        F.when(nonempty_series_count > 0, 0)
        .otherwise(empty_series_count)
        .alias("unfillable"),
        (F.col("reported") / country_count).alias("reported_share"),
    )


def summarise_years(panel: DataFrame) -> DataFrame:
    """Compute the exact min, quartiles, median and max of the finite values per indicator and year."""
    summary = quantiles(
        filter_finite_cells(panel), INDICATOR_YEAR_KEY, "value", SUMMARY_QUANTILES
    )
    return summary.withColumnRenamed("size", "countries")


def roll_up_by_region_income(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute unweighted and population-weighted means by region, by income group, by both and globally.

    The panel is aggregated once, at the finest grain; the other levels are rolled up from those partial sums.
    """
    dimensions = list(ROLLUP_LEVELS["region_income"])
    countries = profiles.select("country_name", *dimensions, "population")
    cells = skew_join(filter_finite_cells(panel), countries, ["country_name"], "left")
    weight = F.when(F.col("population") > 0, F.col("population").cast("double"))
    partial_sums = (
        cells.fillna("unknown", dimensions)
        .groupBy(*INDICATOR_YEAR_KEY, *dimensions)
        .agg(
            F.count("*").alias("countries"),
            F.sum("value").alias("total"),
            F.sum(weight).alias("weight"),
            F.sum(F.col("value") * weight).alias("weighted_total"),
        )
    )
    grouping_sets = [
        F.struct(
            F.lit(level).alias("level"),
            *(
                F.when(F.lit(name in keys), F.col(name)).alias(name)
                for name in dimensions
            ),
        )
        for level, keys in ROLLUP_LEVELS.items()
    ]
    exploded = partial_sums.select(
        *partial_sums.drop(*dimensions).columns, F.inline(F.array(*grouping_sets))
    )
    return exploded.groupBy(*INDICATOR_YEAR_KEY, "level", *dimensions).agg(
        F.sum("countries").alias("countries"),
        (F.sum("total") / F.sum("countries")).alias("mean_value"),
        (F.sum("weighted_total") / F.sum("weight")).alias("weighted_mean"),
    )


def _theil_index(weight: Column, value: Column) -> Column:
    """Build an aggregate expression for the Theil index. Weights must sum to 1; zeros have no log and contribute 0."""
    mean = F.sum(weight * value)
    return F.greatest(
        F.sum(weight * value * F.log(value)) / mean - F.log(mean), F.lit(0.0)
    )


def measure_inequality(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute population-weighted Gini and Theil (total, between- and within-region) per indicator and year.

    Years with a negative value or only zeros are excluded. Gini uses a running sum over the distinct values to
    avoid pairwise comparisons. Values are first scaled by the year's maximum to prevent overflow in the products.
    """
    populations = profiles.filter("population > 0").selectExpr(
        "country_name", "region_name", "double(population) AS people"
    )
    cells = materialise_if_large(
        skew_join(filter_finite_cells(panel), populations, ["country_name"]).drop(
            "country_name"
        )
    )
    year_stats = cells.groupBy(*INDICATOR_YEAR_KEY).agg(
        F.count("*").alias("countries"),
        F.sum("people").alias("everyone"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    scaled = skew_join(
        cells,
        materialise_if_large(year_stats.filter("lowest >= 0 AND highest > 0")),
        INDICATOR_YEAR_KEY,
    ).withColumns(
        {
            "weight": F.col("people") / F.col("everyone"),
            "level": F.col("value") / F.col("highest"),
        }
    )
    weight = F.col("weight")
    scaled_value = F.col("level")
    weights_by_value = scaled.groupBy(*INDICATOR_YEAR_KEY, "countries", "level").agg(
        F.sum(weight).alias("weight")
    )
    gini = F.sum(weight * scaled_value * (2 * F.col("so_far") - weight - 1)) / F.sum(
        weight * scaled_value
    )
    overall = (
        with_running_sums(
            weights_by_value, INDICATOR_YEAR_KEY, scaled_value, so_far=weight
        )
        .groupBy(*INDICATOR_YEAR_KEY, "countries")
        .agg(
            F.greatest(gini, F.lit(0.0)).alias("gini"),
            _theil_index(weight, scaled_value).alias("theil"),
        )
    )
    region_stats = scaled.groupBy(*INDICATOR_YEAR_KEY, "region_name").agg(
        F.sum(weight).alias("share"),
        (F.sum(weight * scaled_value) / F.sum(weight)).alias("mean"),
    )
    between_regions = region_stats.groupBy(*INDICATOR_YEAR_KEY).agg(
        _theil_index(F.col("share"), F.col("mean")).alias("theil_between")
    )
    return overall.join(between_regions, INDICATOR_YEAR_KEY).withColumn(
        "theil_within", F.col("theil") - F.col("theil_between")
    )


@job
def indicator_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the population-weighted inequality of each indicator, overall and between and within regions."""
    tables = Tables(spark, data_dir)
    return measure_inequality(tables.panel, tables.profiles)


@job
def indicator_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting countries per indicator and year, and the values that median imputation would fill."""
    return measure_coverage(Tables(spark, data_dir).panel)


@job
def indicator_year_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cross-country median, quartiles and range per indicator and year."""
    return summarise_years(Tables(spark, data_dir).panel)


@job
def region_income_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional, income-group and world averages, both unweighted and population-weighted."""
    tables = Tables(spark, data_dir)
    return roll_up_by_region_income(tables.panel, tables.profiles)
