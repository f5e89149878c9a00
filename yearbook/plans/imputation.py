"""Impute missing values in a stored panel and evaluate the imputation quality."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yearbook.functions.measures import first_to_last_growth
from yearbook.jobs import job
from yearbook.operators.catalog import filter_indicators
from yearbook.operators.impute import (
    OBSERVED,
    ORIGIN,
    YEAR_MEDIAN,
    drop_unfilled,
    fill_with_group_median,
    impute_panel,
    filter_finite_cells,
    impute_gaps_by_series,
    union_observed_cells,
)
from yearbook.operators.ordering import with_rank
from yearbook.operators.quantiles import order_statistics
from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import (
    OBSERVATION_KEY,
    INDICATOR_KEY,
    INDICATOR_YEAR_KEY,
    PUBLISHED_YEARS,
    SERIES_KEY,
)
from yearbook.sources.tables import Tables


def impute_by_region(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the missing cells imputed with the series median, falling back to the year's regional, then global median.

    Both fallback medians include values imputed from the series median, but not regionally imputed ones.
    """
    regions = profiles.select("country_name", "region_name").dropna()
    gaps = materialise_if_large(impute_gaps_by_series(panel))
    donor_pool = union_observed_cells(gaps, panel)
    regional_donor_pool = skew_join(donor_pool, regions, ["country_name"])

    unreported = skew_join(
        gaps.filter(F.col("value").isNull()), regions, ["country_name"], "left"
    )
    unreported = fill_with_group_median(
        unreported,
        regional_donor_pool,
        [*INDICATOR_YEAR_KEY, "region_name"],
        "region_median",
    )
    unreported = fill_with_group_median(
        unreported.drop("region_name"), donor_pool, INDICATOR_YEAR_KEY, YEAR_MEDIAN
    )
    return (
        drop_unfilled(gaps).unionByName(unreported).withColumnRenamed(ORIGIN, "origin")
    )


def interpolate(panel: DataFrame, years: range = PUBLISHED_YEARS) -> DataFrame:
    """Linearly interpolate each series over `years` from its first observation, and forward-fill after its last."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("start")
    segments = filter_finite_cells(panel).toDF(*SERIES_KEY, "start", "start_value")
    segments = segments.withColumns(
        {
            "end": F.lead("start").over(series_window),
            "end_value": F.lead("start_value").over(series_window),
        }
    )
    year = F.col("year")
    start = F.col("start")
    end = F.col("end")
    start_value = F.col("start_value")
    first_year = F.greatest(start, F.lit(years[0]))
    last_year = F.least(end - 1, F.lit(years[-1]))
    cells = segments.withColumn(
        "year",
        F.explode(F.when(first_year <= last_year, F.sequence(first_year, last_year))),
    )

    interpolated = start_value + (F.col("end_value") - start_value) * (year - start) / (
        end - start
    )
    value = F.when((year == start) | end.isNull(), start_value).otherwise(interpolated)
    origin = (
        F.when(year == start, OBSERVED)
        .when(end.isNull(), "carried")
        .otherwise("interpolated")
    )
    return cells.select(*OBSERVATION_KEY, value.alias("value"), origin.alias("origin"))


# With one value held out, the two middle values of the rest are at these sorted positions, or one position higher.
_MEDIAN_NEIGHBOUR_POSITIONS = {
    "low": lambda size: F.floor(size / 2) - 1,
    "after_low": lambda size: F.floor(size / 2),
    "high": lambda size: F.floor((size - 1) / 2),
    "after_high": lambda size: F.floor((size + 1) / 2),
}


def _leave_one_out_error(neighbours_col: str) -> Column:
    """Return the absolute difference between a row's value and the median of the other values in its group."""
    value = F.col("value")
    neighbours = F.col(neighbours_col)
    low, high = (
        F.when(value > neighbours[name], neighbours[name]).otherwise(
            neighbours[f"after_{name}"]
        )
        for name in ("low", "high")
    )
    return F.abs(value - (low + high) / 2)


def backtest_imputation(panel: DataFrame) -> DataFrame:
    """Compute the leave-one-out errors of series-median and year-median imputation per indicator.

    Four order statistics around a group's median determine every leave-one-out median, so nothing is refitted.
    """
    cells = filter_finite_cells(panel)
    year_stats = order_statistics(
        cells, INDICATOR_YEAR_KEY, "value", _MEDIAN_NEIGHBOUR_POSITIONS
    ).filter("size > 1")
    year_stats = materialise_if_large(
        year_stats.select(
            *INDICATOR_YEAR_KEY, F.struct(*_MEDIAN_NEIGHBOUR_POSITIONS).alias("of_year")
        )
    )

    series = cells.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("value", "year"))).alias("cells")
    )
    size = F.size("cells")
    neighbours = [
        F.get("cells", index_fn(size).cast("int"))["value"].alias(name)
        for name, index_fn in _MEDIAN_NEIGHBOUR_POSITIONS.items()
    ]
    series = series.filter(size > 1).withColumn("of_series", F.struct(*neighbours))

    holdout_cells = skew_join(
        series.select(*SERIES_KEY, "of_series", F.inline("cells")),
        year_stats,
        INDICATOR_YEAR_KEY,
    )
    return holdout_cells.groupBy(*INDICATOR_KEY).agg(
        F.count("*").alias("tested"),
        F.avg(_leave_one_out_error("of_series")).alias("series_error"),
        F.avg(_leave_one_out_error("of_year")).alias("year_error"),
        F.max(_leave_one_out_error("of_series")).alias("worst_series_error"),
    )


def compare_imputed_ranks(panel: DataFrame) -> DataFrame:
    """Compare each series' growth and rank after median imputation with those from observed values only."""
    is_imputed = F.col(ORIGIN) != OBSERVED
    cells = drop_unfilled(impute_panel(panel)).withColumn(
        "observed", F.when(~is_imputed, F.col("value"))
    )
    series = cells.groupBy(*SERIES_KEY).agg(
        first_to_last_growth("value").alias("filled_percent"),
        first_to_last_growth("observed").alias("observed_percent"),
        F.min_by(is_imputed, "year").alias("first_filled"),
        F.max_by(is_imputed, "year").alias("last_filled"),
    )
    for prefix in ("filled", "observed"):
        series = with_rank(
            series, INDICATOR_KEY, F.col(f"{prefix}_percent"), f"{prefix}_rank"
        )
    return series.select(
        *SERIES_KEY,
        "filled_percent",
        "observed_percent",
        "filled_rank",
        "observed_rank",
        (F.col("observed_rank") - F.col("filled_rank")).alias("places_gained"),
        "first_filled",
        "last_filled",
    )


@job
def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the series median, then the year median, and label each value's origin."""
    return impute_panel(Tables(spark, data_dir).panel).withColumnRenamed(
        ORIGIN, "origin"
    )


@job
def regional_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute series that a country never reported with the regional median, falling back to the global median."""
    tables = Tables(spark, data_dir)
    return impute_by_region(tables.panel, tables.profiles)


@job
def interpolated_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free yearly panel using linear interpolation and forward fill instead of median imputation."""
    return interpolate(Tables(spark, data_dir).panel)


@job
def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of both median imputation methods using leave-one-out validation."""
    return backtest_imputation(Tables(spark, data_dir).panel)


@job
def imputation_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much imputed endpoints shift each country's rank on the catalog's indicators."""
    tables = Tables(spark, data_dir)
    return compare_imputed_ranks(filter_indicators(tables.panel, tables.catalog))
