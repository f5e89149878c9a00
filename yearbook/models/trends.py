"""Per-series and cross-country least-squares regressions, computed with Spark aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from yearbook.functions.measures import varies
from yearbook.jobs import job
from yearbook.operators.growth import series_endpoints
from yearbook.operators.impute import filter_finite_cells
from yearbook.schema import (
    OBSERVATION_KEY,
    FIRST_VALUE,
    FIRST_YEAR,
    INDICATOR_KEY,
    LAST_VALUE,
    LAST_YEAR,
    SERIES_KEY,
)
from yearbook.sources.tables import Tables

# Splits are tied if their errors differ by less than this fraction of the series' total sum of squares.
SPLIT_TOLERANCE = 1e-6


def _slope(y: Column | str, x: Column | str) -> Column:
    return F.try_divide(F.covar_pop(y, x), F.var_pop(x))


def forecast_trends(
    panel: DataFrame, horizon: int = 5, min_observations: int = 3
) -> DataFrame:
    """Fit a linear trend to each series' finite values and forecast `horizon` years past the last one."""
    slope = F.when(varies("value"), _slope("value", "year")).otherwise(0.0)
    r_squared = F.when(
        varies("value"), _slope("value", "year") * _slope("year", "value")
    )
    forecast_year = F.max("year") + horizon
    trends = (
        filter_finite_cells(panel)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("observations"),
            slope.alias("slope"),
            r_squared.alias("r_squared"),
            forecast_year.alias("forecast_year"),
            (F.avg("value") + slope * (forecast_year - F.avg("year"))).alias(
                "forecast"
            ),
        )
    )
    return trends.filter(F.col("observations") >= min_observations)


def _fit_line(window: WindowSpec) -> Column:
    """Fit a line over a window and return its row count (`size`), `slope` and residual sum of squares (`error`)."""
    size = F.count("*").over(window)
    covariance = F.covar_pop("value", "year").over(window)
    slope = F.try_divide(covariance, F.var_pop("year").over(window))
    error = size * (F.var_pop("value").over(window) - slope * covariance)
    return F.struct(size.alias("size"), slope.alias("slope"), error.alias("error"))


def find_trend_breaks(panel: DataFrame, min_segment_size: int = 5) -> DataFrame:
    """Find the year that best splits each series into two linear segments of at least `min_segment_size` values.

    Ties resolve to the earliest year. Cumulative moments from each end fit both segments of every candidate
    split, so an outlier only affects the precision of its own segment.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    splits = filter_finite_cells(panel).select(
        *OBSERVATION_KEY,
        _fit_line(
            series_window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("early"),
        _fit_line(
            series_window.orderBy(F.desc("year")).rowsBetween(
                Window.unboundedPreceding, 0
            )
        ).alias("late"),
        F.var_pop("value").over(series_window).alias("variance"),
    )
    error = F.col("early.error") + F.col("late.error")
    total_sum_squares = F.col("variance") * (F.col("early.size") + F.col("late.size"))
    return (
        splits.filter(
            (F.least("early.size", "late.size") >= min_segment_size)
            & (F.col("variance") > 0)
        )
        .withColumn("excess", error - F.min(error).over(series_window))
        .filter(F.col("excess") < SPLIT_TOLERANCE * total_sum_squares)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("year").alias("break_year"),
            F.min_by("early.slope", "year").alias("slope_before"),
            F.min_by("late.slope", "year").alias("slope_after"),
        )
    )


def measure_convergence(panel: DataFrame, min_countries: int = 3) -> DataFrame:
    """Measure beta and sigma convergence for each indicator.

    `beta` is the slope of annual log growth on the log initial value; if negative, countries that started lower
    grew faster. The spreads are standard deviations of the log first and last values; a decrease means convergence.
    """
    first = F.col(FIRST_VALUE)
    last = F.col(LAST_VALUE)
    span = F.col(LAST_YEAR) - F.col(FIRST_YEAR)
    series = series_endpoints(filter_finite_cells(panel)).filter(
        (first > 0) & (last > 0) & (span > 0)
    )
    indicators = series.groupBy(*INDICATOR_KEY).agg(
        F.count("*").alias("countries"),
        F.when(varies(first), _slope(F.ln(last / first) / span, F.ln(first))).alias(
            "beta"
        ),
        F.stddev_pop(F.ln(first)).alias("spread_first"),
        F.stddev_pop(F.ln(last)).alias("spread_last"),
    )
    return indicators.filter(F.col("countries") >= min_countries)


@job
def series_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' full history and forecast five years ahead."""
    return forecast_trends(Tables(spark, data_dir).panel)


@job
def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the breakpoint of each sufficiently long series and report the slopes before and after it."""
    return find_trend_breaks(Tables(spark, data_dir).panel)


@job
def growth_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test per indicator whether countries that started lower grew faster, and whether dispersion decreased."""
    return measure_convergence(Tables(spark, data_dir).panel)
