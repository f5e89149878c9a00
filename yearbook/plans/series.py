"""Time series analysis jobs. Each job shuffles once, on the series key."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from yearbook.functions.measures import growth_class, is_finite, percent_change
from yearbook.jobs import job
from yearbook.operators.growth import flag_endpoints
from yearbook.operators.impute import filter_finite_cells
from yearbook.operators.quantiles import with_window_median
from yearbook.schema import OBSERVATION_KEY, SERIES_KEY
from yearbook.sources.tables import Tables

# The median absolute deviation (MAD) of a standard normal variable; it makes scores comparable to z-scores.
MODIFIED_Z_SCALE = 0.6745


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("year")


def _previous(column: str) -> Column:
    return F.lag(column).over(_series_window())


def find_gaps(panel: DataFrame) -> DataFrame:
    """Find runs of missing years between two finite values; `listed_years` counts the gap years that have a row."""
    numbered = panel.select(
        *OBSERVATION_KEY, "value", F.row_number().over(_series_window()).alias("place")
    )
    gaps = numbered.filter(is_finite(F.col("value"))).select(
        *SERIES_KEY,
        (_previous("year") + 1).alias("gap_start"),
        (F.col("year") - 1).alias("gap_end"),
        (F.col("year") - _previous("year") - 1).alias("gap_years"),
        (F.col("place") - _previous("place") - 1).cast("bigint").alias("listed_years"),
        _previous("value").alias("value_before"),
        F.col("value").alias("value_after"),
    )
    return gaps.filter("gap_years > 0")


def find_outliers(
    panel: DataFrame, threshold: float = 3.5, min_values: int = 5
) -> DataFrame:
    """Return the values whose absolute modified z-score within their series exceeds `threshold`."""
    deviation = F.col("value") - F.col("series_median")
    cells = flag_endpoints(filter_finite_cells(panel)).withColumn(
        "values", F.count("*").over(Window.partitionBy(*SERIES_KEY))
    )
    with_median = with_window_median(
        cells, SERIES_KEY, "value", "series_median"
    ).filter(F.col("values") >= min_values)
    with_mad = with_window_median(
        with_median.withColumn("distance", F.abs(deviation)),
        SERIES_KEY,
        "distance",
        "spread",
    )
    scored = with_mad.withColumn(
        "score", F.try_divide(MODIFIED_Z_SCALE * deviation, "spread")
    )
    is_endpoint = (F.col("is_first") | F.col("is_last")).alias("is_endpoint")
    return scored.filter(F.abs("score") > threshold).select(
        *OBSERVATION_KEY, "value", "series_median", "score", is_endpoint
    )


def compute_year_over_year_changes(
    panel: DataFrame, window_years: int = 5
) -> DataFrame:
    """Compute each finite value's change from the previous one and a moving average over `window_years` calendar years."""
    return filter_finite_cells(panel).select(
        "*",
        _previous("year").alias("previous_year"),
        (F.col("value") - _previous("value")).alias("change"),
        percent_change(_previous("value"), F.col("value")).alias("change_percent"),
        F.avg("value")
        .over(_series_window().rangeBetween(1 - window_years, 0))
        .alias("moving_mean"),
    )


def find_growth_spells(panel: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find runs of at least `min_steps` consecutive year-over-year changes in the same growth class."""
    steps = (
        filter_finite_cells(panel)
        .withColumns({"from_year": _previous("year"), "from_value": _previous("value")})
        .filter((F.col("from_year") + 1 == F.col("year")) & (F.col("from_value") != 0))
        .withColumn(
            "growth_class",
            growth_class(percent_change(F.col("from_value"), F.col("value"))),
        )
    )
    # Gaps and islands: the year minus the row number within its class is constant across a run, so it serves as the run ID.
    class_window = Window.partitionBy(*SERIES_KEY, "growth_class").orderBy("year")
    runs = steps.withColumn("run", F.col("year") - F.row_number().over(class_window))
    spells = runs.groupBy(*SERIES_KEY, "growth_class", "run").agg(
        F.min("from_year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.min_by("from_value", "year").alias("start_value"),
        F.max_by("value", "year").alias("end_value"),
    )
    spells = spells.filter(F.col("end_year") - F.col("start_year") >= min_steps)
    return spells.select(
        *SERIES_KEY,
        "start_year",
        "end_year",
        "growth_class",
        "start_value",
        "end_value",
    )


@job
def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where a country stopped reporting an indicator and later resumed."""
    return find_gaps(Tables(spark, data_dir).panel)


@job
def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values far from their series' median, such as unit errors, and flag the endpoints, which distort growth."""
    return find_outliers(Tables(spark, data_dir).panel)


@job
def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' change between successive reported years, with a five-year moving average."""
    return compute_year_over_year_changes(Tables(spark, data_dir).panel)


@job
def growth_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive years in which a series stayed in the same growth class."""
    return find_growth_spells(Tables(spark, data_dir).panel)
