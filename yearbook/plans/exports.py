"""Export a stored panel as CSV."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.jobs import job
from yearbook.operators.growth import sort_panel
from yearbook.operators.impute import nullify_non_finite
from yearbook.operators.reshape import pivot_years
from yearbook.schema import ID_COLUMNS, PUBLISHED_YEARS, SERIES_KEY
from yearbook.sources.csv_files import sink_csv, with_source_headers
from yearbook.sources.scratch import checkpoint_in_order, materialize, scratch_path
from yearbook.sources.tables import Tables, with_stored_year_names


def export_wide_csv(
    panel: DataFrame, path: str, years: Iterable[int] = PUBLISHED_YEARS
) -> DataFrame:
    """Overwrite `path` with one CSV row per series, in the pipeline's wide input format, and return the rows.

    The country code and indicator name come from the latest year of each series.
    """
    years = list(years)
    wide = pivot_years(
        nullify_non_finite(panel),
        SERIES_KEY,
        years,
        latest=["country_code", "indicator_name"],
    )
    wide = materialize(wide.select(*ID_COLUMNS, *map(str, years)))
    sink_csv(with_source_headers(wide), path)
    return with_stored_year_names(wide)


def export_sorted_csv(panel: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with CSV part files sorted by indicator, country and year; return the rows with positions.

    Sorting takes one range shuffle. `position` is the row number within a partition plus all earlier partitions' rows.
    """
    helper_cols = {
        "_part": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint_in_order(
        sort_panel(nullify_non_finite(panel)).withColumns(helper_cols)
    )
    sink_csv(sorted_df.drop(*helper_cols), path)

    # Collects only one row per part file.
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.max("_serial")).collect()
    )
    offsets, cumulative_rows = {}, 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_rows += row_count
        offsets[partition_id] = cumulative_rows - max_row_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        f"_serial + array({offsets_sql})[_part] AS position", "*"
    ).drop(*helper_cols)


@job
def wide_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel as a CSV with the years 1970 to 2015 as columns."""
    return export_wide_csv(
        Tables(spark, data_dir).panel, output_dir or scratch_path(spark, "wide")
    )


@job
def sorted_panel_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full panel as CSV, sorted by indicator, country and year."""
    return export_sorted_csv(
        Tables(spark, data_dir).panel, output_dir or scratch_path(spark, "sorted")
    )
