"""Each step of the main pipeline as a standalone job, for inspecting its output on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from yearbook.jobs import job
from yearbook.operators import catalog, clean, growth, impute, reshape
from yearbook.plans.extracts import restore_extract
from yearbook.schema import (
    OBSERVATION_KEY,
    PERCENT_GROWTH,
    ID_COLUMNS,
    INPUT_ORDER,
    PUBLISHED_YEARS,
    SERIES_KEY,
)
from yearbook.sources import csv_files
from yearbook.sources.scratch import scratch_path
from yearbook.sources.tables import Tables, with_panel_names, with_stored_year_names


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.nullify_non_finite(Tables(spark, data_dir).panel).select(
        *OBSERVATION_KEY, "value"
    )


@job
def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long extract's CSV as string columns with the source headers and nulls for missing fields."""
    path = restore_extract(Tables(spark, data_dir), "indicator_long")
    return csv_files.scan_csv(spark, path).drop(INPUT_ORDER)


@job
def sink_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the panel's cells as spreadsheet-compatible CSV, then read the files back and return the result."""
    cells = _cells(spark, data_dir)
    path = output_dir or scratch_path(spark, "cells")
    csv_files.sink_csv(cells, path, bom=True)
    reloaded = (
        csv_files.scan_csv(spark, path, na_values=[""])
        .drop(INPUT_ORDER)
        .fillna("", SERIES_KEY)
    )
    return clean.cast_year(clean.coerce_numeric(reloaded))


@job
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the long extract's source headers to panel column names, leaving other headers unchanged."""
    return reshape.rename_columns(scan_csv(spark, data_dir))


@job
def unpivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide extract's year columns into rows, without cleaning or dropping empty fields."""
    wide = with_panel_names(Tables(spark, data_dir).stored("indicator_wide"))
    return reshape.unpivot_years(wide, ["row_id", *ID_COLUMNS], "year", "value_text")


@job
def pivot_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the panel to one row per series, with a column for each published year."""
    return with_stored_year_names(
        reshape.pivot_years(_cells(spark, data_dir), SERIES_KEY, PUBLISHED_YEARS)
    )


@job
def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the rows of the long extract in which every field is missing."""
    raw = Tables(spark, data_dir).long_extract
    return clean.drop_empty_rows(raw, raw.drop("row_id").columns)


@job
def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the years and values of the long extract as doubles; unparseable values become null."""
    return clean.coerce_numeric(
        Tables(spark, data_dir).long_extract.select("row_id", "year", "value")
    )


@job
def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace of any kind from the ID columns of the long extract."""
    return clean.trim_text(
        Tables(spark, data_dir).long_extract.select("row_id", *ID_COLUMNS)
    )


@job
def cast_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the years of the long extract to integers."""
    return clean.cast_year(
        Tables(spark, data_dir).long_extract.select("row_id", "year")
    )


@job
def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations of the wide extract with a non-null country, indicator and year."""
    parsed = clean.parse_extract(Tables(spark, data_dir).wide_extract, keep=["row_id"])
    return clean.drop_null_keys(parsed).select("row_id", *OBSERVATION_KEY, "value")


@job
def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the long extract's columns and drop rows with null keys, without imputing or deduplicating."""
    return clean.typed_observations(
        Tables(spark, data_dir).long_extract.drop("footnote")
    )


@job
def impute_series_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the typed long extract with the series median."""
    return impute.impute_series_median(
        typed_observations(spark, data_dir).select("row_id", *OBSERVATION_KEY, "value")
    )


@job
def impute_period_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute values still missing after the series median step with the indicator-year median."""
    return impute.impute_period_median(impute_series_median(spark, data_dir))


@job
def drop_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the observations of the long extract that are still null after both imputation steps."""
    return impute.drop_unfilled(impute_period_median(spark, data_dir))


@job
def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the typed long extract by observation key, keeping the first row."""
    return clean.dedup_keep_first(
        typed_observations(spark, data_dir), OBSERVATION_KEY, "row_id"
    )


@job
def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the stored long extract, without a CSV round trip."""
    return clean.clean_panel(
        Tables(spark, data_dir).long_extract.drop("footnote"), order_by="row_id"
    )


@job
def filter_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel's cells to the indicators in the catalog."""
    return catalog.filter_indicators(
        _cells(spark, data_dir), Tables(spark, data_dir).catalog
    )


@job
def label_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the indicator's catalog label to each panel cell, or null if there is none."""
    return catalog.label_indicators(
        _cells(spark, data_dir), Tables(spark, data_dir).catalog
    )


@job
def select_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to the catalog's indicators and add their labels. Missing values are kept as nulls."""
    tables = Tables(spark, data_dir)
    return catalog.select_indicators(
        impute.nullify_non_finite(tables.panel), tables.catalog
    )


@job
def flag_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the first and last finite value of each series, which are used to compute growth."""
    return growth.flag_endpoints(
        impute.filter_finite_cells(Tables(spark, data_dir).panel)
    )


@job
def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series of the panel to its first and last finite values and their years."""
    return growth.series_endpoints(
        impute.filter_finite_cells(Tables(spark, data_dir).panel)
    )


@job
def growth_absolute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute growth of each series as its last value minus its first."""
    return growth.with_absolute_growth(series_endpoints(spark, data_dir))


@job
def growth_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of each series as a percentage of its first value."""
    return growth.growth_percent(series_endpoints(spark, data_dir))


@job
def rank_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the percent growth of each series within its indicator."""
    return growth.rank_growth(
        growth_percent(spark, data_dir).select(*SERIES_KEY, PERCENT_GROWTH)
    )


@job
def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the panel's cells by indicator, country and year."""
    return growth.sort_panel(_cells(spark, data_dir))


@job
def sort_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the ranked series by indicator, rank (nulls last) and country."""
    return growth.sort_ranking(rank_growth(spark, data_dir))


@job
def preview_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the sorted ranking across all indicators."""
    return growth.preview_ranking(rank_growth(spark, data_dir))
