"""The end-to-end ranking pipeline: read a CSV extract, clean it, rank countries by growth and write the ranking."""

import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.cells import trim_whitespace
from yearbook.jobs import job
from yearbook.operators.catalog import DEFAULT_CATALOG, Catalog, inline_catalog
from yearbook.operators.clean import (
    clean_panel,
    coerce_numeric,
    mask_missing_tokens,
    require_columns,
    typed_observations,
)
from yearbook.operators.growth import rank_observations, sort_ranking
from yearbook.operators.sizing import sort_for_write
from yearbook.schema import (
    FIRST_YEAR,
    INPUT_ORDER,
    LAST_YEAR,
    GROWTH_RANK,
    RANKING_COLUMNS,
    RANKING_MEASURES,
    SERIES_KEY,
)
from yearbook.sources import storage
from yearbook.sources.csv_files import (
    CsvExtract,
    scan_csv,
    sink_csv,
    with_source_headers,
)
from yearbook.sources.scratch import (
    checkpoint_in_order,
    materialize,
    scratch_path,
    write_table,
)
from yearbook.sources.tables import Tables, with_panel_names

log = logging.getLogger(__name__)


def publish_ranking(
    ranking: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Overwrite `path` with the sorted ranking as spreadsheet-compatible CSV, and return the rows written.

    The ranking is checkpointed before the write, so a failed computation leaves the existing output intact.
    """
    sorted_df = checkpoint_in_order(sort_ranking(ranking))
    sink_csv(sorted_df, path, single_file, bom=True)
    return sorted_df


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read a published ranking and restore its original column types."""
    ranking = (
        scan_csv(spark, path, na_values=[""])
        .select(*RANKING_COLUMNS)
        .fillna("", SERIES_KEY)
    )
    integer_cols = {
        name: F.col(name).cast("bigint")
        for name in (FIRST_YEAR, LAST_YEAR, GROWTH_RANK)
    }
    return coerce_numeric(ranking, RANKING_MEASURES).withColumns(integer_cols)


class SharedExtract:
    """Caches records from the CSV at `path`, so pipeline runs that need the same records share a single scan."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._records: dict[frozenset[str] | None, DataFrame] = {}

    @cached_property
    def csv(self) -> CsvExtract:
        """The CSV extract, with its header validated against the required columns."""
        extract = CsvExtract(self.spark, self.path)
        require_columns(extract.header)
        return extract

    def chosen_or_surplus(self, catalog: Catalog, null_text: str | None) -> DataFrame:
        """Return the records, prefiltered where possible to catalog indicators and rows to be quarantined."""
        codes = (
            frozenset(catalog)
            if isinstance(catalog, Mapping) and null_text not in catalog
            else None
        )
        if codes not in self._records:
            records = self.csv.records()
            if codes is not None:
                in_catalog = trim_whitespace(self.csv.field("indicator_code")).isin(
                    *catalog
                )
                records = records.filter(F.col("surplus").isNotNull() | in_catalog)
            self._records[codes] = materialize(records)
        return self._records[codes]


def run_pipeline(
    spark: SparkSession,
    src: str | SharedExtract,
    dst: str,
    catalog: Catalog = DEFAULT_CATALOG,
    single_file: bool = False,
    null_text: str | None = None,
) -> DataFrame:
    """Rank the catalog's indicators from the wide or long CSV at `src`, and publish the ranking at `dst`.

    Rows without a country or indicator are dropped, unless `null_text` provides a placeholder such as `nan`.
    Rows with more fields than the header are not ranked. Any such rows are quarantined in `dst/_set_aside`.
    To rank one file in several ways without rereading it, pass the same `SharedExtract` to every run.
    """
    source = src if isinstance(src, SharedExtract) else SharedExtract(spark, src)
    storage.require_disjoint_paths(spark, source.path, dst)
    extract = source.csv
    catalog = inline_catalog(catalog)
    records = source.chosen_or_surplus(catalog, null_text)
    observations = typed_observations(
        mask_missing_tokens(extract.rows(records)), [INPUT_ORDER], null_text
    )
    ranking = publish_ranking(
        rank_observations(observations, catalog, INPUT_ORDER), dst, single_file
    )
    if malformed_count := records.filter("surplus IS NOT NULL").count():
        write_table(extract.set_aside(records), f"{dst}/_set_aside")
        log.warning(
            "%d rows of %s have too many fields; see %s/_set_aside",
            malformed_count,
            source.path,
            dst,
        )
    return ranking


def load_panel(
    spark: SparkSession,
    src: str,
    null_text: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Load the wide or long CSV at `src` as a clean panel of all indicators. See `clean_panel` and `scan_csv`."""
    return clean_panel(
        mask_missing_tokens(scan_csv(spark, src, (), quarantine_dir)),
        null_text=null_text,
    )


def restore_extract(tables: Tables, table_name: str) -> str:
    """Write a stored raw extract back to its original CSV format, and return the path."""
    path = scratch_path(tables.spark, table_name)
    sorted_df = sort_for_write(
        with_panel_names(tables.stored(table_name)), "row_id"
    ).drop("row_id")
    sink_csv(with_source_headers(sorted_df), path)
    return path


@job
def wide_csv_to_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ranking pipeline on the CSV of the stored wide extract (one column per year)."""
    tables = Tables(spark, data_dir)
    source = restore_extract(tables, "indicator_wide")
    return run_pipeline(
        spark, source, output_dir or scratch_path(spark, "ranking"), tables.catalog
    )


@job
def long_csv_to_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ranking pipeline on the CSV of the stored long extract (one row per observation)."""
    tables = Tables(spark, data_dir)
    source = restore_extract(tables, "indicator_long")
    return run_pipeline(
        spark, source, output_dir or scratch_path(spark, "ranking"), tables.catalog
    )


@job
def clean_wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the wide extract's CSV into a typed panel without missing values or duplicates."""
    return load_panel(spark, restore_extract(Tables(spark, data_dir), "indicator_wide"))


@job
def clean_long_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the long extract's CSV into a typed panel without missing values or duplicates, keeping footnotes."""
    panel = load_panel(
        spark, restore_extract(Tables(spark, data_dir), "indicator_long")
    )
    return panel.withColumnRenamed("Footnote", "footnote")
