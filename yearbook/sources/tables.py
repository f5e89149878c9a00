"""Schemas and readers for the input tables, each stored as a Parquet file or directory in one data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.catalog import Catalog, inline_catalog
from yearbook.operators.clean import mask_missing_tokens
from yearbook.operators.reshape import rename_columns, year_columns
from yearbook.schema import ID_COLUMNS, LABEL, PUBLISHED_YEARS
from yearbook.sources import storage

_ID_FIELDS_DDL = ", ".join(f"{name} string" for name in ID_COLUMNS)
_YEAR_FIELDS_DDL = ", ".join(f"y{year} string" for year in PUBLISHED_YEARS)
_REVISIONS_SCHEMA = (
    "revision_id bigint, country_name string, indicator_code string, obs_year bigint, obs_value double, "
    "change_kind string, issued_at timestamp_ntz, received_at timestamp_ntz"
)
_REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp_ntz, focus_country string, peer_countries array<string>"

SCHEMAS = {
    "indicator_long": f"row_id bigint, {_ID_FIELDS_DDL}, year_text string, value_text string, footnote string",
    "indicator_wide": f"row_id bigint, {_ID_FIELDS_DDL}, {_YEAR_FIELDS_DDL}, footnote string",
    "extract_lines": "file_name string, line_no bigint, line_text string",
    "panel_values": f"{_ID_FIELDS_DDL}, obs_year bigint, obs_value double",
    "panel_revisions": _REVISIONS_SCHEMA,
    "manual_revisions": _REVISIONS_SCHEMA,
    "report_requests": _REQUESTS_SCHEMA,
    "manual_requests": _REQUESTS_SCHEMA,
    "country_profiles": (
        "country_name string, country_code string, region_name string, income_group string, population bigint"
    ),
    "indicator_catalog": f"indicator_code string, {LABEL} string",
    "indicator_specs": (
        "indicator_code string, indicator_name string, topic string, lowest_valid double, "
        "highest_valid double, higher_is_better boolean"
    ),
}

_STORED_TO_PANEL_NAMES = {
    "obs_year": "year",
    "obs_value": "value",
    "year_text": "year",
    "value_text": "value",
    **{f"y{year}": str(year) for year in PUBLISHED_YEARS},
}


def with_panel_names(df: DataFrame) -> DataFrame:
    """Rename a stored table's year and value columns to the names that the operators expect."""
    return rename_columns(df, _STORED_TO_PANEL_NAMES)


def with_stored_year_names(wide_df: DataFrame) -> DataFrame:
    """Rename year columns to their stored form (`2010` to `y2010`), which needs no quoting in SQL."""
    return rename_columns(
        wide_df, {year: f"y{year}" for year in year_columns(wide_df.columns)}
    )


def as_extract(df: DataFrame) -> DataFrame:
    """Prepare a stored raw extract for cleaning by renaming its columns and masking missing-value tokens."""
    return mask_missing_tokens(with_panel_names(df))


class Tables:
    """Reader for the tables in a data directory. Schemas are explicit, so opening a table triggers no Spark job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def stored(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def stored_or_empty(self, name: str) -> DataFrame:
        """Read an optional table, or return an empty DataFrame with its schema if it does not exist."""
        if storage.exists(self.spark, f"{self.data_dir}/{name}.parquet"):
            return self.stored(name)
        return (
            self.spark.range(0)
            .select(F.lit(None).cast(f"struct<{SCHEMAS[name]}>").alias("row"))
            .select("row.*")
        )

    @cached_property
    def long_extract(self) -> DataFrame:
        """Raw strings in long format, one row per observation. `row_id` is the row's position in the extract."""
        return as_extract(self.stored("indicator_long"))

    @cached_property
    def wide_extract(self) -> DataFrame:
        """Raw strings in wide format, one row per series. `row_id` is the row's position in the extract."""
        return as_extract(self.stored("indicator_wide"))

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """The archive of delivered CSV files, one row per line."""
        return self.stored("extract_lines")

    @cached_property
    def panel(self) -> DataFrame:
        """The typed panel, one row per observation. Null, NaN and infinite values count as missing."""
        return with_panel_names(self.stored("panel_values"))

    @cached_property
    def revisions(self) -> DataFrame:
        """The panel's change feed, including duplicate and invalid rows."""
        return with_panel_names(self.stored("panel_revisions"))

    @cached_property
    def requests(self) -> DataFrame:
        """Requests to compare a country with its peers, including resubmissions."""
        return self.stored("report_requests")

    @cached_property
    def profiles(self) -> DataFrame:
        """The country dimension table, one row per country name."""
        return self.stored("country_profiles")

    @cached_property
    def specs(self) -> DataFrame:
        """The topic, valid range and direction of each indicator, one row per indicator code."""
        return self.stored("indicator_specs")

    @cached_property
    def catalog(self) -> Catalog:
        """The indicators selected for reports, with their labels."""
        return inline_catalog(self.stored("indicator_catalog"))
