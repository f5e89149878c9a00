"""Parse a directory of delivered CSV files, each with its own layout, years and column order.

A file's first line is its header and every other non-empty line is one record. Headers are validated in a single
DataFrame and joined to the lines, so the query plan does not grow with the number of files.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.cells import evaluate_once, null_if_missing
from yearbook.functions.records import (
    BYTE_ORDER_MARK,
    count_fields,
    split_fields,
    unquoted,
)
from yearbook.operators.sizing import broadcast_if_small, materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.schema import ID_COLUMNS, ID_HEADERS, SOURCE_HEADERS
from yearbook.sources.csv_files import TOO_MANY_FIELDS
from yearbook.sources.lines import TextFiles
from yearbook.sources.scratch import materialize

# Sort keys that restore the order of observations in the source files.
FILE_ORDER = ["file_name", "line_no", "field_no"]


def _describe_headers(header_lines: DataFrame) -> DataFrame:
    fields = split_fields(F.regexp_replace("line_text", rf"\A{BYTE_ORDER_MARK}", ""))
    parsed_headers = header_lines.select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.coalesce(F.transform(fields, unquoted), F.array()).alias("names"),
    )

    names = F.col("names")
    indexed_names = F.transform(
        names,
        lambda name, index: F.struct((index + 1).alias("field_no"), name.alias("name")),
    )
    years = F.filter(indexed_names, lambda field: field["name"].rlike(r"\A[0-9]+\z"))
    is_wide = (F.size(years) > 0) & F.array_contains(names, "Indicator Code")
    required_headers = F.when(is_wide, F.lit(ID_HEADERS)).otherwise(
        F.lit(list(SOURCE_HEADERS))
    )
    duplicate_headers = F.filter(
        names,
        lambda name, index: (name != "") & (F.array_position(names, name) <= index),
    )
    positions = [
        F.array_position(names, header).cast("int").alias(name)
        for header, name in SOURCE_HEADERS.items()
    ]
    value_fields = F.when(is_wide, years).otherwise(
        F.filter(indexed_names, lambda field: field["name"] == "Value")
    )
    headers = parsed_headers.select(
        "file_name",
        "header_no",
        F.when(is_wide, "wide").otherwise("long").alias("layout"),
        F.size(names).cast("bigint").alias("column_count"),
        F.size(years).cast("bigint").alias("year_columns"),
        F.array_except(required_headers, names).alias("missing_headers"),
        F.sort_array(F.array_distinct(duplicate_headers)).alias("repeated_headers"),
        F.struct(*positions).alias("places"),
        value_fields.alias("value_fields"),
    )
    rejection_reason = (
        F.when(F.col("column_count") == 0, "malformed header")
        .when(
            F.size("missing_headers") > 0,
            _format_error_message("missing header", "missing_headers"),
        )
        .when(
            F.size("repeated_headers") > 0,
            _format_error_message("repeated header", "repeated_headers"),
        )
    )
    return headers.withColumn("refusal", rejection_reason)


def _format_error_message(prefix: str, headers_col: str) -> Column:
    return F.concat(F.lit(f"{prefix}: "), F.array_join(headers_col, ", "))


class Deliveries:
    """Parser for delivered CSV files, given as DataFrames of `file_name`, `line_no` and `line_text`.

    `headers` has one row per file, with its layout, column positions and rejection reason (`refusal`), if any.
    """

    def __init__(self, lines: DataFrame, header_lines: DataFrame):
        self.lines = lines
        self.headers = materialize(_describe_headers(header_lines))

    @classmethod
    def in_files(
        cls, spark: SparkSession, root: str, paths: Sequence[str] | None = None
    ) -> "Deliveries":
        """Read the file or directory at `root`, or only the given `paths` in it. File names are relative to `root`."""
        files = TextFiles(spark, root, paths)
        return cls(files.numbered(), files.first_lines())

    @classmethod
    def in_archive(cls, lines: DataFrame) -> "Deliveries":
        """Read files from a DataFrame of archived lines. Line numbers need not start at 1."""
        header_keys = materialise_if_large(
            lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
        )
        return cls(
            lines, lines.join(broadcast_if_small(header_keys), ["file_name", "line_no"])
        )

    @cached_property
    def _records(self) -> DataFrame:
        """Non-empty data lines joined to their file's header metadata."""
        records = skew_join(
            self.lines.filter(F.col("line_text") != ""), self.headers, ["file_name"]
        )
        return records.filter(F.col("line_no") > F.col("header_no"))

    def _checked_records(self) -> DataFrame:
        """Return the data lines with their field count (`line_fields`) and a `reason` if they are malformed."""
        num_fields = F.col("line_fields")
        reason = F.when(num_fields.isNull(), "broken_quoting").when(
            num_fields > F.col("column_count"), TOO_MANY_FIELDS
        )
        records = self._records.withColumn(
            "line_fields", evaluate_once(count_fields(F.col("line_text")))
        )
        return records.withColumn("reason", reason)

    def file_report(self) -> DataFrame:
        """Return one row per file with its header metadata, validation status, and data and malformed line counts."""
        line_counts = (
            self._checked_records()
            .groupBy("file_name")
            .agg(
                F.count("*").alias("data_lines"),
                F.count("reason").alias("malformed_lines"),
            )
        )
        is_accepted = F.col("refusal").isNull()
        return self.headers.join(line_counts, "file_name", "left").select(
            "file_name",
            "layout",
            "column_count",
            "year_columns",
            "missing_headers",
            "repeated_headers",
            is_accepted.alias("accepted"),
            F.zeroifnull("data_lines").alias("data_lines"),
            F.when(is_accepted, F.zeroifnull("malformed_lines")).alias(
                "malformed_lines"
            ),
        )

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines of accepted files, with their raw text and rejection reason."""
        lines = self._checked_records().filter(
            F.col("refusal").isNull() & F.col("reason").isNotNull()
        )
        header_fields = F.col("column_count").alias("header_fields")
        return lines.select(
            "file_name", "line_no", "reason", header_fields, "line_fields", "line_text"
        )

    def set_aside(self) -> DataFrame:
        """Return rejected files and the malformed lines of accepted files, each with its rejection reason."""
        files = self.headers.filter(F.col("refusal").isNotNull()).select(
            "file_name", F.col("refusal").alias("reason")
        )
        lines = self.malformed_lines().select(
            "file_name", "line_no", "line_text", "reason"
        )
        return lines.unionByName(files, allowMissingColumns=True)

    def observations(self) -> DataFrame:
        """Return all accepted records as a long-format extract of raw strings, with each value's source location."""

        def get_field(position_col: str) -> Column:
            return unquoted(null_if_missing(F.get("fields", F.col(position_col) - 1)))

        records = self._records.filter(F.col("refusal").isNull())
        records = records.withColumn(
            "fields", evaluate_once(split_fields(F.col("line_text")))
        )
        records = records.filter(F.array_size("fields") <= F.col("column_count"))
        records_with_ids = records.withColumns(
            {name: get_field(f"places.{name}") for name in ID_COLUMNS}
        )
        year = F.when(F.col("layout") == "wide", F.col("name")).otherwise(
            get_field("places.year")
        )
        return records_with_ids.select("*", F.inline("value_fields")).select(
            "file_name",
            "line_no",
            F.col("field_no").cast("bigint"),
            *ID_COLUMNS,
            evaluate_once(year).alias("year"),
            get_field("field_no").alias("value"),
        )
