"""Read and write CSV extracts, each a single file or a directory of part files with the same header."""

import csv
import io
from collections import Counter
from collections.abc import Collection
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.cells import MISSING_TOKENS, evaluate_once
from yearbook.functions.records import BYTE_ORDER_MARK, split_fields_lenient
from yearbook.operators.clean import mask_missing
from yearbook.operators.reshape import rename_columns
from yearbook.schema import INPUT_ORDER, SOURCE_HEADERS
from yearbook.sources import storage
from yearbook.sources.csv_records import CsvRecords
from yearbook.sources.scratch import write_table

TOO_MANY_FIELDS = "too_many_fields"

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _parse_first_records(text: str) -> list[list[str]]:
    return list(islice(filter(None, csv.reader(io.StringIO(text, newline=""))), 2))


class CsvExtract:
    """A UTF-8 CSV extract with a `header`, read in parallel with the same parsing rules at any size.

    Line endings are LF or CRLF, or CR throughout. Empty lines are skipped, and quoting follows Python's `csv` module.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = CsvRecords(spark, path)
        headers = map(_parse_first_records, self._files.headers())
        # If a single line parses as multiple records, the file uses CR line endings.
        if len(first_records := next(headers, [])) > 1:
            self._files = CsvRecords(spark, path, line_end="\r")
            headers = map(_parse_first_records, self._files.headers())
        if not first_records:
            raise ValueError(f"No header in {path}")
        self.header = first_records[0]
        if any(other != [self.header] for other in headers):
            raise ValueError(f"The parts of {path} differ in their header")
        counts = Counter(name.lower() for name in self.header if name)
        if duplicates := sorted(
            {name for name in self.header if counts[name.lower()] > 1}
        ):
            raise ValueError(f"Repeated header in {path}: {', '.join(duplicates)}")

    def records(self) -> DataFrame:
        """Return each data record's `fields` and location, with its raw text in `surplus` if it has too many fields."""
        records = self._files.records().filter("NOT is_header")
        malformed_record = F.when(
            F.size("fields") > len(self.header), F.col("record")
        ).alias("surplus")
        parsed = records.withColumn(
            "fields", evaluate_once(split_fields_lenient(F.col("record")))
        )
        return parsed.select("split", "position", "fields", malformed_record)

    def field(self, name: str) -> Column:
        """Return the field of `records` that maps to the panel column `name`."""
        return F.get(
            "fields",
            [SOURCE_HEADERS.get(header, header) for header in self.header].index(name),
        )

    def rows(self, records: DataFrame) -> DataFrame:
        """Expand valid `records` into one string column per header plus `schema.INPUT_ORDER`. Empty fields are null."""
        names = [name or f"_c{index}" for index, name in enumerate(self.header)]
        exprs = ", ".join(
            f"if(get(fields, {index}) = '', NULL, get(fields, {index}))"
            for index in range(len(names))
        )
        # A generator exposes the fields as plain columns, so Spark does not duplicate their expressions downstream.
        df = records.filter("surplus IS NULL").selectExpr(
            f"inline(array(struct({exprs}, position)))"
        )
        return df.toDF(*names, INPUT_ORDER)

    def set_aside(self, records: DataFrame) -> DataFrame:
        """Return the `records` with too many fields, with their start location, rejection reason and raw text."""
        return self._files.located(records.filter("surplus IS NOT NULL")).select(
            "file_name",
            "line_no",
            F.lit(TOO_MANY_FIELDS).alias("reason"),
            F.lit(len(self.header)).cast("bigint").alias("header_fields"),
            F.size("fields").cast("bigint").alias("line_fields"),
            F.col("surplus").alias("line_text"),
        )


def scan_csv(
    spark: SparkSession,
    path: str,
    na_values: Collection[str] = MISSING_TOKENS,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Read a `CsvExtract` as string columns, converting `na_values` to null.

    Adds `schema.INPUT_ORDER`, which orders rows by file name and then position. Rows with more fields than the
    header are never truncated: they are written to `quarantine_dir`, or raise an error if it is not set.
    """
    extract = CsvExtract(spark, path)
    records = extract.records()
    if quarantine_dir is None:
        error_message = F.concat(
            F.lit(f"A row of {path} has too many fields: "),
            F.substring("surplus", 1, 200),
        )
        records = records.withColumn(
            "surplus",
            F.when(F.col("surplus").isNotNull(), F.raise_error(error_message)),
        )
    else:
        storage.require_disjoint_paths(spark, path, quarantine_dir)
        write_table(extract.set_aside(records), quarantine_dir)
    return mask_missing(extract.rows(records), na_values)


def sink_csv(
    df: DataFrame, path: str, single_file: bool = False, bom: bool = False
) -> None:
    """Overwrite the directory `path` with UTF-8 part files, each with a header. Nulls are written as empty fields.

    Read in name order, the part files preserve the order of a sorted `df`. `single_file` coalesces to one partition
    and is intended for reports. `bom` prefixes each file with a byte-order mark for spreadsheet compatibility.
    """
    storage.require_safe_to_overwrite(df.sparkSession, path)
    if bom:
        df = df.toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").options(header=True, lineSep="\n", **_CSV_OPTIONS).csv(
        path
    )


def with_source_headers(df: DataFrame) -> DataFrame:
    """Rename panel columns back to their source file headers."""
    headers = {name: header for header, name in SOURCE_HEADERS.items()}
    return rename_columns(df, {**headers, "footnote": "Footnote"})
