"""Test helpers for building small inputs and comparing results."""

import csv
import importlib
import importlib.util
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearbook.settings import SLICE_ROWS, SLICE_VALUES, SMALL_INPUT_BYTES
from yearbook.sources import storage
from yearbook.sources.tables import SCHEMAS

PANEL_SCHEMA = "country_name string, indicator_code string, year bigint, value double"


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = PANEL_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS[table_name]), path)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def read_csv_parts(
    directory: Path, encoding: str = "utf-8"
) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files in filename order without Spark and return their shared header and all records."""
    headers, records = set(), []
    for part_file in sorted(directory.glob("part-*")):
        with part_file.open(encoding=encoding, newline="") as file:
            header, *part_records = csv.reader(file)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_data_paths(spark: SparkSession, slice_rows: int = 6):
    """Force every operator's large-data code path: no input counts as small, and a few rows make a hot key."""
    thresholds = {
        SMALL_INPUT_BYTES.key: -1,
        SLICE_ROWS.key: slice_rows,
        SLICE_VALUES.key: slice_rows,
    }
    return configured(spark, {**thresholds, "spark.sql.autoBroadcastJoinThreshold": -1})


@contextmanager
def stopping_before(commit: str) -> Iterator[None]:
    """Inject and expect a failure after the batch directory `commit` is written but before its commit marker is."""
    original_touch = storage.touch

    def touch_or_fail(spark: SparkSession, path: str) -> None:
        if commit in path:
            raise InterruptedError("stopped by the test")
        original_touch(spark, path)

    with mock.patch.object(storage, "touch", touch_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def parametrize_jobs(
    *jobs: Callable, tables: Sequence[str] = ("sample", "odd")
) -> pytest.MarkDecorator:
    """Parametrize a test over each job and dataset, enabling the `result` and `data_dir` fixtures."""
    cases = [
        pytest.param(job, dataset, id=f"{job.__name__}-{dataset}")
        for dataset in tables
        for job in jobs
    ]
    return pytest.mark.parametrize(("job", "tables"), cases)


def sql_of(job: Callable) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(query).to_arrow_table()


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance / 1000, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-7
) -> None:
    """Assert that rows match, ignoring order and comparing doubles within `tolerance`."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("<")[0]) for field in table.schema]


def as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.column_names, key=lambda name: table[name].type == pa.float64()
    )
    with duckdb.connect() as connection:
        return (
            connection.from_arrow(table)
            .order(", ".join(f'"{name}"' for name in sort_columns))
            .to_arrow_table()
        )


def assert_matches_sql(result: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the output of `query` in DuckDB."""
    actual = as_arrow(result)
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    # On an exact match, skip the slower row-by-row comparison, which tolerates rounding and reports the mismatched row.
    if not _sort_table(actual).equals(_sort_table(expected)):
        assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))
