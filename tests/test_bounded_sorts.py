"""Test that per-task sort size stays bounded regardless of compression ratio. All tables are synthetic."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    force_large_data_paths,
    assert_matches_sql,
    configured,
    read_csv_parts,
    collect_rows,
    sql_of,
    write_parquet_table,
)
from yearbook.operators import growth
from yearbook.operators.clean import dedup_keep_first
from yearbook.plans import exports, extracts, steps
from yearbook.sources.scratch import scratch_path, scratch_step
from yearbook.sources.tables import Tables

ROWS, TEXT_BYTES, SORT_BYTES = 1200, 1000, 100_000
# Allow headroom because range and hash partitioning only approximately balance rows.
MAX_ROWS_PER_PART = 2 * SORT_BYTES // TEXT_BYTES
CELLS = [
    (f"C{row // 10:03}", "c", "n" * TEXT_BYTES, "X", 2000 + row % 10, row + 1.0)
    for row in range(ROWS)
]


@pytest.fixture
def repetitive_dir(spark, tmp_path):
    """Write tables that compress to a few kilobytes but need more tasks than the session has shuffle partitions."""
    observations = [
        (row_id, *map(str, cell), None) for row_id, cell in enumerate(CELLS)
    ]
    write_parquet_table(
        tmp_path / "indicator_long.parquet", "indicator_long", reversed(observations)
    )
    write_parquet_table(
        tmp_path / "panel_values.parquet", "panel_values", reversed(CELLS)
    )
    write_parquet_table(
        tmp_path / "indicator_catalog.parquet", "indicator_catalog", [("X", "x")]
    )
    with force_large_data_paths(spark, slice_rows=ROWS), configured(
        spark, {"spark.yearbook.sortBytes": SORT_BYTES}
    ):
        yield str(tmp_path)


def count_rows_in_largest_part(directory) -> int:
    return max(
        len(part_file.read_text().splitlines()) - 1
        for part_file in Path(directory).glob("part-*")
    )


def test_restore_extract_writes_ordered_bounded_part_files(spark, repetitive_dir):
    extract_dir = Path(
        urlparse(
            extracts.restore_extract(Tables(spark, repetitive_dir), "indicator_long")
        ).path
    )
    assert count_rows_in_largest_part(extract_dir) <= MAX_ROWS_PER_PART
    assert read_csv_parts(extract_dir)[1] == [[*map(str, cell), ""] for cell in CELLS]


@pytest.mark.parametrize(
    "job", [steps.rename_columns, steps.scan_csv, extracts.long_csv_to_ranking]
)
def test_extract_jobs_read_all_bounded_part_files(spark, repetitive_dir, job):
    with scratch_step(spark):
        assert_matches_sql(job(spark, repetitive_dir), sql_of(job), repetitive_dir)
        (extract_dir,) = Path(urlparse(scratch_path(spark, "next")).path).parent.glob(
            "indicator_long-*"
        )
        assert count_rows_in_largest_part(extract_dir) <= MAX_ROWS_PER_PART


@pytest.mark.parametrize("settings", [{}, {"spark.sql.files.maxPartitionBytes": "16m"}])
def test_stored_extract_is_read_in_bounded_partitions(
    spark, repetitive_dir, monkeypatch, settings
):
    path = f"{repetitive_dir}/indicator_long.parquet"
    original_stored = Tables.stored
    pq.write_table(pq.read_table(path), path, row_group_size=20)
    partition_id = F.spark_partition_id().cast("string")
    monkeypatch.setattr(
        Tables,
        "stored",
        lambda tables, name: original_stored(tables, name).withColumn(
            "footnote", partition_id
        ),
    )
    with configured(spark, settings):
        original_conf = spark.conf.getAll
        rows = collect_rows(steps.scan_csv(spark, repetitive_dir))
        assert spark.conf.getAll == original_conf
    partition_ids = [row[-1] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) <= MAX_ROWS_PER_PART
    assert sorted(row[:-1] for row in rows) == [tuple(map(str, cell)) for cell in CELLS]


def test_ranking_computes_series_endpoints_in_bounded_partitions(spark, repetitive_dir):
    long_name_rows = [
        (row_id, cell[0].ljust(TEXT_BYTES, "c"), *map(str, cell[1:]), None)
        for row_id, cell in enumerate(CELLS)
    ]
    write_parquet_table(
        Path(repetitive_dir, "indicator_long.parquet"), "indicator_long", long_name_rows
    )
    job = extracts.long_csv_to_ranking
    single_core_conf = {"spark.sql.files.minPartitionNum": 1}
    endpoints_patch = mock.patch.object(
        growth, "series_endpoints", wraps=growth.series_endpoints
    )
    with configured(spark, single_core_conf), endpoints_patch as endpoints_spy:
        assert_matches_sql(job(spark, repetitive_dir), sql_of(job), repetitive_dir)
        partition_counts = collect_rows(
            endpoints_spy.call_args.args[0].groupBy(F.spark_partition_id()).count()
        )
    assert max(row_count for _, row_count in partition_counts) <= MAX_ROWS_PER_PART


def test_sorted_export_writes_bounded_part_files(spark, repetitive_dir, tmp_path):
    exported_df = exports.sorted_panel_export(spark, repetitive_dir, f"{tmp_path}/out")
    assert count_rows_in_largest_part(tmp_path / "out") <= MAX_ROWS_PER_PART
    assert read_csv_parts(tmp_path / "out")[1] == [
        list(map(str, cell)) for cell in CELLS
    ]
    assert sorted(collect_rows(exported_df)) == [
        (row_number, *cell) for row_number, cell in enumerate(CELLS, 1)
    ]


def test_dedup_runs_in_bounded_partitions(spark, repetitive_dir):
    rows = collect_rows(
        extracts.clean_long_panel(spark, repetitive_dir).withColumn(
            "task", F.spark_partition_id()
        )
    )
    partition_ids = [row[-1] for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) <= MAX_ROWS_PER_PART
    assert sorted(row[:-1] for row in rows) == [(*cell, None) for cell in CELLS]


def test_dedup_salts_hot_keys_and_keeps_first_row(spark, capsys):
    skewed_df = spark.range(3000).selectExpr(
        "-id AS place", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )
    with force_large_data_paths(spark, slice_rows=50), configured(
        spark, {"spark.yearbook.sortBytes": 10_000}
    ):
        deduped_df = dedup_keep_first(skewed_df, ["key"], "place")
        deduped_df.explain()
        assert sorted(collect_rows(deduped_df)) == [
            (-2999, None),
            (-2998, -1),
            *((-key, key) for key in range(2997, -1, -3)),
        ]
    assert "_salt" in capsys.readouterr().out
