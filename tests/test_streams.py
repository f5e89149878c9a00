"""Check that every stream matches its batch result despite out-of-order input and restarts."""

import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sql_of,
    stopping_before,
)
from yearbook.cli import STREAMS
from yearbook.jobs import all_jobs
from yearbook.operators.clean import typed_observations
from yearbook.operators.growth import rank_observations
from yearbook.operators.revisions import invalid_revisions
from yearbook.sources.batch_table import BatchTable
from yearbook.sources.scratch import scratch_step
from yearbook.sources.tables import Tables, as_extract

# The last table each stream writes. Failing before that write leaves a micro-batch partially applied.
FINAL_OUTPUT_TABLES = {
    "extract_ingest": "totals/batch",
    "extract_ranking": "ranking/batch",
    "revision_upsert": "cells/batch",
    "growth_monitor": "series/batch",
    "revision_activity": "days/batch",
    "revision_alerts": "alerts/batch",
    "report_requests": "answers/batch",
}


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def open_stream(spark, odd_dir, tmp_path):
    return lambda name: STREAMS[name](Tables(spark, odd_dir), str(tmp_path / "store"))


def write_feed_batches(
    data_dir: str, table_name: str, feed_dir, batch_ids: list[int]
) -> None:
    """Split a table into three batches and write the selected ones. Random row order spreads duplicates across them."""
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(5).sample(
        range(len(source_table)), len(source_table)
    )
    for batch_id in batch_ids:
        pq.write_table(
            source_table.take(shuffled_indices[batch_id::3]),
            feed_dir / f"{batch_id}.parquet",
        )


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_stream_resumes_without_data_loss_or_duplicates(
    odd_dir, feed, open_stream, name
):
    stream = open_stream(name)
    write_feed_batches(odd_dir, stream.source, feed, [0, 1])
    with stopping_before(f"{FINAL_OUTPUT_TABLES[name]}-000000001"):
        stream.catch_up(str(feed), files_per_batch=1)

    write_feed_batches(odd_dir, stream.source, feed, [2])
    result = open_stream(name).catch_up(str(feed), files_per_batch=1)
    assert_matches_sql(result, sql_of(all_jobs()[f"stream_{name}"]), odd_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_interrupted_backfill_resumes_and_live_stream_reuses_its_store(
    spark, odd_dir, feed, open_stream, tmp_path, name
):
    job = all_jobs()[f"stream_{name}"]
    source = open_stream(name).source
    archive_dir = str(shutil.copytree(odd_dir, tmp_path / "tables"))
    store_dir = str(tmp_path / "store")
    rows = pq.read_table(f"{odd_dir}/{source}.parquet")
    archived_rows = rows[: len(rows) * 3 // 4]
    live_rows = rows[len(rows) * 3 // 4 :]
    pq.write_table(archived_rows, f"{archive_dir}/{source}.parquet")
    with scratch_step(spark), stopping_before(f"{FINAL_OUTPUT_TABLES[name]}-000000001"):
        job(spark, archive_dir, store_dir)
    with scratch_step(spark):
        assert_matches_sql(job(spark, archive_dir, store_dir), sql_of(job), archive_dir)

    # The live file's mtime is much older than the archive's. For deduplicated sources, it also replays archived rows.
    duplicate_rows = archived_rows[: 0 if source == "indicator_long" else 9]
    pq.write_table(pa.concat_tables([live_rows, duplicate_rows]), feed / "live.parquet")
    os.utime(feed / "live.parquet", (10**9, 10**9))
    assert_matches_sql(open_stream(name).catch_up(str(feed)), sql_of(job), odd_dir)
    assert_matches_sql(job(spark, archive_dir, store_dir), sql_of(job), odd_dir)


@pytest.mark.parametrize(
    "name", ["extract_ranking", "growth_monitor", "revision_alerts"]
)
def test_single_row_batch_reads_one_partition(
    spark, odd_dir, feed, open_stream, monkeypatch, name
):
    tables = Tables(spark, odd_dir)
    stream = open_stream(name)
    existing_row = (
        stream.backfill(tables, batches=1).filter("length(country_name) > 4").first()
    )
    rows = pq.read_table(f"{odd_dir}/{stream.source}.parquet")
    overrides = {
        "row_id": -1,
        "year_text": "2010",
        "revision_id": -1,
        "obs_year": 2010,
        "obs_value": 1,
        "change_kind": "set",
    }
    overrides |= {
        "country_name": existing_row.country_name,
        "indicator_code": existing_row.indicator_code,
    }
    pq.write_table(
        pa.Table.from_pylist([rows.to_pylist()[0] | overrides], rows.schema),
        feed / "one.parquet",
    )

    partitions, original_read = set(), BatchTable.read

    def read_and_track_partitions(table, *args):
        df = original_read(table, *args)
        partitions.update(path.split("/")[-2] for path in df.inputFiles())
        return df

    monkeypatch.setattr(BatchTable, "read", read_and_track_partitions)
    stream.start(str(feed)).awaitTermination()
    assert len(partitions) == 1 and partitions.pop().startswith("bucket=")


def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, odd_dir, feed, open_stream, tmp_path
):
    write_feed_batches(odd_dir, "panel_revisions", feed, [0, 1])
    open_stream("revision_upsert").catch_up(str(feed), files_per_batch=1)
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "store" / "checkpoint" / "commits" / commit_file).unlink()

    write_feed_batches(odd_dir, "panel_revisions", feed, [2])
    stream = open_stream("revision_upsert")
    assert_matches_sql(
        stream.catch_up(str(feed)),
        sql_of(all_jobs()["stream_revision_upsert"]),
        odd_dir,
    )
    invalid_df = invalid_revisions(Tables(spark, odd_dir).revisions)
    assert sorted(collect_rows(stream.quarantine.read(), "revision_id")) == sorted(
        set(collect_rows(invalid_df, "revision_id"))
    )


def test_ingest_stores_typed_rows_and_quarantines_raw_rejects(
    spark, odd_dir, open_stream
):
    tables = Tables(spark, odd_dir)
    stream = open_stream("extract_ingest")
    stream.backfill(tables)
    assert stream.accepted.next_number() == 3
    accepted_df = typed_observations(tables.long_extract)
    rejected_df = tables.stored("indicator_long").join(
        accepted_df, "row_id", "left_anti"
    )
    assert_same_rows(collect_rows(stream.accepted.read()), collect_rows(accepted_df))
    assert_same_rows(
        collect_rows(stream.quarantine.read().drop("reason")), collect_rows(rejected_df)
    )


def test_running_stream_updates_ranking_after_each_batch(
    spark, odd_dir, feed, open_stream
):
    original_conf = spark.conf.getAll
    stream = open_stream("extract_ranking")
    query = stream.start(str(feed), interval="200 milliseconds")
    try:
        assert spark.conf.getAll == original_conf
        for batch_id in (0, 1):
            write_feed_batches(odd_dir, stream.source, feed.parent, [batch_id])
            (feed.parent / f"{batch_id}.parquet").rename(feed / f"{batch_id}.parquet")
            query.processAllAvailable()
            received_df = typed_observations(as_extract(spark.read.parquet(str(feed))))
            assert_same_rows(
                collect_rows(stream.result()),
                collect_rows(rank_observations(received_df, stream.catalog, "row_id")),
            )
    finally:
        query.stop()
