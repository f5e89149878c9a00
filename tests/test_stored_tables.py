"""Test the persisted output, failure recovery and idempotency of batch jobs."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    stopping_before,
)
from yearbook.plans import quality, reports, revisions
from yearbook.plans.revisions_sql import RANKING_REFRESH, REVISION_MERGE
from yearbook.schema import OBSERVATION_KEY
from yearbook.sources.batch_table import BatchTable, BucketSpec
from yearbook.sources.scratch import (
    CHECKPOINT_DIR,
    checkpoint_in_order,
    materialize,
    scratch_path,
    scratch_step,
)
from yearbook.sources.tables import Tables


def test_batches_are_merged_and_compacted_idempotently(spark, tmp_path):
    def open_table() -> BatchTable:
        return BatchTable(
            spark,
            str(tmp_path),
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
            3,
        )

    assert not open_table().exists()
    for batch_id in (0, 1, 1, 2, 0, 3, 2):
        open_table().append(
            batch_id, spark.range(batch_id + 1).selectExpr("id", "1L AS n")
        )
    merged_df = open_table().read()
    assert sorted(collect_rows(merged_df)) == [(0, 4), (1, 3), (2, 2), (3, 1)]
    assert {path.split("/")[-2] for path in merged_df.inputFiles()} == {
        "snapshot-000000002",
        "batch-000000003",
    }


def test_appended_batches_are_compacted_into_progressively_larger_runs(spark, tmp_path):
    buckets = BucketSpec(["id"], 3)
    for batch_id in range(7):
        table = BatchTable(spark, str(tmp_path), compact_after=2, buckets=buckets)
        table.append(batch_id, spark.range(batch_id))
        assert (
            table.read().count() == sum(range(batch_id + 1))
            and table.read([]).isEmpty()
        )
    dir_names = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert dir_names == {
        "run-000000000-000000003",
        "run-000000004-000000005",
        "batch-000000006",
    }
    pruned_df = table.read(buckets.touched_by(spark.range(1)))
    assert (
        pruned_df.filter("id = 0").count() == 6
        and pruned_df.count() < table.read().count()
    )


def test_checkpoint_in_order_leaves_checkpoint_dir_unset(spark):
    sc = spark.sparkContext
    original_dir = sc.getCheckpointDir()
    sc.setCheckpointDir(None)
    try:
        assert (
            checkpoint_in_order(spark.range(3)).count() == 3
            and sc.getCheckpointDir() is None
        )
    finally:
        sc.setCheckpointDir(original_dir)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(checkpoint_dir).path in materialize(spark.range(3)).inputFiles()[0]


def test_scratch_step_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_step(spark):
        step_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert step_file.exists()
    assert not step_file.exists()
    assert materialize(outer_df).count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(cluster_session, "table")


def test_merges_are_order_independent_idempotent_and_resumable(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    first_batch, second_batch, third_batch = revisions.split_by_arrival_time(
        tables.revisions, 3
    )
    panel = revisions.RevisedPanel(spark, str(tmp_path))
    panel.start_from(tables.panel)
    panel.merge(third_batch)
    committed_rows = collect_rows(panel.read())
    with stopping_before("changes/batch-000000001"):
        panel.merge(first_batch)

    panel = revisions.RevisedPanel(spark, str(tmp_path))
    panel.start_from(tables.panel)
    assert_same_rows(collect_rows(panel.read()), committed_rows)
    for batch in (first_batch, second_batch, third_batch, first_batch):
        panel.merge(batch)
    assert_matches_sql(panel.read(), REVISION_MERGE, odd_dir)

    is_valid = "change_kind IN ('set', 'withdraw') AND country_name || indicator_code || year IS NOT NULL"
    invalid_ids = (
        tables.revisions.filter(f"({is_valid}) IS NOT TRUE")
        .select("revision_id")
        .distinct()
    )
    assert sorted(collect_rows(panel.quarantine.read(), "revision_id")) == sorted(
        collect_rows(invalid_ids)
    )


def test_incremental_refresh_matches_full_recompute_and_rerun_is_noop(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    ranking = revisions.StoredRanking(str(tmp_path), tables.panel, tables.catalog)
    ranking.refresh(tables.revisions.filter("received_at < '2017-04-01'"))
    assert_matches_sql(
        revisions.ranking_refresh(spark, odd_dir, str(tmp_path)),
        RANKING_REFRESH,
        odd_dir,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert_matches_sql(
        revisions.ranking_refresh(spark, odd_dir, str(tmp_path)),
        RANKING_REFRESH,
        odd_dir,
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_rerunning_quarter_overwrites_only_its_partition(spark, odd_dir, tmp_path):
    vintages = revisions.ranking_by_vintage(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    revisions.ranking_by_vintage(
        spark, odd_dir, str(tmp_path), quarters=[date(2017, 4, 1)]
    )
    changed_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
        if "part-" in path.name
    }
    assert changed_partitions == {"quarter_start=2017-04-01"}
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path)), *vintages.columns),
        collect_rows(vintages),
    )


def test_validation_writes_each_row_to_exactly_one_table(spark, odd_dir, tmp_path):
    violations = quality.panel_validation(spark, odd_dir, str(tmp_path))
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("valid", "quarantine")
    )
    input_keys = collect_rows(Tables(spark, odd_dir).panel, *OBSERVATION_KEY)
    assert sorted(
        collect_rows(valid_df, *OBSERVATION_KEY)
        + collect_rows(quarantine_df, *OBSERVATION_KEY)
    ) == sorted(input_keys)
    assert (
        sum(len(rules) for (rules,) in collect_rows(quarantine_df, "rules"))
        == violations.agg(F.sum("cells")).first()[0]
    )


def test_rejected_rows_keep_their_raw_fields(spark, odd_dir, tmp_path):
    rejected_df = quality.rejected_rows(spark, odd_dir, str(tmp_path))
    raw_df = Tables(spark, odd_dir).stored("indicator_long")
    quarantine_df = spark.read.parquet(str(tmp_path))
    assert quarantine_df.columns == [*raw_df.columns, "reason", "kept_row_id"]
    assert_same_rows(
        collect_rows(quarantine_df, *raw_df.columns),
        collect_rows(raw_df.join(rejected_df, "row_id", "left_semi")),
    )
    reasons = {reason for (reason,) in collect_rows(rejected_df, "reason")}
    assert reasons == {
        "empty_row",
        "no_country",
        "no_indicator",
        "bad_year",
        "unfilled",
        "duplicate",
    }


def test_briefs_are_written_as_json_records(spark, odd_dir, tmp_path):
    briefs = reports.report_briefs(spark, odd_dir, str(tmp_path))
    records = [
        json.loads(line)
        for part in tmp_path.glob("part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert sorted(records, key=lambda brief: brief["request_id"]) == [
        row.asDict() for row in sorted(briefs.collect())
    ]
