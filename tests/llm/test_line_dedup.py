import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    lower_ascii,
    get_physical_plan,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import (
    force_large_data_paths,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stopping_before,
)
from yearbook.llm.jobs import deduplicated_lines
from yearbook.llm.jobs_sql import DEDUPLICATED_LINES
from yearbook.llm.line_dedup import (
    LineIndex,
    find_common_lines,
    dedup_lines,
    drop_lines,
    hash_lines,
)

FOOTER = "all rights are reserved here"


def corpus():
    rng = random.Random(4)
    common_lines = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        f"É {FOOTER}",
        f"É {FOOTER.upper()}",
        "",
    ]
    lines = common_lines * 5 + [prose(seed, 6) for seed in range(200)]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(150)]
    long_text = "\n".join(rng.choices(common_lines, k=60_000))
    rare_line = "a line that only two documents hold"
    return [
        *enumerate([long_text, *EDGE_CASE_TEXTS, *texts]),
        (None, FOOTER),
        (20, rare_line),
        (20, rare_line),
        (21, f"{rare_line}\n{rare_line}"),
    ]


def compute_reference_line_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    split_docs = [
        (doc_id, -1 if doc_id is None else doc_id, (text or "").split("\n"))
        for doc_id, text in rows
    ]
    docs_by_line = defaultdict(set)
    for _, doc_key, lines in split_docs:
        for line in set(lines):
            docs_by_line[normalize(line)].add(doc_key)
    owner_by_line = {
        line: max(doc_keys)
        for line, doc_keys in docs_by_line.items()
        if len(line) >= 20 and len(doc_keys) >= 3
    }
    for doc_id, doc_key, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_key) == doc_key
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 6])
def test_line_dedup_matches_reference(spark, batches):
    deduplicated_df = dedup_lines(
        with_conflicting_columns(documents(spark, corpus())), batches=batches
    )
    assert not uses_python_udf(deduplicated_df)
    assert_same_rows(
        collect_rows(deduplicated_df), compute_reference_line_dedup(corpus())
    )


def test_large_data_path_matches_reference(spark):
    with force_large_data_paths(spark, slice_rows=500):
        assert_same_rows(
            collect_rows(dedup_lines(documents(spark, corpus()), batches=2)),
            compute_reference_line_dedup(corpus()),
        )


def test_drop_lines_preserves_other_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, f"a\n{FOOTER}\nb"), (2, FOOTER), (3, FOOTER), (4, None)])
    )
    rows = assert_columns_pass_through(
        drop_lines(docs, find_common_lines(docs, batches=1)), docs
    )
    assert sorted(row[:2] for row in rows) == [
        (1, "a\nb"),
        (2, ""),
        (3, FOOTER),
        (4, None),
    ]


def test_index_compacts_by_level_and_recovers_from_interruption(spark, tmp_path):
    def open_index():
        return LineIndex(spark, f"{tmp_path}/an index", buckets=3, fanout=2)

    def create_batch(batch_id):
        shared_lines = [
            prose(100 * (batch_id // 2) + line_no, 9) for line_no in range(20)
        ]
        return hash_lines(
            documents(spark, [(batch_id, "\n".join([FOOTER, *shared_lines]))])
        )

    for batch_id in range(5):
        if batch_id in (1, 3):
            with stopping_before("level-0" if batch_id == 1 else "level-2"):
                open_index().add(batch_id, create_batch(batch_id))
        open_index().add(batch_id, create_batch(batch_id))
    open_index().add(2, create_batch(99))
    with pytest.raises(ValueError, match="Batch 5"):
        open_index().add(6, create_batch(6))

    assert [run[:3] for run in open_index().runs()] == [(0, 3, 2), (4, 4, 0)]
    buckets = [
        pq.read_table(path)["line_hash"].to_pylist()
        for path in tmp_path.glob("*/runs/*level-2*/part-*")
    ]
    assert (
        len(buckets) <= 3
        and sum(map(len, buckets)) == 41
        and all(hashes == sorted(hashes) for hashes in buckets)
    )
    assert sorted(collect_rows(open_index().lines_to_drop(), "doc", "line_no")) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
    ]
    assert open_index().lines_to_drop(min_documents=2).count() == 44
    plan = get_physical_plan(open_index().unseen(create_batch(5)))
    assert (
        plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
        and plan.count("Exchange") <= 2
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        deduplicated_lines(spark, sample_dir), DEDUPLICATED_LINES, sample_dir
    )
