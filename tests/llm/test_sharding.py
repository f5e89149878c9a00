from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from yearbook.llm.jobs import sharded_documents
from yearbook.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_shard_directory,
    document_bytes,
    document_hash,
    plan_shards,
    read_shards,
    write_shards,
)

LIMIT = 4000


def corpus(count=1500):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "y" * 1_000_000,
                *(prose(seed, seed % 40) for seed in range(count)),
            ]
        )
    )
    return rows + [(None, "no id"), (None, None), (20, "shared id"), (20, "shared id")]


def compute_reference_shards(rows, depth=0, prefix=0):
    """Recursively split oversized buckets of (hash, bytes) rows on the next hash bit."""
    total_bytes = sum(n_bytes for _, n_bytes in rows)
    if total_bytes > LIMIT and len({doc_hash for doc_hash, _ in rows}) > 1:
        for child in (2 * prefix, 2 * prefix + 1):
            yield from compute_reference_shards(
                [row for row in rows if row[0] >> HASH_BITS - depth - 1 == child],
                depth + 1,
                child,
            )
    elif rows:
        yield 2**depth + prefix, depth, prefix, len(
            rows
        ), total_bytes, total_bytes > LIMIT


def test_splits_only_oversized_buckets_and_assigns_every_document(spark, either_size):
    docs = documents(spark, corpus())
    shards = plan_shards(docs, LIMIT)
    expected = list(
        compute_reference_shards(
            collect_rows(docs.select(document_hash(), document_bytes()))
        )
    )
    assert_same_rows(collect_rows(shards), expected)
    assert [n_docs for *_, n_docs, _, oversized in expected if oversized] == [1, 1]
    assert max(depth for _, depth, *_ in expected) > 8
    assert Counter(row.shard for row in assign_shards(docs, shards).collect()) == {
        row[0]: row[3] for row in expected
    }
    assert build_shard_directory(shards)[0].count() <= 5 * len(expected)


def test_adding_documents_only_splits_existing_shards(spark):
    def get_shard_prefixes(count):
        docs = documents(spark, corpus(count))
        return {
            row[:2]: bin(row.shard)
            for row in assign_shards(docs, plan_shards(docs, LIMIT)).collect()
        }

    before = get_shard_prefixes(300)
    after = get_shard_prefixes(500)
    assert all(after[row].startswith(prefix) for row, prefix in before.items())
    assert any(after[row] == prefix for row, prefix in before.items())


def test_writes_one_file_per_shard_with_all_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, corpus(200)))
    shards = write_shards(docs, str(tmp_path), 10 * LIMIT)
    assert len(list(tmp_path.glob("documents/shard=*/*.parquet"))) == shards.count()
    rows = assert_columns_pass_through(
        read_shards(spark, str(tmp_path)).drop("shard"), docs
    )
    assert_same_rows([row[:2] for row in rows], corpus(200))
    with pytest.raises(FileExistsError):
        write_shards(docs, str(tmp_path))


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path)).collect() == []
    assert read_shards(spark, str(tmp_path)).collect() == []


def test_job_writes_each_document_once(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    actual = collect_rows(
        sharded_documents(spark, sample_dir), "doc_id", "n_bytes", "oversized"
    )
    assert_same_rows(
        actual, [(doc_id, len(text.encode()) + 8, False) for doc_id, text in rows]
    )
