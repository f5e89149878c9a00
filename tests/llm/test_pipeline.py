from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows
from yearbook.sources.scratch import materialize

QUESTION = prose(1000, 30)


def write_tables(spark, data_dir, rows):
    with_conflicting_columns(documents(spark, rows, ", source string")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, [(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, prose(doc_id, 100), ["a", "b", None][doc_id % 3])
        for doc_id in range(60)
    ]
    clean += [(None, prose(60, 100), "a")]
    low_quality = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 50], 100)
    ]
    duplicates = [(200, prose(1, 100), "b"), (201, prose(2, 95), None), clean[3]]
    contaminated = [(300, f"{prose(300, 50)} {QUESTION.upper()}", "a")]
    docs = input_df = write_tables(
        spark, tmp_path, clean + low_quality + duplicates + contaminated
    )

    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts[name] = Counter(doc_id for (doc_id,) in collect_rows(docs, "doc_id"))

    assert id_counts["quality_rules"] == Counter(
        row[0] for row in clean + duplicates + contaminated
    )
    assert id_counts["near_dedup"] == Counter(row[0] for row in clean + contaminated)
    assert id_counts["decontamination"] == Counter(row[0] for row in clean)
    assert id_counts["source_mixing"].total() == pytest.approx(1.5 * len(clean), abs=1)
    assert (
        set(id_counts["source_mixing"].values()) == {1, 2}
        and id_counts["token_output"] == id_counts["source_mixing"]
    )
    assert set(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens"))
    ) == set(collect_rows(docs))


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
