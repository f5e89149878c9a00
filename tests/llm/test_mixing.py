import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    uses_python_udf,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import force_large_data_paths, assert_same_rows, collect_rows
from yearbook.llm.jobs import source_mix
from yearbook.llm.mixing import MixConfig, mix_sources, plan_mix


def create_docs_with_source(spark, rows):
    return documents(spark, rows, ", source string")


def corpus():
    rng = random.Random(3)
    sources = ["hot"] * 8 + ["", "B", "a", "b", "é", "\uffff", "😀", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 100_000,
        *("w " * rng.randrange(1, 900) for _ in range(900)),
    ]
    return [
        *((doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)),
        (None, None, "wordless"),
    ]


def compute_reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        newly_capped = {
            source: 2.0 * source_sizes[source]
            for source, target in targets.items()
            if target > 2 * source_sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_plan_matches_config(plan, rows):
    source_sizes = Counter()
    plan_by_source = defaultdict(list)
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    for row in plan:
        plan_by_source[row.source].append(row)
    assert {row.doc_id: row["size"] for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in rows
    }
    for source, target in compute_reference_targets(source_sizes).items():
        sampling_rate = target / (source_sizes[source] or 1)
        for row in plan_by_source[source]:
            assert (row.source_size, row.target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(sampling_rate) <= row.copies <= math.ceil(sampling_rate)
                and row.taken == row.copies * row["size"]
            )
        assert abs(sum(row.taken for row in plan_by_source[source]) - target) <= max(
            row["size"] for row in plan_by_source[source]
        )


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    plan = plan_mix(create_docs_with_source(spark, corpus()))
    assert not uses_python_udf(plan)
    assert_plan_matches_config(plan.collect(), corpus())
    with force_large_data_paths(spark):
        assert_same_rows(
            collect_rows(
                plan_mix(create_docs_with_source(spark, corpus()[::-1]).repartition(5))
            ),
            collect_rows(plan),
        )


def test_sample_plan_matches_mix_config(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text", "source")
    assert_plan_matches_config(source_mix(spark, sample_dir).collect(), rows)


def test_different_seeds_sample_different_documents(spark):
    docs = create_docs_with_source(
        spark, [(doc_id, "one word more", "a") for doc_id in range(100)]
    )
    first_ids, second_ids = (
        set(
            collect_rows(
                mix_sources(docs, MixConfig(total_share=0.5, seed=seed)), "doc_id"
            )
        )
        for seed in (0, 1)
    )
    assert len(first_ids) == len(second_ids) == 50 and first_ids != second_ids


def test_applies_explicit_weights_and_preserves_columns(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c d", "x"),
        (None, "e f", None),
        (2, "g h i j k l m n", "unnamed"),
    ]
    docs = with_conflicting_columns(create_docs_with_source(spark, rows))
    mixed_rows = assert_columns_pass_through(
        mix_sources(docs, MixConfig({"x": 1, None: 1})), docs
    )
    assert Counter(row[:3] for row in mixed_rows) == Counter(rows[:4] * 2)


def test_empty_input(spark):
    assert mix_sources(create_docs_with_source(spark, [])).collect() == []
