import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_pass_through,
    documents,
    lower_ascii,
    prose,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import force_large_data_paths, assert_same_rows, collect_rows
from yearbook.llm import jobs
from yearbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from yearbook.llm.shingles import (
    compute_similarity_sketches,
    count_shared_shingles,
    build_shingle_sets,
)


def build_shingles(text):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    }


def compute_reference_groups(rows):
    shingles_by_doc = {doc_id: build_shingles(text) for doc_id, text in rows}
    inverted_index, groups = defaultdict(list), {
        doc_id: {doc_id} for doc_id in shingles_by_doc
    }
    for doc_id, shingles in shingles_by_doc.items():
        for other_id, n_shared in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 75 * (
                len(shingles) + len(shingles_by_doc[other_id]) - n_shared
            ):
                merged_group = groups[doc_id] | groups[other_id]
                groups |= dict.fromkeys(merged_group, merged_group)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles_by_doc[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(3)}"
    return " ".join(words[: len(words) - rng.randrange(n_edits + 1)])


def generate_near_duplicate_corpus():
    """Generate repeatedly edited variants near the similarity threshold, exact duplicates and short texts with a shared prefix."""
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three FOUR",
        "É",
        "é",
        *[prose(9, 40)] * 30,
    ]
    for seed in range(3):
        variants = [prose(seed, 90)]
        for _ in range(90):
            variants.append(
                apply_random_edits(rng, rng.choice(variants[:25]), rng.randrange(5))
            )
        texts += variants[1:]
    texts += [f"{prose(10, 14)} {prose(100 + seed, seed % 6)}" for seed in range(60)]
    long_text = prose(11, 200_000)
    texts += [long_text, apply_random_edits(rng, long_text, 500)]
    return list(zip(rng.sample(range(-500, 5000), len(texts)), texts))


def test_groups_match_brute_force(spark):
    rows = generate_near_duplicate_corpus()
    assert_same_rows(
        collect_rows(near_duplicate_groups(documents(spark, rows))),
        compute_reference_groups(rows),
    )


def test_groups_match_brute_force_when_buckets_are_tiled(spark):
    rows = generate_near_duplicate_corpus()
    with force_large_data_paths(spark, slice_rows=40):
        groups = collect_rows(
            near_duplicate_groups(
                documents(spark, rows), SimilarityConfig(block_shingles=4000)
            )
        )
    assert_same_rows(groups, compute_reference_groups(rows))


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = compute_reference_groups(
        stored(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        collect_rows(jobs.near_duplicate_groups(spark, sample_dir)), expected
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (1, prose(1, 104)),
        (2, prose(1, 79)),
        (3, prose(2, 104)),
        (4, prose(2, 78)),
        (5, None),
        (6, None),
    ]
    rows += [(1, prose(1, 104)), (7, "b"), (7, "a"), (8, "A"), (None, "a"), (None, "a")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_rows = assert_columns_pass_through(drop_near_duplicates(docs), docs)
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        [1, 3, 4, 5, 6, 7, None, None]
    )
    assert [row.text for row in deduplicated_rows if row.doc_id == 7] == ["a"]


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize("shingles", [4, 40, 4000])
def test_sketches_are_dense_and_unbiased_with_bounded_variance(shingles):
    texts = [
        prose(seed, size + 4, 10**9)
        for seed in range(200)
        for size in (shingles, shingles * 3 // 4)
    ]
    sketches = compute_similarity_sketches(
        build_shingle_sets(pa.array([*texts, "alone"]), 5), 128
    )
    jaccard_estimates = (sketches[0:-1:2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < 2**63
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.std() < 1.15 * np.sqrt(0.75 * 0.25 / 128)


def test_sketch_is_independent_of_other_rows_in_batch():
    texts = pa.array(
        [prose(seed, n_words) for seed, n_words in enumerate([1, 900, 0, 30])]
    )
    per_row_sketches = [
        compute_similarity_sketches(build_shingle_sets(texts[i : i + 1], 5), 64)[0]
        for i in range(len(texts))
    ]
    assert np.array_equal(
        compute_similarity_sketches(build_shingle_sets(texts, 5), 64), per_row_sketches
    )


def test_shared_shingle_counts_are_exact_across_chunks():
    texts = [prose(1, 12_000), prose(1, 9000), prose(2, 50), prose(1, 10_000)]
    shared_counts = count_shared_shingles(
        build_shingle_sets(pa.array(texts), 5), probes=2
    )
    assert shared_counts[0, 1:].tolist() == [8996, 0, 9996] and shared_counts[
        1, 2:
    ].tolist() == [0, 8996]
