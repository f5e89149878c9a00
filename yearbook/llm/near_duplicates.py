"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

A bucket contains the documents that match in one band. It can be arbitrarily large, so its pairs are never enumerated:

1. Represent documents with identical shingle sets by the one with the lowest id.
2. Prune members that have too many unique shingles to meet the similarity threshold with any other member.
3. Compare all members with the bucket's leader, its most typical member, and build connected components from the edges.
4. If a bucket still spans several components, compare the members outside its largest one with all its members.

Steps 1 to 3 are linear and resolve nearly all of a duplicate group. Step 4 makes the result exact for the rest.
Comparisons run in tiles of bounded size, and each tile emits at most as many edges as it has documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.rows import (
    limit_arrow_batch_size,
    deduplicate_by_id,
    packed,
    apply_text_udf,
    text_or_empty,
)
from yearbook.llm.shingles import (
    ShingleSets,
    compute_band_keys,
    compute_similarity_sketches,
    count_shared_shingles,
    build_shingle_sets,
)
from yearbook.llm.words import iter_chunk_slices, is_run_start
from yearbook.operators.components import connected_components
from yearbook.operators.sizing import broadcast_if_small
from yearbook.operators.skew import skew_join
from yearbook.sources.scratch import materialize

# Per-document overhead, in shingles, used when sizing blocks. It limits the number of short documents in a block.
_DOCUMENT_WEIGHT = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no band with probability about (1 - s ** band_rows) ** bands. With the
    defaults that is 1.3e-6 at s = 0.75 and 2.4e-9 at s = 0.8. `block_shingles` only affects how work is partitioned.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 50
    band_rows: int = 5
    block_shingles: int = 2**18

    def is_reached(self, n_shared, size, other_size):
        """Check whether two sets with `n_shared` common shingles meet the Jaccard threshold. Takes columns or arrays."""
        return 100 * n_shared >= self.min_percent * (size + other_size - n_shared)


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    keys = compute_band_keys(
        compute_similarity_sketches(sets, similarity.bands * similarity.band_rows),
        similarity.bands,
    )
    buckets = pa.FixedSizeListArray.from_arrays(keys.ravel(), similarity.bands)
    return {
        "n_shingles": sets.sizes,
        "fingerprint": sets.fingerprints(),
        "buckets": buckets,
    }


def _compute_shingles(similarity: SimilarityConfig, texts: pa.Array) -> dict:
    sets = build_shingle_sets(texts, similarity.shingle_words)
    return {
        "shingles": pa.LargeListArray.from_arrays(
            sets.offsets, sets.hashes.view(np.int64)
        )
    }


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add `original`, the lowest `doc_id` with the same shingle set. It is null for rows with no id or no shingles."""
    eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    groups = (
        sketches.filter(eligible)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    joined = skew_join(
        sketches, materialize(groups.filter("n > 1").drop("n")), ["fingerprint"], "left"
    )
    return joined.withColumn(
        "original", F.when(eligible, F.coalesce("first", "doc_id"))
    )


def _get_bucket_members(canonical_docs: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with the bucket's size (`crowd`) and min shingle count (`smallest`)."""
    banded = canonical_docs.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.min("n_shingles").alias("smallest")
    )
    return materialize(
        skew_join(banded, materialize(bucket_stats.filter("crowd > 1")), ["bucket"])
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could match in their bucket, and add their fraction of unique shingles as `oddness`.

    A shingle that is unique among the candidates cannot be part of an intersection. Two-document buckets skip this
    check because comparing them directly is cheaper.
    """
    shingle_sets = apply_text_udf(
        partial(_compute_shingles, similarity), "shingles array<bigint>"
    )
    shingled = texts.filter("crowd > 2").select("doc_id", shingle_sets.alias("sets"))
    doc_freqs = (
        shingled.select("doc_id", F.explode("sets.shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
    )
    unique_counts = materialize(
        doc_freqs.filter("holders = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    size = F.col("n_shingles")
    n_unique = F.zeroifnull(F.when(F.col("crowd") > 2, F.col("own")))
    joined = skew_join(members, unique_counts, ["doc_id"], "left")
    candidates = joined.filter(
        similarity.is_reached(
            size - n_unique, size, F.greatest(size - n_unique, "smallest")
        )
    )
    return materialize(
        candidates.select("bucket", "doc_id", size, (n_unique / size).alias("oddness"))
    )


def _iter_tile_aligned_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile into small chunks without splitting a tile."""
    buffered = []
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            rows = pa.concat_batches([*buffered, batch[chunk]])
            tiles = rows["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            buffered = [rows[last_tile_start:]]
            if last_tile_start:
                yield rows[:last_tile_start]
    yield from buffered


def _find_spanning_edges(
    similarity: SimilarityConfig, sets: ShingleSets, labels: np.ndarray, n_probes: int
) -> Iterator[tuple]:
    """Yield label pairs that form a spanning forest over the first `n_probes` sets and their matches."""
    sizes, labels = sets.sizes, labels.copy()
    is_match = similarity.is_reached(
        count_shared_shingles(sets, n_probes), sizes[:n_probes, None], sizes
    )
    for probe in range(n_probes):
        label = labels[probe]
        for other_label in set(labels[is_match[probe]]) - {label}:
            labels[labels == other_label] = label
            yield label, other_label


def _compare_tiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_tile_aligned_chunks(batches):
        sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
        labels = chunk["label"].to_numpy()
        is_probe = chunk["is_probe"].to_numpy(zero_copy_only=False)
        edges = []
        for start, stop in pairwise(
            [*np.flatnonzero(is_run_start(chunk["tile"].to_numpy())), len(chunk)]
        ):
            if n_probes := np.count_nonzero(is_probe[start:stop]):
                edges += _find_spanning_edges(
                    similarity, sets.between(start, stop), labels[start:stop], n_probes
                )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["label", "other"]
        )


def _find_verified_edges(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare `is_probe` entries with all entries in their group (`contest`) and return edges between matching labels.

    Entries are hash-partitioned into blocks, probe blocks first. A tile pairs a probe block with one later block.
    """

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(F.when(condition, F.col("n_shingles") + _DOCUMENT_WEIGHT))
        return F.greatest(
            F.lit(1),
            F.least(F.ceil(weight / similarity.block_shingles), F.count_if(condition)),
        )

    entries = materialize(entries)
    is_probe = F.col("is_probe")
    block = F.col("block")
    block_counts = entries.groupBy("contest").agg(
        count_blocks(is_probe).alias("probing"),
        count_blocks(~is_probe).alias("resting"),
    )
    probe_blocks = F.col("probing")
    other_blocks = F.col("resting")
    doc_hash = F.xxhash64("doc_id")
    tile_assignments = (
        skew_join(entries, materialize(block_counts), ["contest"])
        .withColumn(
            "block",
            F.when(is_probe, F.pmod(doc_hash, probe_blocks)).otherwise(
                probe_blocks + F.pmod(doc_hash, other_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    probe_blocks - 1 + F.when(is_probe, other_blocks).otherwise(0),
                )
            ),
        )
        .filter(block != F.col("partner"))
        .select(
            F.xxhash64(
                "contest", F.least(block, "partner"), F.greatest(block, "partner")
            ).alias("tile"),
            (block < F.col("partner")).alias("is_probe"),
            "doc_id",
            "label",
        )
    )
    tiles = skew_join(
        tile_assignments, texts.select("doc_id", "text"), ["doc_id"]
    ).repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", F.desc("is_probe"))
    return sorted_tiles.mapInArrow(
        partial(_compare_tiles, similarity), "label bigint, other bigint"
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `label` with the root of its connected component."""
    joined = skew_join(df, components.toDF("label", "root"), ["label"], "left")
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")


def _build_leader_comparisons(non_leaders: DataFrame) -> DataFrame:
    """Build one comparison group per leader, with it as the only probe against the other members of its buckets."""
    pair = F.array(
        F.struct("doc_id", "n_shingles"), F.col("leader").dropFields("oddness")
    )
    entries = non_leaders.select(
        F.col("leader.doc_id").alias("contest"), F.inline(pair)
    ).distinct()
    return entries.withColumns(
        {"label": F.col("doc_id"), "is_probe": F.col("doc_id") == F.col("contest")}
    )


def _build_unresolved_comparisons(members: DataFrame) -> DataFrame:
    """Build one comparison group per multi-label bucket. Members without its most frequent label are the probes."""
    label_counts = members.groupBy("bucket", "label").count()
    top_label = F.max(F.struct("count", "label"))["label"].alias("commonest")
    unresolved_buckets = (
        label_counts.groupBy("bucket")
        .agg(top_label, F.count("*").alias("labels"))
        .filter("labels > 1")
    )
    is_probe = (F.col("label") != F.col("commonest")).alias("is_probe")
    entries = skew_join(members, materialize(unresolved_buckets), ["bucket"])
    return entries.select(
        F.col("bucket").alias("contest"), "doc_id", "n_shingles", "label", is_probe
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    docs = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sketch = apply_text_udf(
        partial(_compute_sketches, similarity),
        "n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )
    sketches = _with_canonical_ids(
        materialize(
            docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
        )
    )
    members = _get_bucket_members(sketches.filter("doc_id = original"))
    candidates = materialize(
        members.groupBy("doc_id").agg(F.max("crowd").alias("crowd"))
    )
    texts = materialize(skew_join(docs, candidates, ["doc_id"]))

    members = _prune_candidates(members, texts, similarity)
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct("oddness", "doc_id", "n_shingles")).alias("leader")
    )
    non_leaders = materialize(
        skew_join(members, materialize(leaders), ["bucket"]).filter(
            "doc_id != leader.doc_id"
        )
    )
    leader_components = connected_components(
        _find_verified_edges(_build_leader_comparisons(non_leaders), texts, similarity)
    )
    unresolved = _build_unresolved_comparisons(
        _relabel_components(
            non_leaders.withColumn("label", F.col("doc_id")), leader_components
        )
    )
    merged_components = connected_components(
        _find_verified_edges(unresolved, texts, similarity)
    )

    labelled = sketches.select(
        "doc_id", "n_shingles", F.coalesce("original", "doc_id").alias("label")
    )
    return _relabel_components(
        _relabel_components(labelled, leader_components), merged_components
    ).select(
        "doc_id",
        "n_shingles",
        F.col("label").alias("component_id"),
        F.expr("doc_id <=> label").alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (the lowest id in its connected component) and `kept` flag.

    Every match is verified on the full shingle sets. Texts with no words never match. When rows share an id, the one
    whose text sorts first is used. Rows with a null id cannot appear in an edge, so they are kept with a null
    `component_id`.
    """
    return _assign_duplicate_groups(
        deduplicate_by_id(docs.select("doc_id", "text")), similarity
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each group from `near_duplicate_groups`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    duplicates = materialize(
        _assign_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return (
        packed(docs, doc_id=F.col("doc_id"))
        .join(broadcast_if_small(duplicates), "doc_id", "anti")
        .select("row.*")
    )
