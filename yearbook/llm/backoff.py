"""Stupid-backoff language-model scores (Brants et al., 2007), computed as a join against n-gram count tables.

The query plan has three steps:

1. Documents are hash-partitioned into blocks. Each block is exploded into n-grams and pre-aggregated, so even the
   most frequent n-gram is shuffled only once per block.
2. The n-grams are partitioned by hash. Each partition aggregates its count table and joins it to its input n-grams.
3. The joined counts are shuffled back to their blocks, where each word is scored by its longest known n-gram and the
   scores are summed per document.

No count table is broadcast or collected, and the number of blocks and partitions scales with the corpus. The n-grams
for each (block, partition) pair are shuffled as one sorted, compressed row. This takes five bytes per n-gram. The
returned counts omit the keys and take less than one byte each.

If every block wrote to every partition, the row count would grow quadratically with the corpus, and the partition of a
frequent n-gram would receive rows from every block. `_Route` bounds both. When there are more blocks than its `fan`,
counts are tree-aggregated over several hops, each of which merges `fan` senders and splits their hash range `fan` ways.
Every group then holds about one block's worth of n-grams, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.llm.rows import limit_arrow_batch_size, text_or_empty
from yearbook.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix_bits,
    sizes_to_offsets,
    is_run_start,
)

# Hash bits per n-gram key. With 10 ** 12 distinct n-grams, one in 70,000 collides and shares its count.
KEY_BITS = 56
BLOCK_BYTES = 6 * 2**20
MAX_FANOUT = 2**11
_ROW_BYTES = 32

_ROUTING_FIELDS = {"block": pa.int64(), "length": pa.int64(), "part": pa.int64()}
_NGRAMS_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"keys": pa.binary(), "counts": pa.binary()}
)
_JOINED_SCHEMA = pa.schema(_ROUTING_FIELDS | {"counts": pa.binary()})
_SCORES_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_words", "n_backoffs", "n_unknown"], pa.int64())
    | {"log10_score": pa.float64()}
)


class _Route(NamedTuple):
    """Shuffle plan that routes n-grams from up to `fan ** hops` blocks to as many count table partitions."""

    fan: int
    hops: int

    @classmethod
    def shortest(cls, n_blocks: int, max_fan: int) -> "_Route":
        if max_fan < 2:
            raise ValueError("A hop must merge at least two senders")
        hops = 1
        while max_fan**hops < n_blocks:
            hops += 1
        return cls(
            next(
                fanout for fanout in range(1, max_fan + 1) if fanout**hops >= n_blocks
            ),
            hops,
        )

    def part_width(self, hop: int) -> int:
        """Return the width of a partition's key range after `hop` (1-based). The next hop's ranges nest within it."""
        return -(-(2**KEY_BITS) // self.fan**self.hops) * self.fan ** (self.hops - hop)


def _pack(packer: zstandard.ZstdCompressor, numbers: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, since their high bytes are mostly zero."""
    stream = packer.compressobj(8 * len(numbers))
    planes = numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T
    blocks = (
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    )
    return b"".join(blocks) + stream.flush()


def _unpack(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    for compressed in column.to_pylist():
        planes = np.frombuffer(decompressor.decompress(compressed), np.uint8).reshape(
            8, -1
        )
        yield np.ascontiguousarray(planes.T).view("<i8").ravel()


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(
            zstandard.ZstdCompressor(1).compress,
            texts.cast(pa.large_binary()).to_pylist(),
        ),
        pa.binary(),
    )


def _split_block_words(block: pa.Table) -> Words:
    texts = pa.array(
        map(zstandard.ZstdDecompressor().decompress, block["deflated"].to_pylist()),
        pa.large_binary(),
    )
    return Words(pc.ascii_lower(texts.view(pa.large_string())))


def _iter_ngrams(words: Words, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the last-word indices and hash keys of the n-grams of each length from 0 to `order`.

    The empty n-gram ends at every word, so its count equals the corpus size.
    """
    positions = words.places()
    hashes = np.zeros_like(words.hashes)
    for length in range(order + 1):
        ends = np.flatnonzero(positions >= length - 1)
        yield ends, (mix_bits(hashes[ends]) >> (64 - KEY_BITS)).view(np.int64)
        hashes = np.roll(hashes, 1) * GOLDEN_GAMMA + words.hashes


def _pack_by_partition(
    block_id: int, length: int, keys: np.ndarray, counts: np.ndarray, part_width: int
) -> Iterator[dict]:
    """Yield one compressed row of keys and counts per partition. `keys` must be distinct and ascending."""
    packer = zstandard.ZstdCompressor(1)
    partition_ids = keys // part_width
    starts = np.flatnonzero(is_run_start(partition_ids))
    for start, stop in zip(starts, [*starts[1:], len(keys)]):
        deltas = np.diff(keys[start:stop], prepend=0)
        routing_fields = {
            "block": block_id,
            "length": length,
            "part": partition_ids[start],
        }
        yield routing_fields | {
            "keys": _pack(packer, deltas),
            "counts": _pack(packer, counts[start:stop]),
        }


def _explode_ngrams(
    order: int, part_width: int, first_train_block: int, block: pa.Table
) -> pa.Table:
    """Count a block's distinct n-grams of each length. Blocks before `first_train_block` only look up counts."""
    block_id, rows = block["block"][0].as_py(), []
    for length, (_, keys) in enumerate(_iter_ngrams(_split_block_words(block), order)):
        keys, counts = np.unique(keys, return_counts=True)
        rows += _pack_by_partition(
            block_id, length, keys, counts * (block_id >= first_train_block), part_width
        )
    return pa.Table.from_pylist(rows, _NGRAMS_SCHEMA)


class _CountTable:
    """The distinct `keys` in one partition, with their `counts` summed across senders."""

    def __init__(self, received: pa.Table):
        sender_keys = [np.cumsum(deltas) for deltas in _unpack(received["keys"])]
        self._senders = received.select(list(_ROUTING_FIELDS))
        self._offsets = sizes_to_offsets([len(keys) for keys in sender_keys])
        self.keys, self._entry = np.unique(
            np.concatenate(sender_keys), return_inverse=True
        )
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(
            self.counts, self._entry, np.concatenate(list(_unpack(received["counts"])))
        )

    def joined(self, totals: np.ndarray) -> pa.Table:
        """Join `totals`, which has one value per entry in `keys`, back to each sender's n-grams."""
        payloads = map(
            partial(_pack, zstandard.ZstdCompressor(1)),
            np.split(totals[self._entry], self._offsets[1:-1]),
        )
        return pa.table(
            [*self._senders.columns, pa.array(payloads, pa.binary())],
            schema=_JOINED_SCHEMA,
        )


def _join_corpus_counts(ngrams: DataFrame, route: _Route, hop: int = 1) -> DataFrame:
    """Look up the corpus-wide counts for each row of n-grams."""

    def count_and_join(received: pa.Table) -> pa.Table:
        table = _CountTable(received)
        return table.joined(table.counts)

    def merge_and_repartition(received: pa.Table) -> pa.Table:
        table = _CountTable(received)
        relay_id = received["relay"][0].as_py()
        length = received["length"][0].as_py()
        rows = _pack_by_partition(
            relay_id, length, table.keys, table.counts, route.part_width(hop + 1)
        )
        return pa.Table.from_pylist(list(rows), _NGRAMS_SCHEMA)

    def join_totals(received: pa.Table, relay_totals: pa.Table) -> pa.Table:
        return _CountTable(received).joined(
            np.concatenate(list(_unpack(relay_totals.sort_by("part")["counts"])))
        )

    if hop == route.hops:
        return ngrams.groupBy("length", "part").applyInArrow(
            count_and_join, from_arrow_schema(_JOINED_SCHEMA)
        )
    grouped_ngrams = ngrams.withColumn(
        "relay", F.expr(f"block DIV {route.fan}")
    ).groupBy("relay", "length", "part")
    totals = _join_corpus_counts(
        grouped_ngrams.applyInArrow(
            merge_and_repartition, from_arrow_schema(_NGRAMS_SCHEMA)
        ),
        route,
        hop + 1,
    )
    grouped_totals = totals.withColumn(
        "parent", F.expr(f"part DIV {route.fan}")
    ).groupBy("block", "length", "parent")
    return grouped_ngrams.cogroup(grouped_totals).applyInArrow(
        join_totals, from_arrow_schema(_JOINED_SCHEMA)
    )


def _count_within_document(
    words: Words, ends: np.ndarray, key_ids: np.ndarray
) -> np.ndarray:
    _, inverse, counts = np.unique(
        words.owner[ends] * len(ends) + key_ids, return_inverse=True, return_counts=True
    )
    return counts[inverse]


def _sum_scores(
    order: int, discount: float, leave_one_out: bool, block: pa.Table, joined: pa.Table
) -> pa.Table:
    """Sum the log scores of each document's words.

    For each n-gram length in turn, use the relative frequency if the n-gram is known, or discount the previous score.
    """
    words = _split_block_words(block)
    joined = joined.sort_by("part")
    backoff_steps = np.zeros(len(words.hashes), np.int64)
    for length, (ends, keys) in enumerate(_iter_ngrams(words, order)):
        totals = np.concatenate(
            [
                keys[:0],
                *_unpack(joined.filter(pc.equal(joined["length"], length))["counts"]),
            ]
        )
        _, key_ids = np.unique(keys, return_inverse=True)
        counts = np.zeros_like(backoff_steps)
        counts[ends] = totals[key_ids] - (
            _count_within_document(words, ends, key_ids) if leave_one_out else 0
        )
        known = np.flatnonzero(counts)
        if length == 0:
            frequency = 1 / np.maximum(counts, 1)
            context_counts = counts
            is_unknown = counts == 0
            continue
        if length == 1:
            is_unknown = counts == 0
        frequency[known] = counts[known] / np.maximum(
            context_counts[known], counts[known]
        )
        backoff_steps[ends] += 1
        backoff_steps[known] = 0
        context_counts = np.roll(counts, 1)

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owner, values, len(block))

    backoffs = sum_by_doc(backoff_steps)
    scores = sum_by_doc(np.log10(frequency)) + backoffs * math.log10(discount)
    return pa.table(
        [block["doc_id"], words.counts, backoffs, sum_by_doc(is_unknown), scores],
        schema=_SCORES_SCHEMA,
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each document a `block` and compress its text for the shuffle. Return the rows and the block count."""
    total_bytes = docs.agg(
        F.sum(F.octet_length(text_or_empty()).cast("bigint") + _ROW_BYTES)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    compressed = F.arrow_udf(_compress_texts, "binary")(text_or_empty())
    return (
        docs.select(
            block_id.alias("block"),
            F.col("doc_id").cast("bigint"),
            compressed.alias("deflated"),
        ),
        n_blocks,
    )


def score_documents(
    docs: DataFrame,
    train_docs: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Return `n_words`, `n_backoffs`, `n_unknown` (words), `log10_score` and `perplexity` for each input row.

    ASCII letters are lowercased. A word's score is the count of its longest known n-gram divided by the count of that
    n-gram's context, times `discount` for each backoff from the longest n-gram ending at the word. An out-of-vocabulary
    word incurs one extra backoff and is given a count of 1.

    Counts come from all of `train_docs`. If it is omitted, leave-one-out counts from `docs` are used, since a document
    included in its own counts never backs off. Duplicate rows count separately, and IDs may be null or duplicated.
    A document with no words scores 0 and has null perplexity. `block_bytes` and `max_fan` only affect partitioning.
    """
    leave_one_out = train_docs is None
    blocks, n_doc_blocks = _assign_blocks(limit_arrow_batch_size(docs), block_bytes)
    all_blocks, first_train_block, n_train_blocks = blocks, 0, 0
    if not leave_one_out:
        train_blocks, n_train_blocks = _assign_blocks(train_docs, block_bytes)
        all_blocks, first_train_block = (
            blocks.union(
                train_blocks.withColumn("block", F.col("block") + n_doc_blocks)
            ),
            n_doc_blocks,
        )
    route = _Route.shortest(n_doc_blocks + n_train_blocks, max_fan)

    def explode_ngrams(block: pa.Table) -> pa.Table:
        return _explode_ngrams(order, route.part_width(1), first_train_block, block)

    def sum_scores(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _sum_scores(order, discount, leave_one_out, block, counts)

    joined = _join_corpus_counts(
        all_blocks.groupBy("block").applyInArrow(
            explode_ngrams, from_arrow_schema(_NGRAMS_SCHEMA)
        ),
        route,
    )
    cogrouped = blocks.groupBy("block").cogroup(
        joined.where(F.col("block") < n_doc_blocks).groupBy("block")
    )
    scores = cogrouped.applyInArrow(sum_scores, from_arrow_schema(_SCORES_SCHEMA))
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )
