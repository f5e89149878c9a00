"""Detect benchmark contamination in documents, even when an item's numbers, names and units have been changed.

Both sides are canonicalised into templates and split into sliding windows, which are joined on their hashes. Windows
that match at the same offset form an alignment. An alignment counts only if its slots are consistent: a value repeated
in the item is also repeated in the document, and distinct names stay distinct. The texts are also matched verbatim,
which catches copies with lowercased names and passages that consist almost entirely of slots.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.rows import limit_arrow_batch_size, packed, row_key, text_or_empty
from yearbook.llm.templates import SlotType, Tokens, canonicalise_tokens, classify_slots
from yearbook.llm.words import (
    iter_chunk_slices,
    mix_bits,
    sizes_to_offsets,
    hash_windows,
)
from yearbook.operators.skew import skew_join
from yearbook.sources.scratch import materialize

_WINDOW_SCHEMA = "window bigint, place bigint, n_tokens bigint, is_template boolean, slots array<byte>, values array<bigint>"

# The bitmap filter has 2 ** bits entries: a few hundred per benchmark window, clamped to these bounds (max 32 MiB).
_LEAST_SIEVE_BITS, _MOST_SIEVE_BITS = 23, 28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Consistent alignments must cover at least `enough_tokens` tokens or an `enough_share` fraction of the item. An
    alignment is consistent if it has at most `conflict_share` conflicts per slot. Items shorter than a window must
    match in full. Items with fewer than `least_item_tokens` tokens are too generic to indicate a leak and never match.
    """

    window_tokens: int = 8
    least_item_tokens: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.5
    conflict_share: float = 0.1


def _iter_windows(
    widths: list[int], sieve: Broadcast | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's verbatim and template windows that pass the optional bitmap filter `sieve`.

    A template window needs at least as many literal tokens as slots, or it would match any list of numbers or names.
    """
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        tokens = Tokens(rows["text"].to_pylist())
        slot_types = classify_slots(tokens)
        variants = {
            False: (tokens.values, np.zeros_like(slot_types)),
            True: (canonicalise_tokens(tokens, slot_types), slot_types),
        }
        for is_template, (values, slots) in variants.items():
            for width in widths:
                hashes = mix_bits(hash_windows(values, width) + np.uint64(is_template))
                starts = (
                    np.arange(len(hashes))
                    if sieve is None
                    else _probe_bitmap(sieve.value, hashes)
                )
                row_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
                token_idx = starts[:, None] + np.arange(width)
                is_valid = (starts + width <= tokens.offsets[row_idx + 1]) & (
                    2 * np.count_nonzero(slots[token_idx], 1) <= width
                )
                starts = starts[is_valid]
                row_idx = row_idx[is_valid]
                token_idx = token_idx[is_valid].ravel()
                to_list_array = partial(
                    pa.ListArray.from_arrays,
                    sizes_to_offsets(np.full(len(starts), width)),
                )
                columns = {
                    "key": rows["key"].take(row_idx),
                    "window": hashes[starts].view(np.int64),
                    "place": starts - tokens.offsets[row_idx],
                    "n_tokens": np.diff(tokens.offsets)[row_idx],
                    "is_template": np.full(len(starts), is_template),
                    "slots": to_list_array(slots[token_idx].view(np.int8)),
                    "values": to_list_array(tokens.values[token_idx].view(np.int64)),
                }
                yield pa.record_batch(columns)


def _extract_windows(
    df: DataFrame, key: Column, widths: list[int], sieve: Broadcast | None = None
) -> DataFrame:
    texts = limit_arrow_batch_size(df).select(
        key.alias("key"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        partial(_iter_windows, widths, sieve),
        f"key {dict(texts.dtypes)['key']}, {_WINDOW_SCHEMA}",
    )


def _broadcast_bitmap_filter(item_windows: DataFrame, n_windows: int) -> Broadcast:
    """Broadcast a bitmap of benchmark window hashes so that tasks can drop non-matching windows before the join."""
    size = 2 ** min(
        max(n_windows.bit_length() + 9, _LEAST_SIEVE_BITS), _MOST_SIEVE_BITS
    )
    bit_indices = item_windows.select(F.pmod("window", F.lit(size)).alias("entry"))
    bits = F.expr("bit_or(shiftleft(1L, int(entry % 64)))").alias("bits")
    words = (
        bit_indices.groupBy(F.shiftright("entry", 6).alias("word")).agg(bits).toArrow()
    )
    bitmap = np.zeros(size // 64, "<i8")
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return item_windows.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _probe_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit_indices = hashes.view(np.int64) & (8 * len(bitmap) - 1)
    return np.flatnonzero(
        (bitmap.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1).view(
            bool
        )
    )


def _count_slot_conflicts(slots: Column) -> Column:
    """Count conflicting mappings: extra document values per item value, plus extra item names per document name."""

    def count_duplicates(pairs: Column, field: str) -> Column:
        return F.size(pairs) - F.size(F.array_distinct(pairs[field]))

    pairs = F.array_distinct(
        F.transform(slots, lambda token: token.dropFields("place"))
    )
    return count_duplicates(pairs, "wanted") + count_duplicates(
        F.filter(pairs, lambda pair: pair["slot"] == SlotType.NAME.value), "found"
    )


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    all_widths = list(range(config.least_item_tokens, config.window_tokens + 1))
    width = F.size("slots")
    item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    item_windows = _extract_windows(
        benchmark.select("item_id", "text").distinct(), item_key, all_widths
    )
    item_windows = materialize(
        item_windows.filter(width == F.least("n_tokens", F.lit(config.window_tokens)))
    )
    n_windows, widths = item_windows.agg(F.count("*"), F.collect_set(width)).first()
    doc_windows = _extract_windows(
        docs, row_key(), widths, _broadcast_bitmap_filter(item_windows, n_windows)
    ).select("key", "window", "place", "values")
    item_lookup = item_windows.withColumnsRenamed(
        {"key": "item", "place": "item_place", "values": "item_values"}
    )

    def align_token(slot: Column, offset: Column) -> Column:
        values = F.col("item_values")[offset].alias("wanted"), F.col("values")[
            offset
        ].alias("found")
        return F.struct(
            (F.col("item_place") + offset).alias("place"), slot.alias("slot"), *values
        )

    # The collected sets are bounded: each holds every token of a single item at most once.
    group_cols = ["key", "item", "n_tokens"]
    alignments = (
        skew_join(doc_windows, item_lookup, ["window"])
        .withColumn("token", F.explode(F.transform("slots", align_token)))
        .groupBy(*group_cols, "is_template", F.col("place") - F.col("item_place"))
        .agg(F.collect_set("token").alias("tokens"))
        .withColumn(
            "slots",
            F.filter("tokens", lambda token: token["slot"] != SlotType.LITERAL.value),
        )
    )
    is_changed = F.col("wanted") != F.col("found")
    match_stats = (
        alignments.filter(
            _count_slot_conflicts(F.col("slots"))
            <= config.conflict_share * F.size("slots")
        )
        .select(*group_cols, F.inline("tokens"))
        .groupBy(*group_cols)
        .agg(
            F.size(F.collect_set("place")).cast("bigint").alias("matched_tokens"),
            F.size(F.collect_set(F.when(is_changed, F.col("place"))))
            .cast("bigint")
            .alias("changed_slots"),
        )
        .withColumn("coverage", F.col("matched_tokens") / F.col("n_tokens"))
    )
    meets_threshold = (F.col("matched_tokens") >= config.enough_tokens) | (
        F.col("coverage") >= config.enough_share
    )
    return match_stats.filter(meets_threshold).select(
        "key", "item.item_id", "matched_tokens", "coverage", "changed_slots"
    )


def _with_longest_leak(df: DataFrame, leaks: DataFrame) -> DataFrame:
    leak = F.struct(*leaks.drop("key").columns)
    longest_leak = F.min_by(
        leak, F.struct((-F.col("matched_tokens")).alias("rank"), leak.alias("leak"))
    )
    leak_summary = materialize(
        leaks.groupBy("key").agg(
            F.count("*").alias("n_items"), longest_leak.alias("worst")
        )
    )
    return skew_join(df, leak_summary, ["key"], "left")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    `matched_tokens` and `coverage` measure how much of the item matched. `changed_slots` counts the numbers, names and
    units that differ in the document. Duplicate rows count once on either side, and null text never matches.
    """
    return (
        _match_benchmark_items(docs, benchmark, config)
        .select("key.doc_id", "*")
        .drop("key")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each input row's `contaminated` flag, matched item count `n_items` and longest leak (see `find_leaks`).

    Ties are broken by the lowest `item_id`. Each row is evaluated on its own text, regardless of its ID.
    """
    joined = _with_longest_leak(
        docs.select(row_key().alias("key")),
        _match_benchmark_items(docs, benchmark, config),
    )
    contaminated = F.col("n_items").isNotNull().alias("contaminated")
    return joined.select(
        "key.doc_id", contaminated, F.zeroifnull("n_items").alias("n_items"), "worst.*"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all input columns."""
    joined = _with_longest_leak(
        packed(docs, key=row_key()), _match_benchmark_items(docs, benchmark, config)
    )
    return joined.filter(F.col("n_items").isNull()).select("row.*")
