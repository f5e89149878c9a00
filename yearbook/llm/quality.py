"""Quality filters based on the fraction of a text covered by repeated n-grams and lines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.llm.rows import limit_arrow_batch_size, packed, apply_text_udf
from yearbook.llm.words import (
    GOLDEN_GAMMA,
    Words,
    hash_spans,
    mix_bits,
    sizes_to_offsets,
    is_run_start,
)

SYMBOLS = b"#*$%&|<>"

# Maximum fraction of word characters in repeated n-grams, keyed by n. Short n-grams repeat often in normal prose.
_MAX_DUP_NGRAM_FRACTIONS = {2: 0.9, 3: 0.6, 5: 0.4, 10: 0.3}


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. The first three are the base rules; shares are fractions of word characters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=_MAX_DUP_NGRAM_FRACTIONS.copy
    )
    max_line_share: float = 0.2
    max_symbol_share: float = 0.05


def _find_repeated_ngrams(
    words: Words, lengths: Sequence[int]
) -> dict[int, np.ndarray]:
    """Return, for each n-gram length, the indices of the words covered by an n-gram that repeats within its text.

    A rolling hash is extended by one word per length. Only a repeated n-gram can be the prefix of a longer repeated
    one, so all others are pruned.
    """
    positions = np.arange(len(words.hashes))
    remaining = words.remaining()
    hashes = mix_bits(words.owner)
    covered = {}
    for length in range(1, max(lengths) + 1):
        in_bounds = remaining[positions] >= length
        positions = positions[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + words.hashes[positions + length - 1]
        if length in lengths:
            order = np.argsort(hashes)
            is_first = is_run_start(hashes[order])
            repeated = order[~(is_first & np.roll(is_first, -1))]
            positions = positions[repeated]
            hashes = hashes[repeated]
            is_covered = np.zeros(len(words.hashes), bool)
            for offset in range(length):
                is_covered[positions + offset] = True
            covered[length] = np.flatnonzero(is_covered)
    return covered


def _find_repeated_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, stop) word indices of each non-blank line that duplicates an earlier line in its text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, words.offsets[1:]]))
    start_word = np.searchsorted(words.starts, starts)
    stop_word = np.searchsorted(words.starts, ends)
    non_blank = np.flatnonzero(start_word < stop_word)
    hashes = hash_spans(words.data, starts[non_blank], ends[non_blank]) ^ mix_bits(
        words.owner[start_word[non_blank]]
    )
    order = np.argsort(hashes, kind="stable")
    duplicates = non_blank[order[~is_run_start(hashes[order])]]
    return start_word[duplicates], stop_word[duplicates]


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)

    def sum_per_doc(
        positions: np.ndarray | slice, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owner[positions], weights, len(texts)).astype(np.int64)

    is_continuation_byte = (words.data & 0xC0) == 0x80
    word_lengths = (
        words.ends
        - words.starts
        - np.add.reduceat(is_continuation_byte, words.starts, dtype=np.int32)
    )
    char_offsets = sizes_to_offsets(word_lengths)
    symbol_positions = np.flatnonzero(
        reduce(np.logical_or, (words.data == symbol for symbol in SYMBOLS))
    )
    start_word, stop_word = _find_repeated_lines(words)
    covered = _find_repeated_ngrams(
        words, [rules.repeat_window, *rules.max_ngram_shares]
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_doc(slice(None), word_lengths),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.offsets)),
        "n_dup_lines": sum_per_doc(start_word),
        "n_repeat_words": sum_per_doc(covered[rules.repeat_window]),
        "dup_line_chars": sum_per_doc(
            start_word, char_offsets[stop_word] - char_offsets[start_word]
        ),
        **{
            f"dup_{n}gram_chars": sum_per_doc(covered[n], word_lengths[covered[n]])
            for n in rules.max_ngram_shares
        },
    }


def _with_quality_flags(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each `row` with its quality metrics and pass/fail flags."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    dup_limits = {"dup_line_chars": rules.max_line_share}
    dup_limits |= {
        f"dup_{n}gram_chars": limit for n, limit in rules.max_ngram_shares.items()
    }
    metrics = apply_text_udf(
        partial(_compute_metrics, rules),
        ", ".join(f"{name} bigint" for name in [*count_cols, *dup_limits]),
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    limits = dup_limits | {"n_symbols": rules.max_symbol_share}
    passed = reduce(
        and_,
        (F.col(name) <= limit * F.col("word_chars") for name, limit in limits.items()),
        ~base_failed,
    )
    doc_metrics = packed(limit_arrow_batch_size(docs), measures=metrics).select(
        "row", "measures.*"
    )
    return doc_metrics.select(
        "row",
        *count_cols,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        *dup_limits,
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the quality metrics and the `base_failed` and `kept` flags for each input row, without a shuffle.

    `n_repeat_words` and `dup_<n>gram_chars` count every occurrence of a repeated n-gram, including the first, and
    count overlaps once. `n_dup_lines` and `dup_line_chars` exclude a line's first occurrence. Character counts are
    code points within words. Rows are evaluated independently, so null and duplicate ids need no special handling.
    Null or empty text has all-zero metrics and fails the base rules.
    """
    return (
        _with_quality_flags(docs.select("doc_id", "text"), rules)
        .select("row.doc_id", "*")
        .drop("row")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns."""
    return _with_quality_flags(docs, rules).filter("kept").select("row.*")
