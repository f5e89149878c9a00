"""Re-Pair grammar compression of token ids (Larsson and Moffat, 2000), with random-access decoding."""

from dataclasses import dataclass

import numpy as np

from yearbook.llm.words import GOLDEN_GAMMA, sizes_to_offsets, is_run_start

# Storing a rule costs as much as four 16-bit symbols, so replacing a less frequent pair saves no space.
MIN_OCCURRENCES = 5

_MAX_SHORT_TERMINALS = 3 * 2**14
_MAX_RULES = 2**18
_FIRST_QUOTA, _LAST_QUOTA = 2**10, 2**14
_MIN_GAIN = 0.01
_TABLE_BITS = 18
_UNRANKED = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class Grammar:
    """A grammar whose first symbols map to the token ids in `terminals` and the rest to the symbol pairs in `rules`.

    `lengths` holds the number of token ids that each symbol expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in the range [start, stop) from `symbols`, skipping rules outside that range."""
        ids = np.empty(stop - start, np.uint32)
        offsets = sizes_to_offsets(self.lengths.take(symbols)) - start
        out_of_bounds = (offsets[:-1] < 0) | (offsets[1:] > len(ids))
        for clip in (False, True):
            self._fill(
                ids,
                symbols[out_of_bounds == clip],
                offsets[:-1][out_of_bounds == clip],
                clip,
            )
        return ids

    def _fill(
        self, ids: np.ndarray, symbols: np.ndarray, offsets: np.ndarray, clip: bool
    ) -> None:
        first_rule, (left_symbols, right_symbols) = len(self.terminals), self.rules.T
        while len(symbols):
            if clip:
                in_range = (offsets < len(ids)) & (
                    offsets + self.lengths.take(symbols) > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            terminal_idx = np.flatnonzero(symbols < first_rule)
            nonterminal_idx = np.flatnonzero(symbols >= first_rule)
            ids[offsets[terminal_idx]] = self.terminals.take(symbols[terminal_idx])
            rule_ids = symbols[nonterminal_idx].astype(np.intp) - first_rule
            offsets = offsets[nonterminal_idx]
            left = left_symbols[rule_ids]
            symbols = np.concatenate([left, right_symbols[rule_ids]])
            offsets = np.concatenate([offsets, offsets + self.lengths.take(left)])


def _find_frequent_pairs(pairs: np.ndarray, quota: int) -> np.ndarray:
    """Return up to `quota` pairs that occur at least `MIN_OCCURRENCES` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    lag = MIN_OCCURRENCES - 1
    repeats = sorted_pairs[lag:].compress(sorted_pairs[lag:] == sorted_pairs[:-lag])
    run_starts = np.flatnonzero(is_run_start(repeats))
    return repeats[
        run_starts[
            np.argsort(-np.diff(run_starts, append=len(repeats)), kind="stable")[:quota]
        ]
    ]


def _find_replaceable_pairs(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and ranks of the occurrences of `top_pairs` that outrank their overlapping neighbours.

    In a run of one repeated symbol, every other position is selected. On a hash collision in the lookup table, the
    less frequent pair is deferred to a later pass.
    """
    bits = 8 * pairs.itemsize
    multiplier = pairs.dtype.type(GOLDEN_GAMMA >> (64 - bits))
    table = np.full(2**_TABLE_BITS, len(top_pairs) - 1, np.uint16)
    np.minimum.at(
        table,
        top_pairs * multiplier >> (bits - _TABLE_BITS),
        np.arange(len(top_pairs), dtype=np.uint16),
    )
    ranks = table.take((pairs * multiplier >> (bits - _TABLE_BITS)).astype(np.intp))
    priority = np.full(len(pairs) + 2, _UNRANKED, np.uint16)
    priority[1:-1] = ranks * 2 | (top_pairs.take(ranks) != pairs) * np.uint16(_UNRANKED)
    priority[::2] |= 1
    positions = np.flatnonzero(
        (priority[1:-1] < priority[:-2]) & (priority[1:-1] < priority[2:])
    )
    return positions, ranks[positions].astype(np.intp)


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress `ids` into a grammar and a sequence of its symbols.

    Each pass counts all adjacent pairs and replaces the most frequent with new symbols. Standard Re-Pair replaces one
    pair per pass. This version replaces a growing number, resolving overlaps by frequency, so it needs only a few
    passes. It stops when the gain is negligible or the symbol space is exhausted. Symbols are 16-bit unless the
    number of distinct ids requires more.
    """
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used).astype("<u4")
    symbol_dtype, pair_dtype = map(
        np.dtype,
        ("<u2", "<u4") if len(terminals) <= _MAX_SHORT_TERMINALS else ("<u4", "<u8"),
    )
    sequence = sizes_to_offsets(is_used).astype(symbol_dtype).take(ids)
    rules = np.zeros((0, 2), symbol_dtype)
    lengths = np.ones(len(terminals), "<u4")
    max_symbols = min(np.iinfo(symbol_dtype).max, len(terminals) + _MAX_RULES)
    quota = _FIRST_QUOTA
    while len(sequence) > 1:
        pairs = np.ndarray(
            len(sequence) - 1, pair_dtype, sequence, strides=sequence.strides
        ).copy()
        top_pairs = _find_frequent_pairs(pairs, min(quota, max_symbols - len(lengths)))
        if not len(top_pairs):
            break
        positions, ranks = _find_replaceable_pairs(pairs, top_pairs)
        is_frequent = np.bincount(ranks, minlength=len(top_pairs)) >= MIN_OCCURRENCES
        selected = np.flatnonzero(is_frequent[ranks])
        positions = positions[selected]
        sequence[positions] = (sizes_to_offsets(is_frequent) + len(lengths)).astype(
            symbol_dtype
        )[ranks[selected]]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence = sequence.compress(keep_mask)
        new_rules = top_pairs[is_frequent].view(symbol_dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1, dtype="<u4")])
        if len(positions) <= _MIN_GAIN * len(sequence):
            break
        quota = min(2 * quota, _LAST_QUOTA)
    return Grammar(terminals, rules, lengths), sequence
