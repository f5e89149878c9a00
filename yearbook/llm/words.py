"""Vectorised tokenisation of text batches into flat NumPy arrays of word offsets and 64-bit hashes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Tasks process texts in chunks of about this size to bound memory use and improve CPU cache locality.
CHUNK_BYTES = 2**20
_ROW_BYTES = 512

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finaliser constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 48


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes of non-null texts, and the text offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each covering at most `chunk_bytes` bytes plus one text."""
    cumulative_bytes = get_text_buffers(texts)[1][:-1] + _ROW_BYTES * np.arange(
        len(texts)
    )
    chunk_starts = np.flatnonzero(
        is_run_start(cumulative_bytes // chunk_bytes)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*chunk_starts, len(texts)]))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]`. Short spans use a vectorised path that reads eight bytes at a time."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix_bits(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN))
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix_bits(
            hashes[pending]
            ^ uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    long_indices = np.flatnonzero(lengths > _LONG_SPAN)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded.data[a:b]) for a, b in spans),
        np.uint64,
        len(long_indices),
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of `window_size` hashes, indexed by start position."""
    window_count = max(0, len(hashes) - window_size + 1)
    window_hashes = hashes[:window_count].copy()
    for offset in range(1, window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + window_count]
    return window_hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data >= 0x09) & (data <= 0x0D)


class Words:
    """A batch of non-null texts, tokenised on ASCII whitespace.

    `counts` and `firsts` have one entry per text. `starts`, `ends`, `hashes` and `owner` (the row index of the source
    text) have one entry per word.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = get_text_buffers(texts)
        in_word = np.concatenate([[False], ~is_space(self.data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.hashes = hash_spans(self.data, self.starts, self.ends)
        bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - np.repeat(self.firsts, self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.firsts + self.counts, self.counts) - np.arange(
            len(self.hashes)
        )
