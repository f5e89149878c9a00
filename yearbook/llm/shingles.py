"""Word shingle sets, with fast similarity sketches and exact intersection counts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yearbook.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix_bits,
    sizes_to_offsets,
    is_run_start,
)

_EMPTY = np.iinfo(np.uint64).max
_SLAB_COLUMNS = 4096


class ShingleSets(NamedTuple):
    """Sorted sets of shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owner(self) -> np.ndarray:
        """The index of the set that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def between(self, start: int, stop: int) -> "ShingleSets":
        """Return the sets in the index range `[start, stop)`."""
        offsets = self.offsets[start : stop + 1]
        return self._replace(
            hashes=self.hashes[offsets[0] : offsets[-1]], offsets=offsets - offsets[0]
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            xxhash.xxh3_128_digest(set_hashes.data)
            for set_hashes in np.split(self.hashes, self.offsets[1:-1])
        ]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's distinct word n-grams, lowercasing A-Z. A text under `shingle_size` words is one shingle."""
    words = Words(pc.ascii_lower(texts))
    remaining = words.remaining()
    hashes = np.zeros(len(remaining), np.uint64)
    for shift in range(shingle_size):
        hashes *= GOLDEN_GAMMA
        hashes += np.roll(words.hashes, -shift) * (remaining > shift)
    is_shingle = remaining >= shingle_size
    is_shingle[words.firsts[words.counts > 0]] = True
    hashes = hashes[is_shingle]
    set_indices = words.owner[is_shingle]
    is_set_start = is_run_start(set_indices)
    for set_hashes in np.split(hashes, np.flatnonzero(is_set_start)):
        set_hashes.sort()
    is_distinct = is_set_start | is_run_start(hashes)
    return ShingleSets(
        hashes[is_distinct],
        sizes_to_offsets(np.bincount(set_indices[is_distinct], minlength=len(texts))),
    )


def compute_similarity_sketches(sets: ShingleSets, sketch_size: int) -> np.ndarray:
    """Compute one sketch per set. Two sketches match in a bin with probability equal to the sets' Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes every shingle to a
    bin and a value, and each bin keeps the minimum value from its earliest round. After `sketch_size` rounds, each
    further round assigns all shingles to the next bin, so even a singleton set fills every bin. A set is skipped once
    its sketch is full, which takes O(sketch_size log sketch_size + shingles) work. The fraction of matching bins obeys
    Chernoff bounds for sets of any size. Later rounds cannot change a full sketch, so they run in batches.
    """
    sketches = np.full((len(sets.sizes), sketch_size), _EMPTY)
    hashes = sets.hashes
    set_indices = sets.owner
    n_rounds = 0
    while len(hashes):
        rounds = np.arange(
            n_rounds,
            min(n_rounds + 1 + n_rounds // 2, 2 * sketch_size),
            dtype=np.uint64,
        )[:, None]
        round_hashes = mix_bits(hashes + mix_bits(rounds))
        bins = np.where(
            rounds < sketch_size,
            (round_hashes >> 40) * sketch_size >> 24,
            rounds % sketch_size,
        ).view(np.int64)
        values = rounds << 40 | round_hashes & (2**40 - 1)
        np.minimum.at(
            sketches.ravel(), (set_indices * sketch_size + bins).ravel(), values.ravel()
        )
        has_empty_bins = (sketches == _EMPTY).any(axis=1)[set_indices]
        hashes = hashes[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        n_rounds = n_rounds + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into `n_bands` equal LSH bands and return one hash per band."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for band_row in np.moveaxis(sketches.reshape(len(sketches), n_bands, -1), 2, 0):
        keys = mix_bits(keys ^ band_row)
    return keys.view(np.int64)


def count_shared_shingles(sets: ShingleSets, probes: int) -> np.ndarray:
    """Count the shingles that each of the first `probes` sets shares with every set.

    Computed as a product of binary matrices, restricted to shingles that occur in a probe and at least one other set.
    """
    n_sets = len(sets.sizes)
    probe_hashes = np.sort(sets.hashes[: sets.offsets[probes]])
    columns = np.searchsorted(probe_hashes, sets.hashes)
    in_probes = probe_hashes.take(columns, mode="clip") == sets.hashes
    rows = sets.owner[in_probes]
    columns = columns[in_probes]
    if probes == 1:
        return np.bincount(rows, minlength=n_sets)[None]

    is_shared = np.bincount(columns) > 1
    in_shared_column = is_shared[columns]
    rows = rows[in_shared_column]
    columns = sizes_to_offsets(is_shared)[columns[in_shared_column]]
    shared_counts = np.zeros((probes, n_sets), np.int64)
    n_columns = np.count_nonzero(is_shared)
    for block_start in range(0, n_columns, _SLAB_COLUMNS):
        in_block = (columns >= block_start) & (columns < block_start + _SLAB_COLUMNS)
        block = np.zeros(
            (n_sets, min(_SLAB_COLUMNS, n_columns - block_start)), np.float32
        )
        block[rows[in_block], columns[in_block] - block_start] = 1
        shared_counts += (block[:probes] @ block.T).astype(np.int64)
    return shared_counts
