"""Vectorized shingling and one-permutation MinHash signatures for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from ledgerkit.llm.arrays import (
    split_lowercase_words,
    lengths_to_offsets,
    positions_in_rows,
    to_python_strings,
)

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


class ShingleSets(NamedTuple):
    """Each text's sorted, distinct 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray


def _mix64(values: np.ndarray) -> np.ndarray:
    for shift, factor in _MIX_STEPS:
        values = (values ^ values >> shift) * factor
    return values ^ values >> 31


def compute_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's shingles of `width` lowercased words. A shorter text yields one, or none if it has no words."""
    words, n_words = split_lowercase_words(texts)
    distinct_words = to_python_strings(words.dictionary.cast(pa.binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(
        word_hashes[words.indices.to_numpy()], np.repeat(np.cumsum(n_words), padding), 0
    )

    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in range(width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_GAMMA
            + padded[position : position + len(rolling_hashes)]
        )
    counts = np.maximum(n_words + padding - width + 1, 0)
    hashes = _mix64(
        rolling_hashes[
            np.repeat(lengths_to_offsets(n_words + padding)[:-1], counts)
            + positions_in_rows(counts)
        ]
    )

    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


def compute_signatures(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Return each set's minimum hash in each of `n_bins` equal ranges, or all zeros for an empty set.

    An empty bin probes other bins in an order determined only by its index, and copies the value of the first
    originally non-empty one. This is Shrivastava's optimal densification (2017): the probability that two sets
    collide in a bin still equals their Jaccard similarity.
    """
    sizes = np.diff(sets.offsets)
    flat_bins = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + (
        (sets.hashes >> 32) * n_bins >> 32
    ).astype(np.int64)
    bin_starts = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    signatures = np.zeros((len(sizes), n_bins), np.uint64)
    is_filled = np.zeros((len(sizes), n_bins), bool)
    signatures.flat[flat_bins[bin_starts]], is_filled.flat[flat_bins[bin_starts]] = (
        sets.hashes[bin_starts],
        True,
    )

    rows, empty_bins = np.nonzero(~is_filled & (sizes > 0)[:, None])
    seeds = np.arange(n_bins, dtype=np.uint64)
    while len(rows):
        seeds += np.uint64(n_bins)
        probed_bins = (_mix64(seeds * _GOLDEN_GAMMA) % n_bins).astype(np.int64)[
            empty_bins
        ]
        found = is_filled[rows, probed_bins]
        signatures[rows[found], empty_bins[found]] = signatures[
            rows[found], probed_bins[found]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal bands and return an LSH bucket key for each band."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for band_values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = _mix64(keys * _GOLDEN_GAMMA + band_values)
    return keys.view(np.int64)
