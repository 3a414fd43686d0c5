"""Executor-side helpers for the Jaccard join: shingle sets, blocking keys and per-tile matching."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from longfolio.llm.batches import (
    lengths_to_offsets,
    find_words,
    mix,
    ngram_hashes,
    segment_positions,
    spans,
)
from longfolio.shipping import register_module_by_value

register_module_by_value(__name__)

BANDS = 64
"""Band ``b`` covers set sizes ``2**(b - 1)`` to ``2**b - 1``. A key's band is ``key % BANDS``."""


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size in ``words`` and the minimum Jaccard similarity, in ``percent``, for a match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def holds(self, overlap, summed_sizes):
        """Return whether two sets sharing ``overlap`` shingles meet the similarity threshold."""
        return 100 * overlap >= self.percent * (summed_sizes - overlap)

    def max_difference(self, size):
        """Return the maximum symmetric difference of matching sets, given the smaller ``size``."""
        return size * (100 - self.percent) // self.percent


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and per-text offsets."""
    words = find_words(pc.ascii_lower(texts))
    hashes, offsets = ngram_hashes(words.hashes(), words.bounds, shingle_size)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], offsets - np.flatnonzero(~is_first).searchsorted(
        offsets
    )


def band_keys(
    hashes: np.ndarray, offsets: np.ndarray, similarity: SimilaritySettings
) -> pa.ListArray:
    """Generate blocking keys so that any two matching sets share one in the smaller set's band.

    Each band hashes shingles into a fixed number of buckets. Sets that differ in ``d`` shingles
    differ in at most ``d`` buckets, so they agree on one that is among the ``d + 1`` largest of
    both. Each key hashes an entire bucket, so a few frequent shingles don't create a hot key.
    """
    sizes = np.diff(offsets)
    min_bands = _size_band(-(-sizes * similarity.percent // 100))
    band_counts = (_size_band(sizes) - min_bands + 1) * (sizes > 0)
    set_indices = np.repeat(np.arange(len(sizes)), band_counts)
    bands = spans(min_bands, band_counts)
    sizes = sizes[set_indices]
    max_sizes = 2**bands - 1
    bucket_counts = (similarity.max_difference(max_sizes) + 1) * 5 // 4
    key_counts = similarity.max_difference(np.minimum(sizes, max_sizes)) + 1

    shingles = hashes[spans(offsets[set_indices], sizes)]
    bucket_offsets = lengths_to_offsets(bucket_counts)
    bucket_ids = (shingles >> 33).view(np.int64) * np.repeat(bucket_counts, sizes) >> 31
    bucket_ids += np.repeat(bucket_offsets[:-1], sizes)
    # Shingles are sorted, so buckets are contiguous and can be summed by differencing prefix sums.
    bucket_sizes = np.bincount(bucket_ids, minlength=bucket_offsets[-1])
    bucket_sums = np.diff(
        np.insert(np.cumsum(shingles), 0, 0)[lengths_to_offsets(bucket_sizes)]
    )

    size_order = np.argsort(
        (np.repeat(np.arange(len(bucket_counts)), bucket_counts) << 32) - bucket_sizes,
        kind="stable",
    )
    selected = size_order[spans(bucket_offsets[:-1], key_counts)]
    keys = mix(
        bucket_sums[selected]
        + mix(segment_positions(bucket_counts)[selected].view(np.uint64) + 1)
    ).view(np.int64)
    keys = keys & -BANDS | np.repeat(bands, key_counts)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(key_counts)[lengths_to_offsets(band_counts)], keys
    )


def tile_components(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    num_left: int,
    similarity: SimilaritySettings,
) -> np.ndarray:
    """Return the minimum label of each set's connected component within a tile.

    The first ``num_left`` sets are compared with the remaining sets, or with each other if none
    remain. Sets with the same label are already connected and are not compared.
    """
    labels = labels.copy()
    for left, right, _ in iter_similar_pairs(sets, labels, num_left, similarity):
        min_label, max_label = sorted((labels[left], labels[right]))
        labels[labels == max_label] = min_label
    return labels


def iter_similar_pairs(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    num_left: int,
    similarity: SimilaritySettings,
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of matching sets whose ``labels`` differ when compared.

    Each bit that differs between two signatures implies a shingle in only one of the sets, which
    gives an upper bound on the overlap (Sandes et al. 2020).
    """
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = bitmap_signatures(sets, max(64, 4 << int(sizes.max()).bit_length()))
    for left in range(num_left):
        start = num_left if num_left < len(sets) else left + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[left])
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
            axis=1, dtype=np.int64
        )
        summed_sizes = sizes[candidates] + sizes[left]
        max_overlap = np.minimum(
            (summed_sizes - hamming_distances) // 2,
            np.minimum(sizes[candidates], sizes[left]),
        )
        for right in candidates[similarity.holds(max_overlap, summed_sizes)]:
            if labels[left] != labels[right]:
                overlap = _intersection_size(sets[left], sets[right])
                if similarity.holds(overlap, sizes[left] + sizes[right]):
                    yield left, right, overlap


def bitmap_signatures(sets: Sequence[np.ndarray], num_bits: int) -> np.ndarray:
    """Return a uint64 row per set, toggling one of ``num_bits`` (a power of two) per shingle."""
    bit_counts = (
        np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits)
        for shingles in sets
    )
    return np.array([np.packbits(counts & 1) for counts in bit_counts]).view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
