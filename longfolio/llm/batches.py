"""Vectorized word splitting and hashing for Arrow batches, without a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from longfolio.shipping import register_module_by_value

register_module_by_value(__name__)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# UTF-8 lead bytes of the Latin-1 and general punctuation blocks, mapped to their sequence lengths.
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}


class WordSpans(NamedTuple):
    """Words as spans of ``data``. Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash every word, or its first ``max_bytes``, to 64 bits, eight bytes at a time."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        # Words never contain spaces, so mapping spaces to zero makes the zero padding unambiguous.
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data ^ 32, strides=(1,))
        hashes = mix(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * (segment_positions(tail_counts) + 1)
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        tail_blocks = blocks[self.starts[word_idx] + offsets] & masks
        tail_blocks = mix(mix(tail_blocks) + offsets.astype(np.uint64))
        hashes[long_idx] += segment_sums(tail_blocks, lengths_to_offsets(tail_counts))
        return hashes


def slice_by_bytes(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[slice]:
    """Split a batch into slices of about ``max_bytes`` each, keeping every text whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls count as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def find_words(texts: pa.Array, drop_punctuation: bool = False) -> WordSpans:
    """Split texts on ASCII whitespace and, optionally, on punctuation."""
    raw, bounds = text_bytes(texts)
    data = np.concatenate([np.insert(raw, bounds[:-1], 32), np.full(8, 32, np.uint8)])
    if drop_punctuation:
        is_word_byte = (
            (data > 127) | ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)
        )
        for lead_byte, length in _PUNCTUATION_LEAD_BYTES.items():
            is_word_byte[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
            ] = False
    else:
        is_word_byte = (data != 32) & (data - 9 > 4)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = edges[::2]
    text_starts = bounds + np.arange(1, len(bounds) + 1)
    return WordSpans(
        data,
        starts,
        edges[1::2] - starts,
        starts.searchsorted(text_starts),
        text_starts,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat string array of words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), bounds - np.flatnonzero(~is_word).searchsorted(bounds)


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and per-text offsets. A shorter non-empty text is one n-gram."""
    word_counts = np.diff(bounds)
    positions = np.arange(len(hashes)) + np.repeat(
        np.arange(len(word_counts)) * (n - 1), word_counts
    )
    padded = np.zeros(len(hashes) + (len(word_counts) + 1) * (n - 1), np.uint64)
    padded[positions] = hashes
    combined = padded[: len(padded) - n + 1].copy()
    for step in range(1, n):
        combined *= _HASH_MULTIPLIER
        combined += padded[step : step + len(combined)]
    ngram_counts = np.maximum(word_counts - n + 1, np.minimum(word_counts, 1))
    starts = bounds[:-1] + np.arange(len(word_counts)) * (n - 1)
    return mix(combined[spans(starts, ngram_counts)]), lengths_to_offsets(ngram_counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its segment."""
    return spans(np.zeros(len(lengths), np.int64), lengths)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``; empty segments sum to 0."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap each segment of ``values`` as one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
