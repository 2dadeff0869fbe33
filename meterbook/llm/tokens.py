"""Vectorized tokenization of text batches with NumPy, avoiding a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the hash of its next element."""
    return mix64(hashes * _GOLDEN_GAMMA + following)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every `i`."""
    return np.repeat(starts - offsets(counts)[:-1], counts) + np.arange(counts.sum())


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` elements, indexed by its start position."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = extend(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace. Null text has no words.

    Word `i` is `data[starts[i]:stops[i]]`. Text `t` starts at byte `text_starts[t]` and contains
    the words from `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Tokenize the texts after applying an optional `bytes.translate` table."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation)
        text_starts = 1 + offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 0x20) | (codes - np.uint8(0x09) <= 0x0D - 0x09)
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = boundaries[0::2] + 1
        stops = boundaries[1::2] + 1
        return cls(
            data, text_starts, starts, stops, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = (self.stops - self.starts).clip(0, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        if len(long_words := np.flatnonzero(lengths > 8)):
            n_chunks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, n_chunks)
            byte_offsets = 8 * concat_ranges(np.ones_like(n_chunks), n_chunks)
            chunk_sizes = np.minimum(lengths[word_indices] - byte_offsets, 8)
            chunks = (
                uint64_view[self.starts[word_indices] + byte_offsets]
                & _LOW_BYTE_MASKS[chunk_sizes]
            )
            chunks = extend(byte_offsets.astype(np.uint64), chunks)
            hashes[long_words] += np.add.reduceat(chunks, offsets(n_chunks)[:-1])
        return hashes + lengths.astype(np.uint64) * _GOLDEN_GAMMA


# Translation table for `Words.of` that lowercases ASCII letters.
ASCII_LOWER = bytes(range(256)).lower()
