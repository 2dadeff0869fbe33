"""FM-index over one shard of passages, with all searches vectorized as array operations."""

from collections.abc import Iterable

import numpy as np

from meterbook.llm.tokens import offsets, concat_ranges

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """An integer sequence stored as one packed bit vector per level, in wavelet matrix layout.

    Each level stores one of the `bits` of every value, then stably partitions the values for the
    next level: those with a 0 bit go left and those with a 1 bit go right.
    """

    def __init__(self, values: np.ndarray, bits: Iterable[int]) -> None:
        self._levels = []
        for bit in bits:
            is_set = (values >> bit & 1).astype(bool)
            packed = np.packbits(
                np.pad(is_set, (0, 64 - len(is_set) % 64)), bitorder="little"
            )
            blocks = packed.view("<u8")
            ranks = offsets(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append((bit, blocks, ranks, len(is_set) - int(ranks[-1])))
            values = np.concatenate([values[~is_set], values[is_set]])

    def follow(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position through all levels, following the bits of the corresponding value.

        With the least significant bit first, the result is the number of smaller values in the
        whole sequence plus the number of equal values before the position.
        """
        for bit, blocks, ranks, n_zeros in self._levels:
            rank1 = _rank1(blocks, ranks, positions)
            positions = np.where(values >> bit & 1, n_zeros + rank1, positions - rank1)
        return positions

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each half-open range [`intervals[0]`, `intervals[1]`).

        The tree must be built with the most significant bit first.
        """
        minima = np.zeros(intervals.shape[1], np.int64)
        for bit, blocks, ranks, n_zeros in self._levels:
            rank1 = _rank1(blocks, ranks, intervals)
            rank0 = intervals - rank1
            only_ones = rank0[0] == rank0[1]
            minima += only_ones * (1 << bit)
            intervals = np.where(only_ones, n_zeros + rank1, rank0)
        return minima


class FmIndex:
    """FM-index over passages with the given `lengths`. Symbols start at 1 and owner ids at 0.

    Neither the text nor its suffix array is retained. The Burrows-Wheeler transform and the owner
    id of each suffix are stored as wavelet trees. The longest common prefix (LCP) array is used to
    shorten matches.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, owner_ids: np.ndarray
    ) -> None:
        text = np.zeros(len(symbols) + len(lengths), np.int32)
        text[concat_ranges(offsets(lengths + 1)[:-1], lengths)] = symbols
        suffix_array, self._common = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        self._top_symbol = int(text.max())
        self._transform = WaveletTree(
            text[suffix_array - 1], range(self._top_symbol.bit_length())
        )
        owner_bits = reversed(range(int(owner_ids.max()).bit_length()))
        suffix_owners = np.repeat(owner_ids.astype(np.int32), lengths + 1)[suffix_array]
        self._owners = WaveletTree(suffix_owners, owner_bits)
        next_smaller = self._size - _previous_smaller(self._common[::-1])[::-1]
        self._enclosing = np.stack([_previous_smaller(self._common), next_smaller])

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owner_ids: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each position, among passages with a lower owner id.

        Each query passage is scanned right to left. A step extends the match to the left by
        backward search. If the result does not occur under a lower owner id, the match is instead
        truncated to the longest prefix shared by more suffixes. A passage therefore takes at most
        two steps per symbol.
        """
        statistics = np.zeros(len(symbols), np.int32)
        bounds = offsets(lengths)
        starts = bounds[:-1]
        positions = bounds[1:] - 1
        match_lengths = np.zeros(len(lengths), np.int32)
        intervals = np.repeat([[0], [self._size]], len(lengths), axis=1)
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, axis=1)
            owner_ids = owner_ids[active]

            extended = self._transform.follow(symbols[positions], intervals)
            can_extend = (extended[0] < extended[1]) & (
                symbols[positions] <= self._top_symbol
            )
            can_extend[can_extend] = (
                self._owners.minimum(extended.compress(can_extend, axis=1))
                < owner_ids[can_extend]
            )

            boundary = np.where(
                self._common[intervals[0]] >= self._common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            should_advance = can_extend | (match_lengths == 0)
            match_lengths = np.where(
                can_extend, match_lengths + 1, np.maximum(self._common[boundary], 0)
            )
            intervals = np.where(
                can_extend, extended, self._enclosing.take(boundary, axis=1)
            )
            statistics[positions] = match_lengths
            positions = positions - should_advance
        return statistics


def _rank1(blocks: np.ndarray, ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    block = positions >> 6
    return ranks.take(block) + np.bitwise_count(
        blocks.take(block) & _LOW_BIT_MASKS.take(positions & 63)
    )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP of each suffix with the previous one.

    Each 0 separator is treated as a unique symbol, so matches never cross passage boundaries. The
    LCP array is padded with -1 at both ends.
    """
    is_separator = text == 0
    ranks = np.where(is_separator, np.cumsum(is_separator), is_separator.sum() + text)
    levels = []
    while True:
        shifted_ranks = np.roll(ranks, -(1 << len(levels)))
        levels.append(ranks.astype(np.int32))
        rank_pairs = ranks * (ranks.max() + 1) + shifted_ranks
        suffix_array = np.argsort(rank_pairs)
        ranks[suffix_array] = np.cumsum(
            np.diff(rank_pairs[suffix_array], prepend=-1) != 0
        )
        if ranks[suffix_array[-1]] == len(text):
            break
    lcp = np.zeros(len(text) - 1, np.int32)
    for power, level in reversed(list(enumerate(levels))):
        lcp[level[suffix_array[:-1] + lcp] == level[suffix_array[1:] + lcp]] += (
            1 << power
        )
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each element's previous smaller value (0 if none) by pointer jumping."""
    nearest = np.maximum(np.arange(len(values), dtype=np.int32) - 1, 0)
    unresolved = np.arange(len(values))
    while len(unresolved):
        candidates = nearest[unresolved]
        unresolved = unresolved[
            (candidates > 0) & (values[candidates] >= values[unresolved])
        ]
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
