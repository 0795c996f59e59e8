"""FM-index over a single shard, with vectorized search for batches of patterns.

Follows Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Ohlebusch,
Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed Full-Text Indexes" (2010).
"""

import numpy as np

from catchment.llm.suffix_array import build_plcp_array, build_suffix_array
from catchment.llm.texts import lengths_to_bounds

_LEAF = -1


class WaveletTree:
    """Wavelet tree for rank queries. The sequence must contain every symbol from 0 to its maximum.

    Each node splits its symbol range at the frequency-weighted median. Frequent symbols therefore
    get short paths, and the total size of the bit vectors stays close to the sequence's entropy.
    """

    def __init__(self, sequence: np.ndarray):
        self.below = lengths_to_bounds(np.bincount(sequence))
        lows = np.array([0])
        highs = np.array([len(self.below) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        num_nodes = 1
        while len(lows):
            size = self.below[highs] - self.below[lows]
            split = np.clip(
                np.searchsorted(self.below, self.below[lows] + size // 2),
                lows + 1,
                highs - 1,
            )
            goes_right = sequence >= np.repeat(split, size)
            lows = np.concatenate([lows, split])
            highs = np.concatenate([split, highs])
            is_internal = highs - lows > 1
            sequence = np.concatenate([sequence[~goes_right], sequence[goes_right]])
            sequence = sequence[
                np.repeat(is_internal, self.below[highs] - self.below[lows])
            ]
            lows = lows[is_internal]
            highs = highs[is_internal]
            bits.append(goes_right)
            sizes.append(size)
            splits.append(split)
            children.append(
                np.where(is_internal, num_nodes + np.cumsum(is_internal) - 1, _LEAF)
                .reshape(2, -1)
                .T.ravel()
            )
            num_nodes += len(lows)
        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before_word = lengths_to_bounds(np.bitwise_count(self.words))
        self.splits = np.concatenate(splits)
        self.children = np.concatenate(children)
        self.starts = lengths_to_bounds(np.concatenate(sizes))
        self.ones_before_node = self._ones_before(self.starts)

    def rank(self, symbols: np.ndarray, prefix_lengths: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbols[i]` in each prefix whose length is given in `prefix_lengths[:, i]`."""
        ranks = np.empty_like(prefix_lengths)
        query_idx = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_idx):
            goes_right = symbols >= self.splits[node]
            ones = (
                self._ones_before(self.starts[node] + prefix_lengths)
                - self.ones_before_node[node]
            )
            prefix_lengths = np.where(goes_right, ones, prefix_lengths - ones)
            node = self.children[2 * node + goes_right]
            if node.min() == _LEAF:
                ranks[:, query_idx] = prefix_lengths
                active = (node != _LEAF).nonzero()[0]
                query_idx = query_idx[active]
                node = node[active]
                symbols = symbols[active]
                prefix_lengths = prefix_lengths.take(active, 1)
        return ranks

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.ones_before_word[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )


class FMIndex:
    """FM-index over passages of dense, zero-based symbol ids. Each passage is tagged with its owner's rank."""

    def __init__(
        self, symbols: np.ndarray, bounds: np.ndarray, owner_ranks: np.ndarray
    ):
        lengths = np.diff(bounds)
        text = np.insert(symbols + 1, bounds[1:], 0)
        suffix_array = build_suffix_array(text)
        self.size = len(text)
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.lowest_owner = _RangeMinSparseTable(
            np.repeat(owner_ranks, lengths + 1)[suffix_array]
        )
        self.shared = np.append(
            np.minimum(
                build_plcp_array(text, suffix_array)[suffix_array], lengths.max()
            ),
            0,
        )
        self.enclosing = np.stack(
            [
                _find_previous_smaller(self.shared),
                self.size - _find_previous_smaller(self.shared[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, owner_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length at each pattern position, among passages with a lower owner rank.

        All patterns are processed in lockstep, from right to left. Each backward search step extends
        a match by one symbol. If the extended match occurs in no passage with a lower owner rank, the
        current match is first shortened to its enclosing LCP interval.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        positions, starts = bounds[1:] - 1, bounds[:-1]
        match_length = np.zeros(len(positions), np.int64)
        interval = np.tile([[0], [self.size]], len(positions))
        while len(active := (positions >= starts).nonzero()[0]):
            positions = positions[active]
            starts = starts[active]
            owner_ranks = owner_ranks[active]
            match_length = match_length[active]
            interval = interval.take(active, 1)
            symbol = symbols[positions] + 1
            extended = self.preceding.below[symbol] + self.preceding.rank(
                symbol, interval
            )
            can_extend = (extended[0] < extended[1]) & (
                self.lowest_owner.between(*extended) < owner_ranks
            )
            should_advance = can_extend | (match_length == 0)
            boundary = np.where(
                self.shared[interval[0]] >= self.shared[interval[1]], *interval
            )
            interval = np.where(can_extend, extended, self.enclosing.take(boundary, 1))
            match_lengths[positions] = match_length = np.where(
                can_extend, match_length + 1, self.shared[boundary]
            )
            positions = positions - should_advance
        return match_lengths


class _RangeMinSparseTable:
    """Sparse table for range minimum queries, storing the minimum of every range of power-of-two length."""

    def __init__(self, values: np.ndarray):
        self.table = np.zeros(
            (len(values).bit_length(), len(values) + 1),
            np.min_scalar_type(values.max()),
        )
        self.table[0, :-1] = values
        for level, prev_row in enumerate(self.table[:-1]):
            self.table[level + 1, : -(1 << level)] = np.minimum(
                prev_row[: -(1 << level)], prev_row[1 << level :]
            )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.frexp(np.maximum(ends - starts, 1))[1] - 1
        return np.minimum(
            self.table[level, starts], self.table[level, ends - (1 << level)]
        )


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for zeros. The first value must be 0."""
    nearest = np.where(values > 0, np.arange(len(values)) - 1, 0)
    unresolved = np.flatnonzero(values)
    while len(
        unresolved := unresolved[values[nearest[unresolved]] >= values[unresolved]]
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
