"""Per-shard suffix array construction by induced sorting (SA-IS), and permuted LCP (PLCP) arrays.

Follows Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array Construction"
(2011), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

import numpy as np

_PENDING = -1
_MIN_SCAN_BATCH_SIZE = 24
_MAX_SCAN_BATCH_SIZE = 1 << 15
_COMPARE_BATCH_SIZE = 1 << 20


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets in lexicographic order. `text` must contain small non-negative integers."""
    terminated_text = np.zeros(len(text) + 1, np.int32)
    terminated_text[:-1] = text
    terminated_text[:-1] += 1
    return _sort_suffixes(terminated_text)[1:]


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `suffix_array`, in text order.

    Only irreducible positions, where the two suffixes are preceded by different symbols, are compared
    directly. Every other value is the previous position's value minus one.
    """
    positions = np.arange(len(text))
    phi = np.full(len(text), len(text))
    phi[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = (
        (text[positions - 1] == text[phi - 1])
        & (np.roll(phi, 1) == phi - 1)
        & (positions > 0)
    )
    irreducible = np.flatnonzero(~is_reducible)
    predecessors = phi[irreducible]
    match_ends = np.zeros(len(text), np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        text,
        irreducible,
        predecessors,
        len(text) - np.maximum(irreducible, predecessors),
    )
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text)
    if len(counts) <= np.iinfo(np.int16).max:
        # NumPy's stable sort uses radix sort for 16-bit integers.
        text = text.astype(np.int16)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type, counts)
    substring_order = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms) - 1)[substring_order[is_lms[substring_order]]]
    return buckets.induce(
        lms_positions[
            _sort_suffixes(_rank_lms_substrings(text, lms_positions, lms_order))
        ]
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last position's type."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each leftmost S-type (LMS) substring with its rank."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    compare_limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    differs = (
        _match_lengths(text, starts[1:], starts[:-1], compare_limits) < lengths[1:]
    )
    ranks = np.zeros(len(lms_positions), np.int32)
    ranks[lms_order[1:]] = np.cumsum(differs)
    return ranks


class _Buckets:
    """Suffix array slots bucketed by first symbol. Within a bucket, L-type suffixes precede S-type suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray):
        self.text = text
        self.counts = counts
        self.ends = np.cumsum(counts)
        s_type_counts = np.bincount(text[is_s_type], minlength=len(counts))
        sizes = np.column_stack([counts - s_type_counts, s_type_counts]).ravel()
        self.holds_smaller = np.repeat(np.tile([False, True], len(counts)), sizes)
        self.larger_before = np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1)
        self.smaller_before = np.insert(np.where(is_s_type, text, -1)[:-1], 0, -1)

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Place `sorted_lms` at the bucket tails, then induce the L-type and S-type suffixes."""
        suffix_array = np.where(self.holds_smaller, 0, _PENDING)
        symbols = self.text[sorted_lms]
        offsets = self.ends - np.cumsum(np.bincount(symbols, minlength=len(self.ends)))
        suffix_array[np.arange(len(sorted_lms)) + offsets[symbols]] = sorted_lms
        _induce_sort(suffix_array, self.ends - self.counts, self.larger_before)
        np.putmask(suffix_array, self.holds_smaller, _PENDING)
        suffix_array[0] = len(suffix_array) - 1
        _induce_sort(
            suffix_array[::-1], len(suffix_array) - self.ends, self.smaller_before
        )
        return suffix_array


def _induce_sort(
    suffix_array: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """Scan `suffix_array` once and append each suffix's predecessor to its bucket, unless its symbol is -1.

    All slots before the first pending one are final, so they are processed as one vectorized batch.
    """
    suffix_view = memoryview(suffix_array)
    heads_view = memoryview(heads)
    prev_view = memoryview(prev_symbols)
    indices = np.arange(_MAX_SCAN_BATCH_SIZE)
    offset, batch_size = 0, _MAX_SCAN_BATCH_SIZE
    while offset < len(suffix_array):
        batch = suffix_array[offset : offset + batch_size]
        if batch[first_pending := batch.argmin()] == _PENDING:
            batch = batch[:first_pending]
        batch_size = min(4 * len(batch) + 1024, _MAX_SCAN_BATCH_SIZE)
        if len(batch) < _MIN_SCAN_BATCH_SIZE:
            for slot in range(
                offset, min(offset + 2 * _MIN_SCAN_BATCH_SIZE, len(suffix_array))
            ):
                if (symbol := prev_view[suffix_view[slot]]) >= 0:
                    suffix_view[heads_view[symbol]] = suffix_view[slot] - 1
                    heads_view[symbol] += 1
            offset += 2 * _MIN_SCAN_BATCH_SIZE
            continue
        offset += len(batch)
        symbols = prev_symbols[batch]
        valid_idx = (symbols >= 0).nonzero()[0]
        valid_idx = valid_idx[symbols[valid_idx].argsort(kind="stable")]
        symbols = symbols[valid_idx].astype(np.intp)
        group_starts = indices[: len(valid_idx)].copy()
        group_starts[1:] *= symbols[1:] != symbols[:-1]
        slots = (
            heads[symbols]
            + indices[: len(valid_idx)]
            - np.maximum.accumulate(group_starts)
        )
        suffix_array[slots] = batch[valid_idx] - 1
        heads[symbols] = slots + 1


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, capped at the pair's limit."""
    lengths = np.zeros(len(left), np.int64)
    active, offset = np.flatnonzero(limits > 0), 0
    while len(active):
        width = max(1, min(offset, _COMPARE_BATCH_SIZE // len(active)))
        batch_offsets = np.arange(offset, offset + width)[:, None]
        is_match = text.take(left[active] + batch_offsets, mode="clip") == text.take(
            right[active] + batch_offsets, mode="clip"
        )
        active_lengths = np.where(is_match, offset + width, batch_offsets).min(axis=0)
        lengths[active] = active_lengths
        offset += width
        active = active[(active_lengths == offset) & (limits[active] > offset)]
    return np.minimum(lengths, limits)
