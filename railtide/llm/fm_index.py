"""A word-level FM-index over passages, with search vectorised across many passages."""

import numpy as np

from railtide.llm.arrays import mark_run_starts, lengths_to_offsets, ranges


class WaveletTree:
    """A sequence of small integers stored as one packed bit vector per level, with a rank directory."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_one = values & (1 << bit) != 0
            words = np.zeros(len(values) // 64 + 1, "<u8")
            packed = np.packbits(is_one, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            directory = lengths_to_offsets(np.bitwise_count(words))
            self.levels.append((bit, words, directory, len(values) - directory[-1]))
            values = np.concatenate([values.compress(~is_one), values.compress(is_one)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the values' leaves, returning the leaf offset plus the value's rank at each position."""
        for bit, words, directory, zeros in self.levels:
            ones = _rank1(words, directory, positions)
            positions = _branchless_where(
                values >> bit & 1, zeros + ones, positions - ones
            )
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``[bounds[0], bounds[1])``; undefined for an empty range."""
        min_values = np.zeros(bounds.shape[1], np.int64)
        for _, words, directory, zeros in self.levels:
            ones = _rank1(words, directory, bounds)
            left_bounds = bounds - ones
            is_left_empty = left_bounds[0] == left_bounds[1]
            bounds = _branchless_where(is_left_empty, zeros + ones, left_bounds)
            min_values = 2 * min_values + is_left_empty
        return min_values


class FmIndex:
    """The Burrows-Wheeler transform of passages, and their owner ids in suffix order, stored as wavelet trees.

    ``symbols`` holds the concatenated passages as positive integers; passage ``i`` has ``lengths[i]``
    symbols and the zero-based owner id ``owners[i]``. Neither the text nor its suffix array is stored.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        offsets = lengths_to_offsets(lengths + 1)
        text = np.zeros(offsets[-1], np.int32)
        text[ranges(offsets[:-1], lengths)] = symbols
        suffix_array, self.shared = _build_suffix_and_lcp_arrays(text)
        self.size = len(text)
        self.preceding = WaveletTree(text[suffix_array - 1])
        self.owners = WaveletTree(
            np.repeat(owners.astype(np.int32), lengths + 1)[suffix_array]
        )
        alphabet = np.arange(text.max() + 1)
        self.leaf_to_row = lengths_to_offsets(np.bincount(text))[
            :-1
        ] - self.preceding.descend(alphabet, 0 * alphabet)
        self.wider_start = _previous_smaller(self.shared)
        self.wider_end = self.size - _previous_smaller(self.shared[::-1])[::-1]

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length from each position against indexed passages with a smaller owner id.

        Passages are scanned backwards and must use only symbols in the index. Backward search extends
        a match while one of its occurrences has a smaller owner id. If extension fails, the match is
        truncated to its longest prefix that has more occurrences, and the extension is retried.
        """
        match_lengths = np.zeros(len(symbols), np.int32)
        is_active = lengths > 0
        ends = lengths_to_offsets(lengths)[1:][is_active]
        positions = ends - 1
        starts = ends - lengths[is_active]
        owners = owners[is_active]
        n_matched = np.zeros(len(positions), np.int64)
        bounds = np.stack([n_matched, n_matched + self.size])
        while len(positions):
            symbol = symbols[positions]
            next_bounds = (
                self.preceding.descend(symbol, bounds) + self.leaf_to_row[symbol]
            )
            can_extend = (next_bounds[0] < next_bounds[1]) & (
                self.owners.minimum(next_bounds) < owners
            )
            can_advance = can_extend | (n_matched == 0)
            bounds = _branchless_where(can_extend, next_bounds, bounds)
            n_matched += can_extend
            retry_indices = np.flatnonzero(~can_advance)
            bounds[:, retry_indices], n_matched[retry_indices] = self._widen(
                *bounds[:, retry_indices]
            )
            match_lengths[positions] = n_matched
            positions -= can_advance
            if not (is_active := positions >= starts).all():
                state = positions, starts, owners, n_matched, bounds
                positions, starts, owners, n_matched, bounds = (
                    values.compress(is_active, axis=-1) for values in state
                )
        return match_lengths

    def _widen(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Return the parent LCP interval and the length of its common prefix."""
        start_lcp = self.shared[start]
        end_lcp = self.shared[end]
        start = np.where(start_lcp >= end_lcp, self.wider_start[start], start)
        end = np.where(end_lcp >= start_lcp, self.wider_end[end], end)
        return (start, end), np.maximum(start_lcp, end_lcp)


def _rank1(
    words: np.ndarray, directory: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_indices = positions >> 6
    lower_bits = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
    return directory.take(word_indices) + np.bitwise_count(
        words.take(word_indices) & lower_bits
    )


def _branchless_where(
    mask: np.ndarray, if_true: np.ndarray, if_false: np.ndarray
) -> np.ndarray:
    """Compute ``np.where`` arithmetically, which is several times faster for unpredictable masks."""
    return if_false + mask * (if_true - if_false)


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and each suffix's LCP length with its predecessor.

    Each zero is a passage terminator that matches nothing. The LCP array has a -1 sentinel at both ends.
    """
    is_terminator = text == 0
    ranks = [
        np.where(
            is_terminator, np.cumsum(is_terminator), text + is_terminator.sum()
        ).astype(np.int32)
    ]
    while True:
        rank, step = ranks[-1], 1 << len(ranks) - 1
        rank_pairs = rank.astype(np.int64) << 32
        rank_pairs[:-step] += rank[step:]
        suffix_array = np.argsort(rank_pairs)
        is_run_start = mark_run_starts(rank_pairs[suffix_array])
        if is_run_start.all():
            break
        ranks.append(np.empty_like(rank))
        ranks[-1][suffix_array] = np.cumsum(is_run_start)
    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level, rank in reversed(list(enumerate(ranks))):
        skip = (rank[left] == rank[right]) * (1 << level)
        left += skip
        right += skip
    return suffix_array, np.concatenate(
        [[-1], left - suffix_array[:-1], [-1]], dtype=np.int32
    )


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for every position except the first and last."""
    nearest = np.arange(len(values), dtype=np.int32) - 1
    unresolved = np.arange(1, len(values) - 1)
    while len(
        unresolved := unresolved.compress(
            values[nearest[unresolved]] >= values[unresolved]
        )
    ):
        nearest[unresolved] = nearest[nearest[unresolved]]
    return nearest
