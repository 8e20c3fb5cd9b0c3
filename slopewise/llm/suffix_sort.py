"""Hash-based suffix sorting, and repeat detection on the resulting suffix array.

Two suffixes are compared by binary search over their polynomial prefix hashes, which finds the longest common prefix
(LCP) in a logarithmic number of steps, and then by the next byte. A hash collision can only overestimate an LCP, so
every LCP that is used is verified against the bytes, and a mismatch triggers a retry with a new hash base.
"""

from itertools import count

import numpy as np

from slopewise.llm.batches import run_starts

_MAX_ATTEMPTS = 8


class HashCollision(Exception):
    """Raised when different prefixes have the same hash."""


class Suffixes:
    """Suffixes of `data` that begin at `starts` and are truncated to `lengths`, addressed by index."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        width = int(lengths.max()) + 1
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, width)), width
        )
        self._lengths = lengths
        # Add 1 to each byte so that the end-of-suffix sentinel, 0, sorts before any byte.
        self._symbols = (windows[starts] + np.uint16(1)) * (
            np.arange(width) < lengths[:, None]
        )
        self._hashes = np.zeros((len(starts), width), np.uint64)
        np.multiply(
            self._symbols[:, :-1],
            np.cumprod(np.full(width - 1, base, np.uint64)),
            out=self._hashes[:, 1:],
        )
        np.cumsum(self._hashes, axis=1, out=self._hashes)

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact LCP length in bytes for each pair of suffixes."""
        lcp = self._hashed_extension(a, b)
        in_prefix = np.arange(self._symbols.shape[1]) < lcp[:, None]
        if ((self._symbols[a] != self._symbols[b]) & in_prefix).any():
            raise HashCollision
        return lcp

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of each run of equal `groups`, and each suffix's LCP with its predecessor.

        The LCP is -1 for the first suffix of a group. All groups are sorted at once by a bottom-up merge sort, using
        binary search to find each suffix's insertion point in the adjacent run.
        """
        positions = np.arange(len(groups))
        starts = run_starts(groups)
        sizes = np.diff(starts, append=len(groups))
        group_start = np.repeat(starts, sizes)
        group_end = np.repeat(starts + sizes, sizes)
        order = positions.copy()
        for width in 1 << np.arange(int(sizes.max() - 1).bit_length()):
            middle = positions - (positions - group_start) % (2 * width) + width
            needs_merge = middle < group_end
            pos = positions[needs_merge]
            middle = middle[needs_merge]
            in_first_run = pos < middle
            other_start = np.where(in_first_run, middle, middle - width)
            other_end = np.where(
                in_first_run, np.minimum(middle + width, group_end[needs_merge]), middle
            )
            insert_pos = self._insertion_points(
                order, order[pos], other_start, other_end, after_equals=~in_first_run
            )
            order[pos + insert_pos - middle] = order[pos]

        lcp = np.full(len(groups), -1)
        non_first = positions[positions > group_start]
        previous = order[non_first - 1]
        current = order[non_first]
        lcp[non_first] = self.common_extension(previous, current)
        if (
            self._symbols[previous, lcp[non_first]]
            > self._symbols[current, lcp[non_first]]
        ).any():
            raise HashCollision
        return order, lcp

    def _insertion_points(
        self,
        order: np.ndarray,
        suffixes: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        after_equals: np.ndarray,
    ) -> np.ndarray:
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            target, pivot = suffixes[active], order[middle]
            lcp = self._hashed_extension(target, pivot)
            sorts_after = (
                self._symbols[target, lcp] + after_equals[active]
                > self._symbols[pivot, lcp]
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        return low

    def _hashed_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self._lengths[a], self._lengths[b])
        for _ in range(self._symbols.shape[1].bit_length()):
            middle = (low + high + 1) // 2
            hashes_match = self._hashes[a, middle] == self._hashes[b, middle]
            low = np.where(hashes_match, middle, low)
            high = np.where(hashes_match, high, middle - 1)
        return low


def repeats_around_anchors(
    data: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far repeats extend before and after each segment's anchor; both are 0 if there is no repeat.

    Segments are delimited by consecutive `offsets` into `data` and sorted by `groups`. A repeat is a span of at least
    `min_length` bytes that matches between two segments of a group when their anchors are aligned.
    """
    for attempt in count():
        base = hash_base(attempt)
        try:
            forward = Suffixes(data, anchors, offsets[1:] - anchors, base)
            backward = Suffixes(
                data[::-1], len(data) - anchors, anchors - offsets[:-1], base
            )
            return _repeat_extents(forward, backward, groups, min_length)
        except HashCollision:
            if attempt == _MAX_ATTEMPTS:
                raise


def hash_base(attempt: int) -> int:
    """Return an odd base for polynomial hashes modulo 2 ** 64."""
    return int(np.random.default_rng(attempt).integers(1 << 62)) * 2 + 1


def _repeat_extents(
    forward: Suffixes, backward: Suffixes, groups: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute repeat extents by traversing the LCP intervals of the suffix array top-down.

    Within an interval, a segment's longest backward match is with one of its neighbors in backward sort order.
    Comparing only those neighbors finds the longest repeats without an all-pairs comparison.
    """
    suffix_array, lcp = forward.sort(groups)
    backward_rank = np.argsort(backward.sort(groups)[0])
    before, after = np.zeros((2, len(groups)), np.int64)
    compared_with = np.full(len(groups), -1)
    while True:
        has_neighbor = (lcp >= 0) | np.append(lcp[1:] >= 0, False)
        suffix_array = suffix_array[has_neighbor]
        lcp = lcp[has_neighbor]
        if not len(suffix_array):
            return before, after
        is_interval_start = lcp < 0
        interval_ids = np.cumsum(is_interval_start) - 1

        backward_order = suffix_array[
            np.lexsort((backward_rank[suffix_array], interval_ids))
        ]
        is_new_pair = ~is_interval_start[1:] & (
            compared_with[backward_order[:-1]] != backward_order[1:]
        )
        a = backward_order[:-1][is_new_pair]
        b = backward_order[1:][is_new_pair]
        compared_with[a] = b
        backward_lcp = backward.common_extension(a, b)
        forward_lcp = forward.common_extension(a, b)
        is_repeat = backward_lcp + forward_lcp >= min_length
        for segments in (a[is_repeat], b[is_repeat]):
            before[segments] = np.maximum(before[segments], backward_lcp[is_repeat])
            after[segments] = np.maximum(after[segments], forward_lcp[is_repeat])

        min_lcp = np.minimum.reduceat(
            np.where(is_interval_start, lcp.max(), lcp),
            np.flatnonzero(is_interval_start),
        )
        lcp[lcp == min_lcp[interval_ids]] = -1
