"""Suffix sorting of many short contexts, with suffixes compared through prefix hashes.

The hash of any stretch of the data is the difference of two prefix sums, so a binary search over its length finds how
far two suffixes agree. A merge sort that compares this way needs a logarithmic number of steps per comparison.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = 0x2545F4914F6CDD1D
_CODES = np.random.Generator(np.random.PCG64(29)).integers(1, 2**64 - 1, 256, dtype=np.uint64)


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of the base and of its inverse."""
    steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64).repeat(1 << bits, axis=1)
    steps[:, 0] = 1
    forward, back = np.multiply.accumulate(steps, axis=1)
    return forward, back


class HashedText:
    """Bytes with prefix hashes; suffixes are named by their start and compared over at most ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth = np.append(data, np.zeros(1, np.uint8)), depth
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        forward, self.back = _powers(max(21, len(data).bit_length()))
        np.cumsum(_CODES[data] * forward[:len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + lengths] - self.sums[starts]) * self.back[starts]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes, up to ``depth``, the suffixes at ``a`` and ``b`` share."""
        low, high = np.zeros(len(a), dtype=np.int64), np.full(len(a), self.depth)
        for _ in range(self.depth.bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes(a, middle) == self.hashes(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
        return low

    def before(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before ``b``; ``ties`` says so where they are equal."""
        shared = self.common(a, b)
        step = np.minimum(shared, self.depth - 1)
        return np.where(shared == self.depth, ties, self.data[a + step] < self.data[b + step])

    def sort(self, starts: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes inside each bucket (equal, neighbouring values of ``buckets``), stable. All pairs
        of runs of one width are merged at once: a suffix moves by its rank in the neighbouring run."""
        first = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1))
        sizes = np.diff(np.append(first, len(buckets)))
        begin, end = np.repeat(first, sizes), np.repeat(first + sizes, sizes)
        place, width, starts = np.arange(len(starts)), 1, starts.copy()
        while width < sizes.max(initial=0):
            run = (place - begin) // width
            low = np.minimum(begin + (run ^ 1) * width, end)
            high = np.minimum(low + width, end)
            other, right = low.copy(), run % 2 == 1
            active = np.flatnonzero(low < high)
            while len(active):
                middle = (low[active] + high[active]) // 2
                passes = self.before(starts[middle], starts[active], right[active])
                low[active], high[active] = np.where(passes, middle + 1, low[active]), np.where(passes, high[active], middle)
                active = active[low[active] < high[active]]
            target = begin + run // 2 * 2 * width + (place - begin) % width + low - other
            merged = np.empty_like(starts)
            merged[target] = starts
            starts, width = merged, width * 2
        return starts


def repeated_windows(contexts: list[bytes], groups: np.ndarray, leads: np.ndarray, width: int) -> list[np.ndarray]:
    """For each context, which of its ``width``-byte windows also occur in a context before it in the list.

    Only windows that lie alike around the anchor of their group are compared: ``leads`` gives the anchor's place in the
    context. A window that occurs twice in the list is reported for the later context only."""
    sizes = np.array([len(c) for c in contexts])
    counts = sizes - width + 1
    owner = np.repeat(np.arange(len(contexts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + nth
    bucket = groups[owner] * (int(sizes.max(initial=0)) * 2 + 1) + leads[owner] - nth + int(sizes.max(initial=0))
    order = np.lexsort((owner, bucket))
    text = HashedText(np.frombuffer(b"".join(contexts), np.uint8), width)
    bucket, window_at = bucket[order], np.empty(int(sizes.sum()), dtype=np.int64)
    window_at[starts] = np.arange(len(starts))
    ranked = text.sort(starts[order], bucket)
    a, b = ranked[:-1], ranked[1:]
    near = np.flatnonzero((bucket[:-1] == bucket[1:]) & (text.hashes(a, width) == text.hashes(b, width)))
    again = np.zeros(len(starts), dtype=bool)
    if all(np.array_equal(text.data[a[k] + i], text.data[b[k] + i]) for k in np.array_split(near, len(near) // 65536 + 1) for i in range(width)):
        again[window_at[b[near]]] = True  # the sort is stable, so the first of equal windows has the first context
    else:  # different bytes with one hash: tell the windows apart by their bytes
        seen: set[tuple[int, bytes]] = set()
        data = text.data.tobytes()
        for i, key in sorted(zip(order.tolist(), bucket.tolist(), strict=True)):
            window = key, data[starts[i]:starts[i] + width]
            again[i] = window in seen
            seen.add(window)
    return np.split(again, np.cumsum(counts)[:-1])
