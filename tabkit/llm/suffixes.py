"""Suffix order and common prefixes of byte strings through polynomial hashes.

The hash of any stretch of a buffer follows from two prefix hashes. A binary
search over lengths then finds how far two suffixes agree, so a merge sort
compares two suffixes in logarithmic time. All comparisons of a merge step
run at once on arrays.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from tabkit.llm.text import mix

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
MAX_BUFFER = 1 << 21  # bytes sorted together; bounds the tables of powers


@cache
def _powers(base: int) -> np.ndarray:
    factors = np.full(MAX_BUFFER + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class HashedBuffer:
    """A buffer of at most ``MAX_BUFFER`` bytes whose stretches are compared by hash."""

    def __init__(self, data: bytes):
        self.codes = np.frombuffer(data, dtype=np.uint8)
        self.prefix = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((self.codes + np.uint64(1)) * _powers(_BASE)[:len(data)], out=self.prefix[1:])

    def hashes(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each position on."""
        n = len(self.codes) - length + 1
        return mix((self.prefix[length:] - self.prefix[:n]) * _powers(_INVERSE)[:n])

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length, up to ``most``, of the common prefix of the suffixes at ``a`` and at ``b``."""
        prefix, scale = self.prefix, _powers(_INVERSE)
        before_a, before_b, scale_a, scale_b = prefix[a], prefix[b], scale[a], scale[b]
        low, step = np.zeros(len(a), dtype=np.int64), 1 << (most.bit_length() - 1)
        while step:
            length = low + step
            fits = np.flatnonzero(length <= most)
            x, y, n = a[fits], b[fits], length[fits]
            same = (prefix[x + n] - before_a[fits]) * scale_a[fits] == (prefix[y + n] - before_b[fits]) * scale_b[fits]
            low[fits[same]] += step
            step >>= 1
        return low

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` bytes at ``a`` and at ``b`` are the same, byte by byte."""
        rows = np.lib.stride_tricks.sliding_window_view(self.codes, length)
        out = np.zeros(len(a), dtype=bool)
        for start in range(0, len(a), 4096):
            part = slice(start, start + 4096)
            out[part] = (rows[a[part]] == rows[b[part]]).all(axis=1)
        return out


def sort_suffixes(buffer: HashedBuffer, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order that sorts the suffixes at ``at`` by their first ``length`` bytes within each group.

    ``group`` must be in ascending order; groups stay where they are.
    """
    order = np.arange(len(at))
    first = np.searchsorted(group, group, side="left")
    size = np.searchsorted(group, group, side="right") - first
    width = 1
    while (active := np.flatnonzero(size > width)).size:
        local, begin = active - first[active], first[active]
        run = local // width
        other = (run ^ 1) * width
        low, high = np.minimum(other, size[active]), np.minimum(other + width, size[active])
        left, rank = run % 2 == 0, low.copy()
        while (open_ := np.flatnonzero(rank < high)).size:  # how many of the other run come first
            middle = (rank[open_] + high[open_]) // 2
            mine, its = at[order[active[open_]]], at[order[begin[open_] + middle]]
            agreed = buffer.common(mine, its, length)
            ends = np.minimum(agreed, length - 1)
            difference = buffer.codes[its + ends].astype(np.int16) - buffer.codes[mine + ends]
            before = np.where(agreed == length, ~left[open_], difference < 0)
            rank[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        moved = order.copy()
        moved[begin + (run & ~1) * width + local % width + rank - low] = order[active]
        order, width = moved, 2 * width
    return order
