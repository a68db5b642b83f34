"""Cutting sequences into segments where equal stretches are cut alike.

Every window of ``width`` tokens is marked by one of its runs of ``gram`` tokens: the one with the
smallest hash, the first of equals.  A segment is a run of windows with the same mark.  Equal
windows have equal marks wherever they occur, so windows only need comparing between segments
whose marks are equal, and long repeated stretches have equal segments but for their ends.
"""

from __future__ import annotations

import numpy as np

# Tokens cut at once; windows across a border belong to the piece where they start.
PIECE = 1 << 20

MULTIPLIER = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])


def _powers(base: int) -> np.ndarray:
    steps = np.full(PIECE + 1024, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


POWERS, INVERSES = _powers(MULTIPLIER), _powers(pow(MULTIPLIER, -1, 2**64))


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit values with every bit depending on all bits of ``h``."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


class Hashes:
    """64-bit hashes of any run of at most a piece of tokens, in constant time each."""

    def __init__(self, tokens: np.ndarray):
        self.sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * POWERS[:len(tokens)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * INVERSES[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Of all runs of ``length`` tokens; only the upper bits are well spread until ``mixed``."""
        n = len(self.sums) - length
        out = self.sums[length:] - self.sums[:n]
        out *= INVERSES[:n]
        return out


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of UTF-8 bytes start and end; spaces and ASCII controls 9 to 13 part words."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = SPACES[data]
    borders = np.flatnonzero(gap[1:] != gap[:-1])
    return borders[::2], borders[1::2]


def word_tokens(data: np.ndarray) -> np.ndarray:
    """A 64-bit token for each word."""
    starts, ends = word_bounds(data)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + PIECE, "right")))
        if ends[to - 1] - first > PIECE:  # one word longer than a piece
            parts = [Hashes(BYTE_VALUES[data[i:i + PIECE][:ends[at] - i]]).sums[-1:] for i in range(first, ends[at], PIECE)]
            out[at] = Hashes(np.concatenate(parts)).sums[-1]
        else:
            out[at:to] = Hashes(BYTE_VALUES[data[first:ends[to - 1]]]).of(starts[at:to] - first, ends[at:to] - first)
        at = to
    return out


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        h = np.minimum(h[:-span], h[span:])
        span *= 2
    return h if span == width else np.minimum(h[:len(h) - (width - span)], h[width - span:])


def segments(tokens: np.ndarray, width: int, gram: int) -> list[np.ndarray]:
    """First window, number of windows, hash of the mark and hash of the whole text of each segment."""
    found = []
    for at in range(0, max(0, len(tokens) - width + 1), PIECE):
        hashes = Hashes(tokens[at:at + PIECE + width - 1])
        marks = hashes.of_length(gram)
        low = np.uint64(2 * PIECE - 1)  # the position takes the low bits, so the first of equals is smallest
        placed = marks & ~low
        placed |= np.arange(len(marks), dtype=np.uint64)
        chosen = _smallest(placed, width - gram + 1) & low
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        count = np.diff(np.append(first, len(chosen)))
        found.append((first + at, count, mixed(marks[chosen[first]]), hashes.of(first, first + count + width - 1)))
    if not found:
        return [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
    return [np.concatenate(x) for x in zip(*found)]
