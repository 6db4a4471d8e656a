"""Hashes of words and byte runs for whole batches of texts, with numpy.

A polynomial over the bytes, taken modulo 2^64, gives the hash of any stretch
from two running sums, so a batch of texts is hashed without a loop over its
words.  A final mixing step spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Buffers are hashed in stretches of about so many bytes, which fit a core's cache.
SEGMENT = 1 << 16
#: Texts are worked on in groups of about so many characters, for the same reason.
GROUP_CHARS = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return table(_BASE), table(_INVERSE)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[start:end]``; runs are in order and don't overlap."""
    out, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):
        first = int(starts[done])
        until = max(done + 1, int(np.searchsorted(ends, first + SEGMENT, "right")))
        last = int(ends[until - 1])
        size = SEGMENT + 1
        while size < last - first + 1:
            size *= 2
        up, down = _powers(size)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(_VALUE[data[first:last]] * up[: last - first], out=sums[1:])
        a, b = starts[done:until] - first, ends[done:until] - first
        out[done:until] = mixed((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        done = until
    return out


def text_groups(texts, chars: int = GROUP_CHARS) -> Iterator[slice]:
    """Cut a batch of texts into neighbouring groups of about ``chars`` characters."""
    first = size = 0
    for i, t in enumerate(texts):
        size += len(t or "") + 1
        if size >= chars:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if size:
        yield slice(first, len(texts))


def joined(texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a line feed after each, and where each starts.

    A NULL text is empty.  ``lower`` lower-cases A to Z only.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = b"\n".join(parts) + b"\n"
    starts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum([len(p) + 1 for p in parts], out=starts[1:])
    return np.frombuffer(data.lower() if lower else data, np.uint8), starts


def word_hashes(texts, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte length of every word, and where each text's words start.

    Words are runs of anything but the six ASCII white-space characters.
    """
    data, at = joined(texts, lower)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edge[0::2], edge[1::2]
    return stretch_hashes(data, starts, ends), ends - starts, np.searchsorted(starts, at)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each ``n`` neighbouring word hashes."""
    total = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        total = mixed(total + words[k : len(words) - n + 1 + k])
    return total


class Lookup:
    """From 64-bit keys to row numbers of a table, for whole arrays at once.

    Keys are sorted and reached by their leading bits; the few that share them
    are tried one after another.
    """

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        bits = max(1, int(len(keys)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.start = np.searchsorted(self.keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64))
        self.depth = int(np.diff(self.start).max()) if len(keys) else 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key in the original order, or -1."""
        found = np.full(len(keys), -1, np.int64)
        if self.depth:
            at = self.start[keys >> self.shift]
            for d in range(self.depth):
                here = np.minimum(at + d, len(self.keys) - 1)
                hit = self.keys[here] == keys
                found[hit] = self.order[here[hit]]
        return found
