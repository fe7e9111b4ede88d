"""Suffixes of a text in order, with the lengths of their common prefixes, by induced sorting in external memory.

The suffixes at local minima are named by the characters up to the next minimum and ordered by the names that follow;
all others are induced from them, first those that begin with a descent from left to right, then those that begin with
an ascent from right to left. Both passes move suffixes through a priority queue of one file for each first symbol:
within a symbol suffixes leave in the order in which they came. An entry carries its place and the prefix that it
shares with the entry before, which is one symbol longer than the least prefix shared between the two that induced them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import IO

import numpy as np

#: Symbols of the text: 0 ends it, 1 parts its pieces, and bytes follow.
END, GAP, FIRST_BYTE, SYMBOLS = 0, 1, 2, 258
#: Entries that a queue holds in memory before it writes them down.
HELD = 4_000_000
ENTRY = np.dtype([("at", "<i4"), ("common", "<i2")])


class SymbolQueue:
    """A priority queue by first symbol, then arrival, that writes waiting entries to files of the task."""

    def __init__(self, held: int = HELD):
        self.waiting: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
        self.files: dict[int, tuple] = {}
        self.size, self.held = 0, held

    def push(self, symbol: int, at: np.ndarray, common: np.ndarray) -> None:
        entries = np.empty(len(at), ENTRY)
        entries["at"], entries["common"] = at, common
        self.waiting[symbol].append(entries)
        self.size += len(at)
        if self.size > self.held:
            for s, parts in enumerate(self.waiting):
                if parts:
                    file = self.files.setdefault(s, tempfile.TemporaryFile())  # goes when it is closed
                    for part in parts:
                        file.write(part.tobytes())
                    parts.clear()
            self.size = 0

    def pop(self, symbol: int) -> Iterator[np.ndarray]:
        """Everything that waits under the symbol, in order; what arrives meanwhile is for the next call."""
        file, parts = self.files.pop(symbol, None), self.waiting[symbol]
        self.waiting[symbol] = []
        self.size -= sum(map(len, parts))
        if file:
            file.seek(0)
            while data := file.read(self.held * ENTRY.itemsize):
                yield np.frombuffer(data, ENTRY)
            file.close()
        if parts:
            yield np.concatenate(parts)


def backwards(file: IO[bytes], held: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of a file's entries from the last to the first, in parts, with the prefix that each shares with the one
    before in this order; for the very first that is 0."""
    end, common = file.tell() // ENTRY.itemsize, 0
    while end:
        start = max(0, end - held)
        file.seek(start * ENTRY.itemsize)
        own = np.frombuffer(file.read((end - start) * ENTRY.itemsize), ENTRY)
        yield own["at"][::-1], np.append(np.int16(common), own["common"][:0:-1])
        end, common = start, own["common"][0]


def ordered_minima(text: np.ndarray, rising: np.ndarray, minima: np.ndarray, depth: int) -> np.ndarray:
    """The places of the local minima in the order of their suffixes, by ``depth`` symbols at least.

    A name stands for the symbols (and whether they begin a rise) from one minimum to the next. Ranks of names are
    then doubled: those of 2, 4, 8 ... names in a row, until all differ or enough symbols are compared.
    """
    symbols = np.concatenate([text.astype(np.uint64) * 2 + rising, np.zeros(6, np.uint64)])
    packed = symbols[:len(text)].copy()
    for i in range(1, 6):  # six symbols of 10 bits
        packed = packed << np.uint64(10) | symbols[i:len(text) + i]
    lengths = np.append(np.diff(minima) + 1, 1)
    names = np.zeros(len(minima), np.int64)
    left = np.arange(len(minima))
    for start in range(0, int(lengths.max(initial=0)), 6):
        left = left[lengths[left] > start]
        cut = np.uint64(10) * np.maximum(0, start + 6 - lengths[left]).astype(np.uint64)
        key = packed[minima[left] + start] >> cut << cut
        if start == 0:
            names = np.unique(key, return_inverse=True)[1].astype(np.int64)
            continue
        # names of longer pieces are refined among those that share the beginning; the shorter ones keep their place
        deeper = np.zeros(len(minima), np.int64)
        deeper[left] = np.unique(key, return_inverse=True)[1] + 1
        names = np.unique(names * (len(minima) + 2) + deeper, return_inverse=True)[1].astype(np.int64)
    span = 1
    while span < len(minima) and names.max() + 1 < len(minima) and span * 2 <= 2 * depth:
        after = np.zeros(len(minima), np.int64)
        after[:-span] = names[span:] + 1
        names = np.unique(names * (len(minima) + 2) + after, return_inverse=True)[1].astype(np.int64)
        span *= 2
    return minima[np.argsort(names, kind="stable")]


def shared_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share, ``most`` at most."""
    out = np.zeros(len(a), np.int16)
    open_ = np.arange(len(a))
    for k in range(most):
        i, j = a[open_] + k, b[open_] + k
        inside = np.maximum(i, j) < len(text)
        open_ = open_[inside][text[i[inside]] == text[j[inside]]]
        if not len(open_):
            break
        out[open_] = k + 1
    return out


def sorted_suffixes(text: np.ndarray, most: int, held: int = HELD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all suffixes from the largest to the smallest, in parts, with the number of symbols (``most`` at most)
    that each shares with the one before. Suffixes that share ``most`` symbols stand in any order.

    ``text`` holds symbols and ends with the only ``END``.
    """
    n = len(text)
    change = np.flatnonzero(np.diff(text.astype(np.int16)))
    rising = np.ones(n, bool)  # whether a suffix is smaller than the next one
    rising[:change[-1] + 1 if len(change) else 0] = np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1))
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    seeds = ordered_minima(text, rising, minima, most)
    seed_common = np.append(np.int16(0), shared_prefix(text, seeds[1:], seeds[:-1], most)) if len(seeds) else np.zeros(0, np.int16)
    borders = np.searchsorted(text[seeds], np.arange(SYMBOLS + 1))

    def induce(queue: SymbolQueue, at: np.ndarray, common: np.ndarray, since: np.ndarray, symbol: int, falling: bool) -> None:
        """Queues the suffixes one symbol longer. ``since``: for each symbol, the least prefix shared by all that has
        left the queue since the last suffix went to it."""
        before = text[np.maximum(at - 1, 0)]
        fits = (~rising[at - 1] if falling else rising[at - 1]) & (at > 0)
        places = np.flatnonzero(fits)
        symbols = before[places]
        order = np.argsort(symbols, kind="stable")
        places, symbols = places[order], symbols[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        following = np.append(common[1:], np.int16(most))
        total = common.min()
        told = []
        for own in np.split(places, cuts) if len(places) else []:
            s = before[own[0]]
            least = np.minimum.reduceat(following, own)
            first = min(since[s], common[:own[0] + 1].min())
            shared = np.minimum(np.append(first, least[:-1]) + 1, most)
            queue.push(s, at[own] - 1, shared)
            told.append((s, least[-1]))
        np.minimum(since, total, out=since)
        for s, value in told:
            since[s] = value

    down: list[IO[bytes]] = []  # the entries of the first pass by symbol, on disk if they are many
    queue, since = SymbolQueue(held), np.full(SYMBOLS, -1, np.int16)
    for symbol in range(SYMBOLS):
        down.append(tempfile.SpooledTemporaryFile(held * ENTRY.itemsize // 16))
        last, more = None, True
        while more:
            more = False
            for part in queue.pop(symbol):
                more = True
                down[-1].write(part.tobytes())
                induce(queue, part["at"], part["common"], since, symbol, True)
                last = part["at"][-1:]
        lo, hi = borders[symbol], borders[symbol + 1]
        if hi > lo:
            common = seed_common[lo:hi].copy()
            common[0] = shared_prefix(text, seeds[lo:lo + 1], last, most)[0] if last is not None else 0
            induce(queue, seeds[lo:hi], common, since, symbol, True)
    queue, since = SymbolQueue(held), np.full(SYMBOLS, -1, np.int16)
    for symbol in range(SYMBOLS - 1, -1, -1):
        last, more = None, True
        if symbol == END:
            yield np.array([n - 1]), np.zeros(1, np.int16)
            break
        while more:
            more = False
            for part in queue.pop(symbol):
                more = True
                yield part["at"], part["common"]
                induce(queue, part["at"], part["common"], since, symbol, False)
                last = part["at"][-1:]
        for at, common in backwards(down[symbol], held):
            if last is not None:
                common[0] = shared_prefix(text, at[:1], last, most)[0]
                last = None
            yield at, common
            induce(queue, at, common, since, symbol, False)
        down[symbol].close()
