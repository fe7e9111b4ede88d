"""Packing documents into training sequences of a fixed number of tokens.

Full windows of a long document are sequences of their own. What remains of each document is matched with others:
with the longest piece set, a subset-sum over the multiset of the other lengths (a bit for each sum that can be
reached) finds the pieces that come closest to the window, and the steps back through it tell how many of each length
to take. Each task packs the documents that it reads, so no row is shuffled.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cellsheaf.llm.bpe import byte_symbols
from cellsheaf.llm.common import slices, texts_of

WINDOW, END_ID = 2048, 1
#: Tokens of waiting pieces (4 bytes each) after which a task packs what fits without a gap.
WAITING_TOKENS = 8_000_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern sees it: without the separators from file to unit.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{1000,}")
PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
          "offset bigint")


class ByteTokenizer:
    """Ids, as little-endian 32-bit integers, by a byte-level vocabulary whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        code = {s: b for b, s in enumerate(byte_symbols())}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(code[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in added}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> bytes:
        """The strings of added tokens in a text stand for these tokens.

        A long run of white space is one piece, apart from its last character before other text. The pattern finds it by
        trying one end after the other, so such runs are cut out beforehand.
        """
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += [self.encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), self.encoding._encode_single_piece(text[run.start():end])]
            at = end
        ids.append(self.encoding.encode_to_numpy(text[at:], allowed_special="all"))
        return b"".join(np.asarray(x, "<u4").tobytes() for x in ids)


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for each worker process and file."""
    return ByteTokenizer(path)


def closest_fill(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length sum closest to ``room`` without exceeding it.

    Bit s of ``reached`` tells that a sum s can be made; ``lengths`` are tried longest first, and the search ends
    once the room can be filled.
    """
    reached, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        if length > room:
            continue
        left, times = counts[length], 1
        while left > 0 and length * times <= room:  # 1, 2, 4 ... copies at once, so that any number can be made
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= (reached << length * times) & within
            left -= times
            times *= 2
        if reached >> room & 1:
            break
    taken: dict[int, int] = defaultdict(int)
    total = reached.bit_length() - 1
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += times
            total -= length * times
    return taken


def fill_windows(counts: dict[int, int], window: int, gaps: bool) -> Iterator[tuple[list[int], int]]:
    """Lengths that share a window, and how often, taken out of ``counts``. Without ``gaps`` only full windows."""
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    stuck: list[int] = []
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        taken = closest_fill(counts, lengths, window - longest)
        counts[longest] += 1
        taken[longest] += 1
        if not gaps and sum(n * c for n, c in taken.items()) < window:
            stuck.append(lengths.pop(0))
            continue
        times = min(counts[n] // c for n, c in taken.items() if c)
        for n, c in taken.items():
            counts[n] -= c * times
        yield [n for n, c in taken.items() for _ in range(c)], times
        lengths = [n for n in lengths if counts[n]]


class Packer:
    """Packs the pieces of one task; ``rows`` holds the columns of finished ones."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0
        self.rows: list[tuple] = []

    def place(self, pieces: list[tuple]) -> None:
        """A sequence of these (doc_id, start, ids, tokens of the document)."""
        offset = 0
        for doc, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc, start, n, zlib.crc32(ids), total, self.sequence, offset))
            offset += n
        self.sequence += 1

    def add(self, doc: int, ids: bytes) -> None:
        total, full = len(ids) // 4, len(ids) // 4 // self.window * self.window
        for start in range(0, full, self.window):
            self.place([(doc, start, ids[4 * start:4 * (start + self.window)], total)])
        if total > full:
            self.waiting[total - full].append((doc, full, ids[4 * full:], total))
            self.tokens += total - full
        if self.tokens > WAITING_TOKENS:
            self.pack(last=False)
            if self.tokens > WAITING_TOKENS // 2:  # lengths that do not complete each other
                self.pack(last=True)

    def pack(self, last: bool) -> None:
        counts = {n: len(pieces) for n, pieces in self.waiting.items()}
        for lengths, times in fill_windows(counts, self.window, gaps=False):
            for _ in range(times):
                self.place([self.waiting[n].pop() for n in lengths])
        if last:
            self.cut([p for n in self.rest() for p in n])
        self.tokens = sum(n * len(pieces) for n, pieces in self.waiting.items())

    def rest(self) -> Iterator[list[tuple]]:
        """Pieces of what fills no window exactly, those that come closest to one together."""
        counts = {n: len(pieces) for n, pieces in self.waiting.items()}
        for lengths, times in fill_windows(counts, self.window, gaps=True):
            for _ in range(times):
                yield [self.waiting[n].pop() for n in lengths]

    def cut(self, pieces: list[tuple]) -> None:
        """Lays pieces end to end and cuts them at each window; a last part becomes sequences whose lengths are powers
        of two, which need no padding."""
        left = sum(len(p[2]) // 4 for p in pieces)
        pieces = pieces[::-1]
        while left:
            room = self.window if left >= self.window else 1 << left.bit_length() - 1
            left -= room
            own = []
            while room:
                doc, start, ids, total = pieces.pop()
                n = min(room, len(ids) // 4)
                own.append((doc, start, ids[:4 * n], total))
                if len(ids) > 4 * n:
                    pieces.append((doc, start + n, ids[4 * n:], total))
                room -= n
            self.place(own)


def pack_documents(docs: DataFrame, path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document and its place in a sequence (see ``PIECES``).

    Each document's ids are followed by ``end_id``; a null or empty text has that id alone. ``ids_crc32`` is the
    checksum of the piece's little-endian 32-bit ids. Repeated rows are packed as often as they occur. The number of a
    sequence holds the task in its upper bits.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = tokenizer(path), np.array([end_id], "<u4").tobytes()
        packer = Packer(window, TaskContext.get().partitionId() << 36)

        def done() -> pa.RecordBatch:
            columns, packer.rows = list(zip(*packer.rows)), []
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in PIECES.split(", ")])

        for b in slices(batches, "text"):
            for doc, text in zip(b.column("doc_id").to_pylist(), texts_of(b.column("text"))):
                packer.add(doc, own.encode(text) + end)
            if packer.rows:
                yield done()
        packer.pack(last=True)
        if packer.rows:
            yield done()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
