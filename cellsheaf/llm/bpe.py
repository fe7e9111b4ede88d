"""Byte-pair encoding and decoding of whole texts.

A word is a doubly linked list of symbols. A heap holds the ranks of the merges that its neighbouring symbols
allow; the lowest rank is applied first, and an entry whose symbols have changed since it was pushed is stale and
skipped. Decoding looks up the vocabulary string of each id and joins them.

The vocabulary file is in the JSON format of the ``tokenizers`` library: NFC, white space and lower-case
normalisers, a split pattern, byte-level symbols and an optional word-end suffix.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cellsheaf.llm.common import slices, texts_of

#: Distinct words, and runs of characters without white space, whose ids a Python worker remembers (about 200 bytes each).
REMEMBERED_WORDS, REMEMBERED_RUNS = 800_000, 150_000
#: The characters that \s stands for in split patterns; str.split() also splits at the control characters 1C to 1F.
SPACE = "\t-\r \x85\xa0  -     　"
NOT_SPACE = re.compile(f"[^{SPACE}]+")
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else the next one from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class BpeCodec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab = dict(model["vocab"])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (vocab | self.added).items()}
        steps = spec["normalizer"]["normalizers"] if spec["normalizer"] else []
        self.nfc = any(s["type"] == "NFC" for s in steps)
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        end = model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + end] for s in symbols]
        self.rank: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for r, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[vocab[left], vocab[right]] = r
            self.merged.append(vocab[left + right])
        self.known_words: dict[str, tuple[int, ...]] = {}
        self.known_runs: dict[str, tuple[int, ...]] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Applies the merges to the symbols of one word, lowest rank first, then from the left."""
        n, rank, merged = len(ids), self.rank.get, self.merged
        current = list(map(rank, zip(ids, ids[1:])))  # the merge that each symbol and its right neighbour allow now
        heap = [r * n + i for i, r in enumerate(current) if r is not None]  # orders by rank, then place
        if not heap:
            return ids
        current.append(None)
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            r, i = divmod(heappop(heap), n)
            if current[i] != r:
                continue
            gone = after[i]
            after[i] = right = after[gone]
            ids[i] = symbol = merged[r]
            ids[gone] = current[gone] = current[i] = None
            if right < n:
                before[right] = i
                current[i] = new = rank((symbol, ids[right]))
                if new is not None:
                    heappush(heap, new * n + i)
            left = before[i]
            if left >= 0:
                current[left] = new = rank((ids[left], symbol))
                if new is not None:
                    heappush(heap, new * n + left)
        return [x for x in ids if x is not None]

    def encode_run(self, run: str) -> tuple[int, ...]:
        """Ids of a run of characters without white space."""
        found = [self.known_words.get(word) or self.encode_word(word) for word in self.words.findall(run)]
        return found[0] if len(found) == 1 else tuple(chain.from_iterable(found))

    def encode_word(self, word: str) -> tuple[int, ...]:
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.final[data[-1]]
        if len(self.known_words) > REMEMBERED_WORDS:
            self.known_words.clear()
        self.known_words[word] = out = tuple(self.merge(ids))
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; the strings of added tokens in it stand for these tokens."""
        out: list[int] = []
        known = self.known_runs
        for part in self.specials.split(text) if self.added else [text]:
            if part in self.added:
                out.append(self.added[part])
                continue
            if self.nfc:
                part = unicodedata.normalize("NFC", part)
            if self.lower:  # each character by itself: a capital sigma does not depend on its place in the word
                part = part.replace("Σ", "σ").lower()
            runs = NOT_SPACE.findall(part) if SEPARATOR_CONTROLS.search(part) else part.split()
            if len(known) > REMEMBERED_RUNS:
                known.clear()
            for run in {*runs}.difference(known):
                known[run] = self.encode_run(run)
            out.extend(chain.from_iterable(map(known.__getitem__, runs)))
        return out

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined by spaces as the file names no decoder of its own."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> BpeCodec:
    """One codec for each worker process and file."""
    return BpeCodec(path)


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row; a null or empty text has no ids. Rows are independent, so
    repeated rows come out repeated."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for b in slices(batches, text, 4 << 20):
            ids = pa.array([own.encode(x) for x in texts_of(b.column(text))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([b.column(key), ids], [key, "ids"])

    return docs.select(key, text).mapInArrow(encode, f"{key} {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text`` of every row of ids; null ids give the empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        for b in batches:
            texts = pa.array([own.decode(x or []) for x in b.column(ids).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([b.column(key), texts], [key, "text"])

    return encoded.select(key, ids).mapInArrow(
        decode, f"{key} {encoded.schema[key].dataType.simpleString()}, text string")


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encodes every text, decodes its ids again and returns one row of digests for each document.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by spaces) and ``decoded_sha256``
    (of the decoded text in UTF-8). Both steps run in one pass over the table, so the ids never leave the task.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(path)
        decimal = {i: str(i) for i in own.strings}
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for b in slices(batches, "text"):
            counts, encoded, decoded = [], [], []
            for text in texts_of(b.column("text")):
                ids = own.encode(text)
                counts.append(len(ids))
                encoded.append(sha(" ".join(map(decimal.__getitem__, ids))))
                decoded.append(sha(own.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
