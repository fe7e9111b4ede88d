"""Removal of passages that an earlier document already has, found with sorted suffixes.

Every window of ``length`` bytes belongs to the smallest hash of the short strings in it, its anchor. Equal windows have
the same anchor, so a window whose anchor no other document has is unique. All others are sent by their anchor to a
shard that holds every equal window, where the suffixes are sorted by :mod:`cellsheaf.llm.induced_sort`. Neighbours in
that order with a common prefix of ``length`` bytes are equal, and the smallest doc_id among them keeps the bytes.

Shards stay small whatever the texts: their number follows the size of all texts, and the windows of an anchor that
many documents have are sent one by one, by their own bytes. Where a window stands is kept in files of the task.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from typing import IO

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.llm.common import slices
from cellsheaf.llm.induced_sort import END, FIRST_BYTE, GAP, sorted_suffixes

#: Bytes of the strings whose hashes are anchors, and most windows in one run.
ANCHOR, RUN = 20, 64
#: Bytes that a task looks at at once.
SCANNED = 4 << 20
#: Bytes of an anchor that are compared within a shard; a chance match costs a needless comparison and no result.
KEY = 5
#: Bytes of all texts for each shard, at most.
SHARD_BYTES = 4 << 20
#: The windows of an anchor that more documents have are dealt by their own bytes.
COMMON = 10_000
#: Rows of a task's files that are looked at at once, and bytes that such a file holds in memory.
ROWS, SPOOLED = 1 << 18, 16 << 20
#: Windows that are dealt one by one at once.
SINGLE = 1 << 17


def runs_of(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number and anchor of the runs of neighbouring windows with one anchor. ``ends``: where each text ends."""
    found = []
    span = length - ANCHOR + 1
    for lo in range(0, max(0, len(data) - length + 1), SCANNED):
        part = np.ascontiguousarray(data[lo:lo + SCANNED + length - 1])
        eight = np.ndarray((len(part) - 7,), "<u8", part, 0, (1,))
        n = len(part) - ANCHOR + 1
        least = eight[:n] * np.uint64(0x9E3779B97F4A7C15)
        least += eight[8:8 + n] * np.uint64(0xC2B2AE3D27D4EB4F)
        least ^= least >> np.uint64(31)
        least += eight[ANCHOR - 8:ANCHOR - 8 + n]
        least *= np.uint64(0xBF58476D1CE4E5B9)
        least ^= least >> np.uint64(30)
        width = 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        places = lo + np.arange(len(least))
        # windows that run over the end of their text are none
        new = np.ones(len(least), bool)
        new[1:] = least[1:] != least[:-1]
        own = ends[np.searchsorted(ends, lo, "right"):np.searchsorted(ends, lo + len(least) + length, "right")]
        inside = np.ones(len(least) + 1, np.int8)
        for end in own.tolist():
            inside[max(0, end - length + 1 - lo):max(0, min(end - lo, len(inside)))] = 0
        inside = inside[:-1].astype(bool)
        new |= np.diff(inside, prepend=False)
        starts = np.flatnonzero(new & inside)
        stops = np.flatnonzero(np.append((new | ~inside)[1:], True) & inside) + 1
        more = -(-(stops - starts) // RUN)
        if len(more) and more.max() > 1:
            step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more)
            starts, stops = np.repeat(starts, more) + step * RUN, np.repeat(stops, more)
            stops = np.minimum(stops, starts + RUN)
        found.append((places[starts], stops - starts, least[starts]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(map(np.concatenate, zip(*found)))


def grouped(keys: np.ndarray, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The different keys, and for each the bytes of its rows of ``values``."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], np.ascontiguousarray(values[order])
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    offsets = (np.append(first, len(keys)) * values[:1].nbytes).astype(np.int64)
    data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])
    return pa.array(keys[first]), data.cast(pa.binary())


def packed(data: bytes) -> bytes:
    return zstandard.compress(data, 3)


def key_of(anchors: np.ndarray) -> np.ndarray:
    """The upper bytes of each anchor."""
    return anchors.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - KEY:]


def number_of(keys: np.ndarray) -> np.ndarray:
    """Rows of ``KEY`` bytes as numbers."""
    out = np.zeros((len(keys), 8), np.uint8)
    out[:, :KEY] = keys
    return out.view("<u8").ravel()


def code_of(keys: np.ndarray, shard: np.ndarray | int) -> np.ndarray:
    """Numbers of ``KEY`` bytes and their shards as one number, so that all documents tell the same anchors apart."""
    return keys.astype(np.uint64) << np.uint64(64 - 8 * KEY) | np.asarray(shard).astype(np.uint64)


def content_of(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each start."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    out = np.zeros(len(starts), np.uint64)
    for k in [*range(0, length - 8, 8), length - 8]:
        out = (out ^ eight[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def rows_in(file: IO[bytes], kind: type, width: int) -> Iterator[np.ndarray]:
    """The rows of a task's file, ``ROWS`` at once."""
    file.seek(0)
    while data := file.read(ROWS * width * np.dtype(kind).itemsize):
        yield np.frombuffer(data, kind).reshape(-1, width)


def tallied(keys: np.ndarray, least: np.ndarray, most: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in order with the least, the greatest and the sum of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.minimum.reduceat(least[order], first), np.maximum.reduceat(most[order], first), np.add.reduceat(times[order], first)


def batch_of(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def texts_in(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a batch's texts one after another, and where each starts and ends."""
    texts = [zstandard.decompress(x) if x else b"" for x in batch.column("text").to_pylist()]
    ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts), np.uint8), np.append(0, ends[:-1]), ends


def shared_anchors(docs: DataFrame, length: int, shards: int, tasks: int) -> DataFrame:
    """For each ``doc_id`` the anchors (``shared``, ``KEY`` bytes each) that another document has too, and those of
    them that more than ``COMMON`` documents have (``common``, see :func:`code_of`)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", SCANNED):
            texts = [x or b"" for x in b.column("text").to_pylist()]
            data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(x) for x in texts], dtype=np.int64)
            starts, _, anchors = runs_of(data, ends, length)
            ids = b.column("doc_id").to_numpy()[np.searchsorted(ends, starts, "right")]
            rows = np.concatenate([ids.astype("<i8").view(np.uint8).reshape(-1, 8), key_of(anchors)], axis=1)
            shard, parts = grouped((anchors % np.uint64(shards)).astype(np.int32), rows)
            # by columns, as the ids repeat
            yield batch_of("shard data", shard, [packed(np.frombuffer(p, np.uint8).reshape(-1, 8 + KEY).T.tobytes()) for p in parts.to_pylist()])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, None
        for b in batches:
            for s, data in zip(b.column("shard").to_pylist(), b.column("data").to_pylist()):
                if s != shard:
                    if held:
                        yield from flush(shard, held)
                    shard, held = s, tempfile.SpooledTemporaryFile(SPOOLED)
                held.write(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8 + KEY, -1).T.tobytes())
        if held:
            yield from flush(shard, held)

    def parts_of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return number_of(rows[:, 8:]), np.ascontiguousarray(rows[:, :8]).view("<i8").ravel()

    def flush(shard: int, held: IO[bytes]) -> Iterator[pa.RecordBatch]:
        known, waiting = [], 0
        for rows in rows_in(held, np.uint8, 8 + KEY):
            anchors, ids = parts_of(rows)
            order = np.argsort(anchors, kind="stable")  # the rows of a document stay together
            anchors, ids = anchors[order], ids[order]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (ids[1:] != ids[:-1]))
            known.append((anchors[new], ids[new], ids[new], np.ones(new.sum(), np.int64)))
            waiting += len(known[-1][0])
            if waiting > max(4 * ROWS, 2 * len(known[0][0])):
                known = [tallied(*map(np.concatenate, zip(*known)))]
                waiting = len(known[0][0])
        anchors_known, least, most, times = tallied(*map(np.concatenate, zip(*known)))
        several = least < most
        common = several & (times > COMMON)
        for rows in rows_in(held, np.uint8, 8 + KEY):
            anchors, ids = parts_of(rows)
            at = np.searchsorted(anchors_known, anchors)
            used = several[at]
            if used.any():
                own, shared = grouped(ids[used], rows[used, 8:])
                yield batch_of("doc_id shared common", own, shared, pa.nulls(len(own), pa.binary()))
            if common.any() and (used := common[at]).any():
                own, codes = grouped(ids[used], code_of(anchors[used], shard))
                yield batch_of("doc_id shared common", own, pa.nulls(len(own), pa.binary()), codes)
        held.close()

    rows = docs.mapInArrow(collect, "shard int, data binary")
    matched = rows.repartition(tasks, "shard").sortWithinPartitions("shard").mapInArrow(match, "doc_id bigint, shared binary, common binary")
    return matched.groupBy("doc_id").agg(F.collect_list("shared").alias("shared"), F.collect_list("common").alias("common"))


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes are there more than once."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def repeated_spans(docs: DataFrame, length: int, shards: int, tasks: int) -> DataFrame:
    """For each ``doc_id`` the ``spans`` (pairs of 8-byte start and end) that an earlier document has. ``docs``: with
    ``shared`` and ``common``, both null where a text shares no anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices((b.filter(b.column("shared").is_valid()) for b in batches), "text", SCANNED // 2):
            data, begins, ends = texts_in(b)
            starts, counts, anchors = runs_of(data, ends, length)
            doc = np.searchsorted(ends, starts, "right")
            keys, keep, single = number_of(key_of(anchors)), np.zeros(len(starts), bool), np.zeros(len(starts), bool)
            shard = (anchors % np.uint64(shards)).astype(np.int32)
            edges = np.searchsorted(doc, np.arange(b.num_rows + 1))
            for lo, hi, shared, common in zip(edges, edges[1:], b.column("shared").to_pylist(), b.column("common").to_pylist()):
                keep[lo:hi] = np.isin(keys[lo:hi], number_of(np.frombuffer(b"".join(shared), np.uint8).reshape(-1, KEY)))
                if common:
                    single[lo:hi] = np.isin(code_of(keys[lo:hi], shard[lo:hi]), np.frombuffer(b"".join(common), np.uint64))
            ids, whole = b.column("doc_id").to_numpy(), keep & ~single
            yield dealt(data, shard[whole], ids[doc[whole]], (starts - begins[doc])[whole], counts[whole], starts[whole])
            runs = np.flatnonzero(single)
            for some in np.split(runs, range(SINGLE // RUN, len(runs), SINGLE // RUN)) if len(runs) else []:
                n = counts[some]
                at = np.repeat(starts[some], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                own = np.repeat(doc[some], n)
                to = (content_of(data, at, length) % np.uint64(shards)).astype(np.int32)
                yield dealt(data, to, ids[own], at - begins[own], np.ones(len(at), np.int64), at)

    def dealt(data: np.ndarray, shard: np.ndarray, ids: np.ndarray, places: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        """The runs by shard: their number, then packed their documents, places and sizes, and their texts."""
        shard, parts = grouped(shard, np.stack([ids, places, counts, starts], axis=1))
        out = []
        for part in parts.to_pylist():
            own = np.frombuffer(part, np.int64).reshape(-1, 4)
            text = b"".join([data[s:s + n + length - 1].tobytes() for s, n in zip(own[:, 3].tolist(), own[:, 2].tolist())])
            out.append(len(own).to_bytes(8, "little") + packed(np.ascontiguousarray(own[:, :3].T).view(np.uint8).reshape(-1, 8).T.tobytes() + text))
        return batch_of("shard data", shard, pa.array(out, pa.binary()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, runs, held = None, {}, None
        for b in batches:
            for s, data in zip(b.column("shard").to_pylist(), b.column("data").to_pylist()):
                if s != shard:
                    if runs:
                        yield from sort_runs(list(runs), held)
                    shard, runs, held = s, {}, tempfile.SpooledTemporaryFile(SPOOLED)
                n, data = int.from_bytes(data[:8], "little"), zstandard.decompress(data[8:])
                ids, starts, counts = np.ascontiguousarray(np.frombuffer(data, np.uint8, 24 * n).reshape(8, -1).T).view(np.int64).reshape(3, -1)
                at, numbers = 24 * n, []
                for count in counts.tolist():
                    text = data[at:at + count + length - 1]
                    at += len(text)
                    numbers.append(runs.setdefault(text, len(runs)))
                held.write(np.stack([np.array(numbers, np.int64), ids, starts], axis=1).tobytes())
        if runs:
            yield from sort_runs(list(runs), held)

    def owners(texts: list[bytes], earliest: np.ndarray) -> np.ndarray:
        """For each window of ``length`` bytes of the texts, one text after another, the smallest doc_id that has it, found by
        sorting all suffixes. ``earliest``: the smallest doc_id that has each text."""
        sizes = np.array([len(t) for t in texts])
        begins = np.append(0, np.cumsum(sizes + 1)[:-1])
        text = np.empty(int(sizes.sum()) + len(sizes) + 1, np.uint16)
        text[:-1] = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        text += FIRST_BYTE
        text[begins + sizes], text[-1] = GAP, END
        window = np.full(len(text), -1, np.int32)  # the run that a window lies in
        for_run = np.repeat(np.arange(len(texts), dtype=np.int32), sizes - length + 1)
        offset = np.arange(len(for_run)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
        window[begins[for_run] + offset] = for_run
        owner = np.empty(len(text), np.int64)
        kept, kept_new = [], []

        def close() -> None:
            """Gives the windows of whole groups their smallest doc_id."""
            at, new = np.concatenate(kept), np.concatenate(kept_new)
            new[0] = True
            group = np.flatnonzero(new)
            owner[at] = np.repeat(np.minimum.reduceat(earliest[window[at]], group), np.diff(np.append(group, len(at))))

        waiting = 0
        for at, common in sorted_suffixes(text, length):
            new = common < length
            valid = window[at] >= 0
            own, fresh = at[valid].astype(np.int64), new[valid]
            if not len(own):
                continue
            if waiting > 1_000_000 and fresh[0]:
                close()
                kept, kept_new, waiting = [], [], 0
            kept.append(own)
            kept_new.append(fresh.copy())
            waiting += len(own)
        if kept:
            close()
        return owner[begins[for_run] + offset]

    def sort_runs(texts: list[bytes], held: IO[bytes]) -> Iterator[pa.RecordBatch]:
        """Tells which windows of the different runs an earlier document has. ``held``: number of the run, document and
        place of each."""
        sizes = np.array([len(t) for t in texts])
        windows = sizes - length + 1
        run_first = np.cumsum(windows) - windows
        earliest = np.full(len(texts), np.iinfo(np.int64).max)
        for rows in rows_in(held, np.int64, 3):
            np.minimum.at(earliest, rows[:, 0], rows[:, 1])
        for_run = np.repeat(np.arange(len(texts), dtype=np.int32), windows)
        at = np.arange(len(for_run)) + (np.cumsum(sizes) - sizes - run_first)[for_run]
        least = earliest[for_run]  # the smallest doc_id that has the window
        # a run none of whose windows has the hash of another window shares none with other runs and isn't sorted
        alike = np.logical_or.reduceat(repeated(content_of(np.frombuffer(b"".join(texts), np.uint8), at, length)), run_first)
        if alike.any():
            least[alike[for_run]] = owners([texts[i] for i in np.flatnonzero(alike).tolist()], earliest[alike])
        low, high = np.minimum.reduceat(least, run_first), np.maximum.reduceat(least, run_first)
        for rows in rows_in(held, np.int64, 3):
            run, ids, starts = rows.T
            whole = ids > high[run]
            part = np.flatnonzero(~whole & (ids > low[run]))
            counts = windows[run]
            n = counts[part]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            late = least[np.repeat(run_first[run[part]], n) + step] < np.repeat(ids[part], n)
            begin = np.concatenate([starts[whole], (np.repeat(starts[part], n) + step)[late]])
            end = np.concatenate([starts[whole] + counts[whole], (np.repeat(starts[part], n) + step)[late] + 1]) + length - 1
            docs_ = np.concatenate([ids[whole], np.repeat(ids[part], n)[late]])
            if len(docs_):
                yield batch_of("doc_id spans", *grouped(docs_, np.stack([begin, end], axis=1)))
        held.close()

    rows = docs.mapInArrow(cut, "shard int, data binary")
    return (rows.repartition(tasks, "shard").sortWithinPartitions("shard").mapInArrow(judge, "doc_id bigint, spans binary")
            .groupBy("doc_id").agg(F.collect_list("spans").alias("spans")))


def united(spans: list[bytes] | None) -> np.ndarray:
    """Maximal stretches (start, end) that the spans cover together."""
    every = np.frombuffer(b"".join(spans or []), np.int64).reshape(-1, 2)
    if not len(every):
        return every
    every = every[np.argsort(every[:, 0], kind="stable")]
    reach = np.maximum.accumulate(every[:, 1])
    new = np.flatnonzero(np.append(True, every[1:, 0] > reach[:-1]))
    return np.stack([every[new, 0], reach[np.append(new[1:] - 1, len(every) - 1)]], axis=1)


def without(text: bytes, stretches: np.ndarray) -> bytes:
    edges = [0, *stretches.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the text as compressed bytes, which is how it crosses the network; a null stays null."""
    fields = ", ".join(f"`{f.name}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            texts = pa.array([None if x is None else packed(x.encode()) for x in b.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([texts if n == "text" else b.column(n) for n in b.schema.names], b.schema.names)

    return docs.mapInArrow(run, fields)


def with_spans(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with packed texts and the column ``spans``; see :func:`repeated_spans`.

    Texts cross the network once: both joins, with the anchors and with the spans, read the same shuffled texts.
    """
    spark = docs.sparkSession
    tasks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    shards = min(max(tasks, -(-size // SHARD_BYTES)), (1 << 64 - 8 * KEY) - 1)
    anchors = shared_anchors(docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text")), length, shards, tasks)
    texts = pack_texts(docs).repartition(tasks, "doc_id")
    # all columns go along, as a shuffle of fewer columns would be another one
    return texts.join(repeated_spans(texts.join(anchors, "doc_id", "left"), length, shards, tasks), "doc_id", "left")


def repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every row.

    A byte is removed if a string of ``length`` bytes covers it that also starts in a document with a smaller doc_id.
    Texts are UTF-8 bytes and a null counts as empty. Rows without a doc_id keep everything. Rows that share a doc_id
    are one document in the comparison: none gives way to another, and places removed from one are removed from all.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            sizes, removed, number, digests = [], [], [], []
            for text, spans in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
                text, cut = zstandard.decompress(text) if text else b"", united(spans)
                kept = without(text, cut)
                sizes.append(len(text))
                removed.append(len(text) - len(kept))
                number.append(len(cut))
                digests.append(hashlib.sha256(kept).hexdigest())
            yield batch_of("doc_id n_bytes n_removed n_spans kept_sha256", b.column("doc_id"), pa.array(sizes, pa.int64()),
                           pa.array(removed, pa.int64()), pa.array(number, pa.int64()), pa.array(digests, pa.string()))

    return with_spans(docs.select("doc_id", "text"), length).mapInArrow(
        measure, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def drop_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """The documents with the bytes removed that :func:`repeated_bytes` names; a character of which a part went goes whole."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            texts = [x if x is None else without(zstandard.decompress(x), united(spans)).decode("utf-8", "ignore")
                     for x, spans in zip(b.column("text").to_pylist(), b.column("spans").to_pylist())]
            yield batch_of("doc_id text other", b.column("doc_id"), pa.array(texts, pa.string()), b.column("other"))

    # the other columns travel as one, so that their names can't clash with those used on the way
    others = F.struct(F.lit(0).alias("_"), *[docs[c] for c in docs.columns if c not in ("doc_id", "text")]).alias("other")
    nested = docs.select("doc_id", "text", others)
    rewritten = with_spans(nested, length).mapInArrow(rewrite, nested.schema)
    return rewritten.select(*[c if c in ("doc_id", "text") else F.col("other").getField(c).alias(c) for c in docs.columns])
