"""Secrets in texts, and whether a credential belongs to one owner or is an example that many have copied.

Patterns find candidates in every whole text. Each candidate's hash is then counted over the corpus: by how many
repositories and by how many owners it is held. One that many owners share is an example from some tutorial; one
that few hold and that looks random is taken for a live credential.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsheaf.llm.common import slices, texts_of
from cellsheaf.session import cut_lineage

#: Kind, pattern, the group that holds the secret and its least length, in the order that ties in place follow.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
#: Added for the secret itself: held by few owners and random enough to be live, or copied widely.
LIVE, EXAMPLE = "live", "example"
#: A candidate that at least so many owners hold, or so many repositories, is an example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 8
#: A live credential has at least so many different characters.
LIVE_CHARACTERS = 8

SPAN = "struct<start:bigint,place:int,end:bigint,kind:string>"
FOUND = f"array<struct<start:bigint,place:int,end:bigint,kind:string,from:bigint,to:bigint,varied:boolean,digest:binary>>"


def secrets_in(text: str) -> list[tuple]:
    """Every secret as (start, place of its kind, end, kind, start and end of the value, varied, hash of the value).

    Matches of a kind do not overlap; one whose value is too short is dropped after it has used up its characters.
    """
    found = []
    for place, (kind, pattern, group, least) in enumerate(KINDS):
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                value = m[group]
                found.append((m.start(), place, m.end(), kind, m.start(group), m.end(group),
                              len(set(value)) >= LIVE_CHARACTERS, hashlib.sha256(value.encode()).digest()[:16]))
    return sorted(found)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span by place, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``row``, ``doc_id``, ``repository``, ``owner`` and ``found`` (see :func:`secrets_in`) of every row, written once."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "place", "end", "kind", "from", "to", "varied", "digest")
        kind = pa.list_(pa.struct(list(zip(names, (pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(),
                                                   pa.bool_(), pa.binary())))))
        for b in slices(batches, "text"):
            found = [[dict(zip(names, s)) for s in secrets_in(x)] for x in texts_of(b.column("text"))]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("doc_id", "repository", "owner")), pa.array(found, kind)],
                                             ["doc_id", "repository", "owner", "found"])

    named = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    return cut_lineage(
        docs.select("doc_id", named(repository).alias("repository"), named(owner).alias("owner"), "text")
        .mapInArrow(scan, f"doc_id bigint, repository string, owner string, found {FOUND}")
        .withColumn("row", F.monotonically_increasing_id()))


def find_secrets(docs: DataFrame, repository: Column, owner: Column, corpus: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``base`` (the patterns' spans) and ``added`` (a verdict span for each secret) of every row.

    Who holds a secret is counted over ``corpus``, by default ``docs`` themselves. A null text counts as empty, and a null
    repository or owner as one unnamed one. Rows are judged one by one, so repeated rows come out repeated, with the
    ownership of their secrets counted once.
    """
    rows = scanned(docs, repository, owner)
    each = rows.select("row", F.explode("found").alias("s")).withColumn("digest", F.col("s.digest"))
    everywhere = rows if corpus is None else scanned(corpus, repository, owner)
    held = (everywhere.select("repository", "owner", F.explode("found.digest").alias("digest")).distinct()
            .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    copied = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    verdict = F.when(copied, EXAMPLE).when(F.col("s.varied"), LIVE)
    added = (each.join(held, "digest", "left").withColumn("kind", verdict).where("kind is not null")
             .groupBy("row").agg(F.collect_set(F.struct(
                 F.col("s.from").alias("start"), F.lit(len(KINDS)).alias("place"), F.col("s.to").alias("end"), "kind")).alias("added")))
    return rows.join(added, "row", "left").select(
        "doc_id", F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["place"].alias("place"), s["end"].alias("end"),
                                                          s["kind"].alias("kind"))).alias("base"),
        F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added"))


def secret_spans(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Counts, a digest and the list of spans for each document; see :func:`find_secrets`."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_secrets(docs, repository, owner).select(
        "doc_id", *(count(k[0]) for k in KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "added")).alias("spans"),
        F.size(F.filter("added", lambda s: s["kind"] == LIVE)).cast("bigint").alias("n_live"))


def mask_live_secrets(docs: DataFrame, repository: Column, owner: Column, corpus: DataFrame | None = None) -> DataFrame:
    """The documents with every live credential's characters replaced by ``[SECRET]``; examples stay.

    Live credentials that overlap are replaced as one. Rows that share a doc_id get the spans of all of them that lie
    within their text; rows without a doc_id go by their text. ``corpus`` is where owners are counted: pass the whole one
    if copies of examples have been taken out of ``docs``.
    """
    key, text = F.coalesce("doc_id", F.xxhash64("text")), F.col("doc.text")
    # stored, so that the join knows how few they are before it shuffles the texts
    live = cut_lineage(find_secrets(docs.withColumn("doc_id", key), repository, owner, corpus)
                       .select(F.col("doc_id").alias("_row"), F.explode(F.filter("added", lambda s: s["kind"] == LIVE)).alias("s"))
                       .groupBy("_row").agg(F.array_sort(F.collect_set(F.struct("s.start", "s.end"))).alias("_live")))
    until = lambda done, end: F.substr(text, done["upto"] + 1, end - done["upto"])

    def mask(done: Column, s: Column) -> Column:
        start, end = s["start"].cast("int"), s["end"].cast("int")
        return (F.when(end > F.length(text), done)
                .when(start < done["upto"], F.struct(done["t"].alias("t"), F.greatest(done["upto"], end).alias("upto")))
                .otherwise(F.struct(F.concat(done["t"], until(done, start), F.lit("[SECRET]")).alias("t"), end.alias("upto"))))

    masked = F.aggregate("_live", F.struct(F.lit("").alias("t"), F.lit(0).alias("upto")), mask,
                         lambda done: F.concat(done["t"], until(done, F.length(text))))
    # other columns stay apart in ``doc``, whatever their names
    return docs.select(F.struct(*docs.columns).alias("doc"), key.alias("_row")).join(live, "_row", "left").select(
        *[F.when(F.col("_live").isNull(), text).otherwise(masked).alias("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
