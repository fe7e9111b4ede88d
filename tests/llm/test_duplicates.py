"""Near duplicates, repeated passages, nearest vectors and archives against plain versions on small made-up rows."""

import gzip

import numpy as np
import pytest
import xxhash

from cellsheaf.llm import induced_sort, kdtree, lattice, simhash, suffix_dedup, warc
from pyspark.sql import functions as F


def groups(ids, linked):
    label = dict(zip(ids, ids))
    for _ in ids:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_simhash_groups_match_all_pairs(spark, docs_of, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 3)  # several tiles of one class
    rng = np.random.default_rng(2)
    base = " ".join(rng.choice(["ab", "cd", "ef", "gh", "ij"], 300))
    texts = [None, "", " \t", "one", "One two", "one two three", base, base.upper(), base + " more", base, "x" * 5000,
             *(base.replace("ab", w, 1) for w in ("k", "l", "m", "n", "o", "p", "q"))]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs_of(*texts), 3, 2).collect()}
    fps = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    label = groups(sorted(fps), [(a, b) for a in fps for b in fps if a < b and (fps[a] ^ fps[b]).bit_count() <= 2])
    assert {i: r["component_id"] for i, r in got.items()} == label
    assert fps[1] == fps[3] == 0 and fps[5] == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.near_duplicates(docs_of("x").limit(0)).count() == 0


@pytest.mark.parametrize("held", [10, 10 ** 6])
def test_suffixes_are_in_order_with_their_common_prefixes(held):
    rng = np.random.default_rng(3)
    for letters in (1, 2, 3, 20):
        text = []
        for _ in range(8):
            text += [*(rng.integers(0, letters, rng.integers(0, 50)) + induced_sort.FIRST_BYTE), induced_sort.GAP]
        text = [int(x) for x in [*text, induced_sort.END]]
        parts = list(induced_sort.sorted_suffixes(np.array(text, np.uint16), 50, held))
        at, common = (np.concatenate(x).tolist() for x in zip(*parts))
        heads = [text[i:i + 50] for i in at]
        assert sorted(at) == list(range(len(text))) and heads == sorted(heads, reverse=True)
        for a, b, n in zip(heads, heads[1:], common[1:]):
            assert a[:n] == b[:n] and a[n:n + 1] != b[n:n + 1] or n == min(50, len(a), len(b))


@pytest.mark.parametrize("common", [10_000, 1])
def test_repeated_bytes_match_a_window_by_window_count(docs_of, monkeypatch, common):
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    passage = "This passage stands in more than one document, word for word, é included."
    texts = [None, "", "a" * 49, "a" * 50, "a" * 400, f"x {passage} y", f"{passage}{passage}", "ab" * 80, "ba" * 60, f"z{passage[5:]}", "é" * 40, passage]
    first = {}
    for t in [(t or "").encode() for t in texts]:
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], t)
    got = {r["doc_id"]: r for r in suffix_dedup.repeated_bytes(docs_of(*texts)).collect()}
    kept = {r["doc_id"]: r["text"] for r in suffix_dedup.drop_repeats(docs_of(*texts)).collect()}
    for i, text in enumerate(texts, 1):
        t = (text or "").encode()
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] != t:
                gone[k:k + 50] = b"\1" * 50
        rest = bytes(c for c, g in zip(t, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(t), len(t) - len(rest))
        assert kept[i] == (None if text is None else rest.decode("utf-8", "ignore"))


def test_a_phrase_of_most_documents_does_not_fill_one_shard(docs_of, monkeypatch):
    sort = induced_sort.sorted_suffixes

    def small_only(text, most):
        assert len(text) < 5000
        return sort(text, most)

    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", small_only)
    monkeypatch.setattr(suffix_dedup, "COMMON", 50, raising=False)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 64, raising=False)
    rng = np.random.default_rng(6)
    other = lambda: "".join(rng.choice(list("abcdefghijklmnop"), 60))
    texts = [f"{other()} a phrase that stands in every document {other()}" for _ in range(400)]
    got = {r["doc_id"]: r["n_removed"] for r in suffix_dedup.repeated_bytes(docs_of(*texts, texts[7][30:-30])).collect()}
    assert {i: n for i, n in got.items() if n} == {401: len(texts[7]) - 60}


def test_only_runs_that_may_share_a_window_are_sorted(docs_of, monkeypatch):
    def none_expected(text, most):
        raise AssertionError("sorted")

    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", none_expected)
    rng = np.random.default_rng(8)
    other = lambda: "".join(rng.choice(list("abcdefghijklmnop"), 60))
    texts = [f"{other()} a phrase of forty bytes, too short to go {other()}" for _ in range(40)]
    got = {r["doc_id"]: r["n_removed"] for r in suffix_dedup.repeated_bytes(docs_of(*texts, texts[7])).collect()}
    assert {i: n for i, n in got.items() if n} == {41: len(texts[7])}


def test_texts_are_shuffled_once_to_drop_repeats(docs_of, spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = suffix_dedup.drop_repeats(docs_of("a" * 70, "b" * 30 + "a" * 60).withColumn("lang", F.lit("en")))
        assert sorted((r["doc_id"], len(r["text"]), r["lang"]) for r in kept.collect()) == [(1, 70, "en"), (2, 30, "en")]
        assert "ReusedExchange" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in rows], "vec_id bigint, embedding array<float>")


def test_lattice_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 32)).astype(np.float32)
    near = np.repeat(points[:8], 6, axis=0) + rng.normal(0, 0.12, (48, 32)).astype(np.float32)
    every = np.concatenate([points, near, points[:5]])
    odd = [None, [], [0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1, 2]]
    got = {r["vec_id"]: r for r in lattice.near_duplicates(vectors(spark, [*enumerate(every.tolist()), *enumerate(odd, 1000)])).collect()}
    unit = lattice.units(every)
    links = [(a, b) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.95)) if a != b]
    label = groups(range(len(every)), links)
    assert len(links) > 40 and {i: r["component_id"] for i, r in got.items() if i < 1000} == label
    assert all(r["n_links"] == sum(a == i for a, _ in links) for i, r in got.items())
    assert all(got[i]["kept"] for i in range(1000, 1007))


def test_top_k_matches_every_product(spark, monkeypatch):
    monkeypatch.setattr(kdtree, "SHARD_ROWS", 120)
    monkeypatch.setattr(kdtree, "LEAF_ROWS", 8)
    rng = np.random.default_rng(5)
    v = rng.integers(-9, 9, (400, 6))
    v[50:150] = v[50]  # one vector in many rows
    rows = spark.createDataFrame([*((i, x) for i, x in enumerate(v.tolist())), (500, None), (501, [None] * 6)], "vec_id bigint, v array<bigint>")
    got = {}
    for r in kdtree.top_k(rows, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for q in range(0, 400, 20):
        best = sorted((-int(v[i] @ v[q]), i) for i in range(400) if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in best]


def test_reader_goes_on_after_damage():
    records = [warc.record_bytes(i, "http://example.org/a b", b"page %d" % i * 30, None, "2024-01-01T00:00:00Z") for i in range(5)]
    for pack in (gzip.compress, bytes):
        parts = [pack(r) for r in records]
        broken = bytearray(parts[1])
        broken[-20] ^= 255  # damaged on purpose
        data = parts[0] + bytes(broken) + b"noise" + parts[2] + parts[3][:60] + parts[4]
        found = list(warc.salvage(data))
        assert [r.fields and r.fields["warc-record-id"] for r in found] == ["<urn:page:0>", None, "<urn:page:2>", None, "<urn:page:4>"]
        assert [r.start for r in found[1:]] == [r.end for r in found[:-1]] and found[-1].end == len(data)


def test_archives_store_equal_pages_once(spark):
    rows = [(5, "u", "same"), (3, None, "same"), (9, "u", None), (8, "u", ""), (7, "u", "é" * 9000), (4, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.archive_round_trip(pages).collect()}
    assert got == {3: (4, "response", None), 4: (4, "revisit", 3), 5: (4, "revisit", 3), 8: (0, "response", None), 9: (0, "revisit", 8),
                   7: (18000, "response", None)}
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_vectors_of_two_lengths_stay_apart(spark):
    x = [float(i % 7 - 3) for i in range(64)]
    rows = [(i, x if i % 2 else x[:63]) for i in range(8)]
    got = lattice.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [(i, 3, i % 2) for i in range(8)]
    near = [(i, [*x[:63 + i % 2 - 1], 0.01 * i]) for i in range(8)]
    got = lattice.near_duplicates(spark.createDataFrame(near, "vec_id bigint, embedding array<float>")).collect()
    assert {r["component_id"] for r in got} == {0, 1}


def test_pages_that_share_a_number_keep_their_own_payload(spark):
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "u", "other"), (3, "u", None)]
    got = warc.archive_round_trip(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got) == [
        (1, 4, "response", None), (2, 4, "revisit", 1), (2, 5, "response", None), (3, 0, "response", None)]
