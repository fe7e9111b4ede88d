"""Repair of conversations and the prefixes they share, on made-up turns and against plain versions."""

import hashlib
import re
import zlib
from collections import defaultdict
from heapq import heappop, heappush

import pytest

from cellsheaf.llm import prefix_trie, turn_repair

TURNS = "conv_id bigint, turn bigint, role string, text string, parent string, fault int, said string, place int"
ROLES = ("user", "assistant", "system", "tool", "", None)
TEXTS = ("Yes.", "No!", "cut off", "", " \t", None, "Why? ", "é")


def draw(*key):
    return zlib.crc32(repr(key).encode())


def made_up(n):
    """Random turns with all faults, ties in their number and nulls."""
    return [(c, None if draw(c, t, "n") % 9 == 0 else t - (draw(c, t, "tie") % 7 == 0), ROLES[draw(c, t, "r") % 17 % 6 if c % 3 else t % 2],
             TEXTS[draw(c, t, "t") % len(TEXTS)]) for c in range(n) for t in range(draw(c) % 9)]


def ordered(rows, filler):
    named = [(t, filler if r is None else r, filler if x is None else x) for t, r, x in rows]
    return sorted(named, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))


def searched_repair(turns):
    """The cheapest edits by trying all of them in order of cost and letters."""
    seen, marks = set(), []
    for _, role, text in turns:
        rest = text.strip(" \t\n\x0b\x0c\r")
        marks.append("b" if not rest else "d" if (role, text) in seen else "" if rest[-1] in ".!?" else "t")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, said = heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return marks, cost, audit, "\n".join(said)
        if (at, state := roles[-1:]) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, state))
        for role in ("user", "assistant"):
            heappush(heap, (cost + 5, audit + "I", at, roles + role[0], (*said, f"{role}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heappush(heap, (cost + 2, audit + "D", at + 1, roles, said))
            if marks[at] in ("", "t"):
                extra = 5 if marks[at] else 0
                if role:
                    heappush(heap, (cost + extra, audit + "K", at + 1, roles + role[0], (*said, f"{role}:{text}")))
                for other in ("user", "assistant"):
                    heappush(heap, (cost + extra + 1, audit + "R", at + 1, roles + other[0], (*said, f"{other}:{text}")))


def test_repairs_are_the_cheapest(spark):
    rows = made_up(150)
    turns = spark.createDataFrame([(*r, "x", 9, "y", 0) for r in rows], TURNS)
    ids = spark.createDataFrame([(c,) for c in range(150)], "conv_id bigint")
    got = {r["conv_id"]: r for r in turn_repair.repair_conversations(turns, ids).collect()}
    assert sorted(got) == list(range(150))
    by_conv = defaultdict(list)
    for c, *row in rows:
        by_conv[c].append(row)
    for c, r in got.items():
        turns = ordered(by_conv[c], " ")
        marks, cost, audit, text = searched_repair(turns)
        assert (r["cost"], r["audit"]) == (cost, audit), turns
        assert r["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert [r["blank"], r["duplicate"], r["truncated"]] == [marks.count(m) for m in "bdt"]
        assert r["illegal"] == sum((a[1][:1], b[1][:1]) not in [("s", "u"), ("u", "a"), ("a", "u")] for a, b in zip(turns, turns[1:]))
        numbers = {t for t, _, _ in turns if t is not None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


@pytest.mark.parametrize("pattern", ["u" * 5000, "ua" * 2500, "s" + "u" * 700 + "a" * 900, ""])
def test_long_runs_cost_what_single_turns_cost(pattern):
    runs, costs = turn_repair.Runs(), turn_repair.FINAL
    for initial in pattern:
        runs.add((initial, turn_repair.FAULTLESS))
    for initial in reversed(pattern):
        costs = turn_repair.before((initial, turn_repair.FAULTLESS), 0, costs)
    cost, letters = turn_repair.cheapest_edits(runs)
    assert cost == costs[turn_repair.START] == sum({"K": 0, "R": 1, "D": 2, "I": 5}[x] for x in letters.decode())
    assert len(letters.replace(b"I", b"")) == len(pattern)


def test_conversations_without_turns_or_rows(spark):
    none = spark.createDataFrame([], TURNS)
    ids = spark.createDataFrame([(7,), (7,), (8,)], "conv_id bigint")
    assert sorted(tuple(r)[:2] + (r["audit"],) for r in turn_repair.repair_conversations(none, ids).collect()) == [(7, 0, ""), (8, 0, "")]
    assert turn_repair.repair_conversations(none, ids.limit(0)).count() == 0
    root = prefix_trie.conversation_trie(none, ids).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["n_leaves"]) for r in root] == [(7, 0, 2, 1)]
    assert root[0]["ends_sha256"] == hashlib.sha256(b"7,8").hexdigest()
    assert prefix_trie.conversation_trie(none, ids.limit(0)).count() == 0


def plain_trie(conversations):
    members = defaultdict(list)
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = lambda x: [m for m in members if len(m) == len(x) + 1 and m[:len(x)] == x]
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
                    sum(not children(m) for m in below), sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block_turns, coalesce", [(1, "true"), (20, "false"), (1 << 16, "false"), (1 << 16, "true")])
def test_prefixes_match_a_plain_trie(spark, monkeypatch, block_turns, coalesce):
    """Whether the rows lie in one task or many and in one block or many."""
    rows = [(c, None if t == 0 else t, ROLES[draw(c % k, t) % 6], TEXTS[draw(c % k, t, "t") % len(TEXTS)])
            for c in range(90) for k in (1 + c % 4,) for t in range(draw(c, "n") % 6)]
    conversations = {c: tuple((r or "", x or "") for i, _, r, x in rows if i == c) for c in range(90)}
    turns = spark.createDataFrame([(*r, "x", 9, "y", 0) for r in rows] + [(None, 1, "user", "x", "x", 9, "y", 0)], TURNS)
    kernel = prefix_trie.task_prefixes

    def small_blocks(batches):
        prefix_trie.BLOCK_TURNS = block_turns
        return kernel(batches)

    monkeypatch.setattr(prefix_trie, "task_prefixes", small_blocks)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, coalesce)
    got = prefix_trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in range(90)], "conv_id bigint")).collect()
    spark.conf.unset(setting)
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_trie(conversations)))
