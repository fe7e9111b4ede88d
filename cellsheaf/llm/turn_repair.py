"""Cheapest repair of conversations whose turns are missing, repeated, empty, cut off or given to the wrong speaker.

A repaired conversation is empty or has an optional system turn followed by pairs of a user's and an assistant's turn.
The edits are found on runs of equal turns: a turn's role and fault make a symbol, each symbol has a table of costs
between the four states of a conversation, and a run of n equal symbols costs the n-th power of that table in
min-plus arithmetic, put together from cached binary powers. What the runs cost from their ends back to the start then
tells each turn's edit from the start on.

Rows travel once, by conversation. A task reads each conversation's symbols first and its texts afterwards, so that it
holds no texts: its memory follows the conversation's runs and the edits that the result has to name.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: Initials of the roles that a turn may keep; all others are one unknown role.
KNOWN = ("s", "u", "a")

#: What has been said last: nothing, the system's turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next inserted or renamed turn; which speaker's turn that is follows from it.
NEXT = (USER, USER, ASSISTANT, USER)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
ENDS = (START, ASSISTANT)
NEVER = 1 << 60

#: A turn's fault, of which the first in this order counts.
FAULTLESS, BLANK, DUPLICATE, TRUNCATED = range(4)
#: White space is the blank and the controls from tab to carriage return.
SPACE = " \t\n\x0b\x0c\r"

#: The costs of edits are unrolled for so many runs at a time.
BLOCK = 1024

Symbol = tuple[str, int]
Costs = tuple[int, ...]


def kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, if that role may follow."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial and SPEAKER[NEXT[state]][0] == initial else None


def row_edits(state: int, symbol: Symbol) -> Iterator[tuple[str, int, int]]:
    """The edits that a turn allows, in the order of their letters: letter, cost and the state that follows."""
    initial, fault = symbol
    yield DELETE, DELETE_COST, state
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (after := kept(state, initial)) is not None:
            yield KEEP, extra, after
        yield REROLE, REROLE_COST + extra, NEXT[state]


def inserted(costs: Costs) -> Costs:
    """The least costs if turns may be inserted first; after two of them a state comes back."""
    one = [min(c, INSERT_COST + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(min(c, INSERT_COST + one[NEXT[s]]) for s, c in enumerate(one))


#: What it costs to end in each state.
FINAL = inserted(tuple(0 if s in ENDS else NEVER for s in range(4)))


@lru_cache(maxsize=None)
def power(symbol: Symbol, k: int) -> tuple[Costs, ...]:
    """Costs from each state to each other one over 2**k turns of one symbol."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(a + half[m][t] for m, a in enumerate(row)) for t in range(4)) for row in half)
    table = []
    for s in range(4):
        row, at, paid = [NEVER] * 4, s, 0
        for _ in range(3):
            for _, cost, t in row_edits(at, symbol):
                row[t] = min(row[t], paid + cost)
            at, paid = NEXT[at], paid + INSERT_COST
        table.append(tuple(row))
    return tuple(table)


def before(symbol: Symbol, k: int, after: Costs) -> Costs:
    """The costs that remain before 2**k turns, given those that remain after them."""
    return tuple(min(a + b for a, b in zip(row, after)) for row in power(symbol, k))


def before_run(symbol: Symbol, n: int, after: Costs) -> Costs:
    for k in range(n.bit_length()):
        if n >> k & 1:
            after = before(symbol, k, after)
    return after


def remaining(symbol: Symbol, n: int, after: Costs) -> Iterator[Costs]:
    """The costs that remain after each of ``n`` equal turns in order, by halving the run: few are held at a time."""
    if n == 1:
        yield after
    elif n:
        k = (n - 1).bit_length() - 1
        yield from remaining(symbol, n - (1 << k), before(symbol, k, after))
        yield from remaining(symbol, 1 << k, after)


def choices(state: int, symbol: Symbol, left: Costs) -> Iterator[tuple[int, str, int]]:
    """Each edit that may come next, with the cost from there to the end and the state that follows."""
    for letter, cost, after in row_edits(state, symbol):
        yield cost + left[after], letter, after
    yield INSERT_COST + before(symbol, 0, left)[NEXT[state]], INSERT, NEXT[state]


class Runs:
    """Equal symbols in a row, counted: a byte and a number for each run, however long the conversation."""

    def __init__(self):
        self.symbols, self.places, self.codes, self.lengths = [], {}, bytearray(), array("q")

    def add(self, symbol: Symbol) -> None:
        code = self.places.setdefault(symbol, len(self.symbols))
        if code == len(self.symbols):
            self.symbols.append(symbol)
        if self.codes and self.codes[-1] == code:
            self.lengths[-1] += 1
        else:
            self.codes.append(code)
            self.lengths.append(1)

    def blocks(self) -> list[range]:
        return [range(i, min(i + BLOCK, len(self.codes))) for i in range(0, len(self.codes), BLOCK)]

    def __getitem__(self, i: int) -> tuple[Symbol, int]:
        return self.symbols[self.codes[i]], self.lengths[i]


def cheapest_edits(runs: Runs) -> tuple[int, bytes]:
    """The least cost of repairing a conversation, and the letters of the edits; of equally cheap ones those that come
    first in ASCII."""
    ends = [FINAL]
    for block in reversed(runs.blocks()):
        ends.append(ends[-1])
        for i in reversed(block):
            ends[-1] = before_run(*runs[i], ends[-1])
    total, state, letters = ends.pop()[START], START, bytearray()
    for block in runs.blocks():
        afters = [ends.pop()]
        for i in reversed(block[1:]):
            afters.append(before_run(*runs[i], afters[-1]))
        for i in block:
            symbol, n = runs[i]
            for left in remaining(symbol, n, afters.pop()):
                letter = INSERT
                while letter == INSERT:
                    _, letter, state = min(choices(state, symbol, left))
                    letters += letter.encode()
    while FINAL[state]:
        letters += INSERT.encode()
        state = NEXT[state]
    return total, bytes(letters)


class RepairedText:
    """Digest of a repaired conversation, whose turns come one by one."""

    def __init__(self, letters: bytes):
        self.letters, self.at, self.state, self.between, self.digest = letters.decode(), 0, START, "", hashlib.sha256()

    def say(self, role: str, text: str) -> None:
        self.digest.update(f"{self.between}{role}:{text}".encode())
        self.between = "\n"

    def insert_turns(self) -> None:
        while self.letters[self.at:self.at + 1] == INSERT:
            self.state = NEXT[self.state]
            self.say(SPEAKER[self.state], "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert_turns()
        letter = self.letters[self.at]
        self.at += 1
        if letter == KEEP:
            self.state = kept(self.state, role[:1])
            self.say(role, text)
        elif letter == REROLE:
            self.state = NEXT[self.state]
            self.say(SPEAKER[self.state], text)

    def finish(self) -> str:
        self.insert_turns()
        return self.digest.hexdigest()


RESULT = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def repair(conv_id: int | None, rows: Iterator[dict]) -> dict:
    """One conversation's result from its rows: all of them without texts, then all of them with texts."""
    runs, faults, cost = Runs(), [0] * 4, 0
    illegal = turns = 0
    first = last = initial = text = None
    for row in rows:
        if row["spoken"] is None:
            continue
        if row["spoken"]:
            if text is None:
                cost, letters = cheapest_edits(runs)
                text = RepairedText(letters)
            text.turn(row["role"], row["text"])
            continue
        role = row["role"][:1] if row["role"][:1] in KNOWN else ""
        runs.add((role, row["fault"]))
        faults[row["fault"]] += 1
        illegal += initial is not None and initial + role not in ("su", "ua", "au")
        initial = role
        if row["turn"] is not None and row["turn"] != last:
            first, last, turns = row["turn"] if first is None else first, row["turn"], turns + 1
    text = text or RepairedText(b"")
    return {"conv_id": conv_id, "gaps": last - first + 1 - turns if turns else 0, "blank": faults[BLANK], "duplicate": faults[DUPLICATE],
            "truncated": faults[TRUNCATED], "illegal": illegal, "cost": cost, "audit": text.letters, "repaired_sha256": text.finish()}


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for part in range(0, batch.num_rows, 256) for row in batch.slice(part, 256).to_pylist())
    done = []
    for conv_id, group in groupby(rows, itemgetter("conv_id")):
        done.append(repair(conv_id, group))
        if len(done) == BLOCK:
            yield pa.RecordBatch.from_pylist(done, RESULT)
            done = []
    if done:
        yield pa.RecordBatch.from_pylist(done, RESULT)


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits, their cost and a digest of the repaired text for every ``conv_id`` of ``conversations``.

    Turns are taken by ``turn`` (nulls first), then role and text. ``blank`` turns have no character but white space,
    a ``duplicate`` has the role and text of an earlier turn, and a ``truncated`` one does not end in ``.``, ``!`` or
    ``?``; only a turn's first fault counts. ``gaps`` are the numbers missing between the first and the last turn, and
    ``illegal`` counts neighbours that must not follow each other. ``audit`` has a letter for each edit in order: keep,
    rerole, delete and insert. Blank and duplicate turns are always deleted.

    A null role or text counts as one blank, and an unknown or empty role cannot be kept. A conversation without turns
    has no faults and an empty text; one that only ``turns`` has gets a row as well. Rows without a ``conv_id`` are one
    conversation. Repeated rows are duplicates, empty tables give no rows, and other columns are not read.
    """
    blank, ends = F.lit(" "), F.rtrim("text", F.lit(SPACE))
    rows = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    fault = (F.when(ends == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.substring(ends, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(FAULTLESS))
    named = F.array(F.lit(None).cast("boolean"))
    return (rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).withColumn("place", F.row_number().over(order))
            .withColumn("spoken", F.explode(F.when(F.col("role").isNull(), named).otherwise(F.array(F.lit(False), F.lit(True)))))
            .withColumn("text", F.when(F.col("spoken"), F.col("text")))
            .sortWithinPartitions("conv_id", "spoken", "place").select("conv_id", "spoken", "turn", "role", "fault", "text")
            .mapInArrow(repair_batches, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                                        "cost bigint, audit string, repaired_sha256 string"))
