"""Licences that texts name, quote or carry a notice of.

The words of a text choose the rules worth trying: each rule has a keyword that all its matches hold. Rules that match
give word intervals, and an interval inside another one of equal or surer evidence is dropped, so that `GNU General
Public License, version 3` is one licence and not also its unversioned namesake. All of it is one projection of
built-in expressions over each document; nothing is shuffled.
"""

from __future__ import annotations

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellsheaf.llm.license_rules import NAME, Rule, licence_rules

#: Characters between words: all of ASCII but letters and digits.
BETWEEN = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
#: How sure a licence is by the level of its surest evidence, from a licence text down to a mere name.
CONFIDENCE = (1.0, 1.0, 0.9, 0.6)
#: Kept intervals are gathered in parts of this length, as each addition copies the part it goes to.
PART = 1000

RULE = "struct<label:string,pattern:string,level:int,rank:int,phrase:boolean>"
SPAN = "struct<start:int,end:int,rank:int,label:string,level:int,phrase:boolean>"
OPENED, CLOSED = "\x01", "\x02"


def rule_table(rules: list[Rule], phrases: dict[str, str]) -> dict[str, list[dict]]:
    """Rules by keyword. A phrase is a rule for exactly its words, all of whose places are kept."""
    rows = [r._asdict() | {"phrase": False} for r in rules]
    rows += [{"label": label, "keyword": phrase.split()[0], "pattern": phrase, "level": NAME, "phrase": True}
             for phrase, label in phrases.items()]
    table: dict[str, list[dict]] = {}
    for rank, row in enumerate(rows):
        table.setdefault(row.pop("keyword"), []).append(row | {"rank": rank})
    return table


def intervals(text: Column, rule: Column) -> Column:
    """Where ``rule`` matches, as intervals of words with an exclusive end.

    Matches get a mark at either end; the marked words' positions are the intervals.
    """
    marked = F.split(F.trim(F.regexp_replace(text, bounded(rule), F.lit(f"{OPENED}$0{CLOSED}"))), " ")
    places = lambda hit: F.filter(F.transform(marked, lambda w, i: F.when(hit(w), i)), lambda i: i.isNotNull())
    return F.transform(
        F.arrays_zip(places(lambda w: w.startswith(OPENED)).alias("first"), places(lambda w: w.endswith(CLOSED)).alias("last")),
        lambda m: F.struct(m["first"].alias("start"), (m["last"] + 1).alias("end"), rule["rank"].alias("rank"),
                           rule["label"].alias("label"), rule["level"].alias("level"), rule["phrase"].alias("phrase")))


def bounded(rule: Column) -> Column:
    return F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))


def outermost(spans: Column) -> Column:
    """The intervals that no other one of the same or a surer level contains; of equal ones the first rule's stays.

    Sorted by start and falling end, an interval is inside an earlier one exactly if that one reaches as far. ``reach``
    holds the furthest end so far for each level and all surer ones.
    """
    none = F.array().cast(f"array<{SPAN}>")
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .when(a["end"] != b["end"], b["end"] - a["end"]).otherwise(a["rank"] - b["rank"]))

    def add(done: Column, s: Column) -> Column:
        stays = F.get(done["reach"], s["level"]) < s["end"]
        full = F.size(done["part"]) >= PART
        return F.struct(
            F.transform(done["reach"], lambda end, i: F.when(i >= s["level"], F.greatest(end, s["end"])).otherwise(end)).alias("reach"),
            F.when(stays, F.concat(F.when(full, none).otherwise(done["part"]), F.array(s))).otherwise(done["part"]).alias("part"),
            F.when(stays & full, F.concat(done["parts"], F.array(done["part"]))).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.array(*[F.lit(0)] * len(CONFIDENCE)).alias("reach"), none.alias("part"),
                     F.array().cast(f"array<array<{SPAN}>>").alias("parts"))
    return F.aggregate(ordered, start, add, lambda done: F.concat(F.flatten(done["parts"]), done["part"]))


def scan_licences(docs: DataFrame, phrases: dict[str, str], rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` of the given phrases and ``licences``, for every row of ``docs``.

    ``phrases`` maps phrases of lower-case words to labels; every place where a phrase's words stand in a row is in
    ``places``, whatever contains it. ``licences`` are the intervals that remain of ``rules`` (by default
    :func:`~cellsheaf.llm.license_rules.licence_rules`) and phrases together. Intervals count words from 0.

    A null or empty text has no words and no licences. Rows are scanned one by one: repeated rows come out repeated,
    an empty table stays empty, and other columns of ``docs`` are not read.
    """
    table = rule_table(licence_rules() if rules is None else rules, phrases)
    by_keyword = F.from_json(F.lit(json.dumps(table)), f"map<string,array<{RULE}>>")
    plain = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase + BETWEEN, ascii_lowercase + " " * len(BETWEEN))
    words = docs.select("doc_id", F.array_remove(F.split(plain, " "), "").alias("words"))
    gated = words.select("doc_id", F.size("words").cast("bigint").alias("n_words"), F.array_intersect("words", F.lit(list(table))).alias("present"),
                         F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("spaced"))
    spaced = F.col("spaced")
    tried = F.filter(F.flatten(F.transform("present", lambda word: by_keyword[word])), lambda r: F.regexp_like(spaced, bounded(r)))
    found = gated.select("doc_id", "n_words", F.when(
        F.size("present") > 0, F.flatten(F.transform(tried, lambda r: intervals(spaced, r)))).otherwise(F.array().cast(f"array<{SPAN}>"))
        .alias("spans"))
    return found.select("doc_id", "n_words", F.filter("spans", lambda s: s["phrase"]).alias("places"),
                        F.when(F.size("spans") > 0, outermost(F.col("spans"))).otherwise(F.col("spans")).alias("licences"))


def licence_report(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Counts, labels and a score for every row; see :func:`scan_licences`.

    ``score`` tells how sure the surest licence is, 0 without any; ``spans`` lists the licences as ``label:start:end``.
    """
    starts = F.transform("places", lambda s: s["start"].cast("bigint"))
    labels = lambda *spans: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(s, lambda x: x["label"]) for s in spans]))), ",")
    surest = F.array_min(F.transform("licences", lambda s: s["level"]))
    return scan_licences(docs, phrases).select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("places").alias("base_labels"), labels("places", "licences").alias("labels"),
        F.coalesce(F.get(F.lit(list(CONFIDENCE)), surest), F.lit(0.0)).alias("score"),
        F.array_join(F.transform("licences", lambda s: F.concat_ws(":", s["label"], s["start"], s["end"])), ",").alias("spans"))
