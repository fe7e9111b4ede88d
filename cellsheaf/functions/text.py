"""Column expressions for cleaning sheet text.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellsheaf.functions.rules import MISSING_VALUES


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def header_name(header: Column | str) -> Column:
    """Normalised column name: the text after the last ``[`` up to the next ``]``
    (else the whole header), runs of ``_`` or space made one space, lower case, not trimmed."""
    h = _c(header)
    inner = F.regexp_extract(h, r"\[([^\[\]]*)[^\[]*$", 1)
    raw = F.when(h.contains("["), inner).otherwise(h)
    return F.lower(F.regexp_replace(raw, r"[_ ]+", " "))


def header_kind(header: Column | str) -> Column:
    """factor, characteristic, comment or other, by the header's prefix (case ignored)."""
    h = _c(header)
    return (F.when(h.rlike(r"(?i)^factor\s*value\s*\["), F.lit("factor"))
            .when(h.rlike(r"(?i)^characteristics?\s*\["), F.lit("characteristic"))
            .when(h.rlike(r"(?i)^comment\s*\["), F.lit("comment"))
            .otherwise(F.lit("other")))


def is_filled(value: Column | str) -> Column:
    """True unless the value is null, empty, blank, ``-1`` or ``NA``."""
    v = _c(value)
    return v.isNotNull() & ~F.trim(v).isin(*MISSING_VALUES)


def blank_to_null(value: Column | str) -> Column:
    v = _c(value)
    return F.when(is_filled(v), v)


def species_name(organism: Column | str) -> Column:
    """``Homo  sapiens `` -> ``homo_sapiens``."""
    return F.regexp_replace(F.lower(F.trim(_c(organism))), r"\s+", "_")


def protocol_name(construction: Column | str) -> Column:
    """Lower case, trimmed; ``smart-like`` is read as ``smart-seq``."""
    p = F.lower(F.trim(_c(construction)))
    return F.when(p == "smart-like", F.lit("smart-seq")).otherwise(p)


def quality_value(quality: Column | str) -> Column:
    """Lower case, white-space runs made one space, trimmed (``not  OK`` -> ``not ok``)."""
    return F.trim(F.regexp_replace(F.lower(_c(quality)), r"\s+", " "))


def run_name(run: Column | str) -> Column:
    return F.regexp_replace(_c(run), "#", "_")


def basename(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.regexp_extract(_c(path), r"([^/]*)$", 1)


def single_spaced_lower(value: Column | str) -> Column:
    return F.trim(F.regexp_replace(F.lower(_c(value)), r"\s+", " "))


def fold_punctuation(value: Column | str) -> Column:
    """Every character outside a-z, A-Z and 0-9 becomes ``_``."""
    return F.regexp_replace(_c(value), r"[^a-zA-Z0-9]", "_")


def as_int(value: Column | str) -> Column:
    """Integer value of a text field, null if it is not a whole number."""
    d = F.trim(_c(value)).try_cast("double")
    return F.when(d.isNotNull() & (d == F.floor(d)), d.try_cast("int"))


def as_double(value: Column | str) -> Column:
    return F.trim(_c(value)).try_cast("double")
