"""Builders of small input tables for the tests."""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2024, 1, 1)

SHEET_SCHEMA = ("entry_key bigint, experiment string, revision int, modified_at timestamp, loaded_at timestamp, "
                "row_no int, col_no int, header string, value string")


def sheet(spark, studies: dict, start_key: int = 0):
    """``studies``: {(experiment, revision): (headers, rows)} -> sheet_entries rows."""
    out = []
    key = start_key
    for (exp, rev), (headers, rows) in studies.items():
        for r, row in enumerate(rows, start=1):
            for c, (h, v) in enumerate(zip(headers, row), start=1):
                key += 1
                out.append((key, exp, rev, T0 + dt.timedelta(days=rev), T0 + dt.timedelta(days=rev, hours=1),
                            r, c, h, v))
    return spark.createDataFrame(out, SHEET_SCHEMA)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
