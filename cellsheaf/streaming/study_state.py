"""What the stream remembers of each study, in Spark's state store.

A study's state holds its sheet revisions: cells in blocks of rows, and a few figures for each revision. A micro-batch
loads the blocks that its cells belong to and nothing else, so its work follows what has arrived and not what came
before. A large sheet is many blocks, of which a task holds one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

#: Sheet rows whose cells are stored together.
BLOCK_ROWS = 256

CELL = ["entry_key", "modified_us", "row_no", "col_no", "header", "value"]
CELL_SCHEMA = pa.schema([("entry_key", pa.int64()), ("modified_us", pa.int64()), ("row_no", pa.int32()), ("col_no", pa.int32()),
                         ("header", pa.string()), ("value", pa.string())])

#: What a revision's cells are sent on for: its own cells have changed, the revision before it has, or only comparison.
CHANGED, FOLLOWS, BEFORE = "changed", "follows", "before"
OUTPUT = ("experiment string, revision int, part string, modified_us bigint, n_rows bigint, n_columns bigint, revisions_seen bigint, "
          "entry_key bigint, row_no int, col_no int, header string, value string")
OUTPUT_COLUMNS = [field.split()[0] for field in OUTPUT.split(", ")]


def sent(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` with all columns of the output, as plain objects: strings that Arrow holds in chunks cannot be sent."""
    return rows.reindex(columns=OUTPUT_COLUMNS).astype(object)


def packed(cells: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(cells[CELL], CELL_SCHEMA, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, CELL_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def unpacked(block: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(block).read_pandas()


class StudyRevisions(StatefulProcessor):
    """Adds a study's arriving cells to its state, and sends on the revisions that they change.

    Each of them comes whole, with its neighbours for comparison, after one row on the study's highest revision.
    Copies of known cells change nothing, so a replayed file sends nothing on.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.blocks = handle.getMapState("blocks", "revision int, block int", "cells binary")
        self.revisions = handle.getMapState("revisions", "revision int", "modified_us bigint, n_rows bigint, columns array<int>, blocks array<int>")

    def add(self, revision: int, block: int, cells: pd.DataFrame) -> bool:
        """Whether any of ``cells`` is new."""
        known = unpacked(self.blocks.getValue((revision, block))[0]) if self.blocks.containsKey((revision, block)) else None
        together = pd.concat([known, cells[CELL]] if known is not None else [cells[CELL]]).drop_duplicates("entry_key")
        before = 0 if known is None else len(known)
        if len(together) == before:
            return False
        modified, n_rows, columns, blocks = (self.revisions.getValue((revision,)) if self.revisions.containsKey((revision,))
                                             else (int(cells["modified_us"].iloc[0]), 0, [], []))
        rows_before = 0 if known is None else known["row_no"].nunique()
        self.blocks.updateValue((revision, block), (packed(together),))
        self.revisions.updateValue((revision,), (
            max(modified, int(together["modified_us"].max())), n_rows + together["row_no"].nunique() - rows_before,
            sorted({*columns, *map(int, together["col_no"].unique())}), sorted({*blocks, block})))
        return True

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        changed = set()
        for cells in rows:
            for (revision, block), part in cells.groupby(["revision", cells["row_no"] // BLOCK_ROWS]):
                if self.add(int(revision), int(block), part):
                    changed.add(int(revision))
        if not changed:
            return
        seen = sorted(k[0] for k in self.revisions.keys())
        modified, n_rows, columns, _ = self.revisions.getValue((seen[-1],))
        yield sent(pd.DataFrame([{"experiment": key[0], "revision": seen[-1], "modified_us": modified, "n_rows": n_rows,
                                  "n_columns": len(columns), "revisions_seen": len(seen)}]))
        for i, revision in enumerate(seen):
            part = (CHANGED if revision in changed else FOLLOWS if i and seen[i - 1] in changed
                    else BEFORE if i + 1 < len(seen) and seen[i + 1] in changed else None)
            for block in self.revisions.getValue((revision,))[3] if part else ():
                cells = unpacked(self.blocks.getValue((revision, block))[0])
                yield sent(cells.assign(experiment=key[0], revision=revision, part=part))

    def close(self) -> None:
        pass
