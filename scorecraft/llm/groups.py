"""Whole groups of rows from sorted Arrow batches, many small groups at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, rows: int = 1 << 14) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal values in the first ``keys`` columns stay together."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        kept.append(batch)
        if sum(x.num_rows for x in kept) < rows:
            continue
        table = pa.Table.from_batches(kept).combine_chunks()
        changes = np.flatnonzero(group_starts(table, keys))
        if len(changes) > 1:           # the last group may go on in the next batch
            yield table.slice(0, changes[-1])
            kept = table.slice(changes[-1]).combine_chunks().to_batches()
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def group_starts(table: pa.Table, keys: int) -> np.ndarray:
    """True at the first row of each group."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for k in range(keys):
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new
