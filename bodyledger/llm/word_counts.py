"""Counts of words, gathered batch by batch before Spark adds them up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Counts that a task gathers before it hands them on.
GATHERED = 400_000


def values_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes from each start to its end as a binary column; the ranges are in order and don't overlap."""
    change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(ends, minlength=len(data) + 1)
    kept = data[np.cumsum(change[: len(data)]) > 0]
    borders = np.concatenate(([0], np.cumsum(ends - starts)))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(borders), pa.py_buffer(kept)])


def counted(tables: Iterator[pa.Table], keys: list[str], count: str = "n") -> Iterator[pa.RecordBatch]:
    """Rows with equal keys joined and their counts added, across as many tables as fit the memory."""
    held: list[pa.Table] = []

    def joined() -> pa.Table:
        table = pa.concat_tables(held).group_by(keys).aggregate([(count, "sum")])
        return table.rename_columns([*keys, count]) if table.column_names[-1] != count else table

    for table in tables:
        held.append(table)
        if sum(t.num_rows for t in held) > GATHERED:
            held = [joined()]
            if held[0].num_rows > GATHERED // 2:
                yield from held.pop().to_batches()
    if held:
        yield from joined().to_batches()
