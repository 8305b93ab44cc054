"""Reading sorted partitions group by group, without ever holding a whole partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the bounds of each group.

    Rows must arrive sorted by ``key``, a column of whole numbers without nulls. A group that reaches the end of a
    batch is kept until its last row is there.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        if held and held[-1].column(key)[-1].as_py() != values[0]:
            yield _bounded(held, key)
            held = []
        last = int(np.flatnonzero(values != values[-1])[-1]) + 1 if values[0] != values[-1] else 0
        if last:
            yield _bounded([*held, batch.slice(0, last)], key)
            held = []
        held.append(batch.slice(last))
    if held:
        yield _bounded(held, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    values = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]])
