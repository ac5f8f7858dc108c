"""Helpers shared by the corpus operators: bounded Arrow slices and word
splitting."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

WORD = re.compile(r"\w+")


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes``; a longer row comes alone.

    A task then holds one slice of results at a time, whatever the text lengths.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, int(batch.num_rows * max_bytes / max(1, batch.nbytes)))
        sizes = _row_bytes(batch)
        start = 0
        while start < batch.num_rows:
            stop = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:start + 4 * step]), max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about a slice that never end inside a run of equal keys."""
    held, last = [], None
    for batch in slices(batches):
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.ones(batch.num_rows, bool)
        new[0] = last is None or any(c[0] != x for c, x in zip(columns, last))
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        starts = np.flatnonzero(new)
        if len(starts):
            held.append(batch.slice(0, starts[-1]))
            if sum(b.num_rows for b in held):
                yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(starts[-1] if len(starts) else 0))
        last = [c[-1] for c in columns]
    if held:
        yield pa.Table.from_batches(held)


def _row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, 16, dtype=np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
            sizes += pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
        elif pa.types.is_list(column.type):
            sizes += 8 * pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return sizes


def words(text: str | None) -> list[str]:
    """Lower-cased words of the whole text; null has none."""
    return WORD.findall(text.lower()) if text else []
