"""Replay of positional bundle edits, which must be applied sequentially. This runs in Python workers."""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

_ROWS_PER_BATCH = 1_000


def replay(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replay edits sorted by key, segment (`cleared_at`) and `seq`, holding one call list at a time."""
    results = _replay_steps(step for batch in batches for step in _rows(batch))
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    # NumPy unpacks nested values several times faster than `to_pylist`, but would turn integers into floats.
    columns = [
        (
            column.to_pylist()
            if pa.types.is_integer(column.type)
            else column.to_numpy(zero_copy_only=False)
        )
        for column in batch.columns
    ]
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*columns))


def _replay_steps(steps: Iterable[dict]) -> Iterator[dict]:
    """Yield each edit whose position is out of range, and the final call list for each key.

    Each segment between clears starts with an empty list. A step without an `op` adds its stored or appended `calls`.
    """
    for (key, cleared_at), segment in groupby(
        steps, itemgetter("rowkey", "cleared_at")
    ):
        calls = []
        for step in segment:
            if step["op"] is None:
                calls.extend(step["calls"])
            elif not _apply_edit(calls, step["op"], step["pos"], step["detail"]):
                yield step
        if cleared_at is None:
            yield {"rowkey": key, "calls": calls}


def _apply_edit(calls: list, op: str, position: int, detail: dict | None) -> bool:
    if op == "insert" and position <= len(calls):
        calls.insert(position, detail)
    elif position >= len(calls):
        return False
    elif op == "remove":
        del calls[position]
    else:
        # A `set` supplies every field, so it is equivalent to a `patch` that overwrites the whole call.
        updates = {
            name: value for name, value in (detail or {}).items() if value is not None
        }
        calls[position] = (calls[position] or {}) | updates
    return True
