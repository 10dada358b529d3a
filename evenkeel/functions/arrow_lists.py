"""Packing an Arrow table's rows into lists or byte strings and back, inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_into_lists(table: pa.Table, key: list[str]) -> pa.Table:
    """One row per ``key``, with each other column as the list of its values."""
    others = table.drop_columns(key).column_names
    grouped = table.group_by(key, use_threads=False).aggregate(
        [(name, "list") for name in others]
    )
    return grouped.rename_columns(key + others).combine_chunks()


def explode_lists(table: pa.Table, key: list[str]) -> tuple[pa.Table, pa.Table]:
    """The distinct values of ``key``, and the other columns with their lists, if any, unpacked side by side.

    The latter are in the order of the keys, and ``owner`` is the position of a row's key.
    """
    keys = group_into_lists(
        table.select(key).append_column("rows", [np.arange(len(table))]), key
    )
    rest = table.drop_columns(key).take(pc.list_flatten(keys["rows"]))
    columns = dict(
        zip(rest.column_names, rest.combine_chunks().columns),
        owner=pc.list_parent_indices(keys["rows"]),
    )
    lists = [name for name, column in columns.items() if pa.types.is_list(column.type)]
    if lists:
        parents = pc.list_parent_indices(columns[lists[0]])
        for name, column in columns.items():
            columns[name] = (
                pc.list_flatten(column) if name in lists else column.take(parents)
            )
    return keys.select(key), pa.table(columns)


def to_bytes(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One byte string for each stretch of ``values``; the stretches begin at ``starts``."""
    offsets = np.append(starts, len(values)).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def from_bytes(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The values of all the byte strings in ``column``, one after the other."""
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
