"""Pass Arrow batches to NumPy code in slices of bounded size, regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from evenkeel.llm.arrays import (
    lengths_to_offsets,
    find_runs,
    chunk_by_size,
    segment_sums,
)

SLICE_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 64

Batches = Iterable[pa.RecordBatch]


def slice_batches(
    batches: Batches, column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with up to about ``n_bytes`` of ``column``. Oversized rows get their own slice."""
    for batch in batches:
        for start, end in chunk_by_size(_estimate_row_bytes(batch[column]), n_bytes):
            yield batch.slice(start, end - start)


def slice_batches_by_key(
    batches: Batches, key: str, column: str, n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``slice_batches``, but keep rows with the same key together. Input must be sorted by the integer ``key``."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        _, rows_per_key = find_runs(rows[key].to_numpy())
        offsets, sizes = lengths_to_offsets(rows_per_key), segment_sums(
            _estimate_row_bytes(rows[column]), rows_per_key
        )
        *complete, last = (
            rows[offsets[start] : offsets[end]]
            for start, end in chunk_by_size(sizes, n_bytes)
        )
        yield from complete
        carryover = [last]
    yield from carryover


def with_arrow_columns(
    df: DataFrame,
    source_col: str,
    added_ddl: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    dropped: Sequence[str] = (),
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` to ``df`` by calling ``compute`` on each batch slice.

    Slices are sized by ``source_col``. Input columns listed in ``dropped`` or named like an added column are removed.
    """
    added = StructType.fromDDL(added_ddl)
    output_cols = df.drop(*dropped, *added.names).columns + added.names
    # mapInArrow cannot resolve column names that contain a dot or a backtick.
    df = df.toDF(
        *(
            name if name.isidentifier() else f"_column_{i}"
            for i, name in enumerate(df.columns)
        )
    )
    retained = df.drop(*dropped, *added.names).schema

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, source_col, n_bytes):
            yield pa.record_batch(
                [*batch.select(retained.names).columns, *compute(batch)],
                retained.names + added.names,
            )

    return df.mapInArrow(
        append_columns, StructType(retained.fields + added.fields)
    ).toDF(*output_cols)


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return ROW_OVERHEAD_BYTES + values.value_lengths().fill_null(
            0
        ).to_numpy() * np.int64(values.type.value_type.byte_width)
    return ROW_OVERHEAD_BYTES + pc.binary_length(values).fill_null(0).to_numpy().astype(
        np.int64
    )
