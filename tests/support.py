"""Shared test helpers for writing tables, querying DuckDB and comparing rows."""

import json
import math
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from evenkeel.sources.catalog import SCHEMAS
from evenkeel.sources.stored import StoredTable

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the study tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def read_stored_rows(spark, path: Path) -> list[dict]:
    return collect_rows(StoredTable(spark, str(path)).read())


def read_log_lines(log_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for path in log_dir.glob("*/part-*")
        for line in path.read_text().splitlines()
    ]


def group_rows_by(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def strata(rows: list[dict], columns: Sequence[str]) -> Counter:
    return Counter(tuple(row[column] for column in columns) for row in rows)


def _row_sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if isinstance(value, (str, int))
    ]
    return exact_values, [
        f"{value:.7g}" if isinstance(value, float) else str(value)
        for value in row.values()
    ]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both inputs have the same rows and columns. Row order is ignored; column order must match."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            _values_match(actual_row[column], expected_row[column], tolerance)
            for column in actual_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def pairwise_auroc(logits, labels) -> float | None:
    logits = np.asarray(logits)
    labels = np.asarray(labels)
    cases = logits[labels == 1][:, None]
    controls = logits[labels == 0]
    return (
        float(((cases > controls) + 0.5 * (cases == controls)).mean())
        if cases.size and controls.size
        else None
    )


def listing(row_id: int, **columns) -> dict:
    """Build a manifest row that defaults to the train pool, applying ``columns`` as overrides."""
    return {
        "row_id": row_id,
        "png_path": f"/source/{row_id}.png",
        "empi_anon": row_id,
        "acc_anon": row_id,
        "tissueden": 2,
        "view_position": "CC",
        "race": "A",
        "ethnicity": "B",
        "assigned_split": "train",
        "masked_factors": "[0.0]",
        "masked_png_paths": f"/old/data/images/{row_id}.png",
        "include_in_tuning": 1,
    } | columns


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    samples: np.ndarray, colour_type: int, filters=(0,), palette: bytes = b""
) -> bytes:
    """Encode ``samples`` of shape (height, width, channels) as a PNG, filtering byte by byte per the PNG spec."""
    height, width, n_channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0))).tolist()
    scanlines = bytearray()
    for row in range(height):
        filter_type = filters[row % len(filters)]
        scanlines.append(filter_type)
        for column, channel in np.ndindex(width, n_channels):
            current, left = (
                padded[row + 1][column + 1][channel],
                padded[row + 1][column][channel],
            )
            up, upper_left = (
                padded[row][column + 1][channel],
                padded[row][column][channel],
            )
            distances = [
                abs(left + up - upper_left - neighbour)
                for neighbour in (left, up, upper_left)
            ]
            paeth_predictor = (left, up, upper_left)[distances.index(min(distances))]
            scanlines.append(
                (
                    current
                    - (0, left, up, (left + up) // 2, paeth_predictor, 0)[filter_type]
                )
                % 256
            )
    compressed = zlib.compress(scanlines)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            png_chunk(b"PLTE", palette) if palette else b"",
            png_chunk(b"IDAT", compressed[:5]),
            png_chunk(b"IDAT", compressed[5:]),
            png_chunk(b"IEND", b""),
        ]
    )
