"""Write small tables as ordered files that a file stream reads one per batch."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

_BASE_MTIME = 1_700_000_000


def write_batches(folder: str, batches: list[list[dict]], schema: pa.Schema, start: int = 0) -> None:
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for n, rows in enumerate(batches, start=start):
        path = os.path.join(folder, f"batch-{n:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (_BASE_MTIME + n * 10, _BASE_MTIME + n * 10))


RECORD_ARROW = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
    ]
)

BEHAVIOR_ARROW = pa.schema(
    [
        ("user_id", pa.int64()),
        ("item_id", pa.int64()),
        ("category_id", pa.int64()),
        ("behavior", pa.string()),
        ("ts", pa.timestamp("us", tz="UTC")),
    ]
)


def chunks(rows: list, n: int) -> list[list]:
    size = max(1, -(-len(rows) // n))
    return [rows[i : i + size] for i in range(0, len(rows), size)]
