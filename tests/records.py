"""Small topic record tables built inside tests."""

from __future__ import annotations

import datetime as dt

from rillflow.sources.tables import RECORD_SCHEMA

BASE_TIME = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)


def as_bytes(v):
    if v is None or isinstance(v, bytes):
        return v
    return v.encode("utf-8")


def records(spark, rows, topic="t"):
    """rows: (partition, offset, value[, key[, seconds after BASE_TIME]])."""
    out = []
    for row in rows:
        partition, offset, value = row[0], row[1], row[2]
        key = row[3] if len(row) > 3 else None
        seconds = row[4] if len(row) > 4 else 0
        out.append((as_bytes(key), as_bytes(value), topic, partition, offset, BASE_TIME + dt.timedelta(seconds=seconds)))
    return spark.createDataFrame(out, RECORD_SCHEMA)
