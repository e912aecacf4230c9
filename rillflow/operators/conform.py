"""Conforming rows to a sink's declared schema.

An ``INSERT INTO sink SELECT ...`` without a column list matches columns by
position, casts each to the sink's type and rejects null keys.  Here that is
``conform``: rename by position, cast (timestamps cut to milliseconds, the
precision of the sinks), and guard the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from rillflow.functions.timecols import floor_micros, micros_to_ntz, ntz_to_micros
from rillflow.operators.merge import require_keys


def _schema(spark, ddl: str | StructType) -> StructType:
    if isinstance(ddl, StructType):
        return ddl
    return spark.createDataFrame([], ddl).schema


def conform(
    rows: DataFrame,
    sink_schema: str | StructType,
    keys: Sequence[str] = (),
    on_null_key: str = "fail",
) -> DataFrame:
    """Match ``rows`` to ``sink_schema`` by position, cast, cut times to ms, guard keys."""
    schema = _schema(rows.sparkSession, sink_schema)
    if len(rows.columns) != len(schema.fields):
        raise ValueError(f"{len(rows.columns)} columns for a sink of {len(schema.fields)}")
    columns = []
    for source, field in zip(rows.columns, schema.fields):
        value = F.col(source)
        if isinstance(field.dataType, TimestampNTZType):
            value = micros_to_ntz(floor_micros(ntz_to_micros(value.cast("timestamp_ntz")), 1000))
        elif isinstance(field.dataType, TimestampType):
            value = F.timestamp_micros(floor_micros(F.unix_micros(value.cast("timestamp")), 1000))
        else:
            value = value.cast(field.dataType)
        columns.append(value.alias(field.name))
    conformed = rows.select(*columns)
    return require_keys(conformed, list(keys), on_null_key) if keys else conformed
