"""Topic records to typed rows, and the records that give none.

Each decoder keeps the record's ``partition``, ``offset`` and ``timestamp``
(so results stay traceable to the topic) and adds the declared fields.  The
work is one ``from_json`` per record plus column rules, all JVM-side, so a
decoder is a narrow transformation: no shuffle, any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.rows import select_where
from rillflow.functions.messages import (
    long_field,
    message_text,
    parse_object,
    parsed_ok,
    reject_reason,
    string_field,
    zoneless_millis,
)

ACTIVITY_FIELDS = ["id", "username"]
PROFILE_FIELDS = ["id", "username", "email", "created_at"]
RECORD_POSITION = ["partition", "offset", "timestamp"]


def _parsed(records: DataFrame, fields: list[str]) -> DataFrame:
    """Adds the message text ``_text``, its fields ``_msg`` and ``_ok``."""
    return (
        records.withColumn("_text", message_text(F.col("value")))
        .withColumn("_msg", parse_object(F.col("_text"), [(name, "string") for name in fields]))
        .withColumn("_ok", parsed_ok(F.col("_text"), F.col("_msg")))
    )


def _text_field(name: str) -> Column:
    return string_field(F.col(f"_msg.{name}"), F.col("_text"), name)


def _id_field() -> Column:
    return long_field(F.col("_msg.id"), F.col("_text"), "id")


def annotate_activity(records: DataFrame) -> DataFrame:
    """All record columns plus ``_decoded``, ``id`` and ``username`` (null unless decoded).

    Nothing is filtered, so a stream can count decoded rows while every
    record still moves its event time.
    """
    parsed = _parsed(records, ACTIVITY_FIELDS)
    ok = F.col("_ok")
    return parsed.select(
        *records.columns,
        ok.alias("_decoded"),
        F.when(ok, _id_field()).alias("id"),
        F.when(ok, _text_field("username")).alias("username"),
    )


def decode_activity(records: DataFrame) -> DataFrame:
    """Activity messages ``{"id", "username"}`` as ``partition, offset, timestamp, id, username``."""
    parsed = _parsed(records, ACTIVITY_FIELDS)
    return select_where(
        parsed,
        F.col("_ok"),
        [
            *[F.col(c) for c in RECORD_POSITION],
            _id_field().alias("id"),
            _text_field("username").alias("username"),
        ],
    )


def decode_profiles(records: DataFrame) -> DataFrame:
    """Profile messages as ``partition, offset, timestamp, id, username, email, created_at``."""
    parsed = _parsed(records, PROFILE_FIELDS)
    return select_where(
        parsed,
        F.col("_ok"),
        [
            *[F.col(c) for c in RECORD_POSITION],
            _id_field().alias("id"),
            _text_field("username").alias("username"),
            _text_field("email").alias("email"),
            zoneless_millis(F.col("_msg.created_at")).alias("created_at"),
        ],
    )


def json_rejects(records: DataFrame) -> DataFrame:
    """Records that decode to no row, as ``topic, partition, offset, reason``.

    Reasons, first match wins: ``tombstone`` (null value), ``empty`` (zero
    bytes), ``unparsable`` (bad UTF-8 or not one complete JSON value) and
    ``not_object`` (valid JSON that is an array, scalar or null).
    """
    text = message_text(F.col("value"))
    parsed = (
        records.withColumn("_text", text)
        .withColumn("_msg", parse_object(F.col("_text"), [("id", "string")]))
        .withColumn("_reason", reject_reason(F.col("value"), F.col("_text"), F.col("_msg")))
    )
    return select_where(
        parsed,
        F.col("_reason").isNotNull(),
        [F.col("topic"), F.col("partition"), F.col("offset"), F.col("_reason").alias("reason")],
    )
