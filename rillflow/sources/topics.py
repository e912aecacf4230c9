"""Live topic streams in the record shape.

``kafka_stream`` is the production source.  ``replay_stream`` reads recorded
record files (the same six columns) as a stream, file by file, so every job
can be driven offline, restarted on its checkpoint, and compared with the
batch plans.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rillflow.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id_prefix: str | None = None,
    extra: Mapping[str, str] | None = None,
    from_time: str | None = None,
) -> dict[str, str]:
    """Reader options for one topic.

    ``latest`` skips the backlog on the first start (JSON jobs); ``earliest``
    replays the whole topic (change-event jobs).  After the first start the
    offsets come from the query's checkpoint, not from the consumer group.

    With ``from_time`` (``yyyy-MM-dd HH:mm:ss``, UTC) the first start reads each
    partition from its first record of that time or later, and from its end if
    there is none yet.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if from_time:
        since = datetime.fromisoformat(from_time).replace(tzinfo=timezone.utc)
        options["startingTimestamp"] = str(int(since.timestamp() * 1000))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    if group_id_prefix:
        options["groupIdPrefix"] = group_id_prefix
    options.update(extra or {})
    return options


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Endless stream of one topic's records (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def replay_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 1,
    glob: str = "*.parquet",
) -> DataFrame:
    """Recorded record files of ``folder`` as a stream, ``files_per_batch`` at a time.

    Files are taken in modification-time order, so a replay writer controls
    the arrival order by writing them in turn.
    """
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", glob)
        .parquet(folder)
        .select(*RECORD_COLUMNS)
    )
