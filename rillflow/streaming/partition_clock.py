"""Traffic minutes of a live stream where every topic partition has its own clock.

Spark's watermark is one time for a whole stream.  Partitions that lag each
other, as in a replay or after an outage, would lose records to it.  Here a
partition's clock is the largest timestamp of its own earlier records, minus
the lateness, and a minute is written once it is over on all partitions.  So
the minutes are the same however the stream is split into batches.

The first step keeps the clocks and drops late records, one key per partition.
The second counts, in buckets of usernames so that a busy minute is spread.
Both keep their state in Spark's state store, where :func:`open_minutes` can read
what a stopped job still holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rillflow.functions.timecols import micros_to_ntz
from rillflow.operators.decode import decode_activity
from rillflow.operators.windows import MINUTE_US, SECOND_US, audit_time
from rillflow.session import shuffle_partitions
from rillflow.streaming.jobs import Trigger, with_trigger

COUNTS = "bucket int, partition int, minute bigint, username string, records bigint"
MINUTES = "minute bigint, record_count bigint, unique_users bigint"


class PartitionClock(StatefulProcessor):
    """Drops a partition's late records, counts the others, and tells every bucket which minutes are over."""

    def __init__(self, buckets: int, lateness_us: int, size_us: int):
        self.buckets = buckets
        self.lateness_us = lateness_us
        self.size_us = size_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.clock = handle.getValueState("clock", "newest bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values("offset")
        before = self.clock.get()[0] if self.clock.exists() else batch["at"].iloc[0]
        newest = batch["at"].cummax().clip(lower=before)
        reached = newest.shift(fill_value=before) - self.lateness_us
        minute = batch["at"] // self.size_us * self.size_us
        kept = batch.assign(minute=minute)[minute + self.size_us > reached]
        counts = kept.groupby(["bucket", "minute", "username"], dropna=False).size().reset_index(name="records")
        yield counts.assign(partition=key[0])[["bucket", "partition", "minute", "username", "records"]]
        self.clock.update((int(newest.iloc[-1]),))
        # No records: the minutes that end by this time are over on this partition.
        over = int(newest.iloc[-1]) - self.lateness_us
        yield pd.DataFrame({"bucket": range(self.buckets), "partition": key[0], "minute": over, "username": None, "records": 0})

    def close(self) -> None:
        pass


class OpenMinutes(StatefulProcessor):
    """Counts of one bucket's open minutes; gives those that are over on all partitions."""

    def __init__(self, partitions: int, size_us: int):
        self.partitions = partitions
        self.size_us = size_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.over = handle.getMapState("over", "partition int", "until bigint")
        self.minutes = handle.getMapState("minutes", "minute bigint", "record_count bigint, unique_users bigint")
        self.users = handle.getMapState("users", "minute bigint, username string", "seen boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        for row in batch[batch["records"] == 0].itertuples():
            self.over.updateValue((int(row.partition),), (int(row.minute),))
        for minute, counted in batch[batch["records"] > 0].groupby("minute"):
            at = (int(minute),)
            users = [(*at, name) for name in counted["username"].dropna().unique()]
            new = [user for user in users if not self.users.containsKey(user)]
            for user in new:
                self.users.updateValue(user, (True,))
            records, known = self.minutes.getValue(at) if self.minutes.containsKey(at) else (0, 0)
            self.minutes.updateValue(at, (records + int(counted["records"].sum()), known + len(new)))
        until = [value[0] for value in self.over.values()]
        if len(until) < self.partitions:
            return
        done = {at[0]: counts for at, counts in self.minutes.iterator() if at[0] + self.size_us <= min(until)}
        if done:
            for user in [user for user in self.users.keys() if user[0] in done]:
                self.users.removeKey(user)
            for minute in done:
                self.minutes.removeKey((minute,))
            yield pd.DataFrame([(minute, *counts) for minute, counts in done.items()], columns=["minute", "record_count", "unique_users"])

    def close(self) -> None:
        pass


def _whole_minutes(parts: DataFrame, size_us: int) -> DataFrame:
    """The minutes of all buckets added up; a bucket's users are in no other."""
    return parts.groupBy("minute").agg(
        F.sum("record_count").alias("record_count"), F.sum("unique_users").alias("unique_users")
    ).select(
        micros_to_ntz(F.col("minute")).alias("window_start"),
        micros_to_ntz(F.col("minute") + size_us).alias("window_end"),
        "record_count",
        "unique_users",
    )


def start_partition_clock_traffic(
    records: DataFrame,
    partitions: int,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    lateness_us: int = 5 * SECOND_US,
    size_us: int = MINUTE_US,
    trigger: Trigger = "30 seconds",
    now: str | None = None,
    query_name: str = "traffic_minutes_by_partition_clock",
) -> StreamingQuery:
    """Write each minute's records and distinct usernames once it is over on all ``partitions``.

    ``partitions`` is the number of partitions read; while one of them has had
    no decoded record, every minute stays open.  A partition's records of one
    batch are put in order in memory, so bound a batch with
    ``maxOffsetsPerTrigger``.
    """
    buckets = shuffle_partitions(records.sparkSession)
    rows = decode_activity(records).select(
        "partition", "offset", F.unix_micros("timestamp").alias("at"), "username",
        F.pmod(F.hash("username"), F.lit(buckets)).alias("bucket"),
    )
    counts = rows.groupBy("partition").transformWithStateInPandas(
        PartitionClock(buckets, lateness_us, size_us), COUNTS, "Append", "None"
    )
    minutes = counts.groupBy("bucket").transformWithStateInPandas(
        OpenMinutes(partitions, size_us), MINUTES, "Append", "None"
    )

    def write_whole(parts: DataFrame, batch_id: int) -> None:
        write(_whole_minutes(parts, size_us).withColumn("created_at", audit_time(now)), batch_id)

    writer = minutes.writeStream.queryName(query_name).outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer.foreachBatch(write_whole), trigger).start()


def open_minutes(spark: SparkSession, checkpoint: str, size_us: int = MINUTE_US) -> DataFrame:
    """Minutes that a stopped job holds open, with their counts so far; the checkpoint is only read."""
    has_minutes = F.col("operatorProperties").contains('"minutes"')
    operator = spark.read.format("state-metadata").load(checkpoint).where(has_minutes).first().operatorId
    state = spark.read.format("statestore").option("operatorId", operator).option("stateVarName", "minutes").load(checkpoint)
    return _whole_minutes(state.select("user_map_key.minute", "user_map_value.*"), size_us)
