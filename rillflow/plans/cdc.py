"""Plans over the change-event topic: changelog, rejects, table state, volumes, replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.messages import zoneless_millis
from rillflow.functions.timecols import floor_micros, micros_to_ntz, ntz_to_instant
from rillflow.operators import cdc
from rillflow.operators.history import row_versions, table_after_batches
from rillflow.operators.merge import upsert
from rillflow.operators.windows import MINUTE_US, audit_time
from rillflow.sinks.doris import load_rows, oversized_ids
from rillflow.sources.tables import read_records, read_table

CDC = "cdc_topic"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir, CDC)


def cdc_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered change rows (+I, -U, +U, -D) with typed images."""
    return cdc.changelog(_records(spark, tables_dir))


def cdc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that give no change rows, with the reason."""
    return cdc.cdc_rejects(_records(spark, tables_dir))


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per id, deletes kept, with the change row that decided it."""
    return cdc.fold_changes(cdc.change_rows(_records(spark, tables_dir)))


def cdc_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replicated table after the whole topic: one row per live id."""
    return cdc.live_rows(latest_by_key(spark, tables_dir))


def cdc_state_as_of(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """The replicated table as it stood at ``as_of`` (a UTC time).

    Only records produced at or before ``as_of`` apply; the bound is a
    constant, so it reaches the Parquet scan as a pushed filter.
    """
    bound = ntz_to_instant(F.lit(as_of).cast("timestamp_ntz"))
    records = _records(spark, tables_dir).where(F.col("timestamp") <= bound)
    return cdc.live_rows(cdc.fold_changes(cdc.change_rows(records)))


def cdc_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change rows per UTC minute of the record timestamp and change kind."""
    rows = cdc.change_rows(_records(spark, tables_dir), keep=("timestamp",))
    start = floor_micros(F.unix_micros(F.col("timestamp")), MINUTE_US)
    counted = rows.select(start.alias("_w"), "kind").groupBy("_w", "kind").agg(F.count(F.lit(1)).alias("changes"))
    return counted.select(
        micros_to_ntz(F.col("_w")).alias("window_start"),
        micros_to_ntz(F.col("_w") + F.lit(MINUTE_US)).alias("window_end"),
        "kind",
        "changes",
    )


def cdc_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replica a keyed sink holds after replaying the topic into an empty table."""
    return cdc_snapshot(spark, tables_dir)


def doris_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON lines, labels and delete flags a replay sends to the unique-key table."""
    return load_rows(latest_by_key(spark, tables_dir), label_prefix="cdc_users", query_id="replay", batch_id=0)


def doris_oversized_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose last image exceeds the target's column limits."""
    return oversized_ids(latest_by_key(spark, tables_dir))


def cdc_key_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates in the change topic that move a row to a new id."""
    return cdc.key_changes(_records(spark, tables_dir))


def cdc_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every row of the replicated table, with the time that it was valid."""
    return row_versions(cdc.change_rows(_records(spark, tables_dir), keep=("timestamp",)))


def cdc_replica_batches(spark: SparkSession, tables_dir: str, size: int = 5000) -> DataFrame:
    """What each batch of ``size`` offsets leaves behind for the ids that it changes."""
    return table_after_batches(cdc.change_rows(_records(spark, tables_dir)), size)


def replica_to_profile_table(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    """The profile table after the replicated users were loaded into it.

    A replicated row replaces the whole row of its id; other rows stay.  A
    creation time that the table can't hold becomes null and is listed by
    :func:`replica_load_misfits`.
    """
    users = cdc_snapshot(spark, tables_dir).select(
        "id",
        F.col("name").alias("username"),
        "email",
        zoneless_millis(F.col("created_at")).alias("created_at"),
        audit_time(now).alias("updated_at"),
    )
    return upsert(read_table(spark, tables_dir, "target_users").select(*users.columns), users, ["id"])


def replica_load_misfits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, created_at)`` of replicated users whose creation time doesn't fit the profile table."""
    users = cdc_snapshot(spark, tables_dir)
    return users.where("created_at is not null").where(zoneless_millis(F.col("created_at")).isNull()).select("id", "created_at")
