"""Upkeep of per-minute lake tables: join small files by day, drop old snapshots, change no row.

A live job adds a small file a minute.  Run upkeep once a day, after midnight UTC:
the day before is complete by then and becomes one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from rillflow.sinks.files import PARQUET_WRITE_OPTIONS
from rillflow.sinks.lake import quote

TARGET_FILE_BYTES = 512 << 20
# Bytes that a row of minutes takes at most; a file of the target size holds this many rows.
ROW_BYTES = 64


def content(rows: DataFrame) -> tuple:
    """Row count and a sum of row hashes: equal for equal rows in any order."""
    row_hash = F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(row_hash)).first())


def upkeep_statements(table: str, time_column: str, expire_before: str, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Iceberg procedures for ``catalog.namespace.table``: join its files by day, then expire snapshots.

    ``expire_before`` is a UTC time; the newest snapshot always stays, and with
    it the batch number that a restarted stream looks for.
    """
    catalog, _, name = table.partition(".")
    options = f"map('target-file-size-bytes', '{target_bytes}', 'min-input-files', '2')"
    return [
        f"CALL {quote(catalog)}.system.rewrite_data_files(table => '{name}', strategy => 'sort', "
        f"sort_order => '{time_column}', options => {options})",
        f"CALL {quote(catalog)}.system.expire_snapshots(table => '{name}', "
        f"older_than => TIMESTAMP '{expire_before}', retain_last => 1)",
    ]


def partition_by_day_sql(table: str, time_column: str) -> str:
    """Lets files hold a whole day; files written before keep their partition until they are joined."""
    return f"ALTER TABLE {quote(table)} REPLACE PARTITION FIELD {quote(time_column)} WITH days({quote(time_column)})"


def keep_table(spark: SparkSession, table: str, time_column: str, expire_before: str) -> None:
    """Run upkeep on a catalog table that nothing writes to meanwhile; fails if a row was changed.

    The old snapshots are dropped only after that check.
    """
    before = content(spark.table(table))
    join_files, expire = upkeep_statements(table, time_column, expire_before)
    spark.sql(join_files)
    if content(spark.table(table)) != before:
        raise RuntimeError(f"joining the files of {table} changed its rows; its old snapshots are kept")
    spark.sql(expire)


def write_daily_files(rows: DataFrame, time_column: str, target: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Write a Parquet table anew with one file for each UTC day of ``time_column``; returns it as read back.

    ``target`` is a new folder: readers of the old table aren't disturbed, and
    nothing is deleted.  A day has several files only beyond ``target_bytes``.
    """
    spark = rows.sparkSession
    (
        rows.withColumn("day", F.to_date(time_column)).repartition("day")
        .write.options(**PARQUET_WRITE_OPTIONS).option("maxRecordsPerFile", max(1, target_bytes // ROW_BYTES))
        .partitionBy("day").parquet(target)
    )
    written = spark.read.schema(StructType([*rows.schema.fields, StructField("day", DateType())])).parquet(target)
    if content(written.select(*rows.columns)) != content(rows):
        raise RuntimeError(f"the rows written to {target} differ from those read")
    return written
