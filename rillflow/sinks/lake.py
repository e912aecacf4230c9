"""Lake tables: catalog statements, partitioned appends, keyed merges.

Production tables are Iceberg v2 tables in a catalog such as AWS Glue; the
catalog is attached through ``spark.sql.catalog.<name>`` settings, the
namespace and table are created idempotently, appends go through Iceberg's
streaming writer (one snapshot per micro-batch, exactly once) and keyed
changes through ``MERGE INTO``.

Each merge stores its stream and batch number in the snapshot that it commits,
so a batch that is replayed after a crash is found there and not merged again.

Without an Iceberg runtime the same jobs write plain Parquet: appends add the
files of each batch, partitioned the same way, and a keyed table is the outcomes
of all batches, of which readers take the latest per key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.session import stream_id
from rillflow.sinks.files import parquet_files

# Table layout of the per-minute traffic table: zstd Parquet, 512 MiB files.
TRAFFIC_TABLE_PROPERTIES = {
    "format-version": "2",
    "write.format.default": "parquet",
    "write.parquet.compression-codec": "zstd",
    "write.target-file-size-bytes": "536870912",
    "write.upsert.enabled": "false",
}
KEYED_TABLE_PROPERTIES = {
    "format-version": "2",
    "write.format.default": "parquet",
    "write.parquet.compression-codec": "zstd",
    "write.upsert.enabled": "true",
}


def iceberg_glue_catalog_conf(
    name: str,
    warehouse: str,
    region: str | None = None,
    s3_endpoint: str | None = None,
) -> dict[str, str]:
    """Session settings that attach an Iceberg catalog backed by Glue and S3."""
    prefix = f"spark.sql.catalog.{name}"
    conf = {
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.catalog-impl": "org.apache.iceberg.aws.glue.GlueCatalog",
        f"{prefix}.io-impl": "org.apache.iceberg.aws.s3.S3FileIO",
        f"{prefix}.warehouse": warehouse,
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
    }
    if region:
        conf[f"{prefix}.client.region"] = region
    if s3_endpoint:
        conf[f"{prefix}.s3.endpoint"] = s3_endpoint
    return conf


def quote(name: str) -> str:
    """Quote a dotted identifier part by part."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def create_namespace_sql(namespace: str, location: str | None = None) -> str:
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}"
    if location:
        sql += f" LOCATION '{location}'"
    return sql


def create_table_sql(
    table: str,
    schema_ddl: str,
    provider: str = "iceberg",
    partitioned_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
    location: str | None = None,
) -> str:
    sql = f"CREATE TABLE IF NOT EXISTS {quote(table)} ({schema_ddl}) USING {provider}"
    if partitioned_by:
        sql += " PARTITIONED BY (" + ", ".join(quote(c) for c in partitioned_by) + ")"
    if location:
        sql += f" LOCATION '{location}'"
    if properties and provider == "iceberg":
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        sql += f" TBLPROPERTIES ({props})"
    return sql


def use_namespace(spark: SparkSession, catalog: str | None, namespace: str | None) -> None:
    """Make ``catalog`` and ``namespace`` current; fully qualified names need neither."""
    if catalog:
        spark.catalog.setCurrentCatalog(catalog)
    if namespace:
        spark.catalog.setCurrentDatabase(namespace)


def ensure_table(
    spark: SparkSession,
    table: str,
    schema_ddl: str,
    provider: str = "iceberg",
    partitioned_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
    namespace_location: str | None = None,
) -> None:
    """Create the table's namespace and the table if they are absent; reuse them as they are."""
    parts = table.split(".")
    if len(parts) > 1:
        spark.sql(create_namespace_sql(".".join(parts[:-1]), namespace_location))
    spark.sql(create_table_sql(table, schema_ddl, provider, partitioned_by, properties))


def merge_into_sql(target: str, source_view: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """``MERGE INTO`` that deletes, updates and inserts by key from a folded batch."""
    on = " AND ".join(f"t.{quote(k)} = s.{quote(k)}" for k in keys)
    sets = ", ".join(f"t.{quote(c)} = s.{quote(c)}" for c in columns if c not in keys)
    cols = ", ".join(quote(c) for c in columns)
    vals = ", ".join(f"s.{quote(c)}" for c in columns)
    return (
        f"MERGE INTO {quote(target)} t USING {source_view} s ON {on} "
        f"WHEN MATCHED AND s.deleted THEN DELETE "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED AND NOT s.deleted THEN INSERT ({cols}) VALUES ({vals})"
    )


# Where a snapshot tells which batch of which stream it holds.
STREAM_PROPERTY = "rillflow.stream"
BATCH_PROPERTY = "rillflow.batch"
SNAPSHOT_PROPERTY = "spark.sql.iceberg.snapshot-property."


def last_merged_batch(spark: SparkSession, table: str, stream: str) -> int | None:
    """Number of the last batch of ``stream`` that a snapshot of the table holds."""
    last = f"max(CAST(summary['{BATCH_PROPERTY}'] AS BIGINT))"
    return spark.sql(
        f"SELECT {last} FROM {quote(table)}.snapshots WHERE summary['{STREAM_PROPERTY}'] = '{stream}'"
    ).first()[0]


def commit_batch(spark: SparkSession, statement: str, stream: str, batch_id: int) -> None:
    """Run a statement whose snapshot also stores the stream and the batch number."""
    settings = {SNAPSHOT_PROPERTY + STREAM_PROPERTY: stream, SNAPSHOT_PROPERTY + BATCH_PROPERTY: str(batch_id)}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        spark.sql(statement)
    finally:
        for key in settings:
            spark.conf.unset(key)


class MergedTable:
    """``MERGE INTO`` a catalog table, once for each batch of a stream."""

    def __init__(self, table: str, keys: Sequence[str], columns: Sequence[str]):
        self.table = table
        self.keys = keys
        self.columns = columns
        self.last: dict[str, int] = {}

    def apply(self, folded: DataFrame, batch_id: int) -> bool:
        """Merge one outcome per key; False when the table already holds that batch."""
        spark = folded.sparkSession
        stream = stream_id(spark)
        if stream not in self.last:
            merged = last_merged_batch(spark, self.table, stream)
            self.last[stream] = -1 if merged is None else merged
        if batch_id <= self.last[stream]:
            return False
        view = f"_merged_batch_{batch_id}"
        folded.createOrReplaceTempView(view)
        commit_batch(spark, merge_into_sql(self.table, view, self.keys, self.columns), stream, batch_id)
        spark.catalog.dropTempView(view)
        self.last[stream] = batch_id
        return True


class OutcomeFolder:
    """A keyed table as Parquet files of every batch's outcomes; readers take the latest per key.

    Nothing is rewritten, and a stream on a fresh checkpoint goes on after what
    earlier ones wrote.
    """

    def __init__(self, spark: SparkSession, location: str, schema_ddl: str, keys: Sequence[str] = ("id",)):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema_ddl = schema_ddl
        self.keys = keys
        self.columns = spark.createDataFrame([], schema_ddl).columns
        self._files = parquet_files(self.location)
        self._applied: int | None = None

    def outcomes(self) -> DataFrame:
        """Every outcome written so far, with ``deleted`` and the number of its batch in ``applied``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.location)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(path)
        return self.spark.read.schema(f"applied bigint, deleted boolean, {self.schema_ddl}").parquet(self.location)

    def read(self) -> DataFrame:
        """The table: the last outcome of each key, without deleted ones."""
        latest = self.outcomes().groupBy(*self.keys).agg(
            F.max_by(F.struct("deleted", *(c for c in self.columns if c not in self.keys)), "applied").alias("_last")
        )
        rows = latest.where("not _last.deleted")
        return rows.select(*(c if c in self.keys else F.col(f"_last.{c}").alias(c) for c in self.columns))

    def apply(self, folded: DataFrame, batch_id: int) -> bool:
        """Add one outcome per key; False when the folder already holds that batch."""
        if self._applied is None:
            self._applied = self.outcomes().agg(F.max("applied")).first()[0] or 0
        self._applied += 1
        return self._files.write(folded.select(F.lit(self._applied).cast("bigint").alias("applied"), "deleted", *self.columns), batch_id) > 0


def read_partitioned(spark: SparkSession, path: str, schema_ddl: str, partitioned_by: Sequence[str]) -> DataFrame:
    """Read back a Parquet append table with declared types for its partition columns."""
    raw = spark.read.option("basePath", path).parquet(path)
    ordered = []
    for field in spark.createDataFrame([], schema_ddl).schema.fields:
        column = F.col(field.name)
        if field.name in partitioned_by:
            column = column.cast("string").cast(field.dataType)
        ordered.append(column.alias(field.name))
    return raw.select(*ordered)
