"""Keyed JDBC tables kept up to date from micro-batches.

Each micro-batch is reduced to one outcome per key before it reaches the
database.  Executors write the outcomes in parallel into a staging table
(plain JDBC batches of 1,000 rows); the driver then applies the staging
table to the target in one transaction: deletes, then an upsert.  Because
the outcomes are final states per key, applying a batch twice leaves the
target unchanged, so Spark's at-least-once ``foreachBatch`` and the retries
here are safe.

Dialects: ``mysql`` (``INSERT ... ON DUPLICATE KEY UPDATE``) and ``merge``
(standard ``MERGE``; Derby, PostgreSQL 15+, SQL Server and others).
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows per JDBC batch and attempts per micro-batch write.
FLUSH_ROWS = 1000
MAX_RETRIES = 3


@dataclass(frozen=True)
class JdbcTarget:
    """A keyed target table and how to reach it."""

    url: str
    table: str
    keys: tuple[str, ...] = ("id",)
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    dialect: str = "merge"
    staging_table: str | None = None
    column_types: dict[str, str] = field(default_factory=dict)

    @property
    def staging(self) -> str:
        return self.staging_table or f"{self.table}_staging"

    def properties(self) -> dict[str, str]:
        props = {"batchsize": str(FLUSH_ROWS)}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props


def quoted(name: str, dialect: str) -> str:
    """``name`` exactly as given, each part in the dialect's quotes."""
    mark = "`" if dialect == "mysql" else '"'
    return ".".join(part if part.startswith(mark) else f"{mark}{part}{mark}" for part in name.split("."))


def apply_statements(target: JdbcTarget, columns: Sequence[str]) -> list[str]:
    """Statements that apply the staging table (with a ``deleted`` flag) to the target."""

    def q(name: str) -> str:
        return quoted(name, target.dialect)

    def value(column: str) -> str:
        sql_type = target.column_types.get(column)
        return f"CAST(s.{q(column)} AS {sql_type})" if sql_type else f"s.{q(column)}"

    table, staging, deleted = q(target.table), q(target.staging), q("deleted")
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in target.keys)
    names = ", ".join(map(q, columns))
    changed = [c for c in columns if c not in target.keys]
    if target.dialect == "mysql":
        updates = ", ".join(f"{q(c)} = VALUES({q(c)})" for c in changed)
        return [
            f"DELETE t FROM {table} t JOIN {staging} s ON {on} WHERE s.{deleted} = 1",
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging} WHERE {deleted} = 0 "
            f"ON DUPLICATE KEY UPDATE {updates}",
        ]
    updates = ", ".join(f"{q(c)} = {value(c)}" for c in changed)
    return [
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED AND s.{deleted} = 1 THEN DELETE "
        f"WHEN MATCHED AND s.{deleted} = 0 THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED AND s.{deleted} = 0 THEN INSERT ({names}) VALUES ({', '.join(map(value, columns))})"
    ]


def _connection(spark: SparkSession, target: JdbcTarget):
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties().items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    if target.driver:
        jvm.java.lang.Class.forName(target.driver)
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def execute(spark: SparkSession, target: JdbcTarget, statements: Sequence[str]) -> None:
    """Run statements in one transaction on the driver's JDBC connection."""
    conn = _connection(spark, target)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def write_outcomes(outcomes: DataFrame, target: JdbcTarget, columns: Sequence[str]) -> None:
    """Stage ``outcomes`` (target columns plus ``deleted``) and apply them in one transaction.

    Retries the whole write up to :data:`MAX_RETRIES` times; the write is
    idempotent, so a retry after a partial failure is safe.
    """
    spark = outcomes.sparkSession
    staged = outcomes.select(*columns, F.col("deleted").cast("int").alias("deleted"))
    attempt = 0
    while True:
        try:
            staged.write.mode("overwrite").option("truncate", "true").jdbc(
                target.url, quoted(target.staging, target.dialect), properties=target.properties()
            )
            execute(spark, target, apply_statements(target, columns))
            return
        except Exception:
            attempt += 1
            if attempt > MAX_RETRIES:
                raise
            time.sleep(min(2**attempt, 10))


def read_target(spark: SparkSession, target: JdbcTarget, columns: Sequence[str]) -> DataFrame:
    """The named columns of the target table."""
    table = quoted(target.table, target.dialect)
    return spark.read.jdbc(target.url, table, properties=target.properties()).select(*columns)
