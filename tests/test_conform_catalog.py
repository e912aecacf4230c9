import datetime as dt

import pytest

from rillflow.operators.conform import conform
from rillflow.sinks.lake import create_table_sql, ensure_table, merge_into_sql, use_namespace
from rillflow.sources.tables import register_views
from rillflow.sources.topics import kafka_options
from frames import tables_dir


def test_conform_matches_by_position_casts_and_cuts_to_millis(spark):
    df = spark.createDataFrame(
        [("7", "a", dt.datetime(2026, 3, 1, 10, 0, 0, 123456))], "k string, v string, t timestamp_ntz"
    )
    row = conform(df, "id bigint, username string, created_at timestamp_ntz", keys=["id"]).first()
    assert row.asDict() == {"id": 7, "username": "a", "created_at": dt.datetime(2026, 3, 1, 10, 0, 0, 123000)}


def test_conform_fails_on_null_key_unless_dropping(spark):
    df = spark.createDataFrame([(None, "a"), ("2", "b")], "k string, v string")
    with pytest.raises(Exception):
        conform(df, "id bigint, name string", keys=["id"]).collect()
    assert conform(df, "id bigint, name string", keys=["id"], on_null_key="drop").count() == 1


def test_views_for_sql_users(spark):
    register_views(spark, tables_dir("sf0.001"))
    assert spark.sql("SELECT count(*) FROM start_marks").first()[0] > 0


def test_table_statements(spark, scratch_dir):
    sql = create_table_sql("lake.analytics.traffic", "window_start timestamp_ntz, n bigint", "iceberg", ["window_start"],
                           {"format-version": "2"})
    assert sql.startswith("CREATE TABLE IF NOT EXISTS `lake`.`analytics`.`traffic`")
    assert "PARTITIONED BY (`window_start`)" in sql and "'format-version' = '2'" in sql
    merge = merge_into_sql("lake.crm.users", "batch", ["id"], ["id", "name"])
    assert "WHEN MATCHED AND s.deleted THEN DELETE" in merge and "WHEN NOT MATCHED AND NOT s.deleted THEN INSERT" in merge
    ensure_table(spark, "rf_test.traffic", "window_start timestamp_ntz, n bigint", "parquet", ["window_start"])
    ensure_table(spark, "rf_test.traffic", "window_start timestamp_ntz, n bigint", "parquet", ["window_start"])
    use_namespace(spark, None, "rf_test")
    assert "traffic" in [t.name for t in spark.catalog.listTables()]
    use_namespace(spark, None, "default")


def test_kafka_start_positions():
    live = kafka_options("b:9092", "web.activity.v2")
    replay = kafka_options("b:9092", "cdc.crmdb.users", "earliest", group_id_prefix="cdc-replica")
    assert live["startingOffsets"] == "latest" and live["subscribe"] == "web.activity.v2"
    assert replay["startingOffsets"] == "earliest" and replay["groupIdPrefix"] == "cdc-replica"
