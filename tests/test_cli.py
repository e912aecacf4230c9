import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from frames import tables_dir
from replay import RECORD_ARROW, chunks, write_batches

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(args, scratch):
    env = dict(os.environ, PYTHONPATH=ROOT, TZ="UTC")
    cmd = [sys.executable, "-m", "rillflow.streaming.cli", "--conf", "spark.sql.shuffle.partitions=8", *args]
    return subprocess.run(cmd, cwd=scratch, env=env, capture_output=True, text=True, timeout=600)


def test_cli_replays_a_change_topic_into_a_lake_table(spark, scratch_dir):
    from rillflow.plans import cdc as cdc_plans
    from rillflow.sinks.lake import OutcomeFolder
    from frames import assert_same_rows

    folder = tables_dir("sf0.001")
    rows = pq.read_table(f"{folder}/cdc_topic.parquet").to_pylist()
    rows.sort(key=lambda r: (r["partition"], r["offset"]))
    source = os.path.join(scratch_dir, "source")
    write_batches(source, chunks(rows, 2), RECORD_ARROW)
    lake = os.path.join(scratch_dir, "lake")
    done = _run(
        ["cdc-to-lake", "--replay", source, "--path", lake, "--checkpoint", os.path.join(scratch_dir, "cp"),
         "--trigger", "available-now"],
        scratch_dir,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = OutcomeFolder(spark, lake, "id bigint, name string, email string, created_at string")
    assert_same_rows(table.read(), cdc_plans.cdc_snapshot(spark, folder).collect())


def test_cli_exits_with_status_1_when_the_query_fails(scratch_dir):
    source = os.path.join(scratch_dir, "source")
    # A made-up change event whose target database does not exist.
    write_batches(source, [[{"key": b'{"id":1}', "value": b'{"op":"c","after":{"id":1,"name":"a"}}', "topic": "t",
                             "partition": 0, "offset": 0, "timestamp": None}]], RECORD_ARROW)
    done = _run(
        ["cdc-to-jdbc", "--replay", source, "--url", "jdbc:derby:memory:missing_db_for_test", "--table", "absent",
         "--dialect", "merge", "--checkpoint", os.path.join(scratch_dir, "cp"), "--trigger", "available-now"],
        scratch_dir,
    )
    assert done.returncode == 1


def test_cli_replays_traffic_from_start_marks_on_record_time(spark, scratch_dir):
    import json

    from rillflow.plans import activity

    folder = tables_dir("sf0.001")
    rows = pq.read_table(f"{folder}/activity_topic.parquet").to_pylist()
    rows.sort(key=lambda r: (r["offset"], r["partition"]))
    source = os.path.join(scratch_dir, "source")
    write_batches(source, chunks(rows, 3), RECORD_ARROW)
    out = os.path.join(scratch_dir, "out")
    done = _run(
        ["traffic-to-files", "--replay", source, "--start-marks", f"{folder}/start_marks.parquet", "--output", out,
         "--clock", "record", "--lateness", "200 days", "--checkpoint", os.path.join(scratch_dir, "cp"),
         "--trigger", "available-now"],
        scratch_dir,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    lines = [json.loads(x) for f in sorted(os.listdir(out)) if f.endswith(".json") for x in open(os.path.join(out, f))]
    expected = activity.traffic_minutes(spark, folder, now="2026-03-09 00:00:00").collect()
    assert sorted((r["window_start"], r["record_count"], r["unique_users"]) for r in lines) == sorted(
        (e["window_start"].strftime("%Y-%m-%d %H:%M:%S.000"), e["record_count"], e["unique_users"]) for e in expected
    )


def test_warehouse_attaches_the_catalog_of_the_table(monkeypatch):
    from rillflow.streaming import cli

    def stop(name, conf):
        raise LookupError(conf)

    monkeypatch.setattr(cli, "build_session", stop)
    where = ["--warehouse", "s3://lake/", "--region", "eu-west-1"]
    with pytest.raises(LookupError) as raised:
        cli.main(["--conf", "a=b", "cdc-to-lake", "--table", "glue.crm.users", *where])
    conf = raised.value.args[0]
    assert conf["a"] == "b" and conf["spark.sql.catalog.glue.warehouse"] == "s3://lake/"
    assert conf["spark.sql.catalog.glue.client.region"] == "eu-west-1"
    with pytest.raises(SystemExit):
        cli.main(["cdc-to-lake", "--path", "/lake/users", *where])
