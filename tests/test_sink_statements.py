"""Statements and requests generated for targets that cannot run here."""

import io
import json
import urllib.error

import pytest

from rillflow.sinks import doris as doris_sink
from rillflow.sinks import jdbc as jdbc_sink


def test_mysql_upsert_and_delete_statements():
    target = jdbc_sink.JdbcTarget("jdbc:mysql://db:3306/crm", "users_replica", dialect="mysql")
    delete, upsert = jdbc_sink.apply_statements(target, ["id", "name", "email", "created_at"])
    assert delete == (
        "DELETE t FROM `users_replica` t JOIN `users_replica_staging` s ON t.`id` = s.`id` WHERE s.`deleted` = 1"
    )
    assert upsert.startswith(
        "INSERT INTO `users_replica` (`id`, `name`, `email`, `created_at`) SELECT `id`, `name`, `email`, `created_at` "
        "FROM `users_replica_staging` WHERE `deleted` = 0 ON DUPLICATE KEY UPDATE"
    )
    assert "`name` = VALUES(`name`)" in upsert and "`id` = VALUES" not in upsert


def test_merge_statement_deletes_updates_and_inserts():
    target = jdbc_sink.JdbcTarget("jdbc:derby:memory:x", "t", column_types={"name": "VARCHAR(256)"})
    (merge,) = jdbc_sink.apply_statements(target, ["id", "name"])
    assert 'WHEN MATCHED AND s."deleted" = 1 THEN DELETE' in merge
    assert 'UPDATE SET "name" = CAST(s."name" AS VARCHAR(256))' in merge
    assert 'WHEN NOT MATCHED AND s."deleted" = 0 THEN INSERT ("id", "name")' in merge


def test_jdbc_writes_in_batches_of_one_thousand_rows():
    assert jdbc_sink.JdbcTarget("jdbc:x", "t").properties()["batchsize"] == "1000"
    assert jdbc_sink.MAX_RETRIES == 3


def test_stream_load_request_headers():
    # Made-up host and credentials.
    target = doris_sink.StreamLoadTarget("fe1:8030,fe2:8030", "crm", "users", "loader", "pw")
    headers = target.headers("users_q_3_1")
    assert target.url("fe1:8030") == "http://fe1:8030/api/crm/users/_stream_load"
    assert headers["label"] == "users_q_3_1" and headers["format"] == "json"
    assert headers["read_json_by_line"] == "true" and headers["delete"] == "__DORIS_DELETE_SIGN__=1"
    assert headers["Authorization"].startswith("Basic ")


def test_stream_load_retries_then_succeeds_or_fails(monkeypatch):
    monkeypatch.setattr(doris_sink.time, "sleep", lambda s: None)
    target = doris_sink.StreamLoadTarget("fe1:8030", "crm", "users", "loader", "pw")
    rows = [{"label": "l_0", "line": '{"id":1}'}]
    answers = iter([OSError("down"), {"Status": "Fail"}, {"Status": "Label Already Exists", "ExistingJobStatus": "RUNNING"},
                    {"Status": "Label Already Exists", "ExistingJobStatus": "FINISHED"}])

    def flaky(url, headers, body):
        answer = next(answers)
        if isinstance(answer, Exception):
            raise answer
        return answer

    doris_sink.send_partition(target, iter(rows), flaky)

    def down(url, headers, body):
        raise OSError("down")

    try:
        doris_sink.send_partition(target, iter(rows), down)
        failed = False
    except RuntimeError:
        failed = True
    assert failed


def test_stream_load_follows_the_redirect_with_body_and_credentials():
    seen = []

    def open_url(request, timeout):
        seen.append((request.full_url, request.data, request.get_header("Authorization")))
        if len(seen) == 1:
            raise urllib.error.HTTPError(request.full_url, 307, "moved", {"Location": "http://be1:8040/load"}, None)
        return io.BytesIO(json.dumps({"Status": "Success"}).encode())

    # Made-up hosts and credentials.
    answer = doris_sink.http_transport("http://fe1:8030/load", {"Authorization": "Basic x"}, b"{}", open_url)
    assert answer == {"Status": "Success"}
    assert seen == [("http://fe1:8030/load", b"{}", "Basic x"), ("http://be1:8040/load", b"{}", "Basic x")]


def test_requests_are_bounded_and_keep_their_labels(monkeypatch):
    monkeypatch.setattr(doris_sink, "REQUEST_BYTES", 25)
    target = doris_sink.StreamLoadTarget("fe1:8030", "crm", "users", "loader", "pw")
    rows = [{"label": "l_0", "line": f"{{'id':{i}}}"} for i in range(5)]
    sent = []
    doris_sink.send_partition(target, iter(rows), lambda u, h, b: sent.append((h["label"], b)) or {"Status": "Success"})
    assert [label for label, _ in sent] == ["l_0", "l_0_1", "l_0_2"]
    assert b"".join(b for _, b in sent).decode().split() == [r["line"] for r in rows]


@pytest.mark.parametrize("dialect", ["mysql", "merge"])
def test_staging_is_written_under_the_name_that_the_statements_read(dialect, monkeypatch):
    target = jdbc_sink.JdbcTarget("jdbc:x", "crm.users_replica", dialect=dialect)
    written = jdbc_sink.quoted(target.staging, dialect)
    assert written.strip("`\"").endswith("users_replica_staging")
    assert all(written in statement for statement in jdbc_sink.apply_statements(target, ["id", "name"]))
