"""Doris unique-key loads: labelled JSON-lines batches that carry deletes.

Each micro-batch is folded to one outcome per id, hash-partitioned by id and
sent partition by partition through Doris Stream Load.  Tasks only prepare
their loads; once all have succeeded they are committed one after another, so a
batch that fails half-way shows nothing.

A load's label is ``<prefix>_<stream>_<batch>_<partition>``: a retried batch
rebuilds the same partitions with the same labels, and Doris refuses a label it
already has, so retries never apply a load twice.  The stream's id is new with
every fresh checkpoint.  Deletes are rows with ``__DORIS_DELETE_SIGN__ = 1``.

The transport is a plain callable so that tests and dry runs can capture
requests instead of sending them.
"""

from __future__ import annotations

import base64
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE_SIGN = "__DORIS_DELETE_SIGN__"
# Byte limits of the target's VARCHAR columns: name 256, email 256, created_at 64.
COLUMN_LIMITS = {"name": 256, "email": 256, "created_at": 64}
# Rows for one task to send, and bytes for one labelled request.
ROWS_PER_TASK = 1_000_000
REQUEST_BYTES = 64 << 20
MAX_REDIRECTS = 3
LOAD_COLUMNS = ["id", "name", "email", "created_at"]


def _too_long() -> F.Column:
    cond = F.lit(False)
    for column, limit in COLUMN_LIMITS.items():
        cond = cond | F.coalesce(F.octet_length(F.col(column)) > F.lit(limit), F.lit(False))
    return cond


def oversized_ids(folded: DataFrame) -> DataFrame:
    """Live ids whose values exceed the target limits: ``id, name_bytes, email_bytes, created_at_bytes``.

    Such rows are never truncated and not loaded; the target keeps whatever it
    held for the id, and this report names them.
    """
    live = folded.where(~F.col("deleted"))
    return live.where(_too_long()).select(
        "id",
        *[F.octet_length(F.col(c)).alias(f"{c}_bytes") for c in COLUMN_LIMITS],
    )


def load_rows(
    folded: DataFrame,
    label_prefix: str,
    query_id: str,
    batch_id: int,
    load_partitions: int | None = None,
) -> DataFrame:
    """Rows of the loads for one batch: ``label, load_partition, id, line``.

    ``line`` is one JSON object with every target column (nulls kept) and the
    delete flag.  Partitioning is a hash of the id, so the same batch always
    puts the same ids under the same label.  Their number follows from the
    batch's rows unless it is given.
    """
    if load_partitions is None:
        load_partitions = max(1, -(-folded.count() // ROWS_PER_TASK))
    sendable = folded.where(F.col("deleted") | ~_too_long())
    line = F.to_json(
        F.struct(*[F.col(c) for c in LOAD_COLUMNS], F.col("deleted").cast("int").alias(DELETE_SIGN)),
        {"ignoreNullFields": "false"},
    )
    parted = sendable.repartition(load_partitions, "id").select(
        F.spark_partition_id().alias("load_partition"), "id", line.alias("line")
    )
    label = F.concat_ws("_", F.lit(label_prefix), F.lit(query_id), F.lit(str(batch_id)), F.col("load_partition").cast("string"))
    return parted.select(label.alias("label"), "load_partition", "id", "line")


@dataclass(frozen=True)
class StreamLoadTarget:
    """Where and how to load: front-end ``host:port`` list, table and credentials."""

    fenodes: str
    database: str
    table: str
    user: str
    password: str
    max_retries: int = 3

    def url(self, node: str) -> str:
        return f"http://{node}/api/{self.database}/{self.table}/_stream_load"

    def commit_url(self, node: str) -> str:
        return f"http://{node}/api/{self.database}/{self.table}/_stream_load_2pc"

    def login(self) -> dict[str, str]:
        token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        return {"Authorization": f"Basic {token}"}

    def commit_headers(self, label: str) -> dict[str, str]:
        return {**self.login(), "label": label, "txn_operation": "commit"}

    def headers(self, label: str) -> dict[str, str]:
        return {
            **self.login(),
            "Expect": "100-continue",
            "label": label,
            "two_phase_commit": "true",
            "format": "json",
            "read_json_by_line": "true",
            "merge_type": "MERGE",
            "delete": f"{DELETE_SIGN}=1",
            "columns": ",".join([*LOAD_COLUMNS, DELETE_SIGN]),
        }


Transport = Callable[[str, dict[str, str], bytes], dict]


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *args):
        return None


def http_transport(
    url: str, headers: dict[str, str], body: bytes, open_url: Callable | None = None
) -> dict:
    """Send one Stream Load request and return Doris's JSON answer.

    A front end answers with a redirect to a back end, which gets the same
    body and credentials.
    """
    open_url = open_url or urllib.request.build_opener(_NoRedirect).open
    for _ in range(MAX_REDIRECTS + 1):
        request = urllib.request.Request(url, data=body, headers=headers, method="PUT")
        try:
            with open_url(request, timeout=60) as response:
                return json.loads(response.read().decode("utf-8"))
        except urllib.error.HTTPError as error:
            if error.code not in (301, 302, 307, 308) or not error.headers.get("Location"):
                raise
            url = urllib.parse.urljoin(url, error.headers["Location"])
    raise OSError(f"more than {MAX_REDIRECTS} redirects, the last to {url}")


def _prepared(answer: dict) -> bool:
    status = answer.get("Status")
    # A label that exists counts only when the load under it has got that far.
    known = status == "Label Already Exists" and answer.get("ExistingJobStatus") in ("PRECOMMITTED", "FINISHED")
    return known or status in ("Success", "Publish Timeout")


def _committed(answer: dict) -> bool:
    # A replayed batch commits loads again; those that are visible by now say so.
    return answer.get("status", answer.get("Status")) == "Success" or "already" in str(answer.get("msg", ""))


def send_partition(
    target: StreamLoadTarget, rows: Iterable, transport: Transport = http_transport
) -> list[str]:
    """Prepare one partition's lines as loads of bounded size, retrying failures; returns their labels.

    The rows come in a fixed order, so a repeated batch cuts them into the same
    requests; the second and later ones add their number to the label.
    """
    lines: list[bytes] = []
    labels: list[str] = []
    size = 0

    def send() -> None:
        labels.append(f"{label}_{len(labels)}" if labels else label)
        _request(target, target.url, target.headers(labels[-1]), b"".join(lines), _prepared, transport)

    for row in rows:
        line = row["line"].encode() + b"\n"
        if lines and size + len(line) > REQUEST_BYTES:
            send()
            lines, size = [], 0
        label = row["label"]
        lines.append(line)
        size += len(line)
    if lines:
        send()
    return labels


def _request(
    target: StreamLoadTarget,
    url: Callable[[str], str],
    headers: dict[str, str],
    body: bytes,
    accepted: Callable[[dict], bool],
    transport: Transport,
) -> None:
    nodes: Sequence[str] = [n.strip() for n in target.fenodes.split(",") if n.strip()]
    label = headers["label"]
    last_error: Exception | None = None
    for attempt in range(target.max_retries + 1):
        node = nodes[attempt % len(nodes)]
        try:
            answer = transport(url(node), headers, body)
            if accepted(answer):
                return
            last_error = RuntimeError(f"stream load {label} failed: {answer}")
        except (OSError, urllib.error.URLError, ValueError) as error:
            last_error = error
        time.sleep(min(2**attempt, 10))
    raise RuntimeError(f"stream load {label} failed after {target.max_retries} retries") from last_error


def load_batch(
    folded: DataFrame,
    target: StreamLoadTarget,
    label_prefix: str,
    query_id: str,
    batch_id: int,
    load_partitions: int | None = None,
    transport: Transport = http_transport,
) -> None:
    """Load one folded batch: every load partition is sent by its own task, then all are committed.

    The labels, one for each request of up to 64 MiB, come back to the driver.
    """
    rows = load_rows(folded, label_prefix, query_id, batch_id, load_partitions)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (row for batch in batches for row in batch.to_pylist())
        yield pa.RecordBatch.from_pydict({"label": pa.array(send_partition(target, lines, transport), pa.string())})

    prepared = rows.sortWithinPartitions("id").select("label", "line").mapInArrow(prepare, "label string")
    for row in sorted(prepared.collect()):
        _request(target, target.commit_url, target.commit_headers(row.label), b"", _committed, transport)
