"""Every version of every row of a replicated table, kept up to date by a live stream.

For each id Spark's state store holds the version that is still open in each
topic partition, and where other partitions first moved the id away.  A batch
gives the versions that it opens or closes, which the target takes by topic
position, so the table is the same however the topic is split into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rillflow.operators.cdc import change_rows
from rillflow.operators.history import REMOVALS
from rillflow.streaming.jobs import Trigger, with_trigger

IMAGE = "name string, email string, created_at string"
VERSIONS = f"id bigint, {IMAGE}, partition int, offset bigint, valid_from bigint, valid_to bigint"
HISTORY_DDL = (
    f"id bigint, {IMAGE}, partition int, offset bigint, valid_from timestamp, valid_to timestamp, is_current boolean"
)
HISTORY_KEYS = ("partition", "offset")


class RowVersions(StatefulProcessor):
    """Opens and closes the versions of one id."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getMapState("open", "partition int", f"{IMAGE}, offset bigint, valid_from bigint")
        self.moved = handle.getMapState("moved", "partition int", "at bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changes = pd.concat(list(rows), ignore_index=True).sort_values(["partition", "offset", "step"])
        open_ = {at[0]: tuple(version) for at, version in self.open.iterator()}
        moved = {at[0]: value[0] for at, value in self.moved.iterator()}
        before = dict(open_)
        found = []
        for change in changes.itertuples():
            partition, at = int(change.partition), int(change.at)
            if partition in open_:
                found.append((partition, *open_.pop(partition), at))
            if change.kind not in REMOVALS:
                open_[partition] = (change.name, change.email, change.created_at, int(change.offset), at)
            elif change.foreign and partition not in moved:
                moved[partition] = at
                self.moved.updateValue((partition,), (at,))
        for partition in before.keys() - open_.keys():
            self.open.removeKey((partition,))
        for partition, version in open_.items():
            if before.get(partition) != version:
                self.open.updateValue((partition,), version)
            # Another partition that moves the id away ends it until its own partition has a next change.
            away = [other for other in moved if other != partition]
            found.append((partition, *version, moved[min(away)] if away else None))
        columns = ["partition", "name", "email", "created_at", "offset", "valid_from", "valid_to"]
        versions = pd.DataFrame(found, columns=columns).astype({"valid_to": "Int64"})
        yield versions.assign(id=key[0])[[column.split()[0] for column in VERSIONS.split(", ")]]

    def close(self) -> None:
        pass


def start_row_versions(
    records: DataFrame,
    apply: Callable[[DataFrame, int], object],
    checkpoint: str,
    trigger: Trigger = "10 seconds",
    query_name: str = "cdc_history_to_lake",
) -> StreamingQuery:
    """Hand each batch's opened and closed versions to ``apply``, to be taken by :data:`HISTORY_KEYS`.

    ``apply`` is that of a merged catalog table or an outcome folder.  Rows with
    a null id are dropped.  The changes of one id in one batch are put in order in
    memory, so bound a batch with ``maxOffsetsPerTrigger``.
    """
    changes = change_rows(records, keep=("timestamp",)).where("id is not null").select(
        "id", "name", "email", "created_at", "partition", "offset", "step", "kind",
        F.col("_foreign").alias("foreign"), F.unix_micros("timestamp").alias("at"),
    )
    versions = changes.groupBy("id").transformWithStateInPandas(RowVersions(), VERSIONS, "Append", "None")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns(
            {
                "is_current": F.col("valid_to").isNull(),
                "valid_from": F.timestamp_micros("valid_from"),
                "valid_to": F.timestamp_micros("valid_to"),
                "deleted": F.lit(False),
            }
        )
        apply(rows, batch_id)

    writer = versions.writeStream.queryName(query_name).outputMode("append").option("checkpointLocation", checkpoint)
    return with_trigger(writer.foreachBatch(write), trigger).start()
