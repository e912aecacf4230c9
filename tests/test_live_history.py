from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from frames import assert_same_rows, tables_dir
from replay import RECORD_ARROW, write_batches
from rillflow.plans import cdc as cdc_plans
from rillflow.sinks.lake import OutcomeFolder
from rillflow.sources.topics import replay_stream
from rillflow.streaming.row_versions import HISTORY_DDL, HISTORY_KEYS, start_row_versions


@pytest.mark.parametrize("scale, seed", [("sf0.001", 1), ("sf0.01", 2)])
def test_live_versions_equal_the_recorded_history_for_any_batches(spark, scratch_dir, scale, seed):
    folder = tables_dir(scale)
    draw = random.Random(seed)
    parts = {}
    for row in sorted(pq.read_table(f"{folder}/cdc_topic.parquet").to_pylist(), key=lambda r: r["offset"]):
        parts.setdefault(row["partition"], []).append(row)
    batches = [[] for _ in range(4)]
    for rows in parts.values():  # partitions lag each other
        cuts = sorted(draw.randint(0, len(rows)) for _ in range(3))
        for batch, start, stop in zip(batches, [0, *cuts], [*cuts, len(rows)], strict=True):
            batch += draw.sample(rows[start:stop], stop - start)
    source = os.path.join(scratch_dir, "source")
    table = OutcomeFolder(spark, os.path.join(scratch_dir, "history"), HISTORY_DDL, HISTORY_KEYS)
    for start, run in ((0, batches[:2]), (2, batches[2:])):
        write_batches(source, run, RECORD_ARROW, start=start)
        start_row_versions(
            replay_stream(spark, source), table.apply, os.path.join(scratch_dir, "cp"), trigger={"availableNow": True}
        ).awaitTermination()
    expected = cdc_plans.cdc_history(spark, folder)
    assert_same_rows(table.read().select(expected.columns), [tuple(r) for r in expected.collect()])
