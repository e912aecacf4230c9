"""Window counts with the per-arrival lateness rule, on a live stream.

Spark's watermark moves between micro-batches, so inside one batch a row can
survive a watermark that earlier rows of the same batch already passed.  This
operator applies the rule row by row instead: the watermark at a row's
arrival is the largest event time among all rows that arrived strictly
earlier (earlier batches, and earlier ``arrived_at`` within the batch) minus
the delay.  It runs as a ``foreachBatch`` function:

1. a row is late when its window was closed before it arrived: by the event
   time carried from earlier batches, or by a row of the same batch with an
   earlier ``arrived_at`` (the earliest closing arrival per window is a
   distributed running minimum over window indices,
   :func:`rillflow.operators.windows.window_close_arrivals`);
2. on-time rows are counted per key and merged into the counts of windows
   still open;
3. windows whose end is at or below the new watermark are emitted once; the
   rest stay open.

The carried state (the event-time maximum and the open-window counts) is
written per batch under the checkpoint folder in a fresh folder and committed
by a marker named by the batch id, so no state is overwritten, and a replayed
batch recomputes from the state before it.  Open windows are only
those within the delay of the newest event time, so the state stays small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.timecols import micros_to_ntz, ntz_to_micros
from rillflow.operators.windows import (
    BEHAVIOR_KEYS,
    SECOND_US,
    behavior_windows,
    category_filter,
    late_by_window_close,
    window_close_arrivals,
)
from rillflow.session import shuffle_partitions
from rillflow.sinks.storage import StateFolder

STATE_SCHEMA = (
    "user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp_ntz, "
    "_ws_us bigint, _we_us bigint, cnt bigint"
)
OUTPUT_COLUMNS = [*BEHAVIOR_KEYS, "window_start", "window_end", "cnt"]


class ArrivalWindowCounter:
    """``foreachBatch`` function: exact lateness, per-key window counts, emit on close."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        emit: Callable[[DataFrame, int], None],
        delay_us: int = 5 * SECOND_US,
        window_us: int = 10 * SECOND_US,
        max_category: int = 5,
    ):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.emit = emit
        self.delay_us = delay_us
        self.window_us = window_us
        self.max_category = max_category
        self._state = StateFolder(spark, self.state_dir)

    # -- state ---------------------------------------------------------------

    def committed_batch(self) -> int | None:
        last = self._state.committed()
        return None if last is None else last[0]

    def _load(self) -> tuple[int | None, int | None, DataFrame, str]:
        """(batch id, largest event time, open windows, folder) of the newest committed state."""
        last = self._state.committed()
        if last is None:
            return None, None, self.spark.createDataFrame([], STATE_SCHEMA), ""
        folder, _, max_text = last[1].partition("\n")
        open_windows = self.spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/open")
        return last[0], (int(max_text) if max_text.strip() else None), open_windows, folder

    # -- one batch -------------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        committed, prev_max, open_windows, previous = self._load()
        if committed is not None and batch_id <= committed:
            return
        batch = batch.persist()
        try:
            self._count(batch, batch_id, prev_max, open_windows, previous)
        finally:
            batch.unpersist()

    def _count(
        self, batch: DataFrame, batch_id: int, prev_max: int | None, open_windows: DataFrame, previous: str
    ) -> None:
        """Count one batch against the carried state, emit closed windows, commit."""
        span = batch.agg(F.min(ntz_to_micros("ts")).alias("lo"), F.max(ntz_to_micros("ts")).alias("hi")).first()
        batch_max = span["hi"]
        timed = behavior_windows(batch, self.window_us).withColumn("_arr_us", ntz_to_micros("arrived_at"))
        kept = timed.where(category_filter(self.max_category))
        if prev_max is not None:
            # Windows the earlier batches already closed take no more rows.
            kept = kept.where(F.col("_we_us") > F.lit(prev_max - self.delay_us))
        span_windows = 0 if span["lo"] is None else (span["hi"] - span["lo"]) // self.window_us + 2
        closes = window_close_arrivals(
            timed, self.delay_us, self.window_us, shuffle_partitions(self.spark), span_windows
        )
        on_time = late_by_window_close(kept, closes, self.window_us, span_windows).where(~F.col("_late"))
        counted = on_time.groupBy(*BEHAVIOR_KEYS, "_ws_us", "_we_us").agg(F.count(F.lit(1)).alias("cnt"))
        merged = (
            open_windows.unionByName(counted)
            .groupBy(*BEHAVIOR_KEYS, "_ws_us", "_we_us")
            .agg(F.sum("cnt").cast("bigint").alias("cnt"))
        )

        candidates = [v for v in (prev_max, batch_max) if v is not None]
        new_max = max(candidates) if candidates else None

        folder = self._state.fresh(f"batch-{batch_id:012d}")
        merged.write.parquet(f"{folder}/merged")
        merged = self.spark.read.schema(STATE_SCHEMA).parquet(f"{folder}/merged")
        if new_max is None:
            closed = merged.where(F.lit(False))
            still_open = merged
        else:
            bound = F.lit(new_max - self.delay_us)
            closed = merged.where(F.col("_we_us") <= bound)
            still_open = merged.where(F.col("_we_us") > bound)
        still_open.write.parquet(f"{folder}/open")
        self.emit(
            closed.select(
                *BEHAVIOR_KEYS,
                micros_to_ntz(F.col("_ws_us")).alias("window_start"),
                micros_to_ntz(F.col("_we_us")).alias("window_end"),
                "cnt",
            ),
            batch_id,
        )
        self._state.commit(batch_id, f"{folder}\n{'' if new_max is None else new_max}")
        # Keep the new state and the one a replay of this batch would start
        # from; other state this run made goes, earlier runs' state stays.
        self._state.forget_except({folder, previous})


def print_rows(rows: DataFrame, batch_id: int) -> int:
    """Print every emitted row where it is, in the executors' output; returns how many."""
    printed = rows.sparkSession.sparkContext.accumulator(0)

    def show(partition) -> None:
        for row in partition:
            print(f"batch {batch_id}:", *row, sep="\t", flush=True)
            printed.add(1)

    rows.foreachPartition(show)
    return printed.value
