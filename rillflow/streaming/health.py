"""What running streams read and drop, told while they run."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQueryListener


class StreamHealth(StreamingQueryListener):
    """Counts, by stream name, the rows read and those dropped behind the watermark.

    ``report`` gets ``(name, batch, rows read, rows dropped)`` of each batch that
    did something, for a log or a gauge.  Add it with
    ``spark.streams.addListener``.  Spark groups rows before it looks at the
    watermark, so late rows with equal grouping columns in one task count once.
    """

    def __init__(self, report: Callable[[str, int, int, int], None] | None = None):
        self.read: Counter[str] = Counter()
        self.dropped: Counter[str] = Counter()
        self.report = report

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        name = progress.name or str(progress.id)
        dropped = sum(state.numRowsDroppedByWatermark for state in progress.stateOperators)
        self.read[name] += progress.numInputRows
        self.dropped[name] += dropped
        if self.report and (progress.numInputRows or dropped):
            self.report(name, progress.batchId, progress.numInputRows, dropped)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
