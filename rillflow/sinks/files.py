"""Data files that appear only when complete, once per micro-batch.

Spark writes a batch into a fresh hidden folder.  One rename then claims the
batch, and its files move from there into the output folder.  A batch that is
replayed after a crash finds the claim and only moves what is left of it, so two
attempts never mix, however they split the rows.  File names hold the stream's
id and the batch number: a stream on a fresh checkpoint adds to what earlier
ones wrote.  Renames are metadata operations on the driver; rows never pass
through it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rillflow.session import stream_id

# Zoneless times as ``yyyy-MM-dd HH:mm:ss.SSS``; null fields are written.
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "ignoreNullFields": "false",
}
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}


class BatchFiles:
    """``foreachBatch`` function that adds each batch's rows to ``output`` as files.

    ``num_files`` joins a batch into that many files; by default every task
    writes its own.  ``partitioned_by`` names the columns whose values become
    folders.  Only folders made by the same object are deleted.
    """

    def __init__(
        self,
        output: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        num_files: int | None = None,
        partitioned_by: Sequence[str] = (),
    ):
        self.output = output.rstrip("/")
        self.file_format = file_format
        self.options = options or {}
        self.num_files = num_files
        self.partitioned_by = partitioned_by
        self.written: set[str] = set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write(batch, batch_id)

    def write(self, batch: DataFrame, batch_id: int) -> int:
        """Publish one batch; returns the number of files published now."""
        spark = batch.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.output).getFileSystem(spark._jsc.hadoopConfiguration())
        name = f"{stream_id(spark)}-{batch_id:08d}"
        claim = path(f"{self.output}/_staging/{name}")
        made = not fs.exists(claim)
        if made:
            if self.published(spark, name):
                return 0
            attempt = f"{self.output}/_staging/_{name}-{uuid.uuid4().hex}"
            rows = batch.repartition(self.num_files) if self.num_files else batch
            rows.write.format(self.file_format).options(**self.options).partitionBy(*self.partitioned_by).save(attempt)
            if not fs.rename(path(attempt), claim):
                raise OSError(f"could not claim batch {name} under {self.output}")
        moved = self._move(spark, fs, claim, name)
        if made:
            # Made above, in this call; a claim that an earlier run left stays, without files.
            fs.delete(claim, True)
        self.written.add(name)
        return moved

    def published(self, spark, name: str) -> bool:
        """Whether files of a batch lie in the output; only a stream's first batch in a run can be a replay."""
        stream = name.rpartition("-")[0]
        if name not in self.written and any(w.rpartition("-")[0] == stream for w in self.written):
            return False
        path = spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.output).getFileSystem(spark._jsc.hadoopConfiguration())
        return bool(fs.globStatus(path(f"{self.output}/{'*/' * len(self.partitioned_by)}part-{name}-*")))

    def _move(self, spark, fs, claim, name: str) -> int:
        path = spark._jvm.org.apache.hadoop.fs.Path
        base = claim.toUri().getPath()
        files = fs.listFiles(claim, True)
        found = []
        while files.hasNext():
            found.append(files.next().getPath())
        number = 0
        for source in sorted(found, key=lambda f: f.toUri().getPath()):
            if not source.getName().startswith("part-"):
                continue
            folder = source.getParent().toUri().getPath()[len(base) :].strip("/")
            _, task, rest = source.getName().split("-", 2)
            target = path("/".join(filter(None, (self.output, folder, f"part-{name}-{task}{rest[rest.index('.'):]}"))))
            fs.mkdirs(target.getParent())
            if not fs.rename(source, target):
                raise OSError(f"could not publish {source} as {target}")
            number += 1
        return number


def json_files(output: str, num_files: int = 1) -> BatchFiles:
    """Adds each batch to ``output`` as JSON lines."""
    return BatchFiles(output, "json", JSON_WRITE_OPTIONS, num_files)


def parquet_files(output: str, partitioned_by: Sequence[str] = ()) -> BatchFiles:
    """Adds each batch to ``output`` as zstd Parquet."""
    return BatchFiles(output, "parquet", PARQUET_WRITE_OPTIONS, partitioned_by=partitioned_by)
