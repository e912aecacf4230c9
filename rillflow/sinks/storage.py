"""Append-only state files on the cluster's shared file system.

Sinks and stateful operators keep small state (commit markers, snapshot
folders) under the checkpoint folder or a table location.  Nothing there is
overwritten: every attempt writes under a fresh name, a batch becomes visible
through a commit marker named by its batch id, and readers take the newest
marker.  Only files and folders made by the same object in the same run are
ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER_PREFIX = "_commit-"
# Markers that a restart may read: the newest and those a replay starts from.
KEPT_MARKERS = 3


class StateFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []
        self._markers: list[str] = []

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def fresh(self, name: str) -> str:
        """A new, unused path under the root for one attempt's files."""
        path = f"{self.root}/{name}-{uuid.uuid4().hex}"
        self._made.append(path)
        return path

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def commit(self, batch_id: int, text: str) -> bool:
        """Create the marker of ``batch_id`` holding ``text``; False if it already exists."""
        marker = f"{self.root}/{MARKER_PREFIX}{batch_id:012d}"
        fs, final = self._fs(marker)
        if fs.exists(final):
            return False
        tmp_path = self.fresh(f"_pending-{batch_id:012d}")
        _, tmp = self._fs(tmp_path)
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text, "utf-8"))
        finally:
            out.close()
        if not fs.rename(tmp, final):
            fs.delete(tmp, False)
            return False
        self._markers.append(marker)
        return True

    def committed(self, before: int | None = None) -> tuple[int, str] | None:
        """Newest ``(batch_id, text)`` marker, optionally only below ``before``."""
        fs, root = self._fs(self.root)
        if not fs.exists(root):
            return None
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(MARKER_PREFIX):
                batch = int(name[len(MARKER_PREFIX) :])
                if before is None or batch < before:
                    ids.append(batch)
        if not ids:
            return None
        newest = max(ids)
        marker = f"{self.root}/{MARKER_PREFIX}{newest:012d}"
        fs, p = self._fs(marker)
        stream = fs.open(p)
        try:
            data = bytearray()
            buf = self.spark._jvm.java.io.ByteArrayOutputStream()
            self.spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 4096, False)
            data.extend(buf.toByteArray())
        finally:
            stream.close()
        return newest, bytes(data).decode("utf-8")

    def forget_except(self, keep: set[str]) -> None:
        """Delete paths this object made in this run, except ``keep`` and its newest markers."""
        for marker in self._markers[:-KEPT_MARKERS]:
            fs, p = self._fs(marker)
            fs.delete(p, False)
        self._markers = self._markers[-KEPT_MARKERS:]
        remaining = []
        for path in self._made:
            if path in keep:
                remaining.append(path)
                continue
            fs, p = self._fs(path)
            if fs.exists(p):
                fs.delete(p, True)
        self._made = remaining
