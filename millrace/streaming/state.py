"""Epoch-partitioned tables for exactly-once ``foreachBatch`` sinks.

A micro-batch writes each of its outputs to a folder of its own, replacing it
whole, and then a commit marker. Readers see committed epochs only. When a stream
restarts and replays an epoch, the replay overwrites the epoch's own partial
output, so nothing is lost or counted twice.

Small batches would leave ever more folders. So whenever :data:`MERGED` epochs in a
row are complete, their rows are written once more as one folder of the next level,
and as many of those make one of the level above. A row is thus rewritten a few
times in all, and few folders are in use. The folders of merged epochs are written
over by later ones, no sooner than as many epochs afterwards, which leaves readers
time to finish.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import read_or_none, write_batch

MERGED = 16
#: Folder numbers set aside for each level; a level uses twice :data:`MERGED` of them in turn.
LEVEL_FOLDERS = 1000


class EpochTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: dict[str, list[str] | None] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @staticmethod
    def _folder(first: int, level: int = 0) -> int:
        """Number of the folder for the epochs from ``first`` on that one of ``level`` holds."""
        return level * LEVEL_FOLDERS + first // MERGED**level % (2 * MERGED)

    def epoch_path(self, name: str, epoch: int) -> str:
        """Where an epoch writes its rows of ``name``."""
        return f"{self.path(name)}/batch_id={self._folder(int(epoch))}"

    def _markers(self) -> list[dict]:
        """All commit markers: the first and last epoch of a folder, and the largest keys so far."""
        df = read_or_none(self.spark, self.path("commits"))
        return [] if df is None or "batch_id" not in df.columns else [r.asDict() for r in df.collect()]

    def folders(self, exclude: int | None = None) -> list[int]:
        """Folders that hold the committed epochs, each epoch once, without the epoch ``exclude``."""
        marks = self._markers()
        return sorted(
            m["batch_id"] for m in marks
            if not m["first"] == m["last"] == exclude
            and not any(o["first"] <= m["first"] and m["last"] <= o["last"] and o["batch_id"] > m["batch_id"] for o in marks)
        )

    def read(self, name: str, exclude: int | None = None, schema=None) -> DataFrame | None:
        """Rows of ``name`` from committed epochs (optionally leaving one out)."""
        return self._read(name, self.folders(exclude), schema)

    def _read(self, name: str, folders: list[int], schema=None) -> DataFrame | None:
        df = read_or_none(self.spark, self.path(name), schema)
        if df is None or not folders:
            return None
        return df.filter(F.col("batch_id").isin(folders)).drop("batch_id")

    def write(self, name: str, df: DataFrame, epoch: int, partition_by: list[str] | None = None) -> None:
        self._written[name] = partition_by
        write_batch(df, self.path(name), self._folder(int(epoch)), partition_by)

    def _mark(self, first: int, last: int, level: int, maxes: dict[str, int]) -> None:
        names = sorted(maxes)
        schema = ", ".join(["first long", "last long", *[f"{n} long" for n in names]])
        marker = self.spark.createDataFrame([(first, last, *[int(maxes[n]) for n in names])], schema)
        write_batch(marker, self.path("commits"), self._folder(first, level))

    def _merge(self, epoch: int) -> None:
        """Merge the epochs before ``epoch`` where they complete a folder of a higher level."""
        for level in itertools.count(1):
            if not epoch or epoch % MERGED**level:
                return
            first, marks = epoch - MERGED**level, self._markers()
            if any(m["first"] == first and m["last"] == epoch - 1 for m in marks):
                continue  # a replay finds it done
            parts = [m for m in marks if m["batch_id"] // LEVEL_FOLDERS == level - 1 and first <= m["first"] < epoch]
            for name, partition_by in self._written.items():
                rows = self._read(name, [m["batch_id"] for m in parts])
                if rows is not None:
                    rows = rows.hint("rebalance", *partition_by or [])
                    write_batch(rows, self.path(name), self._folder(first, level), partition_by)
            if parts:
                keys = parts[0].keys() - {"first", "last", "batch_id"}
                self._mark(first, epoch - 1, level, {k: max(m[k] for m in parts) for k in keys})

    def commit(self, epoch: int, **maxes: int) -> None:
        """Mark the epoch done; ``maxes`` records largest keys for later epochs.

        Earlier epochs are merged first: if that is stopped, the replay does it again.
        """
        self._merge(int(epoch))
        self._mark(int(epoch), int(epoch), 0, maxes)

    def last_key(self, column: str, exclude: int | None = None) -> int:
        """Largest value of ``column`` recorded by committed epochs (0 if none)."""
        return max((m.get(column) or 0 for m in self._markers() if not m["first"] == m["last"] == exclude), default=0)
