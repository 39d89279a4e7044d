"""A keyed table that streaming jobs upsert into, exactly once per micro-batch.

Structured Streaming hands each micro-batch to ``foreachBatch`` at least once;
after a restart the last batch may be replayed with the same id and the same
rows.  ``UpsertTable.write_batch`` makes that idempotent without deleting
anything: the batch's rows go to a folder of their own attempt, and a commit
marker for the batch id is written only if no earlier attempt committed.
Readers see only committed attempts and, per key, the row of the latest
batch, so the table holds the newest value of every key.  A table with a ``merge``
function combines the rows of a key over all batches instead, so that sums and
latest reports need no state in the stream.

``compact`` writes the current table as a snapshot that covers every batch
committed so far; readers then take the newest committed snapshot plus only
the later batches (pruned on the ``batch_id`` partition column), so reads
stay proportional to the table, not to the age of the stream.

Layout under the table folder::

    data/batch_id=<n>/attempt=<uuid>/part-*.parquet   rows of one attempt
    commits/batch_id=<n>/part-*.json                  {"attempt": "<uuid>"}
    snapshots/upto=<n>/attempt=<uuid>/part-*.parquet  the table as of batch n
    snapshot_commits/upto=<n>/part-*.json             {"attempt": "<uuid>"}
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.operators.dedup import keep_latest
from panelwise.sources.storage import subpath

Merge = Callable[[DataFrame], DataFrame]

_COMMIT_SCHEMA = T.StructType([T.StructField("attempt", T.StringType())])


class UpsertTable:
    """A table of ``schema`` keyed by ``keys``, stored under ``path``.

    ``merge`` turns any rows of the table into one row per key.  It must give the same
    result whether rows are merged at once or in parts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 keys: Sequence[str], merge: Merge | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.merge = merge

    @staticmethod
    def _read_if_present(read: Callable[[str], DataFrame], path: str) -> DataFrame | None:
        """The files under ``path``; None if nothing was written there yet.  Other errors are raised."""
        try:
            return read(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _commits_path(self, batch_id: int | None = None) -> str:
        base = subpath(self.path, "commits")
        return base if batch_id is None else subpath(base, f"batch_id={batch_id}")

    def _committed(self, batch_id: int) -> bool:
        marker = self._read_if_present(self.spark.read.schema(_COMMIT_SCHEMA).json, self._commits_path(batch_id))
        return marker is not None and not marker.isEmpty()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch unless it was already committed; without ``merge``, one row per key."""
        if self._committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.merge:
            rows = self.merge(rows)
        rows.write.mode("errorifexists").parquet(
            subpath(self.path, "data", f"batch_id={batch_id}", f"attempt={attempt}"))
        marker = batch.sparkSession.createDataFrame([(attempt,)], _COMMIT_SCHEMA)
        # An interrupted earlier attempt may have left an empty marker folder: append.
        marker.coalesce(1).write.mode("append").json(self._commits_path(batch_id))

    def _committed_parts(self, data_dir: str, commit_dir: str, part: str) -> DataFrame | None:
        stored = T.StructType([*self.schema.fields, T.StructField(part, T.LongType()),
                               T.StructField("attempt", T.StringType())])
        marks = T.StructType([*_COMMIT_SCHEMA.fields, T.StructField(part, T.LongType())])
        data = self._read_if_present(self.spark.read.schema(stored).parquet, subpath(self.path, data_dir))
        commits = self._read_if_present(self.spark.read.schema(marks).json, subpath(self.path, commit_dir))
        if data is None or commits is None:
            return None
        return data.join(commits, [part, "attempt"], "left_semi").drop("attempt")

    def _snapshot_upto(self) -> int | None:
        marks = T.StructType([*_COMMIT_SCHEMA.fields, T.StructField("upto", T.LongType())])
        commits = self._read_if_present(self.spark.read.schema(marks).json, subpath(self.path, "snapshot_commits"))
        if commits is None:
            return None
        row = commits.agg(F.max("upto")).first()
        return None if row is None else row[0]

    def read(self) -> DataFrame:
        """The current table: per key, the merged rows or the row of the latest committed batch."""
        upto = self._snapshot_upto()
        batches = self._committed_parts("data", "commits", "batch_id")
        if batches is not None and upto is not None:
            batches = batches.filter(F.col("batch_id") > upto)
        parts = [] if batches is None else [batches]
        if upto is not None:
            snap = self._committed_parts("snapshots", "snapshot_commits", "upto")
            if snap is not None:
                snap = snap.filter(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
                parts.append(snap)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if self.merge:
            return self.merge(rows.select(*self.schema.fieldNames()))
        newest = keep_latest(rows, self.keys, ["batch_id"])
        return newest.select(*self.schema.fieldNames())

    def compact(self) -> int | None:
        """Write the current table as a snapshot covering every committed batch.

        Returns the last batch id covered, or None when nothing is committed.
        Run it between stream triggers or from a separate job; nothing is deleted.
        """
        batches = self._committed_parts("data", "commits", "batch_id")
        if batches is None:
            return None
        row = batches.agg(F.max("batch_id")).first()
        if row is None or row[0] is None:
            return None
        upto = row[0]
        if self._snapshot_upto() == upto:
            return upto
        attempt = uuid.uuid4().hex
        self.read().write.mode("errorifexists").parquet(
            subpath(self.path, "snapshots", f"upto={upto}", f"attempt={attempt}"))
        marker = self.spark.createDataFrame([(attempt,)], _COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").json(
            subpath(self.path, "snapshot_commits", f"upto={upto}"))
        return upto
