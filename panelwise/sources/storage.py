"""Where jobs write: a fresh folder per run under the cluster's shared checkpoint folder.

Tables, quarantines, stream checkpoints and lineage checkpoints all live under
the folder the session names in ``spark.checkpoint.dir``, which a cluster
points at shared storage.  Only a local session without that setting gets a
private temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions if missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage so "
                "written tables and checkpoints survive the loss of an executor")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelwise-"))
        root = sc.getCheckpointDir()
    return root


def new_location(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for the outputs of one run of ``job``."""
    base = checkpoint_root(spark)
    return _join(base, "panelwise", job, uuid.uuid4().hex)


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def subpath(base: str, *parts: str) -> str:
    """Join path parts for local or URI-style (``hdfs://``, ``s3a://``) folders."""
    return _join(base, *parts)


def _plain(path: str) -> str:
    if path.startswith("file:"):
        path = urlparse(path).path
    return path.rstrip("/")


def reads_from(df: DataFrame, location: str) -> bool:
    """True when the plan of ``df`` reads any file at or below ``location``."""
    target = _plain(location)
    return any(_plain(p) == target or _plain(p).startswith(target + "/")
               for p in df.inputFiles())


def pin(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Needed where later steps must see exactly the same rows and row order as
    were numbered, even if a task is recomputed after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
