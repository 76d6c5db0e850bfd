"""Session helpers: where jobs keep materialised intermediates and written tables.

Jobs never invent a machine-local folder. Intermediate results that must be
cut from their lineage go to the cluster's shared checkpoint folder, named by
the ``spark.checkpoint.dir`` setting of the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: a job that writes must be told
    where. A local-mode session, whose executors share the driver's disk, gets
    a fresh folder of its own when the setting is unset.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} on the session to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="millrace-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/millrace/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a table in the shared folder.

    Used where a result is non-deterministic to recompute (ids assigned by
    position) or where an iterative plan would otherwise grow without bound.
    Writing Parquet computes the plan once (an eager ``checkpoint()`` runs it
    twice), and the files survive the loss of any executor.
    """
    path = work_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
