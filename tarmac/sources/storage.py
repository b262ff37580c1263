"""Where jobs keep intermediate and output tables.

On a cluster, lineage is cut by writing to the shared folder named by the
session's ``spark.checkpoint.dir`` -- never to a machine-local temporary
folder.  These helpers read that setting from the running session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When the session names none, a single-machine (``local``) session gets a
    fresh folder of its own; on a cluster that is an error, since a
    machine-local folder is not shared by the executors."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
            root = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/tarmac-{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used for small fitted tables (dictionaries, statistics) that later steps
    read several times, so every reader sees exactly the same rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
