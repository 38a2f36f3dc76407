"""Where jobs write their tables, models and streaming checkpoints.

Jobs write into the shared folder named by the session's checkpoint directory
(``spark.checkpoint.dir``), so that every executor and a restarted driver see
the same files. Each run takes a fresh sub-folder and never removes anything.
When the setting is absent and Spark runs in local mode (tests, a laptop), a
fresh folder is made and registered as the checkpoint directory; on a cluster a
missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="panelcast-")
    sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/panelcast/{name}-{uuid.uuid4().hex[:12]}"
