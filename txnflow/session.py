"""Session helpers: the shared work folder for intermediate tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder
    is created and registered so local runs work out of the box; on a
    cluster an absent setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for intermediate tables")
    root = tempfile.mkdtemp(prefix="txnflow-work-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
