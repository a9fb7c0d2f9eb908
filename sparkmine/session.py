"""Where jobs keep their checkpoints and written tables.

Jobs that must persist output or cut lineage write below the shared folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point
at storage every executor can reach; a machine-local folder would lose data
when an executor dies. Only a local-mode session without the setting gets a
fresh temporary folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage (for example an "
            "object store or HDFS folder) so checkpoints and written tables survive "
            "executor loss"
        )
    root = tempfile.mkdtemp(prefix="sparkmine-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/sparkmine/{name}/{uuid.uuid4().hex}"
