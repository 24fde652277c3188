"""Session conventions shared by every job.

Jobs run with the session time zone set to UTC, because every time rule of the
lakehouse is stated in UTC.  Jobs that write intermediate or output tables put
them under the folder the cluster names in ``spark.checkpoint.dir``; the same
folder backs ``DataFrame.checkpoint()``.  Only when that setting is absent on a
local master (tests, a laptop) is a fresh folder created for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_WORKSPACE_CONF = "carelake.local.workspace"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def workspace(spark: SparkSession) -> str:
    """Shared folder for job tables and checkpoints, read from the session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``) and be
    visible to every executor.  On a local master without the setting, a new
    folder is made and remembered for the rest of the session.

    Batches for Python workers are bounded by bytes from here on, so long texts do
    not add up to more than a worker can hold.
    """
    spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(LOCAL_WORKSPACE_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="carelake-")
        spark.conf.set(LOCAL_WORKSPACE_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "_rdd_checkpoints"))
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the workspace."""
    return f"{workspace(spark)}/{job}/{uuid.uuid4().hex}"
