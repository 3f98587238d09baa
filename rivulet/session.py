"""Where jobs keep the tables and checkpoints they write.

Jobs that write intermediate or output tables, or cut lineage with ``checkpoint()``, put them under the
shared folder the cluster names in ``spark.checkpoint.dir``. The setting is read from the session. Only a
local session without it gets a private temporary folder, so tests and one-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    return value or sc.getConf().get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure ``DataFrame.checkpoint()`` can use it.

    On a cluster the folder must be configured; a machine-local folder would not be visible to other
    executors. A local session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = _configured_dir(spark)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="rivulet-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root; nothing else writes there."""
    return f"{checkpoint_root(spark)}/rivulet/{job}-{uuid.uuid4().hex[:12]}"
