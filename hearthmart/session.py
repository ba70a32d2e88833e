"""Where jobs put their working data.

Jobs that materialise intermediate results or build a scratch warehouse write under the shared
folder the cluster names in ``spark.checkpoint.dir``. It is read from the session and is only set
here when it is missing on a local (single-machine) session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, configuring a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return str(root)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="hearthmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return str(sc.getCheckpointDir() or configured)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/hearthmart/{purpose}-{uuid.uuid4().hex[:12]}"
