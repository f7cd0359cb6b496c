"""Where jobs keep the tables they write.

Jobs that maintain tables (the fact, the mart, the raw table after erasure,
histories) write them under a shared folder that every executor can reach.
The folder is the session's ``spark.checkpoint.dir``. On a local master with
no such setting a private temporary folder is created and registered as the
checkpoint directory; on a cluster the setting is required, because a
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Private folders made for local sessions that have no checkpoint setting.
_LOCAL_ROOTS: dict[int, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering one on a local master if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or _LOCAL_ROOTS.get(id(sc))
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = _LOCAL_ROOTS.setdefault(id(sc), tempfile.mkdtemp(prefix="regflow-ckpt-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/regflow/{job}-{uuid.uuid4().hex[:12]}"
