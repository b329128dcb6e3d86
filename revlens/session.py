"""Session helpers: where jobs keep the tables they store between steps."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder that every executor can
    reach.  A local session without the setting gets a fresh folder of its
    own, registered as the checkpoint directory, so that tests and single
    machine runs work unchanged.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored tables"
        )
    root = tempfile.mkdtemp(prefix="revlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the storage root for one job run."""
    return f"{storage_root(spark)}/revlens/{name}-{uuid.uuid4().hex[:12]}"
