"""Session helpers: the shared working folder and fresh output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go there.  When the setting is
    missing on a local master a fresh temporary folder is created and used;
    on a cluster a missing setting is an error, since a machine-local folder
    would not be visible to the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="imageframe-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/imageframe/{label}-{uuid.uuid4().hex[:12]}"
