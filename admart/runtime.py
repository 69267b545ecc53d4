"""Where jobs keep the tables they write, and session settings they rely on.

Tables written by the jobs, and checkpoints that cut long lineages, live in
the shared folder the cluster names in ``spark.checkpoint.dir``. A local
session without that setting gets a fresh scratch folder, so tests and
single-machine runs work out of the box; a cluster session without it is an
error, because a machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_SUBDIR = "admart-warehouse"


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a scratch folder only on a local master.

    Spark checkpoints go to a per-application subfolder of it, while written
    tables sit at stable paths under it so that a rerun replaces them.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="admart-")
        sc.setCheckpointDir(_LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables derived from the input tables in ``source_dir``.

    Each input folder gets its own warehouse, so tables built from different
    inputs never mix.
    """
    digest = hashlib.sha1(os.path.abspath(source_dir).encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{WAREHOUSE_SUBDIR}/{digest}"


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{warehouse_dir(spark, source_dir)}/{name}"
