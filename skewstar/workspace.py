"""Where jobs put the tables they write.

Jobs that write output (sinks, streaming checkpoints, lineage cuts) take an
explicit folder.  When the caller gives none, a fresh folder is made under the
cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir`` setting, so that every executor sees it and a retried
task finds what an earlier attempt wrote.  A machine-local temporary folder is
used only when Spark runs in local mode and no checkpoint folder is set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of this session.

    Also makes sure ``DataFrame.checkpoint`` can write there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor "
            "can reach, or pass output folders explicitly"
        )
    root = tempfile.mkdtemp(prefix="skewstar-")
    sc.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run has used, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/skewstar/{job}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))
