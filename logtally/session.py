"""Where jobs keep intermediate and output data.

Jobs that write (checkpoints, exports, report folders) need storage that every
executor can reach and that survives the loss of an executor. That is the
shared folder named by ``spark.checkpoint.dir`` (or set with
``SparkContext.setCheckpointDir``); this module reads it from the session. Only
a local-mode session without such a folder gets a fresh folder on this machine,
because there every executor runs in the same process.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class StorageNotConfigured(RuntimeError):
    """Raised when a job needs shared storage but the session names none."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Also makes sure DataFrame.checkpoint() writes below it.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="logtally-")
    if not root:
        raise StorageNotConfigured(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach"
        )
    root = root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/rdd")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder below the shared root for one job run."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the shared root before it is used."""
    shared_root(spark)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def child_folders(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names of the entries directly below ``path``, each with whether it holds
    a ``_SUCCESS`` marker (a completed Spark write). Empty when ``path`` is absent."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        child = status.getPath()
        out.append((child.getName(), bool(fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")))))
    return out
