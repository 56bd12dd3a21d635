"""Session helpers: shared work folders and file-system checks.

Jobs that write tables or streaming checkpoints put them under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that every executor
sees them and lost executors do not lose state.  Only when that setting is
absent on a local master (tests, a laptop) is a private temporary folder
made and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def path_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host of its file system, for readers and writers other than Spark's."""
    fs, hpath = _hadoop_path(spark, path)
    uri = fs.makeQualified(hpath).toString()
    return f"file://{uri[5:]}" if uri.startswith("file:/") and not uri.startswith("file://") else uri


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made earlier in this run."""
    fs, hpath = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a folder set with
    ``setCheckpointDir``).  On a local master with neither set, a new
    temporary folder is made and registered; on a cluster the setting is
    required, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="moteflow-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/moteflow-work/{label}-{uuid.uuid4().hex[:12]}"


def utc_session(spark: SparkSession) -> SparkSession:
    """Show and parse timestamps in UTC; event times in this data are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
