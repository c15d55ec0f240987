"""Where jobs keep their stored tables and intermediate results.

Stored tables, checkpoints and reports live under the shared folder the
cluster names in `spark.checkpoint.dir`, so every executor sees them and they
outlive a lost executor. Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the running context or `spark.checkpoint.dir`. When neither is
    set and Spark runs in local mode, a new folder is made and registered;
    on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        configured = tempfile.mkdtemp(prefix="martkit-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    return join(base, "martkit", f"{name}-{uuid.uuid4().hex[:12]}")


def join(base: str, *parts: str) -> str:
    """Join path parts, keeping URI schemes such as file:/ or hdfs://."""
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, asked of the file system that holds it
    (local, HDFS, object store) through Hadoop's FileSystem API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One input table stored as `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(join(data_dir, f"{table}.parquet"))
