"""Session helpers: a configured local session, and the shared work folder.

Jobs that store tables or cut lineage write below the folder named by the
session's ``spark.checkpoint.dir``. On a cluster that setting must name a
shared file system; only a local-mode session without it gets a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# The folder that each local application without the setting got, by application id.
_private_roots: dict[str, str] = {}


def local_session(app: str = "reelrank", cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the library expects (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets
    a private folder that it keeps for its lifetime; any other
    session must set it, because executors on other machines cannot see a
    machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on a shared file system")
        app = spark.sparkContext.applicationId
        if app not in _private_roots:
            _private_roots[app] = tempfile.mkdtemp(prefix="reelrank-")
        root = _private_roots[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A folder path below the work root that no earlier run has used."""
    return os.path.join(work_root(spark), name, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    return sorted(f.getPath().getName() for f in found)


def checkpointed(df):
    """``df`` checkpointed (eagerly) to the shared work folder, cutting its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
