"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs that write tables (sinks, checkpoints, lineage cuts) put them under the
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read from
the session; a private folder is only created when it is unset on a local
master, which is the situation of unit tests and laptop runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "bombsight", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Local session with AQE on, the UI off and UTC time."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the checkpoint folder of the session (``spark.checkpoint.dir``).  Only
    on a local master, where every task sees the same disk, is a private folder
    created and registered when the setting is missing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="bombsight-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a fresh folder and read back: computed once, safe from lost executors."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return checkpoint_root(spark).rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself and no longer reads."""
    files, place = file_system(spark, path)
    files.delete(place, True)
