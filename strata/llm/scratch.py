"""Tables written once to the cluster's shared folder, and joins that broadcast only what was measured small."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a session on one machine that names none gets a temporary one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return spark.sparkContext.getCheckpointDir()


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table of its own in the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that were running on it, not the work before.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, label))


def write_table(df: DataFrame, label: str) -> str:
    """Write ``df`` to a new folder of its own in the shared folder, and return its path."""
    path = f"{shared_folder(df.sparkSession)}/strata-{uuid.uuid4().hex[:12]}-{label}"
    df.write.parquet(path)
    return path


def remove_table(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`write_table` made in this run and that nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def join_stored(left: DataFrame, right: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join with a stored table of narrow rows: broadcast up to ``BROADCAST_ROWS`` counted rows, else shuffled."""
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)
