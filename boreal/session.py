"""Session helpers: checkpoint location for iterative and resumable jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage and is only read here. When it is unset
    and Spark runs in local mode (a single machine, as in tests), a fresh folder is made and
    set on the session; on a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        if not (sc.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for this job")
        d = tempfile.mkdtemp(prefix="boreal-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; any other trouble with the storage raises."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint to the shared checkpoint folder, bounding the lineage of
    iterative jobs so that a lost executor never forces a replay of every round."""
    checkpoint_dir(df.sparkSession)
    # persisted while checkpointing: writing the checkpoint reuses the computed partitions
    # instead of evaluating the plan a second time
    df = df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
