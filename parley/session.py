"""Spark session settings for running the jobs, and the shared scratch folder.

On a cluster the session comes from the platform; ``build_session`` is for
local runs and tests. Jobs that must write intermediate tables put them below
the folder named by ``spark.checkpoint.dir``, which a cluster sets to shared
storage that survives the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session tuned for small local runs: few shuffle partitions, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName("parley")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, from the session's settings.

    A session that runs in one process may leave it unset and gets a temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        root = tempfile.mkdtemp(prefix="parley-checkpoints-")
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: point it at shared storage before running jobs that write"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run's tables."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, for plans that read it several times.

    With a shared checkpoint folder set, the rows are written there (a
    reliable checkpoint, so losing an executor loses nothing and the lineage
    is cut). Without one, the rows are persisted to memory and disk, and a
    lost block is recomputed from the lineage.
    """
    sc = df.sparkSession.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
