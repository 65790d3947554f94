"""Session-level helpers: lineage cuts and size-checked broadcasts.

Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir`` (a shared file system on a cluster), so a lost
executor never forces a recomputation from the raw feed files and
non-deterministic row numbering stays stable.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in rows, that jobs will broadcast to every executor. Lexicons
# and query vectors below it are shipped whole; larger ones are shuffled.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Taken from the context, else from ``spark.checkpoint.dir``. A local-mode
    session (driver and executors in one process) with neither gets a fresh
    folder of its own; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="lexirank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the checkpoint folder and read it back.

    One computation (an RDD checkpoint computes its input twice unless it is
    cached), and later scans of the table prune columns and push filters
    down. The table lives in a fresh sub-folder, so concurrent jobs and
    reruns never overwrite each other.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/lexirank-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def max_broadcast_rows(spark: SparkSession) -> int:
    value = spark.conf.get("lexirank.maxBroadcastRows", None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def small_side(df: DataFrame, limit: int | None = None) -> tuple[DataFrame, bool]:
    """Materialize a lookup table and broadcast it only when its size is proven small.

    The table is checkpointed first, so counting it is cheap and the count is
    the size that will be shipped. Returns the (possibly broadcast-hinted)
    table and whether it is broadcast; above the limit the join is left to
    the planner, which shuffles both sides and splits skewed keys under AQE.
    """
    limit = max_broadcast_rows(df.sparkSession) if limit is None else limit
    materialized = stable(df)
    if materialized.count() <= limit:
        return F.broadcast(materialized), True
    return materialized, False
