"""Session-level helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest row count a table may have to be broadcast by ``broadcast_if_small``.
DEFAULT_BROADCAST_ROWS = 1_000_000
#: Rows that a task of :func:`dealt` takes from a large table.
TASK_ROWS = 250_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised data.

    This is the folder that ``spark.checkpoint.dir`` names (or that
    ``SparkContext.setCheckpointDir`` set). Jobs that must write a table
    (landing, exports, models) place it under this folder, so every executor
    can read it back after a loss. A session in one local process may name none;
    it gets a new temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        base = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return base.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the session's shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in the shared folder and read it back.

    For game rows this takes a fraction of a checkpoint's disk, and readers scan only their columns.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dealt(df: DataFrame, *keys: str, rows: int) -> DataFrame:
    """``df`` with equal ``keys`` in one task, and no larger tasks when there are more ``rows``.

    Adaptive execution joins small tasks but does not divide large ones, so a table that
    would fill the session's shuffle partitions beyond ``TASK_ROWS`` gets more of them.
    """
    tasks = -(-rows // TASK_ROWS)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *keys)
    return df.repartition(*keys)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it is small.

    Beyond ``max_rows`` the frame is returned unmarked, and the join falls back
    to a shuffle join that adaptive execution may still turn into a broadcast
    once it has measured the real size.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
