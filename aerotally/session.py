"""Session-level helpers shared by the jobs: the shared scratch folder and
size-checked broadcast joins."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Rows that one task sorts or groups.
ROWS_PER_TASK = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    The setting (or a folder already given to ``setCheckpointDir``) is used
    as it is.  On a cluster one of them must be present: a machine-local
    folder would not survive the loss of an executor.  In local mode, where
    the machine is the whole cluster, a fresh temporary folder is taken when
    neither is set, and it becomes the session's checkpoint folder.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir(d) checkpoints into d/<application folder>.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="aerotally-")
    sc.setCheckpointDir(path)
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return the
    shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism
    when the setting is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return int(value)
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def row_tasks(rows: DataFrame) -> int:
    """Tasks for sorting or grouping ``rows``: the session's shuffle partition
    count, or more where that many would get too much."""
    return max(shuffle_partitions(rows.sparkSession), math.ceil(rows.count() / ROWS_PER_TASK))


def fresh_path(root: str, name: str) -> str:
    """A path under ``root`` that no earlier run has used."""
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when a count
    proves it has at most ``max_rows`` rows; otherwise a shuffle join (with
    adaptive skew splitting) does the work."""
    n = small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
