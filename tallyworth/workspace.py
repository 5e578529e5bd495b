"""Helpers for fault-tolerant intermediate storage, partition sizing and concurrent Spark actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK = 500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    The directory must be accessible from every executor. Only a local session may leave it unset,
    in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyworth-")
    if (
        current_dir is None
        or urlparse(checkpoint_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize `df` as Parquet so the query planner has accurate size statistics.

    If a table of keys turns out to be small, Spark can broadcast it instead of shuffling the other
    side of the join. Unlike a checkpoint, Parquet also supports column and partition pruning.
    """
    path = new_folder(df.sparkSession, "table")
    df.write.partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize `df` with a unique row ID for use as a sort tiebreaker.

    The IDs are persisted, so they remain stable when a downstream task is retried.
    """
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions.

    Use this to explicitly repartition compute-heavy stages with small inputs, whose partitions
    adaptive query execution (AQE) would otherwise coalesce.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(*dfs: DataFrame, per_task: int | None = None) -> int:
    """Return a partition count targeting `per_task` rows each, with at least one per core.

    AQE sizes tasks by compressed bytes and never adds partitions, so it does not bound a stage's
    memory usage. This function counts every DataFrame, so the inputs should be cheap to scan.
    """
    total_rows = sum(df.count() for df in dfs)
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(total_rows / (per_task or ROWS_PER_TASK)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets a small write use the cores that a large one leaves idle. If an action fails, its
    exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
