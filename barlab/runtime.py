"""Runtime helpers for shared temporary storage, caching, partition sizing and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SMALL_PARTITION_BYTES = 4 * 2**20
ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Rows are much larger in a sort than in Parquet, so limit file bytes per task to this fraction of the advisory size.
SORT_MEMORY_FRACTION = 1 / 8
# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 128 * 2**10
# An estimated task count above this means the planner has no usable size statistics.
MAX_TASKS = 200_000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may do without one, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="barlab-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_small_input(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores before compute-intensive work.

    Scans and adaptive query execution (AQE) size partitions by bytes, which would leave most cores idle.
    A large input already has enough partitions and is returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, key)
        if _estimate_size_bytes(rows) < parallelism * SMALL_PARTITION_BYTES
        else rows
    )


def estimate_task_count(*dfs: DataFrame, copies: int = 1) -> int:
    """Estimate the tasks needed to sort ``dfs``, replicated ``copies`` times, in memory. Triggers no job.

    AQE uses the compressed shuffle size and never adds partitions, so its tasks can exceed their memory.
    This estimate scales with the source tables, keeping the data per task bounded.
    """
    spark = dfs[0].sparkSession
    # Measure the leaf relations, because Spark estimates a join's size as the product of its inputs.
    plan_leaves = (df._jdf.queryExecution().analyzed().collectLeaves() for df in dfs)
    input_bytes = sum(
        {
            leaves.apply(i).stats().sizeInBytes()
            for leaves in plan_leaves
            for i in range(leaves.size())
        }
    )
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(ADVISORY_SIZE_SETTING)
        )
    )
    required_tasks = math.ceil(
        input_bytes * copies / (advisory_bytes * SORT_MEMORY_FRACTION)
    )
    if required_tasks > MAX_TASKS:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        required_tasks,
        min(spark.sparkContext.defaultParallelism, input_bytes // MIN_TASK_BYTES),
        2,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(rows) <= threshold


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(rows: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast hint if ``rows`` has at most ``max_rows`` records; otherwise return it unchanged.

    Intended for narrow aggregates of large tables, whose size the planner overestimates.
    """
    head = rows.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(head, rows.schema))


def create_local_df(
    spark: SparkSession, records: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a local relation with known size statistics from a few records, such as model weights."""
    struct_type = StructType.fromDDL(schema)
    record_dicts = [dict(zip(struct_type.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
