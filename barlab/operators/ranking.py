"""Ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.runtime import broadcast_if_small, checkpoint


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit
    within each partition before the shuffle, so group size does not matter.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return with_columns(df, place=rank_expr).filter(f"place <= {n:d}")


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1).drop("place")


def range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort rows into range partitions of similar size, with the partition ID in ``slice``.

    ``serial`` is consecutive within a partition. Range boundaries are sampled and could change on
    recomputation, so the result is checkpointed.
    """
    partitioned = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    numbered = with_columns(
        partitioned,
        slice="spark_partition_id()",
        serial="monotonically_increasing_id()",
    )
    return checkpoint(numbered)


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's exact 0-based ``position`` in its group, and the ``group_size``.

    A group can span many partitions; only their row counts are combined in one task. ``order_cols``
    should end in a unique column, so that even heavily skewed values are split across partitions.
    """
    partitioned = range_partition(df, [*group_cols, *order_cols])
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets = project(
        aggregate_by(
            partitioned,
            [*group_cols, "slice"],
            n_rows="count(*)",
            first_serial="min(serial)",
        ),
        *group_cols,
        "slice",
        shift=f"sum(n_rows) OVER ({partition_clause} ORDER BY slice) - n_rows - first_serial",
        group_size=f"sum(n_rows) OVER ({partition_clause})",
    )
    rows_with_offsets = partitioned.join(
        broadcast_if_small(offsets), [*group_cols, "slice"]
    )
    return project(
        rows_with_offsets, *df.columns, "group_size", position="serial + shift"
    )
