"""Helpers for materializing DataFrames, assigning global row ids and joining results to documents."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from barlab.functions.formulas import with_columns
from barlab.llm.columns import (
    TEXT_OR_EMPTY,
    numeric_array_literal,
    named_struct,
    temp_column_name,
)
from barlab.runtime import new_temp_path

# Composite join and sort key that handles null and duplicate ids. Sorts by id (nulls last), then by
# text hash. Rows with the same id and text hash are treated as the same document.
DOCUMENT_KEY = named_struct(
    no_id="doc_id IS NULL",
    doc_id="CAST(doc_id AS BIGINT)",
    text_hash=f"xxhash64({TEXT_OR_EMPTY})",
)

MAX_BROADCAST_ROWS = 200_000


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared temp storage and read it back, giving the planner accurate size statistics."""
    path = new_temp_path(df.sparkSession, label)
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``MAX_BROADCAST_ROWS``. Assumes fixed-width rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def with_ordered_id(df: DataFrame, id_col: str, *order_by: str) -> DataFrame:
    """Add a unique, non-consecutive id that increases with ``order_by``. Each task sorts one range partition."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        with_columns(sorted_df, **{id_col: "monotonically_increasing_id()"}), "ranked"
    )


def with_row_index(df: DataFrame, index_col: str, *order_by: str) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``. Collects only per-partition counts."""
    # monotonically_increasing_id() stores the partition id in the upper bits and the row number in the lower 33.
    ranked_df = with_ordered_id(df, index_col, *order_by)
    partition_expr = f"int(shiftright({index_col}, 33))"
    counts = dict(ranked_df.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    offset_expr = f"{numeric_array_literal(offsets, 'bigint')}[{partition_expr}]"
    return with_columns(
        ranked_df, **{index_col: f"{offset_expr} + ({index_col} & {2**33 - 1})"}
    )


def join_document_results(
    docs: DataFrame, results_df: DataFrame, output_col: str
) -> DataFrame:
    """Left-join ``results_df`` on its ``document`` key as the struct ``output_col``, null where unmatched."""
    join_key = temp_column_name()
    result_struct = struct(
        *(column for column in results_df.columns if column != "document")
    )
    keyed_df = results_df.select(
        col("document").alias(join_key), result_struct.alias(output_col)
    )
    return (
        docs.withColumn(join_key, expr(DOCUMENT_KEY))
        .join(keyed_df, join_key, "left")
        .drop(join_key)
    )
