"""Joining rows among which one key may be very frequent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.runtime import fits_broadcast


def skew_aware_join(
    rows: DataFrame, per_key: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate by the same key, in such a way that hot keys are split.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle, and an
    aggregate is already partitioned by its key. Rebalancing it, the smaller side, restores that.
    """
    return rows.join(per_key.hint("rebalance"), list(key), how)


def join_by_symbol(bars: DataFrame, per_symbol: DataFrame, n_tasks: int) -> DataFrame:
    """Join ``bars`` to an aggregate that lies in ``n_tasks`` partitions by symbol, and leave them in those.

    The bars are shuffled once. If the aggregate is small, only those that match it are.
    """
    if fits_broadcast(per_symbol):
        return bars.join(per_symbol, "symbol").repartition(n_tasks, "symbol")
    return bars.repartition(n_tasks, "symbol").join(per_symbol, "symbol")
