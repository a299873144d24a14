"""Moving averages of the close. Windows count bars, not days, and start at a symbol's first bar."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from barlab.defaults import MA_WINDOWS
from barlab.functions import indicators
from barlab.functions.formulas import with_columns, project
from barlab.operators.history import OLDEST_FIRST, get_distinct_symbols
from barlab.operators.joins import join_by_symbol
from barlab.runtime import estimate_task_count
from barlab.sources.schemas import BAR_KEY

_BLOCK_SIZE = 20


def with_trailing_sums(
    bars: DataFrame,
    lengths: Sequence[int] = MA_WINDOWS,
    window_spec: str = OLDEST_FIRST,
) -> DataFrame:
    """Add ``sum_N``, the sum of the current close and up to N-1 preceding closes, for each length.

    Spark recomputes a sliding frame for every row, so long sums are built from 20-bar block sums.
    Unlike differencing a cumulative sum, this avoids rounding error from bars outside the frame.
    """
    if not lengths or min(lengths) < 1:
        raise ValueError(f"Window lengths must be positive, not {lengths}")

    def sum_over_frame(oldest: int, newest: int) -> str:
        return f"sum(close) OVER ({window_spec} ROWS BETWEEN {oldest} PRECEDING AND {newest} PRECEDING)"

    sums = {}
    for length in lengths:
        n_blocks, remainder = divmod(length, _BLOCK_SIZE)
        terms = [f"block_{index}" for index in range(n_blocks)]
        if remainder:
            terms.append(
                f"coalesce({sum_over_frame(length - 1, length - remainder)}, 0D)"
            )
        sums[f"sum_{length}"] = " + ".join(terms)
    lagged_blocks = {
        f"block_{index}": f"lag(block_0, {index * _BLOCK_SIZE}, 0D) OVER ({window_spec})"
        for index in range(1, max(lengths) // _BLOCK_SIZE)
    }
    blocks = project(
        with_columns(bars, block_0=sum_over_frame(_BLOCK_SIZE - 1, 0)),
        "*",
        **lagged_blocks,
    )
    return project(blocks, *bars.columns, **sums)


def with_moving_averages(
    bars: DataFrame, lengths: Sequence[int] = MA_WINDOWS
) -> DataFrame:
    """Add ``ma_N`` for each window length, using a single shuffle and sort."""
    partitioned = bars.repartition(estimate_task_count(bars), "symbol")
    numbered = with_columns(partitioned, n_so_far=f"row_number() OVER ({OLDEST_FIRST})")
    return _compute_averages(numbered, lengths).drop("n_so_far")


def compute_ma_indexes(
    bars: DataFrame, lengths: Sequence[int] = MA_WINDOWS
) -> DataFrame:
    """Compute an index for each bar and pair of moving averages: their distance times their sum."""
    indexes = {
        f"ma_index_{short}_{long}": indicators.ma_index(f"ma_{short}", f"ma_{long}")
        for short, long in combinations(sorted(lengths), 2)
    }
    return project(with_moving_averages(bars, lengths), *BAR_KEY, "close", **indexes)


def find_bars_near_changes(
    bars: DataFrame, changes: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Return upserted bars and the existing ``bars`` within the longest window of an upsert.

    ``n_so_far`` is the bar's row number in its symbol's history. ``is_affected`` flags bars whose own
    window contains a change; the rest are included only as lookback input for those windows.
    """
    max_window = max(MA_WINDOWS)
    # Co-partition both sides so the join, union and windows share a single shuffle.
    n_tasks = n_tasks or estimate_task_count(bars, changes)
    upserts = changes.repartition(n_tasks, "symbol")
    combined = join_by_symbol(bars, get_distinct_symbols(upserts), n_tasks).unionByName(
        upserts, True
    )
    # An updated bar sorts immediately before the one it replaces.
    window_spec = f"{OLDEST_FIRST}, change NULLS LAST"
    deduped = with_columns(
        combined, replaced=f"trade_date <=> lag(trade_date) OVER ({window_spec})"
    ).filter("NOT replaced")
    numbered = with_columns(deduped, n_so_far=f"row_number() OVER ({window_spec})")
    change_row_no = "IF(change IS NULL, NULL, n_so_far)"
    flagged = with_columns(
        numbered,
        is_affected=f"n_so_far - max({change_row_no}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) < {max_window}",
        is_needed=f"lead({change_row_no}) IGNORE NULLS OVER ({window_spec}) - n_so_far < {max_window}",
    )
    return flagged.filter("is_affected OR is_needed").drop("replaced", "is_needed")


def restate_averages(
    bars: DataFrame, changes: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Recompute the moving averages affected by upserted bars, tagging each row with its ``change``.

    The result covers the changed bars and any bar whose longest window contains one.
    """
    affected = _compute_averages(
        find_bars_near_changes(bars, changes, n_tasks), MA_WINDOWS
    ).filter("is_affected")
    return with_columns(affected, change="coalesce(change, 'update')").drop(
        "n_so_far", "is_affected"
    )


def _compute_averages(numbered: DataFrame, lengths: Sequence[int]) -> DataFrame:
    averages = {
        f"ma_{length}": f"sum_{length} / least(n_so_far, {length})"
        for length in lengths
    }
    return project(with_trailing_sums(numbered, lengths), *numbered.columns, **averages)
