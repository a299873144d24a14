"""Condensing the bars before a prediction date into the one row that its features are made of.

The *lookback* of a date is the 365 days before it. A *summary* of it has these columns:

- ``symbol``, ``pred_date``, ``n_bars`` and the ``last_date`` of those bars;
- ``close`` and each ``ma_N`` at the last bar and, as ``_back1`` and ``_back2``, at the two before;
- ``volume`` and ``volume_back1``;
- ``max_close`` of the whole lookback;
- ``avg_volume_20``, ``max_close_20`` and ``min_close_20`` of its last 20 bars.

Nothing in it, not even a long average two bars back, sees a bar outside the lookback. Values of bars
that the lookback is too short to have are meaningless. They are not null, because the null checks
would make the code generated for the features too large for the JVM to compile.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from barlab.defaults import LOOKBACK_DAYS, MA_WINDOWS, RECENT_BARS
from barlab.functions.formulas import (
    day,
    date_array_literal,
    with_columns,
    project,
    aggregate_by,
)
from barlab.functions.indicators import lag_column_name, safe_divide
from barlab.operators.history import NEWEST_FIRST, filter_date_range
from barlab.operators.joins import join_by_symbol
from barlab.runtime import estimate_task_count

# A return needs the last two bars, and an acceleration a third.
LAG_OFFSETS = (0, 1, 2)
DATES_PER_SCAN = 32

_IN_LOOKBACK = f"datediff(pred_date, trade_date) BETWEEN 1 AND {LOOKBACK_DAYS}"


def lookback_start(pred_date: date) -> date:
    """The first day that features for ``pred_date`` may see."""
    return date.fromordinal(max(pred_date.toordinal() - LOOKBACK_DAYS, 1))


def find_affected_lookbacks(bars: DataFrame, pred_dates: Iterable[date]) -> DataFrame:
    """The pairs of symbol and prediction date whose lookback holds any of the given bars."""
    pairs = project(
        bars,
        "symbol",
        "trade_date",
        pred_date=f"explode({date_array_literal(pred_dates)})",
    )
    return pairs.filter(_IN_LOOKBACK).drop("trade_date").distinct()


def compute_year_highs(bars: DataFrame, pred_date: date) -> DataFrame:
    """Each symbol's highest close in the lookback. It needs no order, and so is reduced before the shuffle."""
    period = filter_date_range(bars, lookback_start(pred_date), pred_date).filter(
        f"trade_date < {day(pred_date)}"
    )
    return aggregate_by(period, ["symbol"], max_close="max(close)")


def summarize_dates(
    bars: DataFrame, pred_dates: Iterable[date], only: DataFrame | None = None
) -> DataFrame:
    """A summary for each of the given dates and each symbol with a bar in its lookback.

    ``only`` limits the work to its pairs of ``symbol`` and ``pred_date``.
    """
    dates = sorted(set(pred_dates) - {date.min})
    if not dates:
        return _summarize_date_batch(bars, [date.max]).limit(0)
    scans = [
        dates[at : at + DATES_PER_SCAN] for at in range(0, len(dates), DATES_PER_SCAN)
    ]
    return reduce(
        DataFrame.unionByName,
        (_summarize_date_batch(bars, scan, only) for scan in scans),
    )


def summarize_ranked(ranked: DataFrame, by: list[str]) -> DataFrame:
    """A summary of each group of bars, given their ``recency`` from 1 for the newest."""

    def of_bars(aggregate: str, count: int, back: int = 0) -> str:
        return (
            f"{aggregate} FILTER (WHERE recency BETWEEN {back + 1} AND {back + count})"
        )

    totals, averages = {}, {}
    for back in LAG_OFFSETS:
        totals[lag_column_name("close", back)] = (
            f"coalesce({of_bars('max(close)', 1, back)}, 0D)"
        )
        for length in MA_WINDOWS:
            name = lag_column_name(f"ma_{length}", back)
            totals[name] = of_bars("sum(close)", length, back)
            averages[name] = safe_divide(name, f"least(n_bars - {back}, {length})")
    summed = aggregate_by(
        ranked,
        by,
        n_bars="count(*)",
        last_date="max(trade_date)",
        **totals,
        volume=of_bars("max(volume)", 1),
        volume_back1=of_bars("max(volume)", 1, back=1),
        max_close="max(close)",
        avg_volume_20=of_bars("avg(volume)", RECENT_BARS),
        max_close_20=of_bars("max(close)", RECENT_BARS),
        min_close_20=of_bars("min(close)", RECENT_BARS),
    )
    return with_columns(summed, **averages)


def _summarize_date_batch(
    bars: DataFrame, dates: list[date], only: DataFrame | None = None
) -> DataFrame:
    """Rank the bars for all dates in one sort, and copy them per date only after the shuffle."""
    period = filter_date_range(bars, lookback_start(dates[0]), dates[-1] - timedelta(1))
    views = ", ".join(
        f"""struct({day(pred_date)} AS pred_date,
                   count_if(trade_date < {day(pred_date)})
                       OVER ({NEWEST_FIRST} ROWS UNBOUNDED PRECEDING) AS recency)"""
        for pred_date in dates
    )
    values = ["symbol", "trade_date", "close", "volume"]
    wanted = _IN_LOOKBACK
    if only is not None:
        # The bars are sorted for the join, and again with their due dates for the ranks.
        n_tasks = estimate_task_count(bars, copies=2)
        due = aggregate_by(
            only.repartition(n_tasks, "symbol"),
            ["symbol"],
            due="collect_set(pred_date)",
        )
        period = join_by_symbol(period, due, n_tasks)
        values = [*values, "due"]
        wanted = f"{wanted} AND array_contains(due, pred_date)"
    ranked = project(period, *values, views=f"array({views})").selectExpr(
        *values, "inline(views)"
    )
    return summarize_ranked(ranked.filter(wanted), ["symbol", "pred_date"])
