"""Price adjustments for splits and other corporate actions, which change price but not value."""

from datetime import date

from pyspark.sql import DataFrame

from barlab.functions.formulas import day, with_columns, project, aggregate_by
from barlab.functions.indicators import relative_change
from barlab.functions.prices import PRICE_COLUMNS
from barlab.operators.features import build_snapshot
from barlab.operators.history import NEWEST_FIRST
from barlab.operators.rolling import (
    IN_TOTALS_ORDER,
    lookback_tasks,
    with_lookback_totals,
)
from barlab.sources.schemas import BAR_KEY


def extract_corporate_actions(jumps: DataFrame) -> DataFrame:
    """Extract deduplicated actions from triaged jumps, with their date and new-to-old price ``ratio``.

    A download only locates an action within the interval (previous_date, trade_date]. Detections whose
    intervals overlap, directly or transitively, are merged into one action. It takes the date and ratio
    of the earliest detection, as reported by the latest download.
    """
    ratio = "try_divide(try_divide(close, adj_close), try_divide(previous_close, previous_adj_close))"
    detections = with_columns(
        jumps.filter("kind = 'corporate_action' AND previous_date < trade_date"),
        ratio=ratio,
    )
    by_day = aggregate_by(
        detections.filter("ratio > 0 AND ratio < double('inf')"),
        BAR_KEY,
        after="min(previous_date)",
        ratio="max_by(ratio, struct(download_id, row_no))",
    )
    earliest_start = f"min(after) OVER ({NEWEST_FIRST} ROWS UNBOUNDED PRECEDING)"
    flagged = with_columns(
        by_day, overlaps=f"{earliest_start} < lead(trade_date) OVER ({NEWEST_FIRST})"
    )
    return flagged.filter("overlaps IS NOT TRUE").select(*BAR_KEY, "ratio")


def apply_adjustment_factors(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Multiply prices and divide volumes by ``factor``, the product of all later actions' ratios."""
    per_symbol = aggregate_by(
        actions,
        ["symbol"],
        actions="sort_array(collect_list(struct(trade_date, ratio)))",
    )
    later_actions = "filter(actions, action -> action.trade_date > trade_date)"
    factor = f"coalesce(aggregate({later_actions}, 1D, (product, action) -> product * action.ratio), 1D)"
    return with_columns(
        with_columns(bars.join(per_symbol, "symbol", "left"), factor=factor).drop(
            "actions"
        ),
        **{price: f"{price} * factor" for price in PRICE_COLUMNS},
        volume="try_divide(volume, factor)",
    )


def build_adjusted_snapshot(
    bars: DataFrame, jumps: DataFrame, pred_date: date
) -> DataFrame:
    """Build features for ``pred_date`` from bars adjusted for corporate actions before that date.

    This keeps splits in the lookback from appearing as returns or drawdowns. Triaged ``jumps`` on or
    after ``pred_date`` are ignored to avoid look-ahead bias. Volumes become fractional.
    """
    known_actions = extract_corporate_actions(
        jumps.filter(f"trade_date < {day(pred_date)}")
    )
    return build_snapshot(apply_adjustment_factors(bars, known_actions), pred_date)


def adjust_bars(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust bars to the latest share basis and add the adjusted ``close_ret`` and ``drawdown``.

    Drawdown is measured from the highest close in the trailing 365 days, including the current bar.
    """
    n_tasks = lookback_tasks(bars)
    adjusted = apply_adjustment_factors(
        bars.repartition(n_tasks, "symbol"), actions.repartition(n_tasks, "symbol")
    )
    passthrough_cols = ("open", "high", "low", "market", "factor")
    return project(
        with_lookback_totals(
            adjusted, after_close=True, keep=passthrough_cols, n_tasks=n_tasks
        ),
        *BAR_KEY,
        *PRICE_COLUMNS,
        "volume",
        "market",
        "factor",
        close_ret=relative_change("close", f"lag(close) OVER ({IN_TOTALS_ORDER})"),
        drawdown="1 - try_divide(close, max_close)",
    )
