"""Trend, volume and drawdown signals, and their forward returns."""

from pyspark.sql import DataFrame

from barlab.defaults import LOOKBACK_DAYS, RECENT_BARS
from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.functions.indicators import (
    IS_TREND_ALIGNED,
    TREND_FLAGS,
    relative_change,
    rounded_sort_key,
)
from barlab.operators.averages import with_moving_averages
from barlab.operators.history import OLDEST_FIRST, with_close_return
from barlab.operators.listings import filter_listed_symbols
from barlab.operators.ranking import top_n_per_group
from barlab.operators.rolling import with_lookback_totals
from barlab.sources.schemas import BAR_KEY

ALL_TREND_FLAGS_SET = " AND ".join(f"{flag} = 1" for flag in TREND_FLAGS)


def screen_bullish_symbols(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """Return listed symbols with all trend flags set, along with metrics for further review."""
    bullish = snapshots.filter(ALL_TREND_FLAGS_SET)
    metric_cols = (
        "close",
        "rel_volume",
        "drawdown",
        "ma_gap",
        "stochastic_position",
        "bias_ratio",
    )
    return filter_listed_symbols(bullish, listings).selectExpr(
        "symbol", "last_date", *metric_cols
    )


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Return one row per bar and trend flag that turned on (``up``) or off (``down``) at that bar."""
    direction_exprs = {
        flag: f"IF({condition} <> lag({condition}) OVER ({OLDEST_FIRST}), IF({condition}, 'up', 'down'), NULL)"
        for flag, condition in TREND_FLAGS.items()
    }
    flag_changes = project(
        with_moving_averages(bars), *BAR_KEY, "close", **direction_exprs
    )
    unpivoted = flag_changes.unpivot(
        [*BAR_KEY, "close"], list(TREND_FLAGS), "flag_name", "direction"
    )
    crossovers = unpivoted.filter("direction IS NOT NULL")
    return crossovers.selectExpr(*BAR_KEY, "flag_name", "direction", "close")


def alignment_runs(bars: DataFrame) -> DataFrame:
    """Find runs of consecutive bars in full bullish alignment, with each run's length and return."""
    flagged = with_columns(
        with_columns(with_moving_averages(bars), is_aligned=IS_TREND_ALIGNED),
        breaks_so_far=f"count_if(NOT is_aligned) OVER ({OLDEST_FIRST} ROWS UNBOUNDED PRECEDING)",
        is_last=f"lead(trade_date) OVER ({OLDEST_FIRST}) IS NULL",
    )
    return aggregate_by(
        flagged.filter("is_aligned"),
        ["symbol", "breaks_so_far"],
        start_date="min(trade_date)",
        end_date="max(trade_date)",
        n_bars="count(*)",
        run_return=relative_change(
            "max_by(close, trade_date)", "min_by(close, trade_date)"
        ),
        is_ongoing="bool_or(is_last)",
    ).drop("breaks_so_far")


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Count advancing, declining and uptrending symbols per market and day."""
    return aggregate_by(
        with_close_return(with_moving_averages(bars)),
        ["market", "trade_date"],
        n_symbols="count(*)",
        n_up="count_if(close_ret > 0)",
        n_down="count_if(close_ret < 0)",
        n_above_ma_120=f"count_if({TREND_FLAGS['close_gt_ma_120']})",
        n_aligned=f"count_if({IS_TREND_ALIGNED})",
        mean_return="avg(close_ret)",
        total_volume="sum(volume)",
    )


def volume_leaders(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` symbols by volume relative to their own rolling average."""
    avg_volume_expr = (
        f"avg(volume) OVER ({OLDEST_FIRST} ROWS {RECENT_BARS - 1} PRECEDING)"
    )
    traded = with_columns(bars, avg_volume_20=avg_volume_expr).filter(
        "volume > 0 AND avg_volume_20 > 0"
    )
    leaders = top_n_per_group(
        with_columns(traded, rel_volume="volume / avg_volume_20"),
        ["trade_date"],
        f"{rounded_sort_key('rel_volume')} DESC, symbol",
        count,
    )
    return leaders.select(
        "trade_date", "place", "symbol", "volume", "avg_volume_20", "rel_volume"
    )


def worst_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown from its one-year high, and the recovery date.

    Ties resolve to the earliest trough.
    """
    drawdowns = with_columns(
        with_lookback_totals(bars, after_close=True),
        fall="(max_close - close) / max_close",
    )
    trough_expr = "min(struct(-fall, trade_date, close, max_close, fall)) OVER (PARTITION BY symbol)"
    is_peak = f"""close = trough.max_close
                  AND datediff(trough.trade_date, trade_date) BETWEEN 0 AND {LOOKBACK_DAYS - 1}"""
    is_recovered = "close >= trough.max_close AND trade_date > trough.trade_date"
    return aggregate_by(
        with_columns(drawdowns, trough=trough_expr),
        ["symbol"],
        peak_date=f"max(trade_date) FILTER (WHERE {is_peak})",
        peak_close="max(trough.max_close)",
        trough_date="max(trough.trade_date)",
        trough_close="max(trough.close)",
        drawdown="max(trough.fall)",
        recovery_date=f"min(trade_date) FILTER (WHERE {is_recovered})",
    )


def signal_outcomes(history: DataFrame) -> DataFrame:
    """Summarize forward returns for each combination of trend flags in the feature history."""
    return aggregate_by(
        history,
        list(TREND_FLAGS),
        n_rows="count(*)",
        n_symbols="count(DISTINCT symbol)",
        mean_return="avg(label_return)",
        std_return="stddev_samp(label_return)",
        share_up="count_if(label_return > 0) / count(*)",
    )
