"""Filtering, ranking and data quality checks for each symbol's bar history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barlab.defaults import RANGE_START, RECENT_BARS, SUSPICIOUS_MOVE_THRESHOLD
from barlab.functions.formulas import (
    day,
    date_array_literal,
    with_columns,
    double_literal,
    project,
    aggregate_by,
)
from barlab.functions.indicators import relative_change
from barlab.sources.schemas import BAR_KEY

OLDEST_FIRST = "PARTITION BY symbol ORDER BY trade_date"
NEWEST_FIRST = f"{OLDEST_FIRST} DESC"


def filter_date_range(
    bars: DataFrame, start: date = RANGE_START, end: date | None = None
) -> DataFrame:
    """Return rows dated from ``start`` to ``end``, inclusive. ``end`` defaults to today at call time."""
    return bars.filter(
        f"trade_date >= {day(start)} AND trade_date <= {day(end or date.today())}"
    )


def get_distinct_symbols(bars: DataFrame) -> DataFrame:
    """Return the distinct symbols in ``bars``."""
    return bars.select("symbol").distinct()


def with_bar_number(bars: DataFrame) -> DataFrame:
    """Add ``bar_no``, the 1-based row number within each symbol, oldest first."""
    return with_columns(
        bars, bar_no=f"CAST(row_number() OVER ({OLDEST_FIRST}) AS BIGINT)"
    )


def latest_bars(bars: DataFrame, take: int = RECENT_BARS, skip: int = 0) -> DataFrame:
    """Return each symbol's latest ``take`` bars after an offset of ``skip``, with their ``recency`` rank."""
    ranked = with_columns(bars, recency=f"row_number() OVER ({NEWEST_FIRST})")
    return ranked.filter(f"recency > {skip:d} AND recency <= {skip + take:d}")


def get_last_bars_before(bars: DataFrame, pred_dates: Collection[date]) -> DataFrame:
    """Return the ``last_date`` and ``close`` of each symbol's last bar, if any, before each prediction date.

    Only a symbol's last bar between consecutive prediction dates is shuffled. It is then
    forward-filled until the symbol's next bar.
    """
    dates_expr = date_array_literal(sorted(set(pred_dates)))
    next_date_cases = "".join(
        f"WHEN trade_date < {day(pred_date)} THEN {day(pred_date)} "
        for pred_date in sorted(pred_dates)
    )
    bars_with_period = with_columns(
        bars, seen_from=f"CASE {next_date_cases} WHEN true THEN date(NULL) END"
    )
    last_bars = aggregate_by(
        bars_with_period.filter("seen_from IS NOT NULL"),
        ["symbol", "seen_from"],
        last_date="max(trade_date)",
        close="max_by(close, trade_date)",
    )
    validity_ranges = with_columns(
        last_bars, until="lead(seen_from) OVER (PARTITION BY symbol ORDER BY seen_from)"
    )
    fill_dates_expr = f"explode(filter({dates_expr}, each -> each >= seen_from AND (each >= until) IS NOT TRUE))"
    return project(
        validity_ranges, "symbol", "last_date", "close", pred_date=fill_dates_expr
    )


def with_close_return(bars: DataFrame) -> DataFrame:
    """Add the previous bar's date and close and the close-to-close return, regardless of date gaps."""
    lagged = with_columns(
        bars,
        previous_date=f"lag(trade_date) OVER ({OLDEST_FIRST})",
        previous_close=f"lag(close) OVER ({OLDEST_FIRST})",
    )
    return with_columns(lagged, close_ret=relative_change("close", "previous_close"))


def history_lengths(bars: DataFrame) -> DataFrame:
    """Report the length and freshness of each symbol's history, and flag the longest."""
    symbol_stats = aggregate_by(
        bars,
        ["symbol"],
        n_bars="count(*)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
    )
    return compare_history_coverage(symbol_stats)


def compare_history_coverage(symbol_stats: DataFrame) -> DataFrame:
    """Compare each symbol's ``n_bars`` and ``last_date`` with the maximum across all symbols."""
    overall_stats = aggregate_by(
        symbol_stats,
        [],
        overall="struct(max(n_bars) AS most, max(last_date) AS newest)",
    )
    return project(
        symbol_stats.withColumn("overall", overall_stats.scalar()),
        *symbol_stats.columns,
        days_behind="datediff(overall.newest, last_date)",
        max_bars="overall.most",
        is_longest="n_bars = overall.most",
    )


def find_suspicious_moves(
    bars: DataFrame, threshold: float = SUSPICIOUS_MOVE_THRESHOLD
) -> DataFrame:
    """Find bars whose absolute close-to-close return exceeds ``threshold``."""
    returns = with_close_return(bars.selectExpr(*BAR_KEY, "close"))
    outliers = returns.filter(f"abs(close_ret) > {double_literal(threshold)}")
    return with_columns(outliers, gap_days="datediff(trade_date, previous_date)")


def find_coverage_gaps(bars: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Find missing sessions between a symbol's consecutive bars, and count those with rejected rows.

    A session is a date on which any symbol has a bar.
    """
    rejected_keys = project(audit_log, *BAR_KEY, is_bar="false").distinct()
    all_keys = project(bars, *BAR_KEY, is_bar="true").unionByName(rejected_keys)
    window_spec = "PARTITION BY symbol ORDER BY session_no"
    reject_count_template = f"count_if(NOT is_bar) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND {{}})"
    running_counts = with_columns(
        all_keys.join(broadcast(_build_trading_calendar(bars)), "trade_date"),
        logged_before=reject_count_template.format("1 PRECEDING"),
        logged_so_far=reject_count_template.format("CURRENT ROW"),
    )
    return project(
        running_counts.filter("is_bar"),
        "symbol",
        gap_start=f"lag(next_session) OVER ({window_spec})",
        gap_end="last_session",
        n_missing=f"session_no - lag(session_no) OVER ({window_spec}) - 1L",
        n_audited=f"logged_before - lag(logged_so_far) OVER ({window_spec})",
    ).filter("n_missing > 0")


def _build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Return each session with its index and the previous and next sessions.

    The result has at most 366 rows per year, regardless of the number of symbols.
    """
    dates = bars.select("trade_date").distinct()
    calendar = aggregate_by(dates, [], days="sort_array(collect_list(trade_date))")
    return project(
        calendar.selectExpr("days", "posexplode(days) AS (session_no, trade_date)"),
        "trade_date",
        "session_no",
        last_session="get(days, session_no - 1)",
        next_session="get(days, session_no + 1)",
    )
