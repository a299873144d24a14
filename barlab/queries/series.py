"""Queries for bar extracts, moving averages and chart data."""

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.formulas import project
from barlab.operators import averages, charts, features, history
from barlab.operators.validation import choose_bars, validate_by_symbol
from barlab.plans import derived, exports
from barlab.plans.analysis import CHARTED_DAYS
from barlab.queries.common import AS_OF, downloads, read
from barlab.runtime import new_temp_path, estimate_task_count
from barlab.sources.store import read_bars


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return all bars from the default start date through the as-of date."""
    return history.filter_date_range(read_bars(spark, folder), end=AS_OF)


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 20 bars per symbol, ranked by recency."""
    return history.latest_bars(read_bars(spark, folder))


def longest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report the length and freshness of each symbol's history."""
    return history.history_lengths(read_bars(spark, folder))


def ordered_history(spark: SparkSession, folder: str) -> DataFrame:
    """Export the bar table, partitioned by year and sorted by symbol and date."""
    return exports.export_history(
        read_bars(spark, folder), new_temp_path(spark, "history")
    )


def ma_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bar with its six moving averages."""
    return averages.with_moving_averages(read_bars(spark, folder))


def update_ma_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the moving averages, then update them incrementally with new and late-arriving bars."""
    ma_table = derived.moving_average_table(spark, new_temp_path(spark, "ladder"))
    stored_bars = read_bars(spark, folder)
    derived.update_moving_averages(ma_table, stored_bars)
    base_version = ma_table.version()
    raw, listings, as_of = downloads(spark, folder)
    n_tasks = estimate_task_count(stored_bars, raw)
    incoming_bars = validate_by_symbol(
        raw, as_of, listings, choose_bars, n_tasks=n_tasks
    )
    derived.update_moving_averages(
        ma_table, incoming_bars, take_corrections=False, n_tasks=n_tasks
    )
    return project(
        ma_table.read_with_origin(),
        *ma_table.columns,
        is_affected=f"commit > {base_version}",
    )


def ma_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's moving-average index for all 15 pairs of moving averages."""
    return averages.compute_ma_indexes(read_bars(spark, folder))


def latest_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's latest two one-bar returns for the close and its moving averages."""
    return features.latest_returns(read_bars(spark, folder))


def ma_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return one year of close and moving-average chart data per symbol, in long format."""
    return charts.chart_series(read_bars(spark, folder), AS_OF, CHARTED_DAYS)


def symbol_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the close and moving averages over each chart request's lookback window."""
    requests = read(spark, folder, "chart_requests")
    return charts.resolve_chart_requests(requests, read_bars(spark, folder), AS_OF)
