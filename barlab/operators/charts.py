"""Price chart data. Moving averages use the full history, including bars before the chart period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barlab.defaults import CHART_DAYS
from barlab.functions.formulas import day, with_columns, project, aggregate_by
from barlab.functions.indicators import SERIES_COLUMNS
from barlab.operators.averages import with_moving_averages
from barlab.operators.history import filter_date_range
from barlab.operators.joins import skew_aware_join
from barlab.sources.schemas import BAR_KEY

REQUESTS_PER_SHARD = 32
# Enough shards to saturate a large cluster. Beyond this limit, shard size grows instead.
MAX_SHARDS = 8192


def chart_series(
    bars: DataFrame,
    end: date,
    duration_days: int = CHART_DAYS,
    symbol: str | None = None,
) -> DataFrame:
    """Return the close and its moving averages in long format, for one symbol or all symbols."""
    if symbol is not None:
        bars = bars.filter(col("symbol") == symbol)
    averages = with_moving_averages(filter_date_range(bars, date.min, end))
    return unpivot_series(averages.filter(is_in_chart_period(end, duration_days)))


def is_in_chart_period(end: date, duration_days: int) -> str:
    """Build a SQL predicate that matches bars within the chart period."""
    return f"datediff({day(end)}, trade_date) BETWEEN 0 AND {duration_days:d}"


def unpivot_series(averages: DataFrame) -> DataFrame:
    """Unpivot each bar's close and moving averages into ``series`` and ``value`` columns."""
    return averages.unpivot(list(BAR_KEY), list(SERIES_COLUMNS), "series", "value")


def resolve_chart_requests(
    requests: DataFrame,
    bars: DataFrame,
    today: date,
    per_shard: int = REQUESTS_PER_SHARD,
) -> DataFrame:
    """Return one row per request and bar in its period (by default, the five years up to ``today``).

    Each small request fans out to years of rows, so adaptive query execution, which relies on input
    size, cannot detect skew from popular symbols. The join is salted instead: requests are hashed
    into shards, and the symbol's moving averages are replicated to each shard.
    """
    periods = project(
        requests,
        "request_id",
        "symbol",
        end_date=f"coalesce(end_date, {day(today)})",
        days=f"coalesce(duration_days, {CHART_DAYS})",
    ).filter("symbol IS NOT NULL AND days >= 0")
    shard_counts = aggregate_by(
        periods,
        ["symbol"],
        n_shards=f"least(ceil(count(*) / {per_shard:d}), {MAX_SHARDS})",
    )
    shard = "pmod(xxhash64(request_id), n_shards)"
    salted_requests = with_columns(
        skew_aware_join(periods, shard_counts, ["symbol"]), shard=shard
    )
    averages = with_moving_averages(
        bars.selectExpr(*BAR_KEY, "close").join(shard_counts, "symbol")
    )
    replicated = project(
        averages, *BAR_KEY, *SERIES_COLUMNS, shard="explode(sequence(0L, n_shards - 1))"
    )
    joined = replicated.join(salted_requests.hint("merge"), ["symbol", "shard"])
    in_period = joined.filter("datediff(end_date, trade_date) BETWEEN 0 AND days")
    return in_period.selectExpr("request_id", *BAR_KEY, *SERIES_COLUMNS)
