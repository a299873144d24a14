"""Queries for stock screens and trading signals."""

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import signals
from barlab.operators.features import build_feature_history, build_snapshots
from barlab.queries.common import PREDICTION_DATE, read
from barlab.sources.store import read_bars


def bullish_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Select listed stocks whose close and moving averages are in full bullish alignment."""
    snapshots = build_snapshots(read_bars(spark, folder), [PREDICTION_DATE])
    return signals.screen_bullish_symbols(snapshots, read(spark, folder, "listings"))


def ma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find moving-average crossovers: the dates on which a trend flag changed value."""
    return signals.find_crossovers(read_bars(spark, folder))


def alignment_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive bars in full bullish alignment."""
    return signals.alignment_runs(read_bars(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily trend and return statistics for each market."""
    return signals.compute_market_breadth(read_bars(spark, folder))


def volume_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten stocks by relative volume."""
    return signals.volume_leaders(read_bars(spark, folder))


def worst_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown from its trailing one-year high, with any recovery date."""
    return signals.worst_drawdowns(read_bars(spark, folder))


def signal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize forward returns for each combination of trend flags."""
    return signals.signal_outcomes(build_feature_history(read_bars(spark, folder)))
