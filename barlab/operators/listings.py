"""Listing filters and the universe of tickers to load."""

from pyspark.sql import DataFrame

from barlab.defaults import SYMBOL_LENGTH
from barlab.functions.formulas import project, aggregate_by
from barlab.sources.schemas import TICKER_KEY

_IS_ORDINARY_SHARE = f"length(symbol) = {SYMBOL_LENGTH}"


def get_listed_tickers(listings: DataFrame) -> DataFrame:
    """Return the distinct listed ordinary shares with their vendor ``ticker``."""
    shares = listings.filter(_IS_ORDINARY_SHARE).select(*TICKER_KEY).distinct()
    return project(shares, *TICKER_KEY, ticker="concat(symbol, '.', market)")


def filter_listed_tickers(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep rows for ordinary shares that are listed on the row's market."""
    return df.join(listings.filter(_IS_ORDINARY_SHARE), list(TICKER_KEY), "left_semi")


def filter_listed_symbols(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep rows whose symbol is listed on any market."""
    return df.join(listings, "symbol", "left_semi")


def build_symbol_universe(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the tickers to download, with each symbol's stored bar count and last stored date."""
    stored_stats = aggregate_by(
        bars, ["symbol"], n_bars="count(*)", last_date="max(trade_date)"
    )
    return project(
        get_listed_tickers(listings).join(stored_stats, "symbol", "left"),
        *TICKER_KEY,
        "ticker",
        on_both_markets="count(*) OVER (PARTITION BY symbol) > 1",
        n_stored="coalesce(n_bars, 0)",
        last_stored_date="last_date",
    )
