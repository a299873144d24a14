"""Daily market bars on Spark: validation, storage, technical features and linear forecasts.

A *bar* is one symbol's open, high, low, close and volume for one trading day. A *ticker* is a
symbol on a market. There is no trading calendar: "the previous bar" is always the symbol's
previous stored row.
"""

__version__ = "0.2.0"
