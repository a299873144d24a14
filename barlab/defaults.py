"""Business settings shared by all jobs."""

from datetime import date

# The exchange and the over-the-counter market, in order of precedence for duplicate bars.
MARKETS = ("TW", "TWO")
# Symbol length of ordinary shares; warrants and similar instruments use other lengths.
SYMBOL_LENGTH = 4
# Years of history to load from a landed file.
HISTORY_YEARS = 5

# Thresholds on the one-bar change in close: jumps are rejected, suspicious moves are reported.
JUMP_THRESHOLD = 0.5
SUSPICIOUS_MOVE_THRESHOLD = 0.2

# Moving average window sizes in bars, from one week to one year.
SHORT_WINDOWS = (5, 10, 20)
LONG_WINDOWS = (60, 120, 240)
MA_WINDOWS = SHORT_WINDOWS + LONG_WINDOWS
# Window size in bars for the average volume and the recent price range.
RECENT_BARS = 20
# Feature lookback window, in calendar days before the prediction date.
LOOKBACK_DAYS = 365

# Default start date for extracts and default duration for chart requests.
RANGE_START = date(2020, 12, 24)
CHART_DAYS = 1825

# Fraction of symbols held out from training, and the seed for the train/test split.
TEST_FRACTION = 0.2
SPLIT_SEED = 42
