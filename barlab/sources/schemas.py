"""Explicit table schemas. Avoiding inference keeps symbols as strings and preserves their leading zeros."""

from barlab.functions.indicators import MA_COLUMNS, FEATURES, TREND_FLAGS


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema defined in this module."""
    return tuple(field.split()[0] for field in schema.split(","))


_PRICE_FIELDS = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE"
_TICKER_FIELDS = "symbol STRING, market STRING"
_VENDOR_BAR_FIELDS = (
    f"trade_date DATE, {_PRICE_FIELDS}, adj_close DOUBLE, volume BIGINT"
)

LISTINGS = _TICKER_FIELDS
DOWNLOAD_LOG = (
    f"download_id BIGINT, {_TICKER_FIELDS}, fetched_at TIMESTAMP, error_text STRING"
)
RAW_BARS = f"download_id BIGINT, row_no BIGINT, {_TICKER_FIELDS}, fetched_at TIMESTAMP, {_VENDOR_BAR_FIELDS}"
LANDED_FILES = "file_id BIGINT, file_name STRING, landed_at TIMESTAMP, file_text STRING"
BARS = f"trade_date DATE, symbol STRING, {_PRICE_FIELDS}, volume BIGINT, market STRING"
AUDIT_LOG = "trade_date DATE, symbol STRING, reason STRING, raw_data STRING"
CHART_REQUESTS = "request_id BIGINT, symbol STRING, duration_days INT, end_date DATE"
PREDICTION_DATES = "pred_date DATE"

INPUT_TABLES = {
    "listings": LISTINGS,
    "download_log": DOWNLOAD_LOG,
    "raw_bars": RAW_BARS,
    "landed_files": LANDED_FILES,
    "stored_bars": BARS,
    "audit_log": AUDIT_LOG,
    "chart_requests": CHART_REQUESTS,
    "prediction_dates": PREDICTION_DATES,
}

FILE_ROWS = f"file_id BIGINT, line_no BIGINT, {_TICKER_FIELDS}, {_VENDOR_BAR_FIELDS}"
FILE_QUARANTINE = (
    "file_id BIGINT, file_name STRING, line_no BIGINT, fault STRING, line STRING"
)
VALIDATED_ROWS = f"download_id BIGINT, row_no BIGINT, {_TICKER_FIELDS}, {_VENDOR_BAR_FIELDS}, reason STRING, jump DOUBLE"
MOVING_AVERAGE_BARS = ", ".join([BARS, *(f"{name} DOUBLE" for name in MA_COLUMNS)])

_INTEGER_FEATURE_TYPES = {
    "volume": "BIGINT",
    "volume_change": "BIGINT",
} | dict.fromkeys(TREND_FLAGS, "INT")
_FEATURE_FIELDS = ", ".join(
    f"{name} {_INTEGER_FEATURE_TYPES.get(name, 'DOUBLE')}" for name in FEATURES
)
SNAPSHOTS = f"symbol STRING, pred_date DATE, last_date DATE, {_FEATURE_FIELDS}"

BAR_COLUMNS = column_names(BARS)
BAR_KEY = ("symbol", "trade_date")
AUDIT_KEY = (*BAR_KEY, "reason")
TICKER_KEY = ("symbol", "market")
DOWNLOAD_KEY = ("download_id", *TICKER_KEY)
