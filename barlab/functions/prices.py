"""Row-level validation rules and deduplication sort orders for downloaded bars."""

from barlab.defaults import MARKETS

PRICE_COLUMNS = ("open", "high", "low", "close")
REJECT_REASONS = ("missing_price", "invalid_price", "price_jump")

HAS_MISSING_PRICE = " OR ".join(
    f"{column} IS NULL OR isnan({column})" for column in PRICE_COLUMNS
)
HAS_NON_POSITIVE_PRICE = "least(open, high, low, close) <= 0"
HAS_INCONSISTENT_OHLC = (
    "high < greatest(open, low, close) OR low > least(open, high, close)"
)

# Reject reason for the first failed price check, or null for a valid row.
PRICE_REJECT_REASON = f"""
    CASE WHEN {HAS_MISSING_PRICE} THEN 'missing_price'
         WHEN {HAS_NON_POSITIVE_PRICE} OR {HAS_INCONSISTENT_OHLC} THEN 'invalid_price'
    END"""

_MARKET_CASES = " ".join(
    f"WHEN '{market}' THEN {rank}" for rank, market in enumerate(MARKETS)
)
MARKET_RANK = f"CASE market {_MARKET_CASES} ELSE {len(MARKETS)} END"

# Sort orders for deduplicating by symbol and date; the row to keep sorts first.
EARLIEST_DELIVERY_ORDER = f"{MARKET_RANK}, download_id, row_no"
LATEST_DELIVERY_ORDER = f"{MARKET_RANK}, download_id DESC, row_no DESC"
LATEST_ANY_MARKET_ORDER = "download_id DESC, row_no DESC"

# Serialize a rejected row's numeric fields as JSON with explicit nulls. JSON has no infinity
# literal, so write a number that overflows a double and parses back as infinity.
_JSON = "to_json(struct(open, high, low, close, adj_close, volume, jump), map('ignoreNullFields', 'false'))"
AUDIT_PAYLOAD = (
    f"""replace(replace({_JSON}, '"Infinity"', '1e999'), '"-Infinity"', '-1e999')"""
)
