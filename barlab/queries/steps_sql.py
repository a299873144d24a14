"""DuckDB SQL for the intermediate steps, run against views named after the input tables."""

from barlab.queries.features_sql import FEATURE_SNAPSHOT, LABELLED_SET, LOOKBACK
from barlab.queries.loading_sql import BAR, REFRESH_STORE, VALIDATED, conform_sql
from barlab.queries.series_sql import (
    LATEST_BARS,
    LATEST_RETURNS,
    LENGTHS,
    MA_LADDER,
    SERIES,
)

CONFORM_BARS = conform_sql("SELECT * EXCLUDE (fetched_at) FROM raw_bars")

DROP_FUTURE_BARS = (
    f"SELECT * FROM ({CONFORM_BARS}) WHERE trade_date <= DATE '2025-12-03'"
)

_DATED_ROWS = f"SELECT DISTINCT * FROM ({DROP_FUTURE_BARS})"
_COMPLETE_ROWS = f"{_DATED_ROWS} WHERE open + high + low + close IS NOT NULL"

MISSING_PRICE_CHECK = f"{_DATED_ROWS} WHERE open + high + low + close IS NULL"

POSITIVE_PRICE_CHECK = (
    f"{_COMPLETE_ROWS} AND (open <= 0 OR high <= 0 OR low <= 0 OR close <= 0)"
)

OHLC_ENVELOPE_CHECK = f"""
    {_COMPLETE_ROWS} AND (open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high)"""

PRICE_JUMP_CHECK = f"""
    SELECT * EXCLUDE (previous_date, previous_close, previous_adj_close, reason),
           abs(close / previous_close - 1) AS jump
    FROM ({VALIDATED}) WHERE reason = 'price_jump'"""

APPEND_BARS = f"SELECT {BAR} FROM ({REFRESH_STORE}) WHERE is_new"

SCAN_BARS = f"SELECT {BAR} FROM stored_bars"

DISTINCT_SYMBOLS = "SELECT DISTINCT symbol FROM stored_bars"

MOVING_AVERAGE = f"SELECT {BAR}, ma_20 FROM ({MA_LADDER})"

RECENT_SLICE = f"SELECT * FROM ({LATEST_BARS}) WHERE recency IN (2, 3)"

PRIOR_RETURNS = f"""
    SELECT symbol, COLUMNS('_prior_ret$') FROM ({LATEST_RETURNS}) WHERE close_prior_ret IS NOT NULL"""

_STATISTICS = f"""
    SELECT symbol, last_date, closes[1] AS close, volumes[1] AS volume, volumes[2] AS volume_back1,
           list_max(closes) AS max_close, list_avg(volumes[1:20]) AS avg_volume_20,
           list_max(closes[1:20]) AS max_close_20, list_min(closes[1:20]) AS min_close_20,
           {", ".join(f"list_avg(closes[1:{n}]) AS ma_{n}" for n in LENGTHS)}
    FROM ({LOOKBACK})"""

ATTACH_SYMBOL_STATS = f"""
    SELECT symbol, last_date, close, volume, max_close, avg_volume_20, max_close_20, min_close_20
    FROM ({_STATISTICS})"""
YEAR_HIGH = f"SELECT symbol, max_close FROM ({_STATISTICS})"
AVG_VOLUME_20 = f"SELECT symbol, avg_volume_20 FROM ({_STATISTICS})"
CLOSE_RANGE_20 = f"SELECT symbol, max_close_20, min_close_20 FROM ({_STATISTICS})"


def _features_with_inputs_sql(*columns: str) -> str:
    return f"SELECT symbol, {', '.join(columns)} FROM ({FEATURE_SNAPSHOT}) NATURAL JOIN ({_STATISTICS})"


VOLUME_CHANGE = _features_with_inputs_sql("volume", "volume_back1", "volume_change")
RELATIVE_VOLUME = _features_with_inputs_sql("volume", "avg_volume_20", "rel_volume")
RETURN_ACCELERATION = _features_with_inputs_sql(*(f"{x}_ret, {x}_acc" for x in SERIES))
TREND_ALIGNMENT = _features_with_inputs_sql(*SERIES, "COLUMNS('_gt_')")
DRAWDOWN = _features_with_inputs_sql("close", "max_close", "drawdown")
MA_DISPERSION = _features_with_inputs_sql(
    *SERIES[1:], "ma_std_short", "ma_std_long", "ma_std_gap"
)
MA_GAP = _features_with_inputs_sql(*SERIES, "ma_gap")
STOCHASTIC_POSITION = _features_with_inputs_sql(
    "close", "min_close_20", "max_close_20", "stochastic_position"
)
BIAS_RATIO = _features_with_inputs_sql("close", "ma_20", "bias_ratio")

LABEL_CLOSE = f"SELECT symbol, close, label_exact FROM ({LABELLED_SET})"
LABEL_ASOF_CLOSE = f"SELECT symbol, label_date, label_close FROM ({LABELLED_SET})"
LABEL_RETURN = f"SELECT symbol, close, label_close, label_return FROM ({LABELLED_SET})"
TRAIN_TEST_SPLIT = f"SELECT symbol, is_test FROM ({LABELLED_SET})"

DESIGN_MATRIX = f"""
    SELECT symbol,
           COLUMNS(* EXCLUDE (symbol, ma_std_gap, label_close, label_date, label_return, is_test))
               ::DOUBLE
    FROM ({LABELLED_SET}) WHERE label_exact IS NOT NULL"""
