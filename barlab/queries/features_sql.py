"""DuckDB reference SQL for the feature tables, run against views named after the input tables.

Each lookback window is represented as lists of closes and volumes, newest first.
"""

from barlab.queries.loading_sql import (
    BUILD_STORE,
    TRIAGED_JUMPS,
    UPSERT_BARS,
    adjust_bars_sql,
)
from barlab.queries.series_sql import LENGTHS, SERIES

SYMBOL_HASH = "('0x' || left(md5('42:' || symbol), 8))::BIGINT"


def _features_sql(lookbacks: str, keys: str) -> str:
    def relative_change_sql(window_size: int, lag: int) -> str:
        current, previous = (
            f"list_avg(closes[{offset + 1}:{offset + window_size}])"
            for offset in (lag, lag + 1)
        )
        return f"({current} / {previous} - 1)"

    window_sizes = dict(zip(SERIES, (1, *LENGTHS)))
    averages = ", ".join(
        f"list_avg(closes[1:{n}]) AS {col}" for col, n in window_sizes.items()
    )
    returns = ", ".join(
        f"{relative_change_sql(n, 0)} AS {col}_ret" for col, n in window_sizes.items()
    )
    accelerations = ", ".join(
        f"{relative_change_sql(window_sizes[col], 0)} - {relative_change_sql(window_sizes[col], 1)} AS {col}_acc"
        for col in (*SERIES[1:], "close")
    )
    return f"""
        SELECT {keys}, close, volumes[1] AS volume, list_avg(volumes[1:20]) AS avg_volume_20,
               if(avg_volume_20 = 0, 0, volumes[1] / avg_volume_20) AS rel_volume, {returns},
               volumes[1] - volumes[2] AS volume_change, {accelerations},
               (ma_5 > ma_10 * (1 + 1e-12))::INT AS ma_5_gt_ma_10,
               (ma_5 > ma_20 * (1 + 1e-12))::INT AS ma_5_gt_ma_20,
               (ma_10 > ma_20 * (1 + 1e-12))::INT AS ma_10_gt_ma_20,
               (close > ma_120 * (1 + 1e-12))::INT AS close_gt_ma_120,
               1 - close / list_max(closes) AS drawdown,
               list_stddev_samp([ma_5, ma_10, ma_20]) / close AS ma_std_short,
               list_stddev_samp([ma_60, ma_120, ma_240]) / close AS ma_std_long,
               ma_std_short - ma_std_long AS ma_std_gap,
               (ma_5 + ma_10 + ma_20 - ma_60 - ma_120 - ma_240) / 3 / close AS ma_gap,
               list_max(closes[1:20]) AS max_close_20, list_min(closes[1:20]) AS min_close_20,
               if(max_close_20 = min_close_20, 0,
                  (close - min_close_20) / (max_close_20 - min_close_20)) AS stochastic_position,
               close / ma_20 - 1 AS bias_ratio
        FROM (SELECT *, {averages} FROM ({lookbacks}))
        WHERE len(closes) >= 3 AND volumes[1] IS NOT NULL AND volumes[2] IS NOT NULL"""


def lookbacks_sql(bars: str, dates: str) -> str:
    """Build SQL for the lookback window of each symbol in ``bars`` on each of the ``dates``."""
    return f"""
        SELECT symbol, pred_date, max(trade_date) AS last_date,
               list(close ORDER BY trade_date DESC) AS closes,
               list(volume ORDER BY trade_date DESC) AS volumes
        FROM ({bars}) JOIN (SELECT DISTINCT * FROM ({dates})) AS dates(pred_date)
          ON trade_date BETWEEN pred_date - 365 AND pred_date - 1
        GROUP BY symbol, pred_date"""


def snapshots(bars: str, dates: str) -> str:
    """Build SQL for the features of each eligible symbol in ``bars`` on each of the ``dates``."""
    return _features_sql(lookbacks_sql(bars, dates), "symbol, pred_date, last_date")


def labelled(bars: str, dates: str) -> str:
    """Build SQL for the feature snapshots with their exact-date and as-of labels."""
    return f"""
        SELECT s.*, CASE WHEN b.trade_date = s.pred_date THEN b.close END AS label_exact,
               b.close AS label_close, b.trade_date AS label_date,
               (b.close - s.close) / s.close AS label_return
        FROM ({snapshots(bars, dates)}) s
        ASOF JOIN ({bars}) b ON b.symbol = s.symbol AND b.trade_date <= s.pred_date"""


_STORED = "FROM stored_bars"
_PREDICTION_DATE = "SELECT DATE '2025-12-01'"
_LISTED_DATES = "FROM prediction_dates"

LOOKBACK = lookbacks_sql(_STORED, _PREDICTION_DATE)

FEATURE_SNAPSHOT = _features_sql(LOOKBACK, "symbol")

_EARLIER_JUMPS = f"FROM ({TRIAGED_JUMPS}) WHERE trade_date < ({_PREDICTION_DATE})"

ADJUSTED_FEATURE_SNAPSHOT = _features_sql(
    lookbacks_sql(adjust_bars_sql(_STORED, _EARLIER_JUMPS), _PREDICTION_DATE), "symbol"
)

NEXT_SESSION_SNAPSHOT = _features_sql(
    lookbacks_sql(_STORED, "SELECT DATE '2025-12-02'"), "symbol, last_date"
)

SNAPSHOT_FROM_RAW = _features_sql(
    lookbacks_sql(BUILD_STORE, "SELECT DATE '2025-12-04'"), "symbol, last_date"
)

SNAPSHOTS_BY_DATE = snapshots(_STORED, _LISTED_DATES)

TRADED_SNAPSHOTS = (
    f"FROM ({labelled(_STORED, _LISTED_DATES)}) WHERE label_exact IS NOT NULL"
)

ELIGIBLE_SYMBOLS = f"""
    SELECT symbol, coalesce(len(closes), 0) AS n_bars, last_date,
           CASE WHEN n_bars = 0 THEN 'no_bars' WHEN n_bars < 3 THEN 'too_few_bars'
                WHEN volumes[1] IS NULL OR volumes[2] IS NULL THEN 'missing_volume'
                ELSE 'eligible' END AS status
    FROM (SELECT DISTINCT symbol FROM stored_bars) LEFT JOIN ({LOOKBACK}) USING (symbol)"""

LABELLED_SET = f"""
    SELECT * EXCLUDE (pred_date, last_date), {SYMBOL_HASH} < 0.2 * 4294967296 AS is_test
    FROM ({labelled(_STORED, _PREDICTION_DATE)})"""

_LOOKBACK_OF_EACH_BAR = """
    SELECT symbol, trade_date AS pred_date, close AS next_close,
           list(close) OVER w AS closes, list(volume) OVER w AS volumes
    FROM stored_bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date DESC
                 RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 365 DAYS FOLLOWING)"""

FEATURE_HISTORY = f"""
    SELECT * EXCLUDE (next_close), (next_close - close) / close AS label_return
    FROM ({_features_sql(_LOOKBACK_OF_EACH_BAR, "symbol, pred_date, next_close")})"""

UPDATE_SNAPSHOTS = f"""
    WITH merged AS ({UPSERT_BARS})
    SELECT *, EXISTS (FROM merged m WHERE m.symbol = s.symbol AND outcome <> 'unchanged'
                      AND trade_date BETWEEN pred_date - 365 AND pred_date - 1) AS is_affected
    FROM ({snapshots("FROM merged", _LISTED_DATES)}) s"""

_FEATURE_VALUES = f"""
    UNPIVOT (SELECT symbol, pred_date, COLUMNS(* EXCLUDE (symbol, pred_date, last_date))::DOUBLE
             FROM ({SNAPSHOTS_BY_DATE}))
    ON COLUMNS(* EXCLUDE (symbol, pred_date)) INTO NAME feature VALUE x"""

FEATURE_PROFILE = f"""
    SELECT pred_date, feature, count(*) AS n_symbols, avg(x) AS mean_value,
           stddev_samp(x) AS std_value, min(x) AS min_value, median(x) AS median_value,
           max(x) AS max_value
    FROM ({_FEATURE_VALUES}) GROUP BY pred_date, feature"""


def _mean_rank_sql(value: str) -> str:
    window_spec = f"PARTITION BY pred_date, feature ORDER BY round({value}, 9)"
    return f"(rank() OVER ({window_spec}) + count(*) OVER ({window_spec})) / 2"


FEATURE_RANK_CORRELATIONS = f"""
    SELECT pred_date, feature, count(*) AS n_symbols,
           CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rank_correlation
    FROM (SELECT pred_date, feature, {_mean_rank_sql("x")} AS a, {_mean_rank_sql("label_return")} AS b
          FROM ({_FEATURE_VALUES}) JOIN ({TRADED_SNAPSHOTS}) USING (symbol, pred_date))
    GROUP BY pred_date, feature"""
