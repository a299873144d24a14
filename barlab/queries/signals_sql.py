"""DuckDB SQL equivalents of the screen and signal queries, run on views named after the input tables."""

from barlab.queries.features_sql import FEATURE_HISTORY, snapshots
from barlab.queries.series_sql import IN_DATE_ORDER, MA_LADDER

_FLAGS = ("ma_5_gt_ma_10", "ma_5_gt_ma_20", "ma_10_gt_ma_20", "close_gt_ma_120")

FLAGGED_BARS = f"""
    SELECT *, ma_5 > ma_10 * (1 + 1e-12) AS ma_5_gt_ma_10,
           ma_5 > ma_20 * (1 + 1e-12) AS ma_5_gt_ma_20,
           ma_10 > ma_20 * (1 + 1e-12) AS ma_10_gt_ma_20,
           close > ma_120 * (1 + 1e-12) AS close_gt_ma_120,
           {" AND ".join(_FLAGS)} AS is_aligned,
           close / lag(close) OVER w - 1 AS close_ret, row_number() OVER w AS bar_no,
           count(*) OVER (PARTITION BY symbol) AS n_stored
    FROM ({MA_LADDER}) {IN_DATE_ORDER}"""

BULLISH_SCREEN = f"""
    SELECT symbol, last_date, close, rel_volume, drawdown, ma_gap, stochastic_position, bias_ratio
    FROM ({snapshots("FROM stored_bars", "SELECT DATE '2025-12-01'")})
    WHERE {" + ".join(_FLAGS)} = 4 AND symbol IN (SELECT symbol FROM listings)"""

MA_CROSSOVERS = f"""
    SELECT symbol, trade_date, flag_name, if(is_on, 'up', 'down') AS direction, close
    FROM (SELECT *, unnest({list(_FLAGS)}) AS flag_name, unnest([{", ".join(_FLAGS)}]) AS is_on
          FROM ({FLAGGED_BARS}))
    QUALIFY is_on <> lag(is_on) OVER (PARTITION BY symbol, flag_name ORDER BY trade_date)"""

ALIGNMENT_RUNS = f"""
    SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_bars,
           arg_max(close, bar_no) / arg_min(close, bar_no) - 1 AS run_return,
           bool_or(bar_no = n_stored) AS is_ongoing
    FROM (SELECT *, bar_no - row_number() OVER w AS run
          FROM ({FLAGGED_BARS}) WHERE is_aligned {IN_DATE_ORDER})
    GROUP BY symbol, run"""

MARKET_BREADTH = f"""
    SELECT market, trade_date, count(*) AS n_symbols, count(*) FILTER (close_ret > 0) AS n_up,
           count(*) FILTER (close_ret < 0) AS n_down,
           count(*) FILTER (close_gt_ma_120) AS n_above_ma_120,
           count(*) FILTER (is_aligned) AS n_aligned, avg(close_ret) AS mean_return,
           sum(volume)::BIGINT AS total_volume
    FROM ({FLAGGED_BARS}) GROUP BY market, trade_date"""

VOLUME_LEADERS = f"""
    SELECT trade_date,
           (row_number() OVER (PARTITION BY trade_date
                               ORDER BY round(volume / avg_volume_20, 9) DESC, symbol))::INT AS place,
           symbol, volume, avg_volume_20, volume / avg_volume_20 AS rel_volume
    FROM (SELECT *, avg(volume) OVER (w ROWS 19 PRECEDING) AS avg_volume_20
          FROM stored_bars {IN_DATE_ORDER})
    WHERE volume > 0 AND avg_volume_20 > 0 QUALIFY place <= 10"""

WORST_DRAWDOWNS = f"""
    WITH troughs AS (
        SELECT symbol, peak_close, trade_date AS trough_date, close AS trough_close,
               (peak_close - close) / peak_close AS drawdown
        FROM (SELECT *, max(close) OVER (w RANGE INTERVAL 364 DAYS PRECEDING) AS peak_close
              FROM stored_bars {IN_DATE_ORDER})
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, trade_date) = 1
    )
    SELECT symbol,
           (SELECT max(trade_date) FROM stored_bars b WHERE b.symbol = t.symbol AND close = peak_close
            AND trade_date BETWEEN trough_date - 364 AND trough_date) AS peak_date,
           peak_close, trough_date, trough_close, drawdown,
           (SELECT min(trade_date) FROM stored_bars b WHERE b.symbol = t.symbol
            AND close >= peak_close AND trade_date > trough_date) AS recovery_date
    FROM troughs t"""

SIGNAL_OUTCOMES = f"""
    SELECT {", ".join(_FLAGS)}, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
           avg(label_return) AS mean_return, stddev_samp(label_return) AS std_return,
           avg((label_return > 0)::INT) AS share_up
    FROM ({FEATURE_HISTORY}) GROUP BY ALL"""
