"""DuckDB SQL equivalents of the time series queries, run on views named after the input tables."""

from itertools import combinations

from barlab.queries.loading_sql import BAR, REFRESH_STORE

LENGTHS = (5, 10, 20, 60, 120, 240)
SERIES = ("close", *(f"ma_{length}" for length in LENGTHS))
IN_DATE_ORDER = "WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"

_AVERAGES = ", ".join(
    f"avg(close) OVER (w ROWS {n - 1} PRECEDING) AS ma_{n}" for n in LENGTHS
)

DATE_RANGE = f"""
    SELECT {BAR} FROM stored_bars WHERE trade_date BETWEEN DATE '2020-12-24' AND DATE '2025-12-03'"""

LATEST_BARS = f"""
    SELECT {BAR}, (row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC))::INT AS recency
    FROM stored_bars QUALIFY recency <= 20"""

LONGEST_HISTORY = """
    SELECT *, (max(last_date) OVER () - last_date)::INT AS days_behind,
           max(n_bars) OVER () AS max_bars, n_bars = max_bars AS is_longest
    FROM (SELECT symbol, count(*) AS n_bars, min(trade_date) AS first_date,
                 max(trade_date) AS last_date
          FROM stored_bars GROUP BY symbol)"""

ORDERED_HISTORY = f"""
    SELECT {BAR}, year(trade_date)::INT AS trade_year, row_number() OVER w AS bar_no
    FROM stored_bars {IN_DATE_ORDER}"""

MA_LADDER = f"SELECT {BAR}, {_AVERAGES} FROM stored_bars {IN_DATE_ORDER}"

UPDATE_MA_LADDER = f"""
    SELECT {BAR}, {_AVERAGES}, bool_or(is_new) OVER (w ROWS 239 PRECEDING) AS is_affected
    FROM ({REFRESH_STORE}) {IN_DATE_ORDER}"""

_INDEXES = ", ".join(
    f"abs(ma_{fast} - ma_{slow}) * (ma_{fast} + ma_{slow}) AS ma_index_{fast}_{slow}"
    for fast, slow in combinations(LENGTHS, 2)
)
MA_INDEX = f"SELECT symbol, trade_date, close, {_INDEXES} FROM ({MA_LADDER})"

_RETURNS = ", ".join(
    f"{column} / lag({column}) OVER w - 1 AS {column}_ret" for column in SERIES
)
_PRIOR_RETURNS = ", ".join(
    f"lag({column}) OVER w / lag({column}, 2) OVER w - 1 AS {column}_prior_ret"
    for column in SERIES
)
LATEST_RETURNS = f"""
    SELECT symbol, trade_date, close, {_RETURNS}, {_PRIOR_RETURNS}
    FROM ({MA_LADDER}) {IN_DATE_ORDER}
    QUALIFY lead(trade_date) OVER w IS NULL AND close_ret IS NOT NULL"""

MA_CHART_SERIES = f"""
    SELECT symbol, trade_date, unnest({list(SERIES)}) AS series,
           unnest([{", ".join(SERIES)}]) AS value
    FROM ({MA_LADDER}) WHERE trade_date BETWEEN DATE '2024-12-03' AND DATE '2025-12-03'"""

SYMBOL_LOOKBACK = f"""
    SELECT request_id, symbol, trade_date, {", ".join(SERIES)}
    FROM chart_requests JOIN ({MA_LADDER}) USING (symbol)
    WHERE coalesce(end_date, DATE '2025-12-03') - trade_date
          BETWEEN 0 AND coalesce(duration_days, 1825)"""
