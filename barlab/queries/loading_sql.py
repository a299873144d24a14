"""DuckDB SQL equivalents of the loading queries, run on views named after the input tables."""

BAR = "trade_date, symbol, open, high, low, close, volume, market"
TICKERS = "SELECT DISTINCT symbol, market FROM listings WHERE length(symbol) = 4"


def conform_sql(raw_sql: str) -> str:
    """Build SQL that replaces NaN prices in ``raw_sql`` with null.

    NaN is matched as a string because DuckDB skips ``isnan`` when Parquet statistics suggest there is none.
    """
    price_exprs = ", ".join(
        f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END AS {column}"
        for column in ("open", "high", "low", "close", "adj_close")
    )
    return f"SELECT * REPLACE ({price_exprs}) FROM ({raw_sql})"


def validated(raw_sql: str) -> str:
    """Build SQL for the distinct rows up to the as-of date, with their previous bar and rejection reason."""
    return f"""
        WITH dated AS (
            SELECT DISTINCT download_id, row_no, symbol, market, trade_date,
                            open, high, low, close, adj_close, volume
            FROM ({conform_sql(raw_sql)}) WHERE trade_date <= DATE '2025-12-03'
        ), checked AS (
            SELECT *, CASE WHEN open + high + low + close IS NULL THEN 'missing_price'
                           WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
                                OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high
                           THEN 'invalid_price' END AS reason
            FROM dated
        ), sound AS (
            SELECT * EXCLUDE (reason), lag(trade_date) OVER w AS previous_date,
                   lag(close) OVER w AS previous_close, lag(adj_close) OVER w AS previous_adj_close
            FROM checked WHERE reason IS NULL
            WINDOW w AS (PARTITION BY download_id, symbol, market ORDER BY trade_date, row_no)
        )
        SELECT *, CASE WHEN abs(close / previous_close - 1) > 0.5 THEN 'price_jump' END AS reason
        FROM sound
        UNION ALL BY NAME
        SELECT * FROM checked WHERE reason IS NOT NULL"""


def deduplicate_bars_sql(validated_sql: str, order_by: str) -> str:
    """Build SQL that keeps the first valid bar per symbol and date, ranked by ``order_by``."""
    return f"""
        SELECT {BAR} FROM ({validated_sql}) WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {order_by}) = 1"""


VALIDATED = validated("FROM raw_bars")
VALIDATED_LISTED = validated(
    f"FROM raw_bars SEMI JOIN ({TICKERS}) USING (symbol, market)"
)
REJECTED_KEYS = f"""
    SELECT DISTINCT symbol, trade_date, reason FROM ({VALIDATED_LISTED}) WHERE reason IS NOT NULL"""

CLEAN_BARS = f"SELECT * EXCLUDE (previous_date, previous_close, previous_adj_close) FROM ({VALIDATED})"

BUILD_STORE = deduplicate_bars_sql(
    VALIDATED_LISTED, "market <> 'TW', download_id, row_no"
)

REFRESH_STORE = f"""
    SELECT {BAR}, false AS is_new FROM stored_bars
    UNION ALL
    SELECT {BAR}, true FROM ({BUILD_STORE}) ANTI JOIN stored_bars USING (symbol, trade_date)"""

APPEND_AUDIT = f"""
    SELECT symbol, trade_date, reason, count(*) AS n_entries, false AS is_new
    FROM audit_log GROUP BY symbol, trade_date, reason
    UNION ALL
    SELECT *, 1, true FROM ({REJECTED_KEYS}) ANTI JOIN audit_log USING (symbol, trade_date, reason)"""

LOAD_NEW_SESSIONS = f"""
    SELECT * FROM ({BUILD_STORE}) b
    WHERE NOT EXISTS (FROM stored_bars s WHERE s.symbol = b.symbol AND s.trade_date >= b.trade_date)"""

UPSERT_BARS = f"""
    WITH latest AS ({deduplicate_bars_sql(VALIDATED_LISTED, "market <> 'TW', download_id DESC, row_no DESC")})
    SELECT n.*, CASE WHEN s.symbol IS NULL THEN 'inserted'
                     WHEN n.open = s.open AND n.high = s.high AND n.low = s.low
                          AND n.close = s.close AND n.market = s.market
                          AND n.volume IS NOT DISTINCT FROM s.volume THEN 'unchanged'
                     ELSE 'updated' END AS outcome
    FROM latest n LEFT JOIN stored_bars s ON s.symbol = n.symbol AND s.trade_date = n.trade_date
    UNION ALL
    SELECT {BAR}, 'unchanged' FROM stored_bars ANTI JOIN latest USING (symbol, trade_date)"""

RESUME_STORE_BUILD = f"""
    SELECT symbol, count(market) AS n_bars, count(*) FILTER (market = 'TW') AS n_tw_bars,
           min(trade_date) AS first_date, max(trade_date) AS last_date, count(reason) AS n_audit
    FROM (FROM ({BUILD_STORE}) UNION ALL BY NAME SELECT symbol, reason FROM ({REJECTED_KEYS}))
    GROUP BY symbol"""

COMPACT_AUDIT_LOG = """
    SELECT symbol, trade_date, reason,
           first(raw_data ORDER BY length(raw_data) DESC, raw_data) AS raw_data,
           count(*) AS n_entries, count(DISTINCT raw_data) AS n_payloads
    FROM audit_log GROUP BY symbol, trade_date, reason"""

INSPECTED_FILES = f"""
    SELECT file_id, file_name, symbol, market,
           string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           string_split(lines[1], ',') AS header,
           CASE WHEN symbol IS NULL THEN 'unlisted'
                WHEN coalesce(file_text, '') = '' THEN 'empty'
                WHEN NOT list_has_all(header, ['Date', 'Open', 'High', 'Low', 'Close'])
                THEN 'bad_header' END AS fault
    FROM landed_files LEFT JOIN ({TICKERS}) ON file_name = symbol || '.' || market || '.csv'"""


def _parse_field_sql(
    column: str, pattern: str = "^(-?[0-9]+([.][0-9]+)?)$", sql_type: str = "DOUBLE"
) -> str:
    field_expr = f"fields[list_position(header, '{column}')]"
    return f"try_cast(regexp_extract({field_expr}, '{pattern}', 1) AS {sql_type})"


FILE_LINES = f"""
    SELECT file_id, line_no, symbol, market,
           {_parse_field_sql("Date", "^([0-9]{4}-[0-9]{2}-[0-9]{2})", "DATE")} AS trade_date,
           {_parse_field_sql("Open")} AS open, {_parse_field_sql("High")} AS high, {_parse_field_sql("Low")} AS low,
           {_parse_field_sql("Close")} AS close, {_parse_field_sql("Adj Close")} AS adj_close,
           {_parse_field_sql("Volume", "^(-?[0-9]+)$", "BIGINT")} AS volume,
           CASE WHEN len(fields) <> len(header) THEN 'malformed'
                WHEN trade_date BETWEEN DATE '2020-12-03' AND DATE '2025-12-03' THEN 'good'
                ELSE 'bad_date' END AS kind
    FROM (SELECT *, string_split(line, ',') AS fields
          FROM (SELECT file_id, symbol, market, header,
                       unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
                FROM ({INSPECTED_FILES}) WHERE fault IS NULL)
          WHERE line_no > 1 AND line <> '')"""

LOAD_RAW_BARS = f"SELECT * EXCLUDE (kind) FROM ({FILE_LINES}) WHERE kind = 'good'"

BUILD_STORE_FROM_FILES = deduplicate_bars_sql(
    validated(
        f"SELECT *, file_id AS download_id, line_no AS row_no FROM ({LOAD_RAW_BARS})"
    ),
    "market <> 'TW', download_id, row_no",
)

_TWO_FIRST = deduplicate_bars_sql(
    VALIDATED_LISTED, "market <> 'TWO', download_id, row_no"
)

OVERLAPPING_LOADS = f"""
    SELECT {BAR}, false AS is_new FROM stored_bars
    UNION ALL
    SELECT {BAR}, true FROM ({_TWO_FIRST}) ANTI JOIN stored_bars USING (symbol, trade_date)"""

TRIAGED_JUMPS = f"""
    WITH checked AS ({VALIDATED}), jumps AS (
        SELECT *, (SELECT close FROM checked k
                   WHERE k.download_id = j.download_id AND k.symbol = j.symbol
                     AND k.market = j.market AND k.reason IS NULL
                     AND (k.trade_date, k.row_no) < (j.trade_date, j.row_no)
                   ORDER BY trade_date DESC, row_no DESC LIMIT 1) AS last_kept_close
        FROM checked j WHERE reason = 'price_jump'
    )
    SELECT *, CASE WHEN adj_close > 0 AND previous_adj_close > 0
                        AND abs(adj_close / previous_adj_close - 1) <= 0.5 THEN 'corporate_action'
                   WHEN abs(close / last_kept_close - 1) <= 0.5 THEN 'rebound'
                   ELSE 'spike' END AS kind
    FROM jumps"""

RESTORE_REJECTED_BARS = f"""
    WITH refreshed AS ({REFRESH_STORE}), bars AS (
        SELECT {BAR}, 'superseded' AS outcome FROM refreshed
        UNION ALL
        SELECT {BAR}, 'restored' FROM ({TRIAGED_JUMPS})
        SEMI JOIN ({TICKERS}) USING (symbol, market) ANTI JOIN refreshed USING (symbol, trade_date)
        WHERE kind <> 'spike'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY symbol, trade_date ORDER BY market <> 'TW', download_id, row_no)
    )
    SELECT symbol, trade_date, reason, coalesce(outcome, 'unresolved') AS outcome,
           open, high, low, close, volume, market
    FROM (SELECT symbol, trade_date, reason FROM audit_log UNION {REJECTED_KEYS})
    LEFT JOIN bars USING (symbol, trade_date)"""


def adjust_bars_sql(bars: str, jumps: str) -> str:
    """Build SQL that adjusts ``bars`` for the corporate actions in the triaged ``jumps``."""
    return f"""
        WITH findings AS (
            SELECT *, (close / adj_close) / (previous_close / previous_adj_close) AS ratio
            FROM ({jumps})
            WHERE kind = 'corporate_action' AND previous_date < trade_date AND isfinite(ratio) AND ratio > 0
        ), actions AS (
            SELECT symbol, trade_date, first(ratio ORDER BY download_id DESC, row_no DESC) AS ratio
            FROM findings f
            WHERE NOT EXISTS (
                FROM findings earlier JOIN findings later USING (symbol)
                WHERE symbol = f.symbol AND earlier.trade_date < f.trade_date
                  AND later.trade_date >= f.trade_date AND later.previous_date < earlier.trade_date)
            GROUP BY symbol, trade_date
        ), factors AS (
            SELECT *, coalesce((SELECT product(ratio) FROM actions a
                                WHERE a.symbol = b.symbol AND a.trade_date > b.trade_date), 1) AS factor
            FROM ({bars}) b
        )
        SELECT symbol, trade_date, open * factor AS open, high * factor AS high, low * factor AS low,
               close * factor AS close, volume / factor AS volume, market, factor
        FROM factors"""


SPLIT_ADJUSTED_BARS = f"""
    SELECT *, close / lag(close) OVER w - 1 AS close_ret,
           1 - close / max(close) OVER (w RANGE INTERVAL 364 DAYS PRECEDING) AS drawdown
    FROM ({adjust_bars_sql(REFRESH_STORE, TRIAGED_JUMPS)}) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""
