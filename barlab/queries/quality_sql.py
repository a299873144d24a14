"""DuckDB SQL equivalents of the data quality reports, run on views named after the input tables."""

from barlab.queries.loading_sql import (
    FILE_LINES,
    INSPECTED_FILES,
    TICKERS,
    TRIAGED_JUMPS,
    VALIDATED,
    deduplicate_bars_sql,
)

SYMBOL_UNIVERSE = f"""
    SELECT symbol, market, symbol || '.' || market AS ticker,
           EXISTS (FROM listings o WHERE o.symbol = t.symbol AND o.market <> t.market)
               AS on_both_markets,
           (SELECT count(*) FROM stored_bars s WHERE s.symbol = t.symbol) AS n_stored,
           (SELECT max(trade_date) FROM stored_bars s WHERE s.symbol = t.symbol) AS last_stored_date
    FROM ({TICKERS}) t"""

INGEST_STATUS = f"""
    WITH attempts AS (
        SELECT symbol, market, count(download_id) AS n_attempts, count(error_text) AS n_failed,
               first(error_text ORDER BY error_text IS NULL, download_id DESC) AS last_error
        FROM ({TICKERS}) LEFT JOIN download_log USING (symbol, market) GROUP BY symbol, market
    ), delivered AS (
        SELECT symbol, market, count(row_no) AS n_rows, count(trade_date) AS n_dated
        FROM ({TICKERS}) LEFT JOIN (SELECT DISTINCT * FROM raw_bars) USING (symbol, market)
        GROUP BY symbol, market
    )
    SELECT symbol, market,
           CASE WHEN n_dated > 0 THEN 'loaded' WHEN n_rows > 0 THEN 'no_date'
                WHEN n_failed > 0 THEN 'failed' WHEN n_attempts > 0 THEN 'empty'
                ELSE 'not_fetched' END AS status,
           n_attempts, n_failed, n_rows, n_dated, last_error
    FROM attempts JOIN delivered USING (symbol, market)"""

FILE_STATUS = f"""
    WITH files AS ({INSPECTED_FILES}), counts AS (
        SELECT file_id, count(kind) AS n_lines, count(*) FILTER (kind = 'malformed') AS n_malformed,
               count(*) FILTER (kind = 'bad_date') AS n_bad_date,
               count(*) FILTER (kind = 'good') AS n_rows
        FROM files LEFT JOIN ({FILE_LINES}) USING (file_id) WHERE fault IS NULL GROUP BY file_id
    )
    SELECT file_id, file_name, coalesce(fault, if(n_rows = 0, 'no_rows', 'loaded')) AS status,
           n_lines, n_malformed, n_bad_date, n_rows
    FROM files LEFT JOIN counts USING (file_id)"""

LOAD_RECONCILIATION = f"""
    WITH copies AS (
        SELECT symbol, market, download_id, row_no, trade_date, count(*) AS n
        FROM raw_bars GROUP BY ALL
    ), outcomes AS (
        SELECT download_id, row_no, coalesce(reason, 'kept') AS outcome FROM ({VALIDATED})
    )
    SELECT symbol, market, count(DISTINCT download_id) AS n_downloads,
           sum(n)::BIGINT AS n_received, sum(n - 1)::BIGINT AS n_repeats,
           count(*) FILTER (trade_date IS NULL) AS n_undated,
           count(*) FILTER (trade_date > DATE '2025-12-03') AS n_future,
           count(*) FILTER (outcome = 'missing_price') AS n_missing_price,
           count(*) FILTER (outcome = 'invalid_price') AS n_invalid_price,
           count(*) FILTER (outcome = 'price_jump') AS n_price_jump,
           count(*) FILTER (outcome = 'kept') AS n_kept,
           count(DISTINCT trade_date) FILTER (outcome = 'kept') AS n_kept_dates
    FROM copies LEFT JOIN outcomes USING (download_id, row_no) GROUP BY symbol, market"""

JUMP_TRIAGE = f"""
    SELECT download_id, row_no, symbol, trade_date, close, previous_close, last_kept_close, kind
    FROM ({TRIAGED_JUMPS})"""

REVISED_BARS = f"""
    WITH matches AS (
        SELECT k.*, s.close AS stored_close, s.volume AS stored_volume,
               k.open <> s.open OR k.high <> s.high OR k.low <> s.low OR k.close <> s.close
                   OR k.volume IS DISTINCT FROM s.volume AS differs
        FROM ({VALIDATED}) k JOIN stored_bars s USING (symbol, trade_date) WHERE reason IS NULL
    )
    SELECT symbol, trade_date, count(*) OVER bar AS n_seen,
           count(*) FILTER (differs) OVER bar AS n_differing,
           stored_close, close AS latest_close, stored_volume, volume AS latest_volume,
           differs AS latest_differs
    FROM matches WINDOW bar AS (PARTITION BY symbol, trade_date)
    QUALIFY n_differing > 0 AND row_number() OVER (bar ORDER BY download_id DESC, row_no DESC) = 1"""


def _extract_audit_value_sql(name: str) -> str:
    value_expr = f"regexp_extract(raw_data, '''{name}'': ([^,}}]*)[,}}]', 1)"
    return f"try_cast(regexp_extract({value_expr}, '^-?[0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?$') AS DOUBLE)"


AUDIT_REVIEW = f"""
    SELECT symbol, trade_date, reason, raw_data, {_extract_audit_value_sql("Open")} AS open,
           {_extract_audit_value_sql("High")} AS high, {_extract_audit_value_sql("Low")} AS low, {_extract_audit_value_sql("Close")} AS close,
           {_extract_audit_value_sql("pct_change")} AS jump, latest.close AS replacement_close
    FROM (SELECT DISTINCT * FROM audit_log)
    LEFT JOIN ({deduplicate_bars_sql(VALIDATED, "download_id DESC, row_no DESC")}) latest
    USING (symbol, trade_date)"""

REJECT_RATES = """
    SELECT date_trunc('month', trade_date)::DATE AS month_start,
           count(*) FILTER (reason IS NULL) AS n_stored,
           count(*) FILTER (reason = 'missing_price') AS n_missing_price,
           count(*) FILTER (reason = 'invalid_price') AS n_invalid_price,
           count(*) FILTER (reason = 'price_jump') AS n_price_jump,
           count(DISTINCT (symbol, trade_date)) FILTER (reason IS NOT NULL) AS n_rejected,
           count(DISTINCT symbol) FILTER (reason IS NOT NULL) AS n_symbols_hit,
           n_rejected / count(DISTINCT (symbol, trade_date)) AS reject_rate
    FROM (SELECT symbol, trade_date, reason FROM audit_log
          UNION SELECT symbol, trade_date, NULL FROM stored_bars)
    GROUP BY month_start"""

COVERAGE_GAPS = """
    WITH sessions AS (
        SELECT trade_date, row_number() OVER w AS session_no,
               lag(trade_date) OVER w AS session_before, lead(trade_date) OVER w AS session_after
        FROM (SELECT DISTINCT trade_date FROM stored_bars) WINDOW w AS (ORDER BY trade_date)
    ), gaps AS (
        SELECT symbol, lag(session_after) OVER w AS gap_start, session_before AS gap_end,
               session_no - lag(session_no) OVER w - 1 AS n_missing
        FROM stored_bars JOIN sessions USING (trade_date)
        WINDOW w AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY n_missing > 0
    )
    SELECT *, (SELECT count(DISTINCT trade_date) FROM audit_log a
               WHERE a.symbol = gaps.symbol AND trade_date BETWEEN gap_start AND gap_end) AS n_audited
    FROM gaps"""

ONE_BAR_RETURNS = """
    SELECT *, lag(trade_date) OVER w AS previous_date, lag(close) OVER w AS previous_close,
           close / previous_close - 1 AS close_ret
    FROM stored_bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)"""

SUSPICIOUS_MOVES = f"""
    SELECT symbol, trade_date, close, previous_date, previous_close, close_ret,
           (trade_date - previous_date)::INT AS gap_days
    FROM ({ONE_BAR_RETURNS}) WHERE abs(close_ret) > 0.2"""
