"""DuckDB SQL for the feed monitors' final tables, run against views named after the input tables.

The other streaming jobs have batch equivalents and are checked against the SQL for those queries.
"""

from barlab.queries.loading_sql import BAR, conform_sql

_GRADED_ROWS = f"""
    SELECT *, CASE WHEN trade_date IS NULL OR trade_date > DATE '2025-12-03' THEN 'bad_date'
                   WHEN open + high + low + close IS NULL THEN 'missing_price'
                   WHEN low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
                   THEN 'sound' ELSE 'invalid_price' END AS quality
    FROM (SELECT DISTINCT * FROM ({conform_sql("FROM raw_bars")}))"""

STREAM_QUALITY_COUNTS = f"""
    SELECT time_bucket(INTERVAL 10 MINUTES, make_timestamp(epoch_us(fetched_at))) AS window_start,
           market, count(*) AS n_rows, count(*) FILTER (quality = 'bad_date') AS n_bad_date,
           count(*) FILTER (quality = 'missing_price') AS n_missing_price,
           count(*) FILTER (quality = 'invalid_price') AS n_invalid_price,
           count(*) FILTER (quality = 'sound') AS n_sound
    FROM ({_GRADED_ROWS}) GROUP BY window_start, market"""

STREAM_LATEST_BAR = f"""
    SELECT {BAR}, download_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM ({_GRADED_ROWS}) WHERE quality = 'sound'
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY trade_date DESC, market <> 'TW', download_id DESC, row_no DESC
    ) = 1"""
