"""Download feed reports: ingest status, row count reconciliation, revisions and coverage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_estimate, hll_union_agg

from barlab.functions.formulas import day, with_columns, project, aggregate_by
from barlab.functions.prices import PRICE_COLUMNS, REJECT_REASONS
from barlab.operators.downloads import count_row_numbers
from barlab.operators.listings import get_listed_tickers
from barlab.operators.validation import drop_future_rows, kept, validate
from barlab.sources.schemas import BAR_KEY, DOWNLOAD_KEY, TICKER_KEY

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def get_ingest_status(
    listings: DataFrame, download_log: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return each ticker's status: ``loaded``, ``no_date``, ``failed``, ``empty`` or ``not_fetched``."""
    attempts = aggregate_by(
        download_log,
        TICKER_KEY,
        n_attempts="count(*)",
        n_failed="count(error_text)",
        last_error="max_by(error_text, download_id) FILTER (WHERE error_text IS NOT NULL)",
    )
    partial_counts = count_row_numbers(
        with_columns(raw, is_dated="trade_date IS NOT NULL"), [*TICKER_KEY, "is_dated"]
    )
    row_counts = aggregate_by(
        partial_counts,
        TICKER_KEY,
        n_rows="sum(n_distinct)",
        n_dated="sum(IF(is_dated, n_distinct, 0))",
    )
    ticker_stats = (
        get_listed_tickers(listings)
        .join(attempts, list(TICKER_KEY), "left")
        .join(row_counts, list(TICKER_KEY), "left")
    )
    status_expr = """
        CASE WHEN n_dated > 0 THEN 'loaded'
             WHEN n_rows > 0 THEN 'no_date'
             WHEN n_failed > 0 THEN 'failed'
             WHEN n_attempts > 0 THEN 'empty'
             ELSE 'not_fetched'
        END"""
    count_cols = ("n_attempts", "n_failed", "n_rows", "n_dated")
    return with_columns(ticker_stats.fillna(0), status=status_expr).selectExpr(
        *TICKER_KEY, "status", *count_cols, "last_error"
    )


def reconcile_row_counts(raw: DataFrame, as_of: date) -> DataFrame:
    """Count each ticker's received rows by outcome, including those that validation drops silently."""
    partial_counts = count_row_numbers(
        with_columns(raw, is_future=f"trade_date > {day(as_of)}"),
        [*TICKER_KEY, "is_future"],
    )
    count_exprs = {
        "n_received": "sum(n_received)",
        "n_repeats": "sum(n_received - n_distinct)",
        "n_undated": "sum(IF(is_future IS NULL, n_distinct, 0))",
        "n_future": "sum(IF(is_future, n_distinct, 0))",
    }
    received_counts = aggregate_by(
        aggregate_by(partial_counts, DOWNLOAD_KEY, **count_exprs),
        TICKER_KEY,
        n_downloads="count(*)",
        **{name: f"sum({name})" for name in count_exprs},
    )
    outcome_exprs = {
        f"n_{reason}": f"count_if(reason = '{reason}')" for reason in REJECT_REASONS
    }
    outcome_exprs["n_kept"] = "count_if(reason IS NULL)"
    validation_counts = aggregate_by(
        aggregate_by(
            validate(raw, as_of), [*TICKER_KEY, "trade_date"], **outcome_exprs
        ),
        TICKER_KEY,
        **{name: f"sum({name})" for name in outcome_exprs},
        n_kept_dates="count_if(n_kept > 0)",
    )
    return received_counts.join(validation_counts, list(TICKER_KEY), "left").fillna(0)


def find_revised_bars(validated: DataFrame, bars: DataFrame) -> DataFrame:
    """Find stored bars that differ from valid downloaded rows. An insert-only load misses these revisions."""
    values_expr = f"struct({', '.join(PRICE_COLUMNS)}, volume)"
    matches = project(
        kept(validated).join(
            project(bars, *BAR_KEY, stored=values_expr), list(BAR_KEY)
        ),
        # Grouping directly by the join key would send all rows of a frequently polled bar to one task.
        bar="struct(symbol, trade_date, stored.close, stored.volume)",
        seen=f"struct(download_id, row_no, close, volume, NOT stored <=> {values_expr} AS differs)",
    )
    compared = aggregate_by(
        matches,
        ["bar"],
        n_seen="count(*)",
        n_differing="count_if(seen.differs)",
        latest="max(seen)",
    )
    return project(
        compared.filter("n_differing > 0"),
        "bar.symbol",
        "bar.trade_date",
        "n_seen",
        "n_differing",
        stored_close="bar.close",
        latest_close="latest.close",
        stored_volume="bar.volume",
        latest_volume="latest.volume",
        latest_differs="latest.differs",
    )


def estimate_coverage(raw: DataFrame, as_of: date) -> DataFrame:
    """Estimate distinct symbol and bar counts per market and year, with totals under ``ALL``.

    The rollup merges the per-group sketches, so every row is read and hashed once.
    """
    sketches = aggregate_by(
        with_columns(drop_future_rows(raw, as_of), year="year(trade_date)"),
        ["market", "year"],
        n_rows="count(*)",
        symbols=f"hll_sketch_agg(xxhash64(symbol), {SKETCH_BITS})",
        bars=f"hll_sketch_agg(xxhash64(symbol, trade_date), {SKETCH_BITS})",
    )
    totals = sketches.rollup("market", "year").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("symbols")).alias("approx_symbols"),
        hll_sketch_estimate(hll_union_agg("bars")).alias("approx_bars"),
    )
    return totals.selectExpr(
        "coalesce(market, 'ALL') AS market",
        "IF(year IS NULL, 'ALL', format_string('%04d', year)) AS trade_year",
        *totals.columns[2:],
    )
