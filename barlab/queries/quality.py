"""Data quality reports for the feed and the store."""

from pyspark.sql import DataFrame, SparkSession

from barlab.operators import audit, feed_reports, history, landed, listings
from barlab.operators.validation import triage_jumps, validate
from barlab.queries.common import AS_OF, landed_files, read
from barlab.sources.store import read_bars


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    """List the tickers to download, each with its stored bar count and latest stored date."""
    return listings.build_symbol_universe(
        read(spark, folder, "listings"), read_bars(spark, folder)
    )


def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report the download status of each listed ticker."""
    tables = (
        read(spark, folder, name) for name in ("listings", "download_log", "raw_bars")
    )
    return feed_reports.get_ingest_status(*tables)


def file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landed file's load status and its line counts by parse outcome."""
    return landed.summarize_file_status(
        landed.parse_files(*landed_files(spark, folder))
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each ticker's downloaded row count against its validation outcomes."""
    return feed_reports.reconcile_row_counts(read(spark, folder, "raw_bars"), AS_OF)


def approx_raw_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct symbols and bars across the overlapping downloads."""
    return feed_reports.estimate_coverage(read(spark, folder, "raw_bars"), AS_OF)


def jump_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify rejected price jumps as corporate actions, rebounds or spikes."""
    jumps = triage_jumps(read(spark, folder, "raw_bars"), AS_OF)
    close_columns = ("close", "previous_close", "last_kept_close")
    return jumps.select(
        "download_id", "row_no", "symbol", "trade_date", *close_columns, "kind"
    )


def revised_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars whose prices or volume differ in the new downloads."""
    validated = validate(read(spark, folder, "raw_bars"), AS_OF)
    return feed_reports.find_revised_bars(validated, read_bars(spark, folder))


def audit_review(spark: SparkSession, folder: str) -> DataFrame:
    """Parse logged rejects into typed prices and add any valid replacement close from the downloads."""
    validated = validate(read(spark, folder, "raw_bars"), AS_OF)
    return audit.enrich_audit_log(read(spark, folder, "audit_log"), validated)


def reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly reject counts by reason, stored bar counts and reject rates."""
    return audit.compute_monthly_reject_rates(
        read(spark, folder, "audit_log"), read_bars(spark, folder)
    )


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each symbol's stored history and count the missing dates with logged rejects."""
    return history.find_coverage_gaps(
        read_bars(spark, folder), read(spark, folder, "audit_log")
    )


def suspicious_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars whose close moved by more than twice the normal daily price limit."""
    return history.find_suspicious_moves(read_bars(spark, folder))
