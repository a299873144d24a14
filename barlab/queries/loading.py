"""Queries that validate downloads and landed files, and build and refresh the store."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from barlab.defaults import MARKETS
from barlab.functions.formulas import project, aggregate_by
from barlab.operators import audit
from barlab.operators.validation import choose_bars, validate, validate_by_symbol
from barlab.plans import corrections, load
from barlab.queries.common import (
    AS_OF,
    downloads,
    landed_files,
    read,
    create_temp_store,
)
from barlab.runtime import cached, new_temp_path
from barlab.sources.folders import ConcurrentWriteError
from barlab.sources.outputs import publish
from barlab.sources.schemas import AUDIT_KEY, BAR_COLUMNS
from barlab.sources.store import Store, read_bars


def _create_seeded_store(spark: SparkSession, folder: str) -> Store:
    return create_temp_store(spark).adopt(
        read_bars(spark, folder), read(spark, folder, "audit_log")
    )


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and rejected downloaded rows separately, and return both with any rejection reason."""
    raw = read(spark, folder, "raw_bars")
    return load.publish_validated_rows(raw, AS_OF, new_temp_path(spark, "validated"))


def rejected_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected rows to a quarantine table, each with its reason and a JSON payload of its values."""
    validated = validate(read(spark, folder, "raw_bars"), AS_OF)
    return publish(
        audit.get_rejects_with_payload(validated), new_temp_path(spark, "quarantine")
    )


def load_raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Parse five years of typed rows from the landed files, quarantining unparseable input."""
    return load.read_files(
        *landed_files(spark, folder), new_temp_path(spark, "quarantine")
    )


def build_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the downloads into an empty store and return its bar table."""
    store = create_temp_store(spark)
    load.load_downloads(store, *downloads(spark, folder))
    return store.bars.read()


def build_store_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files into an empty store and return its bar table."""
    store = create_temp_store(spark)
    load.load_files(store, *landed_files(spark, folder))
    return store.bars.read()


def refresh_store(spark: SparkSession, folder: str) -> DataFrame:
    """Insert downloaded bars missing from the store and return all bars, flagging the new ones."""
    store = _create_seeded_store(spark, folder)
    base_version = store.bars.version()
    load.load_downloads(store, *downloads(spark, folder))
    return project(
        store.bars.read_with_origin(), *BAR_COLUMNS, is_new=f"commit > {base_version}"
    )


def append_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Append the downloads' new rejects to the audit log and count its entries per bar and reason."""
    store = create_temp_store(spark).adopt(audit_log=read(spark, folder, "audit_log"))
    base_version = store.audit.version()
    load.log_rejects(store, *downloads(spark, folder))
    entries = store.audit.read_with_origin()
    return aggregate_by(
        entries, AUDIT_KEY, n_entries="count(*)", is_new=f"min(commit) > {base_version}"
    )


def load_new_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load bars newer than each symbol's latest stored date and return the appended rows."""
    store = create_temp_store(spark).adopt(read_bars(spark, folder))
    base_version = store.bars.version()
    load.top_up(store, *downloads(spark, folder))
    return store.bars.changes_since(base_version).drop("change")


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert vendor corrections and return all bars, marked as inserted, updated or unchanged."""
    store = create_temp_store(spark).adopt(read_bars(spark, folder))
    base_version = store.bars.version()
    load.upsert(store, *downloads(spark, folder))
    outcome_expr = f"IF(commit <= {base_version}, 'unchanged', IF(change = 'insert', 'inserted', 'updated'))"
    return project(store.bars.read_with_origin(), *BAR_COLUMNS, outcome=outcome_expr)


def refresh_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load each download atomically and report whether it was inserted or skipped."""
    store = create_temp_store(spark).adopt(read_bars(spark, folder))
    return load.load_whole_downloads(store, *downloads(spark, folder))


def resume_store_build(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted store build, restart it and summarize the result per symbol.

    The first attempt stops after writing the first market's bars but before logging its rejects.
    """
    raw, listings, as_of = downloads(spark, folder)
    store = create_temp_store(spark).create()
    first_market_rows = validate(
        raw.filter(f"market = '{MARKETS[0]}'"), as_of, listings
    )
    load.append_bars(store, load.first_outcomes(first_market_rows))

    load.load_market_by_market(store, raw, listings, as_of)
    bar_stats = aggregate_by(
        store.bars.read(),
        ["symbol"],
        n_bars="count(*)",
        n_tw_bars="count_if(market = 'TW')",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
    )
    reject_counts = aggregate_by(store.audit.read(), ["symbol"], n_audit="count(*)")
    return bar_stats.join(reject_counts, "symbol", "full").fillna(0)


def overlapping_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate two market loads and a compaction running concurrently, and return the bar table.

    The exchange's load prepares its bars, but the other two jobs commit first. Its append fails with
    a write conflict, so it retries and inserts only the bars that are still missing.
    """
    raw, listings, as_of = downloads(spark, folder)
    exchange_listings, otc_listings = (
        listings.filter(f"market = '{market}'") for market in MARKETS
    )
    store = _create_seeded_store(spark, folder)
    snapshot = store.bars.pinned()
    with cached(
        validate_by_symbol(raw, as_of, exchange_listings, choose_bars)
    ) as incoming_bars:
        pending_bars = load.new_bars(snapshot, incoming_bars)
        load.load_downloads(store, raw, otc_listings, as_of)
        store.bars.compact()
        with suppress(ConcurrentWriteError):
            snapshot.append(pending_bars)
    load.load_downloads(store, raw, exchange_listings, as_of)
    return project(
        store.bars.read_with_origin(),
        *BAR_COLUMNS,
        is_new=f"changed_in > {snapshot.version()}",
    )


def restore_rejected_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Restore valid bars rejected by the price jump rule and return each logged reject's outcome."""
    store = _create_seeded_store(spark, folder)
    load.load_downloads(store, *downloads(spark, folder))
    return corrections.restore_rejected(store, *downloads(spark, folder))


def split_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust the refreshed bars for corporate actions and compute split-adjusted returns and drawdowns."""
    raw, listings, as_of = downloads(spark, folder)
    store = create_temp_store(spark).adopt(read_bars(spark, folder))
    load.load_downloads(store, raw, listings, as_of)
    return corrections.publish_adjusted(
        store.bars.read(), raw, as_of, f"{store.location}/adjusted_bars"
    )


def compact_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the audit log to one entry per rejected bar and reason, and write the result."""
    compacted = audit.compact(read(spark, folder, "audit_log"))
    return publish(compacted, new_temp_path(spark, "compact-audit"))
