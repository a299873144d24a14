"""Jobs for loading downloads and landed files into the store.

Loads are idempotent: each writes only what is missing from the store, so no progress tracking is
needed and an interrupted load can be resumed by rerunning it. The same applies after a
``ConcurrentWriteError``, which is raised if another job wrote to the table during the load.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barlab.defaults import MARKETS
from barlab.functions.formulas import with_columns, aggregate_by
from barlab.functions.prices import EARLIEST_DELIVERY_ORDER, LATEST_DELIVERY_ORDER
from barlab.operators import landed
from barlab.operators.audit import get_rejects_with_payload
from barlab.operators.changes import find_new_rows, find_new_bars, detect_changes
from barlab.operators.ranking import first_per_group
from barlab.operators.transactions import resolve_download_conflicts
from barlab.operators.validation import (
    choose_bars,
    kept,
    filter_rejected,
    validate,
    validate_by_symbol,
)
from barlab.runtime import cached, checkpoint, run_concurrently
from barlab.sources.outputs import publish
from barlab.sources.schemas import AUDIT_KEY, BAR_KEY, DOWNLOAD_KEY
from barlab.sources.store import Store, read_pruned
from barlab.sources.table import Table


def first_outcomes(validated: DataFrame) -> DataFrame:
    """Deduplicate each symbol and date to its earliest valid row and its earliest row per reject reason."""
    return first_per_group(validated, AUDIT_KEY, EARLIEST_DELIVERY_ORDER)


def new_bars(bars: Table, incoming: DataFrame) -> DataFrame:
    """Return the incoming bars, one per symbol and date, that are not yet in the table."""
    return find_new_bars(incoming, read_pruned(bars, incoming), by_symbol=True)


def append_bars(store: Store, validated: DataFrame) -> None:
    """Append the valid rows whose symbol and date are not yet in the store.

    Unless the store is empty, ``validated`` is read twice and should be cached.
    """
    bars = store.bars.pinned()
    bars.append(new_bars(bars, kept(validated)))


def append_audit(store: Store, validated: DataFrame) -> None:
    """Append the rejected rows whose symbol, date and reason are not yet in the audit log.

    As in ``append_bars``, ``validated`` is read twice and should be cached.
    """
    audit = store.audit.pinned()
    entries = get_rejects_with_payload(validated)
    existing_keys = read_pruned(audit, entries).select(*AUDIT_KEY).distinct()
    audit.append(find_new_rows(entries, existing_keys, AUDIT_KEY))


def load_downloads(
    store: Store, raw: DataFrame, listings: DataFrame, as_of: date
) -> None:
    """Run the standard append-only load: insert new bars and log new rejects."""
    store.create()
    with cached(validate_by_symbol(raw, as_of, listings, first_outcomes)) as validated:
        run_concurrently(
            store.spark,
            lambda: append_bars(store, validated),
            lambda: append_audit(store, validated),
        )


def load_market_by_market(
    store: Store, raw: DataFrame, listings: DataFrame, as_of: date
) -> None:
    """Run the standard load one market at a time, for smaller commits.

    The preferred market is loaded first, so it still takes precedence on duplicate keys.
    """
    for market in MARKETS:
        load_downloads(store, raw.filter(col("market") == market), listings, as_of)


def log_rejects(store: Store, raw: DataFrame, listings: DataFrame, as_of: date) -> None:
    """Log new rejects without loading bars. Use this with the loads below that write only bars."""
    with cached(
        first_outcomes(filter_rejected(validate(raw, as_of, listings)))
    ) as rejects:
        append_audit(store.create(), rejects)


def top_up(store: Store, raw: DataFrame, listings: DataFrame, as_of: date) -> None:
    """Append only the bars after each symbol's high-water mark (its latest stored trade date)."""
    bars = store.create().bars.pinned()
    high_water_marks = aggregate_by(
        bars.read(), ["symbol"], stored_until="max(trade_date)"
    )
    incoming = choose_bars(validate(raw, as_of, listings)).join(
        high_water_marks, "symbol", "left"
    )
    bars.append(incoming.filter("stored_until IS NULL OR trade_date > stored_until"))


def upsert(store: Store, raw: DataFrame, listings: DataFrame, as_of: date) -> None:
    """Insert new bars and update stored bars that differ from the latest download."""
    bars = store.create().bars.pinned()
    with cached(
        choose_bars(validate(raw, as_of, listings), LATEST_DELIVERY_ORDER)
    ) as latest:
        bars.commit(detect_changes(latest, read_pruned(bars, latest), BAR_KEY))


def load_whole_downloads(
    store: Store, raw: DataFrame, listings: DataFrame, as_of: date
) -> DataFrame:
    """Insert each download atomically, skipping any with a key conflict, and return their statuses."""
    bars = store.create().bars.pinned()
    with cached(
        kept(validate(raw, as_of, listings)).drop("adj_close", "reason", "jump")
    ) as valid_rows:
        statuses = checkpoint(
            resolve_download_conflicts(valid_rows, read_pruned(bars, valid_rows))
        )
        inserted = statuses.filter("status = 'inserted'")
        bars.append(valid_rows.join(inserted, list(DOWNLOAD_KEY), "left_semi"))
    return statuses


def load_files(
    store: Store, files: DataFrame, listings: DataFrame, as_of: date
) -> None:
    """Run the standard load from text files.

    Also publishes a file status report and the quarantined records under the store location.
    """
    with cached(landed.parse_files(files, listings, as_of)) as parsed:
        downloads = landed.to_download_rows(landed.filter_loadable_rows(parsed))
        run_concurrently(
            store.spark,
            lambda: load_downloads(store, downloads, listings, as_of),
            lambda: publish(
                landed.summarize_file_status(parsed), f"{store.location}/file_status"
            ),
            lambda: publish(
                landed.get_quarantine_records(parsed),
                f"{store.location}/file_quarantine",
            ),
        )


def read_files(
    files: DataFrame, listings: DataFrame, as_of: date, quarantine_location: str
) -> DataFrame:
    """Parse landed files into typed rows and publish unreadable records to ``quarantine_location``."""
    parsed = landed.parse_files(files, listings, as_of)
    publish(landed.get_quarantine_records(parsed), quarantine_location)
    return landed.filter_loadable_rows(parsed)


def publish_validated_rows(raw: DataFrame, as_of: date, location: str) -> DataFrame:
    """Publish validated rows, partitioned into ``outcome=kept`` and ``outcome=rejected``."""
    validated = validate(raw, as_of).drop("jump")
    with_outcome = with_columns(
        validated, outcome="IF(reason IS NULL, 'kept', 'rejected')"
    )
    return publish(with_outcome, location, partition_by=["outcome"]).drop("outcome")
