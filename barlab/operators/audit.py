"""Creation, compaction and analysis of audit log entries."""

from pyspark.sql import DataFrame

from barlab.functions.formulas import project, aggregate_by
from barlab.functions.prices import (
    AUDIT_PAYLOAD,
    LATEST_ANY_MARKET_ORDER,
    REJECT_REASONS,
)
from barlab.functions.text import parse_legacy_audit_number
from barlab.operators.joins import skew_aware_join
from barlab.operators.validation import choose_bars, filter_rejected
from barlab.sources.schemas import AUDIT_KEY, BAR_KEY

# Maps each typed column to its key in the legacy (non-JSON) payload.
LEGACY_PAYLOAD_KEYS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "jump": "pct_change",
}


def get_rejects_with_payload(validated: DataFrame) -> DataFrame:
    """Return rejected rows with their numeric values serialized as JSON in ``raw_data``."""
    lineage_cols = ("download_id", "row_no")
    return project(
        filter_rejected(validated),
        *lineage_cols,
        *AUDIT_KEY,
        "jump",
        raw_data=AUDIT_PAYLOAD,
    )


def compact(audit_log: DataFrame) -> DataFrame:
    """Deduplicate by bar and reason, keeping the longest payload because some were truncated."""
    payloads = aggregate_by(audit_log, [*AUDIT_KEY, "raw_data"], n_copies="count(*)")
    return aggregate_by(
        payloads,
        AUDIT_KEY,
        raw_data="min_by(raw_data, struct(-length(raw_data), raw_data))",
        n_entries="sum(n_copies)",
        n_payloads="count(*)",
    )


def enrich_audit_log(audit_log: DataFrame, validated: DataFrame) -> DataFrame:
    """Parse legacy payloads and add the latest valid close received for the same bar."""
    latest_bars = choose_bars(validated, LATEST_ANY_MARKET_ORDER)
    replacements = project(latest_bars, *BAR_KEY, replacement_close="close")
    parsed_cols = {
        name: parse_legacy_audit_number("raw_data", key)
        for name, key in LEGACY_PAYLOAD_KEYS.items()
    }
    entries = project(audit_log.distinct(), *AUDIT_KEY, "raw_data", **parsed_cols)
    return skew_aware_join(entries, replacements, BAR_KEY, "left")


def compute_monthly_reject_rates(audit_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare rejected and stored bar counts by month. A bar logged multiple times counts once."""
    month = "trunc(trade_date, 'MONTH')"
    reason_flags = {
        reason: f"bool_or(reason = '{reason}')" for reason in REJECT_REASONS
    }
    logged_bars = aggregate_by(audit_log, BAR_KEY, **reason_flags)
    reject_counts = aggregate_by(
        project(logged_bars, "*", month_start=month),
        ["month_start"],
        **{f"n_{reason}": f"count_if({reason})" for reason in REJECT_REASONS},
        n_rejected="count(*)",
        n_symbols_hit="count(DISTINCT symbol)",
    )
    flagged = bars.join(
        project(logged_bars, *BAR_KEY, was_logged="true"), list(BAR_KEY), "left"
    )
    stored_counts = aggregate_by(
        project(flagged, "was_logged", month_start=month),
        ["month_start"],
        n_stored="count(*)",
        n_in_both="count(was_logged)",
    )
    return project(
        stored_counts.join(reject_counts, "month_start", "full").fillna(0),
        "month_start",
        "n_stored",
        *reject_counts.columns[1:],
        reject_rate="n_rejected / (n_stored + n_rejected - n_in_both)",
    )
