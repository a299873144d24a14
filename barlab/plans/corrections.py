"""Corrections based on classified price jumps: restore valid bars and adjust for stock splits."""

from datetime import date

from pyspark.sql import DataFrame

from barlab.functions.formulas import project
from barlab.functions.prices import EARLIEST_DELIVERY_ORDER, PRICE_COLUMNS
from barlab.operators.adjustments import adjust_bars, extract_corporate_actions
from barlab.operators.changes import detect_changes
from barlab.operators.listings import filter_listed_tickers
from barlab.operators.ranking import first_per_group
from barlab.operators.validation import triage_jumps
from barlab.plans.load import new_bars
from barlab.runtime import cached
from barlab.sources.outputs import publish
from barlab.sources.schemas import AUDIT_KEY, BAR_COLUMNS, BAR_KEY
from barlab.sources.store import Store, bar_table

_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume", "market")


def restore_rejected(
    store: Store, raw: DataFrame, listings: DataFrame, as_of: date
) -> DataFrame:
    """Insert missing bars whose jump was a corporate action or a rebound, leaving the audit log unchanged.

    Publishes ``reject_outcomes`` under the store location and returns it. Restored bars are first recorded
    in a separate table, so a rerun inserts nothing but still reports them as restored.
    """
    bars = store.bars.pinned()
    restored = bar_table(store.spark, f"{store.location}/restored_bars").create()
    valid_jumps = filter_listed_tickers(
        triage_jumps(raw, as_of).filter("kind <> 'spike'"), listings
    )
    candidates = first_per_group(valid_jumps, BAR_KEY, EARLIEST_DELIVERY_ORDER).select(
        *BAR_COLUMNS
    )
    with cached(candidates), cached(new_bars(bars, candidates)) as missing_bars:
        pinned_restored = restored.pinned()
        pinned_restored.commit(
            detect_changes(missing_bars, pinned_restored.read(), BAR_KEY)
        )
        bars.append(missing_bars)
    outcomes = classify_reject_outcomes(
        store.audit.read(), store.bars.read(), restored.read()
    )
    return publish(outcomes, f"{store.location}/reject_outcomes")


def classify_reject_outcomes(
    audit_log: DataFrame, bars: DataFrame, restored: DataFrame
) -> DataFrame:
    """Join each audit key to its stored bar and label it ``restored``, ``superseded`` or ``unresolved``."""
    values_struct = f"struct({', '.join(_VALUE_COLUMNS)})"
    rejects = audit_log.select(*AUDIT_KEY).distinct()
    restored_values = project(restored, *BAR_KEY, restored_as=values_struct)
    outcome_expr = f"""
        CASE WHEN close IS NULL THEN 'unresolved'
             WHEN restored_as <=> {values_struct} THEN 'restored'
             ELSE 'superseded'
        END"""
    joined = rejects.join(bars, list(BAR_KEY), "left").join(
        restored_values, list(BAR_KEY), "left"
    )
    return joined.selectExpr(*AUDIT_KEY, f"{outcome_expr} AS outcome", *_VALUE_COLUMNS)


def publish_adjusted(
    bars: DataFrame, raw: DataFrame, as_of: date, location: str
) -> DataFrame:
    """Publish bars adjusted for the corporate actions in ``raw``. Each run starts from the unadjusted bars."""
    return publish(
        adjust_bars(bars, extract_corporate_actions(triage_jumps(raw, as_of))), location
    )
