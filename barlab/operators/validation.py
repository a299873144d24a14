"""Data quality validation for downloaded rows."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from barlab.defaults import JUMP_THRESHOLD
from barlab.functions.formulas import (
    date_or_current_date,
    with_columns,
    double_literal,
    project,
)
from barlab.functions.indicators import relative_change
from barlab.functions.prices import (
    EARLIEST_DELIVERY_ORDER,
    PRICE_REJECT_REASON,
    PRICE_COLUMNS,
)
from barlab.operators.downloads import (
    MAX_ROWS_IN_ONE_TASK,
    DownloadBatch,
    find_skewed_symbols,
    find_oversized_downloads,
    partition_by_symbol,
    split_by_size,
)
from barlab.operators.ranking import first_per_group
from barlab.runtime import estimate_task_count
from barlab.sources.schemas import BAR_COLUMNS, BAR_KEY, TICKER_KEY


def conform(raw: DataFrame) -> DataFrame:
    """Select the columns required for loading and normalize NaN prices to null."""
    price_exprs = {
        column: f"nanvl({column}, NULL)" for column in (*PRICE_COLUMNS, "adj_close")
    }
    return project(
        raw,
        "download_id",
        "row_no",
        *TICKER_KEY,
        "trade_date",
        **price_exprs,
        volume="volume",
    )


def drop_future_rows(raw: DataFrame, as_of: date | None) -> DataFrame:
    """Drop rows whose trade date is null or after ``as_of`` (today if None).

    These are vendor artefacts, so they are not written to the audit log.
    """
    return raw.filter(f"trade_date <= {date_or_current_date(as_of)}")


def validate(
    raw: DataFrame,
    as_of: date | None,
    listings: DataFrame | None = None,
    threshold: float = JUMP_THRESHOLD,
    max_task_rows: int = MAX_ROWS_IN_ONE_TASK,
) -> DataFrame:
    """Return the deduplicated raw rows up to ``as_of`` with a reject ``reason`` (null if valid).

    Each download is validated independently, and the first failing rule sets the reason: a missing
    price, an invalid price, or a close that changed by more than ``threshold``, in which case ``jump``
    holds the absolute relative change. The change is measured from the previous row with valid prices,
    even if that row was itself a jump, so a stock split rejects one bar rather than all later ones.

    If ``listings`` is given, only rows for listed ordinary shares are included.
    """
    conformed = drop_future_rows(conform(raw), as_of)
    batches = split_by_size(
        conformed, find_oversized_downloads(raw, max_task_rows), listings
    )
    validated = reduce(
        DataFrame.unionByName, (_apply_rules(batch, threshold) for batch in batches)
    )
    return validated.selectExpr(*conformed.columns, "reason", "jump")


def validate_by_symbol(
    raw: DataFrame,
    as_of: date | None,
    listings: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    threshold: float = JUMP_THRESHOLD,
    max_task_rows: int = MAX_ROWS_IN_ONE_TASK,
    n_tasks: int | None = None,
) -> DataFrame:
    """Validate rows as in ``validate``, then apply ``deduplicate`` to select rows per symbol and date.

    The result is partitioned by symbol, so validation, deduplication and downstream joins on symbol share
    one shuffle. Skewed symbols are validated across multiple tasks and only repartitioned by symbol
    after deduplication.
    """
    n_tasks = n_tasks or estimate_task_count(raw)
    is_skewed = find_skewed_symbols(raw, max_task_rows)
    conformed = drop_future_rows(
        conform(raw if is_skewed is None else raw.filter(~is_skewed)), as_of
    )
    validated = _apply_rules(
        partition_by_symbol(conformed, listings, n_tasks), threshold
    )
    deduplicated = deduplicate(
        validated.selectExpr(*conformed.columns, "reason", "jump")
    )
    if is_skewed is None:
        return deduplicated
    skewed_rows = deduplicate(
        validate(raw.filter(is_skewed), as_of, listings, threshold, max_task_rows)
    )
    return deduplicated.unionByName(skewed_rows.repartition(n_tasks, "symbol"))


def kept(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter("reason IS NOT NULL")


def choose_bars(
    validated: DataFrame, preference: str = EARLIEST_DELIVERY_ORDER
) -> DataFrame:
    """Deduplicate valid rows across all downloads and both markets to one bar per symbol and date."""
    return first_per_group(kept(validated), BAR_KEY, preference).selectExpr(
        *BAR_COLUMNS
    )


def triage_jumps(
    raw: DataFrame,
    as_of: date,
    threshold: float = JUMP_THRESHOLD,
    max_task_rows: int = MAX_ROWS_IN_ONE_TASK,
) -> DataFrame:
    """Classify each price jump in a ``kind`` column.

    A jump is a ``corporate_action`` if the adjusted close did not also jump, a ``rebound`` if the close
    is back within ``threshold`` of the last valid close, and otherwise a ``spike``. Each row also
    includes the ``previous_date``, ``previous_close`` and ``previous_adj_close`` of the row it was compared to.
    """
    kind_expr = f"""
        CASE WHEN adj_close > 0 AND previous.adj_close > 0
                  AND {_abs_relative_change("adj_close", "previous.adj_close")} <= {double_literal(threshold)}
             THEN 'corporate_action'
             WHEN {_abs_relative_change("close", "last_kept_close")} <= {double_literal(threshold)} THEN 'rebound'
             ELSE 'spike'
        END"""

    def classify_jumps(batch: DownloadBatch) -> DataFrame:
        with_previous = batch.look_back(
            _apply_rules(batch, threshold),
            previous="IF(fault IS NULL, struct(trade_date, adj_close), NULL)",
            last_kept_close="IF(reason IS NULL, close, NULL)",
        )
        return project(
            with_previous.filter("reason = 'price_jump'"),
            *batch.rows.columns,
            "previous_close",
            "last_kept_close",
            previous_date="previous.trade_date",
            previous_adj_close="previous.adj_close",
            kind=kind_expr,
        )

    batches = split_by_size(
        drop_future_rows(conform(raw), as_of),
        find_oversized_downloads(raw, max_task_rows),
    )
    return reduce(DataFrame.unionByName, map(classify_jumps, batches))


def _abs_relative_change(current: str, previous: str) -> str:
    return f"abs({relative_change(current, previous)})"


def _apply_rules(batch: DownloadBatch, threshold: float) -> DataFrame:
    price_checked = with_columns(batch.rows, fault=PRICE_REJECT_REASON)
    with_previous = batch.look_back(
        price_checked, previous_close="IF(fault IS NULL, close, NULL)"
    )
    abs_change = _abs_relative_change("close", "previous_close")
    is_jump = f"fault IS NULL AND {abs_change} > {double_literal(threshold)}"
    return with_columns(
        with_previous,
        reason=f"IF({is_jump}, 'price_jump', fault)",
        jump=f"IF({is_jump}, {abs_change}, NULL)",
    )
