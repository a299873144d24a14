"""Definitions and incremental updates for tables derived from the bars."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.formulas import with_columns, is_in_dates
from barlab.operators.averages import restate_averages, with_moving_averages
from barlab.operators.changes import find_new_bars, detect_changes
from barlab.operators.features import build_snapshots
from barlab.operators.lookback import find_affected_lookbacks
from barlab.runtime import cached, estimate_task_count
from barlab.sources import schemas
from barlab.sources.store import YEAR_PARTITIONING, read_pruned
from barlab.sources.table import Table


def moving_average_table(spark: SparkSession, location: str) -> Table:
    """Get or create the table of bars with their moving averages."""
    return Table(
        spark, location, schemas.MOVING_AVERAGE_BARS, schemas.BAR_KEY, YEAR_PARTITIONING
    ).create()


def snapshot_table(spark: SparkSession, location: str) -> Table:
    """Get or create the feature snapshot table, partitioned by prediction date."""
    partitioning = {"pred_date": "pred_date"}
    return Table(
        spark, location, schemas.SNAPSHOTS, ("symbol", "pred_date"), partitioning
    ).create()


def update_moving_averages(
    table: Table,
    bars: DataFrame,
    take_corrections: bool = True,
    n_tasks: int | None = None,
) -> None:
    """Merge new bars, and optionally corrected ones, into the table and recompute the affected averages.

    New bars already partitioned by symbol into ``n_tasks`` partitions are not shuffled again.
    """
    table = table.pinned()
    if table.version() == 0:
        table.append(with_moving_averages(bars))
        return
    with cached(bars):
        existing = read_pruned(table, bars).selectExpr(*schemas.BAR_COLUMNS)
        if take_corrections:
            changes = detect_changes(bars, existing, table.key)
        else:
            changes = with_columns(
                find_new_bars(bars, existing, by_symbol=True), change="'insert'"
            )
        with cached(changes):
            table.commit(
                restate_averages(
                    table.read().selectExpr(*schemas.BAR_COLUMNS), changes, n_tasks
                )
            )


def write_snapshots(
    table: Table,
    bars: DataFrame,
    pred_dates: Collection[date],
    source_version: int | None = None,
) -> None:
    """Overwrite the snapshots for the given dates, leaving other dates unchanged."""
    table = table.pinned()
    stale_keys = (
        table.read().filter(is_in_dates("pred_date", pred_dates)).select(*table.key)
    )
    partitioned_bars = bars.repartition(estimate_task_count(bars), "symbol")
    changes = with_columns(
        build_snapshots(partitioned_bars, pred_dates), change="'insert'"
    ).unionByName(with_columns(stale_keys, change="'delete'"), allowMissingColumns=True)
    table.commit(changes, source_version)


def sync_snapshots(table: Table, bars: Table, pred_dates: Collection[date]) -> None:
    """Incrementally sync a snapshot table with a bar table and backfill any missing ``pred_dates``.

    The snapshot table tracks the last bar table version it processed. Only snapshots whose
    lookback window contains a bar written since that version are recomputed.
    """
    bars, pinned_table = bars.pinned(), table.pinned()
    synced_version = pinned_table.position()
    source_version = bars.version()
    existing_dates = {
        row.pred_date
        for row in pinned_table.read().select("pred_date").distinct().collect()
    }
    if synced_version is None:
        write_snapshots(
            table, bars.read(), existing_dates.union(pred_dates), source_version
        )
        return
    if synced_version < source_version:
        with cached(
            find_affected_lookbacks(bars.changes_since(synced_version), existing_dates)
        ) as affected:
            recomputed = build_snapshots(bars.read(), existing_dates, only=affected)
            changes = affected.join(recomputed, list(table.key), "left")
            pinned_table.commit(
                with_columns(
                    changes, change="IF(last_date IS NULL, 'delete', 'update')"
                ),
                source_version,
            )
    if missing_dates := set(pred_dates) - existing_dates:
        write_snapshots(table, bars.read(), missing_dates)
