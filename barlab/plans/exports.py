"""Exports for downstream consumers. Each function reads back and returns the rows it wrote."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from barlab.defaults import SPLIT_SEED, TEST_FRACTION
from barlab.functions.formulas import with_columns
from barlab.operators.features import build_snapshots
from barlab.operators.history import with_bar_number
from barlab.operators.labels import build_labelled_set
from barlab.sources.outputs import publish, publish_dates
from barlab.sources.schemas import BAR_KEY
from barlab.sources.store import YEAR_PARTITIONING


def export_history(bars: DataFrame, location: str) -> DataFrame:
    """Publish all bars with their bar numbers, partitioned by year and sorted by key within each file.

    The shuffle for numbering the bars also parallelizes the write, avoiding a single task per year.
    """
    numbered = with_bar_number(with_columns(bars, **YEAR_PARTITIONING))
    return publish(
        numbered.sortWithinPartitions(*YEAR_PARTITIONING, *BAR_KEY),
        location,
        list(YEAR_PARTITIONING),
    )


def export_snapshots(
    bars: DataFrame, pred_dates: Collection[date], location: str
) -> DataFrame:
    """Publish feature snapshots partitioned by date, overwriting only the ``pred_dates`` partitions."""
    return publish_dates(
        build_snapshots(bars, pred_dates), location, "pred_date", pred_dates
    )


def export_labelled_set(
    bars: DataFrame,
    pred_date: date,
    location: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Publish features and labels, partitioned into ``split=train`` and ``split=test``."""
    labelled = build_labelled_set(bars, pred_date, test_fraction, seed)
    with_split = with_columns(labelled, split="IF(is_test, 'test', 'train')")
    return publish(with_split, location, partition_by=["split"]).drop("split")
