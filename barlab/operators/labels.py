"""Labels for feature snapshots: the close and return as of the prediction date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from barlab.defaults import SPLIT_SEED, TEST_FRACTION
from barlab.functions.formulas import with_columns, is_in_dates, project
from barlab.functions.sampling import is_held_out
from barlab.operators.features import build_snapshots


def build_labelled_snapshots(bars: DataFrame, pred_dates: Sequence[date]) -> DataFrame:
    """Build snapshots for the given dates, with exact-date and as-of labels.

    ``label_exact`` is the close on the prediction date, or null if there is no bar that day.
    ``label_close`` and ``label_date`` come from that bar, falling back to the snapshot's last bar.
    ``label_return`` is the return from the snapshot's close to ``label_close``.
    """
    pred_date_bars = bars.filter(is_in_dates("trade_date", pred_dates))
    exact_labels = project(
        pred_date_bars, "symbol", pred_date="trade_date", label_exact="close"
    )
    return with_columns(
        build_snapshots(bars, pred_dates).join(
            exact_labels, ["symbol", "pred_date"], "left"
        ),
        label_close="coalesce(label_exact, close)",
        label_date="IF(label_exact IS NULL, last_date, pred_date)",
        label_return="(coalesce(label_exact, close) - close) / close",
    )


def build_traded_snapshots(bars: DataFrame, pred_dates: Sequence[date]) -> DataFrame:
    """Build labelled snapshots for symbols that have a bar on the prediction date."""
    return build_labelled_snapshots(bars, pred_dates).filter("label_exact IS NOT NULL")


def build_labelled_set(
    bars: DataFrame,
    pred_date: date,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Build one date's labelled snapshot, with ``is_test`` marking the symbols held out from training."""
    labelled = build_labelled_snapshots(bars, [pred_date]).drop(
        "pred_date", "last_date"
    )
    return with_columns(labelled, is_test=is_held_out(test_fraction, seed))
