"""Stock selection and feed health reports for user-specified dates."""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from barlab.functions.formulas import project, aggregate_by
from barlab.functions.indicators import FEATURE_EXPRS
from barlab.functions.sampling import is_held_out
from barlab.models.factors import factorize_by
from barlab.models.forecasts import (
    PREDICTION_RANK_ORDER,
    N_PICKS,
    RETURN_COLUMNS,
    solve_return_model,
)
from barlab.models.linear import predict_by_group
from barlab.operators import audit, feed_reports, history, landed
from barlab.operators.features import ELIGIBILITY
from barlab.operators.labels import build_labelled_snapshots
from barlab.operators.lookback import summarize_dates
from barlab.operators.ranking import top_n_per_group
from barlab.operators.signals import ALL_TREND_FLAGS_SET
from barlab.operators.validation import triage_jumps, validate
from barlab.runtime import checkpoint, create_local_df
from barlab.sources.inputs import Inputs
from barlab.sources.outputs import publish_dates
from barlab.sources.store import read_audit_log, read_bars

_KEY = ["pred_date", "symbol"]


def build_stock_reports(
    bars: DataFrame, listings: DataFrame, pred_dates: Collection[date]
) -> DataFrame:
    """Build a point-in-time report for each date, covering every symbol with a bar before that date.

    Each row holds the symbol's last bar, its snapshot eligibility ``status``, ``is_bullish`` (true only for
    listed symbols), its ``predicted_return``, and its rank (``place``) if it is a top pick. The return model
    is refitted for each date's ``train_date``, the preceding session; all models are fitted in one pass.
    """
    last_bars = checkpoint(history.get_last_bars_before(bars, pred_dates))
    sessions = aggregate_by(
        last_bars, ["pred_date"], train_date="max(last_date)"
    ).collect()
    train_dates = create_local_df(
        bars.sparkSession, sessions, "pred_date DATE, train_date DATE"
    )
    training_set = build_labelled_snapshots(
        bars, [row.train_date for row in sessions]
    ).filter(f"NOT ({is_held_out()})")
    factors = factorize_by(training_set, RETURN_COLUMNS, "unix_date(pred_date)")
    models = {
        train_day: solve_return_model(factor) for train_day, factor in factors.items()
    }

    features = project(
        summarize_dates(bars, pred_dates), *_KEY, status=ELIGIBILITY, **FEATURE_EXPRS
    )
    scored = project(
        predict_by_group(
            features.join(train_dates, "pred_date"), "unix_date(train_date)", models
        ),
        *_KEY,
        "status",
        is_aligned=f"status = 'eligible' AND {ALL_TREND_FLAGS_SET}",
        predicted_return="IF(status = 'eligible', prediction, NULL)",
    )
    listed_symbols = project(listings, "symbol", is_listed="true").distinct()
    enriched_bars = last_bars.join(train_dates, "pred_date").join(
        listed_symbols, "symbol", "left"
    )
    report_rows = checkpoint(enriched_bars.join(scored, _KEY, "left"))
    candidates = report_rows.filter(
        "is_listed AND last_date = train_date AND predicted_return IS NOT NULL"
    )
    picks = top_n_per_group(
        candidates, ["pred_date"], PREDICTION_RANK_ORDER, N_PICKS
    ).select(*_KEY, "place")
    return project(
        report_rows.join(picks, _KEY, "left"),
        *_KEY,
        "train_date",
        "last_date",
        "close",
        status="coalesce(status, 'no_bars')",
        is_bullish="(is_aligned AND is_listed) IS TRUE",
        predicted_return="predicted_return",
        place="place",
    )


def publish_stock_reports(
    bars: DataFrame, listings: DataFrame, pred_dates: Collection[date], location: str
) -> DataFrame:
    """Publish stock reports partitioned by date, overwriting only the ``pred_dates`` partitions."""
    return publish_dates(
        build_stock_reports(bars, listings, pred_dates),
        location,
        "pred_date",
        pred_dates,
    )


class Feed(NamedTuple):
    """The input tables, target store location and as-of date for a feed report."""

    inputs: Inputs
    store: str
    as_of: date

    def tables(self, *names: str) -> list[DataFrame]:
        """Read the named tables: ``stored_bars`` and ``audit_log`` from the store, others from the inputs."""
        store_readers = {"stored_bars": read_bars, "audit_log": read_audit_log}
        spark = self.inputs.spark
        return [
            (
                store_readers[name](spark, self.store)
                if name in store_readers
                else self.inputs.read(name)
            )
            for name in names
        ]

    def validated(self) -> DataFrame:
        """Return the downloaded rows with their validation results."""
        return validate(self.inputs.read("raw_bars"), self.as_of)


FEED_REPORTS: dict[str, Callable[[Feed], DataFrame]] = {
    "status": lambda feed: feed_reports.get_ingest_status(
        *feed.tables("listings", "download_log", "raw_bars")
    ),
    "files": lambda feed: landed.summarize_file_status(
        landed.parse_files(*feed.tables("landed_files", "listings"), feed.as_of)
    ),
    "reconciliation": lambda feed: feed_reports.reconcile_row_counts(
        *feed.tables("raw_bars"), feed.as_of
    ),
    "coverage": lambda feed: feed_reports.estimate_coverage(
        *feed.tables("raw_bars"), feed.as_of
    ),
    "jumps": lambda feed: triage_jumps(*feed.tables("raw_bars"), feed.as_of),
    "revisions": lambda feed: feed_reports.find_revised_bars(
        feed.validated(), *feed.tables("stored_bars")
    ),
    "rejects": lambda feed: audit.enrich_audit_log(
        *feed.tables("audit_log"), feed.validated()
    ),
    "reject-rates": lambda feed: audit.compute_monthly_reject_rates(
        *feed.tables("audit_log", "stored_bars")
    ),
    "gaps": lambda feed: history.find_coverage_gaps(
        *feed.tables("stored_bars", "audit_log")
    ),
}
