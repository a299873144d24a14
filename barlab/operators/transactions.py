"""Conflict resolution for loading each download atomically, as if in serial order.

Whether a download is accepted depends only on earlier accepted downloads of the same symbol, so
symbols are resolved in parallel, with a bounded number of downloads per symbol in each pass.
"""

from functools import reduce

from pyspark.sql import DataFrame

from barlab.functions.formulas import project, aggregate_by
from barlab.functions.prices import MARKET_RANK
from barlab.operators.joins import skew_aware_join
from barlab.operators.ranking import top_n_per_group
from barlab.runtime import checkpoint
from barlab.sources.schemas import DOWNLOAD_KEY

DOWNLOADS_PER_PASS = 256

# Process a symbol's queue in order, accepting each download that overlaps no previously accepted dates.
_RESOLVE_QUEUE_SQL = """
    aggregate(
        queue,
        struct(CAST(array() AS ARRAY<DATE>) AS taken, slice(queue.turn, 1, 0) AS accepted),
        (state, download) -> IF(
            arrays_overlap(state.taken, download.dates),
            state,
            struct(concat(state.taken, download.dates) AS taken,
                   concat(state.accepted, array(download.turn)) AS accepted)))"""


def resolve_download_conflicts(
    valid_rows: DataFrame, bars: DataFrame, per_pass: int = DOWNLOADS_PER_PASS
) -> DataFrame:
    """Assign each download a ``status`` of ``inserted`` or ``skipped``.

    Downloads are processed in order of market rank, then ID. A download is skipped if it contains a
    duplicate date, or a date that exists for the symbol in ``bars`` or an earlier inserted download.
    """
    downloads = checkpoint(_summarize_downloads(valid_rows, bars))
    accepted = _accept_in_order(downloads.filter("dates IS NOT NULL"), per_pass)
    return project(
        downloads.join(
            project(accepted, *DOWNLOAD_KEY, fits="true"), list(DOWNLOAD_KEY), "left"
        ),
        *DOWNLOAD_KEY,
        "IF(fits, 'inserted', 'skipped') AS status",
        "n_kept",
        "first_date",
        "last_date",
    )


def _summarize_downloads(valid_rows: DataFrame, bars: DataFrame) -> DataFrame:
    """Aggregate to one row per download.

    ``dates`` is null if the download has duplicate or already stored dates. Its size is bounded by
    the number of calendar days.
    """
    downloads = aggregate_by(
        valid_rows,
        DOWNLOAD_KEY,
        n_kept="count(*)",
        days="sort_array(collect_set(trade_date))",
    )
    stored_dates = aggregate_by(
        bars, ["symbol"], stored_days="collect_list(trade_date)"
    )
    has_conflict = (
        "size(days) < n_kept OR coalesce(arrays_overlap(days, stored_days), false)"
    )
    return project(
        skew_aware_join(downloads, stored_dates, ["symbol"], "left"),
        *DOWNLOAD_KEY,
        "n_kept",
        first_date="array_min(days)",
        last_date="array_max(days)",
        dates=f"IF({has_conflict}, NULL, days)",
    )


def _accept_in_order(candidates: DataFrame, per_pass: int) -> DataFrame:
    # Deduplicate repeated polls: among downloads with identical dates, only the first can be accepted.
    sort_key_expr = f"struct({MARKET_RANK} AS market_rank, download_id, market)"
    pending = aggregate_by(
        candidates, ["symbol", "dates"], turn=f"min({sort_key_expr})"
    )
    accepted_batches = []
    while True:
        batch = top_n_per_group(pending, ["symbol"], "turn", per_pass)
        queues = aggregate_by(
            batch, ["symbol"], queue="sort_array(collect_list(struct(turn, dates)))"
        )
        resolved = checkpoint(
            project(queues, "symbol", n_walked="size(queue)", state=_RESOLVE_QUEUE_SQL)
        )
        accepted_batches.append(resolved.selectExpr("symbol", "inline(state.accepted)"))
        unfinished_symbols = resolved.filter(f"n_walked = {per_pass:d}").selectExpr(
            "symbol", "state.taken"
        )
        if unfinished_symbols.isEmpty():
            return reduce(DataFrame.unionByName, accepted_batches)
        # Every download in this batch overlaps the accepted dates, so this filter drops both the
        # processed downloads and any pending ones that now conflict.
        remaining = pending.join(unfinished_symbols, "symbol").filter(
            "NOT arrays_overlap(dates, taken)"
        )
        pending = checkpoint(remaining.drop("taken"))
