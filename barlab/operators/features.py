"""Point-in-time features: what was known about a symbol on the evening before a prediction date."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from barlab.defaults import MA_WINDOWS
from barlab.functions.formulas import project
from barlab.functions.indicators import FEATURE_EXPRS, SERIES_COLUMNS, one_bar_return
from barlab.operators.history import latest_bars, get_distinct_symbols
from barlab.operators.lookback import LAG_OFFSETS, summarize_dates, summarize_ranked
from barlab.operators.rolling import summarize_every_bar

HAS_ENOUGH_BARS = f"n_bars >= {len(LAG_OFFSETS)}"
HAS_VOLUMES = "volume IS NOT NULL AND volume_back1 IS NOT NULL"
# The lookback summaries from which every feature can be computed.
IS_ELIGIBLE = f"{HAS_ENOUGH_BARS} AND {HAS_VOLUMES}"
ELIGIBILITY = f"""
    CASE WHEN n_bars IS NULL THEN 'no_bars'
         WHEN NOT ({HAS_ENOUGH_BARS}) THEN 'too_few_bars'
         WHEN NOT ({HAS_VOLUMES}) THEN 'missing_volume'
         ELSE 'eligible'
    END"""


def build_snapshots(
    bars: DataFrame, pred_dates: Iterable[date], only: DataFrame | None = None
) -> DataFrame:
    """The features of every eligible symbol for each date, with the date of the last bar used.

    ``only`` limits the work to its pairs of ``symbol`` and ``pred_date``.
    """
    eligible = summarize_dates(bars, pred_dates, only).filter(IS_ELIGIBLE)
    return project(eligible, "symbol", "pred_date", "last_date", **FEATURE_EXPRS)


def build_snapshot(bars: DataFrame, pred_date: date) -> DataFrame:
    """One row per eligible symbol with nothing but its features for ``pred_date``."""
    return build_snapshots(bars, [pred_date]).drop("pred_date", "last_date")


def build_feature_history(bars: DataFrame) -> DataFrame:
    """The snapshot for the date of every bar, labelled with the return that the bar then brought."""
    eligible = summarize_every_bar(bars).filter(IS_ELIGIBLE)
    label = "(bar_close - close) / close"
    return project(eligible, "symbol", "pred_date", **FEATURE_EXPRS, label_return=label)


def check_eligibility(bars: DataFrame, pred_date: date) -> DataFrame:
    """Why each stored symbol does or does not get a snapshot for ``pred_date``."""
    return project(
        get_distinct_symbols(bars).join(
            summarize_dates(bars, [pred_date]), "symbol", "left"
        ),
        "symbol",
        n_bars="coalesce(n_bars, 0)",
        last_date="last_date",
        status=ELIGIBILITY,
    )


def latest_returns(bars: DataFrame) -> DataFrame:
    """Each symbol's last two one-bar changes of the close and its averages, with no lookback."""
    needed = latest_bars(bars, take=max(MA_WINDOWS) + max(LAG_OFFSETS))
    return compute_latest_changes(summarize_ranked(needed, ["symbol"]))


def compute_latest_changes(summaries: DataFrame) -> DataFrame:
    """Those changes, from each symbol's ``n_bars``, ``last_date`` and series at its last three bars."""
    return project(
        summaries.filter("n_bars >= 2"),
        "symbol",
        trade_date="last_date",
        close="close",
        **{f"{x}_ret": one_bar_return(x) for x in SERIES_COLUMNS},
        **{
            f"{x}_prior_ret": f"IF(n_bars > 2, {one_bar_return(x, 1)}, NULL)"
            for x in SERIES_COLUMNS
        },
    )
