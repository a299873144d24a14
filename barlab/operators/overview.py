"""Overview reports computed from a single scan and sort of a bar table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from barlab.functions.formulas import project
from barlab.functions.indicators import SERIES_COLUMNS, lag_column_name
from barlab.operators.averages import with_moving_averages
from barlab.operators.charts import unpivot_series, is_in_chart_period
from barlab.operators.features import compute_latest_changes
from barlab.operators.history import OLDEST_FIRST, compare_history_coverage
from barlab.operators.lookback import LAG_OFFSETS
from barlab.sources.schemas import BAR_KEY


@dataclass(frozen=True)
class Overview:
    """Shared intermediate result for the overview reports.

    ``rows`` holds the bars in the chart period plus each symbol's last bar. ``history`` is set only
    on the last bar. Cache ``rows`` to avoid recomputing it for each report.
    """

    rows: DataFrame

    @classmethod
    def of(cls, bars: DataFrame, chart_end: date, duration_days: int) -> "Overview":
        """Compute moving averages over all bars, then keep only the rows the reports need."""
        window_exprs = {
            "n_bars": "count(*)",
            "first_date": "min(trade_date)",
            **{
                lag_column_name(name, lag): f"lag({name}, {lag})"
                for name in SERIES_COLUMNS
                for lag in LAG_OFFSETS
                if lag
            },
        }
        enriched_bars = project(
            with_moving_averages(bars.select(*BAR_KEY, "close")),
            "*",
            is_last=f"lead(trade_date) OVER ({OLDEST_FIRST}) IS NULL",
            is_charted=is_in_chart_period(chart_end, duration_days),
            **{
                name: f"{expr} OVER ({OLDEST_FIRST})"
                for name, expr in window_exprs.items()
            },
        )
        history_expr = f"IF(is_last, struct({', '.join(window_exprs)}), NULL)"
        return cls(
            project(
                enriched_bars.filter("is_charted OR is_last"),
                *BAR_KEY,
                *SERIES_COLUMNS,
                "is_charted",
                history=history_expr,
            )
        )

    def chart_series(self) -> DataFrame:
        """Return the close and its moving averages over the chart period, in long format."""
        return unpivot_series(self.rows.filter("is_charted"))

    def latest_returns(self) -> DataFrame:
        """Return each symbol's last two one-bar changes in the close and its moving averages."""
        return compute_latest_changes(self._last_bars())

    def history_lengths(self) -> DataFrame:
        """Report the length and freshness of each symbol's history, and flag the longest."""
        return compare_history_coverage(
            self._last_bars().select("symbol", "n_bars", "first_date", "last_date")
        )

    def _last_bars(self) -> DataFrame:
        return project(
            self.rows.filter("history IS NOT NULL"),
            "symbol",
            *SERIES_COLUMNS,
            "history.*",
            last_date="trade_date",
        )
