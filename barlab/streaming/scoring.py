"""Streaming jobs that update features and forecasts from validated bars."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from barlab.defaults import LOOKBACK_DAYS
from barlab.functions.formulas import day, with_columns, project, aggregate_by
from barlab.functions.indicators import FEATURE_EXPRS
from barlab.models.forecasts import implied_close
from barlab.models.linear import LinearModel
from barlab.operators.changes import find_new_bars
from barlab.operators.features import IS_ELIGIBLE
from barlab.operators.history import filter_date_range
from barlab.operators.joins import join_by_symbol
from barlab.operators.lookback import lookback_start, summarize_ranked
from barlab.operators.rolling import lookback_tasks, summarize_every_bar
from barlab.sources import schemas
from barlab.sources.store import YEAR_PARTITIONING, build_date_range_filter, read_pruned
from barlab.streaming.job import StreamJob

_HISTORY_SCHEMA = "symbol STRING, trade_date DATE, close DOUBLE, volume BIGINT"
_FORECASTS_SCHEMA = "symbol STRING, trade_date DATE, close DOUBLE, prediction DOUBLE, implied_close DOUBLE"
_UPDATE_OR_DELETE = f"IF({IS_ELIGIBLE}, 'update', 'delete')"


class LiveFeatures(StreamJob):
    """Maintains the ``features`` snapshot for a single prediction date.

    The streaming state holds each symbol's lookback window (at most 365 bars). Each batch
    recomputes features only for the symbols it contains.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, pred_date: date):
        super().__init__(spark, location)
        self.pred_date = pred_date
        self.features = self.own_table("features", schemas.SNAPSHOTS, ("symbol",))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lookback_df = filter_date_range(
            stream_df, lookback_start(self.pred_date), self.pred_date - timedelta(1)
        )
        return aggregate_by(
            lookback_df,
            ["symbol"],
            bars="collect_set(struct(trade_date, close, volume))",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_df = batch_df.selectExpr(
            "symbol", "posexplode(sort_array(bars, false)) AS (index, bar)"
        )
        summaries_df = summarize_ranked(
            project(bars_df, "symbol", "bar.*", recency="index + 1"), ["symbol"]
        )
        changes_df = with_columns(
            summaries_df, pred_date=day(self.pred_date), change=_UPDATE_OR_DELETE
        )
        self.features.commit(with_columns(changes_df, **FEATURE_EXPRS))


class LiveForecasts(StreamJob):
    """Maintains ``forecasts``: a fixed model's predicted return after each bar from ``start`` onward.

    A bar falls in the lookback window of a year of forecasts, so a late bar recomputes only
    those. History is unbounded, so it is stored in a table rather than in streaming state.
    """

    def __init__(
        self, spark: SparkSession, location: str, model: LinearModel, start: date
    ):
        super().__init__(spark, location)
        self.model, self.first_date = model, start
        self.history = self.own_table(
            "history", _HISTORY_SCHEMA, schemas.BAR_KEY, YEAR_PARTITIONING
        )
        self.forecasts = self.own_table(
            "forecasts", _FORECASTS_SCHEMA, schemas.BAR_KEY, YEAR_PARTITIONING
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        filtered_df = filter_date_range(
            stream_df, lookback_start(self.first_date), date.max
        )
        return filtered_df.selectExpr(*self.history.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.dropDuplicates(list(schemas.BAR_KEY))
        self.history.append(
            find_new_bars(deduped_df, read_pruned(self.history, batch_df)), batch_id
        )
        unscored_df = self.history.changes_since(self.forecasts.position() or 0)
        min_date = unscored_df.selectExpr("min(trade_date)").first()[0]
        if min_date is not None:
            history_df = self.history.read(
                build_date_range_filter(lookback_start(min_date), date.max)
            )
            self.forecasts.commit(
                self._revise(history_df, unscored_df), self.history.version()
            )

    def _revise(self, history_df: DataFrame, new_bars_df: DataFrame) -> DataFrame:
        """Compute changes to forecasts whose lookback overlaps the date range of their symbol's new bars."""
        # Co-partition both sides so neither join reshuffles the history or its summaries.
        n_tasks = lookback_tasks(history_df)
        date_ranges_df = aggregate_by(
            new_bars_df.repartition(n_tasks, "symbol"),
            ["symbol"],
            due_from=f"greatest(min(trade_date), {day(self.first_date)})",
            due_until=f"date_add(max(trade_date), {LOOKBACK_DAYS - 1})",
        )
        date_filter = (
            f"trade_date BETWEEN date_sub(due_from, {LOOKBACK_DAYS}) AND due_until"
        )
        lookback_df = join_by_symbol(history_df, date_ranges_df, n_tasks).filter(
            date_filter
        )
        summaries_df = summarize_every_bar(
            lookback_df, after_close=True, n_tasks=n_tasks
        )
        affected_df = summaries_df.join(date_ranges_df, "symbol").filter(
            "trade_date >= due_from"
        )
        features_df = project(
            affected_df, *schemas.BAR_KEY, change=_UPDATE_OR_DELETE, **FEATURE_EXPRS
        )
        return with_columns(
            self.model.predict(features_df), implied_close=implied_close("prediction")
        )
