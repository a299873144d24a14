"""End-to-end analysis of a bar table: chart data, features, both models and their residuals."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame

from barlab.functions.formulas import aggregate_by
from barlab.functions.indicators import FEATURES
from barlab.models import forecasts
from barlab.models.forecasts import CLOSE_MODEL, RETURN_MODEL
from barlab.models.linear import LinearModel, build_coefficient_table
from barlab.operators.labels import build_labelled_set
from barlab.operators.overview import Overview
from barlab.runtime import cached, checkpoint, run_concurrently
from barlab.sources.outputs import publish

CHARTED_DAYS = 365


@dataclass(frozen=True)
class HoldOutStudy:
    """A labelled snapshot for one date, with the close and return models fitted on its training split."""

    labelled: DataFrame
    models: Mapping[str, LinearModel]

    @classmethod
    def run(cls, bars: DataFrame, pred_date: date) -> "HoldOutStudy":
        """Build and checkpoint the snapshot (hundreds of times smaller than the bars), then fit both models."""
        labelled = checkpoint(build_labelled_set(bars, pred_date))
        return cls(
            labelled,
            forecasts.fit_close_and_return_models(labelled.filter("NOT is_test")),
        )

    @property
    def held_out(self) -> DataFrame:
        """The test split, which neither model was trained on."""
        return self.labelled.filter("is_test")

    def close_residuals(self) -> DataFrame:
        """Return the close model's residuals on the test split."""
        return forecasts.close_residuals(self.models[CLOSE_MODEL], self.held_out)

    def return_residuals(self) -> DataFrame:
        """Return the return model's residuals on the test split."""
        return forecasts.return_residuals(self.models[RETURN_MODEL], self.held_out)

    def coefficients(self) -> DataFrame:
        """Return the intercepts and coefficients of both models."""
        return build_coefficient_table(self.labelled.sparkSession, self.models)


def run_analysis(
    bars: DataFrame, output: str, pred_date: date, chart_end: date
) -> DataFrame:
    """Publish the seven analysis tables under ``output`` and return their row and symbol counts."""
    spark = bars.sparkSession

    def publish_tables(**tables: DataFrame) -> dict[str, DataFrame]:
        write_tasks = (
            partial(publish, df, f"{output}/{name}") for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(spark, *write_tasks)))

    def publish_overview_tables() -> dict[str, DataFrame]:
        overview = Overview.of(bars, chart_end, CHARTED_DAYS)
        with cached(overview.rows):
            return publish_tables(
                ma_chart_series=overview.chart_series(),
                latest_returns=overview.latest_returns(),
                longest_history=overview.history_lengths(),
            )

    def publish_model_tables() -> dict[str, DataFrame]:
        study = HoldOutStudy.run(bars, pred_date)
        return publish_tables(
            feature_snapshot=study.labelled.selectExpr("symbol", *FEATURES),
            close_model=study.close_residuals(),
            return_model=study.return_residuals(),
            model_coefficients=study.coefficients(),
        )

    overview_tables, model_tables = run_concurrently(
        spark, publish_overview_tables, publish_model_tables
    )
    sizes = (
        _summarize_output_size(name, df)
        for name, df in (overview_tables | model_tables).items()
    )
    return reduce(DataFrame.unionByName, sizes)


def _summarize_output_size(name: str, df: DataFrame) -> DataFrame:
    n_symbols = (
        "count(DISTINCT symbol)" if "symbol" in df.columns else "CAST(NULL AS BIGINT)"
    )
    return aggregate_by(
        df, [], output_name=f"'{name}'", n_rows="count(*)", n_symbols=n_symbols
    )
