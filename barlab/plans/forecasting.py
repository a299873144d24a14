"""Jobs for training models and publishing next-session forecasts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from barlab.functions.formulas import project
from barlab.models import forecasts
from barlab.models.forecasts import CLOSE_MODEL, CLOSE_REGRESSORS, RETURN_MODEL
from barlab.models.linear import LinearModel, fit, load_models, save_models
from barlab.operators.features import build_feature_history, build_snapshots
from barlab.operators.history import filter_date_range
from barlab.operators.labels import (
    build_labelled_set,
    build_labelled_snapshots,
    build_traded_snapshots,
)
from barlab.operators.lookback import lookback_start
from barlab.plans.load import load_downloads
from barlab.runtime import run_concurrently
from barlab.sources.outputs import publish
from barlab.sources.store import Store, read_bars


def train_models(bars: DataFrame, pred_date: date) -> dict[str, LinearModel]:
    """Fit the close and return models on the training split for ``pred_date``."""
    return forecasts.fit_close_and_return_models(
        build_labelled_set(bars, pred_date).filter("NOT is_test")
    )


def train_on_all_symbols(bars: DataFrame, pred_date: date) -> LinearModel:
    """Fit the close model on every symbol that traded on ``pred_date``, with no test split."""
    return fit(
        build_traded_snapshots(bars, [pred_date]), CLOSE_REGRESSORS, "label_exact"
    )


def train_pooled_model(bars: DataFrame, cutoff_date: date) -> LinearModel:
    """Fit the return model on all symbols and sessions before ``cutoff_date``."""
    training_bars = filter_date_range(bars, date.min, cutoff_date - timedelta(1))
    return forecasts.fit_return_model(build_feature_history(training_bars))


def publish_forecasts(
    bars: DataFrame, models_location: str, pred_date: date, location: str
) -> DataFrame:
    """Score the ``pred_date`` snapshot with both saved models and publish the forecasts, without refitting."""
    models = load_models(bars.sparkSession, models_location, CLOSE_MODEL, RETURN_MODEL)
    return publish(
        forecasts.forecast(models, build_snapshots(bars, [pred_date])), location
    )


def run_nightly(
    store: Store, raw: DataFrame, listings: DataFrame, as_of: date, output: str
) -> DataFrame:
    """Run the nightly pipeline: load the downloads, retrain the return model and forecast the next day.

    The model and forecasts are published per date, so a rerun overwrites only that date's output.
    """
    load_downloads(store, raw, listings, as_of)
    pred_date = as_of + timedelta(1)
    bars = read_bars(store.spark, store.location, lookback_start(as_of), as_of)
    model = forecasts.fit_return_model(build_labelled_snapshots(bars, [as_of]))
    predictions = project(
        model.predict(build_snapshots(bars, [pred_date])),
        "symbol",
        "last_date",
        "close",
        "prediction",
        implied_close=forecasts.implied_close("prediction"),
    )
    _, published = run_concurrently(
        store.spark,
        lambda: save_models(
            store.spark, {RETURN_MODEL: model}, f"{output}/models/{as_of}"
        ),
        lambda: publish(predictions, f"{output}/forecasts/{pred_date}"),
    )
    return published
