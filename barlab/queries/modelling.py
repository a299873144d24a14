"""Queries that train, evaluate and apply the forecast models."""

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.formulas import day, with_columns, project
from barlab.models import evaluation, forecasts, linear
from barlab.models.forecasts import CLOSE_MODEL, RETURN_REGRESSORS
from barlab.models.per_symbol import forecast_per_symbol
from barlab.models.robust import fit_huber
from barlab.models.selection import select_forward
from barlab.operators.features import build_feature_history, build_snapshots
from barlab.operators.labels import build_labelled_snapshots, build_traded_snapshots
from barlab.operators.lookback import lookback_start
from barlab.plans import forecasting, reports
from barlab.plans.analysis import HoldOutStudy, run_analysis
from barlab.queries.common import (
    AS_OF,
    NEXT_SESSION,
    PREDICTION_DATE,
    TEST_FROM,
    downloads,
    read,
    create_temp_store,
)
from barlab.runtime import checkpoint, new_temp_path
from barlab.sources.inputs import Inputs
from barlab.sources.outputs import publish
from barlab.sources.store import read_bars

_IS_TEST = f"pred_date >= {day(TEST_FROM)}"


def _run_holdout_study(spark: SparkSession, folder: str) -> HoldOutStudy:
    return HoldOutStudy.run(read_bars(spark, folder), PREDICTION_DATE)


def close_model(
    spark: SparkSession, folder: str, models: str | None = None
) -> DataFrame:
    """Save the close model to the ``models`` path and return its residuals on the 20% symbol holdout."""
    study = _run_holdout_study(spark, folder)
    model_path = models or new_temp_path(spark, "model")
    linear.save_models(spark, {CLOSE_MODEL: study.models[CLOSE_MODEL]}, model_path)
    return study.close_residuals()


def return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return model's residuals and implied closes on the 20% symbol holdout."""
    return _run_holdout_study(spark, folder).return_residuals()


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the close and return models with each other and with a naive no-change baseline."""
    study = _run_holdout_study(spark, folder)
    return evaluation.compare_models(study.models, study.held_out)


def residual_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each model's holdout residuals in ten bands."""
    study = _run_holdout_study(spark, folder)
    return evaluation.residual_bands(study.models, study.held_out)


def model_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intercept and the raw and standardized coefficients of both models."""
    models = forecasting.train_models(read_bars(spark, folder), PREDICTION_DATE)
    return linear.build_coefficient_table(spark, models)


def fit_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the close model on all symbols and return the coefficients saved for scoring other snapshots."""
    model = forecasting.train_on_all_symbols(read_bars(spark, folder), PREDICTION_DATE)
    coefficients = linear.save_models(
        spark, {CLOSE_MODEL: model}, new_temp_path(spark, "model")
    )
    return project(coefficients, "term", "coefficient", n_rows="n_train")


def analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis and return the sizes of its seven output tables."""
    output_path = new_temp_path(spark, "analysis")
    return run_analysis(read_bars(spark, folder), output_path, PREDICTION_DATE, AS_OF)


def forecast_next_session(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload both models, then publish their forecasts for the next session."""
    bars = read_bars(spark, folder)
    output_path = new_temp_path(spark, "forecast")
    model_path = f"{output_path}/models"
    linear.save_models(
        spark, forecasting.train_models(bars, PREDICTION_DATE), model_path
    )
    return forecasting.publish_forecasts(
        bars, model_path, NEXT_SESSION, f"{output_path}/forecasts"
    )


def top_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Select the 20 tradable stocks with the highest predicted return for the next session."""
    bars = read_bars(spark, folder)
    models = forecasting.train_models(bars, PREDICTION_DATE)
    predictions = forecasts.forecast(models, build_snapshots(bars, [NEXT_SESSION]))
    return forecasts.top_picks(
        predictions, read(spark, folder, "listings"), PREDICTION_DATE
    )


def stock_reports_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each symbol's eligibility, screen result, forecast and pick rank per prediction date."""
    inputs = Inputs(spark, folder)
    output_path = new_temp_path(spark, "reports")
    bars = read_bars(spark, folder)
    listings = inputs.read("listings")
    return reports.publish_stock_reports(
        bars, listings, inputs.prediction_dates(), output_path
    )


def nightly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly job: refresh the store, retrain the models and forecast the next session."""
    store = create_temp_store(spark).adopt(
        read_bars(spark, folder), read(spark, folder, "audit_log")
    )
    return forecasting.run_nightly(
        store, *downloads(spark, folder), output=store.location
    )


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each symbol's return out of sample using five-fold cross-validation."""
    labelled = build_labelled_snapshots(read_bars(spark, folder), [PREDICTION_DATE])
    return evaluation.cross_validate(checkpoint(labelled))


def walk_forward_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the return model for each prediction date on earlier dates only, and compute its residuals."""
    labelled = build_traded_snapshots(
        read_bars(spark, folder), Inputs(spark, folder).prediction_dates()
    )
    return evaluation.walk_forward(checkpoint(labelled))


def walk_forward_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each prediction date's top 20 picks against the average stock return."""
    return evaluation.evaluate_top_picks(walk_forward_scores(spark, folder))


def pooled_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the return model on all symbols' daily history and test it on the latest months."""
    model = forecasting.train_pooled_model(read_bars(spark, folder), TEST_FROM)
    test_set = build_feature_history(
        read_bars(spark, folder, lookback_start(TEST_FROM))
    ).filter(_IS_TEST)
    scored = forecasts.with_return_errors(
        model.predict(with_columns(test_set, n_train=f"{model.n_train}L"))
    )
    value_columns = ("close", "label_return", "prediction", "residual", "implied_close")
    return scored.select("symbol", "pred_date", "n_train", *value_columns)


def robust_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the pooled return model with Huber loss and compute its training and test residuals."""
    dataset = with_columns(
        build_feature_history(read_bars(spark, folder)), is_test=_IS_TEST
    )
    # Partition by is_test so that partition pruning skips the test rows on each training iteration.
    history = publish(
        dataset, new_temp_path(spark, "history"), partition_by=["is_test"]
    )
    model = fit_huber(history.filter("NOT is_test"), RETURN_REGRESSORS, "label_return")
    scored = forecasts.with_return_errors(model.predict(history))
    return scored.select(
        "symbol", "pred_date", "is_test", "label_return", "prediction", "residual"
    )


def per_symbol_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one return model per symbol and report its training error and next-session forecast."""
    return forecast_per_symbol(read_bars(spark, folder), NEXT_SESSION)


def forward_feature_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-select the eight features that best explain the next return, in selection order."""
    return select_forward(build_feature_history(read_bars(spark, folder)), TEST_FROM)
