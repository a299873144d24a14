"""The two standard cross-sectional models, which predict the next close and the next return."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from barlab.functions.formulas import day, with_columns, project
from barlab.functions.indicators import FEATURES
from barlab.models.factors import RFactor, factorize_by
from barlab.models.linear import LinearModel, fit, solve
from barlab.operators.listings import filter_listed_symbols
from barlab.operators.ranking import top_n_per_group

CLOSE_MODEL = "close_model"
RETURN_MODEL = "return_model"

# Exclude ma_std_gap: it is the difference of two other features, so it is perfectly collinear.
CLOSE_REGRESSORS = tuple(name for name in FEATURES if name != "ma_std_gap")
RETURN_REGRESSORS = tuple(name for name in CLOSE_REGRESSORS if name != "close")
RETURN_COLUMNS = (*RETURN_REGRESSORS, "label_return")

N_PICKS = 20
PREDICTION_RANK_ORDER = "predicted_return DESC, symbol"


def fit_close_and_return_models(labelled: DataFrame) -> dict[str, LinearModel]:
    """Fit both models in one pass over labelled snapshots.

    The close model is trained on symbols that traded on the prediction date. The return model
    also includes untraded symbols, whose return is 0.
    """
    columns = (*CLOSE_REGRESSORS, "label_close", "label_return")
    factors = factorize_by(labelled, columns, "label_exact IS NOT NULL")
    untraded, traded = (factors.get(group, RFactor.empty(columns)) for group in (0, 1))
    return {
        CLOSE_MODEL: solve(traded, CLOSE_REGRESSORS, "label_close"),
        RETURN_MODEL: solve_return_model(traded + untraded),
    }


def fit_return_model(labelled: DataFrame) -> LinearModel:
    """Fit the return model to any rows with features and a ``label_return``."""
    return fit(labelled, RETURN_REGRESSORS, "label_return")


def solve_return_model(factor: RFactor) -> LinearModel:
    """Fit the return model from a precomputed R factor."""
    return solve(factor, RETURN_REGRESSORS, "label_return")


def implied_close(predicted_return: str) -> str:
    """Build a SQL expression for the close implied by a predicted return."""
    return f"close * (1 + {predicted_return})"


def with_return_errors(scored: DataFrame) -> DataFrame:
    """Add the ``residual`` and the ``implied_close`` of a predicted return."""
    return with_columns(
        scored,
        residual="label_return - prediction",
        implied_close=implied_close("prediction"),
    )


def close_residuals(model: LinearModel, labelled: DataFrame) -> DataFrame:
    """Compute the close model's residuals and signed relative errors for symbols that traded."""
    return project(
        model.predict(labelled.filter("label_exact IS NOT NULL")),
        "symbol",
        "close",
        label="label_exact",
        prediction="prediction",
        residual="label_exact - prediction",
        pct_error="(label_exact - prediction) / label_exact",
    )


def return_residuals(model: LinearModel, labelled: DataFrame) -> DataFrame:
    """Compute the return model's residuals and implied closes."""
    scored = with_return_errors(model.predict(labelled)).withColumnRenamed(
        "label_return", "label"
    )
    return scored.select(
        "symbol",
        "close",
        "label_date",
        "label",
        "prediction",
        "residual",
        "implied_close",
    )


def forecast(models: Mapping[str, LinearModel], snapshots: DataFrame) -> DataFrame:
    """Score each symbol's snapshot with both the close model and the return model."""
    scored = models[CLOSE_MODEL].score(snapshots, "predicted_close")
    return project(
        models[RETURN_MODEL].score(scored, "predicted_return"),
        "symbol",
        "last_date",
        "close",
        "predicted_close",
        "predicted_return",
        implied_close=implied_close("predicted_return"),
    )


def top_picks(
    forecasts: DataFrame,
    listings: DataFrame,
    last_session: date,
    n_picks: int = N_PICKS,
) -> DataFrame:
    """Select the highest predicted returns among listed symbols that traded in the last session."""
    current = forecasts.filter(
        f"last_date = {day(last_session)} AND predicted_return IS NOT NULL"
    )
    tradable = filter_listed_symbols(current, listings)
    picks = top_n_per_group(tradable, ["last_date"], PREDICTION_RANK_ORDER, n_picks)
    return picks.select("symbol", "place", "close", "predicted_return", "implied_close")
