"""Out-of-sample model evaluation.

Functions that both fit and score read their input twice, so pass them a checkpointed DataFrame.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barlab.defaults import SPLIT_SEED
from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.functions.sampling import assign_fold
from barlab.models import forecasts
from barlab.models.factors import RFactor, factorize_by
from barlab.models.forecasts import CLOSE_MODEL, N_PICKS, RETURN_COLUMNS, RETURN_MODEL
from barlab.models.linear import LinearModel, predict_by_group
from barlab.operators.ranking import top_n_per_group, with_position

_SCORE_COLUMNS = ("n_train", "label_return", "prediction", "residual")


def compare_models(
    models: Mapping[str, LinearModel], holdout_df: DataFrame
) -> DataFrame:
    """Compute price error metrics for both models and a no-change baseline."""
    prediction_exprs = {
        CLOSE_MODEL: "prediction",
        RETURN_MODEL: forecasts.implied_close("predicted_return"),
        "no_change": "close",
    }
    close_scored_df = models[CLOSE_MODEL].predict(
        holdout_df.filter("label_exact IS NOT NULL")
    )
    scored_df = models[RETURN_MODEL].score(close_scored_df, "predicted_return")
    error_exprs = {
        name: f"label_exact - {expr}" for name, expr in prediction_exprs.items()
    }
    errors_df = project(scored_df, "label_exact", **error_exprs)
    return aggregate_by(
        errors_df.unpivot("label_exact", list(error_exprs), "model_name", "error"),
        ["model_name"],
        n_symbols="count(*)",
        mean_error="avg(error)",
        mae="avg(abs(error))",
        rmse="sqrt(avg(error * error))",
        mape="avg(abs(error) / label_exact)",
    )


def residual_bands(
    models: Mapping[str, LinearModel], holdout_df: DataFrame, n_bands: int = 10
) -> DataFrame:
    """Summarize each model's residuals in equal-frequency bands of symbols.

    The close model's relative errors are binned by closing price, and the return model's residuals
    by predicted return.
    """
    close_df = forecasts.close_residuals(models[CLOSE_MODEL], holdout_df)
    return_df = forecasts.return_residuals(models[RETURN_MODEL], holdout_df)
    residuals_df = project(
        close_df, "symbol", model_name=f"'{CLOSE_MODEL}'", x="close", error="pct_error"
    )
    residuals_df = residuals_df.unionByName(
        project(
            return_df,
            "symbol",
            model_name=f"'{RETURN_MODEL}'",
            x="prediction",
            error="residual",
        )
    )
    ranked_df = with_position(residuals_df, ["model_name"], ["x", "symbol"])
    return aggregate_by(
        with_columns(
            ranked_df, band=f"CAST(1 + {n_bands:d} * position DIV group_size AS INT)"
        ),
        ["model_name", "band"],
        n_symbols="count(*)",
        x_min="min(x)",
        x_max="max(x)",
        mean_error="avg(error)",
        mean_abs_error="avg(abs(error))",
    )


def cross_validate(
    labelled_df: DataFrame, n_folds: int = 5, seed: int = SPLIT_SEED
) -> DataFrame:
    """Compute out-of-fold return predictions for each symbol. All models are fitted in a single pass."""
    folds_df = with_columns(labelled_df, fold=assign_fold(n_folds, seed))
    factors = factorize_by(folds_df, RETURN_COLUMNS, "fold")
    models = {}
    for fold in factors:
        train_factors = (
            factor for other_fold, factor in factors.items() if other_fold != fold
        )
        models[fold] = forecasts.solve_return_model(
            sum(train_factors, RFactor.empty(RETURN_COLUMNS))
        )
    scored_df = forecasts.with_return_errors(predict_by_group(folds_df, "fold", models))
    return scored_df.select("symbol", "fold", *_SCORE_COLUMNS)


def walk_forward(labelled_df: DataFrame) -> DataFrame:
    """Predict each date's returns with a model trained on all earlier dates. All models are fitted in a single pass."""
    day_expr = "unix_date(pred_date)"
    models = {}
    cumulative_factor = RFactor.empty(RETURN_COLUMNS)
    for day, factor in factorize_by(labelled_df, RETURN_COLUMNS, day_expr).items():
        models[day] = forecasts.solve_return_model(cumulative_factor)
        cumulative_factor += factor
    scored_df = forecasts.with_return_errors(
        predict_by_group(labelled_df, day_expr, models)
    )
    return scored_df.filter("n_train > 0").select(
        "pred_date", "symbol", *_SCORE_COLUMNS
    )


def evaluate_top_picks(scored_df: DataFrame, n_picks: int = N_PICKS) -> DataFrame:
    """Compare the realized return of each date's top-ranked symbols with the average over all symbols."""
    market_df = aggregate_by(
        scored_df, ["pred_date"], n_symbols="count(*)", all_return="avg(label_return)"
    )
    picks_df = aggregate_by(
        top_n_per_group(scored_df, ["pred_date"], "prediction DESC, symbol", n_picks),
        ["pred_date"],
        n_picks="count(*)",
        predicted_return="avg(prediction)",
        picks_return="avg(label_return)",
        hit_rate="count_if(label_return > 0) / count(*)",
    )
    return project(
        market_df.join(picks_df, "pred_date"),
        "pred_date",
        "n_symbols",
        *picks_df.columns[1:],
        "all_return",
        excess_return="picks_return - all_return",
    )
