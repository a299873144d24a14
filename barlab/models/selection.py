"""Forward feature selection for the return model."""

from datetime import date

from pyspark.sql import DataFrame

from barlab.functions.formulas import day
from barlab.models.algebra import NOISE_TOLERANCE, least_squares, root_mean_square_error
from barlab.models.factors import factorize_by
from barlab.models.forecasts import RETURN_COLUMNS, RETURN_REGRESSORS
from barlab.runtime import create_local_df

# Relative tolerance for treating training errors as tied. Ties are broken by feature name.
TIE_TOLERANCE = 1e-9
_STEPS_SCHEMA = "round_no INT, feature STRING, train_rmse DOUBLE, test_rmse DOUBLE"


def select_forward(
    history: DataFrame, test_start: date, n_features: int = 8
) -> DataFrame:
    """Greedily add the feature that most reduces training RMSE, starting from the intercept alone.

    The data is scanned once: all candidate fits and errors come from the train and test R factors.
    """
    factors = factorize_by(history, RETURN_COLUMNS, f"pred_date >= {day(test_start)}")
    train, test = factors.get(0), factors.get(1)
    if train is None:
        return create_local_df(history.sparkSession, [], _STEPS_SCHEMA)

    def compute_rmse(regressors: list[str]) -> tuple[float, float | None]:
        columns = [*regressors, "label_return"]
        best_fit = least_squares(train.over(columns))
        test_rmse = (
            None
            if test is None
            else root_mean_square_error(test.over(columns), *best_fit)
        )
        return root_mean_square_error(train.over(columns), *best_fit), test_rmse

    selected: list[str] = []
    train_rmse, test_rmse = compute_rmse(selected)
    steps = [(0, None, train_rmse, test_rmse)]
    noise_floor = NOISE_TOLERANCE * train_rmse
    while len(selected) < min(n_features, len(RETURN_REGRESSORS)):
        scores = {
            name: compute_rmse([*selected, name])
            for name in RETURN_REGRESSORS
            if name not in selected
        }
        tie_threshold = (
            min(rmse for rmse, _ in scores.values()) * (1 + TIE_TOLERANCE) + noise_floor
        )
        best_feature = min(
            name for name, (rmse, _) in scores.items() if rmse <= tie_threshold
        )
        selected.append(best_feature)
        # Adding a regressor cannot increase training error, so ignore increases due to rounding.
        train_rmse = min(train_rmse, scores[best_feature][0])
        steps.append((len(selected), best_feature, train_rmse, scores[best_feature][1]))
    return create_local_df(history.sparkSession, steps, _STEPS_SCHEMA)
