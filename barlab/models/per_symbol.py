"""Per-symbol return models, each trained only on that symbol's history."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from barlab.functions.formulas import day, project
from barlab.models.algebra import (
    as_matrix,
    least_squares,
    root_mean_square_error,
    compute_r_factor,
)
from barlab.models.factors import as_vector
from barlab.models.forecasts import RETURN_COLUMNS
from barlab.operators.features import build_feature_history
from barlab.operators.history import filter_date_range

# About one year of trading sessions, or eight rows per coefficient.
MIN_TRAINING_ROWS = 240

_RESULT_SCHEMA = pa.schema(
    {
        "symbol": "string",
        "n_train": "int64",
        "train_rmse": "double",
        "prediction": "double",
    }
)


def forecast_per_symbol(
    bars: DataFrame, pred_date: date, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Fit a model per symbol with enough history before ``pred_date`` and predict that day's return.

    The prediction is null for a symbol without a snapshot. A symbol has at most one row per day, so
    each group fits in one task, and feature computation has already partitioned the rows by symbol.
    """
    prior_bars = filter_date_range(bars, date.min, pred_date - timedelta(1))
    # A placeholder bar with null prices adds the row to score, identified by its null label.
    placeholders = project(prior_bars, "symbol", trade_date=day(pred_date)).distinct()
    history = build_feature_history(
        prior_bars.unionByName(placeholders, allowMissingColumns=True)
    )

    def fit_symbol(table: pa.Table) -> pa.Table:
        matrix = as_matrix(table["vector"].combine_chunks(), len(RETURN_COLUMNS))
        is_unlabelled = np.isnan(matrix[:, -1])
        train_rows = matrix[~is_unlabelled]
        if len(train_rows) < max(min_rows, 1):
            return _RESULT_SCHEMA.empty_table()
        r_factor = compute_r_factor(train_rows)
        intercept, weights = least_squares(r_factor)
        result = {
            "symbol": table["symbol"][0].as_py(),
            "n_train": len(train_rows),
            "train_rmse": root_mean_square_error(r_factor, intercept, weights),
            "prediction": next(
                iter(intercept + matrix[is_unlabelled, :-1] @ weights), None
            ),
        }
        return pa.Table.from_pylist([result], _RESULT_SCHEMA)

    vectors = project(history, "symbol", vector=as_vector(RETURN_COLUMNS))
    return vectors.groupBy("symbol").applyInArrow(
        fit_symbol, from_arrow_schema(_RESULT_SCHEMA)
    )
