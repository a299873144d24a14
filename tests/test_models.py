"""Tests for fitting, scoring and saving linear models, including rank-deficient and empty inputs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlab.functions.formulas import with_columns
from barlab.functions.indicators import FEATURES
from barlab.models import algebra, evaluation
from barlab.models.factors import compute_correlations
from barlab.models.forecasts import RETURN_REGRESSORS
from barlab.models.linear import LinearModel, fit, load_models, save_models
from barlab.models.robust import fit_huber
from barlab.models.selection import select_forward
from barlab.operators.features import build_snapshot
from barlab.plans.analysis import run_analysis
from barlab.sources.outputs import read_published
from tests.support import assert_same_rows, make_bar, make_bars_df, day, values


def labelled(spark, n_rows, **overrides):
    defaults = {
        "symbol": "string(id)",
        "pred_date": f"DATE '{day(1)}'",
        **dict.fromkeys(FEATURES, "0D"),
    }
    return with_columns(spark.range(n_rows), **defaults | overrides)


def test_fit_recovers_true_weights_across_scales_and_partitions(spark):
    df = spark.range(0, 50_000, 1, 40).selectExpr(
        "sin(id) * 1e-6 AS a", "5e9 + id % 977 AS b"
    )
    model = fit(with_columns(df, y="3 + 2e6 * a - (b - 5e9)"), ["a", "b"], "y")
    assert model.n_train == 50_000
    assert model.weights == pytest.approx({"a": 2e6, "b": -1}, rel=1e-6)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10**6),
    n_rows=st.integers(1, 40),
    split_index=st.integers(0, 40),
)
def test_merged_r_factors_match_direct_fit_with_collinear_columns(
    seed, n_rows, split_index
):
    a, b, c, y = np.random.default_rng(seed).normal(size=(4, n_rows))
    matrix = np.column_stack(
        [a, b * 1e9, a - b, np.full(n_rows, 1e6), c * 1e-5, np.zeros(n_rows), y]
    )
    r_factors = [
        algebra.compute_r_factor(block)
        for block in (matrix[:split_index], matrix[split_index:])
    ]
    intercept, weights = algebra.least_squares(algebra.merge_r_factors(*r_factors))
    design = np.column_stack([np.ones(n_rows), a, b, c])
    expected = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    np.testing.assert_allclose(
        intercept + matrix[:, :-1] @ weights, expected, atol=1e-8
    )
    assert weights[3] == weights[5] == 0


def test_fit_raises_on_missing_values(spark):
    with pytest.raises(ValueError, match="missing"):
        fit(spark.range(5).selectExpr("nullif(id, 3) AS x", "id AS y"), ["x"], "y")


def test_save_and_load_round_trip_is_exact(spark, tmp_path):
    df = spark.range(9).selectExpr("sin(id) AS a", "cos(id) AS b", "tan(id) AS y")
    models = {
        "fitted": fit(df, ["a", "b"], "y"),
        "untrained": fit(df.limit(0), ["a"], "y"),
    }
    save_models(spark, models, str(tmp_path))
    assert load_models(spark, str(tmp_path), *models) == models
    assert values(models["untrained"].score(df), "prediction") == [None] * 9
    assert models["untrained"].predict(df).isEmpty()


def test_prediction_filter_is_not_pushed_down(spark):
    features_df = build_snapshot(
        make_bars_df(spark, [make_bar(n, 10) for n in (1, 2, 3)]), day(4)
    )
    model = LinearModel(1, 0.5, dict.fromkeys(RETURN_REGRESSORS[:4], 1.0))
    plan = (
        model.predict(features_df)
        .filter("prediction > 0")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert plan.nodeName() == "Filter"


def test_huber_fit_is_robust_to_outliers_unlike_least_squares(spark):
    df = spark.range(2000).selectExpr(
        "id % 100 / 100 AS x", "IF(id % 500 = 99, 90, 0) AS spike"
    )
    df = with_columns(df, y="0.01 + 0.05 * x + spike", constant="1")
    assert fit(df, ["x"], "y").weights["x"] > 1
    huber_model = fit_huber(df, ["x", "constant"], "y")
    assert huber_model.weights == pytest.approx({"x": 0.05, "constant": 0}, abs=1e-3)


@pytest.mark.parametrize("n_rows", [1, 2, 50])
def test_huber_fit_converges_on_noise_free_data(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id / 3 AS x", "0.1 + id / 7 AS y")
    errors_df = (
        fit_huber(df, ["x"], "y").predict(df).selectExpr("abs(y - prediction) AS error")
    )
    assert max(values(errors_df, "error")) < 1e-12


def test_constant_columns_have_null_correlation(spark):
    df = spark.range(99).selectExpr(
        "id AS a", "-2 * id AS b", "4e9 AS c", "id * 1e-15 AS d"
    )
    correlations_df = compute_correlations(df, "abcd").filter("correlation IS NOT NULL")
    assert values(correlations_df, "feature_a", "feature_b", "correlation") == [
        ("a", "b", pytest.approx(-1))
    ]


def test_forward_selection_picks_informative_feature_then_breaks_ties_by_name(spark):
    df = labelled(spark, 50, ma_gap="sin(id)", label_return="sin(id) + cos(id) / 9")
    steps = sorted(select_forward(df, day(2), n_features=3).collect())
    assert [step.feature for step in steps] == [
        None,
        "ma_gap",
        "avg_volume_20",
        "bias_ratio",
    ]
    assert {step.test_rmse for step in steps} == {None}


def test_fold_without_training_rows_has_null_prediction(spark):
    scores_df = evaluation.cross_validate(labelled(spark, 1, label_return="0.1D"))
    assert values(scores_df, "n_train", "prediction", "residual") == [(0, None, None)]


def test_walk_forward_trains_on_earlier_dates_only(spark):
    df = labelled(
        spark,
        3,
        pred_date="date_add('2025-01-01', int(id))",
        label_return="pow(10, id)",
    )
    scores = values(evaluation.walk_forward(df), "n_train", "prediction")
    assert scores == [(1, pytest.approx(1)), (2, pytest.approx(5.5))]


def test_analysis_saves_weights_that_reproduce_its_predictions(spark, tmp_path):
    # With fewer symbols than regressors, the fit is underdetermined and has no unique solution.
    bars = [
        make_bar(n, 10 + n * s % 7, str(s), volume=n + s)
        for n in range(1, 13)
        for s in range(15)
    ]
    run_analysis(make_bars_df(spark, bars), str(tmp_path), day(12), day(12))
    features_df = read_published(spark, f"{tmp_path}/feature_snapshot")
    models = load_models(
        spark, f"{tmp_path}/model_coefficients", "close_model", "return_model"
    )
    for name, model in models.items():
        published_df = read_published(spark, f"{tmp_path}/{name}").select(
            "symbol", "prediction"
        )
        recomputed_df = model.predict(
            features_df.join(published_df, "symbol", "left_semi")
        )
        assert not published_df.isEmpty()
        assert_same_rows(
            recomputed_df.select("symbol", "prediction"), published_df, tolerance=0
        )


def test_correlation_is_stable_for_small_variance_and_large_mean(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS a", "1e4D + id % 2 * 1e-8D AS b", "1e9D / 3 AS c"
    )
    correlations = values(
        compute_correlations(df, ["a", "b", "c"]),
        "feature_a",
        "feature_b",
        "correlation",
    )
    assert correlations == [
        ("a", "b", pytest.approx(1, abs=1e-3)),
        ("a", "c", None),
        ("b", "c", None),
    ]
