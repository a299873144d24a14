"""The queries that SQL cannot state, against the obvious computation on one machine."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from barlab.functions.indicators import FEATURES
from barlab.queries import features_sql, loading_sql
from barlab.queries.common import NEXT_SESSION, PREDICTION_DATE, TEST_FROM
from tests.support import assert_same_rows

CLOSE_MODEL_FEATURES = [name for name in FEATURES if name != "ma_std_gap"]
RETURN_MODEL_FEATURES = CLOSE_MODEL_FEATURES[1:]
PERCENTILES = [1, 5, 25, 50, 75, 95, 99]
FIT_TOLERANCE = 1e-6


class ReferenceLinearModel:
    """Least squares on standardized columns, by NumPy."""

    def __init__(
        self, rows, regressors=tuple(RETURN_MODEL_FEATURES), target="label_return"
    ):
        self.regressors = list(regressors)
        self.n_train = len(rows)
        x = rows[self.regressors].to_numpy(float)
        y = rows[target].to_numpy(float)
        scales = np.where(x.std(axis=0) > 1e-12, x.std(axis=0), np.inf)
        standardized = (x - x.mean(axis=0)) / scales
        self.weights = (
            np.linalg.lstsq(standardized, y - y.mean(), rcond=1e-10)[0] / scales
        )
        self.intercept = y.mean() - x.mean(axis=0) @ self.weights

    def __call__(self, rows):
        return self.intercept + rows[self.regressors].to_numpy(float) @ self.weights

    def rmse(self, rows):
        return math.sqrt(np.mean((rows.label_return - self(rows)) ** 2))


def with_predictions(rows, fit):
    prediction = fit(rows)
    return rows.assign(
        n_train=fit.n_train,
        prediction=prediction,
        residual=rows.label_return - prediction,
        implied_close=rows.close * (1 + prediction),
    )


def as_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_query_matches(tables, query, expected, columns):
    assert len(expected) > 0
    assert_same_rows(tables.result(query), expected[columns.split()], FIT_TOLERANCE)


@pytest.fixture
def labelled(tables):
    return tables.pandas(features_sql.LABELLED_SET)


@pytest.fixture
def history(tables):
    rows = tables.pandas(features_sql.FEATURE_HISTORY)
    return rows.assign(is_test=rows.pred_date >= TEST_FROM)


@pytest.fixture
def close_fit(labelled):
    return ReferenceLinearModel(
        labelled[~labelled.is_test].dropna(), CLOSE_MODEL_FEATURES, "label_exact"
    )


@pytest.fixture
def return_fit(labelled):
    return ReferenceLinearModel(labelled[~labelled.is_test])


@pytest.fixture
def close_errors(labelled, close_fit):
    rows = labelled[labelled.is_test].dropna()
    residual = rows.label_exact - close_fit(rows)
    rows = rows.assign(label=rows.label_exact, prediction=close_fit(rows))
    return rows.assign(residual=residual, pct_error=residual / rows.label)


@pytest.fixture
def return_errors(labelled, return_fit):
    return with_predictions(labelled[labelled.is_test], return_fit).rename(
        columns={"label_return": "label"}
    )


@pytest.fixture
def next_session(tables, close_fit, return_fit):
    rows = tables.pandas(features_sql.NEXT_SESSION_SNAPSHOT)
    rows = rows.assign(
        predicted_close=close_fit(rows), predicted_return=return_fit(rows)
    )
    return rows.assign(implied_close=rows.close * (1 + rows.predicted_return))


@pytest.fixture
def walk_forward(tables):
    rows = tables.pandas(features_sql.TRADED_SNAPSHOTS)
    later_dates = sorted(set(rows.pred_date))[1:]
    return pd.concat(
        with_predictions(
            rows[rows.pred_date == when],
            ReferenceLinearModel(rows[rows.pred_date < when]),
        )
        for when in later_dates
    )


def test_close_model(tables, close_errors):
    assert_query_matches(
        tables,
        "close_model",
        close_errors,
        "symbol close label prediction residual pct_error",
    )


def test_return_model(tables, return_errors):
    columns = "symbol close label_date label prediction residual implied_close"
    assert_query_matches(tables, "return_model", return_errors, columns)


def test_predict(tables, labelled, close_fit):
    expected = labelled.assign(prediction=close_fit(labelled))
    assert_query_matches(
        tables, "predict", expected, "symbol is_test label_exact prediction"
    )


def test_fit_ols(tables, labelled):
    rows = labelled.dropna()
    terms = tables.result("fit_ols").to_pandas().set_index("term")
    assert list(terms.columns) == ["coefficient", "n_rows"]
    assert sorted(terms.index) == sorted(["intercept", *CLOSE_MODEL_FEATURES])
    assert set(terms.n_rows) == {len(rows)}
    fitted = (
        terms.coefficient["intercept"]
        + rows[CLOSE_MODEL_FEATURES] @ terms.coefficient[CLOSE_MODEL_FEATURES]
    )
    np.testing.assert_allclose(
        fitted,
        ReferenceLinearModel(rows, CLOSE_MODEL_FEATURES, "label_exact")(rows),
        0,
        FIT_TOLERANCE,
    )
    assert (rows.label_exact - fitted).sum() == pytest.approx(0, abs=FIT_TOLERANCE)


def test_model_coefficients(tables, labelled, close_fit, return_fit):
    terms = (
        tables.result("model_coefficients")
        .to_pandas()
        .set_index(["model_name", "term"])
    )
    train = labelled[~labelled.is_test]
    for name, fit, rows in ("close_model", close_fit, train.dropna()), (
        "return_model",
        return_fit,
        train,
    ):
        own = terms.loc[name]
        assert len(own) == len(fit.regressors) + 1 and set(own.n_train) == {len(rows)}
        own = own.loc[["intercept", *fit.regressors]]
        np.testing.assert_allclose(own.coefficient, [fit.intercept, *fit.weights], 1e-7)
        scaled = fit.weights * rows[fit.regressors].std()
        np.testing.assert_allclose(own.scaled_coefficient, [np.nan, *scaled], 1e-7)


def test_model_comparison(tables, close_errors, return_fit):
    rows = close_errors
    guesses = {
        "close_model": rows.prediction,
        "return_model": with_predictions(rows, return_fit).implied_close,
        "no_change": rows.close,
    }
    expected = pd.DataFrame(
        {
            "model_name": name,
            "n_symbols": len(rows),
            "mean_error": (rows.label - guess).mean(),
            "mae": (rows.label - guess).abs().mean(),
            "rmse": ((rows.label - guess) ** 2).mean() ** 0.5,
            "mape": ((rows.label - guess).abs() / rows.label).mean(),
        }
        for name, guess in guesses.items()
    )
    assert_query_matches(
        tables, "model_comparison", expected, " ".join(expected.columns)
    )


def test_residual_bands(tables, close_errors, return_errors):
    def banded(name, rows, x, error):
        rows = rows.assign(x=rows[x], error=rows[error]).sort_values(["x", "symbol"])
        band = (1 + 10 * np.arange(len(rows)) // len(rows)).astype("int32")
        return rows.assign(model_name=name, band=band, abs_error=rows.error.abs())

    points = pd.concat(
        [
            banded("close_model", close_errors, "close", "pct_error"),
            banded("return_model", return_errors, "prediction", "residual"),
        ]
    )
    expected = points.groupby(["model_name", "band"], as_index=False).agg(
        n_symbols=("x", "size"),
        x_min=("x", "min"),
        x_max=("x", "max"),
        mean_error=("error", "mean"),
        mean_abs_error=("abs_error", "mean"),
    )
    assert_query_matches(tables, "residual_bands", expected, " ".join(expected.columns))


def test_forecast_next_session(tables, next_session):
    columns = "symbol last_date close predicted_close predicted_return implied_close"
    assert_query_matches(tables, "forecast_next_session", next_session, columns)


def test_top_picks(tables, next_session):
    listed = next_session.symbol.isin(tables.pandas("FROM listings").symbol)
    tradable = next_session[listed & (next_session.last_date == PREDICTION_DATE)]
    picks = tradable.sort_values(
        ["predicted_return", "symbol"], ascending=[False, True]
    ).head(20)
    expected = picks.assign(place=np.arange(1, len(picks) + 1, dtype="int32"))
    assert_query_matches(
        tables,
        "top_picks",
        expected,
        "symbol place close predicted_return implied_close",
    )


def test_stock_reports_by_date(tables):
    last_bars = """
        SELECT pred_date, symbol, max(max(trade_date)) OVER (PARTITION BY pred_date) AS train_date,
               max(trade_date) AS last_date, max_by(close, trade_date) AS close
        FROM stored_bars JOIN (SELECT DISTINCT * FROM prediction_dates) ON trade_date < pred_date
        GROUP BY pred_date, symbol"""
    rows = tables.pandas(f"""
        SELECT b.*, s.* EXCLUDE (symbol, pred_date, last_date, close),
               is_listed AND (ma_5_gt_ma_10 * ma_5_gt_ma_20 * ma_10_gt_ma_20 * close_gt_ma_120 = 1) IS TRUE
                   AS is_bullish,
               CASE WHEN s.close IS NOT NULL THEN 'eligible' WHEN closes IS NULL THEN 'no_bars'
                    WHEN len(closes) < 3 THEN 'too_few_bars' ELSE 'missing_volume' END AS status
        FROM (SELECT *, symbol IN (SELECT symbol FROM listings) AS is_listed FROM ({last_bars})) b
        LEFT JOIN ({features_sql.SNAPSHOTS_BY_DATE}) s USING (symbol, pred_date)
        LEFT JOIN ({features_sql.lookbacks_sql("FROM stored_bars", "FROM prediction_dates")})
            USING (symbol, pred_date)""")
    labelled = features_sql.labelled(
        "FROM stored_bars", f"SELECT train_date FROM ({last_bars})"
    )
    training = tables.pandas(
        f"FROM ({labelled}) WHERE {features_sql.SYMBOL_HASH} >= 0.2 * 4294967296"
    )
    report = tables.result("stock_reports_by_date")
    facts = "pred_date symbol train_date last_date close status is_bullish".split()
    assert_same_rows(report.select(facts), rows[facts])

    rows = rows.merge(report.drop_columns(facts[2:]).to_pandas())
    is_scored = (rows.status == "eligible") & rows.train_date.isin(training.pred_date)
    assert is_scored.any() and (rows.predicted_return.notna() == is_scored).all()
    n_picks = 0
    for (_, train_date), scored_rows in rows[is_scored].groupby(
        ["pred_date", "train_date"]
    ):
        fit = ReferenceLinearModel(training[training.pred_date == train_date])
        np.testing.assert_allclose(
            scored_rows.predicted_return, fit(scored_rows), atol=FIT_TOLERANCE
        )
        competing = scored_rows[
            scored_rows.is_listed & (scored_rows.last_date == train_date)
        ]
        picks = competing.sort_values(
            ["predicted_return", "symbol"], ascending=[False, True]
        ).head(20)
        assert list(picks.place) == list(range(1, len(picks) + 1))
        n_picks += len(picks)
    assert rows.place.count() == n_picks


def test_nightly_forecast(tables):
    refreshed = loading_sql.REFRESH_STORE
    fit = ReferenceLinearModel(
        tables.pandas(features_sql.labelled(refreshed, "SELECT DATE '2025-12-03'"))
    )
    tomorrow = tables.pandas(
        features_sql.labelled(refreshed, "SELECT DATE '2025-12-04'")
    )
    columns = "symbol last_date close prediction implied_close"
    assert_query_matches(
        tables, "nightly_forecast", with_predictions(tomorrow, fit), columns
    )


def test_cross_validation(tables):
    fold = f"(5 * {features_sql.SYMBOL_HASH} // 4294967296)::INT"
    rows = tables.pandas(f"SELECT *, {fold} AS fold FROM ({features_sql.LABELLED_SET})")
    expected = pd.concat(
        with_predictions(own, ReferenceLinearModel(rows[rows.fold != n]))
        for n, own in rows.groupby("fold")
    )
    assert ((rows.fold == 0) == rows.is_test).all()
    assert_query_matches(
        tables,
        "cross_validation",
        expected,
        "symbol fold n_train label_return prediction residual",
    )


def test_walk_forward_scores(tables, walk_forward):
    columns = "pred_date symbol n_train label_return prediction residual"
    assert_query_matches(tables, "walk_forward_scores", walk_forward, columns)


def test_walk_forward_picks(tables, walk_forward):
    def performance(when, rows):
        picks = rows.sort_values(
            ["prediction", "symbol"], ascending=[False, True]
        ).head(20)
        return {
            "pred_date": when,
            "n_symbols": len(rows),
            "n_picks": len(picks),
            "predicted_return": picks.prediction.mean(),
            "picks_return": picks.label_return.mean(),
            "hit_rate": (picks.label_return > 0).mean(),
            "all_return": rows.label_return.mean(),
            "excess_return": picks.label_return.mean() - rows.label_return.mean(),
        }

    expected = pd.DataFrame(
        performance(*group) for group in walk_forward.groupby("pred_date")
    )
    assert_query_matches(
        tables, "walk_forward_picks", expected, " ".join(expected.columns)
    )


def test_pooled_return_model(tables, history):
    expected = with_predictions(
        history[history.is_test], ReferenceLinearModel(history[~history.is_test])
    )
    columns = (
        "symbol pred_date n_train close label_return prediction residual implied_close"
    )
    assert_query_matches(tables, "pooled_return_model", expected, columns)


def test_stream_forecasts(tables, history):
    days_after = (
        f"SELECT trade_date + 1 FROM stored_bars WHERE trade_date >= DATE '{TEST_FROM}'"
    )
    snapshots = features_sql.labelled("FROM stored_bars", days_after)
    rows = tables.pandas(f"FROM ({snapshots}) WHERE last_date = pred_date - 1")
    expected = with_predictions(
        rows.assign(trade_date=rows.last_date),
        ReferenceLinearModel(history[~history.is_test]),
    )
    assert_query_matches(
        tables,
        "stream_forecasts",
        expected,
        "symbol trade_date close prediction implied_close",
    )


def test_per_symbol_models(tables, history):
    upcoming = tables.pandas(features_sql.NEXT_SESSION_SNAPSHOT)
    records = []
    for symbol, rows in history[history.pred_date < NEXT_SESSION].groupby("symbol"):
        if len(rows) >= 240:
            fit = ReferenceLinearModel(rows)
            prediction = next(iter(fit(upcoming[upcoming.symbol == symbol])), None)
            records.append((symbol, len(rows), fit.rmse(rows), prediction))
    columns = "symbol n_train train_rmse prediction"
    assert_query_matches(
        tables,
        "per_symbol_models",
        pd.DataFrame(records, columns=columns.split()),
        columns,
    )


def test_forward_feature_selection(tables, history):
    train = history[~history.is_test]
    test = history[history.is_test]
    steps = tables.result("forward_feature_selection").sort_by("round_no").to_pandas()
    assert list(steps.round_no) == list(range(9)) and steps.feature[0] is None
    chosen = []
    for step in steps.itertuples(index=False):
        if step.feature:
            errors = {
                x: ReferenceLinearModel(train, [*chosen, x]).rmse(train)
                for x in RETURN_MODEL_FEATURES
                if x not in chosen
            }
            chosen.append(
                min(x for x in errors if errors[x] <= min(errors.values()) * (1 + 1e-9))
            )
            assert step.feature == chosen[-1]
        fit = ReferenceLinearModel(train, chosen)
        assert step[2:] == pytest.approx((fit.rmse(train), fit.rmse(test)), rel=1e-9)


def test_robust_return_model(tables, history):
    def huber_loss(residuals):
        return np.where(
            abs(residuals) <= 0.02, residuals**2 / 2, 0.02 * (abs(residuals) - 0.01)
        ).sum()

    result = tables.result("robust_return_model").to_pandas()
    assert (
        " ".join(result.columns)
        == "symbol pred_date is_test label_return prediction residual"
    )
    rows = history.merge(
        result.drop(columns="label_return"), on=["symbol", "pred_date", "is_test"]
    )
    assert len(rows) == len(history) == len(result)
    np.testing.assert_allclose(
        rows.residual, rows.label_return - rows.prediction, 0, 1e-9
    )
    train = rows[~rows.is_test]
    np.testing.assert_allclose(
        ReferenceLinearModel(train, target="prediction")(rows), rows.prediction, 0, 1e-8
    )

    x = train[RETURN_MODEL_FEATURES].to_numpy(float)
    design = np.linalg.qr(np.column_stack([np.ones(len(x)), x / x.std(axis=0)]))[0]
    residuals = target = train.label_return.to_numpy()
    for _ in range(150):
        weighted = design.T * (0.02 / np.maximum(abs(residuals), 0.02))
        residuals = target - design @ np.linalg.solve(
            weighted @ design, weighted @ target
        )
    assert huber_loss(train.residual) <= huber_loss(residuals) * (1 + 1e-6)


def assert_near_quantiles(estimates, exact):
    ordered = np.sort(exact)
    estimates = estimates.sort_values("percent_point")
    assert list(estimates.percent_point) == PERCENTILES and set(estimates.n_values) == {
        len(ordered)
    }
    assert estimates.quantile_value.is_monotonic_increasing
    for point, value in zip(PERCENTILES, estimates.quantile_value):
        lowest = ordered[max(math.floor(len(ordered) * (point - 0.1) / 100), 1) - 1]
        highest = ordered[math.ceil(len(ordered) * (point + 0.1) / 100) - 1]
        slack = 1e-9 * max(1, abs(value))
        assert lowest - slack <= value <= highest + slack


def test_approx_raw_coverage(tables):
    exact = tables.pandas(
        """SELECT coalesce(market, 'ALL') AS market, coalesce(y::VARCHAR, 'ALL') AS trade_year,
                  count(*) AS n_rows, count(DISTINCT symbol) AS symbols,
                  count(DISTINCT (symbol, trade_date)) AS bars
           FROM (SELECT *, year(trade_date) AS y FROM raw_bars WHERE trade_date <= '2025-12-03')
           GROUP BY ROLLUP (market, y)"""
    )
    estimates = tables.result("approx_raw_coverage").to_pandas()
    both = exact.merge(estimates, on=["market", "trade_year", "n_rows"])
    assert len(both) == len(exact) == len(estimates)
    for count in ("symbols", "bars"):
        assert (
            abs(both[f"approx_{count}"] - both[count])
            <= np.maximum(2, both[count] / 20)
        ).all()


def test_refresh_all_or_nothing(tables):
    kept = tables.pandas(f"FROM ({loading_sql.VALIDATED_LISTED}) WHERE reason IS NULL")
    stored = tables.pandas("FROM stored_bars")
    taken = set(zip(stored.symbol, stored.trade_date))
    records = []
    for (market, download_id, symbol), rows in kept.groupby(
        ["market", "download_id", "symbol"]
    ):
        keys = {(symbol, when) for when in rows.trade_date}
        fits = len(keys) == len(rows) and not keys & taken
        taken.update(keys if fits else ())
        span = (len(rows), rows.trade_date.min(), rows.trade_date.max())
        records.append(
            (download_id, symbol, market, "inserted" if fits else "skipped", *span)
        )
    columns = "download_id symbol market status n_kept first_date last_date"
    assert_query_matches(
        tables,
        "refresh_all_or_nothing",
        pd.DataFrame(records, columns=columns.split()),
        columns,
    )


def get_reject_payloads(tables, validated, columns):
    numbers = ["open", "high", "low", "close", "adj_close", "volume", "jump"]
    rejects = f"SELECT *, abs(close / previous_close - 1) AS jump FROM ({validated})"
    rows = tables.sql(f"{rejects} WHERE reason IS NOT NULL").to_pylist()
    return {
        tuple(row[c] for c in columns): {name: row[name] for name in numbers}
        for row in rows
    }


def test_rejected_bars(tables):
    result = tables.result("rejected_bars")
    columns = ["download_id", "row_no", "symbol", "trade_date", "reason", "jump"]
    expected = get_reject_payloads(tables, loading_sql.VALIDATED, columns)
    assert result.column_names == [*columns, "raw_data"] and len(result) == len(
        expected
    )
    assert {row[:-1]: json.loads(row[-1]) for row in as_tuples(result)} == expected


def test_audit_payload(tables):
    first = f"""FROM ({loading_sql.VALIDATED_LISTED}) QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date, reason ORDER BY market, download_id, row_no) = 1"""
    expected = get_reject_payloads(tables, first, ["symbol", "trade_date", "reason"])
    entries = as_tuples(tables.result("audit_payload"))
    assert len(entries) == len(expected)
    assert {row[:-1]: json.loads(row[-1]) for row in entries} == expected
