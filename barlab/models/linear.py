"""Fitting, scoring and persistence for linear models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from barlab.functions.formulas import with_columns, double_literal, project
from barlab.models import algebra
from barlab.models.factors import RFactor, factorize
from barlab.runtime import create_local_df
from barlab.sources.outputs import publish, read_published

INTERCEPT = "intercept"
COEFFICIENTS_SCHEMA = "model_name STRING, term STRING, coefficient DOUBLE, scaled_coefficient DOUBLE, n_train BIGINT"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per named regressor. An untrained model scores rows as null.

    A scaled weight is the effect of one standard deviation of its regressor in the training rows.
    """

    n_train: int = 0
    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)
    scaled_weights: Mapping[str, float] = field(default_factory=dict)

    def score(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the model's prediction for each row as ``output_col``."""
        terms = (
            f"{double_literal(weight)} * {name}"
            for name, weight in sorted(self.weights.items())
        )
        score_expr = (
            " + ".join([double_literal(self.intercept), *terms])
            if self.n_train
            else "double(NULL)"
        )
        # explode() blocks predicate pushdown. If a filter on this sum were pushed below the feature
        # projection, Catalyst would infer a constraint for every subset of the features and hang.
        return project(df, "*", **{output_col: f"explode(array({score_expr}))"})

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Return an empty DataFrame if the model is untrained."""
        return self.score(df if self.n_train else df.limit(0))


def fit(df: DataFrame, regressors: Sequence[str], target: str) -> LinearModel:
    """Fit ``target`` by ordinary least squares with an intercept."""
    return solve(factorize(df, [*regressors, target]), regressors, target)


def solve(factor: RFactor, regressors: Sequence[str], target: str) -> LinearModel:
    """Fit a least-squares model from a precomputed R factor, without rescanning the data."""
    if not factor.n_rows:
        return LinearModel()
    intercept, weights = algebra.least_squares(factor.over([*regressors, target]))
    scaled_weights = {}
    if factor.n_rows > 1:
        stddevs = (
            algebra.compute_means_and_norms(factor.over(regressors))[1]
            / (factor.n_rows - 1) ** 0.5
        )
        scaled_weights = dict(zip(regressors, (weights * stddevs).tolist()))
    return LinearModel(
        factor.n_rows,
        intercept,
        dict(zip(regressors, weights.tolist())),
        scaled_weights,
    )


def predict_by_group(
    df: DataFrame, group: str, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Score each row with the model for its value of ``group``, and add that model's ``n_train``."""
    fitted = {group_id: model for group_id, model in models.items() if model.n_train}
    regressors = sorted({name for model in fitted.values() for name in model.weights})
    # Safe to broadcast: one small row per model, and the models are already in driver memory.
    coefficients = create_local_df(
        df.sparkSession,
        [
            (
                group_id,
                model.n_train,
                model.intercept,
                [model.weights.get(n, 0.0) for n in regressors],
            )
            for group_id, model in fitted.items()
        ],
        "group_id BIGINT, n_train BIGINT, intercept DOUBLE, weights ARRAY<DOUBLE>",
    )
    terms = (f"weights[{index}] * {name}" for index, name in enumerate(regressors))
    return project(
        with_columns(df, group_id=f"CAST({group} AS BIGINT)").join(
            broadcast(coefficients), "group_id", "left"
        ),
        *df.columns,
        n_train="coalesce(n_train, 0)",
        prediction=" + ".join(["intercept", *terms]),
    )


def build_coefficient_table(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Build a table with one row per model and term, skipping untrained models."""
    records = [
        (name, term, weight, model.scaled_weights.get(term), model.n_train)
        for name, model in models.items()
        for term, weight in {INTERCEPT: model.intercept, **model.weights}.items()
        if model.n_train
    ]
    return create_local_df(spark, records, COEFFICIENTS_SCHEMA)


def save_models(
    spark: SparkSession, models: Mapping[str, LinearModel], location: str
) -> DataFrame:
    """Publish the models as a coefficient table and return the table read back from storage."""
    return publish(build_coefficient_table(spark, models), location)


def load_models(
    spark: SparkSession, location: str, *names: str
) -> dict[str, LinearModel]:
    """Load the named models exactly as they were saved."""
    terms = read_published(spark, location).collect()
    models = {}
    for name in names:
        model_terms = [row for row in terms if row.model_name == name]
        weights = {row.term: row.coefficient for row in model_terms}
        scaled_weights = {
            r.term: r.scaled_coefficient
            for r in model_terms
            if r.scaled_coefficient is not None
        }
        n_train = model_terms[0].n_train if model_terms else 0
        models[name] = LinearModel(
            n_train, weights.pop(INTERCEPT, 0.0), weights, scaled_weights
        )
    return models
