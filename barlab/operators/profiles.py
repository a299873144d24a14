"""Profiling of feature and return distributions for exploratory analysis before model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.functions.indicators import FEATURES, rounded_sort_key
from barlab.operators.history import with_close_return
from barlab.operators.joins import skew_aware_join
from barlab.operators.ranking import with_position
from barlab.runtime import checkpoint

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# A KLL sketch of this size has a normalized rank error below 0.03%, with 99% confidence.
SKETCH_SIZE = 10_000
# Per-partition sketches are first merged into this many buckets, so no single task receives them all.
SKETCH_MERGE_BUCKETS = 32


def profile_features(snapshots: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact median per feature and prediction date.

    The median uses row positions because Spark's ``median`` collects all of a group's values in one task.
    """
    group_cols = ["pred_date", "feature"]
    ranked = with_position(
        _unpivot_features(checkpoint(snapshots)), group_cols, ["value", "symbol"]
    )
    return aggregate_by(
        ranked,
        group_cols,
        n_symbols="count(*)",
        mean_value="avg(value)",
        std_value="stddev_samp(value)",
        min_value="min(value)",
        median_value="avg(value) FILTER (WHERE abs(2 * position + 1 - group_size) <= 1)",
        max_value="max(value)",
    )


def compute_rank_correlations(labelled: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of each feature with ``label_return`` per prediction date.

    Ties get their mean rank. The result is null if either variable is constant.
    """
    # Ranks are centred so that their mean is exactly 0.
    mean_rank_expr = "(min(position) + max(position) + 1 - max(group_size)) / 2"
    outcomes = project(
        labelled,
        "symbol",
        "pred_date",
        *FEATURES,
        outcome=rounded_sort_key("label_return"),
    )
    outcome_positions = with_position(
        checkpoint(outcomes), ["pred_date"], ["outcome", "symbol"]
    )
    outcome_ranks = aggregate_by(
        outcome_positions, ["pred_date", "outcome"], outcome_rank=mean_rank_expr
    )
    ranked = checkpoint(
        skew_aware_join(outcome_positions, outcome_ranks, ["pred_date", "outcome"])
    )

    group_cols = ["pred_date", "feature"]
    feature_values = with_columns(
        _unpivot_features(ranked, "outcome_rank"), value=rounded_sort_key("value")
    )
    tie_groups = aggregate_by(
        with_position(feature_values, group_cols, ["value", "symbol"]),
        [*group_cols, "value"],
        n_tied="count(*)",
        value_rank=mean_rank_expr,
        outcome_sum="sum(outcome_rank)",
        outcome_squares="sum(outcome_rank * outcome_rank)",
    )
    denominator_expr = (
        "sqrt(sum(n_tied * value_rank * value_rank) * sum(outcome_squares))"
    )
    return aggregate_by(
        tie_groups,
        group_cols,
        n_symbols="sum(n_tied)",
        rank_correlation=f"try_divide(sum(value_rank * outcome_sum), {denominator_expr})",
    )


def estimate_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of one-bar returns per market and year, for setting outlier thresholds."""
    returns = with_columns(with_close_return(bars), trade_year="year(trade_date)")
    return estimate_quantiles(
        returns, ["market", "trade_year"], ["close_ret"], percentiles
    ).drop("feature")


def estimate_feature_quantiles(
    history: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of every feature in one pass over the feature history."""
    return estimate_quantiles(history, [], FEATURES, percentiles)


def estimate_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Estimate quantiles, ignoring nulls. Return one row per group, column (``feature``) and percentile."""
    sketch_exprs = {}
    merge_exprs = {}
    estimate_exprs = {}
    probabilities = ", ".join(f"{percentile:d} / 100D" for percentile in percentiles)
    for name in value_cols:
        sketch_exprs[name] = (
            f"kll_sketch_agg_double(CAST({name} AS DOUBLE), {SKETCH_SIZE})"
        )
        merge_exprs[name] = f"kll_merge_agg_double({name}, {SKETCH_SIZE})"
        count_expr = f"kll_sketch_get_n_double({name})"
        quantiles_expr = f"IF({count_expr} > 0, kll_sketch_get_quantile_double({name}, array({probabilities})), NULL)"
        estimate_exprs[name] = (
            f"struct({count_expr} AS n_values, {quantiles_expr} AS estimates)"
        )
    partial_sketches = aggregate_by(
        with_columns(df, lane=f"spark_partition_id() % {SKETCH_MERGE_BUCKETS}"),
        [*group_cols, "lane"],
        **sketch_exprs,
    )
    estimates = project(
        aggregate_by(partial_sketches, group_cols, **merge_exprs),
        *group_cols,
        **estimate_exprs,
    )
    pairs_expr = f"arrays_zip(array({', '.join(f'{percentile:d}' for percentile in percentiles)}), result.estimates)"
    exploded = estimates.unpivot(
        group_cols, list(value_cols), "feature", "result"
    ).selectExpr("*", f"inline({pairs_expr}) AS (percent_point, quantile_value)")
    return exploded.selectExpr(
        *group_cols, "feature", "percent_point", "result.n_values", "quantile_value"
    )


def _unpivot_features(snapshots: DataFrame, *extra_id_cols: str) -> DataFrame:
    return snapshots.unpivot(
        ["pred_date", "symbol", *extra_id_cols], list(FEATURES), "feature", "value"
    )
