"""Tests for row positions, medians and ranks in groups that span multiple partitions."""

import pytest

from barlab.functions.formulas import with_columns
from barlab.functions.indicators import FEATURES
from barlab.operators import profiles
from barlab.operators.ranking import range_partition, with_position
from tests.support import values


def make_snapshots_df(spark, n_symbols, **column_exprs):
    key_exprs = {"symbol": "string(id)", "pred_date": "DATE '2025-01-02'"}
    return with_columns(
        spark.range(n_symbols),
        **key_exprs,
        **dict.fromkeys(FEATURES, "0D") | column_exprs
    )


def test_positions_are_exact_across_partitions(spark, many_partitions):
    df = spark.range(900).selectExpr(
        "id", "least(id % 10, 2) AS team", "id * 7 % 4 AS score"
    )
    ranked_df = with_position(df, ["team"], ["score", "id"])
    assert [
        row[-2:]
        for row in values(ranked_df, "team", "score", "id", "position", "group_size")
    ] == [(position, size) for size in (90, 90, 720) for position in range(size)]


def test_range_partition_distributes_skewed_key(spark, many_partitions):
    partitioned_df = range_partition(
        spark.range(8000).selectExpr("id", "0 AS score"), ["score", "id"]
    )
    assert max(values(partitioned_df.groupBy("slice").count(), "count")) < 2000


@pytest.mark.parametrize(
    ("n_symbols", "median"), [(1, 0), (40, (19**2 + 20**2) / 2), (41, 400)]
)
def test_median_is_exact(spark, many_partitions, n_symbols, median):
    profile = profiles.profile_features(
        make_snapshots_df(spark, n_symbols, close="double(id * id)")
    )
    (row,) = profile.filter("feature = 'close'").collect()
    assert (row.n_symbols, row.median_value, row.std_value is None) == (
        n_symbols,
        median,
        not median,
    )


def test_rank_correlations_handle_ties_and_ignore_float_noise(spark, many_partitions):
    snapshots_df = make_snapshots_df(
        spark,
        4,
        label_return="id / 10",
        close="exp(id)",
        drawdown="-id / 7",
        volume="id DIV 2",
        ma_gap="id * 1e-13",
    )
    correlations = dict(
        values(
            profiles.compute_rank_correlations(snapshots_df),
            "feature",
            "rank_correlation",
        )
    )
    assert (
        correlations["close"],
        correlations["drawdown"],
        correlations["ma_gap"],
    ) == (1, -1, None)
    assert correlations["volume"] == pytest.approx(2 / 5**0.5)
