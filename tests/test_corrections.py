"""Tests for restoring rejected bars and adjusting for splits, with hand-computed expected values."""

import pytest

from barlab.operators.adjustments import (
    build_adjusted_snapshot,
    extract_corporate_actions,
)
from barlab.operators.validation import triage_jumps
from barlab.plans import corrections, load
from barlab.sources.store import Store
from tests.support import (
    TODAY,
    make_bar,
    make_bars_df,
    day,
    make_download,
    make_listings_df,
    make_raw_df,
    values,
)


def split(download_id, pre_split_day, post_split_day, close=25):
    """Build a two-bar download whose close moves from 100 to ``close`` with a constant adjusted close."""
    return make_download(
        download_id,
        make_bar(pre_split_day, 100),
        make_bar(post_split_day, close),
        adj_close=close,
    )


def test_split_does_not_affect_returns_or_drawdowns(spark, tmp_path):
    bars_df = make_bars_df(
        spark,
        [
            make_bar(1, 80, volume=None),
            make_bar(2, 100),
            make_bar(4, 25, volume=400),
            make_bar(5, 20),
        ],
    )
    raw_df = make_raw_df(spark, split(1, 2, 3) + split(2, 2, 3))
    for _ in range(2):
        adjusted_df = corrections.publish_adjusted(
            bars_df, raw_df, TODAY, str(tmp_path)
        )
    assert values(
        adjusted_df,
        "trade_date",
        "factor",
        "low",
        "close",
        "volume",
        "close_ret",
        "drawdown",
    ) == [
        (day(1), 0.25, 20, 20, None, None, 0),
        (day(2), 0.25, 25, 25, 400, 0.25, 0),
        (day(4), 1, 25, 25, 400, 0, 0),
        (day(5), 1, 20, 20, 100, pytest.approx(-0.2), pytest.approx(0.2)),
    ]


def test_features_are_adjusted_for_earlier_splits_only(spark):
    bars_df = make_bars_df(
        spark,
        [
            make_bar(1, 100),
            make_bar(2, 100),
            make_bar(3, 25, volume=400),
            make_bar(4, 5, volume=2000),
        ],
    )
    later_split = make_download(2, make_bar(3, 25), make_bar(4, 5), adj_close=5)
    jumps_df = triage_jumps(make_raw_df(spark, split(1, 2, 3) + later_split), TODAY)
    feature_cols = ("close", "close_ret", "drawdown", "volume", "rel_volume")
    assert values(
        build_adjusted_snapshot(bars_df, jumps_df, day(4)), *feature_cols
    ) == [(25, 0, 0, 400, 1)]
    assert values(
        build_adjusted_snapshot(bars_df, jumps_df, day(5)), *feature_cols
    ) == [(5, 0, 0, 2000, 1)]


def test_transitively_overlapping_jumps_merge_into_one_corporate_action(spark):
    overlapping = (
        split(1, 2, 3, close=10)
        + split(2, 2, 3, close=20)
        + split(3, 4, 5)
        + split(4, 1, 6)
    )
    adjacent = split(5, 6, 7, close=40)
    same_day = split(6, 9, 9)
    actions_df = extract_corporate_actions(
        triage_jumps(make_raw_df(spark, overlapping + adjacent + same_day), TODAY)
    )
    assert values(actions_df, "trade_date", "ratio") == [(day(3), 0.2), (day(7), 0.4)]


def test_restores_valid_jumps_idempotently_and_skips_spikes(spark, tmp_path):
    spike = make_download(3, make_bar(10, 25), make_bar(11, 90), make_bar(12, 26))
    load_args = (
        make_raw_df(spark, split(1, 1, 2) + split(2, 5, 6) + spike),
        make_listings_df(spark, "0050"),
        TODAY,
    )
    store = Store(spark, str(tmp_path)).adopt(make_bars_df(spark, [make_bar(6, 24)]))
    load.load_downloads(store, *load_args)
    for _ in range(2):
        outcomes_df = corrections.restore_rejected(store, *load_args)
        assert values(outcomes_df, "trade_date", "outcome", "close") == [
            (day(2), "restored", 25),
            (day(6), "superseded", 24),
            (day(11), "unresolved", None),
            (day(12), "restored", 26),
        ]
        assert (store.bars.read().count(), store.audit.read().count()) == (6, 4)
