"""Tests for row validation rules on regular and oversized downloads."""

import json
from datetime import timedelta
from math import inf, isnan, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlab.functions.prices import LATEST_DELIVERY_ORDER
from barlab.operators import downloads
from barlab.operators.audit import get_rejects_with_payload
from barlab.operators.validation import choose_bars, triage_jumps, validate
from tests.support import (
    TODAY,
    assert_same_rows,
    make_bar,
    make_download,
    make_raw_df,
    values,
)


def collect_reject_reasons(validated_df):
    return [
        reason for *_, reason in values(validated_df, "download_id", "row_no", "reason")
    ]


def make_download_from_closes(download_id, *closes, **overrides):
    return make_download(
        download_id,
        *(make_bar(n, close) for n, close in enumerate(closes, 1)),
        **overrides
    )


def test_first_failed_rule_sets_reject_reason(spark):
    cases = [
        ((10, 11, 9, 10), None),
        ((10, 10, 10, 10), None),
        ((nan, 11, 9, 10), "missing_price"),
        ((None, 11, 0, 10), "missing_price"),
        ((10, 11, 0, 10), "invalid_price"),
        ((10, 9, 11, 10), "invalid_price"),
        ((10, 11, 9, 12), "invalid_price"),
        ((8, 11, 9, 10), "invalid_price"),
    ]
    bars = [make_bar(1, c, open=o, high=h, low=lo) for (o, h, lo, c), _ in cases]
    assert collect_reject_reasons(
        validate(make_raw_df(spark, make_download(1, *bars)), TODAY)
    ) == [r for _, r in cases]


def test_volume_and_adjusted_close_are_not_validated(spark):
    bars = [
        make_bar(1, 10, volume=None),
        make_bar(2, 10, volume=-5),
        make_bar(3, 10, volume=0, adj_close=nan),
    ]
    validated_df = validate(make_raw_df(spark, make_download(1, *bars)), TODAY)
    assert values(validated_df, "adj_close", "reason") == [
        (None, None),
        (10, None),
        (10, None),
    ]


def test_drops_undated_future_and_duplicate_rows(spark):
    rows = make_download(
        1,
        make_bar(TODAY, 10),
        make_bar(TODAY + timedelta(1), None),
        make_bar(None, None),
    )
    assert values(validate(make_raw_df(spark, rows * 3), TODAY), "row_no") == [1]


def test_jumps_are_measured_from_previous_valid_ohlc_row_in_same_download(spark):
    rows = (
        make_download_from_closes(1, 100, 150, 75)
        + make_download_from_closes(2, 100, 160, 100)
        + make_download_from_closes(3, 100, 300, 100, 100)
    )
    rows += make_download_from_closes(4, 100, 40, 41) + make_download(
        5, make_bar(1, 100), make_bar(2, 300, low=0), make_bar(3, 101)
    )
    rows += make_download(6, make_bar(2, 300), make_bar(1, 100), make_bar(2, 290))
    jumps_df = validate(make_raw_df(spark, rows), TODAY).filter("reason = 'price_jump'")
    assert values(jumps_df, "download_id", "row_no") == [
        (2, 2),
        (3, 2),
        (3, 3),
        (4, 2),
        (6, 1),
    ]
    assert values(jumps_df.filter("download_id = 3"), "jump") == pytest.approx(
        [2 / 3, 2]
    )


def test_jump_threshold_is_configurable(spark):
    raw_df = make_raw_df(spark, make_download_from_closes(1, 100, 125, 130))
    assert collect_reject_reasons(validate(raw_df, TODAY, threshold=0.2)) == [
        None,
        "price_jump",
        None,
    ]


def test_prefers_exchange_over_otc_regardless_of_download_order(spark):
    rows = make_download_from_closes(1, 10, market="TWO") + make_download(
        2, make_bar(1, 11), make_bar(1, 12)
    )
    rows += (
        make_download(3, make_bar(1, 13), make_bar(1, 14))
        + make_download_from_closes(4, 15, market="TWO")
        + make_download_from_closes(5, -1)
    )
    validated_df = validate(make_raw_df(spark, rows), TODAY)
    assert values(choose_bars(validated_df), "close") == [11]
    assert values(choose_bars(validated_df, LATEST_DELIVERY_ORDER), "close") == [14]


def test_reject_payload_preserves_exact_numeric_values(spark):
    numeric_fields = {
        "open": 0.1 + 0.2,
        "high": inf,
        "low": -inf,
        "close": 5e-324,
        "volume": 2**63 - 1,
    }
    raw_df = make_raw_df(
        spark, make_download(1, make_bar(1, None, adj_close=nan) | numeric_fields)
    )
    (payload,) = values(get_rejects_with_payload(validate(raw_df, TODAY)), "raw_data")
    assert json.loads(payload) == numeric_fields | {"adj_close": None, "jump": None}


def test_triage_classifies_splits_spikes_and_rebounds(spark):
    rows = make_download_from_closes(
        1, 100, 25, adj_close=25
    ) + make_download_from_closes(2, 100, 300, 100)
    rows += make_download(
        3,
        make_bar(1, 100, adj_close=25),
        make_bar(2, 100, adj_close=None),
        make_bar(3, 25),
    )
    triaged_df = triage_jumps(make_raw_df(spark, rows), TODAY)
    assert values(
        triaged_df, "download_id", "row_no", "previous_close", "last_kept_close", "kind"
    ) == [
        (1, 2, 100, 100, "corporate_action"),
        (2, 2, 100, 100, "spike"),
        (2, 3, 300, 100, "rebound"),
        (3, 3, 100, 100, "spike"),
    ]


@pytest.mark.parametrize("operator", [validate, triage_jumps])
def test_slicing_oversized_download_preserves_results(spark, many_partitions, operator):
    # The consecutive invalid rows in the middle span more than a full slice.
    closes = [
        None if 100 < n < 250 else 400 if n % 7 == 0 else 100 + n % 5
        for n in range(400)
    ]
    oversized_rows = make_download(
        1, *(make_bar(1 + n // 150, close) for n, close in enumerate(closes))
    )
    raw_df = make_raw_df(
        spark,
        oversized_rows
        + oversized_rows[:50]
        + make_download_from_closes(2, 5) * 200
        + make_download_from_closes(3, 10, 30),
    )
    assert downloads.find_oversized_downloads(raw_df, 100) in (
        "download_id IN (1, 2)",
        "download_id IN (2, 1)",
    )
    assert_same_rows(
        operator(raw_df, TODAY, max_task_rows=100), operator(raw_df, TODAY)
    )


def test_slices_all_downloads_when_oversized_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(downloads, "MAX_NAMED_DOWNLOADS", 1)
    raw_df = make_raw_df(
        spark,
        make_download_from_closes(1, 10, 30)
        + make_download_from_closes(2, 10, 11)
        + make_download_from_closes(3, 10),
    )
    assert downloads.find_oversized_downloads(raw_df, 1) == "true"
    assert collect_reject_reasons(validate(raw_df, TODAY, max_task_rows=1)) == [
        None,
        "price_jump",
        None,
        None,
        None,
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 12),
            st.sampled_from([None, nan, -1, 0, 50, 75, 100, 150, 151]),
        ),
        min_size=20,
        max_size=60,
    )
)
def test_validation_matches_sequential_reference_implementation(spark, dated_closes):
    rows = make_download(1, *(make_bar(day, close) for day, close in dated_closes))
    expected, previous_close = {}, None
    for row in sorted(rows, key=lambda row: row["trade_date"]):
        close = row["close"]
        if close is None or isnan(close):
            expected[row["row_no"]] = "missing_price"
        elif close <= 0:
            expected[row["row_no"]] = "invalid_price"
        else:
            is_jump = previous_close and abs(close / previous_close - 1) > 0.5
            expected[row["row_no"]], previous_close = (
                "price_jump" if is_jump else None
            ), close
    validated_df = validate(make_raw_df(spark, rows[::-1] + rows[::3]), TODAY)
    assert dict(values(validated_df, "row_no", "reason")) == expected


def test_slicing_download_preserves_reject_payloads(spark):
    raw_df = make_raw_df(
        spark,
        make_download(
            1, make_bar(1, 10, low=-0.0), make_bar(2, 10, low=0.0), make_bar(3, 10)
        )
        * 2,
    )
    unsliced_df, sliced_df = (
        get_rejects_with_payload(validate(raw_df, TODAY, max_task_rows=max_rows))
        for max_rows in (100, 1)
    )
    assert_same_rows(unsliced_df, sliced_df)
    assert [
        '"low":-0.0' in payload
        for _, payload in values(sliced_df, "row_no", "raw_data")
    ] == [True, False]
