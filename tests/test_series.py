"""Tests for history extracts, moving averages, charts and signals against hand-computed results."""

from datetime import date, timedelta
from statistics import fmean

import pytest

from barlab.operators import charts, history, signals
from barlab.operators.averages import with_moving_averages
from barlab.sources import schemas
from tests.support import TODAY, make_bar, make_bars_df, day, make_df, values


def make_price_series_df(spark, *closes):
    return make_bars_df(
        spark, [make_bar(n, close) for n, close in enumerate(closes, 1)]
    )


def test_moving_averages_use_row_based_windows_of_any_length(spark):
    closes = [10 + n * n % 17 for n in range(100)]
    bars = make_bars_df(
        spark, [make_bar(3 * n, close) for n, close in enumerate(closes)]
    )
    lengths = (1, 7, 20, 21, 59, 80, 500)
    rows = with_moving_averages(bars, lengths).sort("trade_date").collect()
    for length in lengths:
        expected = [fmean(closes[: end + 1][-length:]) for end in range(100)]
        assert [row[f"ma_{length}"] for row in rows] == pytest.approx(
            expected, rel=1e-14
        )


def test_outlier_causes_no_precision_loss_after_leaving_window(spark):
    averages_df = with_moving_averages(
        make_price_series_df(spark, 1e18, *[0.25] * 60), [5, 60]
    )
    assert values(averages_df.filter(f"trade_date = '{day(61)}'"), "ma_5", "ma_60") == [
        (0.25, 0.25)
    ]


@pytest.mark.parametrize("lengths", [[], [5, 0]])
def test_window_lengths_must_be_positive(spark, lengths):
    with pytest.raises(ValueError):
        with_moving_averages(make_price_series_df(spark, 1), lengths)


def test_date_range_is_inclusive_and_ends_today_by_default(spark):
    assert values(
        history.filter_date_range(
            make_price_series_df(spark, 1, 2, 3, 4), day(2), day(3)
        ),
        "close",
    ) == [2, 3]
    bars = make_bars_df(
        spark, [make_bar(date.today(), 1), make_bar(date.today() + timedelta(2), 2)]
    )
    assert values(history.filter_date_range(bars), "close") == [1]


def test_get_latest_bars_applies_offset_before_limit(spark):
    latest_df = history.latest_bars(
        make_price_series_df(spark, 1, 2, 3, 4), take=2, skip=1
    )
    assert values(latest_df, "recency", "close") == [(2, 3), (3, 2)]


def test_chart_moving_averages_include_bars_before_date_range(spark):
    bars = make_price_series_df(spark, 10, 20, 60, 99).union(
        make_bars_df(spark, [make_bar(3, 5, "50")])
    )
    chart = charts.chart_series(bars, day(3), duration_days=0, symbol="0050")
    assert values(chart, "value") == [30] * 6 + [60]


def test_sharding_skewed_symbol_resolves_each_request_once(spark):
    request_rows = [
        {
            "request_id": n,
            "symbol": "0050",
            "duration_days": n % 3 - 1,
            "end_date": day(2),
        }
        for n in range(60)
    ]
    requests_df = make_df(spark, request_rows, schemas.CHART_REQUESTS)
    result_df = charts.resolve_chart_requests(
        requests_df, make_price_series_df(spark, 1, 2, 3), TODAY, per_shard=4
    )
    expected = [(n, close) for n in range(60) for close in ([], [2], [1, 2])[n % 3]]
    assert values(result_df, "request_id", "close") == expected


def test_coverage_gaps_count_trading_sessions_not_calendar_days(spark):
    other_symbol_bars = [make_bar(n, 1, "0051") for n in (1, 2, 4, 6, 9, 12)]
    bars = make_bars_df(spark, [make_bar(2, 1), make_bar(9, 1), *other_symbol_bars])
    audit_entries = [make_bar(n, 1) | {"reason": "price_jump"} for n in (4, 4, 5, 12)]
    gaps = history.find_coverage_gaps(
        bars, make_df(spark, audit_entries, schemas.AUDIT_LOG)
    )
    assert [tuple(gap) for gap in gaps.collect()] == [("0050", day(4), day(6), 2, 1)]


def test_constant_price_produces_no_signals(spark):
    bars = make_price_series_df(spark, *[10.1] * 300)
    assert (
        signals.find_crossovers(bars).isEmpty()
        and signals.alignment_runs(bars).isEmpty()
    )


def test_max_drawdown_uses_365_day_lookback(spark):
    bars = [make_bar(1, 100), make_bar(365, 60), make_bar(366, 40), make_bar(400, 100)]
    (max_drawdown,) = signals.worst_drawdowns(make_bars_df(spark, bars)).collect()
    assert tuple(max_drawdown) == ("0050", day(1), 100, day(365), 60, 0.4, day(400))


def test_volume_leaders_rank_by_volume_and_exclude_zero_or_null_volume(spark):
    bars = [
        make_bar(1, 1, symbol, volume=v)
        for symbol, v in zip("dcbaA", (3, 7, 10, 0, None))
    ]
    leaders = signals.volume_leaders(make_bars_df(spark, bars), count=2)
    assert values(leaders, "place", "symbol") == [(1, "b"), (2, "c")]


def test_chart_duration_can_extend_before_min_date(spark):
    assert (
        charts.chart_series(make_price_series_df(spark, 1, 2), TODAY, 1_000_000)
        .filter("series = 'close'")
        .count()
        == 2
    )


def test_crossovers_and_alignment_runs_track_trend_reversals(spark):
    bars = make_price_series_df(spark, *[10] * 20, 11, 12, 1, 30)
    flags = ["close_gt_ma_120", "ma_10_gt_ma_20", "ma_5_gt_ma_10", "ma_5_gt_ma_20"]
    expected = [
        (day(n), direction, flag)
        for n, direction in ((21, "up"), (23, "down"), (24, "up"))
        for flag in flags
    ]
    assert (
        values(signals.find_crossovers(bars), "trade_date", "direction", "flag_name")
        == expected
    )
    runs = values(
        signals.alignment_runs(bars),
        "start_date",
        "end_date",
        "n_bars",
        "run_return",
        "is_ongoing",
    )
    assert runs == [
        (day(21), day(22), 2, 12 / 11 - 1, False),
        (day(24), day(24), 1, 0, True),
    ]
