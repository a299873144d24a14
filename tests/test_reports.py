"""Tests for reports, using small synthetic feeds and hand-computed expected rows."""

from datetime import date

import pytest

from barlab.functions.indicators import TREND_FLAGS
from barlab.operators import (
    audit,
    averages,
    features,
    feed_reports,
    history,
    listings,
    signals,
)
from barlab.operators.validation import validate
from barlab.runtime import create_local_df
from barlab.sources import schemas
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


def make_tw_listings_df(spark, *symbols):
    return create_local_df(
        spark, [(symbol, "TW") for symbol in symbols], schemas.LISTINGS
    )


def test_latest_returns_require_two_bars_and_prior_returns_require_three(spark):
    closes = {"one": [10], "two": [10, 30], "three": [10, 30, 15]}
    bars = [
        make_bar(500 * n - 900, close, symbol)
        for symbol in closes
        for n, close in enumerate(closes[symbol])
    ]
    returns = features.latest_returns(make_bars_df(spark, bars))
    assert values(
        returns,
        "symbol",
        "trade_date",
        "close_ret",
        "close_prior_ret",
        "ma_5_ret",
        "ma_5_prior_ret",
    ) == [
        ("three", day(100), -0.5, 2, pytest.approx(55 / 60 - 1), 1),
        ("two", day(-400), 2, None, 1, None),
    ]


def test_ingest_status_reports_best_outcome_per_ticker(spark):
    attempts = [
        (1, "good", "timeout"),
        (2, "good", None),
        (3, "bare", None),
        (4, "fail", "old"),
        (5, "fail", ""),
    ]
    attempts += [(6, "fail", None), (7, "void", None), (8, "gone", None)]
    log_df = create_local_df(
        spark,
        [(n, symbol, "TW", None, error) for n, symbol, error in attempts],
        schemas.DOWNLOAD_LOG,
    )
    raw_rows = make_download(
        2, make_bar(9999, None), make_bar(None, 1), symbol="good"
    ) * 2 + make_download(3, make_bar(None, 1), symbol="bare")
    listings_df = make_tw_listings_df(
        spark, "good", "bare", "fail", "void", "idle", "short"
    )
    status = feed_reports.get_ingest_status(
        listings_df, log_df, make_raw_df(spark, raw_rows)
    )
    assert values(
        status,
        "symbol",
        "status",
        "n_attempts",
        "n_failed",
        "n_rows",
        "n_dated",
        "last_error",
    ) == [
        ("bare", "no_date", 1, 0, 1, 0, None),
        ("fail", "failed", 3, 2, 0, 0, ""),
        ("good", "loaded", 2, 1, 2, 1, "timeout"),
        ("idle", "not_fetched", 0, 0, 0, 0, None),
        ("void", "empty", 1, 0, 0, 0, None),
    ]


def test_symbol_universe_summarizes_stored_bars_per_listed_stock(spark):
    listings_df = make_listings_df(spark, "0050").union(
        make_tw_listings_df(spark, "050 ", "050", "00500")
    )
    universe = listings.build_symbol_universe(
        listings_df,
        make_bars_df(spark, [make_bar(1, 1), make_bar(7, 1), make_bar(1, 1, "9999")]),
    )
    assert values(
        universe, "ticker", "on_both_markets", "n_stored", "last_stored_date"
    ) == [
        ("0050.TW", True, 2, day(7)),
        ("0050.TWO", True, 2, day(7)),
        ("050 .TW", False, 0, None),
    ]


def test_reconciliation_accounts_for_every_row(spark):
    raw_rows = make_download(
        1,
        make_bar(1, 10),
        make_bar(2, None),
        make_bar(3, -1),
        make_bar(4, 16),
        make_bar(None, 10),
        make_bar(9999, None),
    )
    report = feed_reports.reconcile_row_counts(
        make_raw_df(spark, raw_rows + raw_rows[:2] + make_download(2, make_bar(1, 10))),
        TODAY,
    )
    metrics = "downloads received repeats undated future missing_price invalid_price price_jump kept kept_dates"
    assert values(report, *(f"n_{name}" for name in metrics.split())) == [
        (2, 9, 2, 1, 1, 1, 1, 1, 2, 1)
    ]


def test_enrich_audit_log_parses_payloads_and_finds_latest_replacement(spark):
    payload = "{'Adj Close': 9.7, 'Close': 10.1, 'High': 10.2, 'Low': nan, 'Open': -1.0, 'pct_change': 0.6}"
    entries = [(day(1), "0050", "price_jump", payload)] * 2 + [
        (day(2), "0050", "price_jump", payload[:40])
    ]
    raw_rows = (
        make_download(1, make_bar(1, 11))
        + make_download(2, make_bar(1, 12), market="TWO")
        + make_download(3, make_bar(1, None))
    )
    enriched_df = audit.enrich_audit_log(
        create_local_df(spark, entries, schemas.AUDIT_LOG),
        validate(make_raw_df(spark, raw_rows), TODAY),
    )
    assert values(
        enriched_df,
        "trade_date",
        "open",
        "high",
        "low",
        "close",
        "jump",
        "replacement_close",
    ) == [
        (day(1), -1, 10.2, None, 10.1, 0.6, 12),
        (day(2), None, None, None, 10.1, None, None),
    ]


def test_reject_rates_count_each_bar_once_even_if_also_stored(spark):
    entries = [
        (1, "price_jump"),
        (1, "price_jump"),
        (1, "missing_price"),
        (31, "price_jump"),
        (32, "invalid_price"),
    ]
    log_df = create_local_df(
        spark,
        [(day(n), "0050", reason, "") for n, reason in entries],
        schemas.AUDIT_LOG,
    )
    rates = audit.compute_monthly_reject_rates(
        log_df, make_bars_df(spark, [make_bar(n, 1) for n in (0, 1, 2, 3)])
    )
    assert values(
        rates, "month_start", "n_stored", "n_price_jump", "n_rejected", "reject_rate"
    ) == [
        (date(2024, 12, 1), 1, 0, 0, 0),
        (date(2025, 1, 1), 3, 2, 2, 0.5),
        (date(2025, 2, 1), 0, 0, 1, 1),
    ]


def test_audit_compaction_keeps_longest_payload_and_breaks_ties_lexicographically(
    spark,
):
    entries = [
        (day(1), "0050", "price_jump", payload) for payload in ("z", "bb", "ab", "ab")
    ]
    log_df = create_local_df(
        spark, [*entries, (day(1), "0050", "missing_price", "")], schemas.AUDIT_LOG
    )
    assert values(audit.compact(log_df), "raw_data", "n_entries", "n_payloads") == [
        ("", 1, 1),
        ("ab", 4, 3),
    ]


def test_suspicious_moves_must_exceed_threshold(spark):
    bars = make_bars_df(
        spark,
        [
            make_bar(1, 64),
            make_bar(2, 80),
            make_bar(9, 40),
            make_bar(10, 30),
            make_bar(11, 500, "0051"),
        ],
    )
    moves = history.find_suspicious_moves(bars, threshold=0.25)
    assert values(moves, "trade_date", "previous_close", "close_ret", "gap_days") == [
        (day(9), 80, -0.5, 7)
    ]


def test_history_lengths_flags_all_symbols_tied_for_longest(spark):
    bars = make_bars_df(
        spark,
        [
            make_bar(1, 1, "a"),
            make_bar(2, 1, "a"),
            make_bar(3, 1, "b"),
            make_bar(5, 1, "b"),
            make_bar(9, 1, "c"),
        ],
    )
    assert values(
        history.history_lengths(bars),
        "symbol",
        "n_bars",
        "days_behind",
        "max_bars",
        "is_longest",
    ) == [
        ("a", 2, 7, 2, True),
        ("b", 2, 4, 2, True),
        ("c", 1, 0, 2, False),
    ]


def test_ma_index_is_non_negative_and_zero_for_identical_windows(spark):
    bars = make_bars_df(
        spark, [make_bar(n, close) for n, close in enumerate([16, 10, 10, 10, 10, 10])]
    )
    indexes = values(
        averages.compute_ma_indexes(bars),
        "trade_date",
        "ma_index_5_10",
        "ma_index_10_240",
    )
    assert indexes[-2:] == [(day(4), 0, 0), (day(5), 21, 0)]


def test_bullish_screen_selects_listed_uptrending_symbols_even_if_stale(spark):
    slopes = {"rises": 1, "unlisted": 1, "flat": 0, "falls": -1}
    bars = [
        make_bar(n, 50 + slope * n, symbol)
        for symbol, slope in slopes.items()
        for n in range(20)
    ]
    bars += [make_bar(n, 50 + n, "too short") for n in range(10)]
    listings_df = make_listings_df(spark, "rises", "flat", "falls", "too short")
    bullish_df = signals.screen_bullish_symbols(
        features.build_snapshots(make_bars_df(spark, bars), [day(300)]), listings_df
    )
    assert values(bullish_df, "symbol", "last_date", "close", "drawdown") == [
        ("rises", day(19), 69, 0)
    ]


def test_market_breadth_counts_first_bar_as_neither_up_nor_down(spark):
    bars = [make_bar(1, 10, symbol) for symbol in "abc"] + [
        make_bar(2, 20, "a"),
        make_bar(2, 5, "b", volume=None),
        make_bar(2, 7, "d"),
    ]
    breadth = signals.compute_market_breadth(
        make_bars_df(spark, [*bars, make_bar(2, 10, "c", market="TWO", volume=None)])
    )
    columns = (
        "market",
        "trade_date",
        "n_symbols",
        "n_up",
        "n_down",
        "n_above_ma_120",
        "mean_return",
        "total_volume",
    )
    assert values(breadth, *columns) == [
        ("TW", day(1), 3, 0, 0, 0, None, 300),
        ("TW", day(2), 3, 1, 1, 1, 0.25, 200),
        ("TWO", day(2), 1, 0, 0, 0, 0, None),
    ]


def test_signal_outcomes_are_grouped_by_flag_combination(spark):
    schema = ", ".join(
        [
            "symbol STRING",
            *(f"{flag} INT" for flag in TREND_FLAGS),
            "label_return DOUBLE",
        ]
    )
    rows = [
        ("a", 1, 1, 1, 1, 0.5),
        ("a", 1, 1, 1, 1, 0.0),
        ("b", 1, 1, 1, 1, -0.5),
        ("b", 1, 1, 1, 0, 0.25),
    ]
    outcomes = signals.signal_outcomes(create_local_df(spark, rows, schema))
    assert values(
        outcomes,
        "close_gt_ma_120",
        "n_rows",
        "n_symbols",
        "mean_return",
        "std_return",
        "share_up",
    ) == [
        (0, 1, 1, 0.25, None, 1),
        (1, 3, 2, 0, 0.5, 1 / 3),
    ]
