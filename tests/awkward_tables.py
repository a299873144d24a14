"""Generators for small input tables made up mostly of edge cases.

All data is synthetic, including the malformed files and corrupt log entries.
"""

import random
from datetime import date, timedelta
from itertools import accumulate
from math import nan
from pathlib import Path

from tests.support import FETCHED_AT, TODAY, make_bar, make_download, write_table

LAST_SESSION = date(2025, 12, 1)
CONFUSABLE_SYMBOLS = [
    "0050",
    "50",
    "0050 ",
    "００５０",
    "ab1c",
    "AB1C",
    "1E10",
    "a.'b",
    "📈📉📊💹",
    "ｚｚｚｚ",
]
REGULAR_SYMBOLS = [f"{number:04d}" for number in range(1100, 1190)]
DOWNLOADED_SYMBOLS = (
    CONFUSABLE_SYMBOLS + ["DAYS", "HALT", "FLAT", "NEW1", "GONE"] + REGULAR_SYMBOLS[:4]
)


def write(output_dir: Path) -> None:
    rng = random.Random(7)
    stored_bars = _generate_stored_bars(rng)
    raw_bars = _generate_raw_bars(rng, stored_bars)
    pred_dates = [
        None,
        LAST_SESSION,
        LAST_SESSION,
        date(2019, 1, 1),
        date(2024, 2, 29),
        date(2026, 6, 1),
    ]
    pred_dates += [LAST_SESSION - timedelta(days) for days in (7, 14, 15, 28)] + [
        date(25, 12, 1)
    ]
    listings = [
        (symbol, "TW")
        for symbol in CONFUSABLE_SYMBOLS
        + REGULAR_SYMBOLS[:70]
        + ["DAYS", "HALT", "NEW1"]
    ]
    listings += [(symbol, "TWO") for symbol in ("0050", "FLAT", "NEW1", "IDLE", "1100")]
    listings += listings[:8]
    write_table(output_dir, "stored_bars", stored_bars)
    write_table(output_dir, "raw_bars", raw_bars)
    write_table(
        output_dir, "listings", [{"symbol": s, "market": m} for s, m in listings]
    )
    write_table(output_dir, "download_log", _generate_download_log(rng))
    write_table(output_dir, "landed_files", _generate_landed_files(rng))
    write_table(output_dir, "audit_log", _generate_audit_log(rng, raw_bars))
    write_table(output_dir, "chart_requests", _generate_chart_requests(rng))
    write_table(
        output_dir,
        "prediction_dates",
        [{"pred_date": pred_date} for pred_date in pred_dates],
    )


def _history(rng, symbol, gaps, price=50.0, move=0.03, end=LAST_SESSION, **overrides):
    """Generate random-walk bars going back from ``end``, spaced by the day counts in ``gaps``."""
    bars = []
    for days_back in accumulate([0, *gaps]):
        price *= 1 + rng.uniform(-move, move)
        edge_case_volume = rng.choice([None, 0, -500, 5_000_000_000])
        volume = edge_case_volume if rng.random() < 0.04 else rng.randrange(1, 10**6)
        fields = {
            "volume": volume,
            "market": "TWO" if days_back % 400 > 300 else "TW",
        } | overrides
        bars.append(
            make_bar(
                end - timedelta(days_back), float(f"{price:.4g}"), symbol, **fields
            )
        )
    return bars


def _generate_stored_bars(rng):
    bars = _history(rng, "DAYS", [1] * 800)
    bars += _history(
        rng,
        "HALT",
        [1] * 8 + [355] + [1] * 30 + [365, 1, 1, 366] + [1] * 260 + [364, 1],
    )
    bars += _history(rng, "RARE", [rng.randrange(10, 60) for _ in range(50)])
    bars += _history(rng, "FLAT", [1] * 300, price=10.1, move=0, volume=0)
    bars += _history(rng, "TINY", [1, 2] * 150, price=1e-4)
    bars += _history(rng, "WILD", [1, 1, 3] * 100, move=0.45)
    bars += _history(rng, "GONE", [1] * 40, end=date(2024, 12, 3))
    bars += _history(rng, "PAST", [1] * 5, end=date(2020, 12, 26))
    for n_gaps, symbol in enumerate(CONFUSABLE_SYMBOLS):
        bars += _history(rng, symbol, [1] * n_gaps)
    for symbol in REGULAR_SYMBOLS:
        gaps = [rng.choice([1, 1, 1, 3]) for _ in range(rng.choice([15, 70, 130, 180]))]
        end = LAST_SESSION - timedelta(rng.choice([0] * 9 + [4]))
        bars += _history(rng, symbol, gaps, price=rng.uniform(5, 500), end=end)
    rng.shuffle(bars)
    return bars


def _generate_raw_bars(rng, stored_bars):
    stored_by_key = {(row["symbol"], row["trade_date"]): row for row in stored_bars}
    invalid_prices = [
        {"open": None},
        {"low": nan},
        {"low": 0.0},
        {"high": 1e-9},
        {"close": -1.0},
    ]
    edge_cases = [
        {"volume": None},
        {"adj_close": nan},
        {"adj_close": 100.0},
        {"adj_close": 0.0},
    ]
    edge_cases += [{"trade_date": None}, {"trade_date": TODAY + timedelta(1)}]
    rows = []
    for download_id in rng.sample(range(-5, 10**14), 150):
        symbol = rng.choice(DOWNLOADED_SYMBOLS + ["NEW1"] * 8)
        end_date = TODAY - timedelta(rng.choice([0, 0, 3, 20, 45, 370]))
        bars = []
        for _ in range(rng.choice([1, 2, 3, 8, 70])):
            trade_date = end_date - timedelta(rng.randrange(25))
            generated_bar = make_bar(
                trade_date, rng.choice([100.0] * 5 + [150.0, 75.0, 50.0, 301.0]), symbol
            )
            row = (
                stored_by_key.get((symbol, trade_date), generated_bar)
                if rng.random() < 0.8
                else generated_bar
            )
            bars.append(
                row
                | (
                    rng.choice(invalid_prices + edge_cases)
                    if rng.random() < 0.25
                    else {}
                )
            )
        fetched_at = FETCHED_AT + timedelta(minutes=rng.randrange(0, 50, 5))
        rows += make_download(
            download_id, *bars, market=rng.choice(["TW", "TWO"]), fetched_at=fetched_at
        )
    rows += make_download(1, make_bar(None, 10.0, "1110")) + rng.choices(rows, k=200)
    rng.shuffle(rows)
    return rows


def _generate_download_log(rng):
    return [
        {
            "download_id": download_id,
            "symbol": rng.choice(DOWNLOADED_SYMBOLS + REGULAR_SYMBOLS[:25]),
            "market": rng.choice(["TW", "TWO"]),
            "fetched_at": FETCHED_AT,
            "error_text": rng.choice([None, None, "", "timeout", "<html>" * 4000]),
        }
        for download_id in range(120)
    ]


def _generate_landed_files(rng):
    headers = [
        "Date,Open,High,Low,Close,Adj Close,Volume",
        "Volume,Close,Extra,Low,High,Open,Date",
        "Date,Open,High,Low,Close",
        "Date,Open,High,Low,Close,Close,Volume",
        "Date,Open,High,Low,close,Volume",
        "Date, Open,High,Low,Close",
    ]
    edge_case_dates = [
        "2025-02-30",
        "2025-1-5",
        "2020-12-02",
        "2020-12-03",
        "2025-12-04",
        "NaT",
        "",
        "2025",
    ]
    edge_case_numbers = [
        "",
        "NaN",
        "null",
        "-",
        "1e2",
        " 10",
        "10.",
        ".5",
        "+5",
        "１０",
        "-3",
        "0",
        "9" * 19,
    ]

    def generate_field(column_name):
        if column_name == "Date":
            valid = f"{TODAY - timedelta(rng.randrange(30))}{rng.choice(['', ' 00:00:00+08:00'])}"
            return rng.choice(edge_case_dates) if rng.random() < 0.2 else valid
        valid = {
            "High": "30",
            "Low": "5.25",
            "Close": rng.choice(["10", "10.0", "15", "16"]),
        }
        return (
            rng.choice(edge_case_numbers)
            if rng.random() < 0.06
            else valid.get(column_name, "12")
        )

    def generate_csv_text():
        header = rng.choice(headers[:3] + headers)
        lines = [
            ",".join(map(generate_field, header.split(",")))
            for _ in range(rng.choice([0, 5, 40]))
        ]
        lines += rng.choices(
            ["", " ", header, "a,b", header + ",", *lines[:2]], k=len(lines) // 5
        )
        rng.shuffle(lines)
        content = rng.choice(["\n", "\r\n"]).join([header, *lines, ""])
        return rng.choice(
            [content] * 5
            + [content[:-1], content[:-1], content[:-9], "\n" + content, "", None]
        )

    name_templates = ["{}.TW.csv"] * 5 + [
        "{}.TWO.csv",
        "{}.tw.csv",
        "{}.TW.csv.partial",
    ]
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(name_templates).format(
                rng.choice(DOWNLOADED_SYMBOLS)
            ),
            "landed_at": FETCHED_AT,
            "file_text": generate_csv_text(),
        }
        for file_id in range(200)
    ]


def _generate_audit_log(rng, raw_bars):
    full_payload = "{'Adj Close': 9.7, 'Close': 10.1, 'High': -1.0, 'Low': nan, 'Open': 1e-05, 'pct_change': 0.6}"
    payloads = [
        full_payload,
        full_payload[:30],
        full_payload[:33],
        "",
        "{'Close': x, 'Close': 2}",
        "{'close': 3, 'Low': 4}",
    ]
    payloads += ["{'High': 1é}", "{'High': 1z}"]
    rows = rng.sample([row for row in raw_bars if row["trade_date"]], 80)
    return [
        row
        | {
            "reason": rng.choice(["missing_price", "invalid_price", "price_jump"]),
            "raw_data": payload,
        }
        for row in rows
        for payload in rng.choices(payloads, k=4)
    ]


def _generate_chart_requests(rng):
    return [
        {
            "request_id": request_id,
            "symbol": rng.choice(DOWNLOADED_SYMBOLS + ["RARE"] * 10 + [None, "NONE"]),
            "duration_days": rng.choice([None, 0, -1, 1, 30, 365, 2**31 - 1, -(2**31)]),
            "end_date": rng.choice(
                [None, LAST_SESSION, date(2024, 12, 3), date(2030, 1, 1)]
            ),
        }
        for request_id in range(200)
    ]
