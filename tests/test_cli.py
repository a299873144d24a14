"""End-to-end CLI tests, from raw downloads to forecasts."""

import inspect
from datetime import date

import pytest

from barlab import cli
from barlab.queries import features_sql, loading_sql
from barlab.sources.outputs import read_published
from barlab.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    make_download,
    values,
    write_table,
)


def run(command, **options):
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_parses_date_options_and_applies_defaults():
    parser = cli.build_parser()
    assert parser.parse_args("load --inputs a --store b".split()).as_of == date.today()
    assert parser.parse_args("stream-store --inputs a --store b".split()).as_of is None
    parsed = parser.parse_args(
        "snapshots --store a --output b --pred-dates 2025-01-02".split()
    )
    assert parsed.pred_dates == [date(2025, 1, 2)]


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "load --inputs a",
        "load --inputs a --store b --as-of never",
        "query --inputs a --name x",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments.split())


def test_options_match_command_parameters():
    param_names = {
        name
        for command in cli.COMMANDS
        for name in inspect.signature(command).parameters
    }
    assert param_names == {"spark", *cli.OPTIONS}


def test_load_then_snapshot_produces_next_day_features(spark, awkward, tmp_path):
    store_path = tmp_path / "store"
    output_path = tmp_path / "features"
    run("load", inputs=awkward.folder, store=store_path, as_of="2025-12-03")
    run("snapshot", store=store_path, output=output_path, pred_date="2025-12-04")
    expected = awkward.sql(features_sql.SNAPSHOT_FROM_RAW).drop_columns("last_date")
    assert_same_rows(read_published(spark, str(output_path)), expected)


def test_nightly_rerun_does_not_duplicate_bars_or_forecasts(spark, awkward, tmp_path):
    paths = {"inputs": awkward.folder, "store": tmp_path / "store"}
    run("adopt", **paths)
    forecasts = []
    for _ in range(2):
        run("nightly", **paths, output=tmp_path, as_of="2025-12-03")
        forecasts.append(
            read_published(spark, f"{tmp_path}/forecasts/2025-12-04").toArrow()
        )
    run("compact", store=paths["store"])
    assert forecasts[0].num_rows > 50
    assert_same_rows(*forecasts, tolerance=1e-6)
    expected = awkward.sql(loading_sql.REFRESH_STORE).drop_columns("is_new")
    assert_same_rows(Store(spark, str(paths["store"])).bars.read(), expected)


def test_reports_run_for_dates_in_a_later_year(spark, tmp_path):
    symbols = [f"{i:04d}" for i in range(40)]
    histories = [
        [make_bar(400 + n, 50 + n * i % 7 + n, symbol) for n in range(30)]
        for i, symbol in enumerate(symbols)
    ]
    write_table(
        tmp_path,
        "raw_bars",
        [row for i, bars in enumerate(histories) for row in make_download(i, *bars)],
    )
    write_table(
        tmp_path, "listings", [{"symbol": symbol, "market": "TW"} for symbol in symbols]
    )
    write_table(
        tmp_path,
        "chart_requests",
        [{"request_id": 1, "symbol": "0001", "duration_days": 1}],
    )
    store_path = tmp_path / "store"
    today = day(429)
    tomorrow = day(430)
    assert today.year == 2026

    def run_and_read(command, output_option="output", **options):
        run(command, store=store_path, **{output_option: tmp_path / command}, **options)
        return spark.read.parquet(str(tmp_path / command))

    run("load", inputs=tmp_path, store=store_path, as_of=today)
    picks_df = run_and_read("picks", inputs=tmp_path, pred_dates=tomorrow).filter(
        "place IS NOT NULL"
    )
    assert values(picks_df, "pred_date", "train_date", "place") == [
        (tomorrow, today, n) for n in range(1, 21)
    ]
    assert values(
        run_and_read("chart-requests", inputs=tmp_path, end=today), "trade_date"
    ) == [day(428), today]
    reconciliation_df = run_and_read(
        "feed-report", report="reconciliation", inputs=tmp_path, as_of=day(427)
    )
    assert set(values(reconciliation_df, "n_kept", "n_future")) == {(28, 2)}
    assert set(
        values(run_and_read("fit", output_option="models", pred_date=today), "n_train")
    ) == {40}
    assert values(run_and_read("cross-validate", pred_date=today), "symbol") == symbols
