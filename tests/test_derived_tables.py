"""Tests for exports and incrementally updated derived tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barlab.functions.formulas import with_columns
from barlab.operators.averages import with_moving_averages
from barlab.operators.features import build_snapshots
from barlab.plans import derived, exports
from barlab.sources.outputs import read_published
from barlab.sources.store import bar_table
from tests.support import assert_same_rows, make_bar, make_bars_df, day, values


def test_export_writes_sorted_year_partitions_and_replaces_previous_version(
    spark, tmp_path
):
    exports.export_history(make_bars_df(spark, [make_bar(-900, 1)]), str(tmp_path))
    bars = [
        make_bar(n, 1, f"{symbol:04d}")
        for n in (400, 2, -5, 1, -6)
        for symbol in range(30, 0, -1)
    ]
    exports.export_history(make_bars_df(spark, bars), str(tmp_path))

    assert (
        read_published(spark, str(tmp_path)).count()
        == pq.read_table(tmp_path).num_rows
        == len(bars)
    )
    files = list(Path(tmp_path, "version=2").glob("*/*.parquet"))
    assert {file.parent.name for file in files} == {
        f"trade_year={y}" for y in (2024, 2025, 2026)
    }
    for file in files:
        keys = [
            (row["symbol"], row["trade_date"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert keys == sorted(keys)


def test_train_and_test_rows_are_written_to_separate_partitions(spark, tmp_path):
    bars_df = make_bars_df(
        spark, [make_bar(n, 10, str(symbol)) for n in (1, 2, 3) for symbol in range(30)]
    )
    exports.export_labelled_set(bars_df, day(4), str(tmp_path))
    for split, is_test in ("train", False), ("test", True):
        split_df = spark.read.parquet(f"{tmp_path}/version=1/split={split}")
        assert set(values(split_df, "is_test")) == {is_test}


def test_late_bar_recomputes_only_its_own_and_next_239_averages(spark, tmp_path):
    bars = [make_bar(n, 10 + n % 13) for n in range(300)] + [make_bar(20, 5, "0051")]
    ma_table = derived.moving_average_table(spark, str(tmp_path))
    derived.update_moving_averages(ma_table, make_bars_df(spark, bars[:10] + bars[11:]))
    derived.update_moving_averages(ma_table, make_bars_df(spark, bars[5:15]))
    derived.update_moving_averages(ma_table, make_bars_df(spark, bars[5:15]))
    assert values(ma_table.changes_since(1), "trade_date") == [
        day(n) for n in range(10, 250)
    ]
    assert_same_rows(
        ma_table.read(), with_moving_averages(make_bars_df(spark, bars)), tolerance=0
    )


@pytest.mark.parametrize(
    ("take_corrections", "averages"), [(True, [10, 20, 25]), (False, [10, 10, 10])]
)
def test_corrected_close_is_applied_only_when_enabled(
    spark, tmp_path, take_corrections, averages
):
    ma_table = derived.moving_average_table(spark, str(tmp_path))
    derived.update_moving_averages(
        ma_table, make_bars_df(spark, [make_bar(n, 10) for n in (1, 2, 3)])
    )
    derived.update_moving_averages(
        ma_table,
        make_bars_df(spark, [make_bar(1, 10), make_bar(2, 40)]),
        take_corrections,
    )
    assert values(ma_table.read(), "ma_5") == averages


def test_rerunning_a_date_replaces_only_that_date(spark, tmp_path):
    snapshot_table = derived.snapshot_table(spark, str(tmp_path))
    initial_df = make_bars_df(
        spark, [make_bar(n, 10, symbol) for n in (1, 2, 3) for symbol in "ab"]
    )
    derived.write_snapshots(snapshot_table, initial_df, [day(4), day(5)])
    derived.write_snapshots(
        snapshot_table,
        make_bars_df(spark, [make_bar(n, 20, "a") for n in (1, 2, 3)]),
        [day(5)],
    )
    assert values(snapshot_table.read(), "pred_date", "symbol", "close") == [
        (day(4), "a", 10),
        (day(4), "b", 10),
        (day(5), "a", 20),
    ]


def test_export_rerun_overwrites_date_partitions_for_plain_parquet_readers(
    spark, tmp_path
):
    initial_df = make_bars_df(
        spark, [make_bar(n, 10, symbol) for n in (1, 2, 3) for symbol in "ab"]
    )
    exports.export_snapshots(initial_df, [day(4), day(5), day(6)], str(tmp_path))
    rerun_df = make_bars_df(spark, [make_bar(n, 20, "a") for n in (2, 3, 4)])
    exports.export_snapshots(rerun_df, [day(4), day(5)], str(tmp_path))
    exported_rows = values(
        spark.read.parquet(str(tmp_path)), "pred_date", "symbol", "close"
    )
    assert exported_rows == [(day(5), "a", 20), (day(6), "a", 10), (day(6), "b", 10)]
    assert pq.read_table(tmp_path).num_rows == 3


@pytest.mark.parametrize("compacted", [False, True])
def test_snapshot_sync_applies_late_and_corrected_bars(spark, tmp_path, compacted):
    pred_dates = [day(4), day(6)]
    source_table = bar_table(spark, str(tmp_path / "bars")).create()
    initial_bars = [
        make_bar(n, 10, symbol)
        for n in (1, 2, 3, 5)
        for symbol in ("fixed", "lost", "same")
    ]
    source_table.append(
        make_bars_df(
            spark, initial_bars + [make_bar(1, 10, "gained"), make_bar(5, 10, "gained")]
        )
    )
    snapshot_table = derived.snapshot_table(spark, str(tmp_path / "snapshots"))
    derived.sync_snapshots(snapshot_table, source_table, pred_dates)

    source_table.append(make_bars_df(spark, [make_bar(2, 10, "gained")]))
    corrections_df = make_bars_df(
        spark, [make_bar(5, 12, "fixed"), make_bar(2, 10, "lost", volume=None)]
    )
    source_table.commit(with_columns(corrections_df, change="'update'"))
    if compacted:
        source_table.compact()
    derived.sync_snapshots(snapshot_table, source_table, [day(9)])
    derived.sync_snapshots(snapshot_table, source_table, pred_dates)

    assert_same_rows(
        snapshot_table.read(),
        build_snapshots(source_table.read(), [*pred_dates, day(9)]),
    )
    updated_df = snapshot_table.changes_since(1).filter("change = 'update'")
    assert values(updated_df, "symbol", "pred_date") == [
        (s, day(6)) for s in ("fixed", "gained", "lost")
    ]
