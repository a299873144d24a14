"""Tests for each load mode's effect on the store, including idempotency and failure recovery."""

import json

import pytest

from barlab.operators.transactions import resolve_download_conflicts
from barlab.plans import load
from barlab.sources.folders import ConcurrentWriteError
from barlab.sources.outputs import current_version
from barlab.sources.store import Store
from barlab.sources.table import Table
from tests.support import (
    TODAY,
    make_bar,
    make_bars_df,
    make_download,
    make_listings_df,
    make_raw_df,
    values,
)

# Day 2 backfills a gap, day 3 conflicts with a stored bar, day 4 is new and day 5 fails validation.
DOWNLOAD_ROWS = make_download(
    1, make_bar(2, 12), make_bar(3, 13), make_bar(4, 14), make_bar(5, 15, open=None)
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store")).adopt(
        make_bars_df(spark, [make_bar(1, 1), make_bar(3, 3)])
    )


def run(job, store, rows=DOWNLOAD_ROWS):
    return job(
        store,
        make_raw_df(store.spark, rows),
        make_listings_df(store.spark, "0050", "123"),
        TODAY,
    )


@pytest.mark.parametrize(
    ("job", "closes", "n_entries"),
    [
        (load.load_downloads, [1, 3, 12, 14], 1),
        (load.load_market_by_market, [1, 3, 12, 14], 1),
        (load.top_up, [1, 3, 14], 0),
        (load.upsert, [1, 12, 13, 14], 0),
        (load.load_whole_downloads, [1, 3], 0),
        (load.log_rejects, [1, 3], 1),
    ],
)
def test_load_is_idempotent(store, job, closes, n_entries):
    run(job, store)
    versions = store.bars.version(), store.audit.version()
    run(job, store)
    assert values(store.bars.read(), "close") == closes
    assert store.audit.read().count() == n_entries
    assert store.bars.changes_since(versions[0]).isEmpty()
    assert store.audit.changes_since(versions[1]).isEmpty()


@pytest.mark.parametrize("lost_step", ["append_bars", "append_audit"])
def test_rerun_completes_load_interrupted_between_writes(store, monkeypatch, lost_step):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, lost_step, raise_interrupted)
        run(load.load_downloads, store)
    run(load.load_downloads, store)
    assert values(store.bars.read(), "close") == [1, 3, 12, 14]
    (payload,) = values(store.audit.read(), "raw_data")
    non_null_fields = dict.fromkeys(("high", "low", "close", "adj_close"), 15) | {
        "volume": 100
    }
    assert json.loads(payload) == non_null_fields | {"open": None, "jump": None}


@pytest.mark.parametrize(
    ("job", "rival", "closes"),
    [
        (load.load_downloads, "load", [1, 3, 15, 40]),
        (load.load_downloads, "compaction", [1, 3, 14, 15]),
        (load.top_up, "load", [1, 3, 15, 40]),
        (load.upsert, "load", [1, 3, 14, 15]),
        (load.load_whole_downloads, "load", [1, 3, 40]),
    ],
)
def test_load_fails_on_concurrent_write_and_succeeds_on_rerun(
    store, monkeypatch, job, rival, closes
):
    rows = make_download(1, make_bar(4, 14), make_bar(5, 15))
    original_write = Table._write

    def write_after_concurrent_commit(table, *args):
        if table.location.endswith("bars"):
            monkeypatch.undo()
            if rival == "load":
                run(load.top_up, store, make_download(2, make_bar(4, 40)))
            else:
                store.bars.compact(min_commits=1)
        original_write(table, *args)

    monkeypatch.setattr(Table, "_write", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError, match="run it again"):
        run(job, store, rows)
    assert not {14, 15} & set(values(store.bars.read(), "close"))
    run(job, store, rows)
    assert values(store.bars.read(), "close") == closes


def test_only_listed_four_character_symbols_are_loaded_or_logged(store):
    rows = make_download(
        1, make_bar(7, 7), make_bar(8, -1), symbol="123"
    ) + make_download(2, make_bar(7, 7), symbol="0051")
    run(load.load_downloads, store, rows)
    assert values(store.bars.read(), "close") == [1, 3] and store.audit.read().isEmpty()


def test_adopt_is_idempotent(spark, store):
    store.adopt(make_bars_df(spark, [make_bar(1, 1), make_bar(3, 3)]))
    assert values(store.bars.read(), "close") == [1, 3]


def test_downloads_load_atomically_in_order_and_skipped_ones_cause_no_conflicts(store):
    rows = make_download(1, make_bar(4, 90), market="TWO") + make_download(
        2, make_bar(3, 91), make_bar(4, 91)
    )
    rows += make_download(3, make_bar(4, 40), make_bar(5, 50)) + make_download(
        4, make_bar(5, 92), make_bar(6, 92)
    )
    rows += make_download(5, make_bar(6, 93), make_bar(6, 93)) + make_download(
        6, make_bar(6, 60), make_bar(5, None)
    )
    statuses_df = run(load.load_whole_downloads, store, rows)
    assert values(
        statuses_df.filter("status = 'inserted'"), "download_id", "n_kept"
    ) == [(3, 2), (6, 1)]
    assert values(store.bars.read(), "close") == [1, 3, 40, 50, 60]


def test_long_conflict_chain_is_resolved_over_multiple_passes(spark):
    overlapping_rows = [
        row
        for n in range(1, 12)
        for row in make_download(n, make_bar(n, 10), make_bar(n + 1, 10))
    ]
    duplicate_rows = [
        row for n in range(100, 140) for row in make_download(n, make_bar(20, 10))
    ]
    statuses_df = resolve_download_conflicts(
        make_raw_df(spark, overlapping_rows + duplicate_rows),
        make_bars_df(spark, []),
        per_pass=5,
    )
    assert values(statuses_df.filter("status = 'inserted'"), "download_id") == [
        1,
        3,
        5,
        7,
        9,
        11,
        100,
    ]
    assert statuses_df.count() == 51


def test_valid_and_rejected_rows_are_written_to_separate_partitions(spark, tmp_path):
    load.publish_validated_rows(make_raw_df(spark, DOWNLOAD_ROWS), TODAY, str(tmp_path))
    version_path = current_version(spark, str(tmp_path))
    assert values(spark.read.parquet(f"{version_path}/outcome=kept"), "close") == [
        12,
        13,
        14,
    ]
    assert values(spark.read.parquet(f"{version_path}/outcome=rejected"), "reason") == [
        "missing_price"
    ]
