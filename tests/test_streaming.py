"""Check that streaming output is correct regardless of arrival order, batch boundaries and restarts."""

from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barlab.models.linear import LinearModel
from barlab.operators import landed
from barlab.queries import features_sql, loading_sql, streams_sql
from barlab.queries.common import NEXT_SESSION, TEST_FROM
from barlab.session import ROCKSDB_STATE_SETTINGS
from barlab.sources import schemas
from barlab.sources.inputs import Inputs
from barlab.sources.store import Store
from barlab.sources.table import Table
from barlab.streaming import job as stream_job
from barlab.streaming.ingest import FileIngest, StoreIngest
from barlab.streaming.monitors import LatestBar, QualityCounts
from barlab.streaming.scoring import LiveFeatures, LiveForecasts
from tests.support import (
    FETCHED_AT,
    TODAY,
    make_arrow_table,
    assert_same_rows,
    make_bar,
    make_bars_df,
    day,
    make_download,
    make_listings_df,
    values,
)


class StreamingInput:
    """A file-based streaming source that appends one Parquet file per delivery."""

    def __init__(self, spark, input_dir, name):
        self.inputs = Inputs(spark, str(input_dir))
        self.name = name
        self.files = input_dir / f"{name}.parquet"
        self.files.mkdir()

    def deliver(self, rows, job):
        if isinstance(rows, list):
            rows = make_arrow_table(rows, schemas.INPUT_TABLES[self.name])
        pq.write_table(rows, self.files / f"{len(list(self.files.iterdir()))}.parquet")
        return self.resume(job)

    def resume(self, job):
        job.run(self.inputs.stream(self.name))
        return job


@pytest.fixture
def run_roughly(spark, awkward, tmp_path, monkeypatch):
    """Stream a table in three shuffled batches, using a new job for each and injecting a failure in the second."""
    monkeypatch.setattr(stream_job, "COMMITS_PER_COMPACTION", 2)

    def run(name, make_job, crash_after_table):
        rows = pq.read_table(awkward.folder / f"{name}.parquet")
        shuffled_indices = np.random.default_rng(1).permutation(rows.num_rows)
        first, second, third = (
            rows.take(indices) for indices in np.array_split(shuffled_indices, 3)
        )
        source = StreamingInput(spark, tmp_path, name)
        location = str(tmp_path / "out")
        original_write = Table._write

        def write_and_crash(table, *args):
            original_write(table, *args)
            if table.location.endswith(crash_after_table):
                raise InterruptedError("power cut")

        source.deliver(first, make_job(location))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Table, "_write", write_and_crash)
            source.deliver(second, make_job(location))
        return source.deliver(third, make_job(location))

    return run


def test_store_ingest(spark, awkward, run_roughly):
    listings = Inputs(spark, str(awkward.folder)).read("listings")
    job = run_roughly(
        "raw_bars",
        lambda path: StoreIngest(Store(spark, path), listings, TODAY),
        "rows",
    )
    assert_same_rows(job.bars.read(), awkward.sql(loading_sql.BUILD_STORE))
    entries = job.audit.read().select(*schemas.AUDIT_KEY, "raw_data")
    assert_same_rows(entries, awkward.run("audit_payload"))


def test_file_ingest(spark, awkward, run_roughly):
    inputs = Inputs(spark, str(awkward.folder))
    listings = inputs.read("listings")
    job = run_roughly(
        "landed_files", lambda path: FileIngest(path, listings, TODAY), "raw_rows"
    )
    assert_same_rows(job.rows.read(), awkward.sql(loading_sql.LOAD_RAW_BARS))
    parsed_df = landed.parse_files(inputs.read("landed_files"), listings, TODAY)
    assert_same_rows(job.quarantine.read(), landed.get_quarantine_records(parsed_df))


def test_quality_counts(spark, awkward, run_roughly):
    job = run_roughly(
        "raw_bars", lambda path: QualityCounts(spark, path, TODAY), "blocks"
    )
    assert_same_rows(job.counts.read(), awkward.sql(streams_sql.STREAM_QUALITY_COUNTS))


def test_latest_bar(spark, awkward, run_roughly):
    job = run_roughly(
        "raw_bars", lambda path: LatestBar(spark, path, TODAY), "latest_bars"
    )
    assert_same_rows(job.bars.read(), awkward.sql(streams_sql.STREAM_LATEST_BAR))


def test_live_features(spark, awkward, run_roughly):
    job = run_roughly(
        "stored_bars", lambda path: LiveFeatures(spark, path, NEXT_SESSION), "features"
    )
    expected = awkward.sql(features_sql.NEXT_SESSION_SNAPSHOT)
    assert_same_rows(job.features.read().drop("pred_date"), expected)


def test_live_forecasts(spark, awkward, run_roughly):
    model = LinearModel(
        1, 0.5, {"ma_240_acc": 100.0, "drawdown": 1.0, "rel_volume": 1.0}
    )
    job = run_roughly(
        "stored_bars",
        lambda path: LiveForecasts(spark, path, model, TEST_FROM),
        "history",
    )
    pred_dates_sql = (
        f"SELECT trade_date + 1 FROM stored_bars WHERE trade_date >= DATE '{TEST_FROM}'"
    )
    expected_sql = f"""
        SELECT symbol, last_date AS trade_date, close,
               0.5 + 100 * ma_240_acc + drawdown + rel_volume AS prediction,
               close * (1 + prediction) AS implied_close
        FROM ({features_sql.snapshots("FROM stored_bars", pred_dates_sql)})
        WHERE last_date = pred_date - 1"""
    assert_same_rows(job.forecasts.read(), awkward.sql(expected_sql))


def test_late_row_retracts_price_jump_rejection_and_replaces_stored_bar(
    spark, tmp_path
):
    source = StreamingInput(spark, tmp_path, "raw_bars")
    job = StoreIngest(
        Store(spark, str(tmp_path / "store")), make_listings_df(spark, "0050"), TODAY
    )
    first_row, late_row, third_row = make_download(
        1, make_bar(1, 100), make_bar(2, 140), make_bar(3, 190)
    )
    source.deliver([first_row, third_row, *make_download(2, make_bar(3, 7))], job)
    assert (values(job.bars.read(), "close"), job.audit.read().count()) == ([7, 100], 1)
    source.deliver([late_row, first_row], job)
    assert (values(job.bars.read(), "close"), job.audit.read().count()) == (
        [100, 140, 190],
        0,
    )


def test_batch_as_of_date_defaults_to_current_date(spark, tmp_path):
    source = StreamingInput(spark, tmp_path, "raw_bars")
    rows = make_download(
        1,
        make_bar(date.today() - timedelta(2), 10),
        make_bar(date.today() + timedelta(2), 11),
    )
    ingest_job = StoreIngest(
        Store(spark, f"{tmp_path}/store"), make_listings_df(spark, "0050")
    )
    assert values(source.deliver(rows, ingest_job).bars.read(), "close") == [10]
    assert values(
        source.resume(LatestBar(spark, f"{tmp_path}/latest")).bars.read(), "close"
    ) == [10]


def test_store_ingest_rejects_store_populated_by_other_loads(spark, tmp_path):
    store = Store(spark, str(tmp_path)).adopt(make_bars_df(spark, [make_bar(1, 10)]))
    with pytest.raises(ValueError, match="withdraw"):
        StoreIngest(store, make_listings_df(spark, "0050"), TODAY)


def test_bar_with_null_volume_retracts_symbol_features(spark, tmp_path):
    source = StreamingInput(spark, tmp_path, "stored_bars")
    job = LiveFeatures(spark, f"{tmp_path}/out", day(9))
    assert (
        source.deliver([make_bar(n, 10) for n in (1, 2, 4)], job)
        .features.read()
        .count()
        == 1
    )
    assert source.deliver([make_bar(3, 10, volume=None)], job).features.read().isEmpty()


def corrupt_partition(table_dir, partition):
    """Overwrite a partition's Parquet files with invalid bytes so that any job reading them fails."""
    files = list(table_dir.glob(f"**/{partition}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_batch_and_compaction_read_only_affected_year_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "COMMITS_PER_COMPACTION", 2)
    source = StreamingInput(spark, tmp_path, "raw_bars")
    job = StoreIngest(
        Store(spark, str(tmp_path / "store")), make_listings_df(spark, "0050"), TODAY
    )
    source.deliver(
        make_download(
            1, make_bar(-9, 10), make_bar(-8, None), make_bar(1, 10), make_bar(2, None)
        ),
        job,
    )
    for table in ("bars", "audit_log"):
        corrupt_partition(tmp_path / "store" / table, "trade_year=2024")
    source.deliver(make_download(2, make_bar(3, 11), make_bar(4, None)), job)
    assert values(job.bars.read("trade_year = 2025"), "close") == [10, 11]
    assert values(job.audit.read_with_origin("trade_year = 2025"), "change") == [
        "base",
        "base",
    ]


def test_quality_counts_read_only_affected_day_partition_and_use_rocksdb_state(
    spark, tmp_path, configure
):
    configure(ROCKSDB_STATE_SETTINGS)
    for name in ROCKSDB_STATE_SETTINGS:
        spark.conf.unset(name)
    source = StreamingInput(spark, tmp_path, "raw_bars")
    job = QualityCounts(spark, f"{tmp_path}/out", TODAY)
    source.deliver(make_download(2, make_bar(1, 10)), job)
    corrupt_partition(tmp_path / "out" / "blocks", "fetch_day=*")
    source.deliver(
        make_download(
            1, make_bar(1, 10), make_bar(2, 10), fetched_at=FETCHED_AT - timedelta(3)
        ),
        job,
    )
    assert values(job.counts.read_with_origin(), "commit", "n_rows") == [(1, 1), (2, 2)]
    assert list((tmp_path / "out" / "checkpoint" / "state").glob("**/*.changelog"))
    assert not ROCKSDB_STATE_SETTINGS.keys() & spark.conf.getAll.keys()
