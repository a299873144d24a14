"""Tests for end-to-end task counts and the number of price data shuffles per job."""

import re
from datetime import date
from uuid import uuid4

import pytest

from barlab.operators.validation import choose_bars, validate_by_symbol
from barlab.runtime import ADVISORY_SIZE_SETTING, estimate_task_count
from barlab.sources import outputs, schemas, table
from tests.support import (
    TODAY,
    Tables,
    make_bar,
    make_download,
    make_listings_df,
    make_raw_df,
    values,
    write_table,
)

SYMBOLS = [f"{number:04d}" for number in range(12)]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> Tables:
    """Create synthetic bars for 12 symbols, downloads that overlap and extend them, and one stock split."""

    def make_bars(symbol, start, stop):
        return [
            make_bar(n, 50 + (n * n + int(symbol)) % 7, symbol)
            for n in range(start, stop)
        ]

    data_dir = tmp_path_factory.mktemp("market")
    records = {
        "stored_bars": [
            row for symbol in SYMBOLS for row in make_bars(symbol, 225, 250)
        ],
        "raw_bars": [
            row
            for symbol in SYMBOLS
            for row in make_download(int(symbol), *make_bars(symbol, 245, 255))
        ],
        "listings": [{"symbol": symbol, "market": "TW"} for symbol in SYMBOLS],
        "prediction_dates": [{"pred_date": date(2025, 10, 1)}],
    }
    records["raw_bars"] += make_download(
        99, make_bar(230, 100, "0000"), make_bar(231, 25, "0000"), adj_close=25
    )
    for name in schemas.INPUT_TABLES:
        write_table(data_dir, name, records.get(name, []))
    return Tables(spark, data_dir)


@pytest.fixture
def outgrown(market, configure) -> Tables:
    """Return the market tables with auto-broadcast disabled and three shuffle partitions too small for the data."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
            ADVISORY_SIZE_SETTING: str(
                (market.folder / "stored_bars.parquet").stat().st_size
            ),
        }
    )
    return market


@pytest.fixture
def written(monkeypatch) -> list[list[tuple[str, int]]]:
    """Record the shuffles in the plan of each table or output written during the test."""
    shuffles = []
    write_parquet = outputs.write_parquet

    def record_and_write(df, *args):
        shuffles.append(collect_shuffle_partition_counts(df))
        write_parquet(df, *args)

    for module in outputs, table:
        monkeypatch.setattr(module, "write_parquet", record_and_write)
    return shuffles


def collect_shuffle_partition_counts(df) -> list[tuple[str, int]]:
    """Execute ``df`` and return the columns and partition count of each shuffle since the last cache."""

    def find_exchanges(node):
        if node.nodeName() == "Exchange":
            yield node.output().toString(), node.numPartitions()
        if node.nodeName().endswith("QueryStage"):
            yield from find_exchanges(node.plan())
        for index in range(node.children().size()):
            yield from find_exchanges(node.children().apply(index))

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return list(
        find_exchanges(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def get_price_shuffle_partition_counts(shuffles) -> list[int]:
    """Return the partition count of each shuffle that includes the ``close`` column."""
    return [count for columns, count in shuffles if re.search(r"\bclose#", columns)]


def assert_tasks_scale_with_input(tables, configure, query):
    """Assert that halving the advisory partition size doubles the task count of the query's largest stage."""
    sc = tables.spark.sparkContext
    input_bytes = (tables.folder / "stored_bars.parquet").stat().st_size
    tracker, max_task_counts = sc.statusTracker(), []
    for advisory_bytes in 4 * input_bytes, 2 * input_bytes:
        configure({ADVISORY_SIZE_SETTING: str(advisory_bytes)})
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid4().hex)
        try:
            tables.run(query).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stages = (
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        )
        max_task_counts.append(
            max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        )
    assert max_task_counts == [4, 8]


def test_task_count_scales_with_sum_of_table_sizes_not_product(spark):
    small_df = spark.range(2**30)
    large_df = spark.range(10 * 2**30)
    assert (
        estimate_task_count(large_df)
        == 10 * estimate_task_count(small_df)
        == 5 * estimate_task_count(small_df, copies=2)
    )
    assert estimate_task_count(
        small_df.join(large_df, "id")
    ) == 11 * estimate_task_count(small_df)


def test_task_count_falls_back_to_shuffle_partitions_when_size_is_unknown(
    spark, outgrown
):
    assert (
        estimate_task_count(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "id INT")
        )
        == 3
    )


def test_robust_model_sorts_history_in_task_sized_partitions(outgrown, written):
    outgrown.run("robust_return_model")
    assert get_price_shuffle_partition_counts(written[0]) == [16]


def test_per_symbol_models_task_count_scales_with_input(outgrown, configure):
    assert_tasks_scale_with_input(outgrown, configure, "per_symbol_models")


def test_split_adjustment_after_refresh_does_not_reshuffle_prices(outgrown, written):
    outgrown.run("split_adjusted_bars")
    *load_shuffles, adjustment_shuffles = written
    assert [
        get_price_shuffle_partition_counts(shuffles) for shuffles in load_shuffles
    ] == [[], [], []]
    triage_partitions, rescale_partitions = sorted(
        get_price_shuffle_partition_counts(adjustment_shuffles)
    )
    assert triage_partitions == 3 and rescale_partitions > 16


@pytest.mark.parametrize(("max_task_rows", "max_named"), [(100, 5), (4, 5), (4, 0)])
def test_symbol_skew_handling_does_not_change_selected_bars(
    spark, outgrown, monkeypatch, max_task_rows, max_named
):
    monkeypatch.setattr("barlab.operators.downloads.MAX_CROWDED_SYMBOLS", max_named)
    skewed_rows = [
        row
        for download_id in range(5)
        for row in make_download(
            download_id,
            make_bar(1, 10 + download_id),
            make_bar(2, 99),
            make_bar(3, 90 + download_id),
        )
    ]
    regular_rows = (
        make_download(7, make_bar(1, 5, "0051"), make_bar(2, None, "0051")) * 2
    )
    unlisted_rows = make_download(8, make_bar(1, 5, "0052")) + make_download(
        9, make_bar(1, 5, "0053"), market="TWO"
    )
    listings_df = make_listings_df(spark, "0050", "0051", "0051", "0053").filter(
        "market = 'TW'"
    )
    raw_df = make_raw_df(spark, skewed_rows + regular_rows + unlisted_rows)
    selected_df = validate_by_symbol(
        raw_df, TODAY, listings_df, choose_bars, max_task_rows=max_task_rows
    )
    assert values(selected_df, "symbol", "close") == [
        ("0050", 10),
        ("0050", 90),
        ("0051", 5),
    ]


def test_stream_forecasts_shuffle_history_once_without_shuffling_summaries(
    outgrown, written
):
    outgrown.run("stream_forecasts")
    (n_tasks,) = get_price_shuffle_partition_counts(written[-1])
    assert n_tasks > 3


def test_pooled_model_task_count_scales_with_input(outgrown, configure):
    assert_tasks_scale_with_input(outgrown, configure, "pooled_return_model")


def test_moving_average_update_shuffles_stored_bars_once_without_reshuffling_new_bars(
    outgrown, written
):
    outgrown.run("update_ma_ladder")
    (n_tasks,) = get_price_shuffle_partition_counts(written[-1])
    assert n_tasks > 8


def test_max_drawdowns_task_count_scales_with_input(outgrown, configure):
    assert_tasks_scale_with_input(outgrown, configure, "worst_drawdowns")


def test_feature_selection_task_count_scales_with_input(outgrown, configure):
    assert_tasks_scale_with_input(outgrown, configure, "forward_feature_selection")


def test_signal_outcomes_task_count_scales_with_input(outgrown, configure):
    assert_tasks_scale_with_input(outgrown, configure, "signal_outcomes")


def test_distinguishes_new_bars_from_compacted_bars_without_shuffle(outgrown):
    bars_df = outgrown.run("overlapping_loads")
    assert collect_shuffle_partition_counts(bars_df) == []
    assert values(bars_df.groupBy("is_new").count(), "is_new", "count") == [
        (False, 300),
        (True, 60),
    ]


def test_compaction_preserves_last_modified_commit_per_row(spark, tmp_path):
    target_table = table.Table(spark, str(tmp_path), "id BIGINT", ("id",)).create()
    target_table.append(spark.range(2))
    target_table.append(spark.range(2, 3))
    target_table.compact()
    target_table.commit(spark.range(1, 2).selectExpr("id", "'update' AS change"))
    target_table.compact()
    assert values(target_table.read_with_origin(), "id", "commit", "changed_in") == [
        (0, 5, 1),
        (1, 5, 4),
        (2, 5, 2),
    ]
