"""Tests for physical plan properties that affect scalability, such as shuffles, skew and pruning."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.operators import feed_reports, landed
from barlab.operators.averages import find_bars_near_changes
from barlab.operators.changes import find_new_bars
from barlab.operators.downloads import split_by_size
from barlab.operators.joins import skew_aware_join
from barlab.operators.lookback import summarize_dates
from barlab.operators.validation import validate
from barlab.plans.load import first_outcomes
from barlab.runtime import checkpoint, create_local_df
from barlab.sources.store import Store, build_pruning_filter, read_bars
from barlab.streaming.ingest import build_id_range_filter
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


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def large_tables(configure):
    """Simulate large tables by disabling auto-broadcast and lowering the skew threshold to 8 KB."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def polls(spark):
    """Return a skewed DataFrame of 20,000 downloads for the same symbol and trade date."""
    (row,) = make_raw_df(spark, make_download(0, make_bar(1, 10))).collect()
    literal_cols = {name: lit(value) for name, value in row.asDict().items()}
    df = spark.range(0, 20_000, 1, 8).withColumns(literal_cols)
    return checkpoint(with_columns(df, download_id="id", volume="id"))


@pytest.mark.parametrize(
    "query",
    [
        "ma_ladder",
        "ma_index",
        "ma_chart_series",
        "ma_crossovers",
        "alignment_runs",
        "latest_returns",
        "worst_drawdowns",
        "price_jump_check",
        "jump_triage",
    ],
)
def test_plan_has_one_shuffle_and_no_joins_or_python_udfs(awkward, large_tables, query):
    plan = get_executed_plan(awkward.run(query))
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == 1
    assert not re.search("Join|Python|Arrow", plan)


def test_date_range_read_prunes_year_partitions(spark, large_tables, tmp_path):
    Store(spark, str(tmp_path)).adopt(
        make_bars_df(spark, [make_bar(-500, 1), make_bar(5, 2), make_bar(500, 3)])
    )
    bars_df = read_bars(spark, str(tmp_path), day(1), day(9))
    assert re.search(
        r"PartitionFilters: \[[^]]*trade_year#\d+ >= 2025", get_executed_plan(bars_df)
    )
    assert "Join" not in get_executed_plan(bars_df) and values(bars_df, "close") == [2]


@pytest.mark.parametrize("query", ["combine_markets", "volume_leaders", "latest_bars"])
def test_window_group_limit_is_applied_before_shuffle(awkward, large_tables, query):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_executed_plan(awkward.run(query)),
    )


@pytest.mark.parametrize("query", ["per_symbol_models", "load_raw_bars"])
def test_codegen_method_size_is_below_jit_limit(awkward, configure, capsys, query):
    configure({"spark.sql.adaptive.enabled": "false"})
    awkward.run(query).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_join_to_aggregate_splits_skewed_partition(polls, large_tables):
    totals_df = aggregate_by(polls, ["symbol"], n_polls="count(*)")
    assert "skew=true" in get_final_plan(skew_aware_join(polls, totals_df, ["symbol"]))


def test_validation_distributes_skewed_symbol_across_partitions(
    spark, polls, large_tables
):
    validated_df = validate(polls, TODAY, make_listings_df(spark, "0050"))
    partition_counts_df = validated_df.groupBy(spark_partition_id()).count()
    assert (
        "skew=true" in get_final_plan(partition_counts_df)
        and max(values(partition_counts_df, "count")) < 3000
    )


def test_oversized_download_is_deduplicated_before_shuffle(spark, polls, large_tables):
    _, oversized = split_by_size(
        polls, "download_id > 5", make_listings_df(spark, "0050")
    )
    assert re.search(
        r"HashAggregate.*\n.*Filter.*\n.*Scan ExistingRDD",
        get_executed_plan(oversized.rows),
    )


def test_find_revised_bars_uses_skew_join_for_hot_key(spark, polls, large_tables):
    revised_df = feed_reports.find_revised_bars(
        validate(polls, TODAY), make_bars_df(spark, [make_bar(1, 10)])
    )
    assert "skew=true" in get_final_plan(revised_df)
    assert values(revised_df, "n_seen", "n_differing", "latest_volume") == [
        (20_000, 19_999, 19_999)
    ]


def test_file_parsing_uses_skew_join_for_repeated_file_name(spark, polls, large_tables):
    files_df = project(
        polls,
        file_id="id",
        file_name="concat(symbol, '.TW.csv')",
        file_text="string(id)",
    )
    statuses_df = landed.summarize_file_status(
        landed.parse_files(files_df, make_listings_df(spark, "0050"), TODAY)
    )
    assert "skew=true" in get_final_plan(statuses_df)


def collect_shuffle_record_counts(df) -> list[tuple[str, int]]:
    """Execute ``df`` and return the output columns and record count of each shuffle."""

    def iter_shuffle_metrics(node):
        if node.nodeName() == "Exchange":
            yield node.output().toString(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        children = node.children()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_metrics(node.plan())
        for i in range(children.size()):
            yield from iter_shuffle_metrics(children.apply(i))

    df.collect()
    return list(
        iter_shuffle_metrics(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def test_load_shuffles_price_columns_twice(spark, polls, large_tables):
    outcomes_df = first_outcomes(
        validate(polls, TODAY, make_listings_df(spark, "0050"))
    )
    assert (
        sum(
            "close#" in columns
            for columns, _ in collect_shuffle_record_counts(outcomes_df)
        )
        == 2
    )


def test_backfill_reads_old_years_for_backfilled_symbol_only(
    spark, large_tables, tmp_path
):
    existing_bars = [
        make_bar(n, 1, symbol) for n in range(-600, 100) for symbol in "abcde"
    ]
    bars_table = (
        Store(spark, str(tmp_path)).adopt(make_bars_df(spark, existing_bars)).bars
    )
    backfill_bars = [make_bar(n, 2, "a") for n in range(-601, 100)]
    incoming_df = make_bars_df(
        spark, backfill_bars + [make_bar(100, 2, symbol) for symbol in "abcde"]
    )
    pruned_df = bars_table.read(build_pruning_filter(incoming_df, max_named=2))
    assert set(values(pruned_df.filter("year(trade_date) < 2025"), "symbol")) == {"a"}
    new_bars_df = find_new_bars(incoming_df, pruned_df)
    assert values(new_bars_df, "trade_date") == [day(-601), *[day(100)] * 5]
    (n_shuffled,) = (
        count
        for columns, count in collect_shuffle_record_counts(new_bars_df)
        if "close#" not in columns
    )
    assert n_shuffled < pruned_df.count() / 20


def test_new_bar_selects_only_last_240_bars_of_its_symbol(spark, large_tables):
    existing_df = make_bars_df(
        spark, [make_bar(n, 1, symbol) for n in range(600) for symbol in "ab"]
    )
    changes_df = with_columns(
        make_bars_df(spark, [make_bar(600, 2, "a")]), change="'insert'"
    )
    assert values(
        find_bars_near_changes(existing_df, changes_df), "symbol", "trade_date"
    ) == [("a", day(n)) for n in range(361, 601)]


def test_only_requested_snapshots_are_aggregated(spark, large_tables):
    bars_df = make_bars_df(
        spark, [make_bar(n, 1, symbol) for n in range(5) for symbol in "ab"]
    )
    requested_df = create_local_df(
        spark, [("a", day(9))], "symbol STRING, pred_date DATE"
    )
    assert values(
        summarize_dates(bars_df, [day(8), day(9)], requested_df), "symbol", "pred_date"
    ) == [("a", day(9))]


def test_late_download_does_not_widen_id_range_filter(spark):
    batch_df = make_raw_df(
        spark,
        [
            row
            for id in (-7, 5000, 9000, 9001, 9002)
            for row in make_download(id, make_bar(1, 1))
        ],
    )
    ids_df = spark.range(-10, 10_000).toDF("download_id")
    assert values(ids_df.filter(build_id_range_filter(batch_df)), "download_id") == [
        -7,
        5000,
        9000,
        9001,
        9002,
    ]


def test_year_high_uses_partial_aggregation_without_window_or_sort(
    awkward, large_tables
):
    plan = get_executed_plan(awkward.run("year_high"))
    assert "partial_max(close" in plan and not re.search("Window|Sort", plan)
