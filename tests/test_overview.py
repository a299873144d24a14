"""Tests that the single-pass overview tables match the equivalent standalone queries."""

from datetime import date

import pytest

from barlab.operators.charts import chart_series
from barlab.operators.overview import Overview
from barlab.queries import series_sql
from barlab.runtime import cached
from barlab.sources.store import read_bars
from tests.support import TODAY, assert_same_rows


@pytest.mark.parametrize("chart_end", [TODAY, date(2024, 6, 30)], ids=str)
def test_overview_matches_standalone_queries(spark, tables, chart_end):
    bars_df = read_bars(spark, str(tables.folder))
    overview = Overview.of(bars_df, chart_end, 365)
    with cached(overview.rows):
        assert_same_rows(overview.chart_series(), chart_series(bars_df, chart_end, 365))
        assert_same_rows(
            overview.latest_returns(), tables.sql(series_sql.LATEST_RETURNS)
        )
        assert_same_rows(
            overview.history_lengths(), tables.sql(series_sql.LONGEST_HISTORY)
        )


def test_bars_are_scanned_shuffled_and_sorted_once(spark, awkward):
    overview_df = Overview.of(read_bars(spark, str(awkward.folder)), TODAY, 365).rows
    plan = overview_df._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(node_name) for node_name in ("FileScan", "Exchange", "Sort [")
    ] == [1, 1, 1]
