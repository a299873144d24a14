"""Check that every query expressible in SQL returns the same rows as its reference SQL."""

import duckdb
import pytest

from barlab.queries import (
    features_sql,
    loading_sql,
    quality_sql,
    series_sql,
    signals_sql,
    steps_sql,
    streams_sql,
)
from barlab.queries.catalog import QUERIES
from tests.support import assert_same_rows

MODULES = (
    loading_sql,
    quality_sql,
    series_sql,
    features_sql,
    signals_sql,
    streams_sql,
    steps_sql,
)
SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in MODULES
    if hasattr(module, name.upper())
} | {
    "combine_markets": loading_sql.BUILD_STORE,
    "stream_store_ingest": loading_sql.BUILD_STORE,
    "stream_landed_files": loading_sql.LOAD_RAW_BARS,
    "stream_feature_snapshot": features_sql.NEXT_SESSION_SNAPSHOT,
}


@pytest.mark.parametrize("name", [name for name in SQL if name != "ma_index"])
def test_query_matches_reference_sql(tables, name):
    expected = tables.sql(SQL[name])
    assert expected.num_rows > 0
    assert_same_rows(tables.result(name), expected)


def test_ma_index(tables):
    """The index is a difference of squared prices, so normalize by the squared close before comparing."""

    def normalize(table):
        columns = (
            f"{c} / close / close AS {c}" if c.startswith("ma_") else c
            for c in table.column_names
        )
        return duckdb.from_arrow(table).project(", ".join(columns)).to_arrow_table()

    assert_same_rows(
        normalize(tables.result("ma_index")), normalize(tables.sql(SQL["ma_index"]))
    )
