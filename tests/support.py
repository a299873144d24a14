"""Helpers for building small test inputs and comparing results."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlab.queries.catalog import QUERIES
from barlab.sources import schemas

Rows = pa.Table | pd.DataFrame | DataFrame

TODAY = date(2025, 12, 3)
FETCHED_AT = datetime(2025, 12, 3, 6, tzinfo=timezone.utc)


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 2025-01-01."""
    return date(2024, 12, 31) + timedelta(day_number)


def make_bar(
    day_or_date: int | date | None, close: float | None, symbol: str = "0050", **other
) -> dict:
    """Build a bar whose OHLC prices all equal ``close`` unless overridden."""
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    trade_date = day(day_or_date) if isinstance(day_or_date, int) else day_or_date
    return {
        "trade_date": trade_date,
        "symbol": symbol,
        **prices,
        "volume": 100,
        "market": "TW",
    } | other


def make_download(download_id: int, *bars: dict, **other) -> list[dict]:
    """Build the raw records for a single download of the given bars."""
    metadata = {"download_id": download_id, "fetched_at": FETCHED_AT}
    return [
        metadata | {"row_no": row_no, "adj_close": row["close"]} | row | other
        for row_no, row in enumerate(bars, 1)
    ]


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_bars_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return make_df(spark, records, schemas.BARS)


def make_raw_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return make_df(spark, records, schemas.RAW_BARS)


def make_listings_df(spark: SparkSession, *symbols: str) -> DataFrame:
    """Build a listings DataFrame with each symbol on both the TW and TWO markets."""
    records = [
        {"symbol": s, "market": market} for s in symbols for market in ("TW", "TWO")
    ]
    return make_df(spark, records, schemas.LISTINGS)


def write_table(data_dir: Path, name: str, records: list[dict]) -> None:
    pq.write_table(
        make_arrow_table(records, schemas.INPUT_TABLES[name]),
        data_dir / f"{name}.parquet",
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = df.select(*columns).sort(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


class Tables:
    """A directory of Parquet input tables, readable by both the library's Spark queries and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self._duck = duckdb.connect()
        self._answers: dict[str, pa.Table] = {}
        self._results: dict[str, Future] = {}
        for name in schemas.INPUT_TABLES:
            self._duck.read_parquet(str(folder / f"{name}.parquet")).create_view(name)

    def run(self, query: str) -> DataFrame:
        return QUERIES[query](self.spark, str(self.folder))

    def run_ahead(self, queries: Iterable[str]) -> "Tables":
        """Precompute query results concurrently, since one query on small tables leaves most cores idle."""
        with ThreadPoolExecutor(4) as pool:
            for query in sorted(queries):
                self._results[query] = pool.submit(
                    lambda name: self.run(name).toArrow(), query
                )
        return self

    def result(self, query: str) -> pa.Table:
        if query not in self._results:
            self.run_ahead([query])
        return self._results.pop(query).result()

    def sql(self, text: str) -> pa.Table:
        if text not in self._answers:
            self._answers[text] = self._duck.sql(text).to_arrow_table()
        return self._answers[text]

    def pandas(self, text: str) -> pd.DataFrame:
        return self.sql(text).to_pandas()


def queries_under_test(request) -> set[str]:
    """Return the query names for the selected tests that use the requesting fixture.

    Each test identifies its query by its ``name`` parameter, falling back to the test function's name.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = (
        test.callspec.params.get("name", test.originalname.removeprefix("test_"))
        for test in tests
    )
    return QUERIES.keys() & names


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with absolute tolerance ``tolerance`` and relative tolerance 1e-12.
    """
    actual_table = _normalize_for_comparison(actual)
    expected_table = _normalize_for_comparison(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for name in expected_table.column_names:
        if pa.types.is_floating(expected_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_table[name], expected_table[name], 1e-12, tolerance, err_msg=name
            )
        elif not actual_table[name].equals(expected_table[name]):
            pairs = zip(actual_table.to_pylist(), expected_table.to_pylist())
            raise AssertionError(
                next(f"{a} is not {b}" for a, b in pairs if a[name] != b[name])
            )


def _normalize_for_comparison(rows: Rows) -> pa.Table:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    elif isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in rows.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return rows.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )
