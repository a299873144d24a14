"""Looking back along the rows of a download, however long it is or however often a row repeats.

A download's rows are in the order of trade date and then row number. Rows that are equal in
download id and row number are copies of each other.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.operators.joins import skew_aware_join
from barlab.operators.listings import filter_listed_tickers, get_listed_tickers
from barlab.operators.ranking import range_partition
from barlab.runtime import fits_broadcast
from barlab.sources.schemas import DOWNLOAD_KEY, TICKER_KEY

# Five years are about 1,300 rows. A download far beyond that is not left to a single task.
MAX_ROWS_IN_ONE_TASK = 50_000
# With more oversized downloads than this, all downloads are treated as oversized.
MAX_NAMED_DOWNLOADS = 1_000
# Likewise for symbols that have too many rows in all their downloads together.
MAX_CROWDED_SYMBOLS = 1_000

# Adds, for each named formula, its last non-null value among the download's earlier rows.
LookBackFn = Callable[..., DataFrame]

_DOWNLOAD = ", ".join(DOWNLOAD_KEY)
_EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class DownloadBatch(NamedTuple):
    """Some whole downloads without their copies, and the way to look back along them."""

    rows: DataFrame
    look_back: LookBackFn


def split_by_size(
    rows: DataFrame, oversized: str | None, listings: DataFrame | None = None
) -> list[DownloadBatch]:
    """Separate ordinary downloads from those that match the condition ``oversized``, if any.

    Ordinary ones take one shuffle and one sort. Oversized ones give the same results by a longer
    way that spreads each over many tasks. With ``listings``, only listed shares are kept.
    """
    ordinary = rows if oversized is None else rows.filter(f"NOT ({oversized})")
    listed = ordinary if listings is None else _filter_listed(ordinary, listings)
    parts = [DownloadBatch(_deduplicate_rows(listed), _look_back_per_download)]
    if oversized is not None:
        # No price is among the keys, where -0.0 would become 0.0. Copies go before the join by
        # ticker, whose partitioning would otherwise be reused and leave them to one task.
        large = rows.filter(oversized).dropDuplicates(
            [*DOWNLOAD_KEY, "trade_date", "row_no"]
        )
        listed = large if listings is None else filter_listed_tickers(large, listings)
        parts.append(DownloadBatch(listed, _look_back_in_slices))
    return parts


def find_oversized_downloads(
    raw: DataFrame, max_rows: int = MAX_ROWS_IN_ONE_TASK
) -> str | None:
    """A condition that matches the downloads with over ``max_rows`` rows; None if there are none.

    This runs a job at once, but one that reads a single column and shuffles only counts.
    """
    sizes = raw.groupBy("download_id").count().filter(f"count > {max_rows:d}")
    ids = [str(row.download_id) for row in sizes.take(MAX_NAMED_DOWNLOADS + 1)]
    if len(ids) > MAX_NAMED_DOWNLOADS:
        return "true"
    return f"download_id IN ({', '.join(ids)})" if ids else None


def find_skewed_symbols(
    raw: DataFrame, max_rows: int = MAX_ROWS_IN_ONE_TASK
) -> Column | None:
    """A condition that matches the symbols with over ``max_rows`` rows; None if there are none.

    This too runs a job at once, over a single column.
    """
    sizes = (
        raw.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .count()
        .filter(f"count > {max_rows:d}")
    )
    symbols = [row.symbol for row in sizes.take(MAX_CROWDED_SYMBOLS + 1)]
    if len(symbols) > MAX_CROWDED_SYMBOLS:
        return lit(True)
    return col("symbol").isin(symbols) if symbols else None


def partition_by_symbol(
    rows: DataFrame, listings: DataFrame, n_tasks: int
) -> DownloadBatch:
    """The downloads of listed shares, all those of a symbol in the same one of ``n_tasks`` partitions."""
    if fits_broadcast(listings):
        listed = filter_listed_tickers(rows, listings).repartition(n_tasks, "symbol")
    else:
        # A join by symbol and market would shuffle the rows a second time.
        shares = get_listed_tickers(listings.repartition(n_tasks, "symbol"))
        markets = aggregate_by(shares, ["symbol"], markets="collect_list(market)")
        joined = rows.repartition(n_tasks, "symbol").join(markets, "symbol")
        listed = joined.filter("array_contains(markets, market)").drop("markets")
    return DownloadBatch(_deduplicate_rows(listed), _look_back_per_download)


def count_row_numbers(raw: DataFrame, by: list[str]) -> DataFrame:
    """Count the rows received and the distinct rows per group, download and block of 64 rows.

    A block's row numbers are the bits of one word. Copies thus vanish before the shuffle, which
    carries, like the state of a stream, one record for up to 64 distinct rows.
    """
    return aggregate_by(
        with_columns(raw, block="shiftright(row_no, 6)"),
        [*by, "download_id", "block"],
        n_received="count(*)",
        n_distinct="CAST(bit_count(bit_or(shiftleft(1L, CAST(row_no & 63 AS INT)))) AS BIGINT)",
    )


def _filter_listed(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """The rows of listed shares, without a shuffle of their own and without one by the skewed ticker."""
    if fits_broadcast(listings):
        return filter_listed_tickers(rows, listings)
    # One row per download meets the listings. The rows then need only the shuffle that follows anyway.
    downloads = skew_aware_join(
        rows.select(*DOWNLOAD_KEY).distinct(), get_listed_tickers(listings), TICKER_KEY
    )
    return rows.join(downloads, list(DOWNLOAD_KEY), "left_semi")


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    before = f"lag(row_no) OVER (PARTITION BY {_DOWNLOAD} ORDER BY trade_date, row_no)"
    return (
        with_columns(rows, is_copy=f"row_no <=> {before}")
        .filter("NOT is_copy")
        .drop("is_copy")
    )


def _previous_non_null(
    value: str, group: str, order: str = "trade_date, row_no"
) -> str:
    return f"last({value}) IGNORE NULLS OVER (PARTITION BY {group} ORDER BY {order} {_EARLIER})"


def _look_back_per_download(rows: DataFrame, **values: str) -> DataFrame:
    return with_columns(
        rows,
        **{name: _previous_non_null(sql, _DOWNLOAD) for name, sql in values.items()},
    )


def _look_back_in_slices(rows: DataFrame, **values: str) -> DataFrame:
    """Look back within each slice, and fall back on what the slices before it ended with."""
    sliced = range_partition(rows, [*DOWNLOAD_KEY, "trade_date", "row_no"])
    slice_key = [*DOWNLOAD_KEY, "slice"]
    endings, carried, found = {}, {}, {}
    for name, sql in values.items():
        endings[name] = (
            f"max_by({sql}, struct(trade_date, row_no)) FILTER (WHERE {sql} IS NOT NULL)"
        )
        carried[f"carried_{name}"] = _previous_non_null(name, _DOWNLOAD, order="slice")
        found[name] = (
            f"coalesce({_previous_non_null(sql, ', '.join(slice_key))}, carried_{name})"
        )
    carry = project(aggregate_by(sliced, slice_key, **endings), *slice_key, **carried)
    return project(sliced.join(carry, slice_key), *rows.columns, **found)
