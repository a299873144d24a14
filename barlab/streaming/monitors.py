"""Streaming monitors for the download feed: data quality over time and the latest bar per symbol."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.formulas import (
    date_or_current_date,
    with_columns,
    project,
    aggregate_by,
)
from barlab.functions.prices import MARKET_RANK, PRICE_REJECT_REASON
from barlab.operators.downloads import count_row_numbers
from barlab.operators.joins import skew_aware_join
from barlab.operators.validation import drop_future_rows
from barlab.sources import schemas
from barlab.streaming.job import StreamJob

WINDOW_MINUTES = 10
QUALITY_CATEGORIES = ("bad_date", "missing_price", "invalid_price", "sound")

_WINDOW_KEY = ("window_start", "market")
_DAY_PARTITIONING = {"fetch_day": "int(floor(unix_seconds(window_start) / 86400))"}
_WINDOW_SCHEMA = "window_start TIMESTAMP, market STRING"
_BLOCKS_SCHEMA = f"{_WINDOW_SCHEMA}, quality STRING, download_id BIGINT, block BIGINT, n_distinct BIGINT"
_COUNTS_SCHEMA = ", ".join(
    [_WINDOW_SCHEMA, *(f"n_{name} BIGINT" for name in ("rows", *QUALITY_CATEGORIES))]
)


class QualityCounts(StreamJob):
    """Maintains ``counts`` of distinct rows by quality category, per market and fetch-time window.

    Duplicates can arrive at any time, so the state tracks every row as one bit in a bitmap per
    block of row numbers. Each batch reads only the affected days and aggregates only the affected windows.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, as_of: date | None = None):
        super().__init__(spark, location)
        self.as_of = as_of
        block_key = (*_WINDOW_KEY, "quality", "download_id", "block")
        self.blocks = self.own_table(
            "blocks", _BLOCKS_SCHEMA, block_key, _DAY_PARTITIONING
        )
        self.counts = self.own_table(
            "counts", _COUNTS_SCHEMA, _WINDOW_KEY, _DAY_PARTITIONING
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_valid_date = f"trade_date <= {date_or_current_date(self.as_of)}"
        classified_df = with_columns(
            stream_df,
            window_start=f"window(fetched_at, '{WINDOW_MINUTES} minutes').start",
            quality=f"IF({is_valid_date}, coalesce({PRICE_REJECT_REASON}, 'sound'), 'bad_date')",
        )
        return count_row_numbers(classified_df, [*_WINDOW_KEY, "quality"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_version = self.blocks.version()
        self.blocks.commit(with_columns(batch_df, change="'update'"))
        windows_df = project(
            self.blocks.changes_since(previous_version),
            *_WINDOW_KEY,
            **_DAY_PARTITIONING,
        ).distinct()
        days = [
            str(row.fetch_day)
            for row in windows_df.select(*_DAY_PARTITIONING).distinct().collect()
        ]
        if not days:
            return
        totals_df = aggregate_by(
            skew_aware_join(
                self.blocks.read(f"fetch_day IN ({', '.join(days)})"),
                windows_df,
                _WINDOW_KEY,
                "left_semi",
            ),
            _WINDOW_KEY,
            n_rows="sum(n_distinct)",
            **{
                f"n_{name}": f"sum(IF(quality = '{name}', n_distinct, 0))"
                for name in QUALITY_CATEGORIES
            },
        )
        self.counts.commit(with_columns(totals_df, change="'update'"))


class LatestBar(StreamJob):
    """Upserts each symbol's latest row with valid prices into ``bars``, applying corrections on arrival."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str, as_of: date | None = None):
        super().__init__(spark, location)
        self.as_of = as_of
        schema = f"{schemas.BARS}, download_id BIGINT, fetched_at TIMESTAMP"
        self.bars = self.own_table("latest_bars", schema, ("symbol",))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = drop_future_rows(stream_df, self.as_of).filter(
            f"{PRICE_REJECT_REASON} IS NULL"
        )
        ordering_key = f"struct(trade_date, -({MARKET_RANK}), download_id, row_no)"
        bar_struct = f"struct({', '.join(self.bars.columns)})"
        return aggregate_by(
            valid_df, ["symbol"], bar=f"max_by({bar_struct}, {ordering_key})"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bars.commit(project(batch_df, "bar.*", change="'update'"))
