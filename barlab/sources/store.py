"""Storage for the validated bar table and the audit log of rejected rows."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit

from barlab.functions.formulas import day, with_columns, aggregate_by
from barlab.operators.ranking import top_n_per_group
from barlab.runtime import run_concurrently
from barlab.sources import folders, schemas
from barlab.sources.inputs import Inputs
from barlab.sources.table import Table

YEAR_PARTITIONING = {"trade_year": "year(trade_date)"}
MAX_PUSHDOWN_SYMBOLS = 100


def bar_table(spark: SparkSession, location: str) -> Table:
    """Return a bar table keyed by symbol and date and partitioned by year."""
    return Table(spark, location, schemas.BARS, schemas.BAR_KEY, YEAR_PARTITIONING)


def build_date_range_filter(start: date, end: date) -> str:
    """Build a date range predicate that prunes partitions of tables using ``YEAR_PARTITIONING``."""
    return (
        f"trade_year BETWEEN {start.year} AND {end.year}"
        f" AND trade_date >= {day(start)} AND trade_date <= {day(end)}"
    )


def build_pruning_filter(
    df: DataFrame, max_named: int = MAX_PUSHDOWN_SYMBOLS
) -> Column:
    """Build a predicate that prunes a year-partitioned table while keeping every possible key match for ``df``.

    Years absent from ``df`` are skipped. Years with at most ``max_named`` symbols, as in a single long
    download, are also filtered by symbol. Triggers a Spark job over the symbols and dates in ``df``.
    """
    dated_df = with_columns(df.filter("trade_date IS NOT NULL"), **YEAR_PARTITIONING)
    first_dates_df = aggregate_by(
        dated_df, ["trade_year", "symbol"], first_day="unix_date(min(trade_date))"
    )
    earliest_rows = top_n_per_group(
        first_dates_df, ["trade_year"], "first_day, symbol", max_named + 1
    ).collect()
    if not earliest_rows:
        return lit(False)
    years = {row.trade_year for row in earliest_rows}
    years_over_limit = {
        row.trade_year for row in earliest_rows if row.place > max_named
    }
    pushdown_symbols = {
        row.symbol for row in earliest_rows if row.trade_year not in years_over_limit
    }
    min_date = date_from_unix_date(lit(min(row.first_day for row in earliest_rows)))
    date_filter = col("trade_year").isin(years) & (col("trade_date") >= min_date)
    return date_filter & (
        col("trade_year").isin(years_over_limit) | col("symbol").isin(pushdown_symbols)
    )


def read_pruned(table: Table, df: DataFrame) -> DataFrame:
    """Read a table using ``YEAR_PARTITIONING``, pruned to rows whose keys could match ``df``."""
    return table.read(build_pruning_filter(df) if table.version() else "false")


@dataclass(frozen=True)
class Store:
    """The tables under ``location`` that load jobs write and analysis jobs read."""

    spark: SparkSession
    location: str

    @property
    def bars(self) -> Table:
        """The bar table, keyed by symbol and date. The market is not part of the key."""
        return bar_table(self.spark, f"{self.location}/bars")

    @property
    def audit(self) -> Table:
        """The audit log of rejected rows with their reasons and raw values, partitioned by year."""
        return Table(
            self.spark,
            f"{self.location}/audit_log",
            schemas.AUDIT_LOG,
            schemas.AUDIT_KEY,
            YEAR_PARTITIONING,
        )

    def create(self) -> "Store":
        """Create the bar and audit tables if they do not exist."""
        self.bars.create()
        self.audit.create()
        return self

    def adopt(
        self, bars: DataFrame | None = None, audit_log: DataFrame | None = None
    ) -> "Store":
        """Seed the store with copies of external tables, skipping any table that has already been written to."""

        def seed_table(df: DataFrame | None, table: Table) -> None:
            if df is not None and (pinned_table := table.pinned()).version() == 0:
                pinned_table.append(df)

        self.create()
        run_concurrently(
            self.spark,
            lambda: seed_table(bars, self.bars),
            lambda: seed_table(audit_log, self.audit),
        )
        return self


def read_bars(
    spark: SparkSession, location: str, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Read bars in a date range from a store or an input directory with a ``stored_bars`` table."""
    store = Store(spark, location)
    if folders.exists(spark, store.bars.location):
        return store.bars.read(build_date_range_filter(start, end))
    stored_bars = Inputs(spark, location).read("stored_bars")
    return stored_bars.filter(
        f"trade_date >= {day(start)} AND trade_date <= {day(end)}"
    )


def read_audit_log(spark: SparkSession, location: str) -> DataFrame:
    """Read the audit log from a store or an input directory with an ``audit_log`` table."""
    audit = Store(spark, location).audit
    return (
        audit.read()
        if folders.exists(spark, audit.location)
        else Inputs(spark, location).read("audit_log")
    )
