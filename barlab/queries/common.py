"""Run dates and input helpers shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlab.runtime import new_temp_path
from barlab.sources.inputs import Inputs
from barlab.sources.store import Store

# The date the data was downloaded.
AS_OF = date(2025, 12, 3)
# The last stored trading session, which the models are trained to predict, and the next session.
PREDICTION_DATE = date(2025, 12, 1)
NEXT_SESSION = date(2025, 12, 2)
# Train/test cutoff for full-history models: train before this date, test on and after it.
TEST_FROM = date(2025, 9, 1)


def read(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return Inputs(spark, input_dir).read(name)


def downloads(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame, date]:
    """Return the common load arguments: raw rows, listings and the as-of date."""
    return read(spark, input_dir, "raw_bars"), read(spark, input_dir, "listings"), AS_OF


def landed_files(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame, date]:
    """Return the common file reader arguments: landed files, listings and the as-of date."""
    return (
        read(spark, input_dir, "landed_files"),
        read(spark, input_dir, "listings"),
        AS_OF,
    )


def create_temp_store(spark: SparkSession) -> Store:
    """Return a store at a new temporary path, without creating its tables."""
    return Store(spark, new_temp_path(spark, "store"))
