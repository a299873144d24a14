"""Readers for input tables delivered by upstream systems."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.formulas import with_columns, project
from barlab.operators.ranking import with_position
from barlab.runtime import broadcast_if_small, create_local_df
from barlab.sources import folders
from barlab.sources.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Inputs:
    """Reader for an input directory where each table is a Parquet file or directory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        """Read a full table using its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def stream(self, table_name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read a table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(INPUT_TABLES[table_name])
        # The file stream source rejects a single file path but accepts a glob pattern that matches it.
        pattern = f"{self.folder}/{{{table_name}.parquet}}"
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
            pattern
        )

    def prediction_dates(self) -> list[date]:
        """Return the sorted, distinct prediction dates from the manually maintained list."""
        dates_df = self.read("prediction_dates").dropna().distinct()
        return sorted(row.pred_date for row in dates_df.collect())


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in a landing directory into the ``landed_files`` schema.

    File IDs start at 1 and are ordered by modification time, then path, so the earlier file takes
    precedence for duplicate bars. Zero-byte files are included with empty text.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    non_empty_files = project(
        files,
        "path",
        changed="unix_millis(modificationTime)",
        text="CAST(content AS STRING)",
    )
    empty_files = create_local_df(
        spark,
        list(folders.list_empty_files(spark, folder)),
        "path STRING, changed BIGINT",
    )
    all_files = non_empty_files.unionByName(with_columns(empty_files, text="''"))
    positions = with_position(
        all_files.select("path", "changed"), [], ["changed", "path"]
    )
    return project(
        all_files.join(
            broadcast_if_small(positions.select("path", "position")), "path"
        ),
        file_id="position + 1",
        file_name="substring_index(path, '/', -1)",
        landed_at="timestamp_millis(changed)",
        file_text="make_valid_utf8(text)",
    )
