"""Publish outputs that each run fully overwrites: exports, reports and saved models.

Each run writes to a hidden staging directory and renames it into place, so a failed run leaves the last
successful output intact. Replaced data is archived in ``LOCATION/_earlier``, which Parquet readers
ignore, so they can read ``LOCATION`` directly without seeing duplicates.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from barlab.functions.prices import PRICE_COLUMNS
from barlab.sources import folders

FINISHED = "_FINISHED"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def write_parquet(rows: DataFrame, folder: str, partition_by: Sequence[str]) -> None:
    """Write ``rows`` as Parquet, failing if ``folder`` already exists."""
    # Traded prices repeat, but computed values are high-cardinality: dictionary encoding triples their write time.
    computed_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "double" and name not in PRICE_COLUMNS
    ]
    options = {
        f"parquet.enable.dictionary#{name}": "false" for name in computed_columns
    }
    if computed_columns:
        # Spark's default codec only compresses repeats. Zstandard also entropy-codes frequent bytes, such as exponents.
        options["compression"] = rows.sparkSession.conf.get(_CODEC_SETTING, "zstd")
    rows.write.options(**options).partitionBy(*partition_by).parquet(folder)


def publish(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``rows`` to a new ``version=N`` directory under ``location`` and read the result back."""
    spark = rows.sparkSession
    with folders.staging(spark, location) as staging_dir:
        write_parquet(rows, staging_dir, partition_by)
        folders.touch(spark, f"{staging_dir}/{FINISHED}")
        version_dir = folders.next_numbered_path(spark, f"{location}/version")
        replaced = folders.glob_paths(spark, f"{location}/version=*")
        folders.rename_exclusive(spark, staging_dir, version_dir)
    _archive_replaced_folders(spark, location, replaced)
    return spark.read.schema(rows.schema).parquet(version_dir).selectExpr(*rows.columns)


def publish_dates(
    rows: DataFrame, location: str, partition_column: str, dates: Collection[date]
) -> DataFrame:
    """Overwrite only the ``COLUMN=DATE`` partitions for ``dates`` and return the rows of all partitions.

    If a requested date no longer has any rows, its partition is removed.
    """
    spark = rows.sparkSession
    with folders.staging(spark, location) as staging_dir:
        write_parquet(rows, staging_dir, [partition_column])
        for partition in {f"{partition_column}={day.isoformat()}" for day in dates}:
            _archive_replaced_folders(
                spark, location, folders.glob_paths(spark, f"{location}/{partition}")
            )
            if folders.exists(spark, f"{staging_dir}/{partition}"):
                folders.rename_exclusive(
                    spark, f"{staging_dir}/{partition}", f"{location}/{partition}"
                )
    return spark.read.schema(rows.schema).parquet(location).selectExpr(*rows.columns)


def current_version(spark: SparkSession, location: str) -> str:
    """Return the path of the latest completed version, usable by any Parquet reader."""
    markers = folders.glob_paths(spark, f"{location}/version=*/{FINISHED}")
    if not markers:
        raise FileNotFoundError(f"Nothing has been published at {location}")
    version_dirs = (marker.removesuffix(f"/{FINISHED}") for marker in markers)
    return max(version_dirs, key=lambda path: int(path.rpartition("=")[2]))


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest published version at ``location``."""
    return spark.read.parquet(current_version(spark, location))


def _archive_replaced_folders(
    spark: SparkSession, location: str, replaced: Sequence[str]
) -> None:
    archive_dir = f"{location}/_earlier/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    for folder in replaced:
        folders.make_dirs(spark, archive_dir)
        folders.rename_exclusive(
            spark, folder, f"{archive_dir}/{folder.rpartition('/')[2]}"
        )
