"""Queries that run each streaming job until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from barlab.models.forecasts import RETURN_MODEL
from barlab.models.linear import load_models, save_models
from barlab.plans.forecasting import train_pooled_model
from barlab.queries.common import (
    AS_OF,
    NEXT_SESSION,
    TEST_FROM,
    read,
    create_temp_store,
)
from barlab.runtime import new_temp_path
from barlab.sources.inputs import Inputs
from barlab.sources.store import read_bars
from barlab.streaming.ingest import FileIngest, StoreIngest
from barlab.streaming.monitors import LatestBar, QualityCounts
from barlab.streaming.scoring import LiveFeatures, LiveForecasts


def stream_store_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw bar stream into a temporary store and return its bar table."""
    job = StoreIngest(create_temp_store(spark), read(spark, folder, "listings"), AS_OF)
    job.run(Inputs(spark, folder).stream("raw_bars"))
    return job.bars.read()


def stream_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each landed file once on arrival and return the parsed rows."""
    job = FileIngest(
        new_temp_path(spark, "files"), read(spark, folder, "listings"), AS_OF
    )
    job.run(Inputs(spark, folder).stream("landed_files"))
    return job.rows.read()


def stream_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed's rows and data quality failures per market in ten-minute windows."""
    job = QualityCounts(spark, new_temp_path(spark, "quality"), AS_OF)
    job.run(Inputs(spark, folder).stream("raw_bars"))
    return job.counts.read()


def stream_latest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid bar for each symbol in the raw bar stream."""
    job = LatestBar(spark, new_temp_path(spark, "latest"), AS_OF)
    job.run(Inputs(spark, folder).stream("raw_bars"))
    return job.bars.read()


def stream_feature_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return next-session features, updated incrementally from the validated bar stream."""
    job = LiveFeatures(spark, new_temp_path(spark, "features"), NEXT_SESSION)
    job.run(Inputs(spark, folder).stream("stored_bars"))
    return job.features.read().drop("pred_date")


def stream_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return a saved model's next-session forecast after each bar in the test period."""
    location = new_temp_path(spark, "live-forecasts")
    model = train_pooled_model(read_bars(spark, folder), TEST_FROM)
    save_models(spark, {RETURN_MODEL: model}, f"{location}/model")
    loaded_model = load_models(spark, f"{location}/model", RETURN_MODEL)[RETURN_MODEL]
    job = LiveForecasts(spark, location, loaded_model, TEST_FROM)
    job.run(Inputs(spark, folder).stream("stored_bars"))
    return job.forecasts.read()
