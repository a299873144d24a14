"""Command-line interface for running each job with user-supplied paths and dates."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barlab.defaults import CHART_DAYS, RANGE_START
from barlab.functions.formulas import is_in_dates
from barlab.models import evaluation
from barlab.models.forecasts import CLOSE_MODEL, RETURN_MODEL
from barlab.models.linear import load_models, save_models
from barlab.operators import features
from barlab.operators.charts import resolve_chart_requests, chart_series
from barlab.operators.labels import build_labelled_snapshots
from barlab.operators.lookback import lookback_start
from barlab.plans import corrections, derived, exports, forecasting, reports
from barlab.plans import load as loads
from barlab.plans.analysis import run_analysis
from barlab.queries.catalog import QUERIES
from barlab.runtime import checkpoint
from barlab.session import get_session
from barlab.sources.inputs import Inputs, read_text_files
from barlab.sources.outputs import publish
from barlab.sources.store import Store, read_bars
from barlab.streaming.ingest import FileIngest, StoreIngest
from barlab.streaming.monitors import LatestBar, QualityCounts
from barlab.streaming.scoring import LiveFeatures, LiveForecasts

LOAD_MODES = {
    "standard": loads.load_downloads,
    "by-market": loads.load_market_by_market,
    "top-up": loads.top_up,
    "upsert": loads.upsert,
    "all-or-nothing": loads.load_whole_downloads,
    "rejects-only": loads.log_rejects,
}

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
# A command's options are the parameters of its function; those without a default are required.
OPTIONS = {
    "inputs": {"help": "folder of input tables, each named NAME.parquet"},
    "store": {
        "help": "folder of the store; jobs that only read bars also take an input folder"
    },
    "output": {"help": "folder to write to"},
    "models": {"help": "folder of saved models"},
    "landing": {
        "help": "folder of text files to read instead of the landed_files table"
    },
    "as_of": {**_DATE, "help": "rows after this day are dropped (default: today)"},
    "pred_date": {**_DATE, "help": "day to predict; features use earlier bars only"},
    "pred_dates": {**_DATE, "nargs": "+", "help": "days to predict"},
    "start": {**_DATE, "help": "first day"},
    "end": {**_DATE, "help": "last day (default: today)"},
    "days": {"type": int, "help": "calendar days to look back"},
    "symbol": {"help": "a single symbol (default: all)"},
    "mode": {
        "choices": LOAD_MODES,
        "help": "how to treat bars that are stored already",
    },
    "report": {"choices": reports.FEED_REPORTS, "help": "which report to write"},
    "pooled": {
        "action": "store_true",
        "help": "fit only the return model, to all earlier sessions",
    },
    "every": {
        "help": "keep running, with a batch every '1 minute' or so (default: catch up and stop)"
    },
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": f"one of {', '.join(QUERIES)}",
    },
}
_DEFAULT_TODAY_OPTIONS = ("as_of", "end")


def adopt(spark: SparkSession, inputs: str, store: str) -> None:
    """Initialize a store from existing stored_bars and audit_log tables."""
    tables = Inputs(spark, inputs)
    Store(spark, store).adopt(tables.read("stored_bars"), tables.read("audit_log"))


def load(
    spark: SparkSession, inputs: str, store: str, as_of: date, mode: str = "standard"
) -> DataFrame | None:
    """Validate the raw downloads and build or refresh a store from them."""
    tables = Inputs(spark, inputs)
    raw_df = tables.read("raw_bars")
    listings_df = tables.read("listings")
    return LOAD_MODES[mode](Store(spark, store), raw_df, listings_df, as_of)


def load_files(
    spark: SparkSession,
    inputs: str,
    store: str,
    as_of: date,
    landing: str | None = None,
) -> None:
    """Build or refresh a store from per-ticker text files."""
    tables = Inputs(spark, inputs)
    files_df = (
        read_text_files(spark, landing) if landing else tables.read("landed_files")
    )
    loads.load_files(Store(spark, store), files_df, tables.read("listings"), as_of)


def compact(spark: SparkSession, store: str) -> None:
    """Compact a store's tables for faster reads and print the superseded folders."""
    for table in (Store(spark, store).bars, Store(spark, store).audit):
        table.compact()
        for folder in table.superseded_folders():
            print(folder)


def restore(spark: SparkSession, inputs: str, store: str, as_of: date) -> DataFrame:
    """Restore valid bars rejected by the price jump rule and report each rejected row's outcome."""
    tables = Inputs(spark, inputs)
    raw_df = tables.read("raw_bars")
    listings_df = tables.read("listings")
    return corrections.restore_rejected(Store(spark, store), raw_df, listings_df, as_of)


def adjust(
    spark: SparkSession, inputs: str, store: str, output: str, as_of: date
) -> DataFrame:
    """Write bars adjusted for splits and other corporate actions detected in the downloads."""
    raw_df = Inputs(spark, inputs).read("raw_bars")
    return corrections.publish_adjusted(read_bars(spark, store), raw_df, as_of, output)


def feed_report(
    spark: SparkSession,
    report: str,
    inputs: str,
    output: str,
    as_of: date,
    store: str | None = None,
) -> DataFrame:
    """Write a report on the raw downloads or the data stored from them."""
    context = reports.Feed(Inputs(spark, inputs), store or inputs, as_of)
    return publish(reports.FEED_REPORTS[report](context), output)


def export(
    spark: SparkSession, store: str, output: str, end: date, start: date = RANGE_START
) -> DataFrame:
    """Export sorted bars for a date range, partitioned by year."""
    return exports.export_history(read_bars(spark, store, start, end), output)


def chart(
    spark: SparkSession,
    store: str,
    output: str,
    end: date,
    days: int = CHART_DAYS,
    symbol: str | None = None,
) -> DataFrame:
    """Write the close and its moving averages in long format."""
    return publish(chart_series(read_bars(spark, store), end, days, symbol), output)


def chart_requests(
    spark: SparkSession, inputs: str, store: str, output: str, end: date
) -> DataFrame:
    """Resolve the requests in the chart_requests table, using --end as the default end date."""
    requests_df = Inputs(spark, inputs).read("chart_requests")
    return publish(
        resolve_chart_requests(requests_df, read_bars(spark, store), end), output
    )


def averages(spark: SparkSession, store: str, output: str) -> None:
    """Build the moving average table, or incrementally update it with new and corrected bars."""
    derived.update_moving_averages(
        derived.moving_average_table(spark, output), read_bars(spark, store)
    )


def snapshot(
    spark: SparkSession, store: str, output: str, pred_date: date
) -> DataFrame:
    """Write each symbol's features for one prediction date."""
    bars_df = read_bars(spark, store, lookback_start(pred_date), pred_date)
    return publish(features.build_snapshot(bars_df, pred_date), output)


def snapshots(
    spark: SparkSession, store: str, output: str, pred_dates: Sequence[date]
) -> None:
    """Write one feature snapshot partition per date, overwriting existing partitions for those dates."""
    exports.export_snapshots(read_bars(spark, store), pred_dates, output)


def restate(
    spark: SparkSession, store: str, output: str, pred_dates: Sequence[date]
) -> None:
    """Build a feature table, or recompute the snapshots affected by late-arriving and corrected bars."""
    derived.sync_snapshots(
        derived.snapshot_table(spark, output), Store(spark, store).bars, pred_dates
    )


def history(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write the features and the next return for every symbol and trading day."""
    return publish(features.build_feature_history(read_bars(spark, store)), output)


def training_set(
    spark: SparkSession, store: str, output: str, pred_date: date
) -> DataFrame:
    """Export one date's features and targets as a training set and a test set."""
    return exports.export_labelled_set(read_bars(spark, store), pred_date, output)


def analyze(
    spark: SparkSession, store: str, output: str, pred_date: date, end: date
) -> DataFrame:
    """Write chart data, features, both models' weights and their held-out errors."""
    return run_analysis(read_bars(spark, store), output, pred_date, end)


def train(
    spark: SparkSession, store: str, models: str, pred_date: date, pooled: bool = False
) -> DataFrame:
    """Fit and save the close model and the return model."""
    bars_df = read_bars(spark, store)
    if pooled:
        fitted_models = {
            RETURN_MODEL: forecasting.train_pooled_model(bars_df, pred_date)
        }
    else:
        fitted_models = forecasting.train_models(bars_df, pred_date)
    return save_models(spark, fitted_models, models)


def fit(spark: SparkSession, store: str, models: str, pred_date: date) -> DataFrame:
    """Fit and save only the close model, using all symbols with no holdout set."""
    model = forecasting.train_on_all_symbols(read_bars(spark, store), pred_date)
    return save_models(spark, {CLOSE_MODEL: model}, models)


def cross_validate(
    spark: SparkSession, store: str, output: str, pred_date: date
) -> DataFrame:
    """Write an out-of-sample return prediction for every symbol using five-fold cross-validation."""
    labelled_df = build_labelled_snapshots(read_bars(spark, store), [pred_date])
    return publish(evaluation.cross_validate(checkpoint(labelled_df)), output)


def picks(
    spark: SparkSession,
    inputs: str,
    store: str,
    output: str,
    pred_dates: Sequence[date],
) -> DataFrame:
    """Write each symbol's eligibility, bullish screen and forecast per date, and show the ranked picks."""
    listings_df = Inputs(spark, inputs).read("listings")
    report_df = reports.publish_stock_reports(
        read_bars(spark, store), listings_df, pred_dates, output
    )
    ranked_df = report_df.filter(
        f"place IS NOT NULL AND {is_in_dates('pred_date', pred_dates)}"
    )
    return ranked_df.orderBy("pred_date", "place")


def forecast(
    spark: SparkSession, store: str, models: str, output: str, pred_date: date
) -> DataFrame:
    """Write forecasts for a prediction date using saved models."""
    return forecasting.publish_forecasts(
        read_bars(spark, store), models, pred_date, output
    )


def nightly(
    spark: SparkSession, inputs: str, store: str, output: str, as_of: date
) -> DataFrame:
    """Load the day's downloads, retrain the return model and publish tomorrow's forecasts."""
    tables = Inputs(spark, inputs)
    raw_df = tables.read("raw_bars")
    listings_df = tables.read("listings")
    return forecasting.run_nightly(
        Store(spark, store), raw_df, listings_df, as_of, output
    )


def stream_store(
    spark: SparkSession,
    inputs: str,
    store: str,
    as_of: date | None = None,
    every: str | None = None,
) -> None:
    """Stream incoming downloads into a store."""
    tables = Inputs(spark, inputs)
    job = StoreIngest(Store(spark, store), tables.read("listings"), as_of)
    job.run(tables.stream("raw_bars"), every)


def stream_files(
    spark: SparkSession,
    inputs: str,
    output: str,
    as_of: date | None = None,
    every: str | None = None,
) -> None:
    """Parse incoming files into typed rows and append them exactly once."""
    tables = Inputs(spark, inputs)
    FileIngest(output, tables.read("listings"), as_of).run(
        tables.stream("landed_files"), every
    )


def stream_quality(
    spark: SparkSession,
    inputs: str,
    output: str,
    as_of: date | None = None,
    every: str | None = None,
) -> None:
    """Count incoming rows and data quality failures in ten-minute windows."""
    QualityCounts(spark, output, as_of).run(
        Inputs(spark, inputs).stream("raw_bars"), every
    )


def stream_latest(
    spark: SparkSession,
    inputs: str,
    output: str,
    as_of: date | None = None,
    every: str | None = None,
) -> None:
    """Maintain the latest valid bar per symbol from a stream of downloads."""
    LatestBar(spark, output, as_of).run(Inputs(spark, inputs).stream("raw_bars"), every)


def stream_features(
    spark: SparkSession,
    inputs: str,
    output: str,
    pred_date: date,
    every: str | None = None,
) -> None:
    """Update one prediction date's features from a stream of validated bars."""
    LiveFeatures(spark, output, pred_date).run(
        Inputs(spark, inputs).stream("stored_bars"), every
    )


def stream_forecasts(
    spark: SparkSession,
    inputs: str,
    models: str,
    output: str,
    start: date,
    every: str | None = None,
) -> None:
    """Emit a forecast from a saved return model for each incoming validated bar."""
    job = LiveForecasts(
        spark, output, load_models(spark, models, RETURN_MODEL)[RETURN_MODEL], start
    )
    job.run(Inputs(spark, inputs).stream("stored_bars"), every)


def query(
    spark: SparkSession, name: str, inputs: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query with fixed dates in December 2025. The other commands accept any date."""
    result_df = QUERIES[name](spark, inputs)
    return publish(result_df, output) if output else result_df


COMMANDS = (
    adopt,
    load,
    load_files,
    compact,
    restore,
    adjust,
    feed_report,
    export,
    chart,
    chart_requests,
    averages,
    snapshot,
    snapshots,
    restate,
    history,
    training_set,
    analyze,
    train,
    fit,
    cross_validate,
    picks,
    forecast,
    nightly,
    stream_store,
    stream_files,
    stream_quality,
    stream_latest,
    stream_features,
    stream_forecasts,
    query,
)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``."""
    parser = ArgumentParser(
        "barlab", description="Load, analyze and forecast daily market bars."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option, parameter in list(inspect.signature(command).parameters.items())[
            1:
        ]:
            default = parameter.default
            if default is parameter.empty and option in _DEFAULT_TODAY_OPTIONS:
                default = date.today()
            extra_kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}", **OPTIONS[option], **extra_kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result if it has one."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    result_df = command(get_session(f"barlab {command.__name__}"), **options)
    if result_df is not None:
        result_df.show()
