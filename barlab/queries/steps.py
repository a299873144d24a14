"""Intermediate steps of the larger jobs, exposed for debugging and tracing results.

Feature queries include their input columns, and validation queries return the rows that fail the rule.
"""

from pyspark.sql import DataFrame, SparkSession

from barlab.defaults import RECENT_BARS
from barlab.functions import prices
from barlab.functions.formulas import project
from barlab.functions.indicators import (
    MA_COLUMNS,
    FEATURE_EXPRS,
    SERIES_COLUMNS,
    TREND_FLAGS,
)
from barlab.models.factors import as_doubles
from barlab.models.forecasts import CLOSE_MODEL, CLOSE_REGRESSORS
from barlab.operators import features, history, validation
from barlab.operators.audit import get_rejects_with_payload
from barlab.operators.averages import with_moving_averages
from barlab.operators.labels import build_labelled_set, build_traded_snapshots
from barlab.operators.lookback import summarize_dates, compute_year_highs
from barlab.plans import load
from barlab.plans.analysis import HoldOutStudy
from barlab.queries.common import (
    AS_OF,
    PREDICTION_DATE,
    downloads,
    read,
    create_temp_store,
)
from barlab.runtime import cached
from barlab.sources.schemas import AUDIT_KEY
from barlab.sources.store import read_bars


def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize raw bars for validation, replacing NaN with null."""
    return validation.conform(read(spark, folder, "raw_bars"))


def drop_future_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Drop conformed bars with a null or future trade date."""
    return validation.drop_future_rows(conform_bars(spark, folder), AS_OF)


def missing_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct rows with a missing price."""
    return drop_future_bars(spark, folder).filter(prices.HAS_MISSING_PRICE).distinct()


def positive_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct complete rows with a non-positive price."""
    return (
        _read_complete_rows(spark, folder)
        .filter(prices.HAS_NON_POSITIVE_PRICE)
        .distinct()
    )


def ohlc_envelope_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct complete rows whose open or close is outside the low-high range."""
    return (
        _read_complete_rows(spark, folder)
        .filter(prices.HAS_INCONSISTENT_OHLC)
        .distinct()
    )


def price_jump_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows rejected for a close price jump, including the jump size."""
    validated = validation.validate(read(spark, folder, "raw_bars"), AS_OF)
    return validated.filter("reason = 'price_jump'").drop("reason")


def combine_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Return a load's candidate bars, deduplicated by symbol and date across both markets."""
    return validation.choose_bars(_validate_listed_rows(spark, folder))


def audit_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Return a load's candidate audit log entries."""
    entries = get_rejects_with_payload(
        load.first_outcomes(_validate_listed_rows(spark, folder))
    )
    return entries.select(*AUDIT_KEY, "raw_data")


def append_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bars a load inserts into the existing table: later dates, backfilled gaps and new symbols."""
    store = create_temp_store(spark).adopt(read_bars(spark, folder))
    base_version = store.bars.version()
    with cached(load.first_outcomes(_validate_listed_rows(spark, folder))) as outcomes:
        load.append_bars(store, outcomes)
    return store.bars.changes_since(base_version).drop("change")


def scan_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full bar table, with typed dates and string symbols."""
    return read_bars(spark, folder)


def distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct symbols in the bar table."""
    return history.get_distinct_symbols(read_bars(spark, folder))


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Add a single moving average, covering about one month, to every bar."""
    return with_moving_averages(read_bars(spark, folder), [RECENT_BARS])


def recent_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's second and third most recent bars, used to compute its prior return."""
    return history.latest_bars(read_bars(spark, folder), take=2, skip=1)


def prior_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute returns from the third to the second most recent bar, for symbols that have both."""
    returns = features.latest_returns(read_bars(spark, folder))
    return returns.select(
        "symbol", *(f"{series}_prior_ret" for series in SERIES_COLUMNS)
    ).dropna()


def attach_symbol_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest bar in the lookback window, with the statistics its features use."""
    summaries = summarize_dates(read_bars(spark, folder), [PREDICTION_DATE])
    stat_columns = ("max_close", "avg_volume_20", "max_close_20", "min_close_20")
    return summaries.select("symbol", "last_date", "close", "volume", *stat_columns)


def year_high(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's highest close in the lookback window."""
    return compute_year_highs(read_bars(spark, folder), PREDICTION_DATE)


def avg_volume_20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average volume of the last 20 bars in the lookback window."""
    return attach_symbol_stats(spark, folder).select("symbol", "avg_volume_20")


def close_range_20(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest and lowest close of the last 20 bars in the lookback window."""
    return attach_symbol_stats(spark, folder).select(
        "symbol", "max_close_20", "min_close_20"
    )


def volume_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the signed change in volume between the last two bars."""
    return _select_features_with_inputs(
        spark, folder, ["volume", "volume_back1"], ["volume_change"]
    )


def relative_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of the latest volume to its 20-bar average."""
    return _select_features_with_inputs(
        spark, folder, ["volume", "avg_volume_20"], ["rel_volume"]
    )


def return_acceleration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest return and its change from the prior return, for the close and each moving average."""
    return _select_features_with_inputs(
        spark,
        folder,
        [],
        [f"{x}_{suffix}" for x in SERIES_COLUMNS for suffix in ("ret", "acc")],
    )


def trend_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four flags for bullish alignment of the close and its moving averages."""
    return _select_features_with_inputs(
        spark, folder, list(SERIES_COLUMNS), list(TREND_FLAGS)
    )


def drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drawdown from the highest close in the lookback window."""
    return _select_features_with_inputs(
        spark, folder, ["close", "max_close"], ["drawdown"]
    )


def ma_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dispersion within the short and long moving average groups, relative to the close."""
    return _select_features_with_inputs(
        spark, folder, list(MA_COLUMNS), ["ma_std_short", "ma_std_long", "ma_std_gap"]
    )


def ma_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spread of the short moving averages over the long ones, relative to the close."""
    return _select_features_with_inputs(spark, folder, list(SERIES_COLUMNS), ["ma_gap"])


def stochastic_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the position of the close within the range of the last 20 closes."""
    return _select_features_with_inputs(
        spark,
        folder,
        ["close", "min_close_20", "max_close_20"],
        ["stochastic_position"],
    )


def bias_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the relative deviation of the close from its 20-bar moving average."""
    return _select_features_with_inputs(
        spark, folder, ["close", "ma_20"], ["bias_ratio"]
    )


def label_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the close model's label: the close on the prediction date, if available."""
    return _load_labelled_set(spark, folder).select("symbol", "close", "label_exact")


def label_asof_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest close on or before the prediction date, with no staleness limit."""
    return _load_labelled_set(spark, folder).select(
        "symbol", "label_date", "label_close"
    )


def label_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return model's label: the return from the snapshot close to the as-of close."""
    return _load_labelled_set(spark, folder).select(
        "symbol", "close", "label_close", "label_return"
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train/test assignment of each symbol in the snapshot."""
    return _load_labelled_set(spark, folder).select("symbol", "is_test")


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the close model's regressors and label, cast to double for fitting."""
    snapshots = build_traded_snapshots(read_bars(spark, folder), [PREDICTION_DATE])
    return snapshots.selectExpr(
        "symbol", *as_doubles([*CLOSE_REGRESSORS, "label_exact"])
    )


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the close model's prediction and the actual close for both training and test symbols."""
    study = HoldOutStudy.run(read_bars(spark, folder), PREDICTION_DATE)
    predictions = study.models[CLOSE_MODEL].predict(study.labelled)
    return predictions.select("symbol", "is_test", "label_exact", "prediction")


def _read_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    return drop_future_bars(spark, folder).filter(f"NOT ({prices.HAS_MISSING_PRICE})")


def _validate_listed_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw_bars, listings, as_of = downloads(spark, folder)
    return validation.validate(raw_bars, as_of, listings)


def _load_labelled_set(spark: SparkSession, folder: str) -> DataFrame:
    return build_labelled_set(read_bars(spark, folder), PREDICTION_DATE)


def _select_features_with_inputs(
    spark: SparkSession, folder: str, inputs: list[str], names: list[str]
) -> DataFrame:
    summaries = summarize_dates(read_bars(spark, folder), [PREDICTION_DATE])
    feature_exprs = {name: FEATURE_EXPRS[name] for name in names}
    return project(
        summaries.filter(features.IS_ELIGIBLE), "symbol", *inputs, **feature_exprs
    )
