"""SQL expressions for technical indicators and the 32 model features."""

from barlab.defaults import LONG_WINDOWS, MA_WINDOWS, SHORT_WINDOWS

MA_COLUMNS = tuple(f"ma_{window}" for window in MA_WINDOWS)
# The close and its moving averages, plotted in charts and used for return and acceleration features.
SERIES_COLUMNS = ("close", *MA_COLUMNS)


def lag_column_name(series: str, lag: int) -> str:
    """Return the column name for ``series`` lagged by ``lag`` bars."""
    return f"{series}_back{lag}" if lag else series


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def saturating_subtract(a: str, b: str) -> str:
    """Subtract two 64-bit integers, clamping to the BIGINT range on overflow."""
    clamped = (
        f"CASE WHEN {a} > {b} THEN {2**63 - 1}L WHEN {a} < {b} THEN {-(2**63)}L END"
    )
    return f"coalesce(try_subtract({a}, {b}), {clamped})"


def relative_change(current: str, previous: str) -> str:
    """Compute the signed fractional change, or null if ``previous`` is null or 0."""
    return f"(try_divide({current}, {previous}) - 1)"


def one_bar_return(series: str, lag: int = 0) -> str:
    """Compute the one-bar return of ``series`` at the given lag, or 0 if the previous value is 0."""
    current = lag_column_name(series, lag)
    previous = lag_column_name(series, lag + 1)
    return f"(coalesce(try_divide({current}, {previous}), 1D) - 1)"


def acceleration(series: str) -> str:
    """Compute the latest one-bar return minus the previous one."""
    return f"{one_bar_return(series)} - {one_bar_return(series, 1)}"


def exceeds_with_tolerance(left: str, right: str) -> str:
    """Check ``left > right``, ignoring floating-point error in the averages of a constant price."""
    return f"({left} - {right} > 1e-12D * abs({right}))"


def rounded_sort_key(value: str) -> str:
    """Build a sort key with nine-decimal precision so floating-point error does not break ties."""
    return f"(rint({value} * 1e9D) + 0D)"


def sample_stddev(a: str, b: str, c: str) -> str:
    """Compute the sample standard deviation of three values, giving exactly 0 when they are equal."""
    sum_squared_diffs = " + ".join(
        f"({x} - {y}) * ({x} - {y})" for x, y in ((a, b), (a, c), (b, c))
    )
    return f"sqrt(({sum_squared_diffs}) / 6)"


def ma_index(short_ma: str, long_ma: str) -> str:
    """Compute the absolute difference between two moving averages, weighted by their sum."""
    return f"abs({short_ma} - {long_ma}) * ({short_ma} + {long_ma})"


TREND_FLAGS = {
    "ma_5_gt_ma_10": exceeds_with_tolerance("ma_5", "ma_10"),
    "ma_5_gt_ma_20": exceeds_with_tolerance("ma_5", "ma_20"),
    "ma_10_gt_ma_20": exceeds_with_tolerance("ma_10", "ma_20"),
    "close_gt_ma_120": exceeds_with_tolerance("close", "ma_120"),
}
# Bullish alignment: all trend flags are true.
IS_TREND_ALIGNED = " AND ".join(TREND_FLAGS.values())

_SHORT_MA_COLUMNS = [f"ma_{window}" for window in SHORT_WINDOWS]
_LONG_MA_COLUMNS = [f"ma_{window}" for window in LONG_WINDOWS]
_SHORT_SPREAD = safe_divide(sample_stddev(*_SHORT_MA_COLUMNS), "close")
_LONG_SPREAD = safe_divide(sample_stddev(*_LONG_MA_COLUMNS), "close")

# SQL expression for each feature, evaluated over a lookback summary (see barlab.operators.lookback).
FEATURE_EXPRS = {
    "close": "close",
    "volume": "volume",
    "avg_volume_20": "avg_volume_20",
    "rel_volume": safe_divide("volume", "avg_volume_20"),
    **{f"{series}_ret": one_bar_return(series) for series in SERIES_COLUMNS},
    "volume_change": saturating_subtract("volume", "volume_back1"),
    **{f"{series}_acc": acceleration(series) for series in (*MA_COLUMNS, "close")},
    **{flag: f"CAST({condition} AS INT)" for flag, condition in TREND_FLAGS.items()},
    "drawdown": safe_divide("max_close - close", "max_close"),
    "ma_std_short": _SHORT_SPREAD,
    "ma_std_long": _LONG_SPREAD,
    "ma_std_gap": f"{_SHORT_SPREAD} - {_LONG_SPREAD}",
    "ma_gap": safe_divide(
        f"({' + '.join(_SHORT_MA_COLUMNS)}) / 3 - ({' + '.join(_LONG_MA_COLUMNS)}) / 3",
        "close",
    ),
    "max_close_20": "max_close_20",
    "min_close_20": "min_close_20",
    "stochastic_position": safe_divide(
        "close - min_close_20", "max_close_20 - min_close_20"
    ),
    "bias_ratio": safe_divide("close - ma_20", "ma_20"),
}
FEATURES = tuple(FEATURE_EXPRS)
