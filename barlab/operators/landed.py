"""Parsing of per-ticker CSV files whose columns differ from file to file.

Spark's CSV reader binds columns by position, and would silently load a reordered file into the
wrong fields. This module resolves column positions from each file's header instead.
"""

from datetime import date

from pyspark.sql import DataFrame

from barlab.defaults import HISTORY_YEARS
from barlab.functions.formulas import (
    date_or_current_date,
    with_columns,
    project,
    aggregate_by,
)
from barlab.functions.text import read_date, read_price, read_volume
from barlab.operators.listings import get_listed_tickers
from barlab.runtime import repartition_small_input
from barlab.sources import schemas

# Maps each output column to its CSV header name and value parser.
FIELDS = {
    "trade_date": ("Date", read_date),
    "open": ("Open", read_price),
    "high": ("High", read_price),
    "low": ("Low", read_price),
    "close": ("Close", read_price),
    "adj_close": ("Adj Close", read_price),
    "volume": ("Volume", read_volume),
}
REQUIRED_FIELDS = ("trade_date", "open", "high", "low", "close")

_LINE_END = r"r'\r?\n'"


def parse_files(
    files: DataFrame,
    listings: DataFrame,
    as_of: date | None,
    history_years: int = HISTORY_YEARS,
) -> DataFrame:
    """Parse each non-empty data line into a typed row, with any rejection reason in ``fault``.

    The fault is ``malformed`` if the field count differs from the header's, or ``bad_date`` if the
    line is not dated within the last ``history_years``. Each file also gets one row with a null line
    number, whose fault is ``unlisted``, ``empty`` or ``bad_header`` if the whole file is rejected.
    """
    lines = _split_lines(_parse_file_metadata(files, listings))
    parse_exprs = {
        name: parser(f"get(fields, {name}_at)") for name, (_, parser) in FIELDS.items()
    }
    end_date_expr = date_or_current_date(as_of)
    in_date_range = f"trade_date BETWEEN add_months({end_date_expr}, {-12 * history_years:d}) AND {end_date_expr}"
    return project(
        with_columns(lines, **parse_exprs),
        *schemas.column_names(schemas.FILE_ROWS),
        "file_name",
        fault=f"""
            CASE WHEN line_no IS NULL THEN file_fault
                 WHEN size(fields) <> n_fields THEN 'malformed'
                 WHEN {in_date_range} THEN NULL
                 ELSE 'bad_date'
            END""",
        line="IF(line_no > 1 AND size(fields) <> n_fields, array_join(fields, ','), NULL)",
    )


def filter_loadable_rows(parsed: DataFrame) -> DataFrame:
    """Return the data rows that can be loaded. Their prices are typed but not yet validated."""
    loadable = parsed.filter("line_no IS NOT NULL AND fault IS NULL")
    return loadable.selectExpr(*schemas.column_names(schemas.FILE_ROWS))


def get_quarantine_records(parsed: DataFrame) -> DataFrame:
    """Return rejected files and malformed lines for manual review."""
    rejected = parsed.filter(
        "line IS NOT NULL OR (line_no IS NULL AND fault IS NOT NULL)"
    )
    return rejected.selectExpr(*schemas.column_names(schemas.FILE_QUARANTINE))


def to_download_rows(file_rows: DataFrame) -> DataFrame:
    """Rename columns to treat each file as a download, so the same validation and load logic applies."""
    return file_rows.withColumnsRenamed({"file_id": "download_id", "line_no": "row_no"})


def summarize_file_status(parsed: DataFrame) -> DataFrame:
    """Return each file's load status, with line counts for files that were not rejected."""
    count_exprs = {
        "n_lines": "count(line_no)",
        "n_malformed": "count_if(fault = 'malformed')",
        "n_bad_date": "count_if(fault = 'bad_date')",
        "n_rows": "count_if(line_no IS NOT NULL AND fault IS NULL)",
    }
    # Grouping directly by file_name, a join key, would send all files with the same name to one task.
    keyed_rows = with_columns(parsed, file="struct(file_id, file_name)")
    file_stats = aggregate_by(
        keyed_rows,
        ["file"],
        file_fault="max(IF(line_no IS NULL, fault, NULL))",
        **count_exprs,
    )
    return project(
        file_stats,
        "file.*",
        status="coalesce(file_fault, IF(n_rows = 0, 'no_rows', 'loaded'))",
        **{name: f"IF(file_fault IS NULL, {name}, NULL)" for name in count_exprs},
    )


def _parse_file_metadata(files: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each file's ticker, field indexes (-1 if missing) and ``file_fault``."""
    expected_files = project(
        get_listed_tickers(listings),
        *schemas.TICKER_KEY,
        file_name="concat(ticker, '.csv')",
    )
    files_with_ticker = repartition_small_input(files, "file_id").join(
        expected_files, "file_name", "left"
    )
    files_with_header = with_columns(
        files_with_ticker,
        header=f"split(get(split(file_text, {_LINE_END}, 2), 0), ',')",
    )
    index_exprs = {
        f"{name}_at": f"CAST(array_position(header, '{header_name}') AS INT) - 1"
        for name, (header_name, _) in FIELDS.items()
    }
    is_missing_field = " OR ".join(f"{name}_at < 0" for name in REQUIRED_FIELDS)
    return with_columns(
        with_columns(files_with_header, n_fields="size(header)", **index_exprs),
        file_fault=f"""
            CASE WHEN symbol IS NULL THEN 'unlisted'
                 WHEN file_text IS NULL OR file_text = '' THEN 'empty'
                 WHEN {is_missing_field} THEN 'bad_header'
            END""",
    )


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode valid files into one row of fields per line. The header row is the file-level record."""
    metadata_cols = [
        name for name in files.columns if name not in ("file_text", "header")
    ]
    lines_expr = f"split(IF(file_fault IS NULL, file_text, ''), {_LINE_END})"
    exploded = files.selectExpr(
        *metadata_cols,
        f"posexplode(transform({lines_expr}, line -> split(line, ','))) AS (index, fields)",
    )
    non_empty_lines = exploded.filter(
        "index = 0 OR size(fields) > 1 OR fields[0] <> ''"
    )
    return with_columns(non_empty_lines, line_no="IF(index = 0, NULL, index + 1L)")
