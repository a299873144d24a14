"""Change detection: the inserts, updates and deletes needed to sync a keyed table with a source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.operators.joins import skew_aware_join


def find_new_rows(
    source: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in the target."""
    return source.join(target, list(key_cols), "left_anti")


def find_new_bars(
    source: DataFrame, target: DataFrame, by_symbol: bool = False
) -> DataFrame:
    """Return source rows whose symbol and date are not in the target.

    Each symbol's target dates are aggregated into one bitmap per 64 days before the shuffle.
    Set ``by_symbol`` if ``source`` is already partitioned by symbol, to avoid reshuffling it.
    """
    block = "shiftright(unix_date(trade_date), 6)"
    bit = "shiftleft(1L, unix_date(trade_date) & 63)"
    bitmaps = aggregate_by(
        with_columns(target, block=block), ["symbol", "block"], days=f"bit_or({bit})"
    )
    if by_symbol:
        blocks = "map_from_entries(collect_list(struct(block, days)))"
        symbol_bitmaps = aggregate_by(
            bitmaps.filter("block IS NOT NULL"), ["symbol"], blocks=blocks
        )
        joined = with_columns(
            skew_aware_join(source, symbol_bitmaps, ["symbol"], "left"),
            days=f"try_element_at(blocks, {block})",
        )
    else:
        joined = with_columns(source, block=block).join(
            bitmaps, ["symbol", "block"], "left"
        )
    return joined.filter(f"coalesce(days, 0) & {bit} = 0").select(*source.columns)


def detect_changes(
    source: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    delete_others: bool = False,
) -> DataFrame:
    """Return new and modified source rows with their ``change`` type, using null-safe comparison.

    With ``delete_others``, target rows missing from the source are returned as deletes.
    """
    value_struct = (
        f"struct({', '.join(name for name in target.columns if name not in key_cols)})"
    )
    joined = with_columns(source, is_wanted="true").join(
        project(target, *key_cols, held=value_struct),
        list(key_cols),
        "full" if delete_others else "left",
    )
    change_type = f"""
        CASE WHEN is_wanted IS NULL THEN 'delete'
             WHEN held IS NULL THEN 'insert'
             WHEN NOT held <=> {value_struct} THEN 'update'
        END"""
    return project(joined, *target.columns, change=change_type).filter(
        "change IS NOT NULL"
    )
