"""Build the suffix array and longest common prefix (LCP) array of many sequences by distributed prefix doubling.

After pass ``k``, each suffix has a lexicographic *name*: an integer that sorts like its first ``2**k``
symbols. The next pass pairs that name with the name of the suffix ``2**k`` positions later and sorts the
pairs (Manber and Myers, 1993). Only distinct pairs are sorted, so a frequent prefix costs no more than a
rare one. A sequence drops out of the loop once none of its suffixes ties with a different suffix.
"""

from functools import reduce

from pyspark.sql import DataFrame

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.llm.tables import materialize, with_row_index, with_ordered_id

_END_SENTINEL = -1
_REVERSE_WINDOW = "PARTITION BY sequence ORDER BY position DESC"


def build_suffix_array(symbols_df: DataFrame) -> DataFrame:
    """Return one row per distinct suffix: its zero-based ``rank``, its ``lcp`` with the previous entry, and
    its lowest start ``position``. Suffixes do not cross sequence boundaries.

    Each row of ``symbols_df`` has a ``sequence`` id, a non-negative ``symbol``, and a ``position`` that is
    globally unique and increasing within the sequence.
    """
    suffixes_df, level_dfs = _run_prefix_doubling(symbols_df)
    ranked_df = with_row_index(
        aggregate_by(suffixes_df, ["path"], position="min(position)"), "rank", "path"
    )
    entries_df = ranked_df.join(_compute_lcp(ranked_df, level_dfs), "rank", "left")
    return project(entries_df, "rank", "position", lcp="coalesce(lcp, 0)")


def _run_prefix_doubling(symbols_df: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each position's ``path`` (names assigned while tied) and each pass's name-to-(head, tail) table."""
    # Identical suffixes always tie. Fingerprint the whole suffix to detect when only those ties remain.
    with_length_df = with_columns(
        symbols_df, length=f"row_number() OVER ({_REVERSE_WINDOW})"
    )
    fingerprint = f"bit_xor(xxhash64(symbol, length)) OVER ({_REVERSE_WINDOW})"
    state_df = project(
        with_length_df,
        "sequence",
        "position",
        fingerprint=fingerprint,
        name="symbol",
        path="array(symbol)",
        tied="true",
    )
    finished_dfs, level_dfs = [], []
    while True:
        head_tail_df = project(
            state_df,
            "sequence",
            "position",
            "fingerprint",
            "path",
            was_tied="tied",
            head="name",
            tail=f"lag(name, {2 ** len(level_dfs)}, {_END_SENTINEL}) OVER ({_REVERSE_WINDOW})",
            live="any(tied) OVER (PARTITION BY sequence)",
        )
        head_tail_df = materialize(head_tail_df, "suffixes")
        finished_dfs.append(head_tail_df.filter("NOT live"))
        active_df = head_tail_df.filter("live")
        pairs_df = aggregate_by(
            active_df, ["head", "tail"], tied="min(fingerprint) != max(fingerprint)"
        )
        level_dfs.append(with_ordered_id(pairs_df, "name", "head", "tail"))
        state_df = with_columns(
            active_df.join(level_dfs[-1], ["head", "tail"]),
            path="IF(was_tied, path || array(name), path)",
        )
        if level_dfs[-1].filter("tied").isEmpty():
            path_dfs = (
                df.select("position", "path") for df in [*finished_dfs, state_df]
            )
            return reduce(DataFrame.union, path_dfs), level_dfs


def _compute_lcp(ranked_df: DataFrame, level_dfs: list[DataFrame]) -> DataFrame:
    """Compute the ``lcp`` for each ``rank`` whose suffix starts with the same symbol as its predecessor.

    Start at the pass where two adjacent suffixes first received different names. Expanding those names
    into their heads and tails, one pass at a time, recovers the common prefix length bit by bit.
    """
    previous_df = project(ranked_df, rank="rank + 1", other_path="path")
    adjacent_df = ranked_df.join(previous_df, "rank").filter("path[0] = other_path[0]")
    level = "int(array_position(zip_with(path, other_path, (own, other) -> own = other), false)) - 1"
    mismatches_df = project(
        with_columns(adjacent_df, level=level),
        "rank",
        "level",
        own="path[level]",
        other="other_path[level]",
    )
    mismatches_df = materialize(with_columns(mismatches_df, lcp="0L"), "neighbours")

    pairs_df = mismatches_df.filter("false")
    for level, names_df in reversed(list(enumerate(level_dfs, 1))):
        pairs_df = pairs_df.unionByName(mismatches_df.filter(f"level = {level}"))
        for side in ("own", "other"):
            aliases = {side: "name", f"{side}_head": "head", f"{side}_tail": "tail"}
            pairs_df = pairs_df.join(project(names_df, **aliases), side, "left")
        # The end sentinel has no head or tail, so the LCP stops growing once either suffix reaches it.
        pairs_df = project(
            pairs_df,
            "rank",
            "level",
            own="IF(own_head = other_head, own_tail, own_head)",
            other="IF(own_head = other_head, other_tail, other_head)",
            lcp=f"lcp + IF(own_head = other_head, {2 ** (level - 1)}, 0)",
        )
    return pairs_df.select("rank", "lcp")


def find_lcp_intervals(entries_df: DataFrame) -> DataFrame:
    """Return the LCP intervals at the requested depths, one (``depth``, ``range``, ``rank``) row per member.

    An interval is a maximal range of two or more entries that share their first ``depth`` symbols. Each row
    of ``entries_df`` requests one ``depth`` for one entry; all entries sharing that prefix must request it too.
    """
    # Gaps and islands: entries that continue an interval have consecutive ranks, so rank minus row index is constant.
    continuations_df = with_row_index(
        entries_df.filter("lcp >= depth").select("depth", "rank"),
        "serial",
        "depth",
        "rank",
    )
    members_df = project(
        continuations_df,
        "depth",
        range="rank - serial",
        rank="explode(array(rank - 1, rank))",
    )
    return members_df.distinct()
