"""Line-level deduplication: remove later occurrences of repeated line runs using a suffix array over line ids.

A repeated run cannot contain a unique line, so the array is built over *segments*: contiguous parts of
a document in which every line also occurs elsewhere. Suffixes that start with the same run then
form an LCP interval, whose earliest member is the original. Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.llm import suffix_array
from barlab.llm.columns import (
    TEXT_OR_EMPTY,
    let,
    named_struct,
    temp_column_name,
    with_isolated_struct_fields,
)
from barlab.llm.tables import (
    DOCUMENT_KEY,
    join_document_results,
    broadcast_if_small,
    materialize,
    with_ordered_id,
)
from barlab.operators.joins import skew_aware_join

MIN_CHARS = 50

_SEGMENT_WINDOW = "PARTITION BY document, gaps"


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove from ``text`` every run of lines with at least ``min_chars`` characters and an earlier occurrence.

    An occurrence is earlier if it starts in a document with a lower ``doc_id``, or earlier in the same one.
    A single long line counts as a run, while a short one like ``}`` is only removed as part of a longer
    duplicate. The first occurrence of a line is always kept. Comparison ignores carriage returns and
    surrounding spaces. Blank lines neither count toward nor break a run, and are only removed inside one.

    Adds ``removed_runs``, the maximal removed runs as zero-based ``first_line`` and ``last_line``, and
    ``n_removed_lines``; input columns with these names are overwritten. Null and empty texts are unchanged,
    and a text with all lines removed becomes empty. Null ids sort last, and ties are broken by a hash
    of the text. Rows with the same id and text are treated as one document and get the same result.
    """
    repeated_lines = _find_repeated_lines(docs, min_chars)
    runs = materialize(
        _find_maximal_runs(repeated_lines, _compute_duplicate_lengths(repeated_lines)),
        "line-runs",
    )
    n_runs = runs.selectExpr("coalesce(sum(size(runs)), 0)").first()[0]
    removals_col = temp_column_name()
    joined = join_document_results(docs, broadcast_if_small(runs, n_runs), removals_col)
    result_expr = named_struct(
        text=f"IF({removals_col} IS NULL, text, {_remove_line_runs(f'{removals_col}.runs')})",
        removed_runs=f"coalesce({removals_col}.runs, array())",
        n_removed_lines=f"coalesce({removals_col}.n_lines, 0)",
    )
    return with_isolated_struct_fields(joined, result_expr, "text", removals_col).drop(
        removals_col
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Apply ``dedup_lines`` without adding columns, and drop rows that become blank as a result."""
    deduped = dedup_lines(
        docs.selectExpr("doc_id", "text", "struct(*) AS row"), min_chars
    )
    retained = deduped.filter(r"n_removed_lines = 0 OR text RLIKE '\\S'")
    return retained.select(
        retained.row.withField("text", retained.text).alias("row")
    ).select("row.*")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its index among non-blank lines, line number, length and 128-bit hash."""
    line_struct = named_struct(
        line_no="at",
        chars="length(line)",
        high="xxhash64(line)",
        low="xxhash64(1, line)",
    )
    trimmed_expr = rf"transform(split(replace({TEXT_OR_EMPTY}, '\r', ''), '\n'), line -> trim(line))"
    lines_expr = f"filter(transform({trimmed_expr}, (line, at) -> {line_struct}), line -> line.chars > 0)"
    documents = project(
        docs.select("doc_id", "text"), document=DOCUMENT_KEY, lines=lines_expr
    ).distinct()
    # posexplode_outer stops Spark from recomputing the lines for a filter pushed below the shuffle.
    exploded = documents.selectExpr(
        "document", "posexplode_outer(lines) AS (place, line)"
    ).filter("place >= 0")
    return materialize(exploded.select("document", "place", "line.*"), "lines")


def _find_repeated_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the lines that occur more than once as suffix array input, with the range of depths to search.

    ``shortest`` is the number of lines needed to reach ``min_chars`` starting from this line, or null if its
    segment ends first. A run of more than ``longest`` lines would qualify even without this line.
    """
    lines = _explode_lines(docs)
    counts = lines.groupBy("high", "low").count().filter("count > 1")
    ids = materialize(
        project(counts, "high", "low", symbol="monotonically_increasing_id()"),
        "line-ids",
    )
    repeated = with_ordered_id(
        lines.join(ids, ["high", "low"]).drop("high", "low"),
        "position",
        "document",
        "place",
    )
    doc_window = "PARTITION BY document ORDER BY place"
    running_totals = with_columns(
        repeated,
        gaps=f"place - row_number() OVER ({doc_window})",
        chars_to=f"sum(chars) OVER ({doc_window})",
    )
    range_frame = f"RANGE BETWEEN CURRENT ROW AND {max(min_chars, 1) - 1:d} FOLLOWING"
    has_min_chars = (
        f"max(chars_to) OVER ({_SEGMENT_WINDOW}) - chars_to + chars >= {min_chars:d}"
    )
    suffix_input = project(
        running_totals,
        "document",
        "place",
        "line_no",
        "position",
        "symbol",
        sequence=f"min(position) OVER ({_SEGMENT_WINDOW})",
        remaining=f"max(place) OVER ({_SEGMENT_WINDOW}) - place + 1",
        shortest=f"IF({has_min_chars}, count(*) OVER ({_SEGMENT_WINDOW} ORDER BY chars_to - chars {range_frame}), NULL)",
        longest=f"count(*) OVER ({_SEGMENT_WINDOW} ORDER BY chars_to {range_frame})",
    )
    return materialize(suffix_input, "repeated-lines")


def _compute_duplicate_lengths(repeated_lines: DataFrame) -> DataFrame:
    """Return the duplicated prefix length in lines (``copied``) for the first ``position`` of each distinct suffix.

    This is the maximum searched depth at which the suffix's LCP interval has an earlier member, or 0 if none does.
    """
    entries = suffix_array.build_suffix_array(repeated_lines)
    entries = materialize(
        entries.join(
            repeated_lines.select("position", "shortest", "longest"), "position"
        ),
        "entries",
    )
    depths = with_columns(
        entries, depth="explode(sequence(shortest, greatest(shortest, longest)))"
    )
    members = suffix_array.find_lcp_intervals(depths).join(
        entries.select("rank", "position"), "rank"
    )
    originals = aggregate_by(members, ["depth", "range"], original="min(position)")
    duplicates = skew_aware_join(members, originals, ["depth", "range"]).filter(
        "position > original"
    )
    lengths = duplicates.select("position", "depth").union(
        entries.selectExpr("position", "0")
    )
    return aggregate_by(lengths, ["position"], copied="max(depth)")


def _find_maximal_runs(repeated_lines: DataFrame, dup_lengths: DataFrame) -> DataFrame:
    """Return the sorted ``runs`` to remove and their total line count for each affected document."""
    # Every later occurrence of a suffix is a duplicate through the end of its segment.
    end_expr = "place + coalesce(copied, IF(shortest IS NULL, 0, remaining))"
    doc_window = "OVER (PARTITION BY document ORDER BY place)"
    coverage = with_columns(
        repeated_lines.join(dup_lengths, "position", "left"),
        reach=f"max({end_expr}) {doc_window}",
    )
    removed = with_columns(
        coverage.filter("reach > place"), run=f"place - row_number() {doc_window}"
    )
    runs = aggregate_by(
        removed,
        ["document", "run"],
        first_line="min(line_no)",
        last_line="max(line_no)",
        n="count(*)",
    )
    sorted_runs_expr = "sort_array(collect_list(struct(first_line, last_line)))"
    return aggregate_by(runs, ["document"], runs=sorted_runs_expr, n_lines="sum(n)")


def _remove_line_runs(runs: str) -> str:
    """Return SQL for ``text`` with the line ranges in ``runs`` removed."""
    return let(
        r"array_join(flatten(zip_with(starts, stops, (start, stop) -> slice(lines, start + 1, stop - start))), '\n')",
        lines=r"split(text, '\n')",
        starts=f"array(0) || transform({runs}, run -> run.last_line + 1)",
        stops=f"{runs}.first_line || array(size(lines))",
    )
