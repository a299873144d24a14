"""Tests for line deduplication and the suffix array, compared with brute-force implementations."""

import os
import random

import pytest

from barlab.llm import line_dedup, suffix_array
from tests.llm.support import collect_all, make_documents_df, with_extra_columns

LONG_LINE = "this line has more than fifty characters, and so is a run by itself"
OTHER_LONG_LINE = "another line that is long enough to count without any neighbours"


def brute_force_dedup(texts: list[str], min_chars: int) -> list[str]:
    """Deduplicate by comparing every run of non-blank lines with all runs that start earlier."""
    seen, cleaned = set(), []
    for text in texts:
        lines = text.split("\n")
        non_blank = [
            (i, key)
            for i, line in enumerate(lines)
            if (key := line.replace("\r", "").strip(" "))
        ]
        duplicates = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(key for _, key in non_blank[start:end])
                if run in seen and sum(map(len, run)) >= min_chars:
                    duplicates.update(range(start, end))
                seen.add(run)
        removed_lines = {non_blank[i][0] for i in duplicates}
        removed_lines.update(
            *(
                range(non_blank[i][0], non_blank[i + 1][0])
                for i in duplicates
                if i + 1 in duplicates
            )
        )
        cleaned.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_lines)
        )
    return cleaned


def random_texts() -> list[str]:
    rng = random.Random(1)
    lines = ["a", "bb", " bb\r", "ccc", "dddddd", "eeeeeeeee", "", "é"]
    texts = [
        "\n".join(
            rng.choice([*lines, f"once {doc_id} {i}"])
            for i in range(rng.randint(1, 14))
        )
        for doc_id in range(250)
    ]
    growing_log = [
        "\n".join(f"e{entry}" for entry in range(size)) for size in range(1, 14)
    ]
    return [*texts, *texts[:20], *growing_log, "a\n" * 15, "a\nbb\n" * 7]


EDGE_CASE_ROWS = [
    (1, f"title\n{LONG_LINE}\n}}"),
    (2, f"own words\n\n{LONG_LINE}\n\n}}\n\nmore words"),
    (3, f"}}\n{OTHER_LONG_LINE}\nbetween\n{OTHER_LONG_LINE}"),
    (4, LONG_LINE),
    (4, LONG_LINE),
    (5, None),
    (6, ""),
    (7, "x" * 60),
    (7, "x" * 60),
    (None, f"{OTHER_LONG_LINE}\nnameless"),
    (8, "\n".join(f"entry {i} of a very long text" for i in range(20_000))),
    (9, "\n".join(f"entry {i} of a very long text" for i in range(20_001))),
]
SEQUENCES = [[1, 2, 1, 2, 1], [2, 1, 2], [0] * 9, [0] * 6 + [1], [5], [1, 2, 1, 2, 1]]


@pytest.fixture(scope="module")
def results(spark):
    edge_cases_df = with_extra_columns(
        make_documents_df(spark, EDGE_CASE_ROWS),
        "lines",
        "document",
        "n_removed_lines",
        "a.b",
    )
    symbols = [
        (seq_id, 100 * seq_id + i, symbol)
        for seq_id, seq in enumerate(SEQUENCES)
        for i, symbol in enumerate(seq)
    ]
    return collect_all(
        random=lambda: line_dedup.dedup_lines(
            make_documents_df(spark, enumerate(random_texts())), 8
        ).sort("doc_id"),
        odd=lambda: line_dedup.dedup_lines(edge_cases_df),
        array=lambda: suffix_array.build_suffix_array(
            make_documents_df(
                spark, symbols, "sequence long, position long, symbol long"
            )
        ),
    )


def test_dedup_matches_brute_force(results):
    assert [row.text for row in results["random"]] == brute_force_dedup(
        random_texts(), 8
    )


def test_suffix_array_is_sorted_with_correct_lcp_lengths(results):
    first_positions = {}
    for seq_id, seq in enumerate(SEQUENCES):
        for i in range(len(seq)):
            first_positions.setdefault(tuple(seq[i:]), 100 * seq_id + i)
    suffixes = sorted(first_positions)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([(), *suffixes], suffixes)
    ]
    expected = [
        (rank, first_positions[suffix], lcp_lengths[rank])
        for rank, suffix in enumerate(suffixes)
    ]
    assert sorted(map(tuple, results["array"])) == expected


def test_removes_short_lines_only_within_duplicate_runs(results):
    rows = {row.doc_id: row for row in results["odd"]}
    assert rows[1].text == EDGE_CASE_ROWS[0][1]
    assert rows[2].text == "own words\n\n\nmore words"
    assert (rows[2].removed_runs, rows[2].n_removed_lines) == ([(2, 4)], 2)
    assert rows[3].text == f"}}\n{OTHER_LONG_LINE}\nbetween"


def test_handles_nulls_duplicate_rows_and_extra_columns(results):
    texts = [
        (row.doc_id, row.text)
        for row in results["odd"]
        if row.doc_id in (None, 4, 5, 6, 7)
    ]
    expected = [
        (4, ""),
        (4, ""),
        (5, None),
        (6, ""),
        (7, "x" * 60),
        (7, "x" * 60),
        (None, "nameless"),
    ]
    assert sorted(texts, key=str) == expected
    assert {(row.lines, row.document, row["a.b"]) for row in results["odd"]} == {
        ("lines", "document", "a.b")
    }


def test_removes_long_duplicate_as_single_run(results):
    (duplicate,) = (row for row in results["odd"] if row.doc_id == 9)
    assert (duplicate.text, duplicate.removed_runs) == (
        "entry 20000 of a very long text",
        [(0, 19_999)],
    )
