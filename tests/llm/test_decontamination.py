"""Tests for benchmark decontamination, using reference SQL and handwritten cases."""

import duckdb
import pyarrow as pa
import pytest

from barlab.llm import queries, queries_sql
from barlab.llm.decontamination import NgramIndex, drop_contaminated, find_contamination
from barlab.llm.words import TokenizedBatch
from tests.llm.support import (
    make_documents_df,
    random_words,
    tables_folder,
    with_extra_columns,
)
from tests.support import assert_same_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = random_words(1, 20)
BENCHMARK = [
    (10, " ".join(QUESTION)),
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[:13])),
    (3, "Ünïcode, short item"),
    (None, "nameless"),
    (4, None),
    (5, "..."),
]
ROWS = [
    (1, f"Before: {', '.join(QUESTION[:14]).upper()}! After."),
    (2, " ".join(QUESTION[:12])),
    (3, " ".join(QUESTION[12:])),
    (4, " ".join(["Ünïcode SHORT\nitem", *random_words(2, 57)])),
    (5, " ".join(["Ünïcode short item", *random_words(2, 55), "ünïcode short item"])),
    (6, None),
    (7, ""),
    (7, ""),
    (None, "nameless"),
    (8, " ".join(random_words(3, 400_000) + QUESTION[5:18])),
]


def test_query_matches_reference_sql(spark):
    data_dir, conn = tables_folder(), duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(queries_sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)


@pytest.mark.parametrize("max_benchmark_bytes", [2**20, 200])
def test_reports_hit_counts_item_ids_and_spans(spark, max_benchmark_bytes):
    docs = with_extra_columns(make_documents_df(spark, ROWS), "n_hit", "item_id", "a.b")
    result_df = find_contamination(
        docs,
        make_documents_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        max_benchmark_bytes=max_benchmark_bytes,
    )
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id or 99)
    assert [
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, r.spans, r.contaminated)
        for r in rows
    ] == [
        (1, 16, 14, ["10", "9"], [(1, 15)], True),
        (2, 12, 0, [], [], False),
        (3, 8, 0, [], [], False),
        (4, 60, 3, ["3"], [(0, 3)], True),
        (5, 61, 3, ["3"], [(0, 3)], False),
        (6, 0, 0, [], [], False),
        (7, 0, 0, [], [], False),
        (7, 0, 0, [], [], False),
        (8, 400_013, 13, ["10"], [(400_000, 400_013)], False),
        (None, 1, 1, [], [(0, 1)], True),
    ]
    assert [rows[i].clean_text for i in (0, 1, 5, 9)] == [
        "Before: ! After.",
        ROWS[1][1],
        None,
        "",
    ]
    assert (rows[0].item_id, rows[0]["a.b"]) == ("item_id", "a.b")


def test_drop_contaminated_preserves_clean_rows(spark):
    docs = with_extra_columns(make_documents_df(spark, ROWS[:6]), "contaminated", "row")
    clean_df = drop_contaminated(
        docs, make_documents_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    assert list(map(tuple, clean_df.collect())) == [
        (*ROWS[i], "contaminated", "row") for i in (1, 2, 4, 5)
    ]
    assert (
        drop_contaminated(
            docs, make_documents_df(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == docs.collect()
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        TokenizedBatch,
        "hashes",
        lambda batch, original=TokenizedBatch.hashes: original(batch) * 0,
    )
    index = NgramIndex(["1", "2"], pa.chunked_array([["red fish", "blue fish"]]), 13)
    assert list(index.hits(TokenizedBatch(pa.array(["one fish, blue fish"])))) == [
        (0, 2, 4, {"2"})
    ]
