"""The whole pipeline on a made-up corpus with one case for each stage, and every query on empty tables."""

import hashlib
from functools import partial

import pyarrow.parquet as pq

import corpus_pipeline
from barlab.llm import queries
from tests.llm.support import collect_all, random_words
from tests.support import make_arrow_table

# Beside the usual columns, some with names that the operators use themselves.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "document",
    "node",
    "lines",
    "n_words",
    "token_ids",
)
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS),
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_each_stage_removes_its_own_case_and_nothing_else(spark, tmp_path):
    line = [" ".join(random_words(seed, 80)) for seed in range(8)]
    texts = [
        (1, f"{line[0]}\nYou are a stupid idiot."),
        (2, f"{line[0]}\n{line[1]}"),
        (3, f"{line[2]}\n{line[1]}"),
        (4, f"{line[0]}\n{line[1]}"),
        (5, line[3]),
        (5, line[3]),
        (6, f"{line[3]} more"),
        (7, f"{line[4]} {line[5]}"),
        (8, None),
        (9, ""),
        (None, line[6]),
    ]
    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    folder = write_tables(
        tmp_path, documents=docs, benchmark=[{"item_id": 1, "text": line[5]}]
    )
    kept = {2: f"{line[0]}\n{line[1]}", 3: line[2], 5: line[3], 8: "", None: line[6]}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == len(kept)
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in kept.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in rows} == digests


def test_empty_tables_give_empty_results_with_their_columns(spark, tmp_path):
    folder = write_tables(tmp_path)
    docs = queries.read(spark, folder, "documents")

    def filtering(stage):
        result = stage(spark, docs, folder)
        assert result.dtypes == docs.dtypes
        return result

    others = (
        queries.sharded_documents,
        queries.bpe_round_trip,
        queries.quality_verdicts,
        queries.compressed_tokens,
    )
    jobs = {
        name: partial(filtering, stage) for name, stage in corpus_pipeline.STAGES[:-1]
    }
    jobs |= {query.__name__: partial(query, spark, folder) for query in others}
    assert collect_all(**jobs) == dict.fromkeys(jobs, [])
