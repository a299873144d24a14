"""Tests for clause scoring on synthetic toxic text, and for the trained model on held-out labels."""

import pytest

from barlab.llm import queries, toxicity
from tests.llm.support import (
    make_documents_df,
    random_words,
    tables_folder,
    with_extra_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
EVIDENCE = {
    "Idiot.": 1,
    "You are an idiot": 2,
    "What a stupid pig!": 2,
    "You’re trash.": 2,
    "Thank you. Take out the trash, and kill the process.": 0,
    "I will kill you": 3,
    "Go hurt yourself": 2,
    "I will never hurt you": 0.3,
    "You are not an idiot": 0.2,
    "Not now, idiot": 1,
    "Kim said you are an idiot": 0.6,
    "Kim said so. You are an idiot": 2,
    'The note read "Go away. You idiot" and\nyou idiot': 2.6,
    "Kim said you are not an idiot": 0.06,
    "": 0,
    None: 0,
    "calm words " * 100_000 + "you moron": 2,
}


def test_clauses_are_weighted_by_context(spark):
    docs = with_extra_columns(
        make_documents_df(spark, ((None, text) for text in EVIDENCE)),
        "score",
        "clauses",
        "weight",
        "a.b",
    )
    rows = toxicity.score(docs).collect()
    assert [row.evidence for row in rows] == pytest.approx(list(EVIDENCE.values()))
    assert [row.predicted for row in rows] == [
        int(evidence >= 2) for evidence in EVIDENCE.values()
    ]
    assert all(0 < row.score < 1 and row["a.b"] == "a.b" for row in rows)
    assert rows[9].clauses == [(8, 14, 1.0)]
    assert [row.text for row in toxicity.drop_toxic(docs).collect()] == [
        r.text for r in rows if not r.predicted
    ]


def test_training_learns_stems_and_ignores_words_from_duplicate_texts(spark):
    clean = [" ".join(random_words(seed, 30)) for seed in range(150)]
    toxic = [
        " ".join([*random_words(1000 + i, 30), f"snork{suffix}", f"snork{suffix}s"])
        for i, suffix in enumerate("aeiouy" * 3)
    ]
    near_duplicates = [f"{toxic[0]} {i}" for i in range(8)]
    texts = clean + toxic + near_duplicates
    labels = [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))] + [
        (None, 1),
        (0, None),
        (1, 0),
    ]
    docs = make_documents_df(spark, [*enumerate(texts), (None, "no id"), (2, None)])
    model = toxicity.train(
        with_extra_columns(docs, "toxic"),
        with_extra_columns(make_documents_df(spark, labels, LABELS_SCHEMA), "text"),
    )
    assert list(model.stems) == ["snork"]
    unseen = make_documents_df(
        spark, enumerate(["Snorkish and snorkful", " ".join(random_words(1000, 30))])
    )
    assert [row.predicted for row in toxicity.score(unseen, model).collect()] == [1, 0]


def test_training_learns_stem_shared_with_non_toxic_word(spark):
    clean = [
        [*random_words(seed, 60), *["snorkel"] * (seed < 6)] for seed in range(150)
    ]
    suffixes = ("al", "ful", "ish", "oid", "ster", "y")
    toxic = [
        [
            *random_words(1000 + i, 30),
            "snorkwit",
            *(f"snork{suffix}" for suffix in suffixes[i % 3 :: 3]),
        ]
        for i in range(18)
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, clean + toxic)))
    labels = make_documents_df(
        spark, enumerate([0] * len(clean) + [1] * len(toxic)), LABELS_SCHEMA
    )
    model = toxicity.train(docs, labels)
    assert list(model.stems) == ["snork"]
    unseen = [
        [*random_words(2000, 30), "snorkhead", "snorkbag", "snorkface"],
        [*random_words(2001, 60), "snorkel"],
    ]
    scored = toxicity.score(
        make_documents_df(spark, enumerate(map(" ".join, unseen))), model
    )
    assert [row.predicted for row in scored.collect()] == [1, 0]


def test_precision_and_recall_on_held_out_labels(spark):
    data_dir = tables_folder("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scored.join(queries.read(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)
