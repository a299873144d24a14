"""Tests for quality metrics, compared with brute force, and for each quality rule in isolation."""

import random
import re
from collections import Counter

import pytest

from barlab.llm import queries
from barlab.llm.quality import COUNT_COLUMNS, Rule, apply_rules
from tests.llm.support import (
    make_documents_df,
    random_words,
    tables_folder,
    with_extra_columns,
)

LANGUAGE_DOCUMENTS_SCHEMA = "doc_id string, text string, lang string"


def brute_force(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = list(zip(*(words[i:] for i in range(5))))
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    parts = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "😀#",
        "\t\v\f\r",
        "\n",
        "\u00a0",
        "\u0085",
        "<é> ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(70))) for _ in range(300)]
    texts += [
        None,
        "",
        "",
        " \n ",
        " ".join(random_words(1, 60_000) * 2),
        "x " * 100_000,
    ]
    docs = with_extra_columns(
        make_documents_df(spark, ((None, text) for text in texts)),
        "words",
        "counts",
        "at",
        "n_words",
        "a.b",
    )
    result_df = apply_rules(docs)
    assert [
        tuple(row[name] for name in COUNT_COLUMNS) for row in result_df.collect()
    ] == list(map(brute_force, texts))
    assert {"words", "counts", "at", "a.b"} <= set(result_df.columns)
    assert not re.search(
        "Exchange|Python|UDF", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_each_rule_rejects_only_its_target_case(spark):
    lines = [f"the {' '.join(random_words(seed, 9))}" for seed in range(6)]
    cases = {
        "": "\n".join(lines),
        "too_short": "only nine words are not quite enough for us",
        "word_length": " ".join(word * 6 for word in random_words(1, 20)),
        "symbols": " ## ".join(lines),
        "shouting": "\n".join(lines).upper(),
        "no_stop_words": " ".join(random_words(1, 60)),
        "repeated_words": " ".join(lines + lines[:1]),
        "repeated_lines": "\nok\nok\n".join(lines),
        "bullets": "\n".join(f"- {line}" for line in lines),
        "ellipses": "...\n".join(lines),
    }
    result_df = apply_rules(
        make_documents_df(
            spark, ((*case, "en") for case in cases.items()), LANGUAGE_DOCUMENTS_SCHEMA
        )
    )
    assert [(",".join(row.failed_rules), row.kept) for row in result_df.collect()] == [
        (rule, not rule) for rule in cases
    ]


def test_stop_word_rule_applies_only_to_supported_languages(spark):
    rows = [
        (None, " ".join(random_words(1, 60)), language)
        for language in ("de", "fi", None)
    ]
    assert [
        row.kept
        for row in apply_rules(
            make_documents_df(spark, rows, LANGUAGE_DOCUMENTS_SCHEMA)
        ).collect()
    ] == [False, True, True]


def test_custom_rules_use_inclusive_bounds_and_reject_unknown_metrics(spark):
    docs = make_documents_df(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    result_df = apply_rules(docs, [Rule("size", "n_words", 2, 3)])
    assert [row.kept for row in result_df.collect()] == [False, True, True, False]
    with pytest.raises(ValueError):
        apply_rules(docs, [Rule("size", "n_pages", 1)])


def test_quality_filter_accuracy_on_labeled_data(spark):
    data_dir = tables_folder("sf0.01")
    labeled_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.95
