"""Tests for secret scanning. All credentials are fake, either randomly generated or handwritten."""

import random
from string import ascii_letters, digits

import pytest

from barlab.llm import secret_scan
from barlab.llm.forest import Forest
from tests.llm.support import make_documents_df, random_words, with_extra_columns

FILES_SCHEMA = "doc_id bigint, text string, source string"


def made_up_file(number: int) -> tuple:
    """Generate a file row with one candidate, which is a secret if ``number`` is odd."""
    rng = random.Random(number)
    token = "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 40)))
    digest = "".join(rng.choices("0123456789abcdef", k=40))
    name = "_".join(
        rng.sample(["default", "client", "session", "manager", "request", "config"], 3)
    )
    secrets = [
        (f"password={token}", "app"),
        (f'token = "{digest}"', "app"),
        (f"Bearer {token}", "deploy"),
    ]
    non_secrets = [
        (f"password={token}", "tests/fixtures"),
        (f"commit {digest}", "app"),
        (f"token = {name}", "deploy"),
    ]
    snippet, directory = rng.choice(secrets if number % 2 else non_secrets)
    return (
        number,
        " ".join([*random_words(number, 3), snippet, *random_words(-number, 3)]),
        f"{directory}/file.py",
    )


@pytest.fixture(scope="module")
def model(spark):
    findings = secret_scan.find_candidates(
        make_documents_df(spark, map(made_up_file, range(400)), FILES_SCHEMA)
    )
    return secret_scan.train(
        findings.selectExpr("*", "document.doc_id % 2 AS label"), max_rows=300
    )


def test_classifier_accuracy_on_held_out_files(spark, model):
    rows = secret_scan.scan(
        make_documents_df(spark, map(made_up_file, range(1000, 1300)), FILES_SCHEMA),
        model,
    ).collect()
    assert len(rows) == 300
    assert sum(row.is_secret == row.doc_id % 2 for row in rows) >= 0.97 * 300


def test_candidates_have_correct_offsets_and_context(spark):
    values = [
        "hunter22",
        "s3cr3t/pw",
        "urlpass9",
        "A_LONG_NAME_FOR_A_SECRET",
        "abcdef",
        "Zx81" * 6,
        "b3arer.tok",
    ]
    text = (
        "😀 PASSWORD=%s, 'api_key': '%s' db://me:%s@host %s=%s\n%s Bearer %s token=short"
        % tuple(values)
    )
    rows = secret_scan.find_candidates(
        make_documents_df(spark, [(1, text, None)], FILES_SCHEMA)
    ).collect()
    assert [(row.value, row.start) for row in rows] == [
        (value, text.index(value)) for value in values
    ]
    assert (rows[0].before, rows[0].after, rows[0].path) == (
        "😀 PASSWORD=",
        ", 'api_key'",
        "",
    )


def test_scans_and_redacts_edge_case_rows(spark, model):
    secret = "password=q7Rk2LmZ9xWv4TbN8cYd3Hs"
    digest = "commit " + "3fa91c07" * 5
    filler = "é word " * 100_000
    texts = [
        None,
        "",
        f"{secret} {digest}",
        f"{secret} {digest}",
        f"{filler}{secret} {filler}{secret}",
    ]
    docs = with_extra_columns(
        make_documents_df(spark, ((None, text, None) for text in texts), FILES_SCHEMA),
        "value",
        "chars",
        "path",
    )
    findings = secret_scan.scan(docs, model)
    plan = findings._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "UDF"))
    assert [row.is_secret for row in findings.collect()] == [
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    redacted = secret_scan.redact(docs, findings, "***")
    assert redacted.columns == docs.columns
    expected = [text and text.replace(secret, "password=***") for text in texts]
    assert sorted((row.text for row in redacted.collect()), key=str) == sorted(
        expected, key=str
    )


def test_training_without_labels_flags_all_candidates(spark):
    findings = secret_scan.find_candidates(
        make_documents_df(spark, [made_up_file(0)], FILES_SCHEMA)
    )
    assert secret_scan.train(
        findings.selectExpr("*", "int(NULL) AS label")
    ).trees == Forest.constant(1.0)


def test_empty_input_returns_no_findings(spark, model):
    docs = make_documents_df(spark, [], FILES_SCHEMA)
    findings = secret_scan.scan(docs, model)
    assert findings.isEmpty() and secret_scan.redact(docs, findings).isEmpty()
