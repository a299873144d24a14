"""Detect credentials in text with a high-recall regex and a random forest that filters false positives.

A *candidate* is a value assigned to a name like ``password``, a bearer token, a password in a URL, or any
token of twenty or more characters. The forest's features include length, character class transitions,
dictionary word coverage, and words from the path and surrounding context (based on Saha et al.,
"Secrets in Source Code", 2020). Scanning uses only built-in Spark functions and requires no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, xxhash64

from barlab.functions.formulas import project, aggregate_by
from barlab.llm import forest
from barlab.llm.columns import (
    TEXT_OR_EMPTY,
    let,
    named_struct,
    string,
    temp_column_name,
    with_isolated_struct_fields,
)
from barlab.llm.tables import DOCUMENT_KEY, join_document_results, materialize

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
CONTEXT_CHARS = 48
_N_CUES = 64

# Words commonly found in identifiers and placeholders.
DICTIONARY = """
    abc access account admin api app auth base build cache change client code config connect content
    create current data default demo dummy element env error example factory fake file find foo format from
    get handler header here host http index input insert key list load local login manager message model
    name none null object option pass placeholder private provider public read redacted replace request
    response sample secret server service session set string test the this time todo token type update
    user valid value with word xxx your 000 123 456 789
""".split()

_SECRET_NAME_PATTERN = (
    r"(?i:passw|pwd|secret|token|key|credential|auth)\w{0,24}[\"']?[ \t]{0,3}"
)
_SECRET_VALUE_PATTERN = r"[^\s\"'`,;]{6,}+"
_CANDIDATE_PATTERN = "|".join(
    (
        r"://[^\s:/@]{1,64}:[^\s/@]{6,}+(?=@)",
        rf"[:=](?<={_SECRET_NAME_PATTERN}[:=])[ \t]{{0,3}}[\"']?{_SECRET_VALUE_PATTERN}",
        rf"Bearer {_SECRET_VALUE_PATTERN}",
        r"(?<![\w+/-])[\w+/-]{20,}+",
    )
)
_PREFIX_PATTERN = r"^(?:://[^:]*:|[:=][ \t]*[\"']?|Bearer |)"

# A value's shape maps lowercase letters to "a", uppercase letters to "A" and digits to "9".
_VALUE_SHAPE_EXPR = f"translate(value, '{ascii_lowercase + ascii_uppercase + digits}', '{'a' * 26 + 'A' * 26 + '9' * 10}')"
_CHAR_CLASSES = ("a", "A", "9", "[^aA9]")


@dataclass(frozen=True)
class Model:
    """A random forest, the ``cues`` it uses as binary features, and the dictionary it was trained with."""

    trees: forest.Forest
    cues: tuple[str, ...] = ()
    dictionary: tuple[str, ...] = tuple(DICTIONARY)


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Return one row per candidate: ``document``, ``path``, ``start``, ``value``, ``before`` and ``after``.

    ``start`` is zero-based. ``path_column`` holds each text's source file or URL; null is treated as empty.
    """
    pattern = string(_CANDIDATE_PATTERN)
    # Compute the prefix sums of the lengths in O(log n) steps.
    prefix_sum_step = "transform(totals, (total, at) -> total + coalesce(get(totals, at - shiftleft(1, bit)), 0))"
    lengths = "transform(matches, (match, at) -> length(gaps[at]) + length(match))"
    candidate_struct = named_struct(
        start="ends[at] - length(match) + length(lead)",
        value="substring(match, length(lead) + 1)",
        before=f"right(coalesce(get(matches, at - 1), '') || gaps[at] || lead, {CONTEXT_CHARS})",
        after=f"left(gaps[at + 1], {CONTEXT_CHARS})",
    )
    candidate_array = let(
        f"transform(matches, (match, at) -> {let(candidate_struct, lead=f'regexp_extract(match, {string(_PREFIX_PATTERN)}, 0)')})",
        gaps=f"split(text, {pattern})",
        ends=f"aggregate(sequence(0, int(log2(size(matches)))), {lengths}, (totals, bit) -> {prefix_sum_step})",
    )
    candidates_or_null = let(
        f"IF(size(matches) > 0, {candidate_array}, NULL)",
        matches=f"regexp_extract_all({TEXT_OR_EMPTY}, {pattern}, 0)",
    )
    texts_df = docs.select(
        "doc_id",
        "text",
        coalesce(col(path_column).cast("string"), lit("")).alias("path"),
    )
    keyed_df = project(texts_df, "text", "path", document=DOCUMENT_KEY)
    return keyed_df.selectExpr("document", "path", f"inline({candidates_or_null})")


def train(
    findings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    dictionary: Sequence[str] = DICTIONARY,
) -> Model:
    """Fit a model to reviewed candidates, whose ``label`` is 1 for a secret and 0 for a false positive.

    Samples at most ``max_rows`` distinct findings by hash, ignoring those without a value or a label.
    If either class is missing, the model classifies every candidate as a secret.
    """
    valid_df = findings.filter("value != '' AND label IN (0, 1)").select(
        "path", "value", "before", "after", "label"
    )
    deduplicated_df = valid_df.fillna("").distinct()
    sample_df = materialize(
        deduplicated_df.orderBy(xxhash64(*deduplicated_df.columns)).limit(max_rows),
        "findings",
    )
    positive_rate = sample_df.selectExpr("avg(label)").first()[0]
    if positive_rate in (None, 0, 1):
        return Model(forest.Forest.constant(1.0))
    cues_df = project(
        sample_df, "label", cue=f"explode(array_distinct({_extract_cues()}))"
    )
    cue_scores_df = aggregate_by(
        cues_df,
        ["cue"],
        surprise=f"abs(sum(label) - count(*) * {positive_rate}) / sqrt(count(*))",
    )
    top_cues = tuple(
        row.cue
        for row in cue_scores_df.orderBy(desc("surprise"), "cue")
        .limit(_N_CUES)
        .collect()
    )
    training_df = materialize(
        project(
            sample_df, "label", features=_build_feature_vector(top_cues, dictionary)
        ),
        "examples",
    )
    return Model(forest.fit(training_df), top_cues, tuple(dictionary))


def scan(
    docs: DataFrame,
    model: Model,
    path_column: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each candidate, returning ``doc_id``, ``document``, ``start``, ``length``, ``score`` and ``is_secret``.

    Candidate values are omitted to avoid leaking secrets. Null and empty texts have no candidates,
    duplicate rows produce duplicate candidates, null ids are preserved, and other columns are ignored.
    """
    score = let(
        model.trees.probability("features"),
        features=_build_feature_vector(model.cues, model.dictionary),
    )
    candidates_df = find_candidates(docs, path_column)
    scored_df = project(
        candidates_df,
        "document.doc_id",
        "document",
        "start",
        length="length(value)",
        score=score,
    )
    return scored_df.withColumn("is_secret", col("score") >= threshold)


def redact(
    docs: DataFrame, findings: DataFrame, replacement: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret found by ``scan`` with ``replacement``, leaving everything else unchanged."""
    spans = "sort_array(collect_set(struct(start, start + length AS stop)))"
    secrets_column = temp_column_name()
    joined_df = join_document_results(
        docs,
        aggregate_by(findings.filter("is_secret"), ["document"], spans=spans),
        secrets_column,
    )
    non_secret_segments = "zip_with(starts, stops, (start, stop) -> array_join(slice(chars, start + 1, stop - start), ''))"
    redacted_text = let(
        f"array_join({non_secret_segments}, {string(replacement)})",
        chars="split(text, '')",
        starts=f"array(0) || {secrets_column}.spans.stop",
        stops=f"{secrets_column}.spans.start || array(size(chars))",
    )
    return with_isolated_struct_fields(
        joined_df,
        named_struct(text=f"IF({secrets_column} IS NULL, text, {redacted_text})"),
        "text",
        secrets_column,
    ).drop(secrets_column)


def _extract_cues() -> str:
    """Return SQL for the cues: path words, the three words before and two after the value, and its prefix."""

    def extract_tagged_words(column: str, selection_expr: str = "words") -> str:
        words = f"regexp_extract_all(lower({column}), '[a-z]+', 0)"
        return let(
            f"transform({selection_expr}, word -> '{column}:' || word)", words=words
        )

    last_three_words = "slice(reverse(words), 1, 3)"
    context_cues = f"{extract_tagged_words('before', last_three_words)} || {extract_tagged_words('after', 'slice(words, 1, 2)')}"
    return f"{extract_tagged_words('path')} || {context_cues} || array('value:' || left(value, 3))"


def _build_feature_vector(cues: Sequence[str], dictionary: Sequence[str]) -> str:
    dictionary_pattern = string(
        "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    )
    counts = [
        *(f"regexp_count(shape, '{char_class}')" for char_class in _CHAR_CLASSES),
        *(
            f"regexp_count(shape, '{char_class}(?={next_class})')"
            for char_class in _CHAR_CLASSES
            for next_class in _CHAR_CLASSES
        ),
        r"regexp_count(value, '(.)(?=\\1)')",
        "regexp_count(value, '[0-9a-fA-F]')",
        "regexp_count(value, '(?i)[aeiou]')",
        "size(array_distinct(split(value, '')))",
        f"(length(value) - length(regexp_replace(lower(value), {dictionary_pattern}, '')))",
    ]
    features = [
        "length(value)",
        *(f"{count} / length(value)" for count in counts),
        "before RLIKE " + string(r"[:=][ \t\"']*$"),
        *(f"array_contains(cues, {string(cue)})" for cue in cues),
    ]
    return let(
        f"array({', '.join(f'double({feature})' for feature in features)})",
        shape=_VALUE_SHAPE_EXPR,
        cues=_extract_cues(),
    )
