"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

The metrics follow Rae et al., "Scaling Language Models", 2021. Everything is a built-in expression
over a single row, so no shuffles or UDFs are needed.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from barlab.functions.formulas import double_literal
from barlab.llm.columns import (
    TEXT_OR_EMPTY,
    indices,
    let,
    named_struct,
    string,
    with_isolated_struct_fields,
)


class Rule(NamedTuple):
    """A document with at least ``min_words`` words fails if ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("word_length", "mean_word_length", low=2, high=12),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("shouting", "capital_ratio", high=0.5),
    Rule("no_stop_words", "stop_word_ratio", low=0.02, min_words=50),
    Rule("repeated_words", "repeat_word_ratio", high=0.2),
    Rule("repeated_lines", "dup_line_ratio", high=0.4),
    Rule("bullets", "bullet_line_ratio", high=0.9, min_words=50),
    Rule("ellipses", "ellipsis_line_ratio", high=0.3, min_words=50),
)

# The most frequent function words of each language.
STOP_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "en": "the of and to a in is that it for with as was on be by at this are or from have".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par au sur".split(),
}

REPEAT_NGRAM_SIZE = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_CAPITAL_PATTERN = r"\p{Lu}"
_BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` and ``RATIOS`` metrics, the names of the ``failed_rules``, and a ``kept`` flag.

    Words are separated by ASCII whitespace, and only lines containing a word are counted. ``n_dup_lines``
    counts lines equal to an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs
    more than once in the text, including its first occurrence.

    A null text has no words. A ratio with a zero denominator is null and fails no rule; the same applies to
    ``stop_word_ratio`` unless the row has a ``lang`` in ``stop_words``. Rows are evaluated independently,
    and empty input gives empty output. Input columns that share a name with a result column are overwritten.
    """
    metrics = {name: f"counts.{name}" for name in COUNT_COLUMNS}
    metrics |= {
        name: f"try_divide(counts.{numer}, counts.{denom})"
        for name, (numer, denom) in RATIOS.items()
    }
    checks = ", ".join(
        f"IF({_violates_rule(rule, metrics)}, {string(rule.name)}, NULL)"
        for rule in rules
    )
    lang_expr = "CAST(lang AS STRING)" if "lang" in docs.columns else "NULL"
    result_expr = let(
        named_struct(**metrics, failed_rules="failed", kept="size(failed) = 0"),
        words=f"regexp_extract_all({TEXT_OR_EMPTY}, {string(_WORD_PATTERN)}, 0)",
        lines=rf"filter(split({TEXT_OR_EMPTY}, '\n'), line -> line RLIKE {string(_WORD_PATTERN)})",
        counts=_build_counts_struct(lang_expr, stop_words),
        failed=f"array_compact(CAST(array({checks}) AS ARRAY<STRING>))",
    )
    return with_isolated_struct_fields(docs, result_expr, "text", "lang")


def _violates_rule(rule: Rule, metrics: Mapping[str, str]) -> str:
    if rule.measure not in metrics:
        raise ValueError(f"Rule {rule.name} names the unknown measure {rule.measure}")
    limits = (("<", rule.low), (">", rule.high))
    violations = [
        f"{metrics[rule.measure]} {op} {double_literal(limit)}"
        for op, limit in limits
        if limit is not None
    ]
    return f"counts.n_words >= {rule.min_words:d} AND ({' OR '.join(violations) or 'false'})"


def _build_counts_struct(
    lang_expr: str, stop_words: Mapping[str, Sequence[str]]
) -> str:
    return named_struct(
        n_words="bigint(size(words))",
        word_chars="bigint(length(concat_ws('', words)))",
        n_symbols=f"bigint(regexp_count({TEXT_OR_EMPTY}, {string(_SYMBOL_PATTERN)}))",
        n_capitals=f"regexp_count({TEXT_OR_EMPTY}, {string(_CAPITAL_PATTERN)})",
        n_stop_words=_stop_word_count(lang_expr, stop_words),
        n_repeat_words=_repeated_word_count(),
        n_lines="size(lines)",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_bullet_lines=f"size(filter(lines, line -> line RLIKE {string(_BULLET_PATTERN)}))",
        n_ellipsis_lines=f"size(filter(lines, line -> line RLIKE {string(_ELLIPSIS_PATTERN)}))",
    )


def _stop_word_count(lang_expr: str, stop_words: Mapping[str, Sequence[str]]) -> str:
    count_expr = "CAST(NULL AS INT)"
    for lang_code, lang_words in stop_words.items():
        # Enumerating the common case variants is cheaper than lowercasing every word in the corpus.
        case_variants = sorted(
            {
                case_fn(word)
                for word in lang_words
                for case_fn in (str.lower, str.title, str.upper)
            }
        )
        lang_count_expr = f"size(filter(words, word -> word IN ({', '.join(map(string, case_variants))})))"
        count_expr = (
            f"IF({lang_expr} = {string(lang_code)}, {lang_count_expr}, {count_expr})"
        )
    return count_expr


def _repeated_word_count(ngram_size: int = REPEAT_NGRAM_SIZE) -> str:
    """Return SQL that counts the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. Each repeated n-gram then contributes its words up to the start
    of the next one in the text, so overlaps are counted once.
    """
    ngram_words = ", ".join(f"words[at + {offset}]" for offset in range(ngram_size))
    is_duplicate = "get(sorted, at - 1).passage = entry.passage OR get(sorted, at + 1).passage = entry.passage"
    covered_counts = f"transform(starts, (start, at) -> least({ngram_size}, get(starts, at + 1) - start))"
    count_expr = let(
        f"aggregate({covered_counts}, 0L, (total, count) -> total + count)",
        sorted=f"sort_array(transform(windows, (passage, at) -> {named_struct(passage='passage', start='at')}))",
        starts=f"sort_array(filter(sorted, (entry, at) -> {is_duplicate}).start)",
    )
    return let(
        f"IF(size(array_distinct(windows)) = size(windows), 0L, {count_expr})",
        windows=f"transform({indices(f'size(words) - {ngram_size - 1}')}, at -> concat_ws(' ', {ngram_words}))",
    )
