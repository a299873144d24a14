"""Score documents for toxicity by matching clauses against a weighted finite-state grammar.

The grammar and its English lexicon work without training. Training on labels learns additional insult
stems, in any language, and a logistic regression that maps the matched clauses to a probability.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from barlab.functions.formulas import (
    with_columns,
    double_literal,
    project,
    aggregate_by,
)
from barlab.llm.batches import apply_arrow_udf
from barlab.llm.columns import TEXT_OR_EMPTY, string
from barlab.llm.tables import materialize
from barlab.llm.transducers import GRAMMAR, LEXICON, Symbol, build_transition_table
from barlab.operators.ranking import first_per_group

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000

# A stem is either a proper prefix or, with a trailing space, a whole word. The two are learned
# separately because a harmless word can have offensive derivatives.
_STEM_LENGTHS = range(4, 13)
_MIN_SUPPORT = 3
_MIN_PRECISION = 0.6
_SHORTLIST_SIZE = 5_000
# Matched words needed to count a toxic document as covered, since a single match may be coincidental.
_COVERAGE_WORD_COUNT = 2

_WORD_PATTERN = re.compile(r"[^\W_]+(?:['’][^\W_]+)?")
_TOKEN_PATTERN = re.compile(_WORD_PATTERN.pattern + r'|[.!?,;:\n"“”„«»]')

_FEATURES = (
    "1D",
    "log1p(evidence)",
    f"log1p(1000 * evidence / (length({TEXT_OR_EMPTY}) + 1))",
)
_PRIOR_WEIGHTS = (-4.0, 5.0, 0.0)
_PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class Model:
    """Learned insult ``stems`` with their confidences, and the logistic regression ``weights``."""

    stems: Mapping[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS


def score(
    docs: DataFrame, model: Model = Model(), threshold: float = THRESHOLD
) -> DataFrame:
    """Add columns for the matched ``clauses``, their total weight (``evidence``), ``score`` and ``predicted``.

    Each clause has zero-based ``start`` and ``end`` character offsets and the total ``weight`` of its attacks.
    The score is between 0 and 1, depends only on the text, and is lowest when nothing matches, as with
    null or empty text. ``predicted`` is 1 when ``score >= threshold``. Rows are scored independently;
    existing columns with these four names are overwritten.
    """
    matcher = _ClauseMatcher(model.stems)
    return_type = "array<struct<start: int, end: int, weight: double>>"
    clauses = apply_arrow_udf(
        docs.sparkSession, matcher.match, return_type, make_valid_utf8("text")
    )
    total_weight = aggregate(
        "clauses.weight", lit(0.0), lambda acc, weight: acc + weight
    )
    matched_df = docs.withColumn("clauses", clauses).withColumn(
        "evidence", total_weight
    )
    logit = " + ".join(
        f"{double_literal(weight)} * {feature}"
        for weight, feature in zip(model.weights, _FEATURES)
    )
    scored_df = with_columns(matched_df, score=f"1 / (1 + exp(-({logit})))")
    return with_columns(
        scored_df, predicted=f"int(score >= {double_literal(threshold)})"
    )


def drop_toxic(
    docs: DataFrame, model: Model = Model(), threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score(docs.select("text", struct("*").alias("row")), model, threshold)
    return scored_df.filter("predicted = 0").select("row.*")


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Model:
    """Fit a model on up to ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Documents are sampled by id hash and deduplicated by id and by text; conflicting labels resolve to
    toxic. Null ids and labels are ignored. Returns an untrained model unless both classes are present.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sampled_labels = (
        aggregate_by(valid_labels, ["doc_id"], toxic="max(toxic)")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_df = project(docs, "doc_id", text=TEXT_OR_EMPTY).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts_df = with_columns(
        first_per_group(labelled_df, ["doc_id"], "text"), text="make_valid_utf8(text)"
    )
    sample_df = materialize(
        aggregate_by(texts_df, ["text"], toxic="int(max(toxic))"), "toxicity-sample"
    )
    if sample_df.selectExpr("max(toxic) - min(toxic)").first()[0] != 1:
        return Model()
    stems = _choose_stems(sample_df, _find_candidate_stems(sample_df))
    training_table = (
        score(sample_df, Model(stems)).selectExpr("toxic", *_FEATURES).toArrow()
    )
    targets, *features = (column.to_numpy() for column in training_table.columns)
    return Model(stems, _fit_logistic_regression(np.stack(features, axis=1), targets))


def _iter_stems(word: str) -> Iterator[str]:
    return (
        f"{word} "[:length]
        for length in _STEM_LENGTHS
        if length < len(word) or length == len(word) + 1
    )


class _ClauseMatcher:
    """Finds abusive clauses using the transition table of the composed grammar."""

    def __init__(self, stems: Mapping[str, float]):
        self.stems = stems
        self.table = build_transition_table(GRAMMAR)
        # Build a regex prefilter: every attack needs a trigger word, and most texts have none.
        trigger_symbols = (Symbol.INSULT, Symbol.SLIGHT, Symbol.VIOLENCE)
        trigger_stems = [
            *stems,
            *(
                f"{word} "
                for word, symbol in LEXICON.items()
                if symbol in trigger_symbols
            ),
        ]
        patterns = (
            re.escape(stem.strip()) + "(?:$|[^a-z])" * stem.endswith(" ")
            for stem in trigger_stems
        )
        self.trigger = f"(?:^|[^a-z])(?:{'|'.join(patterns)})"

    def match(self, texts: pa.Array) -> list[list[tuple]]:
        classify = cache(self._classify)
        has_trigger = pc.match_substring_regex(
            texts, self.trigger, ignore_case=True
        ).to_pylist()
        return [
            list(self._clauses(text.as_py(), classify)) if hit else []
            for text, hit in zip(texts, has_trigger)
        ]

    def _classify(self, token: str) -> tuple[int, float]:
        token = token.lower().replace("’", "'")
        symbol = LEXICON.get(token, Symbol.WORD)
        confidences = [
            self.stems[stem] for stem in _iter_stems(token) if stem in self.stems
        ]
        if confidences and symbol in (Symbol.WORD, Symbol.SLIGHT):
            return int(Symbol.INSULT), max(confidences)
        return int(symbol), 1.0

    def _clauses(self, text: str, classify) -> Iterator[tuple[int, int, float]]:
        table = self.table
        clause_end = int(Symbol.CLAUSE_END)
        state, start, total_weight = 0, 0, 0.0
        for token in _TOKEN_PATTERN.finditer(text + "\n"):
            symbol, confidence = classify(token[0])
            state, weight = table[state][symbol]
            total_weight += weight * confidence
            if symbol >= clause_end:
                if total_weight:
                    yield start, token.start(), total_weight
                start, total_weight = token.end(), 0.0


def _find_candidate_stems(sample_df: DataFrame) -> set[str]:
    """Return the top stems that meet the minimum support and precision for the toxic class."""
    word_pattern = string(r"[\p{L}\p{N}]+")
    words_df = project(
        sample_df,
        "toxic",
        word=f"explode(array_distinct(regexp_extract_all(lower(text), {word_pattern}, 0)))",
    )
    word_counts_df = aggregate_by(
        words_df, ["word"], n_toxic="sum(toxic)", n_all="count(*)"
    )
    lengths_df = with_columns(
        word_counts_df,
        size=f"explode(sequence({_STEM_LENGTHS[0]}, {_STEM_LENGTHS[-1]}))",
    )
    stems_df = with_columns(
        lengths_df.filter("size < length(word) OR size = length(word) + 1"),
        stem="left(word || ' ', size)",
    )
    stem_counts_df = aggregate_by(
        stems_df, ["stem"], n_toxic="sum(n_toxic)", n_all="sum(n_all)"
    )
    candidates_df = stem_counts_df.filter(
        f"n_toxic >= {_MIN_SUPPORT} AND n_toxic >= {_MIN_PRECISION} * n_all"
    )
    shortlist_df = candidates_df.orderBy(expr("n_all - 2 * n_toxic"), "stem").limit(
        _SHORTLIST_SIZE
    )
    return {row.stem for row in shortlist_df.collect()}


def _choose_stems(sample_df: DataFrame, shortlist: set[str]) -> dict[str, float]:
    """Select stems by greedy set cover over the toxic documents that the lexicon does not cover.

    Near-duplicates of a toxic text share many rare words that are not insults. Set cover skips these,
    because the real insults in that text cover more and are selected first. Stems are ranked by word
    count rather than document count, so that a root outranks its most common derivative.
    """
    lexicon_stems = {
        f"{word} ": symbol
        for word, symbol in LEXICON.items()
        if symbol in (Symbol.INSULT, Symbol.SLIGHT)
    }
    toxic_counts, clean_counts = _count_stem_occurrences(
        sample_df, shortlist | lexicon_stems.keys()
    )
    coverage: Counter = Counter()

    def compute_confidence(stem: str) -> float:
        return toxic_counts[stem].total() / (
            toxic_counts[stem].total() + clean_counts[stem].total() + 1
        )

    def get_uncovered_counts(stem: str) -> list[int]:
        return [
            n_words
            for doc_index, n_words in toxic_counts[stem].items()
            if coverage[doc_index] < _COVERAGE_WORD_COUNT
        ]

    def has_min_support(stem: str) -> bool:
        return len(get_uncovered_counts(stem)) - len(clean_counts[stem]) >= _MIN_SUPPORT

    def rank_key(stem: str) -> tuple:
        return (
            sum(get_uncovered_counts(stem)) - clean_counts[stem].total(),
            len(toxic_counts[stem]),
            len(stem),
            stem,
        )

    # SLIGHT words are few and already likely to be insults, so they need not add new coverage.
    selected = [
        stem
        for stem, symbol in lexicon_stems.items()
        if symbol == Symbol.SLIGHT and has_min_support(stem)
    ]
    for stem in selected + [
        stem for stem, symbol in lexicon_stems.items() if symbol == Symbol.INSULT
    ]:
        coverage.update(toxic_counts[stem])
    candidates = shortlist - lexicon_stems.keys()
    while candidates := set(filter(has_min_support, candidates)):
        selected.append(best := max(candidates, key=rank_key))
        coverage.update(toxic_counts[best])
        candidates = {
            stem
            for stem in candidates
            if not stem.startswith(best) and not best.startswith(stem)
        }
    return {stem: compute_confidence(stem) for stem in selected}


def _count_stem_occurrences(
    sample_df: DataFrame, stems: set[str]
) -> tuple[dict[str, Counter], dict[str, Counter]]:
    """Count each stem's occurrences per document, separately for toxic and clean documents.

    Each word's count is capped at ``_COVERAGE_WORD_COUNT`` per document so repetitive spam cannot skew the totals.
    """

    def count_stems(texts: pa.Array) -> list[list[tuple[str, int]]]:
        match_stems = cache(lambda word: tuple(stems.intersection(_iter_stems(word))))
        counters = [Counter() for _ in texts]
        for counter, text in zip(counters, texts.to_pylist()):
            for word, count in Counter(_WORD_PATTERN.findall(text.lower())).items():
                for stem in match_stems(word):
                    counter[stem] += min(count, _COVERAGE_WORD_COUNT)
        return [list(counter.items()) for counter in counters]

    counts_df = sample_df.select(
        "toxic",
        apply_arrow_udf(
            sample_df.sparkSession, count_stems, "map<string, int>", "text"
        ),
    )
    toxic_counts = defaultdict(Counter)
    clean_counts = defaultdict(Counter)
    for doc_index, (is_toxic, stem_counts) in enumerate(counts_df.collect()):
        for stem, n_words in stem_counts.items():
            (toxic_counts if is_toxic else clean_counts)[stem][doc_index] = n_words
    return toxic_counts, clean_counts


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, L2-regularized towards the prior weights."""
    prior = np.array(_PRIOR_WEIGHTS)
    weights = np.zeros_like(prior)
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - targets) + _PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    # Round off floating-point noise that depends on row order.
    return tuple(weights.round(8).tolist())
