"""Benchmark decontamination: detect benchmark passages in training documents and remove the passages or documents.

The benchmark's word n-gram hashes are broadcast. Each task computes the same rolling hash over its
documents and verifies every hash match by comparing the actual words. The corpus is not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, struct, xxhash64

from barlab.functions.formulas import with_columns, project
from barlab.llm.batches import apply_arrow_udf, broadcast_with_code
from barlab.llm.columns import temp_column_name, with_struct_fields
from barlab.llm.tables import materialize
from barlab.llm.words import TokenizedBatch, hash_ngrams

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# The index is about six times the size of the indexed text.
MAX_BENCHMARK_BYTES = 16 * 2**20

_FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, end_word: bigint>>, clean_text string"
)


class NgramIndex:
    """Index of a benchmark's n-grams: sorted hashes, each mapped to its words and source item."""

    def __init__(self, item_ids: list[str | None], texts: pa.ChunkedArray, window: int):
        words = TokenizedBatch(texts)
        word_counts = np.diff(words.bounds)
        item_indices = np.repeat(
            np.arange(len(word_counts), dtype=np.int32), word_counts
        )
        widths = np.minimum(word_counts, window)[item_indices]
        ngram_starts = np.flatnonzero(
            np.arange(len(item_indices)) + widths <= words.bounds[item_indices + 1]
        )
        self.widths = set(np.unique(widths).tolist())
        hashes = np.zeros(len(ngram_starts), np.uint64)
        for width, ngram_hashes in hash_ngrams(words.hashes(), self.widths):
            width_mask = widths[ngram_starts] == width
            hashes[width_mask] = ngram_hashes[ngram_starts[width_mask]]

        order = np.argsort(hashes)
        ngram_starts = ngram_starts[order]
        self.hashes = hashes[order]
        self.item_ids = item_ids
        self.items = item_indices[ngram_starts]
        self.folded = words.folded
        self.starts = words.starts[ngram_starts].astype(np.uint32)
        self.ends = words.ends[ngram_starts + widths[ngram_starts] - 1].astype(
            np.uint32
        )
        # A hash-prefix lookup table rejects most n-grams without a binary search.
        prefix_bits = max(20, len(ngram_starts).bit_length() + 2)
        self.shift = np.uint64(64 - prefix_bits)
        self.occupied = np.zeros(2**prefix_bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def hits(self, words: TokenizedBatch) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (text index, first word, exclusive end word, item ids) for each verified n-gram match."""
        match_cache: dict[bytes, frozenset] = {}
        for width, ngram_hashes in hash_ngrams(words.hashes(), self.widths):
            starts = np.flatnonzero(
                self.occupied[(ngram_hashes >> self.shift).view(np.int64)]
            )
            low = np.searchsorted(self.hashes, ngram_hashes[starts], "left")
            high = np.searchsorted(self.hashes, ngram_hashes[starts], "right")
            rows = np.searchsorted(words.bounds, starts, "right") - 1
            is_candidate = (low < high) & (starts + width <= words.bounds[rows + 1])
            candidates = np.stack(
                [rows, starts, starts - words.bounds[rows], low, high], axis=1
            )[is_candidate]
            for row, start, word_offset, *entry_bounds in candidates.tolist():
                ngram = words.folded[
                    words.starts[start] : words.ends[start + width - 1]
                ]
                if ngram not in match_cache:
                    match_cache[ngram] = self._items_with(
                        ngram.split(), range(*entry_bounds)
                    )
                if match_cache[ngram]:
                    yield row, word_offset, word_offset + width, match_cache[ngram]

    def _items_with(self, ngram: list[bytes], entries: range) -> frozenset:
        matches = (
            i
            for i in entries
            if self.folded[self.starts[i] : self.ends[i]].split() == ngram
        )
        return frozenset(self.item_ids[self.items[i]] for i in matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    percent: float = CONTAMINATION_THRESHOLD_PERCENT,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window`` consecutive words of an item, or all words of a shorter item. A document word is a
    *hit* if a matching n-gram covers it. The added columns are:

    - ``n_words``, ``n_hit``: the word count and hit count.
    - ``contaminated``: true if there are hits and they make up at least ``percent`` percent of the words.
    - ``item_ids``: the distinct ids of the items with a matching n-gram, as sorted strings.
    - ``spans``: the maximal runs of hits, as zero-based, end-exclusive word offsets.
    - ``clean_text``: the text with those spans removed; null if the text is null.

    Null and empty texts have no words. Items with a null id produce hits but are not listed, and
    duplicate items count once. Documents are evaluated independently, so their ids may be null or duplicated.
    A benchmark larger than ``max_benchmark_bytes`` is broadcast in chunks, with one corpus pass per chunk.
    """
    spark = docs.sparkSession
    findings_col = temp_column_name()
    docs = docs.withColumn(findings_col, lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>"))
    for chunk_index, chunk in enumerate(
        _split_benchmark(benchmark, max_benchmark_bytes)
    ):
        items = chunk.toArrow()
        index = NgramIndex(items["item_id"].to_pylist(), items["text"], window)
        docs = materialize(docs, "contamination") if chunk_index else docs
        docs = docs.withColumn(findings_col, _scan(spark, index, findings_col))
    return with_columns(
        with_struct_fields(docs, col(findings_col)).drop(findings_col),
        clean_text="coalesce(clean_text, text)",
        contaminated=f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    findings = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return findings.filter("NOT contaminated").select("row.*")


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into chunks, each verified to fit in ``max_bytes`` or to hold a single item."""
    items = (
        project(benchmark, "text", item_id="CAST(item_id AS STRING)")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = expr("sum(octet_length(concat_ws('', item_id, text)))").alias("size")
    n_chunks = 1
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(n_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(
            total_bytes, count("*").alias("n_items")
        )
        largest_chunk_bytes = (
            chunk_sizes.filter("n_items > 1").agg(F.max("size")).first()[0] or 0
        )
        if largest_chunk_bytes <= max_bytes:
            return [items.filter(chunk_id == i) for i in range(n_chunks)]
        n_chunks = n_chunks * largest_chunk_bytes // max_bytes + 1


def _scan(spark: SparkSession, index: NgramIndex, findings_col: str) -> Column:
    """Return the findings for one benchmark chunk, merged with those already in ``findings_col``."""
    broadcast_index = broadcast_with_code(spark, index)

    def scan_batch(texts: pa.Array, previous_findings: pa.Array) -> list[dict]:
        words = TokenizedBatch(texts)
        spans = defaultdict(list)
        id_sets = defaultdict(set)
        for row, findings in enumerate(previous_findings.to_pylist()):
            if findings:
                spans[row] = [
                    (span["first_word"], span["end_word"]) for span in findings["spans"]
                ]
                id_sets[row].add(frozenset(findings["item_ids"]))
        for row, start, end, item_ids in broadcast_index.value.hits(words):
            spans[row].append((start, end))
            id_sets[row].add(item_ids)
        return [
            _build_findings(words, row, _merge_spans(spans[row]), id_sets[row])
            for row in range(len(texts))
        ]

    return apply_arrow_udf(spark, scan_batch, _FINDINGS_SCHEMA, "text", findings_col)


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _build_findings(
    words: TokenizedBatch,
    row: int,
    spans: list[tuple[int, int]],
    id_sets: set[frozenset],
) -> dict:
    first_word = words.bounds[row]
    text_start = words.text_starts[row]
    text = words.texts[row]
    clean_parts, cursor = [], 0
    for start, end in spans:
        clean_parts.append(text[cursor : words.starts[first_word + start] - text_start])
        cursor = words.ends[first_word + end - 1] - text_start
    return {
        "n_words": words.bounds[row + 1] - first_word,
        "n_hit": sum(end - start for start, end in spans),
        "item_ids": sorted(set().union(*id_sets) - {None}),
        "spans": spans,
        "clean_text": (
            b"".join([*clean_parts, text[cursor:]]).decode(errors="replace")
            if spans
            else None
        ),
    }
