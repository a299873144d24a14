"""Queries that run each operator with its production parameters on a folder of input tables.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``labels`` (doc_id, toxic) and ``conversations`` (conv_id, turn, role, text), each as ``NAME.parquet``.
Tokenization queries return digests of the token ids, so results can be compared across runs or tools.
"""

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from barlab.functions.formulas import project
from barlab.llm import (
    bpe,
    decontamination,
    line_dedup,
    near_duplicates,
    quality,
    sharding,
    token_files,
    toxicity,
)
from barlab.llm.pieces import resolve_tokenizer_path
from barlab.runtime import new_temp_path

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# Hold out a third of the documents to evaluate the toxicity model.
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 3 = 1, false)"


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark: matched words, spans and benchmark items."""
    contamination_df = decontamination.find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return project(
        contamination_df,
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="contaminated",
        n_spans="bigint(size(spans))",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 64 shards and read them back with their slot and shard."""
    sharded_df = sharding.assign_shards(
        read(spark, folder, "documents"), sharding.shard_names()
    )
    return sharding.write_shards(sharded_df, new_temp_path(spark, "shards"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return near_duplicates.find_near_duplicates(read(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level token ids and decoded bytes."""
    return round_trip(read(spark, folder, "documents")).drop("token_ids")


def round_trip(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``, returning the document id, digests of both outputs, and the tokens."""
    vocabulary = bpe.Vocabulary.from_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))
    return project(
        bpe.encode(docs, vocabulary, offsets=False, decoded=True),
        "doc_id",
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256)",
        decoded_sha256="sha2(decoded_bytes, 256)",
        token_ids="token_ids",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    return project(
        toxicity.score(read(spark, folder, "documents"), toxicity_model(spark, folder)),
        "doc_id",
        held_out=IS_HELD_OUT,
        score="score",
        predicted="predicted",
        n_clauses="bigint(size(clauses))",
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    return toxicity.train(
        read(spark, folder, "documents"),
        read(spark, folder, "labels").filter(f"NOT {IS_HELD_OUT}"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences, and return each text with its removal counts."""
    deduplicated_df = line_dedup.dedup_lines(read(spark, folder, "documents"))
    return project(
        deduplicated_df,
        "doc_id",
        "text",
        "n_removed_lines",
        n_removed_runs="bigint(size(removed_runs))",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and failed rules.

    ``base_failed`` flags documents to reject regardless of the configured thresholds: those with fewer
    than ten words, or with more than 20% of their words in repeated windows.
    """
    base_failed = "(n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    return project(
        quality.apply_rules(read(spark, folder, "documents")),
        "doc_id",
        *quality.COUNT_COLUMNS,
        base_failed=base_failed,
        kept=f"kept AND NOT {base_failed}",
        failed_rules="array_join(failed_rules, ',')",
        **{name: name for name in quality.RATIOS},
    )


def compressed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as compressed token ids and read back each document's location, length and checksum."""
    output_path = new_temp_path(spark, "tokens")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    token_files.write_tokens(
        read(spark, folder, "documents"), tokenizer, END_OF_DOCUMENT_ID, output_path
    )
    return token_files.read_documents(spark, output_path, with_ids=False)
