"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, regardless of name. Texts are never truncated, and empty
input produces empty output. Null IDs sort last. Null texts, empty texts and duplicate rows pass through
every stage except near-deduplication, which keeps one of each.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from barlab.llm import decontamination, line_dedup, near_duplicates, queries, toxicity
from barlab.llm.tables import materialize
from barlab.session import get_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity grammar trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier line sequences, drop documents this empties, and update ``n_chars``."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's byte-level token IDs, with digests of the IDs and the decoded bytes."""
    return queries.round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder of documents into training tokens."
    )
    parser.add_argument(
        "inputs",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.inputs).write.parquet(
        arguments.output
    )
