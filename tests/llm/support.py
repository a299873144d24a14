"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import os
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from barlab.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def make_documents_df(
    spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, coalesced to two partitions."""
    return create_local_df(spark, list(rows), schema).coalesce(2)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdfgvz", k=rng.randint(3, 9))) for _ in range(count)
    ]


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def tables_folder(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def collect_all(**jobs) -> dict[str, list]:
    """Build and collect DataFrames concurrently, since a single small job leaves most cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return dict(zip(jobs, pool.map(lambda job: job().collect(), jobs.values())))
