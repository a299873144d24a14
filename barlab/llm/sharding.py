"""Assign documents to shards using Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim
their preferred free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts therefore
differ by at most one, and adding or removing a shard moves few documents between the other shards.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, xxhash64

from barlab.llm.columns import TEXT_OR_EMPTY
from barlab.runtime import create_local_df

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21
SHARDS = 64


def shard_names(count: int = SHARDS) -> list[str]:
    """Return shard names that remain stable when the shard count changes."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard assigned to each slot, independent of the order of ``shards``.

    Keep ``size`` constant across runs. With 100 or more slots per shard, the imbalance is at most 1%.
    """
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"Between 1 and {size} shards with distinct names are needed")
    lookup_table: list = [None] * size
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferences in islice(round_robin, size):
        lookup_table[
            next(slot for slot in preferences if lookup_table[slot] is None)
        ] = shard
    return lookup_table


def _iter_slot_preferences(shard: str, size: int) -> Iterator[int]:
    """Yield all slots in the shard's preference order. ``size`` is prime, so any stride visits each slot once."""
    stride, offset = divmod(
        int.from_bytes(hashlib.sha256(shard.encode()).digest(), "big"), size
    )
    stride = stride % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def assign_shards(
    docs: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a ``slot`` column (a hash of ``key``) and the corresponding ``shard``, without a shuffle.

    Rows with the same key share a shard. Rows with a null key are hashed by text instead, to avoid
    skew. Empty input produces empty output. Existing ``slot`` or ``shard`` columns are replaced.
    """
    lookup_rows = list(enumerate(build_lookup_table(shards, table_size)))
    lookup_df = create_local_df(
        docs.sparkSession, lookup_rows, "slot int, shard string"
    )
    key_hash = xxhash64(coalesce(col(key).cast("string"), expr(TEXT_OR_EMPTY)))
    hashed_df = docs.withColumn(
        "slot", pmod(key_hash, lit(table_size)).cast("int")
    ).drop("shard")
    return hashed_df.join(broadcast(lookup_df), hashed_df.slot == lookup_df.slot).drop(
        lookup_df.slot
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the result of ``assign_shards`` to a new folder, partitioned by shard, and read it back.

    A shard that is too large for one task is split across multiple tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
