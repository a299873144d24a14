"""Store a corpus as a single stream of token ids in grammar-compressed shards with random access.

A *shard* holds consecutive whole documents and has its own Re-Pair grammar. Each shard is one Parquet
row, with arrays packed as a one-byte width header followed by little-endian unsigned integers::

    PATH/shards   shard, n_tokens, doc_ids, doc_lengths, terminals, rules, lengths, sequence
    PATH/index    shard, n_tokens, start: the total token count of all preceding shards

Shard ids increase along the stream but are not consecutive. The index is written last, so an
incomplete dataset cannot be read.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.llm.batches import (
    lengths_to_offsets,
    build_list_array,
    flatten_list_array,
    limit_arrow_batch_size,
    broadcast_with_code,
)
from barlab.llm.pieces import PieceEncoder
from barlab.llm.repair import Grammar, compress
from barlab.llm.tables import broadcast_if_small

SHARD_TOKENS = 2**18

_ARRAY_COLUMNS = ("doc_lengths", "terminals", "rules", "lengths", "sequence")
_SHARD_SCHEMA = "n_tokens bigint, doc_ids array<bigint>, " + ", ".join(
    f"{name} binary" for name in _ARRAY_COLUMNS
)
_INDEX_SCHEMA = "shard bigint, n_tokens bigint, start bigint"
# Small row groups let a reader fetch a few shards without scanning the whole file.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    path: str,
    shard_tokens: int = SHARD_TOKENS,
    by_word: bool = True,
) -> None:
    """Write each document's token ids, followed by ``eos_id``, to a new directory in ascending ``doc_id`` order.

    A shard is closed at the first document boundary at or after ``shard_tokens`` tokens. Null or empty text
    produces only ``eos_id``. Every row is written: null ids sort last, and ties are broken by text hash.
    Other columns are ignored. Empty input produces an empty stream. For ``by_word``, see ``PieceEncoder``.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    encoder = broadcast_with_code(spark, PieceEncoder(tokenizer, by_word))
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(
            _encode_documents(batches, encoder.value, eos_id), shard_tokens
        ):
            yield pa.RecordBatch.from_pylist([shard], schema)

    sort_keys = col("doc_id").asc_nulls_last(), col("text_hash")
    texts_df = project(
        docs, doc_id="CAST(doc_id AS BIGINT)", text_hash="xxhash64(text)", text="text"
    )
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards_df = project(sorted_df, "doc_id", text="make_valid_utf8(text)").mapInArrow(
        encode_shards, _SHARD_SCHEMA
    )
    with_columns(shards_df, shard="monotonically_increasing_id()").write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")
    _with_start_offsets(
        _read_shards(spark, path).select("shard", "n_tokens")
    ).write.parquet(f"{path}/index")


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode each document into a row of ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids_crc32``.

    The checksum is computed over the decoded ids as little-endian unsigned 32-bit integers. If
    ``with_ids`` is true, the ``token_ids`` column is also included.
    """
    limit_arrow_batch_size(spark)

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens, offsets = _unpack_grammar(shard).tokens().astype(
                "<u4"
            ), lengths_to_offsets(_unpack(shard["doc_lengths"]))
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(token_ids)
                    for token_ids in np.split(tokens, offsets[1:-1])
                ],
            }
            extra_columns = (
                {"token_ids": build_list_array(tokens.astype(np.int32), offsets)}
                if with_ids
                else {}
            )
            yield pa.RecordBatch.from_pydict(columns | extra_columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    shards_df = _read_matching_shards(spark, path, "true")
    return shards_df.mapInArrow(
        decode_documents, f"{schema}, token_ids array<int>" if with_ids else schema
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in ``[start, stop)``, as one row of ``start`` and ``token_ids`` per overlapping shard.

    Only the row groups of those shards are read, and only the symbols in the range are expanded.
    """
    limit_arrow_batch_size(spark)

    def decode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens = (
                _unpack_grammar(shard)
                .tokens(start - shard["start"], stop - shard["start"])
                .astype(np.int32)
            )
            token_ids = build_list_array(tokens, np.array([0, len(tokens)]))
            yield pa.RecordBatch.from_pydict(
                {"start": [max(start, shard["start"])], "token_ids": token_ids}
            )

    shards_df = _read_matching_shards(
        spark, path, f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})"
    )
    return shards_df.mapInArrow(decode_slices, "start bigint, token_ids array<int>")


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: PieceEncoder, eos_id: int
) -> Iterator[tuple]:
    for batch in batches:
        token_ids, offsets = flatten_list_array(encoder.encode(batch["text"]))
        ids_with_eos = np.insert(token_ids.to_numpy(), offsets[1:], eos_id)
        yield from zip(
            batch["doc_id"].to_pylist(),
            np.split(ids_with_eos, offsets[1:-1] + np.arange(1, len(batch))),
        )


def _iter_shards(documents: Iterable[tuple], shard_tokens: int) -> Iterator[dict]:
    buffer, n_tokens = [], 0
    for doc_id, token_ids in documents:
        buffer.append((doc_id, token_ids))
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield _build_shard(*zip(*buffer))
            buffer, n_tokens = [], 0
    if buffer:
        yield _build_shard(*zip(*buffer))


def _build_shard(doc_ids: tuple, doc_tokens: tuple[np.ndarray, ...]) -> dict:
    tokens = np.concatenate(doc_tokens)
    arrays = {
        "doc_lengths": np.array([len(token_ids) for token_ids in doc_tokens]),
        **vars(compress(tokens)),
    }
    return {"n_tokens": len(tokens), "doc_ids": doc_ids} | {
        name: _pack(arrays[name]) for name in _ARRAY_COLUMNS
    }


def _unpack_grammar(shard: dict) -> Grammar:
    terminals, rules, lengths, sequence = (
        _unpack(shard[name]) for name in _ARRAY_COLUMNS[1:]
    )
    return Grammar(terminals, rules.reshape(-1, 2), lengths, sequence)


def _pack(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return bytes([width]) + values.astype(f"<u{width}").tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype(np.int64)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"shard bigint, {_SHARD_SCHEMA}").parquet(f"{path}/shards")


def _with_start_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add each shard's ``start`` offset using a two-level prefix sum, within and across partitions."""
    sizes_df = with_columns(sizes_df, task="shiftright(shard, 33)")
    totals_df = aggregate_by(sizes_df, ["task"], total="sum(n_tokens)")
    offsets_df = project(
        totals_df, "task", earlier="sum(total) OVER (ORDER BY task) - total"
    )
    start_expr = (
        "earlier + sum(n_tokens) OVER (PARTITION BY task ORDER BY shard) - n_tokens"
    )
    return project(
        sizes_df.join(offsets_df, "task"), "shard", "n_tokens", start=start_expr
    )


def _read_matching_shards(spark: SparkSession, path: str, condition: str) -> DataFrame:
    """Read the shards whose index entries match ``condition``, along with their ``start`` offsets."""
    index_df = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .where(condition)
        .select("shard", "start")
    )
    n_shards, min_shard, max_shard = index_df.selectExpr(
        "count(*)", "min(shard)", "max(shard)"
    ).first()
    shards_df = _read_shards(spark, path).where(
        col("shard").between(min_shard or 0, max_shard or 0)
    )
    return shards_df.join(broadcast_if_small(index_df, n_shards), "shard")
