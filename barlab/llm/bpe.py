"""Byte-level BPE: encoding with the tokenizers library and decoding with the inverse byte mapping.

The library operates on characters, so each input byte is mapped to one printable character. A token
boundary can fall inside a multi-byte character, so bytes are concatenated before UTF-8 decoding.
"""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from barlab.llm.batches import (
    DeferredCall,
    lengths_to_offsets,
    build_binary_array,
    build_list_array,
    flatten_binary_array,
    flatten_list_array,
    apply_arrow_udf,
    broadcast_with_code,
)
from barlab.llm.columns import with_struct_fields
from barlab.llm.pieces import PieceEncoder

# GPT-2 pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Keep the cache small: encoding usually runs last, when the executor heap leaves workers the least memory.
WORD_CACHE_BYTES = 16 * 2**20


def _build_byte_to_char_map() -> dict[int, int]:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points starting at 256."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + i for i, byte in enumerate(remapped_bytes)
    }


BYTE_TO_CHAR = _build_byte_to_char_map()
CHAR_TO_BYTE = {code_point: byte for byte, code_point in BYTE_TO_CHAR.items()}


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-ID mapping, with tokens encoded using ``BYTE_TO_CHAR``. Lower IDs merge first."""

    ids: dict[str, int]

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a tiktoken rank file, which has one base64-encoded token and its rank per line."""
        ids = {}
        for token, rank in map(
            bytes.split, filter(None, Path(path).read_bytes().splitlines())
        ):
            ids[base64.b64decode(token).decode("latin-1").translate(BYTE_TO_CHAR)] = (
                int(rank)
            )
        if not ids.keys() >= set(map(chr, CHAR_TO_BYTE)):
            raise ValueError(f"{path} does not have a token for every byte")
        return cls(ids)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that, like tiktoken, merges any token pair by the rank of the merged token."""
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(self.ids, key=self.ids.get)
            for split_index in range(1, len(token))
            if token[:split_index] in self.ids and token[split_index:] in self.ids
        ]
        tokenizer = Tokenizer(models.BPE(self.ids, merges, ignore_merges=True))
        splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([splitter, byte_level])
        return tokenizer

    def token_bytes(self) -> pa.Array:
        """Build an ID-to-bytes lookup table. Unused IDs and a trailing fallback entry map to U+FFFD."""
        bytes_by_id = {
            rank: token.translate(CHAR_TO_BYTE).encode("latin-1")
            for token, rank in self.ids.items()
        }
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        return pa.array(
            [
                bytes_by_id.get(rank, replacement)
                for rank in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = True,
    decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each text, plus ``token_starts`` and ``token_ends`` if ``offsets`` is set.

    Offsets are zero-based, end-exclusive character positions. A token containing any byte of a character
    spans that whole character. Setting ``decoded`` adds the same ``decoded_bytes`` column as ``decode``
    within the encoding worker, which uses less memory than running a second worker.

    There are no special tokens. Null or empty text produces empty arrays, and invalid UTF-8 is replaced
    with U+FFFD. Rows are encoded independently; input columns with these names are replaced.
    """
    piece_encoder = PieceEncoder(
        DeferredCall(vocabulary.tokenizer), memory_bytes=WORD_CACHE_BYTES
    )
    encoder_bc = broadcast_with_code(
        docs_df.sparkSession, (piece_encoder, DeferredCall(vocabulary.token_bytes))
    )
    token_columns = (
        ["token_ids", "token_starts", "token_ends"] if offsets else ["token_ids"]
    )
    fields = dict.fromkeys(token_columns, "array<int>") | (
        {"decoded_bytes": "binary"} if decoded else {}
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoder, token_bytes = encoder_bc.value
        id_lists = encoder.encode(texts)
        spans = (
            _compute_character_spans(texts, id_lists, token_bytes) if offsets else []
        )
        decoded_arrays = [_decode_batch(id_lists, token_bytes)] if decoded else []
        return pa.StructArray.from_arrays(
            [id_lists, *spans, *decoded_arrays], list(fields)
        )

    schema = ", ".join(map(" ".join, fields.items()))
    return with_struct_fields(
        docs_df,
        apply_arrow_udf(
            docs_df.sparkSession, encode_batch, schema, make_valid_utf8("text")
        ),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into lossless ``decoded_bytes`` and UTF-8 ``decoded_text`` columns.

    If the IDs start or end mid-character, as in a sliced window, the partial character becomes U+FFFD in
    the text, but the bytes of adjacent windows still concatenate correctly. A null or unknown ID becomes
    U+FFFD in both columns. A null array is treated as empty.
    """
    token_bytes_bc = broadcast_with_code(df.sparkSession, vocabulary.token_bytes())
    decoded_bytes = apply_arrow_udf(
        df.sparkSession,
        lambda ids: _decode_batch(ids, token_bytes_bc.value),
        "binary",
        "token_ids",
    )
    decoded_text = make_valid_utf8(col("decoded_bytes").cast("string"))
    return df.withColumn("decoded_bytes", decoded_bytes).withColumn(
        "decoded_text", decoded_text
    )


def _decode_batch(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids, list_offsets = flatten_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    data, token_offsets = flatten_binary_array(
        token_bytes.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
    )
    return build_binary_array(data, token_offsets[list_offsets])


def _compute_character_spans(
    texts: pa.Array, id_lists: pa.ListArray, token_bytes: pa.Array
) -> list[pa.ListArray]:
    """Compute character offsets from token byte lengths, since tokens cover all input bytes in order."""
    data, text_offsets = flatten_binary_array(texts)
    ids, list_offsets = flatten_list_array(id_lists)
    byte_counts = np.diff(flatten_binary_array(token_bytes)[1])
    token_offsets = lengths_to_offsets(byte_counts[ids.to_numpy()])
    char_prefix_counts = lengths_to_offsets(data & 0xC0 != 0x80)
    doc_starts = np.repeat(char_prefix_counts[text_offsets[:-1]], np.diff(list_offsets))
    starts = char_prefix_counts[token_offsets[:-1] + 1] - 1
    ends = char_prefix_counts[token_offsets[1:]]
    return [
        build_list_array((positions - doc_starts).astype(np.int32), list_offsets)
        for positions in (starts, ends)
    ]
