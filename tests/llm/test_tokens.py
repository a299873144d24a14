"""Tests for byte-level BPE against tiktoken, and round-trip tests for token files and Re-Pair grammars."""

import base64
import string
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers

from barlab.llm import bpe, pieces, repair, token_files
from barlab.llm.pieces import PieceEncoder, resolve_tokenizer_path
from barlab.llm.queries import BYTE_RANKS_FILE, WORD_TOKENIZER_FILE
from tests.llm.support import make_documents_df, random_words, with_extra_columns

TEXTS = [
    "It's 3.14, isn't it?  We'LL see...\n\n\tDone ",
    "naïve 漢字かな 👩\u200d👩\u200d👧 \u00a0 \u2003x e\u0301 ΟΔΟΣ. \x00\x1c\x85",
    "<|endoftext|> 0 00",
    "",
    None,
    " ".join(random_words(1, 3000) * 20),
    "a" * 5000 + " " * 3000,
]
EDGE_CASE_TEXT_STRATEGY = (
    st.text(
        st.sampled_from(" \n\t\r\u00a0\u3000\u2028\x1f.,!'sStdlé\u0301İ漢😀0"),
        max_size=25,
    )
    | st.text()
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_ranks(resolve_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(BYTE_RANKS_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoders(vocabulary, word_tokenizer):
    return PieceEncoder(vocabulary.tokenizer()), PieceEncoder(word_tokenizer)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=8))
def test_piece_encoder_matches_reference_tokenizers(
    encoders, by_tiktoken, word_tokenizer, texts
):
    byte_ids, word_ids = (
        encoder.encode(pa.array(texts, pa.string())).to_pylist() for encoder in encoders
    )
    assert byte_ids == [by_tiktoken.encode_ordinary(text) for text in texts]
    assert word_ids == [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_cache_and_hash_collisions_preserve_token_ids(word_tokenizer, monkeypatch):
    monkeypatch.setattr(pieces, "_BYTES_PER_SLOT", 650)
    encoder = PieceEncoder(word_tokenizer, memory_bytes=10_000)
    for text in (" ".join(random_words(seed % 3, 200)) for seed in range(8)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            word_tokenizer.encode(text).ids
        ]
    assert len(encoder.known_pieces) < 500 and len(encoder.row_in_slot) == 16


def test_plain_words_skip_per_piece_normalization_and_pre_tokenization(word_tokenizer):
    components = {
        name: getattr(word_tokenizer, name)
        for name in ("model", "normalizer", "pre_tokenizer")
    }
    spy = Mock(wraps=word_tokenizer, **components)
    text = " ".join(["Straße", "CAFÉ\nΟΔΟΣ", "Привет", *random_words(1, 500), "42"])
    assert PieceEncoder(spy).encode(pa.array([text])).to_pylist() == [
        word_tokenizer.encode(text).ids
    ]
    assert [
        piece for call in spy.encode_batch_fast.call_args_list for piece in call.args[0]
    ] == [" 42"]


def test_word_is_cached_once_regardless_of_trailing_punctuation(word_tokenizer):
    encoder = PieceEncoder(word_tokenizer)
    encoder.encode(pa.array([f" café{punct} tea{punct}" for punct in '.,)"*']))
    assert [
        piece.decode() for piece in encoder.known_pieces.to_pylist() if len(piece) > 1
    ] == [" café", " tea"]


def test_unicode_and_punctuation_match_reference_tokenizers(
    encoders, by_tiktoken, word_tokenizer
):
    texts = [
        f"{char} A{char}{char}z {char}. b{char}'s {char})"
        for char in map(chr, range(0x1200))
    ]
    texts += [
        f"a{punct} é{punct}s İ{punct} b{punct}\u0338" for punct in string.punctuation
    ]
    texts += ["\u1100\u1161\u11a8", "a<|endoftext|>é<|ENDOFTEXT|>"]
    byte_ids, word_ids = (
        encoder.encode(pa.array(texts)).to_pylist() for encoder in encoders
    )
    assert byte_ids == [by_tiktoken.encode_ordinary(text) for text in texts]
    assert word_ids == [
        word_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens([AddedToken("thin", single_word=True)]),
        lambda tokenizer: tokenizer.add_special_tokens(["[MASK]"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("th", "d")
        ),
    ],
    ids=["added word", "added marks", "other normalizer"],
)
def test_piece_encoder_matches_customized_tokenizer(change):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    change(tokenizer)
    text = "A thin thing, thin_ice and the[MASK] Path"
    assert PieceEncoder(tokenizer).encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_bpe_token_ids_offsets_and_round_trip(spark, vocabulary, by_tiktoken):
    docs = with_extra_columns(
        make_documents_df(spark, ((None, text) for text in TEXTS + TEXTS[:1])),
        "token_ids",
        "a.b",
    )
    tokenizer = vocabulary.tokenizer()
    rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert [row.text for row in rows] == TEXTS + TEXTS[:1]
    for row in rows:
        text = row.text or ""
        assert row.token_ids == by_tiktoken.encode_ordinary(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(text).offsets
        )
        assert (row.decoded_text, bytes(row.decoded_bytes)) == (text, text.encode())


def test_decode_handles_partial_utf8_and_unknown_ids(spark, vocabulary, by_tiktoken):
    ids = by_tiktoken.encode_ordinary("a𐍈")
    windows = [(ids[:2],), (ids[2:],), ([-1, None, 10**6],), (None,)]
    head, tail, unknown, null = bpe.decode(
        make_documents_df(spark, windows, "token_ids array<int>"), vocabulary
    ).collect()
    assert head.decoded_text == "a\ufffd"
    assert (head.decoded_bytes + tail.decoded_bytes).decode() == "a𐍈"
    assert (unknown.decoded_text, null.decoded_text) == ("\ufffd" * 3, "")


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 0, 7, 70_000]), max_size=200),
    st.integers(-2, 210),
    st.integers(0, 210),
)
def test_grammar_decompresses_any_token_range(tokens, start, stop):
    grammar = repair.compress(np.array(tokens, np.int32), min_count=2)
    assert grammar.tokens().tolist() == tokens
    assert grammar.tokens(start, stop).tolist() == tokens[max(start, 0) : stop]


def test_repeated_sequences_compress_to_nested_rules():
    grammar = repair.compress(np.array([*range(1000)] * 8))
    assert len(grammar.sequence) <= 8
    assert grammar.lengths.max() >= 1000
    assert len(repair.compress(np.full(4096, 5)).sequence) <= 8


def test_infrequent_pair_positions_are_not_recounted(monkeypatch):
    spy = Mock(wraps=repair._frequent_pairs)
    monkeypatch.setattr(repair, "_frequent_pairs", spy)
    tokens = [token for unique in range(2, 102) for token in (0, 1, unique)]
    grammar = repair.compress(np.array(tokens))
    assert (grammar.rules.tolist(), grammar.tokens().tolist()) == ([[0, 1]], tokens)
    assert [len(call.args[1]) for call in spy.call_args_list] == [299, 0]


def test_token_files_preserve_stream_order(
    spark, word_tokenizer, tmp_path, many_partitions
):
    rows = [
        *enumerate(TEXTS),
        *((doc_id, " ".join(random_words(doc_id, 40))) for doc_id in range(10, 90)),
    ]
    rows += [rows[-1], (None, "last of all")]
    output_dir = str(tmp_path / "tokens")
    docs = with_extra_columns(
        make_documents_df(spark, reversed(rows)), "shard", "text_hash"
    )
    token_files.write_tokens(docs, word_tokenizer, 2, output_dir, shard_tokens=500)

    ids_per_doc = [
        word_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
            token_ids,
        )
        for (doc_id, _), start, token_ids in zip(rows, starts, ids_per_doc)
    ]
    actual = token_files.read_documents(spark, output_dir).collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected

    stream = [token for token_ids in ids_per_doc for token in token_ids]
    slices = sorted(
        token_files.read_range(
            spark, output_dir, len(stream) - 2001, len(stream) - 7
        ).collect()
    )
    assert len(slices) > 2
    assert [token for row in slices for token in row.token_ids] == stream[-2001:-7]
