"""Cached tokenization: pass each distinct word to the tokenizers library once, not once per occurrence."""

import os
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from barlab.llm.batches import (
    build_binary_array,
    build_list_array,
    flatten_binary_array,
)

MEMORY_BYTES = 64 * 2**20
_BYTES_PER_SLOT = 16
_WORDS_PER_TEXT = 256
_PLAIN_WORDS_PER_TEXT = 64
_MARKER = " 0"
_IDS = pa.list_(pa.int32())

_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Greek and Cyrillic letters that remain letters when lowercased. None is a combining character.
_PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x530)) if letter.lower().isalpha()
)
_PLAIN_WORD = rf"^[ \n]?[{_PLAIN_LETTERS}]+$"
_IS_TWO_BYTE_LETTER = np.zeros((256, 256), bool)
_IS_TWO_BYTE_LETTER[
    tuple(zip(*(letter.encode() for letter in _PLAIN_LETTERS if not letter.isascii())))
] = True

_MAYBE_SPACE, _SPACE, _OTHER, _LETTER, _STOP = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
# Control characters and the UTF-8 lead bytes of all other whitespace characters.
_KINDS[[*range(32), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE
_KINDS[list(b" \n")] = _SPACE
_KINDS[list(string.ascii_letters.encode())] = _LETTER
_KINDS[list(b".,;:!?")] = _STOP


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _has_clip_preprocessing(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's normalizer and pre-tokenizer exactly match CLIP's."""
    collapse_whitespace = normalizers.Replace(Regex(r"\s+"), " ")
    split = pre_tokenizers.Split(Regex(_CLIP_PATTERN), "removed", invert=True)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    steps = (
        (
            tokenizer.normalizer,
            normalizers.Sequence(
                [normalizers.NFC(), collapse_whitespace, normalizers.Lowercase()]
            ),
        ),
        (tokenizer.pre_tokenizer, pre_tokenizers.Sequence([split, byte_level])),
    )
    return all(
        actual is not None and actual.__getstate__() == expected.__getstate__()
        for actual, expected in steps
    )


class PieceEncoder:
    """Caching encoder that returns the same ids as ``tokenizer``, without adding special tokens, several times faster.

    Texts are split into pieces before the last space or newline preceding a word, and between a
    letter and a following punctuation mark. The tokenizer must not merge or use context across these
    boundaries. This holds for the GPT-2 and CLIP split patterns; pass ``by_word=False`` for others.
    Up to ``memory_bytes`` of pieces and their ids are cached across batches, which does not affect the output.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        by_word: bool = True,
        memory_bytes: int = MEMORY_BYTES,
    ):
        self.tokenizer = tokenizer
        self.by_word = by_word
        self.memory_bytes = memory_bytes
        self.known_pieces = self.known_ids = self.row_in_slot = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8; nulls are treated as empty."""
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            byte_classes = np.frombuffer(
                data.tobytes().translate(self._kinds), np.uint8
            )
            is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (
                byte_classes[1:] > _SPACE
            )
            ends = np.flatnonzero(byte_classes[1:] == _STOP)
            is_boundary[ends + 1] = (
                byte_classes[ends] == _LETTER
            ) | _IS_TWO_BYTE_LETTER[data[ends - 1], data[ends]]
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = build_binary_array(data, piece_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return build_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)],
        )

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _kinds(self) -> bytes:
        """Byte class lookup table. Other ASCII punctuation also ends a word, unless it appears in an added token."""
        byte_classes = _KINDS.copy()
        # Added tokens that only match whole words treat the underscore as a word character.
        byte_classes[
            [
                ord(char)
                for char in set(string.punctuation).difference("_", *self._added_tokens)
            ]
        ] = _STOP
        return byte_classes.tobytes()

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        if (
            self.row_in_slot is None
            or self.known_pieces.nbytes + self.known_ids.nbytes > self.memory_bytes
        ):
            # Unused slots point to the empty piece, a sentinel that never occurs in a text.
            self.known_pieces, self.known_ids = pa.array([b""], pieces.type), pa.array(
                [[]], _IDS
            )
            self.row_in_slot = np.zeros(
                self.memory_bytes // _BYTES_PER_SLOT + 1, np.int32
            )
        slots = np.fromiter(
            map(hash, pieces.to_numpy(zero_copy_only=False)), np.int64
        ) % len(self.row_in_slot)
        cache_rows = self.row_in_slot[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self.known_pieces.take(cache_rows), pieces)
        ).to_numpy()
        uncached = pieces.take(misses).cast(pa.large_string())
        is_plain = self._is_plain(uncached)
        is_word = (
            pc.match_substring_regex(uncached, r"^[ \n]\pL+$").to_numpy(False)
            & self.by_word
            & ~is_plain
        )
        is_other = ~(is_plain | is_word)
        ids = [
            *self._encode_plain(uncached.filter(is_plain)),
            *self._encode_joined(uncached.filter(is_word)),
            *self._encode_apart(uncached.filter(is_other)),
        ]
        misses = np.concatenate([misses[is_plain], misses[is_word], misses[is_other]])
        cache_rows[misses] = len(self.known_ids) + np.arange(len(misses))
        self.known_pieces = pa.concat_arrays([self.known_pieces, pieces.take(misses)])
        self.known_ids = pa.concat_arrays([self.known_ids, *ids])
        self.row_in_slot[slots[misses]] = cache_rows[misses]
        return self.known_ids.take(cache_rows)

    @cached_property
    def _word_ends(self) -> tuple[str, int, np.ndarray]:
        """The marker to append to each word, its token count, and an end-of-word mask indexed by token id.

        A vocabulary with an end-of-word suffix needs no marker.
        """
        vocabulary = self.tokenizer.get_vocab()
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            is_word_end[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            return "", 0, is_word_end
        (marker_ids,) = _encode_with_tokenizer(self.tokenizer, [_MARKER])
        is_word_end[marker_ids[-1:]] = True
        return _MARKER, len(marker_ids), is_word_end

    @cached_property
    def _spellings(self) -> list[str] | None:
        """Translation table from each plain letter's code point to its normalized, pre-tokenized form.

        None unless plain words are guaranteed to reach the model unsplit, as the concatenation of these forms.
        """
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        has_added_words = any(
            set(token).isdisjoint(string.punctuation) for token in self._added_tokens
        )
        if (
            not self.by_word
            or not suffix
            or has_added_words
            or not _has_clip_preprocessing(self.tokenizer)
        ):
            return None
        normalize = self.tokenizer.normalizer.normalize_str
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        translation_table = [" "] * (ord(_PLAIN_LETTERS[-1]) + 1)
        for letter in _PLAIN_LETTERS:
            ((translation_table[ord(letter)], _),) = split(normalize(letter))
        return translation_table

    def _is_plain(self, pieces: pa.Array) -> np.ndarray:
        if self._spellings is None:
            return np.zeros(len(pieces), bool)
        return pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(False)

    def _encode_plain(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode words using the translation table. Normalizing and pre-tokenizing each would double the cost."""
        *_, is_word_end = self._word_ends
        encoder = Tokenizer(self.tokenizer.model)
        encoder.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        trimmed = pc.ascii_ltrim_whitespace(words).to_numpy(False).tolist()
        step = _PLAIN_WORDS_PER_TEXT
        texts = (
            " ".join(trimmed[i : i + step]).translate(self._spellings)
            for i in range(0, len(trimmed), step)
        )
        ids = np.fromiter(
            chain.from_iterable(
                _encode_with_tokenizer(encoder, [text])[0] for text in texts
            ),
            np.int32,
        )
        ends = np.flatnonzero(is_word_end[ids]) + 1
        if len(ends) == len(words):
            yield build_list_array(ids, np.append(0, ends))
        else:
            yield from self._encode_apart(words)

    def _encode_joined(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode each batch of words as one concatenated text, which more than halves the cost."""
        marker, marker_length, is_word_end = self._word_ends
        for start in range(0, len(words), _WORDS_PER_TEXT):
            batch = words.slice(start, _WORDS_PER_TEXT)
            (ids,) = _encode_with_tokenizer(
                self.tokenizer,
                [marker.join([*batch.to_numpy(zero_copy_only=False), ""])],
            )
            ids = np.array(ids, np.int32)
            ends = np.flatnonzero(is_word_end[ids]) + 1
            if len(ends) != len(batch):
                yield from self._encode_apart(batch)
                continue
            marker_indices = (ends[:, None] - np.arange(1, marker_length + 1)).ravel()
            offsets = np.append(0, ends) - marker_length * np.arange(len(batch) + 1)
            yield build_list_array(np.delete(ids, marker_indices), offsets)

    def _encode_apart(self, pieces: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(pieces), _WORDS_PER_TEXT):
            yield pa.array(
                _encode_with_tokenizer(
                    self.tokenizer, pieces.slice(start, _WORDS_PER_TEXT).to_pylist()
                ),
                _IDS,
            )


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    # Spark allocates one core per task, so the library's own threads would only contend with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
