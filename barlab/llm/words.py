"""Vectorized word tokenization and hashing for batches of text, avoiding a Python object per word."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from barlab.llm.batches import lengths_to_offsets

# Words consist of ASCII alphanumerics and non-ASCII bytes. A-Z are lowercased; non-word bytes become spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedBatch:
    """Word offsets for a batch of texts, with words indexed across the whole batch.

    Word ``i`` is ``folded[starts[i]:ends[i]]``. Text ``t`` begins at ``folded[text_starts[t]]`` and
    contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.folded = b" ".join([b"", *self.texts, b" " * 8]).translate(
            _CASE_FOLD_TABLE
        )
        is_word_byte = np.frombuffer(self.folded, np.uint8) != 32
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = 1 + lengths_to_offsets(
            [len(text) + 1 for text in self.texts]
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_windows = np.ndarray(
            len(self.folded) - 7, "<u8", self.folded, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_windows[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        over_8_bytes = np.flatnonzero(lengths > 8)
        second_block = (
            uint64_windows[self.starts[over_8_bytes] + 8]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[over_8_bytes] - 8, 8)]
        )
        hashes[over_8_bytes] = mix64(hashes[over_8_bytes] ^ second_block)
        over_16_bytes = np.flatnonzero(lengths > 16)
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.ends[over_16_bytes].tolist()
        )
        digests = (
            xxhash.xxh3_64_intdigest(self.folded[start:end]) for start, end in spans
        )
        hashes[over_16_bytes] = np.fromiter(digests, np.uint64)
        return hashes


def hash_ngrams(
    word_hashes: np.ndarray, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the rolling hashes of its n-grams. N-grams can cross text boundaries."""
    ngram_hashes = word_hashes
    for n in range(1, max(ngram_sizes, default=0) + 1):
        if n > 1:
            ngram_hashes = ngram_hashes[:-1] * _ODD_MULTIPLIER
            ngram_hashes += word_hashes[n - 1 :]
        if n in ngram_sizes:
            yield n, ngram_hashes
