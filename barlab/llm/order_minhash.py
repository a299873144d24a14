"""Order MinHash sketches of word shingles (Marçais et al., 2019).

For each of several hash functions, a sketch selects the k shingles with the lowest hashes and keeps
them in text order. Repeated shingles are labelled with their occurrence number and hashed separately.
Sketches therefore match only if the selected shingles agree in content, multiplicity and order, so a
match indicates low edit distance rather than just set overlap.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barlab.llm.words import TokenizedBatch, mix64, hash_ngrams

_MAX_CELLS_PER_CHUNK = 2**22


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> list[np.ndarray]:
    """Hash each text's overlapping shingles of ``shingle_size`` lowercase words, preserving order.

    A text with fewer words becomes a single shingle of those words, or of its characters if it has no words.
    """
    words = TokenizedBatch(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    ((_, shingles),) = hash_ngrams(word_hashes, {shingle_size})
    offsets = words.bounds.tolist()
    return [
        (
            shingles[start : end - shingle_size + 1]
            if end - start >= shingle_size
            else np.array(
                [xxhash.xxh3_64_intdigest(word_hashes[start:end].tobytes() or text)],
                np.uint64,
            )
        )
        for text, start, end in zip(words.texts, offsets, offsets[1:])
    ]


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by adding the number of previous occurrences to each hash."""
    sorted_shingles = np.sort(shingles)
    if not (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        return shingles
    prior_counts = np.arange(len(sorted_shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    labelled = np.empty_like(shingles)
    labelled[np.argsort(shingles, kind="stable")] = (
        sorted_shingles + prior_counts.astype(np.uint64)
    )
    return labelled


def compute_sketches(
    sequences: list[np.ndarray], n_tables: int, n_picks: int
) -> np.ndarray:
    """Return one 64-bit key per sequence and hash table, built from its ``n_picks`` minima in text order."""
    seeds = mix64(np.arange(1, n_tables + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    selected = np.zeros((len(sequences), n_tables, n_picks), np.uint64)
    for row, shingles in enumerate(sequences):
        base_hashes = mix64(label_occurrences(shingles)).astype(np.uint32)
        k = min(n_picks, len(shingles))
        chunk_size = max(1, _MAX_CELLS_PER_CHUNK // len(shingles))
        for start in range(0, n_tables, chunk_size):
            indices = _bottom_k_indices(
                np.multiply.outer(multipliers[start : start + chunk_size], base_hashes),
                k,
            )
            selected[row, start : start + chunk_size, :k] = shingles[indices]
    keys = seeds
    for i in range(n_picks):
        keys = mix64(keys + selected[:, :, i])
    return keys.view(np.int64)


def _bottom_k_indices(hashes: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, in ascending index order."""
    rows = np.arange(len(hashes))
    indices = np.empty((len(hashes), k), np.int64)
    for i in range(k):
        indices[:, i] = min_indices = hashes.argmin(axis=1)
        hashes[rows, min_indices] = 2**32 - 1
    return np.sort(indices, axis=1)
