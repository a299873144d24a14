"""Tests for Order MinHash, banded alignment and connected components, compared with brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlab.llm.alignment import is_within_edit_distance, find_spanning_edges
from barlab.llm.components import EDGE_SCHEMA, connected_components
from barlab.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from barlab.llm.order_minhash import hash_shingles, compute_sketches
from tests.llm.support import (
    collect_all,
    make_documents_df,
    random_words,
    with_extra_columns,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicate_texts() -> list[str]:
    """Generate groups of incrementally edited texts, plus non-duplicates that share a passage."""
    rng, texts = random.Random(2), []
    for group_id in range(4):
        variants = [random_words(group_id, 50)]
        for i in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = [f"new{i}"] * rng.randint(0, 1)
            variants.append(words)
        texts += variants
    texts += [random_words(50, 30) + random_words(60 + i, 12) for i in range(12)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


WORDS = random_words(7, 100)
LONG_DOCUMENT_WORDS = random_words(8, 200_000)
EDGE_CASE_ROWS = [
    (3, " ".join(WORDS)),
    (3, " ".join(WORDS)),
    (4, ", ".join(WORDS).upper()),
    (None, " ".join(WORDS[:-2])),
    (5, " ".join(WORDS[50:] + WORDS[:50])),
    (6, None),
    (7, ""),
    (8, "two words"),
    (8, "two others"),
    (9, "Two words!"),
    (10, "???"),
    (11, " ".join(LONG_DOCUMENT_WORDS)),
    (12, " ".join(LONG_DOCUMENT_WORDS[:1000] + LONG_DOCUMENT_WORDS[1001:])),
]


@pytest.fixture(scope="module")
def results(spark):
    docs = make_documents_df(spark, enumerate(generate_near_duplicate_texts()))
    # With n_picks=1, nearly all related texts share a bucket, so most edges come from tiled comparisons.
    high_collision_config = NearDuplicateConfig(n_picks=1, n_tables=8, tile_nodes=4)
    edges = (
        [(40 - i, 41 - i) for i in range(8)]
        + [(node, 60) for node in range(50, 58)]
        + [(70, 70), (2, 1)]
    )
    return collect_all(
        usual=lambda: find_near_duplicates(docs).sort("doc_id"),
        crowded=lambda: find_near_duplicates(docs, high_collision_config).sort(
            "doc_id"
        ),
        odd=lambda: drop_near_duplicates(
            with_extra_columns(
                make_documents_df(spark, EDGE_CASE_ROWS), "node", "kept", "document"
            )
        ),
        components=lambda: connected_components(
            make_documents_df(spark, edges, EDGE_SCHEMA), links_per_task=5
        ),
    )


@pytest.mark.parametrize("search", ["usual", "crowded"])
def test_clusters_match_all_pairs_comparison(results, search):
    shingles = [
        list(zip(*(text.split()[offset:] for offset in range(5))))
        for text in generate_near_duplicate_texts()
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingles), 2)
        if set(left) & set(right)
        and 5 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    labels = reference_connected_components(len(shingles), edges)
    assert 20 < len(set(labels)) < 60
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert list(map(tuple, results[search])) == expected


def test_keeps_one_row_per_cluster(results):
    assert sorted(row.doc_id for row in results["odd"]) == [3, 5, 6, 8, 8, 10, 11]
    assert {tuple(row) for row in results["odd"]} <= {
        (*row, "node", "kept", "document") for row in EDGE_CASE_ROWS
    }


def test_merges_components_across_tasks(results):
    expected = (
        {2: 1}
        | dict.fromkeys(range(34, 42), 33)
        | dict.fromkeys([*range(51, 58), 60], 50)
    )
    assert sorted(map(tuple, results["components"])) == sorted(expected.items())


@settings(deadline=None, max_examples=400)
@given(*[st.lists(st.integers(0, 2), min_size=1, max_size=14)] * 2, st.integers(0, 15))
def test_banded_alignment_matches_full_edit_distance(left, right, limit):
    assert is_within_edit_distance(np.array(left), np.array(right), limit) == (
        edit_distance(left, right) <= limit
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 1), min_size=4, max_size=7), min_size=1, max_size=9
    )
)
def test_tile_edges_form_spanning_forest(sequences):
    pairs = combinations(enumerate(sequences), 2)
    similar_pairs = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 5 * edit_distance(a, b) <= max(len(a), len(b))
    ]
    hashed = [np.array(sequence, np.uint64) << np.uint64(32) for sequence in sequences]
    edges = list(find_spanning_edges(np.arange(len(sequences)), hashed, 0.8))
    labels = reference_connected_components(len(sequences), edges)
    assert labels == reference_connected_components(len(sequences), similar_pairs)
    assert len(edges) == len(sequences) - len(set(labels))


def signature_similarity(*texts: list[str]) -> float:
    left, right = compute_sketches(
        hash_shingles(pa.array(map(" ".join, texts)), 5), 512, 4
    )
    return (left == right).mean()


def test_sketches_are_sensitive_to_order_and_repetition():
    blocks = [random_words(seed, 200) for seed in range(8)]
    words = sum(blocks, [])
    assert signature_similarity(words, words[:-20]) > 0.85
    assert signature_similarity(words, sum(reversed(blocks), [])) < 0.05
    assert signature_similarity(words, words * 3) < 0.05
