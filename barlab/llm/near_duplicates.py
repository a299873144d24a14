"""Near-duplicate document clustering with Order MinHash and banded alignment.

Texts that share any sketch key fall into the same LSH *bucket*. The clusters are identical to those from
aligning all pairs within each bucket, but are computed without generating all those pairs:

1. Texts with identical shingles collapse into one *node*, so exact duplicates add no further cost.
2. Each node is aligned with its bucket's *pivot*, which resolves most buckets.
3. A bucket that still has multiple clusters is split into *tiles* of bounded size, skipping tiles that
   lie entirely within its largest cluster. Each tile is searched for edges between its clusters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.llm.alignment import are_similar, find_spanning_edges
from barlab.llm.batches import build_list_array, apply_arrow_udf
from barlab.llm.columns import TEXT_OR_EMPTY, temp_column_name
from barlab.llm.components import EDGE_SCHEMA, connected_components
from barlab.llm.order_minhash import hash_shingles, compute_sketches
from barlab.llm.tables import (
    DOCUMENT_KEY,
    join_document_results,
    broadcast_if_small,
    materialize,
)
from barlab.operators.joins import skew_aware_join


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Texts are near-duplicates if their sequences of ``shingle_words``-word shingles have an edit similarity of at
    least ``threshold``. At 0.8 they share two thirds of their combined shingles, so with ``n_picks=4`` the
    collision probability is 20% per hash table and 99.9% across 32 tables. Each side of a tile is capped at
    roughly ``tile_nodes`` texts or ``tile_shingles`` shingles; neither limit affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_tables: int = 32
    n_picks: int = 4
    tile_nodes: int = 256
    tile_shingles: int = 500_000


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's ``class_id`` and ``class_size``, and a ``kept`` flag.

    A cluster is a connected component of near-duplicate rows. Its id is its lowest ``doc_id``, and one
    row with that id is kept. Case and ASCII punctuation are ignored. Texts shorter than a shingle match
    only if their words are identical; null and empty texts form one cluster. Null ids sort last, and
    identical rows are treated like any other duplicates. Other columns are ignored.
    """
    return _classify(docs, config).select(
        "document.doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the lowest-id row of each cluster, unchanged. Ties on both id and text are broken arbitrarily."""
    statuses = aggregate_by(
        _classify(docs, config), ["document"], kept="any(kept)", n_rows="count(*)"
    )
    affected = materialize(
        statuses.filter("NOT kept OR n_rows > 1").drop("n_rows"), "near-duplicates"
    )
    n_affected, has_duplicate_keys = affected.selectExpr(
        "count(*)", "any(kept)"
    ).first()
    status_col = temp_column_name()
    joined = join_document_results(
        docs, broadcast_if_small(affected, n_affected), status_col
    )
    unaffected = joined.filter(f"{status_col} IS NULL").drop(status_col)
    if not has_duplicate_keys:
        return unaffected
    duplicate_key_rows = joined.filter(f"{status_col}.kept").withColumn(
        status_col, expr(DOCUMENT_KEY)
    )
    return unaffected.union(
        duplicate_key_rows.dropDuplicates([status_col]).drop(status_col)
    )


def _classify(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    keyed_docs = project(
        docs, document=DOCUMENT_KEY, text=f"make_valid_utf8({TEXT_OR_EMPTY})"
    )
    sketches = _sketch_documents(keyed_docs, config)
    canonical_expr = "min(struct(document, node))"
    sketch_aggs = {name: f"first({name})" for name in ("n_shingles", "sketch")}
    nodes = aggregate_by(
        sketches, ["digest"], first=canonical_expr, n_rows="count(*)", **sketch_aggs
    )
    nodes = materialize(
        nodes.select("first.*", "digest", "n_rows", *sketch_aggs), "nodes"
    )

    members = _find_candidate_buckets(nodes)
    texts = _get_candidate_texts(
        nodes.join(members.select("node").distinct(), "node", "semi"), keyed_docs
    )
    roots = connected_components(_find_pivot_edges(members, texts, config))
    non_pivots = members.filter("node != pivot").join(
        _with_root(texts.drop("text"), roots), "node"
    )
    tiles = _assign_tiles(materialize(non_pivots, "bucket-classes"), config)
    roots = connected_components(roots.union(_find_tile_edges(tiles, texts, config)))

    clustered_nodes = materialize(
        _with_root(nodes.drop(*sketch_aggs), roots), "classes"
    )
    clusters = aggregate_by(
        clustered_nodes, ["root"], first=canonical_expr, class_size="sum(n_rows)"
    )
    clusters_by_digest = skew_aware_join(
        clustered_nodes.select("digest", "root"), clusters, ["root"]
    )
    return project(
        sketches.join(clusters_by_digest, "digest"),
        "document",
        "class_size",
        class_id="first.document.doc_id",
        kept="node = first.node",
    )


def _sketch_documents(keyed_docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        sequences = hash_shingles(texts, config.shingle_words)
        keys = compute_sketches(sequences, config.n_tables, config.n_picks)
        fields = {
            "digest": pa.array(
                [xxhash.xxh3_128_digest(sequence) for sequence in sequences]
            ),
            "n_shingles": pa.array([len(sequence) for sequence in sequences]),
            "sketch": build_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * config.n_tables
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = "digest binary, n_shingles int, sketch array<bigint>"
    sketches = keyed_docs.select(
        "document",
        apply_arrow_udf(keyed_docs.sparkSession, sketch_batch, schema, "text").alias(
            "found"
        ),
    )
    return materialize(
        project(sketches, "document", "found.*", node="monotonically_increasing_id()"),
        "sketches",
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of all buckets with more than one node, each with its bucket's pivot."""
    members = project(nodes, "node", bucket="explode(sketch)")
    buckets = aggregate_by(
        members, ["bucket"], pivot="min(node)", size="count(*)"
    ).filter("size > 1")
    return materialize(
        skew_aware_join(members, buckets.drop("size"), ["bucket"]), "buckets"
    )


def _get_candidate_texts(nodes: DataFrame, keyed_docs: DataFrame) -> DataFrame:
    candidates = materialize(
        nodes.select("node", "document", "n_shingles"), "candidates"
    )
    texts = keyed_docs.join(
        broadcast_if_small(candidates, candidates.count()), "document"
    ).drop("document")
    return materialize(texts.dropDuplicates(["node"]), "candidate-texts")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return with_columns(nodes.join(roots, "node", "left"), root="coalesce(root, node)")


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    def verify_pairs(node_texts: pa.Array, pivot_texts: pa.Array) -> list[bool]:
        pairs = zip(
            *(
                hash_shingles(batch, config.shingle_words)
                for batch in (node_texts, pivot_texts)
            )
        )
        return [are_similar(*pair, config.threshold) for pair in pairs]

    pairs = project(members.filter("node != pivot"), "node", root="pivot").distinct()
    joined = pairs.join(texts, "node").join(
        project(texts, root="node", root_text="text"), "root"
    )
    verified = joined.withColumn(
        "near",
        apply_arrow_udf(
            joined.sparkSession, verify_pairs, "boolean", "text", "root_text"
        ),
    )
    return verified.filter("near").select("node", "root")


def _assign_tiles(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Replicate each member of an unresolved bucket once per tile (``bucket``, ``low``, ``high``) it belongs to.

    Members outside the bucket's largest cluster are hash-partitioned into the leading chunks, and those inside
    it into the remaining chunks. A tile is a pair of chunks, where ``low`` is always a leading chunk.
    """
    cluster_aggs = {
        "n_nodes": "count(*)",
        "n_shingles": "sum(n_shingles)",
        "content": "bit_xor(xxhash64(node))",
    }
    load_expr = (
        f"n_nodes / {config.tile_nodes:d} + n_shingles / {config.tile_shingles:d}"
    )
    buckets = aggregate_by(
        with_columns(
            aggregate_by(members, ["bucket", "root"], **cluster_aggs), load=load_expr
        ),
        ["bucket"],
        n_classes="count(*)",
        content="struct(bit_xor(content), min(root))",
        main="max_by(root, load)",
        main_chunks="int(ceil(max(load)))",
        other_chunks="int(greatest(ceil(sum(load) - max(load)), 1))",
    )
    # The same few texts often collide in many hash tables, so deduplicate buckets to compare them only once.
    unresolved = materialize(
        buckets.filter("n_classes > 1").dropDuplicates(["content"]), "unsettled"
    )
    chunk_expr = "IF(root = main, other_chunks + pmod(hash(node), main_chunks), pmod(hash(node), other_chunks))"
    partner_expr = (
        "explode(sequence(0, other_chunks - 1 + IF(root = main, 0, main_chunks)))"
    )
    pairs = with_columns(
        members.join(unresolved, "bucket"), chunk=chunk_expr
    ).withColumn("partner", expr(partner_expr))
    tile_keys = {"low": "least(chunk, partner)", "high": "greatest(chunk, partner)"}
    return project(
        pairs.filter("chunk != partner"), "bucket", "node", "root", "chunk", **tile_keys
    )


def _find_tile_edges(
    tiles: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("chunk")
        sequences = hash_shingles(tile["text"], config.shingle_words)
        edges = list(
            find_spanning_edges(tile["root"].to_numpy(), sequences, config.threshold)
        )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
        )

    return (
        tiles.join(texts, "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )
