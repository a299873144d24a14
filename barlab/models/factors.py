"""Compute sufficient statistics for least squares with a single-pass distributed QR factorization."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlab.functions.formulas import with_columns, project
from barlab.models.algebra import (
    NOISE_TOLERANCE,
    as_matrix,
    merge_r_factors,
    compute_r_factor,
)
from barlab.runtime import create_local_df

Part = TypeVar("Part")

# Partial aggregates are merged into this many buckets to bound the data collected on the driver.
MERGE_BUCKETS = 16
_PARTIALS_SCHEMA = "group_id BIGINT, part BINARY"


@dataclass(frozen=True, eq=False)
class RFactor:
    """The R factor of a set of rows over ``columns``. Factors of disjoint row sets can be merged with ``+``."""

    columns: tuple[str, ...]
    n_rows: int
    triangle: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[str]) -> RFactor:
        """Return the R factor of an empty dataset."""
        return cls(tuple(columns), 0, np.zeros((0, len(columns) + 1)))

    def __add__(self, other: RFactor) -> RFactor:
        if not other.n_rows:
            return self
        merged = merge_r_factors(self.triangle, other.over(self.columns))
        return RFactor(self.columns, self.n_rows + other.n_rows, merged)

    def over(self, columns: Sequence[str]) -> np.ndarray:
        """Return the submatrix of R for the intercept followed by ``columns``, in the given order."""
        return self.triangle[
            :, [0, *(self.columns.index(name) + 1 for name in columns)]
        ]


def as_doubles(columns: Sequence[str]) -> list[str]:
    """Return SQL expressions that cast the columns, including flags and volumes, to doubles."""
    return [f"CAST({name} AS DOUBLE)" for name in columns]


def as_vector(columns: Sequence[str]) -> str:
    """Pack the columns into a SQL array, which transfers to Python workers twice as fast as separate columns."""
    return f"array({', '.join(as_doubles(columns))})"


def factorize(df: DataFrame, columns: Sequence[str]) -> RFactor:
    """Compute the R factor of ``columns`` over all rows."""
    return factorize_by(df, columns, "0").get(0, RFactor.empty(columns))


def factorize_by(
    df: DataFrame, columns: Sequence[str], group: str
) -> dict[int, RFactor]:
    """Compute one R factor per value of ``group``, which must be a low-cardinality integer SQL expression."""
    partials = aggregate_batches(
        df,
        columns,
        condense=lambda block: (len(block), compute_r_factor(block)),
        merge=lambda a, b: (a[0] + b[0], merge_r_factors(a[1], b[1])),
        group=group,
    )
    return {
        group_id: RFactor(tuple(columns), *partial)
        for group_id, partial in sorted(partials.items())
    }


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations; null if either standard deviation is below ``NOISE_TOLERANCE``."""
    names = sorted(columns)
    partials = aggregate_batches(
        df,
        names,
        condense=lambda block: (
            len(block),
            compute_r_factor(block),
            block.min(axis=0),
            block.max(axis=0),
        ),
        merge=lambda a, b: (
            a[0] + b[0],
            merge_r_factors(a[1], b[1]),
            np.fmin(a[2], b[2]),
            np.fmax(a[3], b[3]),
        ),
    )
    n_rows, r_factor, min_values, max_values = partials.get(
        0, (0, RFactor.empty(names).triangle, 0, 0)
    )
    centred = r_factor[1:, 1:]
    norms = np.linalg.norm(centred, axis=0)
    # Rounding error gives large constant columns a small nonzero deviation, so detect them by min == max.
    norms[
        (min_values == max_values) | (norms**2 < NOISE_TOLERANCE**2 * (n_rows - 1))
    ] = 0
    pairs = []
    for i, j in combinations(range(len(names)), 2):
        scale = norms[i] * norms[j]
        correlation = (
            float(np.clip(centred[:, i] @ centred[:, j] / scale, -1, 1))
            if scale
            else None
        )
        pairs.append((names[i], names[j], n_rows, correlation))
    schema = "feature_a STRING, feature_b STRING, n_rows BIGINT, correlation DOUBLE"
    return create_local_df(df.sparkSession, pairs, schema)


def aggregate_batches(
    df: DataFrame,
    columns: Sequence[str],
    condense: Callable[[np.ndarray], Part],
    merge: Callable[[Part, Part], Part],
    group: str = "0",
) -> dict[int, Part]:
    """Aggregate each Arrow batch map-side with ``condense``, then ``merge`` the partial aggregates per group.

    Only partial aggregates are shuffled, so large or skewed groups are not a problem.
    """

    def merge_partials(partials: Iterable[tuple[int, Part]]) -> dict[int, Part]:
        merged: dict[int, Part] = {}
        for group_id, partial in partials:
            merged[group_id] = (
                merge(merged[group_id], partial) if group_id in merged else partial
            )
        return merged

    def serialize(partials: dict[int, Part]) -> Iterator[pa.RecordBatch]:
        for group_id, partial in partials.items():
            yield pa.record_batch(
                {"group_id": [group_id], "part": [pickle.dumps(partial)]}
            )

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Part]]:
        for batch in batches:
            for record in batch.to_pylist():
                yield record["group_id"], pickle.loads(record["part"])

    def compute_partials(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Part]]:
        for batch in batches:
            group_ids = batch["group_id"].to_numpy()
            block = as_matrix(batch["vector"], len(columns))
            for group_id in np.unique(group_ids):
                yield int(group_id), condense(block[group_ids == group_id])

    vectors_df = project(
        df, group_id=f"CAST({group} AS BIGINT)", vector=as_vector(columns)
    )
    partials_df = vectors_df.mapInArrow(
        lambda batches: serialize(merge_partials(compute_partials(batches))),
        _PARTIALS_SCHEMA,
    )
    bucketed_df = with_columns(
        partials_df, lane=f"spark_partition_id() % {MERGE_BUCKETS}"
    ).repartition("lane")
    merged_df = bucketed_df.mapInArrow(
        lambda batches: serialize(merge_partials(deserialize(batches))),
        _PARTIALS_SCHEMA,
    )
    return merge_partials(deserialize(merged_df.toArrow().to_batches()))
