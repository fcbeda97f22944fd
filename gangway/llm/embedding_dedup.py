"""Near-duplicate embedding detection with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other,
as do their projections onto the leading principal axes. Vectors are sorted by cell in a grid of
that width, and the sorted sequence is self-joined recursively: a pair of intervals is pruned if
the bounding boxes of their projections are more than epsilon apart, and split otherwise. Spark
narrows the search to block pairs, then tasks recurse to short intervals and compare them exactly.

There are no false negatives, but pruning depends on the data. Vectors that are spread evenly over
many dimensions, or are all close without being identical, take time quadratic in the number of
vectors per label. That work is still distributed across tasks and uses bounded memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.missing import is_finite
from gangway.llm.components import find_local_components, with_component_ids
from gangway.llm.ragged import (
    as_lists,
    lengths_of,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from gangway.operators.joins import salted_join
from gangway.sources.scratch import materialize

# PCA uses at most this many leading dimensions, to bound the size of the covariance matrix.
_MAX_PCA_DIMENSIONS = 512
# In Spark, intervals split with a fan-out of 2 ** _SPLIT_BITS, so few join levels are needed.
_SPLIT_BITS = 4
_LEAF_VECTORS = 256
# Added to epsilon so that rounding error never prunes a pair at the threshold.
_ROUNDING_TOLERANCE = 1e-7
# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float = 0.98, n_axes: int = 8, block_size: int = 2048
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if they have the same ``label`` and ``embedding`` length and their cosine
    similarity, in double precision, is at least ``threshold``. A row has no links if its label is
    null, or its vector is null, empty, all zeros or contains a null or non-finite value. Each
    connected component is identified by its smallest non-null id, and that row is kept. Duplicate
    rows are all returned and link to each other. Empty input returns no rows.
    """
    epsilon = math.sqrt(max(2 - 2 * threshold, 0)) + _ROUNDING_TOLERANCE
    is_valid = (
        F.isnotnull("label")
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_vectors = vectors.filter(is_valid).select("label", "embedding")
    sorted_vectors = _sort_by_grid_cell(
        valid_vectors,
        _compute_principal_axes(valid_vectors, n_axes),
        epsilon,
        block_size,
    )

    members = F.collect_list(F.struct("node", "copies", "point", "embedding"))
    blocks = sorted_vectors.groupBy("group", "block").agg(members)
    edges = materialize(
        find_candidate_block_pairs(sorted_vectors, n_axes, epsilon)
        .join(blocks.toDF("group", "left", "left_members"), ["group", "left"])
        .join(blocks.toDF("group", "right", "right_members"), ["group", "right"])
        .select("left_members", "right_members")
        .mapInArrow(
            partial(_join_blocks, threshold=threshold, epsilon=epsilon),
            "a bigint, b bigint, n_links bigint",
        ),
        "vector-links",
    )

    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    nodes = sorted_vectors.join(link_counts, "node", "left").select(
        "key", "node", (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links")
    )
    keys = materialize(
        vectors.select("vec_id", F.when(is_valid, _key()).alias("key")), "vector-keys"
    )
    vector_nodes = materialize(
        salted_join(keys, nodes, "key", ["vec_id"], "left").drop("key"), "vector-nodes"
    )
    return with_component_ids(vector_nodes, "vec_id", edges).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        "component_id",
        F.equal_null("vec_id", "component_id").alias("kept"),
    )


def find_candidate_block_pairs(
    sorted_vectors: DataFrame, n_axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs (``group``, ``left``, ``right``) that may have points within epsilon."""

    def bounding_box_aggs(low_col: str, high_col: str) -> list[Column]:
        return [
            F.array(*[F.min(F.col(low_col)[axis]) for axis in range(n_axes)]).alias(
                "low"
            ),
            F.array(*[F.max(F.col(high_col)[axis]) for axis in range(n_axes)]).alias(
                "high"
            ),
        ]

    boxes = materialize(
        sorted_vectors.groupBy("group", "block").agg(
            *bounding_box_aggs("point", "point")
        ),
        "vector-boxes",
    )
    last_block = boxes.agg(F.max("block")).first()[0] or 0
    squared_distance = " + ".join(
        f"pow(greatest(left_low[{i}] - right_high[{i}], right_low[{i}] - left_high[{i}], 0D), 2)"
        for i in range(n_axes)
    )
    pairs = (
        boxes.select("group")
        .distinct()
        .withColumns({"left": F.lit(0), "right": F.lit(0)})
    )
    for shift in reversed(range(0, last_block.bit_length(), _SPLIT_BITS)):
        intervals = (
            boxes.groupBy("group", F.shiftright("block", shift).alias("number"))
            .agg(*bounding_box_aggs("low", "high"))
            .select(
                "group", F.shiftright("number", _SPLIT_BITS), "number", "low", "high"
            )
        )
        for side in ("left", "right"):
            children = intervals.toDF(
                "group", side, f"{side}_part", f"{side}_low", f"{side}_high"
            )
            pairs = pairs.join(children, ["group", side])
        pairs = (
            pairs.filter(F.col("left_part") <= F.col("right_part"))
            .filter(F.expr(squared_distance) <= epsilon**2)
            .select(
                "group",
                F.col("left_part").alias("left"),
                F.col("right_part").alias("right"),
            )
        )
    return pairs


def _key() -> Column:
    """Return a 128-bit hash of the label and embedding, used as a join key."""
    return F.concat_ws(
        ":", *[F.hex(F.xxhash64(F.lit(i), "label", "embedding")) for i in (1, 2)]
    )


def _compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top principal axes of the unit vectors as columns, zero-padded to ``n_axes``."""
    n_dims = min(
        vectors.agg(F.max(F.size("embedding"))).first()[0] or 1, _MAX_PCA_DIMENSIONS
    )

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            rows = np.column_stack(
                [np.ones(len(batch)), _normalize_embeddings(batch["embedding"], n_dims)]
            )
            sums += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(sums.size), "moment": sums.ravel()})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "cell bigint, moment double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    sums = np.bincount(cells.to_numpy(), sums.to_numpy(), (n_dims + 1) ** 2).reshape(
        n_dims + 1, -1
    )
    moments = sums / max(sums[0, 0], 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    axes = np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(axes, [(0, 0), (0, n_axes - axes.shape[1])])


def _sort_by_grid_cell(
    vectors: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Deduplicate vectors and assign increasing ``node`` and ``block`` ids in grid cell order."""

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _normalize_embeddings(embeddings, len(axes)) @ axes
        return as_lists(axes.shape[1] * np.arange(len(points) + 1), points.ravel())

    sort_cols = ["group", "cells", "key"]
    sorted_vectors = materialize(
        vectors.groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"))
        .select(
            F.struct("label", F.size("embedding").alias("width")).alias("group"),
            _key().alias("key"),
            "copies",
            "embedding",
            project("embedding").alias("point"),
        )
        .withColumn(
            "cells", F.transform("point", lambda value: F.floor(value / epsilon))
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("node", F.monotonically_increasing_id())
        .drop("cells"),
        "grid-order",
    )
    local_block = F.floor(F.col("node").bitwiseAND((1 << _ROW_BITS) - 1) / block_size)
    blocks_per_partition = (sorted_vectors.agg(F.max(local_block)).first()[0] or 0) + 1
    return sorted_vectors.withColumn(
        "block", F.shiftright("node", _ROW_BITS) * blocks_per_partition + local_block
    )


def _normalize_embeddings(embeddings: pa.ListArray, n_dims: int) -> np.ndarray:
    """L2-normalize the embeddings, then truncate or zero-pad them to ``n_dims``."""
    lengths = lengths_of(embeddings)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    row_idx = parent_indices(lengths)
    col_idx = local_indices(lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values /= np.maximum.reduceat(np.abs(values), starts)[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, starts))[row_idx]
    normalized = np.zeros((len(lengths), n_dims))
    in_bounds = col_idx < n_dims
    normalized[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return normalized


@dataclass(frozen=True)
class _Interval:
    """A slice of the sorted vectors. Subintervals are views, so they update its ``n_links``."""

    nodes: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    units: np.ndarray
    n_links: np.ndarray

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Interval":
        order = members.field("node").to_numpy().argsort()
        nodes, copies, points, embeddings = members.take(order).flatten()
        return cls(
            nodes.to_numpy(),
            copies.to_numpy(),
            points.flatten().to_numpy().reshape(len(members), -1),
            _normalize_embeddings(embeddings, len(embeddings[0])),
            np.zeros(len(members), np.int64),
        )

    def parts(self) -> list["_Interval"]:
        if len(self.nodes) <= _LEAF_VECTORS:
            return [self]
        halves = zip(*[np.array_split(values, 2) for values in vars(self).values()])
        return [_Interval(*half) for half in halves]

    def gap(self, other: "_Interval") -> float:
        below = other.points.min(axis=0) - self.points.max(axis=0)
        above = self.points.min(axis=0) - other.points.max(axis=0)
        return np.linalg.norm(np.maximum(np.maximum(below, above), 0))


def _join_intervals(
    left: _Interval, right: _Interval, threshold: float, epsilon: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count links from ``left`` to later nodes in ``right`` and yield their local components."""
    if left.nodes[0] >= right.nodes[-1] or left.gap(right) > epsilon:
        return
    if max(len(left.nodes), len(right.nodes)) > _LEAF_VECTORS:
        for left_part in left.parts():
            for right_part in right.parts():
                yield from _join_intervals(left_part, right_part, threshold, epsilon)
        return
    is_linked = (left.units @ right.units.T >= threshold) & (
        left.nodes[:, None] < right.nodes
    )
    if is_linked.any():
        left_idx, right_idx = np.nonzero(is_linked)
        np.add.at(left.n_links, left_idx, right.copies[right_idx])
        np.add.at(right.n_links, right_idx, left.copies[left_idx])
        yield find_local_components(left.nodes[left_idx], right.nodes[right_idx])


def _join_blocks(
    batches: Iterator[pa.RecordBatch], threshold: float, epsilon: float
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield every linked node ``a`` with its root ``b`` and ``n_links``."""
    for batch in batches:
        for block_pair in zip(*batch.columns):
            left, right = (_Interval.of(block.values) for block in block_pair)
            if forests := list(_join_intervals(left, right, threshold, epsilon)):
                nodes, roots = find_local_components(
                    *map(np.concatenate, zip(*forests))
                )
                n_links = np.zeros(len(nodes), np.int64)
                for side in (left, right):
                    is_linked = side.n_links > 0
                    n_links[
                        np.searchsorted(nodes, side.nodes[is_linked])
                    ] += side.n_links[is_linked]
                yield pa.record_batch({"a": nodes, "b": roots, "n_links": n_links})
