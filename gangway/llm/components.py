"""Connected components of a graph given as an edge list of 64-bit node ids.

Each iteration contracts every node into the neighbour with the lowest hash, removing at least a
quarter of the nodes on average (Bögeholz, Brand and Todor, 2020). Neighbours are chosen by
aggregation and edges relabelled by salted joins, so any node degree or component size is supported.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.operators.joins import salted_join
from gangway.sources.scratch import materialize

# Once the graph shrinks to this many edges (4 MB), it is solved in a single task.
EDGES_PER_TASK = 250_000


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the ``src``-``dst`` edges and the smallest node in each one's component.

    Tasks emit these pairs instead of raw edges, preserving connectivity with one pair per node.
    """
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    left = indices[: len(src)]
    right = indices[len(src) :]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return nodes, nodes[roots]


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Map each ``node`` of the ``a``-``b`` edges to its component ``root``, ignoring self-loops."""
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    edges = materialize(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct(), "links"
    )
    if edges.count() <= links_per_task:
        return edges.coalesce(1).mapInArrow(_finish, "node bigint, root bigint")

    ranks = [
        F.struct(F.xxhash64(col, F.lit(seed)), F.col(col).alias("id")) for col in "ab"
    ]
    leaders_df = materialize(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranks).alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["id"].alias("leader")),
        "leaders",
    )
    for col, salt_col in ("ab", "ba"):
        joined_df = salted_join(
            edges, leaders_df.withColumnRenamed("node", col), col, [salt_col]
        )
        edges = joined_df.withColumnRenamed("leader", f"leader_{col}")
    contracted_edges = edges.select("leader_a", "leader_b").toDF("a", "b")
    roots_df = find_connected_components(
        contracted_edges, links_per_task, seed + 1
    ).withColumnRenamed("node", "leader")
    return salted_join(leaders_df, roots_df, "leader", ["node"], "left").select(
        "node", F.coalesce("root", "leader").alias("root")
    )


def with_component_ids(df: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``id_col`` value in the component of each row's ``node``.

    Multiple rows may share a node. A row with a null node forms a singleton component.
    """
    roots_df = salted_join(
        df, find_connected_components(edges), "node", [id_col], "left"
    )
    roots_df = materialize(
        roots_df.withColumn("root", F.coalesce("root", "node")), "components"
    )
    min_ids_df = roots_df.groupBy("root").agg(F.min(id_col).alias("component_id"))
    return (
        salted_join(roots_df, min_ids_df, "root", [id_col], "left")
        .withColumn("component_id", F.coalesce("component_id", id_col))
        .drop("root")
    )


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
