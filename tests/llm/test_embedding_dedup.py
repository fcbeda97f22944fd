"""Tests that the grid order join finds exactly the same edges as an all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from gangway.functions.constants import create_local_df
from gangway.llm.embedding_dedup import (
    find_candidate_block_pairs,
    find_embedding_duplicates,
)
from tests.llm.corpus import components


def make_test_vectors():
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(60, 6))
    points = centroids[rng.integers(0, 60, 900)] + rng.normal(0, 0.15, (900, 6))
    chain = [[math.cos(step / 6), math.sin(step / 6), 0, 0, 0, 0] for step in range(15)]
    vectors = [(v, int(rng.random() < 0.2)) for v in points.tolist()] + [
        (v, 2) for v in chain
    ]
    vectors += [vectors[0]] * 400 + [(vectors[1][0], None)] * 2
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [-0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    edge_cases += [[1e-200, 1e-200], [1e200, 1e200], [1.0, 1.0, 0.0], [3.0]]
    vectors += [(vector, 2) for vector in edge_cases * 2]
    rows = [(5_000 - 3 * i, vector, label) for i, (vector, label) in enumerate(vectors)]
    return [*rows, rows[7], (None, *rows[8][1:]), (None, None, None)]


def brute_force_dedup(rows, threshold):
    groups = {}
    neighbours = {i: [] for i in range(len(rows))}
    for i, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [0], dtype=float)
        if label is not None and np.isfinite(values).all() and values.any():
            groups.setdefault((label, len(values)), {})[i] = values / math.hypot(
                *values
            )
    for unit_vectors in groups.values():
        indices, matrix = np.array([*unit_vectors]), np.array([*unit_vectors.values()])
        for i, is_similar in zip(indices, matrix @ matrix.T >= threshold):
            neighbours[i] = [j for j in indices[is_similar].tolist() if j != i]
    for component in components(neighbours):
        min_id = min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )
        yield from (
            (rows[i][0], len(neighbours[i]), min_id, rows[i][0] == min_id)
            for i in component
        )


@pytest.mark.parametrize(("partitions", "block_size"), [(8, 16), (1, 2_048)])
def test_edges_and_components_match_brute_force(spark, partitions, block_size):
    rows = make_test_vectors()
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    vectors = create_local_df(
        session, rows, "vec_id bigint, embedding array<double>, label int"
    )
    conflicting_df = vectors.selectExpr(
        "*", "1 AS key", "1 AS node", "1 AS n_links", "1 AS group"
    )
    result = find_embedding_duplicates(
        conflicting_df, 0.98, block_size=block_size
    ).collect()
    assert Counter(map(tuple, result)) == Counter(brute_force_dedup(rows, 0.98))


def test_distant_blocks_are_never_paired(spark):
    points = spark.range(300).selectExpr(
        "0 AS group", "id AS block", "array(id * 0.15D) AS point"
    )
    pairs = {
        (row.left, row.right)
        for row in find_candidate_block_pairs(points, 1, epsilon=0.2).collect()
    }
    assert pairs == {(i, j) for i in range(300) for j in (i, i + 1) if j < 300}
