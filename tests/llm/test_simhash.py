"""Compare SimHash groups and connected components with brute-force implementations."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from gangway.functions.constants import create_local_df
from gangway.llm import simhash
from gangway.llm.components import find_connected_components
from gangway.llm.jobs import find_near_copies
from gangway.sources.tables import read_table
from tests.llm.corpus import components


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_groups(fingerprints, distance=4):
    return components(
        {
            a: [b for b in fingerprints if ((a ^ b) % 2**64).bit_count() <= distance]
            for a in fingerprints
        }
    )


def find_linked_groups(edges):
    neighbours = defaultdict(list)
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    return {frozenset(group) for group in components(neighbours) if len(group) > 1}


def test_edge_case_fingerprints_and_groups_match_reference(spark, corpus_dir, rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    groups = find_near_duplicate_groups({value for _, value in fingerprints})
    assert any(len(group) > 1 for group in groups)
    min_doc_ids = {
        value: min(
            (i for i, other in fingerprints if other in group and i is not None),
            default=None,
        )
        for group in groups
        for value in group
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[value]) for doc_id, value in fingerprints
    ]
    assert Counter(
        map(tuple, find_near_copies(spark, corpus_dir).collect())
    ) == Counter(expected)


def test_deduplication_shuffles_text_column_once(spark, tiny, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    simhash.drop_near_duplicates(read_table(session, tiny, "documents")).explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1


@pytest.mark.parametrize(
    ("distance", "assumed_size"), [(4, 1_000), (4, 10**10), (1, 1_000)]
)
def test_finds_all_near_duplicates_in_skewed_buckets(
    spark, monkeypatch, distance, assumed_size
):
    segments = simhash.plan_segments(assumed_size, distance)
    monkeypatch.setattr(simhash, "plan_segments", lambda *_: segments)
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(22) << 21 for _ in range(60)}
    for _ in range(400):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints |= {base, base ^ sum(1 << bit for bit in flipped_bits)}
    fingerprints = {value - 2**63 for value in fingerprints}

    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = simhash.find_hamming_edges(fingerprints_df, distance, part_size=8).collect()
    expected = {
        frozenset(group)
        for group in find_near_duplicate_groups(fingerprints, distance)
        if len(group) > 1
    }
    assert find_linked_groups(edges) == expected


@pytest.mark.parametrize("distance", range(9))
@pytest.mark.parametrize("size", [0, 10**3, 10**6, 10**11])
def test_segments_are_disjoint_and_radii_cover_max_distance(size, distance):
    segments = simhash.plan_segments(size, distance)
    assert sum(segment.radius + 1 for segment in segments) > distance
    bits = [segment.shift + i for segment in segments for i in range(segment.width)]
    assert len(set(bits)) == len(bits) and max(bits) < 64


@pytest.mark.parametrize(
    ("size", "n_segments"), [(10**3, 3), (10**8, 3), (10**9, 3), (10**10, 2)]
)
def test_uses_fewer_segments_only_for_very_large_inputs(size, n_segments):
    assert len(simhash.plan_segments(size, max_distance=4)) == n_segments


def test_finds_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(-(10**12), 10**12), 700)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *[(nodes[100], leaf) for leaf in nodes[100:500]],
    ]
    edges += zip(nodes[500::2], nodes[501::2])
    roots = find_connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), links_per_task=50
    )
    nodes_by_root = defaultdict(list)
    for node, root in roots.collect():
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        map(sorted, find_linked_groups(edges))
    )
