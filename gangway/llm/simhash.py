"""Near-duplicate detection with SimHash fingerprints and multi-index hashing.

The 64 bits are split into segments, each indexed by its own hash table. Two fingerprints within a
small Hamming distance are even closer in at least one segment, so probing a small Hamming ball
around each bucket finds every such pair. Candidates are then verified against the full Hamming
distance (Norouzi, Punjani and Fleet, 2012).

Fingerprints are deduplicated before indexing, skewed buckets are split into sub-buckets, and each
task emits one edge per fingerprint instead of every verified pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.constants import nested_literal
from gangway.llm.components import find_local_components, with_component_ids
from gangway.llm.ragged import (
    to_bytes,
    lengths_of,
    lengths_to_offsets,
    parent_indices,
    local_indices,
    slice_by_weight,
)
from gangway.llm.tables import unique_column_name
from gangway.llm.words import apply_text_udf
from gangway.operators.joins import broadcast_if_small
from gangway.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# A bucket key packs the segment value into this many low bits, with the segment index above them.
_VALUE_BITS = 32
_PAIRS_PER_BATCH = 1 << 19
# Rough estimate of how many pairs can be verified in the time it takes to shuffle and join a probe.
_PAIRS_PER_PROBE = 100


@dataclass(frozen=True)
class Segment:
    """A range of ``width`` bits starting at ``shift``, probed within Hamming ``radius``."""

    shift: int
    width: int
    radius: int

    def ball(self) -> list[int]:
        """Return the Hamming ball as XOR masks with at most ``radius`` bits set."""
        bits = [1 << position for position in range(self.width)]
        return [
            sum(subset)
            for n in range(self.radius + 1)
            for subset in combinations(bits, n)
        ]

    def work(self, n_fingerprints: int) -> float:
        """Estimate the probing cost in verified pairs, assuming uniformly spread fingerprints."""
        n_buckets = 2**self.width
        n_occupied = -n_buckets * math.expm1(-n_fingerprints / n_buckets)
        ball_size = sum(math.comb(self.width, n) for n in range(self.radius + 1))
        return ball_size * (
            n_occupied * _PAIRS_PER_PROBE + n_fingerprints**2 / n_buckets
        )


def plan_segments(n_fingerprints: int, max_distance: int) -> list[Segment]:
    """Choose segments so that every pair within ``max_distance`` is within some segment's radius.

    Wider segments reduce bucket collisions but need much larger Hamming balls, and every probe is
    a shuffled row. All plans find the same pairs, so the cheapest one is returned.
    """
    segment_counts = range(2, max(max_distance // 2 + 1, 2) + 1)
    plans = [_build_segments(count, max_distance) for count in segment_counts]
    return min(
        plans, key=lambda plan: sum(segment.work(n_fingerprints) for segment in plan)
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of the full text: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text hashes to 0. Tied bits are 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. The component
    id is the smallest ``doc_id`` in the connected component, or null if all of its ids are null.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    fingerprints_df = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            fingerprint(shingle_words).alias("node"),
        ),
        "fingerprints",
    )
    edges_df = find_hamming_edges(
        fingerprints_df.select(F.col("node").alias("fingerprint")), max_distance
    )
    return with_component_ids(fingerprints_df, "doc_id", edges_df).select(
        "doc_id", "text_hash", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unmodified copy of the row with the smallest id in each component.

    Distinct texts that tie for the smallest id are all kept, including when every id is null.
    """
    # A string key has the same type on both sides, so deduplication can reuse the join's shuffle.
    join_key = unique_column_name(docs, "row")
    canonical_keys_df = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .filter(F.equal_null("doc_id", "component_id"))
        .select(F.concat_ws(":", "doc_id", "text_hash").alias(join_key))
    )
    keyed_df = docs.withColumn(join_key, F.concat_ws(":", "doc_id", F.xxhash64("text")))
    return (
        keyed_df.join(canonical_keys_df, join_key, "left_semi")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, part_size: int = 512
) -> DataFrame:
    """Return edges ``a``, ``b`` between ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would. Buckets
    are split into sub-buckets of about ``part_size`` to bound the rows and pairs held in memory.
    """
    distinct_df = materialize(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    segments = plan_segments(distinct_df.count(), max_distance)
    bucket_keys = [
        F.shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
            (1 << segment.width) - 1
        )
        + (segment_index << _VALUE_BITS)
        for segment_index, segment in enumerate(segments)
    ]
    entries_df = distinct_df.withColumn("key", F.explode(F.array(*bucket_keys)))
    skewed_buckets_df = broadcast_if_small(
        entries_df.groupBy("key")
        .agg(F.ceil(F.count("*") / part_size).alias("n_parts"))
        .filter(F.col("n_parts") > 1)
    )
    n_parts = F.coalesce("n_parts", F.lit(1))
    sub_buckets_df = (
        entries_df.join(skewed_buckets_df, "key", "left")
        .groupBy("key", F.pmod(F.xxhash64("fingerprint"), n_parts).alias("part"))
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )

    masks_by_segment = nested_literal(
        [segment.ball() for segment in segments], "array<array<bigint>>"
    )
    probe_masks = F.get(
        masks_by_segment, F.shiftright("own_key", _VALUE_BITS).cast("int")
    )
    # Compare each pair of sub-buckets only once, and skip the self-comparison for singletons.
    last_own_part = F.col("own_part") - (F.size("own_members") == 1).cast("int")
    probes_df = (
        sub_buckets_df.toDF(*[f"own_{name}" for name in sub_buckets_df.columns])
        .withColumn("mask", F.explode(probe_masks))
        .withColumn("key", F.col("own_key").bitwiseXOR(F.col("mask")))
        .filter(F.col("key") <= F.col("own_key"))
        .join(skewed_buckets_df, "key", "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .filter((F.col("mask") != 0) | (F.col("part") <= last_own_part))
    )
    # Bits set in all of one sub-bucket and none of the other differ in every pair between them.
    distance_lower_bound = F.expr(
        "bit_count(own_in_all & ~in_any | in_all & ~own_in_any)"
    )
    return (
        probes_df.join(sub_buckets_df, ["key", "part"])
        .filter(distance_lower_bound <= max_distance)
        .select("own_members", "members")
        .mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance),
            "a bigint, b bigint",
        )
    )


def _build_segments(count: int, max_distance: int) -> list[Segment]:
    widths = [(BITS + i) // count for i in range(count)]
    radii = [(max_distance + 1 + i) // count - 1 for i in range(count)]
    return [
        Segment(sum(widths[:i]), widths[i], radii[i])
        for i in range(count)
        if radii[i] >= 0
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    n_words = lengths_of(words)
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    n_shingles = np.maximum(n_words - shingle_words + 1, 1) * has_words

    # Append a space to every word so that each shingle is a contiguous byte slice.
    word_bytes, word_offsets = to_bytes(
        pc.binary_join_element_wise(words.flatten(), "", " ")
    )
    starts = np.repeat(lengths_to_offsets(n_words)[:-1], n_shingles) + local_indices(
        n_shingles
    )
    ends = starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(word_offsets[starts].data, (word_offsets[ends] - 1).data)
    hashes = np.fromiter(
        (digest(data[a:b], HASH_SEED) for a, b in spans), "<u8", len(starts)
    )

    # A per-text histogram of each byte's 256 values takes an eighth of the steps of counting bits.
    byte_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    bin_offsets = parent_indices(n_shingles) * 256
    bit_counts = np.hstack(
        [
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            @ (1.0 * byte_bits)
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    majority = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").ravel())


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the full Hamming distance of every pair across each row's two lists and yield edges."""
    for batch in batches:
        n_left, n_right = map(lengths_of, batch.columns)
        for rows in slice_by_weight(n_left * n_right, _PAIRS_PER_BATCH):
            left, right = (
                column[rows].flatten().to_numpy() for column in batch.columns
            )
            n_candidates = np.repeat(n_right[rows], n_left[rows])
            candidate_starts = np.repeat(
                lengths_to_offsets(n_right[rows])[:-1], n_left[rows]
            )
            a = np.repeat(left, n_candidates)
            b = right[
                np.repeat(candidate_starts, n_candidates) + local_indices(n_candidates)
            ]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            nodes, roots = find_local_components(a[is_match], b[is_match])
            yield pa.record_batch({"a": nodes, "b": roots})
