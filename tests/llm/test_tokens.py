"""Compare token ids, decoded texts and shard files with the tokenizers library and plain arrays."""

import hashlib
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gangway.functions.constants import create_local_df
from gangway.llm import bpe, jobs
from gangway.llm.byte_bpe import TextEncoder
from gangway.llm.token_shards import TokenShards, write_token_shards
from gangway.llm.tokenizer_files import load_tokenizer, read_definition
from gangway.llm.wavelet import WaveletMatrix

# Synthetic fragments that combine to cover every kind of word boundary.
TEXT_FRAGMENTS = [
    *"aZéÉ×ß1 \n\t.,!'<|\xa0\x85\u2003\u0301жΣ🙂",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
texts_strategy = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@cache
def library(name):
    return load_tokenizer(read_definition(name))


@cache
def encoder(name):
    return TextEncoder(read_definition(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def to_little_endian_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_edge_case_digests_match_reference_tokenizer(spark, corpus_dir, rows):
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = reference_token_ids(jobs.WORD_TOKENIZER, text)
        decoded = library(jobs.WORD_TOKENIZER).decode(ids, skip_special_tokens=False)
        digests = [
            hashlib.sha256(b).hexdigest()
            for b in (to_little_endian_bytes(ids), decoded.encode())
        ]
        expected[doc_id, len(ids), *digests] += 1
    assert (
        Counter(map(tuple, jobs.encode_and_decode(spark, corpus_dir).collect()))
        == expected
    )


@pytest.mark.parametrize("max_broadcast", [0, 300])
def test_encoding_preserves_order_of_non_broadcast_words(spark, docs, max_broadcast):
    rng = np.random.default_rng(5)
    random_rows = [(0, "".join(rng.choice(TEXT_FRAGMENTS, 30))) for _ in range(500)]
    texts = docs.filter("text IS NULL OR length(text) < 1e5").unionByName(
        create_local_df(spark, random_rows, "doc_id bigint, text string"),
        allowMissingColumns=True,
    )
    encoded = bpe.with_token_ids(
        texts, read_definition(jobs.WORD_TOKENIZER), max_broadcast
    )
    result = encoded.collect()
    assert (encoded.columns, len(result)) == (docs.columns, texts.count())
    assert [row.ids for row in result] == [
        reference_token_ids(jobs.WORD_TOKENIZER, r.text) for r in result
    ]


def test_decoding_skips_null_and_out_of_vocabulary_ids(spark):
    ids_df = create_local_df(
        spark, [([0, None, -1, 10**6, 49_407],), ([],), (None,)], "ids array<int>"
    )
    decoded = bpe.with_decoded_text(
        ids_df, read_definition(jobs.WORD_TOKENIZER)
    ).collect()
    assert [row.decoded for row in decoded] == ["! <|endoftext|>", "", ""]


@pytest.mark.parametrize("batch_size", [1, 7, 10_000])
def test_decoding_matches_reference_without_shuffle_for_any_batch_size(
    spark, batch_size, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    encoded = session.range(60, numPartitions=2).selectExpr(
        "id DIV 2 AS id",
        "slice(sequence(900, 999), int(id DIV 2) + 1, int(id DIV 2) % 17) AS ids",
        "named_struct('tags', map('a', 1.5D)) AS row",
        "'stale' AS decoded",
    )
    decoded = bpe.with_decoded_text(encoded, read_definition(jobs.WORD_TOKENIZER))
    decode = library(jobs.WORD_TOKENIZER).decode
    assert decoded.collect() == [
        (*row[:3], decode(row.ids)) for row in encoded.collect()
    ]
    decoded.explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan and " Exchange" not in plan and "Sort" not in plan
    )


def test_rejects_tokenizer_that_preserves_case_and_whitespace(docs):
    with pytest.raises(ValueError, match="each word by itself"):
        bpe.with_token_ids(docs, read_definition(jobs.BYTE_TOKENIZER))


@pytest.mark.parametrize("name", [jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER])
@settings(deadline=None, max_examples=300, database=None)
@given(texts=texts_strategy)
def test_text_splitting_preserves_token_ids(name, texts):
    assert encoder(name)(pa.array(texts)).to_pylist() == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "n_ids"),
    [(1, 1), (512, 2), (513, 3), (5_000, 256), (5_000, 257), (300_000, 70_000)],
)
def test_wavelet_matrix_queries_match_plain_array(length, n_ids):
    rng = np.random.default_rng(length)
    ids = 3 * rng.integers(0, n_ids, length)
    matrix = WaveletMatrix.of(ids)
    positions = rng.integers(0, length, 200)
    np.testing.assert_array_equal(matrix.to_array(), ids)
    np.testing.assert_array_equal(matrix.access(positions), ids[positions])
    assert matrix.rank(1, np.array([length])) == 0
    for token in (ids[0], ids[-1], ids.max()):
        occurrences = np.flatnonzero(ids == token)
        ends = np.append(positions, length)
        np.testing.assert_array_equal(
            matrix.rank(token, ends), np.searchsorted(occurrences, ends)
        )
        np.testing.assert_array_equal(
            matrix.select(token, np.arange(len(occurrences))), occurrences
        )


def tokenize_in_file_order(rows):
    sorted_rows = sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())
    )
    return [
        (doc_id, [*reference_token_ids(jobs.BYTE_TOKENIZER, text), 2])
        for doc_id, text, *_ in sorted_rows
    ]


def test_edge_case_rows_round_trip_through_shards_in_order(spark, corpus_dir, rows):
    documents = tokenize_in_file_order(rows)
    start_offsets = accumulate((len(ids) for _, ids in documents), initial=0)
    assert [
        *map(tuple, jobs.store_token_ids(spark, corpus_dir).orderBy("start").collect())
    ] == [
        (doc_id, start, len(ids), zlib.crc32(to_little_endian_bytes(ids)))
        for (doc_id, ids), start in zip(documents, start_offsets)
    ]


def test_queries_across_shards_match_concatenated_sequence(spark, docs, rows, tmp_path):
    short_docs = docs.filter("text IS NULL OR length(text) < 1e4")
    path = tmp_path / "shards"
    write_token_shards(
        short_docs, read_definition(jobs.BYTE_TOKENIZER), 2, str(path), 2_000
    )
    assert len(list(path.glob("*.parquet"))) > 12
    documents = tokenize_in_file_order([row for row in rows if len(row[1] or "") < 1e4])
    doc_offsets = [
        (doc_id, offset) for doc_id, ids in documents for offset in range(len(ids))
    ]
    tokens = [token for _, ids in documents for token in ids]

    shards = TokenShards(spark, str(path))
    assert dict(shards.between(1_500, 9_000).collect()) == dict(
        [*enumerate(tokens)][1_500:9_000]
    )
    assert shards.between(len(tokens), 10**9).collect() == []
    assert dict(shards.counts([2, 13, 50_000]).collect()) == {
        token: tokens.count(token) for token in (2, 13, 50_000)
    }
    assert sorted(map(tuple, shards.occurrences(13).collect())) == [
        (position, *doc_offsets[position])
        for position, token in enumerate(tokens)
        if token == 13
    ]
