"""Jobs that run each corpus operator on a full table in a data directory with default settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label). Jobs that train a model select a holdout set
by a checksum of the document id and flag those rows, so accuracy can be measured on unseen data.
"""

import hashlib
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.llm.bpe import with_decoded_text, with_token_ids
from gangway.llm.embedding_dedup import find_embedding_duplicates
from gangway.llm.exact_dedup import find_exact_duplicates
from gangway.llm.language_id import fit_language_model, with_language
from gangway.llm.mixing import mix_sources
from gangway.llm.quality import fit_quality_model, with_quality
from gangway.llm.ragged import lengths_of, lengths_to_offsets
from gangway.llm.sharding import plan_shards, build_shard_index
from gangway.llm.simhash import find_near_duplicates
from gangway.llm.tables import ensure_min_partitions
from gangway.llm.token_shards import TokenShards, write_token_shards
from gangway.llm.tokenizer_files import read_definition
from gangway.llm.toxicity import fit_toxicity_model, with_toxicity
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# DuckDB SQL equivalent of ``find_exact_copies``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    model = fit_language_model(docs.filter(~held_out))
    return with_language(docs, model).select("doc_id", held_out, "lang_pred", "score")


def assign_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16, folder: str | None = None
) -> DataFrame:
    """Assign documents to size-balanced shards, with ``slot`` as the position within the shard.

    The slot map is saved in ``folder`` as an update of any existing map. The balancing strategy
    (``law``) is ``bytes``. Adding a shard requires a new map version, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir, "documents")
    slot_map = plan_shards(
        docs, folder or make_scratch_path(spark, "slot-map"), n_shards
    )
    return build_shard_index(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def find_near_vectors(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster embeddings per label, linking pairs with cosine similarity >= ``threshold``."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the word-level BPE and hash the ids and decoded text."""
    definition = read_definition(WORD_TOKENIZER, tokenizer_dir)
    encoded_df = with_token_ids(_read_documents(spark, data_dir), definition)

    # Passing the ids through lets Spark assemble and hash them in a single Python worker.
    @F.arrow_udf("struct<ids: array<int>, ids_sha256: string>")
    def with_digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            digests = pa.array(
                hashlib.sha256(data).hexdigest() for data in _to_little_endian(ids)
            )
            yield pa.StructArray.from_arrays([ids, digests], ["ids", "ids_sha256"])

    hashed_df = encoded_df.select("doc_id", with_digest("ids").alias("tokens"))
    return with_decoded_text(hashed_df.select("doc_id", "tokens.*"), definition).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate component id."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 2,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write byte-level BPE ids as wavelet shards and read back a summary of each document."""
    folder = folder or make_scratch_path(spark, "token-shards")
    definition = read_definition(BYTE_TOKENIZER, tokenizer_dir)
    write_token_shards(
        read_table(spark, data_dir, "documents"), definition, end_id, folder
    )

    def summarize(ids: pa.ListArray) -> dict:
        return {
            "n_tokens": lengths_of(ids),
            "ids_crc32": [*map(zlib.crc32, _to_little_endian(ids))],
        }

    return TokenShards(spark, folder).documents(
        summarize, "n_tokens bigint, ids_crc32 bigint"
    )


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Train on two thirds of the labels and score the quality of every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=3, fold=1)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(with_quality(docs, model), held_out, threshold)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mixture with more uniform source weights."""
    mixture_df = mix_sources(read_table(spark, data_dir, "documents"))
    return mixture_df.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "position"
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained after deduplicating on exact text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train on three quarters of the labels and score the toxicity of every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4, fold=2)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(with_toxicity(docs, model), held_out, threshold)


JOBS = {
    job.__name__: job
    for job in (
        identify_languages,
        assign_shards,
        find_near_vectors,
        encode_and_decode,
        find_near_copies,
        store_token_ids,
        score_quality,
        mix_documents,
        find_exact_copies,
        score_toxicity,
    )
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _is_held_out(folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out, "score", predicted)


def _to_little_endian(id_lists: pa.ListArray) -> Iterator[memoryview]:
    """Encode each list of ids as little-endian unsigned 32-bit integers."""
    ids = id_lists.flatten().to_numpy()
    return (
        ids[start:end].astype("<u4").data
        for start, end in pairwise(lengths_to_offsets(lengths_of(id_lists)))
    )
