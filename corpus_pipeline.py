"""Five-stage pipeline that turns raw documents into a tokenized training mixture.

Every stage takes the session, the previous stage's output and the data directory. Each result is
materialized to shared storage, so losing an executor only recomputes part of the current stage.
All stages except the last preserve their input columns.

Null text is treated as empty, and empty input produces empty output. Extra columns pass through
unchanged, except those that the last stage overwrites.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.llm.bpe import with_decoded_text, with_token_ids
from gangway.llm.exact_dedup import drop_exact_duplicates
from gangway.llm.jobs import WORD_TOKENIZER
from gangway.llm.language_id import filter_by_language_score, fit_language_model
from gangway.llm.mixing import mix_sources
from gangway.llm.simhash import drop_near_duplicates
from gangway.llm.tables import ensure_min_partitions
from gangway.llm.tokenizer_files import read_definition
from gangway.sources.scratch import materialize
from gangway.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on labelled rows and drop documents that match no language."""
    docs = ensure_min_partitions(docs)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), shingle_words=4, max_distance=4
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null sources form a single group."""
    packed_df = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix_sources(packed_df).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ``ids``, the token count ``n_tokens`` and the ``decoded`` text to every row."""
    definition = read_definition(WORD_TOKENIZER)
    encoded_df = with_token_ids(ensure_min_partitions(docs), definition)
    decoded_df = with_decoded_text(encoded_df, definition)
    return decoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
