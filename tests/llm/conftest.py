"""Fixtures for the edge-case corpus and the empty corpus."""

import pytest

from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def corpus_dir(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def docs(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tiny, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        spark.read.parquet(f"{tiny}/{name}").limit(0).write.parquet(f"{folder}/{name}")
    return str(folder)
