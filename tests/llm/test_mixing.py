"""Tests that source mixing respects the target entropy, epoch limit and per-source budgets."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gangway.llm.mixing import SourceSizes, mix_sources


@pytest.fixture(scope="module")
def skewed(spark):
    """Three sources with 9,000, 900 and 100 documents, at ten tokens per document."""
    return spark.range(10_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "repeat('word ', 9) AS text",
        "CASE WHEN id < 9000 THEN 'large' WHEN id < 9900 THEN 'small' END AS source",
    )


def test_exponent_meets_target_entropy_unless_limited_by_max_epochs():
    sizes = SourceSizes({900: 1, 100: 1})
    target_entropy = -0.75 * math.log2(0.75) - 0.25 * math.log2(0.25)
    assert sizes.exponent_for(1_000, target_entropy, max_epochs=4) == pytest.approx(0.5)
    assert sizes.exponent_for(1_000, 1.0, max_epochs=2.5) == pytest.approx(0.5)
    assert sizes.exponent_for(1_000, 7.0, max_epochs=9) == pytest.approx(0)
    assert sizes.exponent_for(1_000, 0.0, max_epochs=9) == 1
    with pytest.raises(ValueError, match="epochs"):
        sizes.exponent_for(5_000, None, max_epochs=4)


def test_budgets_are_filled_epoch_by_epoch_and_interleaved(skewed):
    weights = {"large": 90**0.5, "small": 3, "null": 1}
    weights = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    entropy = -sum(weight * math.log2(weight) for weight in weights.values())
    mixture = mix_sources(skewed, 50_000, entropy).toPandas().fillna({"source": "null"})
    for source, source_df in mixture.groupby("source"):
        assert source_df.weight.to_numpy() == pytest.approx(weights[source])
        assert abs(source_df.n_tokens.sum() - 50_000 * weights[source]) <= 5.5
        assert not source_df.duplicated(["doc_id", "epoch"]).any()
    assert set(mixture[mixture.source == "null"].doc_id.value_counts()) == {3, 4}
    first_decile_shares = mixture[mixture.position < 0.1].source.value_counts(
        normalize=True
    )
    assert dict(first_decile_shares) == pytest.approx(weights, abs=0.005)


def test_mixture_depends_on_seed_but_not_partitioning(skewed):
    baseline, repartitioned, reseeded = (
        set(
            mix_sources(docs, 20_000, n_tokens=F.lit(10), seed=seed)
            .drop("text")
            .collect()
        )
        for docs, seed in [(skewed, 1), (skewed.repartition(7), 1), (skewed, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_rows_with_null_ids_are_randomly_sampled_and_ordered(spark):
    docs = spark.range(1_000).selectExpr(
        "bigint(NULL) AS doc_id", "'only' AS source", "id AS n"
    )
    mixture = mix_sources(docs, 250_000, n_tokens=F.col("n")).toPandas()
    assert 400 < mixture.n.mean() < 600
    assert abs(mixture.n.corr(mixture.position)) < 0.2


def test_single_epoch_returns_all_edge_case_rows_without_python_udfs(
    docs, rows, capsys
):
    mixture = mix_sources(docs, max_epochs=1)
    assert Counter(row[:4] for row in mixture.collect()) == Counter(rows)
    mixture.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
