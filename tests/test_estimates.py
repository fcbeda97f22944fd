"""Sketch and bootstrap estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from gangway.passengers import TEXT_COLUMNS
from gangway.plans.evaluation import accuracy
from gangway.plans.profiling import quality
from gangway.result_sql import get_result_sql
from tests.brute_force import table
from tests.compare import run_sql

parametrize_all_datasets = pytest.mark.parametrize(
    "data_dir", ["tiny", "sample", "awkward", "empty"], indirect=True
)


@parametrize_all_datasets
def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    unpivoted = table(
        data_dir, "passengers UNPIVOT (v FOR feature IN (age, fare)) WHERE NOT isnan(v)"
    )
    groups = dict(
        list(unpivoted.fillna({"pclass": -99}).groupby(["pclass", "feature"]).v)
    )
    result = quality.approx_feature_quantiles(spark, data_dir).fillna(-99).collect()
    assert len(result) == len(groups) * len(quality.PERCENTILES)
    for row in result:
        values = groups[row.pclass, row.feature]
        target_rank = len(values) * row.pct / 100
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values)
        assert row.estimate in set(values)
        assert (values < row.estimate).sum() <= target_rank + tolerance
        assert (values <= row.estimate).sum() >= target_rank - tolerance


@parametrize_all_datasets
def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    passengers = table(data_dir, "passengers")
    result = quality.approx_category_counts(spark, data_dir).collect()
    assert len(result) == 5
    for name, n_values, n_distinct in result:
        assert n_values == passengers[name].count()
        assert n_distinct == pytest.approx(passengers[name].nunique(), rel=0.03, abs=2)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark, tmp_path):
    unique_df = spark.range(90_000, numPartitions=1).select(
        *[F.concat(F.lit(name), "id").alias(name) for name in TEXT_COLUMNS]
    )
    estimates = []
    for name, df in {
        "once": unique_df,
        "twice": unique_df.union(unique_df).repartition(7),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}/passengers.parquet")
        counts = quality.approx_category_counts(spark, f"{tmp_path}/{name}")
        estimates.append([row.n_distinct for row in counts.collect()])
    assert estimates[0] == estimates[1] == pytest.approx([90_000] * 5, rel=0.03)


@parametrize_all_datasets
def test_bootstrap_matches_binomial_standard_error(spark, data_dir):
    exact = (
        run_sql(data_dir, get_result_sql()["auc_from_predictions"]).to_pandas().dropna()
    )
    result = (
        accuracy.bootstrap_auc_interval(spark, data_dir)
        .toPandas()
        .set_index("model_name")
    )
    assert set(result.index) == set(exact.model_name)
    for model, tp, fp, tn, fn, auc in exact.itertuples(index=False):
        row = result.loc[model]
        assert row.auc == pytest.approx(auc)
        assert 0 <= row.auc_low <= row.auc_high <= 1
        if min(tp, fp, tn, fn) >= 20:
            std_error = np.sqrt(tp * fn / (tp + fn) ** 3 + tn * fp / (tn + fp) ** 3) / 2
            assert row.std_error == pytest.approx(std_error, rel=0.2)
            assert row.auc_low == pytest.approx(
                auc - 1.96 * std_error, abs=0.8 * std_error
            )
            assert row.auc_high == pytest.approx(
                auc + 1.96 * std_error, abs=0.8 * std_error
            )


def test_bootstrap_is_deterministic_per_seed(spark, tiny):
    baseline, same_seed, different_seed = (
        sorted(accuracy.bootstrap_auc_interval(spark, tiny, seed=seed).collect())
        for seed in (1, 1, 2)
    )
    assert baseline == same_seed != different_seed
