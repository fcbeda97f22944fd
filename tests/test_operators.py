"""Tests for generic operators against native windows and joins, on broadcast and shuffle paths."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gangway.functions.constants import create_local_df
from gangway.operators import joins, ordering
from gangway.operators.encoding import build_category_index, with_one_hot
from gangway.operators.partitioning import cached, repartition_small_scan
from gangway.operators.sampling import with_shuffled_labels
from tests.compare import assert_same_rows


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows share a hot key and 10% have a null key."""
    return spark.range(20_000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 != 1 THEN string(id % 997) END AS key",
        "pmod(hash(id), 50) AS amount",
    )


def assert_dataframes_equal(actual, expected):
    assert_same_rows(actual.select(*expected.columns).toArrow(), expected.toArrow())


@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbers_match_window_function(skewed, either_join, group):
    order_by = [F.desc("amount"), "id"]
    window = Window.partitionBy(*group)
    expected = skewed.withColumns(
        {
            "row_number": F.row_number().over(window.orderBy(*order_by)).cast("bigint"),
            "group_size": F.count("*").over(window),
        }
    )
    assert_dataframes_equal(
        ordering.with_row_numbers(skewed, group, order_by), expected
    )


def test_running_totals_match_window_function(skewed, either_join):
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy(F.desc("id"))),
            "total_amount": F.sum("amount").over(window),
        }
    )
    totals = ordering.with_running_totals(
        skewed, ["key"], ["id"], ["amount"], descending=True
    )
    assert_dataframes_equal(totals, expected)


def test_running_totals_distribute_hot_key_across_partitions(skewed):
    totals = ordering.with_running_totals(skewed, ["key"], ["id"], ["amount"])
    pdf = totals.withColumn("task", F.spark_partition_id()).toPandas()
    assert pdf.task.value_counts(normalize=True).max() < 0.2


def test_running_totals_plan_does_not_grow_with_partition_count(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    ordering.with_running_totals(session.range(9), [], ["id"], ["id"]).explain()
    assert len(capsys.readouterr().out) < 5_000


def test_top_n_per_group_matches_window_function(skewed):
    order_by = [F.desc("amount"), "id"]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    expected = skewed.withColumn("place", row_number).where("place <= 7")
    assert_dataframes_equal(
        ordering.top_n_per_group(skewed, ["key"], order_by, 7), expected
    )


def test_latest_per_key_preserves_null_values_and_treats_null_time_as_oldest(spark):
    df = create_local_df(
        spark,
        [
            (1, None, 9, "a", 5),
            (1, 2, 1, "b", None),
            (1, 2, 3, None, None),
            (2, None, 4, "c", None),
        ],
        "id int, time int, tie int, value string, label int",
    )
    latest = ordering.latest_per_key(df, ["id"], ["time", "tie"], kept=["label"])
    assert sorted(map(tuple, latest.collect())) == [
        (1, 2, 3, None, 5),
        (2, None, 4, "c", None),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_native_join(skewed, either_join, how):
    lookup = skewed.groupBy("key").count().where("key IS NULL OR key NOT LIKE '1%'")
    joined = joins.lookup_join(skewed, lookup, "key", ["id"], how)
    assert_dataframes_equal(joined, skewed.join(lookup, "key", how))


def test_salted_join_mitigates_skew_from_hot_and_null_keys(
    skewed, no_automatic_broadcast
):
    joined = joins.salted_join(
        skewed, skewed.groupBy("key").count(), "key", ["id"], "left"
    )
    fractions = (
        joined.withColumn("task", F.spark_partition_id())
        .toPandas()
        .task.value_counts(True)
    )
    assert fractions.max() < 0.25


def test_grid_join_mitigates_skew_from_hot_key_on_both_sides(
    spark, no_automatic_broadcast
):
    left = spark.range(900).selectExpr("id AS a", "if(id % 3 = 0, 0, id) AS key")
    right = spark.range(600).selectExpr("id AS b", "if(id % 3 = 0, 0, id) AS key")
    joined = joins.grid_join(left, right, "key").withColumn(
        "task", F.spark_partition_id()
    )
    assert_dataframes_equal(joined, left.join(right, "key"))
    assert joined.toPandas().task.value_counts(normalize=True).max() < 0.3


def test_duplicate_rows_are_numbered_without_gaps(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "_COPIES_PER_RUN", 999)
    occurrence = (
        F.row_number().over(Window.partitionBy("key").orderBy("id")).cast("bigint") - 1
    )
    expected = skewed.select("key", occurrence.alias("occurrence"))
    assert_dataframes_equal(ordering.with_occurrence(skewed.select("key")), expected)


def test_left_join_large_table_matches_native_join(spark, skewed, either_join):
    left = spark.range(19_990, 20_010).unionAll(spark.range(19_995, 19_997))
    assert_dataframes_equal(
        joins.left_join_large_table(left, skewed, "id"), left.join(skewed, "id", "left")
    )


def test_dataframe_over_byte_limit_is_not_broadcast(spark, monkeypatch):
    long_text_df = spark.range(3).select(F.repeat(F.lit("x"), 1_000).alias("text"))
    assert joins.localize_if_small(long_text_df).collect() == long_text_df.collect()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2_000)
    assert joins.localize_if_small(long_text_df) is None


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        (["b", "a"], {"a": (0, [1.0]), "b": (1, [0.0]), "": (None, None)}),
        (
            ["a", "b", "b", ""],
            {"b": (0, [1.0, 0.0]), "": (1, [0.0, 1.0]), "a": (2, [0.0, 0.0])},
        ),
        (["a"], {"a": (0, []), "b": (None, None), "": (None, None)}),
    ],
)
def test_one_hot_ties_single_values_and_unseen_values(
    spark, either_join, training, expected
):
    index = build_category_index(
        create_local_df(spark, zip(training), "c string"), ["c"]
    )
    encoded = with_one_hot(
        create_local_df(spark, zip(expected), "c string"), index, ["c"], ["c"]
    )
    assert {row.c: (row.c_index, row.c_vec) for row in encoded.collect()} == expected


def test_label_shuffle_preserves_positive_counts_even_with_extreme_imbalance(spark):
    positive_counts = {0: 0, 1: 1, 2: 2_500, 3: 4_999, 4: 5_000}
    df = spark.range(25_000).selectExpr("id div 5000 AS trial", "id % 5000 AS id")
    is_positive = (
        F.col("id") < F.lit(list(positive_counts.values()))[F.col("trial").cast("int")]
    )
    shuffled = with_shuffled_labels(
        df.withColumn("y", is_positive.cast("int")), "y", "id", seed=1
    )
    assert dict(shuffled.groupBy("trial").sum("y").collect()) == positive_counts
    unchanged_positives = shuffled.where("trial = 2 AND id < 2500 AND y = 1")
    assert unchanged_positives.count() == pytest.approx(1_250, abs=90)


def test_scan_is_repartitioned_only_when_it_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1_000, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        2
        * repartition_small_scan(
            spark.range(1_000, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        >= parallelism
    )


def test_cached_unpersists_only_when_outermost_context_exits(skewed):
    with cached(skewed):
        with cached(skewed):
            pass
        assert skewed.storageLevel.useMemory
    assert not skewed.storageLevel.useMemory
