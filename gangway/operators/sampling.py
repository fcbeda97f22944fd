"""DataFrame-level random operations: sampling from a pool and permuting labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gangway.functions.constants import nested_literal, map_literal
from gangway.functions.draws import RandomColumns
from gangway.functions.features import indicator
from gangway.operators.ordering import with_row_numbers

MAX_INLINE_POOL = 10_000

_BUCKET_BITS = 10


def with_sampled_value(
    df: DataFrame, name: str, pool: DataFrame, random_bits: Column
) -> DataFrame:
    """Add column ``name`` with the ``value`` of a uniformly sampled row of ``pool``.

    Duplicate values act as weights. ``pool`` must have a unique ``entry_id``, and ``random_bits``
    is a random integer per row. A small pool is inlined as an array literal and a large one is
    joined by row index; both paths produce the same sample.
    """
    head = pool.orderBy("entry_id").select("value").take(MAX_INLINE_POOL + 1)
    if not head:
        raise ValueError(f"the pool for {name} is empty")
    if len(head) <= MAX_INLINE_POOL:
        array_type = f"array<{pool.schema['value'].dataType.simpleString()}>"
        values = nested_literal([row.value for row in head], array_type)
        return df.withColumn(
            name, F.get(values, F.pmod(random_bits, F.lit(len(head))).cast("int"))
        )

    indexed_pool = with_row_numbers(pool, [], ["entry_id"]).select(
        (F.col("row_number") - 1).alias("_entry"), F.col("value").alias(name)
    )
    sampled = df.withColumn("_entry", F.pmod(random_bits, F.lit(pool.count())))
    return sampled.join(indexed_pool, "_entry").select(*df.columns, name)


def with_shuffled_labels(
    trials: DataFrame, label_col: str, key: str, seed: int
) -> DataFrame:
    """Randomly permute the binary labels within each ``trial``, preserving the positive count.

    In a trial with k positives, the k rows with the smallest random hashes are labelled 1. Only
    the k-th hash is needed: a histogram locates its bucket, and only that bucket is ranked. The
    new label is then a threshold comparison, so the full input is never sorted or shuffled. There
    are no ties, because the hash is injective on the integer ``key``, which is unique per trial.
    """
    row_hash = RandomColumns(seed, "trial", key).bits("label")
    bucket = F.shiftright(row_hash, 64 - _BUCKET_BITS)

    # The window runs over one row per bucket, and both collects return one row per trial.
    trial_window = Window.partitionBy("trial")
    rows_before = F.sum("size").over(trial_window.orderBy("bucket")) - F.col("size")
    cutoff_buckets = (
        trials.groupBy("trial", bucket.alias("bucket"))
        .agg(F.count("*").alias("size"), F.sum(label_col).alias("ones"))
        .withColumn("ones_left", F.sum("ones").over(trial_window) - rows_before)
        .filter(F.col("ones_left").between(1, F.col("size")))
        .collect()
    )

    def lookup_by_trial(rows: list, field: str) -> Column:
        values = {row.trial: row[field] for row in rows}
        return F.try_element_at(map_literal(values, "bigint", "bigint"), "trial")

    candidates = trials.filter(bucket == lookup_by_trial(cutoff_buckets, "bucket"))
    cutoffs = (
        with_row_numbers(
            candidates.select("trial", row_hash.alias("ticket")), ["trial"], ["ticket"]
        )
        .filter(F.col("row_number") == lookup_by_trial(cutoff_buckets, "ones_left"))
        .collect()
    )
    return trials.withColumn(
        label_col, indicator(row_hash <= lookup_by_trial(cutoffs, "ticket"))
    )
