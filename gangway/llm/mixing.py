"""Temperature-based source mixing using only DataFrame operations.

A source's weight is its share of all tokens raised to an exponent between 0 and 1, then normalized.
The exponent is found by bisection to meet a target entropy and an epoch limit. Each source then
fills its share of the token budget by iterating over its document blocks, in a new random order
each epoch, until the budget is exhausted.

Each source is split into roughly sqrt(total rows) blocks. Cumulative sums are computed across
blocks and then within each block, so a large source is never processed in a single task.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.llm.tables import unique_column_name
from gangway.sources.scratch import materialize

# The default target entropy closes this fraction of the gap to the entropy of uniform weights.
DEFAULT_FLATTENING = 0.75

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes, mapping token count to number of sources.

    A corpus of n tokens has fewer than sqrt(2n) distinct sizes, regardless of the source count.
    """

    sources_by_size: Mapping[int, int]

    def power_sum(self, exponent: float) -> float:
        """Return the weight normalizer: the sum of ``size ** exponent`` over all sources."""
        return math.fsum(n * size**exponent for size, n in self.sources_by_size.items())

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights in bits, which decreases as the exponent grows."""
        total = self.power_sum(exponent)
        weights = [
            (size**exponent / total, n) for size, n in self.sources_by_size.items()
        ]
        return -math.fsum(n * weight * math.log2(weight) for weight, n in weights)

    def most_epochs(self, exponent: float, budget: float) -> float:
        """Return the smallest source's epoch count, which decreases as the exponent grows."""
        return (
            budget
            * min(self.sources_by_size) ** (exponent - 1)
            / self.power_sum(exponent)
        )

    def exponent_for(
        self, budget: float, target_entropy: float | None, max_epochs: float
    ) -> float:
        """Find the exponent that best matches the target entropy within ``max_epochs``."""
        if budget > max_epochs * self.power_sum(1):
            raise ValueError(
                f"{budget} tokens are more than {max_epochs} epochs of all sources"
            )
        if target_entropy is None:
            base_entropy = self.entropy(1)
            target_entropy = base_entropy + DEFAULT_FLATTENING * (
                self.entropy(0) - base_entropy
            )
        return max(
            _find_min_exponent(
                lambda exponent: self.entropy(exponent) <= target_entropy
            ),
            _find_min_exponent(
                lambda exponent: self.most_epochs(exponent, budget) <= max_epochs
            ),
        )


def word_token_count() -> Column:
    """Count whitespace-separated words (0 for null text), plus one end-of-document token."""
    return F.zeroifnull(F.regexp_count("text", F.lit(r"\S+"))) + 1


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    n_tokens: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a mixture of ``budget`` tokens (default: corpus size), one row per document and epoch.

    Adds the document's ``n_tokens`` (at least 1; defaults to ``word_token_count``), the ``weight``
    of its ``source``, a zero-based ``epoch`` and a ``position`` from 0 to 1. When sorted by
    position, any contiguous range follows the target weights. Each source is within half a document
    of its budget and repeats no document until all of its documents have been sampled.

    Null is treated as its own source, duplicate rows are counted separately, and empty input
    returns no rows. The result is deterministic for a given seed, regardless of partitioning.
    """
    block_key, plan_col, midpoint_col = (
        unique_column_name(docs, name) for name in ("block", "plan", "middle")
    )
    # Include the token count so rows with duplicate or null ids still spread across blocks.
    rng = RandomColumns(seed, "doc_id", "n_tokens")
    block_id = rng.integer("block", 0, math.isqrt(docs.count())).alias("block")
    token_count = F.greatest(
        word_token_count() if n_tokens is None else n_tokens, F.lit(1)
    ).cast("bigint")
    keyed_df = docs.withColumn("n_tokens", token_count).withColumn(
        block_key, F.struct("source", block_id)
    )

    blocks_df = keyed_df.groupBy(F.col(block_key).alias("key")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    schedule_df = _schedule_blocks(
        materialize(blocks_df, "mixing-blocks"),
        budget,
        target_entropy,
        max_epochs,
        seed,
    )

    block_window = Window.partitionBy(block_key, "epoch").orderBy(
        rng.bits("order"), "doc_id", "n_tokens"
    )
    running_total = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed_df.join(schedule_df.toDF(block_key, plan_col), block_key)
        .withColumns(
            {"weight": F.col(plan_col)["weight"], "epoch": F.col(plan_col)["epoch"]}
        )
        .withColumn(
            midpoint_col,
            F.col(plan_col)["start"] + running_total - F.col("n_tokens") / 2,
        )
        .withColumn("position", F.col(midpoint_col) / F.col(plan_col)["budget"])
        .filter(F.col("position") <= 1)
        .drop(block_key, plan_col, midpoint_col)
    )


def _schedule_blocks(
    blocks_df: DataFrame,
    budget: int | None,
    target_entropy: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    """Return each scheduled block's key and token offset within its source's budget, per epoch."""
    sources_df = blocks_df.groupBy("key.source").agg(F.sum("tokens").alias("size"))
    sizes = SourceSizes(dict(sources_df.groupBy("size").count().collect()))
    budget = sizes.power_sum(1) if budget is None else budget
    has_rows = bool(sizes.sources_by_size)
    exponent = (
        sizes.exponent_for(budget, target_entropy, max_epochs) if has_rows else 1.0
    )

    random_order = RandomColumns(seed, "key", "epoch").bits("blocks")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(random_order, "key")
    preceding_tokens = F.sum("tokens").over(epoch_window) - F.col("tokens")
    last_epoch = F.floor(F.col("budget") / F.col("size")).cast("int")
    return (
        blocks_df.withColumn("source", F.col("key.source"))
        .withColumn("size", F.sum("tokens").over(Window.partitionBy("source")))
        .withColumn("weight", F.pow("size", exponent) / sizes.power_sum(exponent))
        .withColumn("budget", F.round(F.col("weight") * budget))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("start", F.col("epoch") * F.col("size") + preceding_tokens)
        .filter(F.col("start") < F.col("budget"))
        .select("key", F.struct("weight", "budget", "epoch", "start"))
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the smallest exponent satisfying ``predicate``; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
