"""Bootstrap standard errors and confidence intervals for balanced accuracy."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.functions.metrics import CONFUSION_CELLS, balanced_accuracy


def bootstrap_balanced_accuracy(
    confusion_df: DataFrame,
    group_cols: Sequence[str],
    n_resamples: int = 200,
    confidence_level: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``auc``, ``std_error``, ``auc_low`` and ``auc_high`` for each group with both labels.

    ``confusion_df`` has one row of confusion counts per group. The balanced accuracy of a resample
    depends only on its four counts, which are multinomial. Sampling the counts directly is
    equivalent to resampling the scored rows and avoids rereading or copying them.
    """
    count_cols = list(CONFUSION_CELLS)

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sampled_counts = [
                np.random.default_rng(random_state).multinomial(
                    n.sum(), n / n.sum(), n_resamples
                )
                for random_state, n in zip(batch["state"], batch[count_cols].to_numpy())
            ]
            resamples = batch.loc[batch.index.repeat(n_resamples)].reset_index(
                drop=True
            )
            resamples[count_cols] = np.reshape(sampled_counts, (-1, len(count_cols)))
            yield resamples

    group_seed = F.shiftrightunsigned(
        RandomColumns(seed, *group_cols).bits("bootstrap"), 1
    )
    observed_df = confusion_df.select(
        *group_cols,
        *count_cols,
        balanced_accuracy().alias("auc"),
        group_seed.alias("state")
    ).where(F.isnotnull("auc"))
    tail_prob = (1 - confidence_level) / 2
    return (
        observed_df.mapInPandas(resample, observed_df.schema)
        .withColumn("resampled", balanced_accuracy())
        .groupBy(*group_cols, "auc")
        .agg(
            F.stddev_samp("resampled").alias("std_error"),
            F.percentile("resampled", tail_prob).alias("auc_low"),
            F.percentile("resampled", 1 - tail_prob).alias("auc_high"),
        )
    )
