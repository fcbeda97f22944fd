"""Holdout evaluation: split the data, fit on the training set and evaluate on the test set."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.functions.metrics import balanced_accuracy, confusion_counts
from gangway.operators.fitting import fit_by_group, fit_subsets, get_models
from gangway.operators.logistic import Design, with_group_margin, with_predictions
from gangway.operators.newton import Fit
from gangway.operators.partitioning import cached, generate_key_sequence
from gangway.operators.sampling import with_shuffled_labels
from gangway.sources.scratch import checkpoint_reliably

TRAIN, TEST = "train", "test"

# Default train/test split proportions and number of repeated trials.
DEFAULT_WEIGHTS = (0.7, 0.3)
DEFAULT_TRIALS = 30


def assign_train_test_split(
    rng: RandomColumns, weights: Sequence[float] = DEFAULT_WEIGHTS
) -> Column:
    """Assign each row independently to ``train`` or ``test``, in proportion to the two weights."""
    return rng.weighted_choice("side", dict(zip((TRAIN, TEST), weights, strict=True)))


def run_holdouts(trials_df: DataFrame, design: Design) -> DataFrame:
    """Run a holdout evaluation on the rows of each ``trial``, sharing scans across trials.

    ``side`` holds each row's split; a row with a null side only keeps its trial in the output.
    Returns per trial ``n_rows``, ``n_positive``, ``n_train``, ``n_test``, the confusion counts of
    the test rows that could be scored, and their ``auc``.
    """
    with cached(trials_df.select("trial", "side", *design.columns)) as cached_df:
        fits = fit_by_group(cached_df.filter(F.col("side") == TRAIN), "trial", design)
        return _count_outcomes(cached_df, design, fits)


def repeat_holdout(
    df: DataFrame,
    key_col: str,
    design: Design,
    n_trials: int = DEFAULT_TRIALS,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    shuffle_labels: bool = False,
) -> DataFrame:
    """Return the ``run_holdouts`` metrics for ``n_trials`` random splits of the same data.

    The input is cached once. The per-trial copies exist only inside the running tasks.
    """
    trial_ids = F.sequence(
        F.lit(1).cast("bigint"), F.lit(n_trials).cast("bigint"), F.lit(1)
    )
    with cached(df.select(key_col, *design.columns)) as cached_df:
        trials_df = cached_df.withColumn("trial", F.explode(trial_ids))
        if shuffle_labels:
            trials_df = with_shuffled_labels(trials_df, design.label, key_col, seed)
        split_df = trials_df.withColumn(
            "side",
            assign_train_test_split(RandomColumns(seed, "trial", key_col), weights),
        )
        train_df = split_df.filter(F.col("side") == TRAIN)
        if shuffle_labels:
            fits = fit_by_group(train_df, "trial", design)
        else:
            fits = fit_subsets(train_df, "trial", cached_df, design)
        metrics_df = _count_outcomes(split_df, design, fits)
    count_cols = [name for name in metrics_df.columns if name != "auc"]
    trial_ids_df = generate_key_sequence(df.sparkSession, n_trials, "trial")
    return trial_ids_df.join(metrics_df, "trial", "left").fillna(0, count_cols)


def cross_validate(
    df: DataFrame,
    key_col: str,
    design: Design,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random 1-based ``fold`` and each row's out-of-fold prediction."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    folds_df = df.withColumn(
        "fold", RandomColumns(seed, key_col).integer("fold", 1, n_folds)
    )
    with cached(folds_df.select("fold", *design.columns)) as cached_df:
        exploded_df = cached_df.withColumn(
            "held_out", F.explode(F.sequence(F.lit(1), F.lit(n_folds)))
        )
        train_df = exploded_df.filter(F.col("held_out") != F.col("fold"))
        fits = fit_subsets(train_df, "held_out", cached_df, design)
    return with_predictions(with_group_margin(folds_df, "fold", get_models(fits)))


def _count_outcomes(
    trials_df: DataFrame, design: Design, fits: Mapping[int, Fit]
) -> DataFrame:
    """Compute per-trial metrics, checkpointed so they no longer depend on the caller's cache."""
    split, label = F.col("side"), F.col(design.label)
    scored_df = with_predictions(
        with_group_margin(trials_df, "trial", get_models(fits))
    )
    counts_df = scored_df.groupBy("trial").agg(
        F.count(split).alias("n_rows"),
        F.count_if(split.isNotNull() & (label == 1)).alias("n_positive"),
        F.count_if(split == TRAIN).alias("n_train"),
        F.count_if(split == TEST).alias("n_test"),
        *confusion_counts(F.when(split == TEST, label), F.col("prediction")),
    )
    return checkpoint_reliably(
        counts_df.withColumn("auc", balanced_accuracy()).sortWithinPartitions("trial")
    )
