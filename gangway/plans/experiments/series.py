"""Experiment series in which each trial has its own dataset."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gangway.functions.draws import DEFAULT_SEED, RandomColumns
from gangway.functions.metrics import CONFUSION_CELLS
from gangway.operators.holdout import (
    DEFAULT_TRIALS,
    DEFAULT_WEIGHTS,
    assign_train_test_split,
    run_holdouts,
)
from gangway.passengers import SURVIVAL_DESIGN, is_usable, prepare
from gangway.plans.intake.passenger_csv import read_passenger_csv, write_passenger_csv
from gangway.plans.intake.stand_ins import generate_synthetic_trials
from gangway.sources.outputs import VersionedFolder, make_run_name, save_report
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import read_table

# Synthetic rows per trial, unless the size of the real passenger table requires more.
MIN_ROWS_PER_TRIAL = 10_000

_RESULTS_SCHEMA = (
    "trial bigint, attempt int, n_rows bigint, auc double, settings string"
)


def score_trials(
    trials: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run one holdout experiment per ``trial``, on that trial's usable rows.

    A trial's split depends only on the seed and its own keys, not on the other trials in the run.
    """
    split = F.when(
        is_usable(trials),
        assign_train_test_split(RandomColumns(seed, "trial", "passenger_id"), weights),
    )
    scores = run_holdouts(trials.withColumn("side", split), SURVIVAL_DESIGN)
    return scores.select("trial", "n_rows", "n_train", *CONFUSION_CELLS, "auc")


def run_pending_trials(
    trials: DataFrame,
    folder: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
    stop_after: int | None = None,
    trials_per_commit: int = 32,
) -> DataFrame:
    """Run the trials missing from the results table in ``folder`` and return the updated table.

    Trials are fitted and committed in ascending order, in batches of ``trials_per_commit``, so a
    crash loses at most one batch and partial writes are ignored. ``attempt`` numbers the calls
    that added results. ``stop_after`` limits the number of trials in this call. A series cannot
    be resumed with a different seed or different weights.
    """
    results = VersionedFolder(trials.sparkSession, folder)
    settings = f"seed {seed}, weights {[float(weight) for weight in weights]}"
    existing_results = results.read_all(_RESULTS_SCHEMA)
    last_attempt, last_settings = existing_results.agg(
        F.max("attempt"), F.max("settings")
    ).first()
    if last_settings not in (None, settings):
        raise ValueError(f"the series in {folder} was begun with {last_settings}")
    run_metadata = {
        "attempt": F.lit((last_attempt or 0) + 1),
        "settings": F.lit(settings),
    }

    n_remaining = math.inf if stop_after is None else stop_after
    while n_remaining > 0:
        batch_size = min(trials_per_commit, n_remaining)
        completed = results.read_all(_RESULTS_SCHEMA)
        pending = (
            trials.select("trial").distinct().join(completed, "trial", "left_anti")
        )
        trial_ids = [row.trial for row in pending.orderBy("trial").take(batch_size)]
        if trial_ids:
            scores = score_trials(
                trials.filter(F.col("trial").isin(trial_ids)), weights, seed
            )
            with results.commit() as path:
                scores.withColumns(run_metadata).write.parquet(path)
        if len(trial_ids) < batch_size:
            break
        n_remaining -= batch_size
    return results.read_all(_RESULTS_SCHEMA).drop("settings")


def trial_experiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the holdout experiment separately on each dataset in ``trial_passengers``."""
    return score_trials(read_table(spark, data_dir, "trial_passengers"), weights, seed)


def generated_experiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trials: int = DEFAULT_TRIALS,
    rows_per_trial: int | None = None,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Run each trial on new synthetic data round-tripped through CSV, and save the scores.

    Labels are random, so every AUC should be near 0.5. By default the total row count matches the
    passenger table, with at least 10,000 rows per trial. Under ``folder``, the CSV files go to
    ``data`` and the scores to ``scores_<start time>``. No scores are saved if any trial fails.
    """
    run_name = make_run_name("scores")
    folder = folder or make_scratch_path(spark, "generated-series")
    if rows_per_trial is None:
        n_passengers = read_table(spark, data_dir, "passengers").count()
        rows_per_trial = max(MIN_ROWS_PER_TRIAL, n_passengers // n_trials)

    name_pool = read_table(spark, data_dir, "name_pool")
    synthetic_df = generate_synthetic_trials(name_pool, n_trials, rows_per_trial, seed)
    path = write_passenger_csv(synthetic_df, f"{folder}/data", partition_by=["trial"])
    loaded = read_passenger_csv(spark, path).withColumn(
        "trial", F.col("trial").cast("bigint")
    )
    scores = score_trials(prepare(loaded, carry=["trial", "passenger_id"]), seed=seed)

    n_complete = scores.filter(
        (F.col("n_rows") == rows_per_trial) & (F.col("n_train") > 0)
    ).count()
    if n_complete != n_trials:
        raise RuntimeError(
            f"{n_trials - n_complete} trial(s) lost rows or had none to train on"
        )
    return save_report(scores, folder, run_name)


def experiment_report(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Report each trial's holdout AUC with the mean, stddev, min and max across all trials.

    The report is saved in ``folder`` as ``auc_report_<start time>``; earlier reports are kept.
    """
    run_name = make_run_name("auc_report")
    scores = trial_experiment_series(spark, data_dir, seed=seed)
    auc_stats = F.struct(
        F.avg("auc").alias("mean_auc"),
        F.stddev_samp("auc").alias("sd_auc"),
        F.min("auc").alias("min_auc"),
        F.max("auc").alias("max_auc"),
    )
    report = scores.withColumn("overall", scores.select(auc_stats).scalar())
    report = report.select("trial", "n_rows", "auc", "overall.*")
    return save_report(report, folder or make_scratch_path(spark, "reports"), run_name)


def resume_experiment_series(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_after: int = 10,
    seed: int = DEFAULT_SEED,
    folder: str | None = None,
) -> DataFrame:
    """Run the first ``stop_after`` trials, then resume the series from the saved results.

    The scores match an uninterrupted run; ``attempt`` identifies the run that produced each one.
    """
    trials = read_table(spark, data_dir, "trial_passengers")
    folder = folder or make_scratch_path(spark, "series-results")
    run_pending_trials(trials, folder, seed=seed, stop_after=stop_after)
    return run_pending_trials(trials, folder, seed=seed)
