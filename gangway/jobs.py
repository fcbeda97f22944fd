"""Registry of jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gangway.plans.evaluation import accuracy, errors, ranking
from gangway.plans.experiments import backtest, series, single_table
from gangway.plans.intake import manifests, passenger_csv, stand_ins
from gangway.plans.modelling import (
    diagnostics,
    mllib_models,
    scoring,
    selection,
    synthesis,
    training,
)
from gangway.plans.preparation import categories, cleaning, imputation, pooling
from gangway.plans.profiling import quality, survival
from gangway.streaming import feed, ingest, monitors, online_fit, outcomes

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        manifests.csv_load_typed,
        manifests.prepare_manifests,
        manifests.csv_infer_schema,
        manifests.manifest_validation,
        passenger_csv.csv_export,
        stand_ins.generate_passenger_csv,
        stand_ins.prepare_generated_passengers,
        stand_ins.draw_weighted_names,
        stand_ins.generated_value_frequencies,
        categories.index_categories,
        categories.one_hot_categories,
        categories.assemble_features,
        categories.unseen_categories,
        categories.target_encode_categories,
        cleaning.prepare_passengers,
        cleaning.derive_features,
        cleaning.dropped_rows,
        cleaning.split_holdout,
        imputation.impute_age_and_fare,
        pooling.number_pooled_rows,
        quality.missing_value_profile,
        quality.drop_bias_by_group,
        quality.frequent_text_values,
        quality.approx_category_counts,
        quality.approx_feature_quantiles,
        quality.alone_versus_shared_ticket,
        quality.feed_feature_drift,
        survival.numeric_feature_summary,
        survival.survival_by_derived_feature,
        survival.survival_cube,
        survival.feature_correlations,
        survival.label_independence_by_trial,
        mllib_models.export_mllib_model,
        mllib_models.tree_challenger,
        scoring.score_holdout,
        scoring.score_with_saved_model,
        scoring.score_manifests_to_csv,
        scoring.newcomer_accuracy,
        selection.fit_with_derived_features,
        selection.feature_ablation,
        selection.penalty_search,
        selection.learning_curve,
        training.fit_coefficients,
        training.coefficient_significance,
        training.fit_convergence_trace,
        training.fit_per_trial,
        training.retrain_with_outcomes,
        diagnostics.explain_predictions,
        diagnostics.training_row_influence,
        synthesis.synthesize_from_model,
        backtest.backtest_daily_retraining,
        series.trial_experiment_series,
        series.generated_experiment_series,
        series.experiment_report,
        series.resume_experiment_series,
        single_table.experiment_on_csv,
        single_table.predictions_on_csv,
        single_table.holdout_experiment,
        single_table.keyless_csv_experiment,
        single_table.repeated_holdout,
        single_table.label_shuffle_control,
        single_table.cross_validation,
        accuracy.auc_from_predictions,
        accuracy.bootstrap_auc_interval,
        accuracy.accuracy_and_loss,
        accuracy.calibration_table,
        accuracy.recalibrate_scores,
        accuracy.daily_auc_trend,
        errors.slice_metrics,
        errors.worst_predictions,
        errors.paired_model_comparison,
        ranking.auc_from_scores,
        ranking.auc_standard_error,
        ranking.roc_curve,
        ranking.average_precision,
        ranking.best_threshold,
        ranking.approx_auc,
        ranking.approx_roc_curve,
        feed.stream_prepare_feed,
        feed.stream_score_feed,
        feed.stream_upsert_passengers,
        ingest.stream_manifest_ingest,
        monitors.stream_hourly_completeness,
        monitors.stream_running_auc,
        outcomes.stream_match_outcomes,
        online_fit.stream_online_fit,
    )
}
