"""Backtesting of nightly retraining on historical feed data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gangway.functions.constants import nested_literal, create_local_df
from gangway.functions.dates import utc_date
from gangway.functions.features import indicator
from gangway.functions.metrics import log_loss_from_margin
from gangway.functions.missing import all_finite
from gangway.operators.fitting import fit_by_group, get_models
from gangway.operators.logistic import Design, with_group_margin
from gangway.operators.newton import EXACT_STANDARD_ERRORS
from gangway.operators.partitioning import cached
from gangway.passengers import FEED_ORDER_COLUMNS, LABEL, MODEL_INPUTS, NUMERIC_INPUTS
from gangway.sources.tables import read_table

_DESIGN = Design(LABEL, numeric=(*NUMERIC_INPUTS, "is_male"))


def backtest_daily_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC day of the feed, fit on earlier data and evaluate on that day's new passengers.

    Training uses each passenger's latest record and report from earlier days. Testing uses the
    passengers first received that day, labelled by their latest report overall. Only male and
    female passengers with finite inputs are included. All days are fitted in the same passes.
    """
    feed = read_table(spark, data_dir, "passenger_feed")
    days = sorted(
        day for (day,) in feed.select(_to_epoch_day("received_at")).distinct().collect()
    )

    def count_days_through(day_col: str) -> Column:
        elapsed_days = F.filter(
            nested_literal(days, "array<int>"), lambda x: x <= F.col(day_col)
        )
        return F.when(F.isnull(day_col), len(days)).otherwise(F.size(elapsed_days))

    history = _build_passenger_history(
        feed, read_table(spark, data_dir, "outcome_reports")
    )
    intervals = history.withColumns(
        {"first": count_days_through("day"), "beyond": count_days_through("next_day")}
    )
    with cached(intervals) as intervals:
        labelled = intervals.filter(
            F.isnotnull(LABEL) & (F.col("first") < F.col("beyond"))
        )
        train_df = labelled.withColumn(
            "night", F.explode(F.sequence("first", F.col("beyond") - 1))
        )
        fits = fit_by_group(train_df, "night", _DESIGN, EXACT_STANDARD_ERRORS)
        test_df = intervals.filter(
            F.col("is_new") & F.isnotnull("final_label")
        ).withColumns({"night": F.col("first") - 1, LABEL: F.col("final_label")})
        loss = F.avg(log_loss_from_margin(F.col(LABEL), F.col("margin")))
        by_day = with_group_margin(test_df, "night", get_models(fits)).groupBy("night")
        metrics = {
            day_idx: values
            for day_idx, *values in by_day.agg(F.count("*"), loss).collect()
        }

    rows = []
    for day_idx, day in enumerate(days):
        fit, (n_test, test_loss) = fits.get(day_idx), metrics.get(day_idx, (0, None))
        rows.append(
            (day, fit.n_rows if fit else 0, n_test, fit and fit.log_loss, test_loss)
        )
    schema = "test_date date, n_train bigint, n_test bigint, train_loss double, test_loss double"
    return create_local_df(spark, rows, schema)


def _to_epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(utc_date(timestamp_col)).alias("day")


def _build_passenger_history(feed: DataFrame, reports: DataFrame) -> DataFrame:
    """Build each passenger's point-in-time state, valid from the end of ``day`` to ``next_day``.

    Each day with events starts a new interval. Events are pre-aggregated by day, so the windows
    run over one row per day even for frequently updated passengers.
    """
    record = F.struct(*FEED_ORDER_COLUMNS, *MODEL_INPUTS).alias("record")
    report = F.struct("reported_at", "report_id", LABEL).alias("report")
    reports = reports.filter(F.col(LABEL).isin(0, 1) & F.isnotnull("reported_at"))
    events = feed.select(
        "passenger_id", _to_epoch_day("received_at"), record
    ).unionByName(
        reports.select("passenger_id", _to_epoch_day("reported_at"), report),
        allowMissingColumns=True,
    )
    running_window = Window.partitionBy("passenger_id").orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history = (
        events.groupBy("passenger_id", "day")
        .agg(F.max("record").alias("record"), F.max("report").alias("report"))
        .select(
            "day",
            F.lead("day").over(running_window).alias("next_day"),
            (
                F.isnotnull("record") & (F.count("record").over(running_window) == 1)
            ).alias("is_new"),
            F.max("report").over(running_window)[LABEL].alias(LABEL),
            F.max("report").over(full_window)[LABEL].alias("final_label"),
            F.max("record").over(running_window).alias("latest"),
        )
        .withColumns({name: F.col("latest")[name] for name in MODEL_INPUTS})
    )
    valid_df = history.filter(
        all_finite(history, MODEL_INPUTS) & F.col("sex").isin("male", "female")
    )
    return valid_df.withColumn("is_male", indicator(F.col("sex") == "male")).drop(
        "latest", "sex"
    )
