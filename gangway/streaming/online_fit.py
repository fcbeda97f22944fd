"""Online training of the survival model on incoming labelled rows, without rereading past data.

The only state kept from previous batches is their fit and its information matrix, which together
form a quadratic approximation of their loss. Each batch minimizes its own loss plus that
approximation, so the result stays close to a fit on the full dataset.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gangway.functions.features import indicator
from gangway.operators.fitting import fit_model
from gangway.operators.logistic import INTERCEPT, Design, LogisticModel
from gangway.operators.newton import Fit, Precision
from gangway.passengers import LABEL, filter_usable_rows
from gangway.plans.modelling.training import coefficient_table
from gangway.sources.models import load_fit, save_fit
from gangway.sources.outputs import VersionedFolder
from gangway.sources.scratch import make_scratch_path
from gangway.sources.tables import stream_table
from gangway.streaming.runner import for_each_batch

# The encoding is fixed in advance so that each term has the same meaning in every batch.
_MALE_TERM = "sex=male"

# Standard deviation of each coefficient's zero-mean prior. The prior carries less weight than a
# single row and only prevents divergence on a tiny or perfectly separable first batch.
_PRIOR_STDDEV = {
    INTERCEPT: 10.0,
    "pclass": 3.0,
    _MALE_TERM: 5.0,
    "age": 0.2,
    "sibsp": 2.0,
    "parch": 2.0,
    "fare": 0.05,
}

_DESIGN = Design(
    LABEL, numeric=tuple(term for term in _PRIOR_STDDEV if term != INTERCEPT)
)

# The loss of previous batches is approximate, so a tighter tolerance would only waste a pass.
_PRECISION = Precision(mean_loss=1e-5)


class OnlineSurvivalModel:
    """An online model trained on male and female passengers, saved to ``folder`` after each batch.

    ``fit`` is the latest fit. Its row count is cumulative; its loss covers only the last batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._model_folder = f"{folder}/model"
        self._saved = VersionedFolder(spark, self._model_folder)
        self.fit = (
            load_fit(spark, self._model_folder)
            if self._saved.versions()
            else _initial_fit()
        )

    def start(self, passengers: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start training on a stream of labelled passengers, resuming from the last checkpoint."""
        return for_each_batch(passengers, self.learn, self._folder, every)

    def learn(self, batch: DataFrame, batch_id: int) -> None:
        """Update and save the model. It is versioned by batch ID, so replays are skipped."""
        if self._saved.has(batch_id):
            return
        train_df = filter_usable_rows(batch).filter(F.col("sex").isin("male", "female"))
        encoded = train_df.withColumn(_MALE_TERM, indicator(F.col("sex") == "male"))
        batch_fit = fit_model(encoded, _DESIGN, _PRECISION, earlier=self.fit)
        fit = (
            replace(batch_fit, n_rows=self.fit.n_rows + batch_fit.n_rows)
            if batch_fit
            else self.fit
        )
        save_fit(self._spark, fit, self._model_folder, version=batch_id)
        self.fit = fit

    def coefficients(self) -> DataFrame:
        """Return ``(term, coefficient, n_rows)`` for the latest fit."""
        return coefficient_table(self._spark, self.fit)


def stream_online_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the model with the trial data added since the last run; return its coefficients.

    Micro-batches hold up to ``files_per_batch`` files if set, or else what the cluster can cache.
    """
    model = OnlineSurvivalModel(
        spark, folder or make_scratch_path(spark, "online-model")
    )
    passenger_stream = stream_table(
        spark, data_dir, "trial_passengers", files_per_batch
    )
    model.start(passenger_stream, every).awaitTermination()
    return model.coefficients()


def _initial_fit() -> Fit:
    return Fit(
        model=LogisticModel(0.0, dict.fromkeys(_DESIGN.numeric, 0.0), {}),
        n_rows=0,
        log_loss=float(np.log(2)),
        is_unique=True,
        information=np.diag([stddev**-2 for stddev in _PRIOR_STDDEV.values()]),
        errors=tuple(_PRIOR_STDDEV.values()),
        loss_by_pass=(),
    )
