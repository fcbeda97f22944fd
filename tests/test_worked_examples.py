"""Tests that compare job output on small synthetic datasets with hand-computed values and MLlib."""

import math
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from gangway.jobs import JOBS
from gangway.sources.tables import read_table
from tests.made_up import HEADER, START, write_tables

COLUMNS = "passenger_id survived pclass full_name sex age sibsp parch ticket fare cabin embarked"
PASSENGERS = [
    (1, 0, 3, "Oak, Mr. Al", "male", 20.0, 0, 0, "T1", 10.0, "C1", "S"),
    (2, 1, 1, "Elm, Mrs. Bo", "female", 40.0, 1, 0, "T1", 30.0, "C1", "S"),
    (3, 0, 3, "Oak, Mr. Al", "male", 66.0, 0, 0, "T1", 20.0, "C1", "S"),
    (4, 1, 3, "Fir, Miss. Cy", "male", math.nan, 0, 0, "", 5.0, "", "Q"),
]
# Scores from model "a" for passengers 1 to 10, of whom the first four survived.
SCORES = [0.9, 0.8, 0.6, 0.4, 0.7, 0.55, 0.3, 0.2, 0.1, 0.05]
LINES = [
    HEADER,
    '1,0,3,"Oak, Mr. Al",male,20,0,0,T1,10.5,C1,S',
    "2,1,1,Bo,female,,1,0,T1,30,C1,S",
    "3,1,2nd,Cy,female,9,1,0,T1,30,C1,S",
    "4,1,2",
]

DAY = START.date()
NEXT_DAY = START.date() + timedelta(1)
ALL, MODEL_A = "true", "model_name = 'a'"
SAMPLE_PASSENGER_FIELDS = (0, 3, "Oak, Mr. Al", "male")


@pytest.fixture(scope="module")
def handful(tmp_path_factory):
    passengers = [dict(zip(COLUMNS.split(), row)) for row in PASSENGERS]
    record = passengers[1] | {
        "record_id": 1,
        "passenger_id": 9,
        "sex": "F",
        "age": 70.0,
        "fare": 20.0,
    }
    scores = [
        (i, "a", i, int(i <= 4), score, START + timedelta(i > 5))
        for i, score in enumerate(SCORES, 1)
    ]
    scores += [
        (10 + i, "b", i, y, 0.2, None) for i, y in [(1, 1), (2, 1), (5, 0), (6, None)]
    ]
    score_columns = [
        "score_id",
        "model_name",
        "passenger_id",
        "survived",
        "score",
        "scored_at",
    ]
    return write_tables(
        tmp_path_factory.mktemp("handful"),
        passengers=passengers,
        trial_passengers=[row | {"trial": 7} for row in passengers]
        + [passengers[3] | {"trial": 2}],
        passenger_feed=[record | {"recorded_at": START, "received_at": START}] * 2,
        outcome_reports=[
            record | {"report_id": hours, "reported_at": START + timedelta(hours=hours)}
            for hours in (-1, 0, 168, 168, 169)
        ],
        outside_scores=[dict(zip(score_columns, row)) for row in scores],
        manifest_lines=[
            {"file_id": 1, "line_no": i, "line_text": text}
            for i, text in enumerate(LINES, 1)
        ],
    )


@pytest.mark.parametrize(
    ("job", "column", "area"),
    [("auc_from_predictions", "prediction", 0.7083)],
)
def test_auc_matches_mllib_evaluator(spark, handful, job, column, area):
    scores_df = read_table(spark, handful, "outside_scores").filter(MODEL_A)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=column, labelCol="survived"
    )
    mllib_auc = evaluator.evaluate(
        scores_df.selectExpr("*", "double(score > 0.5) AS prediction")
    )
    assert JOBS[job](spark, handful).filter(MODEL_A).first().auc == pytest.approx(
        mllib_auc
    )
    assert mllib_auc == pytest.approx(area, abs=5e-5)


def test_category_indexes_and_feature_vectors_match_mllib_pipeline(spark, tiny):
    passengers_df = read_table(spark, tiny, "passengers").drop("ticket").dropna()
    feature_columns = ["pclass", "slots", "age", "sibsp", "parch", "fare"]
    stages = [
        StringIndexer(inputCol="sex", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="slots"),
        VectorAssembler(inputCols=feature_columns, outputCol="vector"),
    ]
    encoded_df = Pipeline(stages=stages).fit(passengers_df).transform(passengers_df)
    expected_df = encoded_df.select(
        "passenger_id", "index", *map(vector_to_array, ("slots", "vector"))
    )
    actual_df = JOBS["one_hot_categories"](spark, tiny).join(
        JOBS["assemble_features"](spark, tiny), "passenger_id"
    )
    actual_df = actual_df.select("passenger_id", "sex_index", "sex_vec", "features")
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )
