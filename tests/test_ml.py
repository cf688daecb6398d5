"""Classifier: held-out accuracy floor, saved model equals fitted model, stream equals batch."""

import os

import pytest
from pyspark.sql import functions as F

from farebox.ml.forest import (
    FEATURES,
    decode_labels,
    feature_lines,
    split_train_test,
    libsvm_lines,
    load_model,
    persist_model,
    score_batch,
    train_and_save,
    train_forest,
)
from farebox.sinks.topics import publish_messages
from farebox.sources.tables import read_table
from farebox.streaming.scoring import score_stream
from tests.conftest import data_root


@pytest.fixture(scope="module")
def samples(spark):
    return read_table(spark, os.path.join(data_root(), "sf0.01"), "flower_samples")


@pytest.fixture(scope="module")
def trained(spark, samples, tmp_path_factory):
    base = tmp_path_factory.mktemp("forest")
    result = train_and_save(spark, samples, str(base / "model"), str(base / "work")).collect()[0]
    return str(base / "model"), result


def test_accuracy_floor_and_counts(samples, trained):
    _, result = trained
    n = samples.count()
    assert result.train_rows + result.test_rows == n
    assert result.accuracy >= (0.90 if result.test_rows >= 1000 else 0.80)
    assert abs(result.test_error - (1 - result.accuracy)) < 1e-12


def test_saved_model_predicts_like_the_fitted_one(spark, samples, tmp_path):
    train = samples.select(
        F.array_position(F.array(F.lit("setosa"), F.lit("versicolor"), F.lit("virginica")), F.col("species")).cast("double").alias("p"),
        *FEATURES,
    ).select((F.col("p") - 1).alias("label"), *FEATURES)
    fitted = train_forest(train, seed=5)
    persist_model(fitted, str(tmp_path / "m"))
    cols = ["sample_id", "prediction", "predicted_species"]
    a = score_batch(fitted, samples).select(*cols).collect()
    b = score_batch(load_model(str(tmp_path / "m")), samples).select(*cols).collect()
    assert sorted(a) == sorted(b)


def test_saved_model_names_classes(spark, samples, trained):
    path, _ = trained
    a = load_model(path).transform(samples).select("sample_id", "prediction", "predicted_species")
    named = decode_labels(a.select("sample_id", "prediction"), "prediction", "name")
    assert named.where(F.col("name") != F.col("predicted_species")).count() == 0


def test_stream_scoring_equals_batch_and_sets_aside_bad_lines(spark, samples, trained, tmp_path):
    path, _ = trained
    topic = str(tmp_path / "features")
    lines = feature_lines(samples.orderBy("sample_id").limit(50))
    # Made-up malformed measurement lines.
    bad = spark.createDataFrame([("1.0,x",), ("",), ("1,2,3",), ("1,2,3,4,5",)], "value STRING")
    publish_messages(lines.unionByName(bad), topic, "features", None, F.col("value"), partitions=2)
    out = score_stream(spark, topic, path, str(tmp_path / "work"))
    streamed = sorted(r.line for r in out.collect())
    batch = load_model(path).transform(samples.orderBy("sample_id").limit(50))
    want = sorted(
        r.line
        for r in batch.select(
            F.concat_ws(",", *[F.col(f).cast("string") for f in FEATURES], "predicted_species").alias("line")
        ).collect()
    )
    assert streamed == want
    assert spark.read.parquet(str(tmp_path / "work" / "quarantine")).count() == 4


def test_stream_scoring_can_fail_on_bad_lines(spark, trained, tmp_path):
    path, _ = trained
    topic = str(tmp_path / "features")
    bad = spark.createDataFrame([("1.0,x",)], "value STRING")
    publish_messages(bad, topic, "features", None, F.col("value"))
    with pytest.raises(Exception):
        score_stream(spark, topic, path, str(tmp_path / "work"), on_invalid="error")


def test_split_is_by_key_and_libsvm_lines(spark):
    df = spark.createDataFrame(
        [(16, 5.0, 3.5, 1.3, 0.3, "setosa"), (7, 6.5, 3.0, 5.5, 1.8, "virginica")],
        "sample_id BIGINT, sepal_length DOUBLE, sepal_width DOUBLE, petal_length DOUBLE, petal_width DOUBLE, species STRING",
    )
    assert {r.sample_id: r.split for r in split_train_test(df).collect()} == {16: "train", 7: "test"}
    assert {r.sample_id: r.line for r in libsvm_lines(df).collect()} == {
        16: "0.0 1:5.0 2:3.5 3:1.3 4:0.3",
        7: "2.0 1:6.5 2:3.0 3:5.5 4:1.8",
    }
    unknown = df.withColumn("species", F.lit("rose"))
    with pytest.raises(Exception):
        libsvm_lines(unknown).collect()
