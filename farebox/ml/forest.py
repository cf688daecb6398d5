"""Random-forest classifier of flower species from four measurements.

The saved model is a whole ``PipelineModel``: feature assembly (fixed column
order), the forest, and the index-to-name decoding. Scoring jobs load it and
need nothing else, so training and scoring can never disagree on feature
order or class names.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.parsing import double_text
from farebox.session import run_dir, shared_dir
from farebox.sources.tables import read_table, scan_libsvm

# Class index of each species name: setosa 0, versicolor 1, virginica 2.
SPECIES = ["setosa", "versicolor", "virginica"]
FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
TREES = 10


def class_index(species="species"):
    """Class index as a double; a species outside the known names fails the job."""
    c = F.col(species) if isinstance(species, str) else species
    pos = F.array_position(F.array(*[F.lit(s) for s in SPECIES]), c)
    return F.when(pos > 0, (pos - 1).cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("unknown species: "), F.coalesce(c, F.lit("NULL"))))
    )


def decode_labels(df: DataFrame, column: str = "prediction", out: str = "predicted_species") -> DataFrame:
    """Class index to species name; an index outside the known classes fails the job."""
    names = F.array(*[F.lit(s) for s in SPECIES])
    idx = F.col(column).cast("int")
    return df.withColumn(
        out,
        F.when((idx >= 0) & (idx < len(SPECIES)), F.element_at(names, idx + 1)).otherwise(
            F.raise_error(F.concat(F.lit("unknown class index: "), F.col(column).cast("string")))
        ),
    )


def split_train_test(samples: DataFrame, key: str = "sample_id", train_below: int = 7) -> DataFrame:
    """'train' when ``key mod 10 < train_below``, else 'test': a row's split never depends on other rows."""
    return samples.withColumn(
        "split", F.when(F.pmod(F.col(key), F.lit(10)) < train_below, F.lit("train")).otherwise(F.lit("test"))
    )


def libsvm_lines(samples: DataFrame) -> DataFrame:
    """``sample_id, line`` with line = '<label> 1:<f1> 2:<f2> 3:<f3> 4:<f4>'."""
    parts = [double_text(class_index())]
    for i, f in enumerate(FEATURES, start=1):
        parts.append(F.concat(F.lit(f"{i}:"), double_text(f)))
    return samples.select("sample_id", F.concat_ws(" ", *parts).alias("line"))


def feature_lines(samples: DataFrame) -> DataFrame:
    """The four measurements as 'f1,f2,f3,f4' text, no header, label or id."""
    return samples.select(F.concat_ws(",", *[double_text(f) for f in FEATURES]).alias("value"))


def forest_pipeline(trees: int = TREES, seed: int | None = None) -> Pipeline:
    """Assembler (fixed feature order), random forest and index-to-name decoding as one pipeline."""
    forest = RandomForestClassifier(numTrees=trees, labelCol="label", featuresCol="features")
    if seed is not None:
        forest = forest.setSeed(seed)
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            forest,
            IndexToString(inputCol="prediction", outputCol="predicted_species", labels=SPECIES),
        ]
    )


def assemble_features(df: DataFrame, columns: list[str] = FEATURES, out: str = "features") -> DataFrame:
    """Pack numeric columns, in order, into one vector column."""
    return VectorAssembler(inputCols=columns, outputCol=out).transform(df)


def train_forest(train: DataFrame, trees: int = TREES, seed: int | None = None) -> PipelineModel:
    """Fit the assembler + forest + label-decoding pipeline on labelled measurement rows."""
    return forest_pipeline(trees, seed).fit(train)


def score_batch(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (class index) and ``predicted_species`` to a table."""
    return model.transform(df)


def persist_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline, replacing what is at ``path``."""
    model.write().overwrite().save(path)


def vectors_to_columns(labelled: DataFrame) -> DataFrame:
    """LIBSVM rows (label, features) back to the named measurement columns."""
    arr = vector_to_array("features")
    return labelled.select("label", *[arr[i].alias(f) for i, f in enumerate(FEATURES)])


def evaluate_accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy and test error (1 - accuracy)."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return predictions.agg(F.avg(hit).alias("accuracy")).withColumn("test_error", 1 - F.col("accuracy"))


def model_path(spark: SparkSession, folder: str) -> str:
    """Where the model trained on ``folder``'s samples is kept (shared storage)."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/farebox/models/flower_forest/{tag}"


def train_and_save(
    spark: SparkSession, samples: DataFrame, model_target: str, work: str, trees: int = TREES, seed: int | None = None
) -> DataFrame:
    """Export train and test rows as LIBSVM text, train on the training file,
    score the test file, save the fitted pipeline (overwriting) and return
    ``train_rows, test_rows, accuracy, test_error``."""
    split = split_train_test(samples)
    for part in ("train", "test"):
        libsvm_lines(split.where(F.col("split") == part)).select("line").write.mode("overwrite").text(f"{work}/{part}")
    train = vectors_to_columns(scan_libsvm(spark, f"{work}/train", num_features=len(FEATURES)))
    test = vectors_to_columns(scan_libsvm(spark, f"{work}/test", num_features=len(FEATURES)))
    model = train_forest(train, trees, seed)
    persist_model(model, model_target)
    acc = evaluate_accuracy(score_batch(model, test))
    counts = spark.createDataFrame([(train.count(), test.count())], "train_rows BIGINT, test_rows BIGINT")
    return counts.crossJoin(acc)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline; it assembles features and names classes itself."""
    return PipelineModel.load(path)


def saved_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The model for ``folder``'s samples, trained and saved first if absent."""
    path = model_path(spark, folder)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/metadata")
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        flower_model_training(spark, folder)
    return load_model(path)


def flower_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train the ten-tree forest on samples with id mod 10 < 7, report held-out
    accuracy on the rest, and save the model for the scoring jobs."""
    samples = read_table(spark, folder, "flower_samples")
    result = train_and_save(spark, samples, model_path(spark, folder), run_dir(spark, "flower_training"))
    return result.checkpoint(eager=True)


def flower_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Every flower sample with the saved model's class index and species name."""
    model = saved_model(spark, folder)
    scored = score_batch(model, read_table(spark, folder, "flower_samples"))
    return scored.select("sample_id", "prediction", "predicted_species")


def flower_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's repeatable train/test assignment."""
    return split_train_test(read_table(spark, folder, "flower_samples")).select("sample_id", "split")


def flower_libsvm_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write all samples as LIBSVM text lines; returns ``sample_id, line``."""
    lines = libsvm_lines(read_table(spark, folder, "flower_samples"))
    target = target or run_dir(spark, "flower_libsvm")
    lines.select("line").write.mode("overwrite").text(target)
    return lines


def feature_replay(spark: SparkSession, folder: str, topic_path: str | None = None, topic: str = "features") -> DataFrame:
    """Feed the samples' measurements to the scoring topic as CSV lines."""
    from farebox.sinks.topics import publish_messages

    lines = feature_lines(read_table(spark, folder, "flower_samples"))
    topic_path = topic_path or run_dir(spark, "feature_replay")
    publish_messages(lines, topic_path, topic, None, F.col("value"), partitions=3)
    return lines


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

FLOWER_HOLDOUT_SPLIT_SQL = """
SELECT sample_id, CASE WHEN sample_id % 10 < 7 THEN 'train' ELSE 'test' END AS split FROM flower_samples
"""

FLOWER_LIBSVM_EXPORT_SQL = """
SELECT sample_id,
       CASE species WHEN 'setosa' THEN '0.0' WHEN 'versicolor' THEN '1.0' WHEN 'virginica' THEN '2.0' END
       || ' 1:' || sepal_length::VARCHAR || ' 2:' || sepal_width::VARCHAR
       || ' 3:' || petal_length::VARCHAR || ' 4:' || petal_width::VARCHAR AS line
FROM flower_samples
"""

FEATURE_REPLAY_SQL = """
SELECT sepal_length::VARCHAR || ',' || sepal_width::VARCHAR || ',' || petal_length::VARCHAR || ','
       || petal_width::VARCHAR AS value
FROM flower_samples
"""
