"""Usual fares learned from past trips, to set beside what later trips cost."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.parsing import fleet_time
from farebox.ml.forest import load_model, persist_model
from farebox.session import ensure_utc, run_dir
from farebox.sources.tables import read_table

MEASURES = ["trip_miles", "trip_seconds"]


def measured_trips(trips: DataFrame) -> DataFrame:
    """Each trip once, with its start; trips without a start, fare, miles or duration are left out."""
    usable = trips.select("unique_key", "company", "fare", *MEASURES, fleet_time("trip_start_timestamp").alias("start"))
    numbers = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("fare", *MEASURES))
    return usable.where(f"start IS NOT NULL AND {numbers}").dropDuplicates(["unique_key"])


def fare_estimator(depth: int = 9) -> Pipeline:
    """A regression tree: its leaves are ranges of miles and duration with their mean fare."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=MEASURES, outputCol="measures"),
            DecisionTreeRegressor(featuresCol="measures", labelCol="fare", predictionCol="expected_fare", maxDepth=depth, maxBins=256),
        ]
    )


def fleet_fare_check(
    spark: SparkSession, folder: str, since: str = "2022-01-01", model_target: str | None = None
) -> DataFrame:
    """Every trip from ``since`` on with its fare and the fare that earlier trips suggest.

    The fitted model replaces what is at ``model_target``, and the trips are
    scored with the saved copy. Without earlier trips nothing is known and the
    expected fare is 0.
    """
    ensure_utc(spark)
    trips = measured_trips(read_table(spark, folder, "fleet_trips"))
    past, later = trips.where(F.col("start") < F.lit(since).cast("timestamp")), trips.where(F.col("start") >= F.lit(since).cast("timestamp"))
    if past.isEmpty():
        scored = later.withColumn("expected_fare", F.lit(0.0))
    else:
        model_target = model_target or run_dir(spark, "fare_model")
        persist_model(fare_estimator().fit(past), model_target)
        scored = load_model(model_target).transform(later)
    return scored.select("unique_key", "company", "fare", "expected_fare")
