"""How far the measurements to classify have moved from those the classifier was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.ml.forest import FEATURES, split_train_test
from farebox.operators.messages import parse_csv_stream
from farebox.operators.windows import bucketed_running_sum
from farebox.sources.tables import read_table


def value_counts(rows: DataFrame, columns: list[str], side: str) -> DataFrame:
    """``feature, value`` and the number of rows with it in the column named ``side``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return rows.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("feature", "value").agg(F.count("*").alias(side))


def distribution_drift(training: DataFrame, live: DataFrame, columns: list[str], step: float = 1.0) -> DataFrame:
    """Per column: rows and mean on both sides, and the largest difference between their cumulative shares.

    Equal values are counted before anything is ordered, and values are ordered
    within steps of ``step``. Differences are summed as whole numbers, so equal
    distributions give exactly 0. Means and drift are NULL where a side has no
    values.
    """
    known = training.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    counts = value_counts(training, columns, "training").join(value_counts(live, columns, "live"), ["feature", "value"], "full")
    counts = counts.na.fill(0, ["training", "live"])

    def mean(side: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{side}_mean")

    totals = counts.groupBy("feature").agg(
        F.sum("training").alias("training_rows"), F.sum("live").alias("live_rows"), mean("training"), mean("live")
    )
    whole = "decimal(38,0)"
    ahead = F.col("training") * F.col("live_rows").cast(whole) - F.col("live") * F.col("training_rows").cast(whole)
    apart = counts.join(totals, "feature").withColumn("ahead", ahead.cast(whole))
    running = bucketed_running_sum(apart, "feature", ["value"], "ahead", F.floor(F.col("value") / step), "gap")
    most = running.groupBy("feature").agg(F.max(F.abs("gap")).cast("double").alias("most"))
    every = known.join(totals, "feature", "left").join(most, "feature", "left").na.fill(0, ["training_rows", "live_rows"])
    drift = F.try_divide("most", F.col("training_rows").cast("double") * F.col("live_rows"))
    return every.select("feature", "training_rows", "live_rows", "training_mean", "live_mean", drift.alias("drift"))


def flower_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of the four flower measurements between the training samples and the scoring topic.

    Only messages with four finite numbers count, as the classifier scores no others.
    """
    training = split_train_test(read_table(spark, folder, "flower_samples")).where("split = 'train'")
    live = parse_csv_stream(read_table(spark, folder, "feature_lines"), FEATURES).where("valid")
    for c in FEATURES:
        live = live.where(F.abs(c) < float("inf"))
    return distribution_drift(training, live, FEATURES)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

FLOWER_FEATURE_DRIFT_SQL = f"""
WITH f AS (SELECT string_split(decode(value), ',') AS f FROM feature_lines),
n AS (SELECT list_transform(f, lambda x: try_cast(trim(x) AS DOUBLE)) AS v FROM f WHERE len(f) = 4),
l AS (SELECT unnest({FEATURES}) AS feature, unnest(v) AS value FROM n WHERE len(list_filter(v, lambda x: isfinite(x))) = 4),
t AS (UNPIVOT (SELECT {', '.join(FEATURES)} FROM flower_samples WHERE sample_id % 10 < 7) ON {', '.join(FEATURES)}
      INTO NAME feature VALUE value),
b AS (SELECT feature, value, 1 AS t, 0 AS l FROM t UNION ALL SELECT feature, value, 0, 1 FROM l),
s AS (SELECT *, sum(t) OVER (PARTITION BY feature ORDER BY value) / sum(t) OVER (PARTITION BY feature)
                - sum(l) OVER (PARTITION BY feature ORDER BY value) / sum(l) OVER (PARTITION BY feature) AS d FROM b)
SELECT feature, sum(t)::BIGINT AS training_rows, sum(l)::BIGINT AS live_rows, avg(value) FILTER (t = 1) AS training_mean,
       avg(value) FILTER (l = 1) AS live_mean, max(abs(d)) AS drift FROM s GROUP BY 1
"""
