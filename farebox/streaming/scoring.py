"""Streaming classification of measurement lines with the saved forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.parsing import double_text
from farebox.operators.messages import parse_csv_stream
from farebox.ml.forest import FEATURES, load_model, saved_model
from farebox.session import ensure_utc, run_dir
from farebox.sinks.topics import publish_messages
from farebox.sources.tables import read_parquet_or_empty
from farebox.sources.topics import stream_topic
from farebox.streaming.runner import await_side, idempotent_batch_writer, run_resumable


def score_stream(
    spark: SparkSession,
    topic_path: str,
    model_dir: str,
    work: str,
    out_topic_path: str | None = None,
    servers: str | None = None,
    on_invalid: str = "skip",
    trigger: dict | None = None,
    **source_options,
) -> DataFrame:
    """Classify each valid line with the saved model and publish
    'f1,f2,f3,f4,species'. Malformed lines are set aside in
    ``work/quarantine`` (``on_invalid="error"`` fails the stream instead).
    The model is loaded once, at start. Returns ``partition, offset, line``
    for every scored message."""
    ensure_utc(spark)
    model = load_model(model_dir)
    out_topic_path = out_topic_path or f"{work}/out_topic"
    parsed = parse_csv_stream(stream_topic(spark, topic_path, **source_options), FEATURES)
    side = None
    if on_invalid == "error":
        parsed = parsed.withColumn(
            "valid", F.when(F.col("valid"), True).otherwise(F.raise_error(F.concat(F.lit("malformed line: "), "text")))
        )
    else:
        side = run_resumable(
            parsed.where(~F.col("valid")).select("partition", "offset", "text").writeStream.format("parquet")
            .option("path", f"{work}/quarantine").outputMode("append"),
            f"{work}/checkpoint_quarantine",
            trigger,
            wait=False,
        )
    scored = model.transform(parsed.where("valid")).select(
        "partition",
        "offset",
        F.concat_ws(",", *[double_text(f) for f in FEATURES], F.col("predicted_species")).alias("line"),
    )
    keep = idempotent_batch_writer(f"{work}/scored")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        publish_messages(batch, out_topic_path, "scored", None, F.col("line"), batch_id=batch_id, servers=servers)
        keep(batch, batch_id)
        batch.unpersist()

    run_resumable(scored.writeStream.outputMode("append").foreachBatch(deliver), f"{work}/checkpoint", trigger)
    if side is not None:
        await_side(side, trigger)
    scored_schema = "partition INT, offset BIGINT, line STRING, batch BIGINT"
    return read_parquet_or_empty(spark, f"{work}/scored", scored_schema).drop("batch")


def flower_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feature-line topic with the model saved for ``folder``'s samples."""
    from farebox.ml.forest import model_path

    saved_model(spark, folder)
    return score_stream(
        spark, f"{folder.rstrip('/')}/feature_lines.parquet", model_path(spark, folder), run_dir(spark, "flower_stream_scoring")
    )
