"""Running streaming queries and their idempotent sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drains(trigger: dict | None) -> bool:
    """Whether ``trigger`` processes what is available and stops (the default)."""
    return trigger is None or "availableNow" in trigger or "once" in trigger


def run_resumable(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: dict | None = None,
    timeout_s: float | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Run a streaming query so that a restart continues where it stopped.

    Offsets, window state and sink commits live in ``checkpoint``; starting
    again with the same checkpoint resumes without loss or repeats.

    The default trigger, ``availableNow``, processes everything available at
    start (in as many micro-batches as the source's limits ask for), runs
    the trailing no-data batch that closes event-time windows, and stops.
    Pass ``{"processingTime": "1 second"}`` to run continuously instead
    (with ``timeout_s`` to return after that long while it keeps running).
    ``wait=False`` returns the started query at once, for side queries that
    run next to a job's main query.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if not wait:
        return q
    if timeout_s is None:
        q.awaitTermination()
    else:
        q.awaitTermination(timeout_s)
        return q
    if q.exception() is not None:
        raise q.exception()
    return q


def await_side(query: StreamingQuery, trigger: dict | None) -> None:
    """Wait for a side query started with ``wait=False`` when the job drains;
    under a continuous trigger it keeps running beside the main query."""
    if drains(trigger):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def idempotent_batch_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    A micro-batch replayed after a failure overwrites its own folder, so
    the folder holds every batch exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def topic_stream_sink(
    stream: DataFrame,
    path: str | None,
    topic: str,
    checkpoint: str,
    value: Column,
    key: Column | None = None,
    partitions: int | None = None,
    servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a stream to a topic, each micro-batch published as one batch.

    With the file transport a replayed micro-batch rewrites its own
    ``batch=<id>`` folder, so the topic holds each row once; Kafka's sink is
    at least once.
    """
    from farebox.sinks.topics import publish_messages

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_messages(batch, path, topic, key, value, partitions=partitions, batch_id=batch_id, servers=servers)

    return run_resumable(stream.writeStream.outputMode("append").foreachBatch(publish), checkpoint, trigger)
