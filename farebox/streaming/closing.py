"""Event-time window counts that wait for the slowest partition of a topic.

A watermark over a whole stream follows the fastest partition, so where
partitions are read one after another it drops events that are on time. Here
every micro-batch adds its counts to the open windows, and a window is published
once every partition has passed its end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.storage import names_in, write_whole
from farebox.streaming.changes import MergedChanges

OPEN_SCHEMA = (
    "windowStart TIMESTAMP, windowEnd TIMESTAMP, page STRING, partition INT, "
    "count BIGINT, latest TIMESTAMP, read_at TIMESTAMP"
)
OPEN_KEYS = ["windowStart", "windowEnd", "page", "partition"]


def _merged(counts: DataFrame) -> DataFrame:
    sums = [F.sum("count").alias("count"), F.max("latest").alias("latest"), F.max("read_at").alias("read_at")]
    return counts.groupBy(*OPEN_KEYS).agg(*sums)


def open_window_counts(clicks: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Clicks (page, partition, event_time) per window, page and partition, with the latest event time."""
    window = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    counts = clicks.groupBy(window.alias("w"), "page", "partition").agg(
        F.count("*").alias("count"), F.max("event_time").alias("latest")
    )
    return counts.select(
        F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), "page", "partition", "count", "latest",
        F.current_timestamp().alias("read_at"),
    )


class ClosingWindows:
    """Counts of open windows, and which windows have been published.

    A window closes when the clock passes its end by ``delay``. The clock is the
    latest event time of the slowest partition. A partition that has delivered
    nothing for ``idle`` holds nothing back, and neither does any once the topic
    has been read to its end. Before the first window closes, ``partitions`` of
    them must have been seen. Events for closed windows are dropped.

    ``emit(rows, number)`` publishes the windows of closing ``number``. It is
    called again with the same rows if a run broke off before it returned, so it
    should replace what that number published before.
    """

    def __init__(
        self, spark: SparkSession, work: str, emit: Callable[[DataFrame, int], None], delay: str = "200 milliseconds",
        idle: str = "1 minute", partitions: int = 0,
    ) -> None:
        self.spark, self.emit, self.delay, self.idle, self.partitions = spark, emit, delay, idle, partitions
        self.counts = MergedChanges(spark, f"{work}/open_windows", OPEN_SCHEMA, lambda rows: _merged(self._unpublished(rows)))
        self.marks = f"{work}/closings"
        names = names_in(spark, self.marks)
        # Names read number-end-batches, ends in microseconds.
        closings = sorted(tuple(map(int, n.split("-"))) for n in names if n.count("-") == 2 and "." not in n)
        self.number, self.end = len(closings), closings[-1][1] if closings else None
        if closings and f"{self.number}.published" not in names:
            self.end = closings[-2][1] if len(closings) > 1 else None
            self._publish(*closings[-1])

    def _unpublished(self, rows: DataFrame) -> DataFrame:
        return rows if self.end is None else rows.where(F.unix_micros("windowEnd") > self.end)

    def _publish(self, number: int, end: int, batches: int) -> None:
        due = self.counts.read(batches).where(F.unix_micros("windowEnd") <= end)
        self.emit(due.groupBy("windowStart", "windowEnd", "page").agg(F.sum("count").alias("count")), number)
        write_whole(self.spark, f"{self.marks}/{number}.published", "")
        self.number, self.end = number, end

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add the counts of a micro-batch to the open windows."""
        self.counts.write(counts, batch_id)

    def close(self, at_end: bool = False) -> None:
        """Publish the windows that have closed; ``at_end`` says that the topic has been read to its end."""
        batches = self.counts.batches()
        counts = self.counts.read(batches)
        silent = F.max("read_at") < F.current_timestamp() - F.expr(f"INTERVAL {self.idle}")
        passed = F.unix_micros(F.max("latest") - F.expr(f"INTERVAL {self.delay}"))
        clocks = counts.groupBy("partition").agg(passed.alias("passed"), silent.alias("silent")).collect()  # one row per partition
        if not clocks or not (at_end or self.number) and len(clocks) < self.partitions:
            return
        waiting = [c.passed for c in clocks if not (at_end or c.silent)]
        clock = min(waiting) if waiting else max(c.passed for c in clocks)
        end = counts.where(F.unix_micros("windowEnd") <= clock).agg(F.max(F.unix_micros("windowEnd"))).first()[0]
        if end is not None:
            write_whole(self.spark, f"{self.marks}/{self.number + 1}-{end}-{batches}", "")
            self._publish(self.number + 1, end, batches)
