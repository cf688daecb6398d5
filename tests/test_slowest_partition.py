"""Window counts and sums when a topic's partitions are read one after another."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from farebox.streaming import closing
from farebox.streaming.changes import MergedChanges, pieces
from farebox.streaming.clicks import click_sliding_window_counts_stream, click_window_counts_stream
from farebox.streaming.spend import spend_report_upsert_stream
from tests.test_streaming import EPOCH, click_json

SECOND = dt.timedelta(seconds=1)


def write_partition(spark, topic, partition, rows, first=0):
    """One file that holds (value, arrival) rows of one partition."""
    full = [(None, v.encode(), "input", partition, first + n, a) for n, (v, a) in enumerate(rows)]
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(topic)


def window_counts(times, size, slide, end):
    want = {}
    for t in times:
        start = int(t // slide * slide)
        while start > t - size:
            if start + size <= end:
                want[start] = want.get(start, 0) + 1
            start -= slide
    return want


def found_counts(out):
    rows = [((r.windowStart - EPOCH).total_seconds(), r["count"]) for r in out.collect()]
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def test_no_click_is_late_because_its_partition_is_read_last(spark, tmp_path):
    topic, times = str(tmp_path / "topic"), [i * 0.7 for i in range(600)]
    for p in range(4):  # every partition spans seven minutes
        write_partition(spark, topic, p, [(click_json(round(t * 1000)), EPOCH + t * SECOND) for t in times[p::4]])
    end = max(times) - 0.2
    for job, size, slide in ((click_window_counts_stream, 15, 15), (click_sliding_window_counts_stream, 60, 15)):
        work = str(tmp_path / job.__name__)
        for _ in range(2):  # a restart repeats nothing
            out = job(spark, topic, work, max_files_per_trigger=1)
            assert found_counts(out) == window_counts(times, size, slide, end)
    write_partition(spark, topic, 0, [(click_json(1000), EPOCH), (click_json(480_000), EPOCH)], first=1000)
    more = found_counts(click_window_counts_stream(spark, topic, str(tmp_path / "click_window_counts_stream")))
    assert more == window_counts(times, 15, 15, 479.8)  # the click at 1 s came too late


def test_spend_adds_up_in_any_order_of_partitions(spark, tmp_path):
    topic, want = str(tmp_path / "topic"), {}
    for p in range(3):  # made-up transactions over two days
        rows = []
        for i in range(100):
            at = EPOCH + dt.timedelta(minutes=29 * i)
            rows.append((f"{i % 4}, {i + p}, {at:%Y-%m-%d %H:%M:%S}", at))
            key = (i % 4, at.replace(minute=0))
            want[key] = want.get(key, 0) + i + p
        write_partition(spark, topic, p, rows)
    for _ in range(2):
        out = spend_report_upsert_stream(spark, topic, str(tmp_path / "work"), max_files_per_trigger=1)
        assert {(r.account_id, r.log_ts): r.amount for r in out.collect()} == want


def counts_of(spark, partition, seconds, silent=False):
    clicks = spark.createDataFrame([("/a", partition, EPOCH + s * SECOND) for s in seconds], "page STRING, partition INT, event_time TIMESTAMP")
    counts = closing.open_window_counts(clicks, "15 seconds")
    return counts.withColumn("read_at", F.lit(EPOCH)) if silent else counts


def test_a_continuous_run_waits_for_the_slowest_partition(spark, tmp_path):
    published = {}

    def emit(rows, number):
        for r in rows.collect():
            published[(r.windowStart - EPOCH).seconds] = (number, r["count"])

    windows = closing.ClosingWindows(spark, str(tmp_path), emit, partitions=3)
    steps = [
        ((0, [1, 2, 100]), False, {}),  # two partitions have not been seen
        ((1, [3, 40]), False, {}),
        ((2, [20, 50]), False, {0: (1, 3), 15: (1, 1)}),  # all have passed 39.8
        ((1, [5, 90]), False, {0: (1, 3), 15: (1, 1), 30: (2, 1)}),  # 5 is late, the slowest is at 50
        ((0, [200]), True, {0: (1, 3), 15: (1, 1), 30: (2, 1), 45: (3, 1), 90: (3, 2)}),
    ]
    for batch_id, ((partition, seconds), at_end, want) in enumerate(steps):
        windows.add(counts_of(spark, partition, seconds), batch_id)
        windows.close(at_end)
        assert published == want, batch_id
    silent = closing.ClosingWindows(spark, str(tmp_path / "silent"), emit)
    published.clear()
    silent.add(counts_of(spark, 0, [1], silent=True), 0)
    silent.add(counts_of(spark, 1, [2, 100]), 1)
    silent.close()
    assert published == {0: (1, 2)}


def test_a_broken_publication_is_repeated_with_the_same_rows(spark, tmp_path):
    calls = []

    def emit(rows, number):
        calls.append((number, sorted(((r.windowStart - EPOCH).seconds, r["count"]) for r in rows.collect())))
        if len(calls) == 1:
            raise OSError("lost")

    windows = closing.ClosingWindows(spark, str(tmp_path), emit)
    windows.add(counts_of(spark, 0, [1, 2, 20, 40]), 0)
    with pytest.raises(OSError):
        windows.close()
    again = closing.ClosingWindows(spark, str(tmp_path), emit)
    again.close()
    assert calls == [(1, [(0, 2), (15, 1)])] * 2


def test_changes_add_up_after_any_number_of_batches(spark, tmp_path):
    for n in range(600):
        covered = sorted(b for first, last in pieces(n) for b in range(first, last + 1))
        assert covered == list(range(n)) and len(pieces(n)) <= 21
    rng, want = random.Random(0), {}
    state = MergedChanges(spark, str(tmp_path / "s"), "k INT, v BIGINT", lambda d: d.groupBy("k").agg(F.sum("v").alias("v")))
    for batch_id in range(18):
        rows = [(rng.randrange(5), rng.randrange(9)) for _ in range(4)]
        changes = spark.createDataFrame(rows, "k INT, v BIGINT")
        for _ in range(1 + (batch_id == 8)):  # one is replayed
            state.write(changes, batch_id)
        for k, v in rows:
            want[k] = want.get(k, 0) + v
        assert {r.k: r.v for r in state.read(batch_id + 1).collect()} == want
    assert state.batches() == 18 and len(list((tmp_path / "s").iterdir())) <= 6
