"""Streaming jobs run for real (availableNow) on small topics written by the test.

Each ``run_resumable`` after a new file is a restart on the same checkpoint, so
these tests also cover resuming without loss or repeats.
"""

import datetime as dt

from pyspark.sql import functions as F

from farebox.plans.spend import hourly_spend
from farebox.sinks.topics import publish_messages
from farebox.streaming.clicks import (
    click_counts_arrival_stream,
    click_log_archive_stream,
    click_stream_dedup_stream,
    click_window_counts_stream,
)
from farebox.streaming.spend import spend_report_upsert_stream

EPOCH = dt.datetime(1970, 1, 1)


def click_json(ms: int, page: str = "/a") -> str:
    t = EPOCH + dt.timedelta(milliseconds=ms)
    return '{"timestamp":"%s","page":"%s"}' % (t.strftime("%d-%m-%Y %H:%M:%S:") + f"{ms % 1000:03d}", page)


def publish(spark, topic, values, arrivals=None, batch_id=None, partitions=1):
    arrivals = arrivals or [EPOCH + dt.timedelta(seconds=i) for i in range(len(values))]
    # One file per published batch, so capped micro-batches follow the batches exactly.
    df = spark.createDataFrame(list(zip(values, arrivals)), "v STRING, a TIMESTAMP").coalesce(1)
    publish_messages(df, topic, "input", None, F.col("v"), F.col("a"), partitions=partitions, batch_id=batch_id)


def test_late_rows_are_dropped_once_their_window_closed(spark, tmp_path):
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    batches = [[1000, 14999, 15100], [2000], [15200], [3000], [4000], [60000]]
    for i, times in enumerate(batches):
        publish(spark, topic, [click_json(ms) for ms in times], batch_id=i)
        out = click_window_counts_stream(spark, topic, work)
    got = sorted((r.windowStart, r["count"]) for r in out.collect())
    assert got == [(EPOCH, 3), (EPOCH + dt.timedelta(seconds=15), 2)]


def test_window_counts_published_as_json_with_wire_format(spark, tmp_path):
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    publish(spark, topic, [click_json(13 * 3600 * 1000 + 5), click_json(13 * 3600 * 1000 + 20_000), "not json"])
    click_window_counts_stream(spark, topic, work)
    from farebox.sources.topics import read_topic

    values = [bytes(r.value).decode() for r in read_topic(spark, f"{work}/out_topic").collect()]
    assert values == ['{"windowStart":"01-01-1970 13:00:00:000","windowEnd":"01-01-1970 13:00:15:000","page":"/a","count":1}']
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


def test_arrival_time_counts_equal_batch_counts(spark, tmp_path):
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    arrivals = [EPOCH + dt.timedelta(seconds=s) for s in (1, 2, 14, 15, 31, 31, 70)]
    vals = [click_json(i, "/a" if i % 2 else "/b") for i in range(7)]
    publish(spark, topic, vals[:4], arrivals[:4], batch_id=0)
    click_counts_arrival_stream(spark, topic, work)
    publish(spark, topic, vals[4:], arrivals[4:], batch_id=1)
    out = click_counts_arrival_stream(spark, topic, work)
    want = {}
    for v, a in zip(vals, arrivals):
        start = EPOCH + dt.timedelta(seconds=(a - EPOCH).seconds // 15 * 15)
        page = "/a" if '"/a"' in v else "/b"
        want[(start, page)] = want.get((start, page), 0) + 1
    assert {(r.windowStart, r.page): r["count"] for r in out.collect()} == want


def test_archive_is_exactly_once_across_restarts(spark, tmp_path):
    topic, archive, ckpt = str(tmp_path / "topic"), str(tmp_path / "archive"), str(tmp_path / "ckpt")
    publish(spark, topic, ["a", "b", "� bad"], batch_id=0, partitions=2)
    click_log_archive_stream(spark, topic, archive, ckpt)
    click_log_archive_stream(spark, topic, archive, ckpt)
    publish(spark, topic, ["c"], batch_id=1)
    out = click_log_archive_stream(spark, topic, archive, ckpt)
    assert out.count() == 4
    assert out.select("partition", "offset").distinct().count() == 4
    assert {r.arrival_date for r in out.collect()} == {dt.date(1970, 1, 1)}


def test_dedup_keeps_first_delivery_and_counts(spark, tmp_path):
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    a, b = click_json(1000), click_json(2000, "/b")
    vals = [a, b, a, a, "bad"]
    arrivals = [EPOCH + dt.timedelta(seconds=s) for s in (10, 11, 20, 30, 31)]
    publish(spark, topic, vals[:3], arrivals[:3], batch_id=0)
    click_stream_dedup_stream(spark, topic, work)
    publish(spark, topic, vals[3:], arrivals[3:], batch_id=1)
    out = click_stream_dedup_stream(spark, topic, work).collect()
    got = sorted((r.page, r.deliveries, r.event_time) for r in out)
    assert got == [("/a", 3, EPOCH + dt.timedelta(seconds=1)), ("/b", 1, EPOCH + dt.timedelta(seconds=2))]


def test_spend_upsert_matches_batch_and_replay_changes_nothing(spark, tmp_path):
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    # Made-up transaction lines, one malformed.
    base = dt.datetime(2000, 1, 1, 1, 0)
    lines = [f"{1 + i % 3}, {i * 7 % 50}, {(base + dt.timedelta(minutes=13 * i)):%Y-%m-%d %H:%M:%S}" for i in range(40)]
    lines.append("1, x, 2000-01-01 01:00:00")
    df = spark.createDataFrame([(v, base) for v in lines], "v STRING, a TIMESTAMP")
    publish_messages(df, topic, "transactions", None, F.col("v"), F.col("a"), batch_id=0)
    first = sorted(tuple(r) for r in spend_report_upsert_stream(spark, topic, work).collect())
    again = sorted(tuple(r) for r in spend_report_upsert_stream(spark, topic, work).collect())
    from farebox.operators.messages import decode_spend
    from farebox.sources.topics import read_topic

    valid = decode_spend(read_topic(spark, topic)).where("valid")
    want = sorted(tuple(r) for r in hourly_spend(valid).select("account_id", "log_ts", "amount").collect())
    assert first == again == want
    assert spark.read.parquet(f"{work}/quarantine").count() == 1


def test_continuous_trigger_runs_side_and_main_queries(spark, tmp_path):
    import threading
    import time

    from farebox.streaming.clicks import click_sliding_window_counts_stream

    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    publish(spark, topic, [click_json(ms) for ms in (1000, 2000, 70_000, 140_000)] + ["bad"], batch_id=0)
    before = {q.id for q in spark.streams.active}
    job = threading.Thread(
        target=click_sliding_window_counts_stream,
        args=(spark, topic, work),
        kwargs={"trigger": {"processingTime": "1 second"}},
        daemon=True,
    )
    job.start()
    from farebox.sources.tables import read_parquet_or_empty

    deadline = time.time() + 90
    ours, emitted, set_aside = [], 0, 0
    while time.time() < deadline:
        ours = [q for q in spark.streams.active if q.id not in before]
        # The second micro-batch (no new data) closes windows the first one's watermark passed.
        emitted = read_parquet_or_empty(spark, f"{work}/counts", "windowStart TIMESTAMP").count()
        set_aside = read_parquet_or_empty(spark, f"{work}/quarantine", "offset BIGINT").count()
        if len(ours) == 2 and emitted > 0 and set_aside == 1:
            break
        time.sleep(1)
    assert len(ours) == 2
    for q in ours:
        q.stop()
    job.join(30)
    assert set_aside == 1 and emitted > 0


def test_capped_micro_batches_stay_within_lateness_bounds(spark, tmp_path):
    # In one run the late-row filter uses the previous micro-batch's watermark, so an
    # event may still join a window that a restart would already have closed: the
    # count lies between the window's on-time events and all of its events.
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    batches = [[1000, 14999, 15100], [2000], [15200], [3000], [4000], [60000]]
    for i, times in enumerate(batches):
        publish(spark, topic, [click_json(ms) for ms in times], batch_id=i)
    out = click_window_counts_stream(spark, topic, work, max_files_per_trigger=1)
    got = {r.windowStart: r["count"] for r in out.collect()}
    assert set(got) == {EPOCH, EPOCH + dt.timedelta(seconds=15)}
    assert 2 <= got[EPOCH] <= 5
    assert got[EPOCH + dt.timedelta(seconds=15)] == 2


def test_streams_with_only_malformed_messages_return_empty_results(spark, tmp_path):
    from farebox.streaming.clicks import click_sliding_window_counts_stream

    topic = str(tmp_path / "topic")
    # Made-up malformed click messages.
    publish(spark, topic, ["not json", '{"timestamp":null,"page":"/a"}'], batch_id=0)
    assert click_window_counts_stream(spark, topic, str(tmp_path / "w1")).count() == 0
    assert click_sliding_window_counts_stream(spark, topic, str(tmp_path / "w2")).count() == 0
    assert click_counts_arrival_stream(spark, topic, str(tmp_path / "w3")).count() == 0
    assert click_stream_dedup_stream(spark, topic, str(tmp_path / "w4")).count() == 0
    assert spark.read.parquet(str(tmp_path / "w1" / "quarantine")).count() == 2


def spread_topic(spark, topic, rows):
    """Publish (value, arrival) rows with one file per topic partition, the partitions far apart in time."""
    for n in range(4):
        part = rows[n::4]
        df = spark.createDataFrame(part, "v BINARY, a TIMESTAMP").coalesce(1)
        layout = df.select(
            F.lit(None).cast("binary").alias("key"), F.col("v").alias("value"), F.lit("input").alias("topic"),
            F.lit(n).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.col("a").alias("timestamp"),
        )
        layout.write.mode("append").parquet(topic)


def test_no_message_is_lost_when_partitions_arrive_one_after_another(spark, tmp_path):
    topic = str(tmp_path / "topic")
    # Every value is delivered twice, ten minutes of arrivals in each partition.
    rows = [(click_json(i // 2 * 1000).encode(), EPOCH + dt.timedelta(seconds=5 * i)) for i in range(120)]
    spread_topic(spark, topic, rows)
    counts = click_counts_arrival_stream(spark, topic, str(tmp_path / "a"), max_files_per_trigger=1)
    want = {}
    for _, arrival in rows:
        start = EPOCH + dt.timedelta(seconds=(arrival - EPOCH).seconds // 15 * 15)
        want[start] = want.get(start, 0) + 1
    assert {r.windowStart: r["count"] for r in counts.collect()} == want
    again = click_counts_arrival_stream(spark, topic, str(tmp_path / "a"), max_files_per_trigger=1)
    assert {r.windowStart: r["count"] for r in again.collect()} == want
    clicks = click_stream_dedup_stream(spark, topic, str(tmp_path / "d"), max_files_per_trigger=1).collect()
    assert sorted(r.deliveries for r in clicks) == [2] * 60


def test_messages_that_differ_in_an_invalid_byte_stay_apart(spark, tmp_path):
    # Deliberately broken UTF-8, made up for this test.
    good = click_json(1000, "/x").encode()
    rows = [(good.replace(b"/x", b"/" + bytes([b])), EPOCH) for b in (0xFF, 0xFE, 0xFF, 0xFF)]
    spread_topic(spark, str(tmp_path / "topic"), rows)
    out = click_stream_dedup_stream(spark, str(tmp_path / "topic"), str(tmp_path / "w")).collect()
    assert sorted(r.deliveries for r in out) == [1, 3]
