"""Jobs whose result must not depend on reruns, restarts or where batches end."""

import datetime as dt

from farebox.plans import recovery, staging
from farebox.sources.topics import TOPIC_SCHEMA
from farebox.streaming.spend import spend_test_charge_alerts_stream

T0 = dt.datetime(2020, 1, 1)


def _topic(spark, rows):
    full = [(None, bytearray(v), "t", p, o, T0 + dt.timedelta(seconds=o)) for p, o, v in rows]
    return spark.createDataFrame(full, TOPIC_SCHEMA)


def test_alerts_span_batches_and_restarts(spark, tmp_path):
    topic, work = str(tmp_path / "topic"), str(tmp_path / "work")
    at = b", 2000-01-01 01:00:00"
    # Made-up charges. Each inner list arrives before the next run of the stream.
    runs = [
        [(0, 1, b"7, 3" + at), (0, 2, b"8, 900" + at)],
        [(0, 3, b"7, x" + at), (1, 1, b"7, 700" + at), (0, 4, b"7, 501" + at), (0, 5, b"7, 800" + at), (0, 6, b"7, 9" + at)],
        [(0, 7, b"8, 10" + at), (0, 8, b"8, 999" + at)],
        [(0, 9, b"7, 600" + at), (0, 10, b"7, 600" + at)],
    ]
    for rows in runs:
        _topic(spark, rows).coalesce(1).write.mode("append").parquet(topic)
        found = spend_test_charge_alerts_stream(spark, topic, work).collect()
    assert sorted((r.partition, r.offset, r.test_amount, r.amount) for r in found) == [(0, 4, 3, 501), (0, 9, 9, 600)]
    assert [r.offset for r in spark.read.parquet(f"{work}/quarantine").collect()] == [3]


def test_replaying_a_replay_changes_nothing(spark, tmp_path):
    rows = [
        (0, 1, b'{"timestamp":"01-03-2024 10:00:00:123","page":null}'), (0, 2, b'["01-03-2024 10:00:00:123"]'), (1, 1, b"\xff"), (0, 3, b""),
    ]
    first = recovery.replay_messages(_topic(spark, rows), recovery.click_event_time(), str(tmp_path / "a"))
    again = recovery.replay_messages(first, recovery.click_event_time(), str(tmp_path / "b"))
    assert sorted(first.collect(), key=repr) == sorted(again.collect(), key=repr)
    times = {(r.partition, r.offset): r.timestamp for r in first.collect()}
    assert times.pop((0, 1)) == dt.datetime(2024, 3, 1, 10, 0, 0, 123000)
    assert times == {(p, o): T0 + dt.timedelta(seconds=o) for p, o in times}


def test_loading_files_again_adds_no_record(spark, tmp_path):
    # Made-up staging lines, most of them unreadable.
    good = "id,epoch_s,value,status\r\n1,0,2.50,ok\r\n1,0,2.5,ok\n1,0,2.5, ok\n\n"
    bad = ["1,0,2.5", "1,0,2.5,", "1,0,2.5,a,b", " 1,0,2.5,a", "-1,0,2.5,a", "1,0,1e3,a", "99999999999999999999,0,1,a", "1,999999999999999,1,a"]
    folder = str(tmp_path)
    files = [("f", "a.csv", good + "\n".join(bad)), ("f", "b.csv", good), ("f", "sub/c.csv", "9,9,9,x"), ("f", "_d.csv", "9,9,9,x")]
    spark.createDataFrame(files, "folder STRING, file_name STRING, content STRING").write.parquet(f"{folder}/staging_files.parquet")
    for _ in range(2):
        records = staging.staging_records_load(spark, folder, f"{folder}/records", f"{folder}/rejects").collect()
        assert sorted(tuple(r) for r in records) == [(1, dt.datetime(1970, 1, 1), 2.5, " ok"), (1, dt.datetime(1970, 1, 1), 2.5, "ok")]
        assert sorted(r.line for r in spark.read.parquet(f"{folder}/rejects").collect()) == sorted(bad)
