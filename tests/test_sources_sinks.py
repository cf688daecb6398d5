"""Readers and writers round-trip awkward input: quoting, blanks, NULLs, odd files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from farebox.plans import books, countries, staging
from farebox.operators.messages import decode_clicks
from farebox.plans.clicks import topic_tail
from farebox.plans.fleet import FLEET_SCHEMA, convert_table, fleet_ddl
from farebox.sinks import report_table
from farebox.sinks.files import write_delimited, write_json_array
from farebox.sinks.report_table import ReportTable, read_report_table, upsert_parquet
from farebox.sinks.topics import publish_keyed_text, publish_messages
from farebox.sources.tables import external_delimited_table, external_parquet_table, scan_csv_typed
from farebox.sources.topics import read_topic
from farebox.functions.parsing import spend_fields


def test_book_csv_keeps_quoted_commas_and_trims(spark, tmp_path):
    path = tmp_path / "books.csv"
    # Made-up catalogue rows for the test: a title with a comma and doubled quotes, padded numbers.
    path.write_text(
        'name,AUTHOR,user rating,Reviews,Price,Year,Genre\n'
        '"Dust, ""Bones"" and Ash",  Ana Lee ,4.5 , 12, 8 ,2019 ,Fiction\n',
        encoding="utf-8",
    )
    rows = scan_csv_typed(spark, str(path), books.BOOK_FIELDS).collect()
    assert [tuple(r) for r in rows] == [('Dust, "Bones" and Ash', "Ana Lee", 4.5, 12, 8.0, 2019, "Fiction")]


def test_book_csv_bad_number_fails(spark, tmp_path):
    path = tmp_path / "books.csv"
    path.write_text("Name,Author,User Rating,Reviews,Price,Year,Genre\nA,B,x,1,2,2019,Fiction\n", encoding="utf-8")
    with pytest.raises(Exception):
        scan_csv_typed(spark, str(path), books.BOOK_FIELDS).collect()


def test_book_publish_payload_is_key_and_value(spark, tmp_path):
    path = tmp_path / "books.csv"
    path.write_text("Name,Author,User Rating,Reviews,Price,Year,Genre\nÉté,Zoë,4.0,3,5.5,2010,Non Fiction\n", encoding="utf-8")
    out = books.book_catalog_publish(spark, str(path), str(tmp_path / "topic")).collect()[0]
    assert json.loads(out.payload) == {
        "name": "Été", "author": "Zoë", "user_rating": 4.0, "reviews": 3, "price": 5.5, "year": 2010, "genre": "Non Fiction",
    }
    msg = read_topic(spark, str(tmp_path / "topic")).collect()[0]
    assert bytes(msg.key) == bytes(msg.value) == out.payload.encode()


def test_json_documents_reject_missing_fields(spark, tmp_path):
    docs = [
        {"name": {"common": "A"}, "capital": [], "region": "Africa", "area": 5.0},
        {"name": {"common": "B"}, "capital": ["b1", "b2"], "region": "Africa", "area": 7.0, "extra": 1},
        {"name": {"common": "C"}, "capital": ["c"], "region": "Africa", "area": 7.0},
        {"name": {"common": "D"}, "capital": ["d"], "region": "Africa"},
        {"name": {"common": "E"}, "capital": ["e"], "region": "Europe", "area": 99.0},
    ]
    src = tmp_path / "countries"
    src.mkdir()
    (src / "part.json").write_text(json.dumps(docs, indent=2), encoding="utf-8")
    target = str(tmp_path / "top")
    top = countries.top_african_countries(spark, str(src), target, n=10).collect()
    assert [tuple(r) for r in top] == [("B", "b1", 7.0), ("C", "c", 7.0), ("A", None, 5.0)]
    written = json.loads("".join(open(os.path.join(target, f)).read() for f in os.listdir(target) if f.startswith("part-")))
    assert [d["name"] for d in written] == ["B", "C", "A"]
    rejected = spark.read.json(f"{target}_rejected").collect()
    assert [r["name"]["common"] for r in rejected] == ["D"] and "area" in rejected[0]["reason"]


def test_json_array_writer_orders_elements(spark, tmp_path):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n INT, s STRING")
    write_json_array(df, str(tmp_path / "arr"), order_by=["n"], first=3)
    text = "".join(open(os.path.join(tmp_path / "arr", f)).read() for f in os.listdir(tmp_path / "arr") if f.startswith("part-"))
    assert [d["s"] for d in json.loads(text)] == ["a", "b", "c"]


def test_delimited_writer_refuses_existing_target(spark, tmp_path):
    df = spark.createDataFrame([(1, 2)], "a INT, b BIGINT")
    write_delimited(df, str(tmp_path / "out"))
    lines = "".join(open(os.path.join(tmp_path / "out", f)).read() for f in os.listdir(tmp_path / "out") if f.startswith("part-"))
    assert lines == "1\t2\n"
    with pytest.raises(Exception):
        write_delimited(df, str(tmp_path / "out"))


def test_delimited_table_keeps_empty_strings_and_reads_null_marker(spark, tmp_path):
    shard = tmp_path / "shards"
    shard.mkdir()
    line = ",".join(["k1", "t1", "\\N", "", "abc", "1.5"] + ["\\N"] * 10 + ["", "\\N", "\\N", "", "\\N", "\\N", "\\N"])
    (shard / "s1").write_text(line + "\n", encoding="utf-8")
    text = external_delimited_table(spark, "t_shards", FLEET_SCHEMA, str(shard))
    row = text.collect()[0]
    assert row.trip_start_timestamp is None and row.trip_end_timestamp == "" and row.trip_seconds is None
    assert row.trip_miles == 1.5 and row.company == "" and row.payment_type is None
    external_parquet_table(spark, "t_parquet", fleet_ddl(), str(tmp_path / "pq"))
    counts = convert_table(spark, "t_shards", "t_parquet").collect()[0]
    again = convert_table(spark, "t_shards", "t_parquet").collect()[0]
    assert tuple(counts) == tuple(again) == (1, 1)


def test_compaction_keeps_every_line_in_name_order(spark, tmp_path):
    src = tmp_path / "stage"
    (src / "f1" / "sub_1").mkdir(parents=True)
    (src / "f2").mkdir()
    (src / "f1" / "b.csv").write_text("b1\nb2\n", encoding="utf-8")
    (src / "f1" / "a.csv").write_text("a1\r\na2", encoding="utf-8")
    (src / "f1" / "x.csv.inprogress").write_text("no\n", encoding="utf-8")
    (src / "f1" / "export_003csv").write_text("e1\n", encoding="utf-8")
    (src / "f1" / ".hidden.csv").write_text("no\n", encoding="utf-8")
    (src / "f1" / "_SUCCESS").write_text("", encoding="utf-8")
    (src / "f1" / "sub_1" / "part-00000.csv").write_text("no\n", encoding="utf-8")
    (src / "f2" / "notes_1.txt").write_text("no\n", encoding="utf-8")
    out = tmp_path / "ods"
    lines = staging.staging_compaction(spark, str(src), str(out)).orderBy("folder", "line_no").collect()
    assert [(r.line_no, r.file_name, r.line) for r in lines] == [
        (1, "a.csv", "a1\r"), (2, "a.csv", "a2"), (3, "b.csv", "b1"), (4, "b.csv", "b2"), (5, "export_003csv", "e1"),
    ]
    assert (out / "f1" / "part-0000.csv").read_bytes() == b"a1\r\na2\nb1\nb2\ne1\n"
    assert (out / "f2" / "part-0000.csv").read_bytes() == b""
    assert (src / "f1" / "a.csv").exists()


def test_topic_tail_tolerates_short_partitions(spark):
    rows = [(p, o, f"v{p}-{o}".encode()) for p, n in [(0, 8), (1, 5), (2, 2)] for o in range(n)]
    log = spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY")
    got = [(r.partition, r.offset) for r in topic_tail(log, 5).collect()]
    assert got == [(0, o) for o in range(3, 8)] + [(1, o) for o in range(5)] + [(2, 0), (2, 1)]


def test_keyed_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 25, "2000-01-01 01:00:00"), (-7, 0, "2000-01-02 00:00:00")], "a BIGINT, m BIGINT, t STRING")
    df = df.withColumn("t", F.to_timestamp("t"))
    msgs = publish_keyed_text(
        df, str(tmp_path / "topic"), "tx", "a", [F.col("a").cast("string"), F.col("m").cast("string"), F.date_format("t", "yyyy-MM-dd HH:mm:ss")], "t",
    )
    back = read_topic(spark, str(tmp_path / "topic")).select("key", spend_fields("value").alias("s"), "timestamp").collect()
    got = sorted((int.from_bytes(bytes(r.key), "big", signed=True), r.s.account_id, r.s.amount, r.s.event_time == r.timestamp) for r in back)
    assert got == [(-7, -7, 0, True), (1, 1, 25, True)]
    assert msgs.count() == 2


def test_spend_fields_validity(spark):
    # Made-up transaction messages, some deliberately malformed.
    vals = [
        "1, 25, 2000-01-01 01:00:00", "1007,534,2000-01-01 01:00:16", "1, , 2000-01-15 18:22:47", "1007, 178",
        "1, 2.5, 2000-01-01 01:00:00", "1, 2, 2000-13-01 01:00:00", "1, 2, 3, 2000-01-01 01:00:00", "",
    ]
    df = spark.createDataFrame([(v.encode(),) for v in vals], "value BINARY")
    got = [tuple(r.s) for r in df.select(spend_fields("value").alias("s")).collect()]
    assert [g[0] for g in got] == [True, True, False, False, False, False, False, False]
    assert got[0][1:3] == (1, 25) and got[2][1:] == (None, None, None)


def test_click_times_use_a_24_hour_clock(spark):
    # Made-up click messages: an afternoon time, a 12-hour-only time, broken JSON and a NULL time.
    vals = [
        '{"timestamp":"01-03-2024 13:00:00:250","page":"/shop"}',
        '{"timestamp":"01-03-2024 1:00:00:250","page":"/shop"}',
        '{"timestamp":"01-03-2024 00:00:3',
        '{"timestamp":null,"page":"/Home"}',
        "not json",
    ]
    log = spark.createDataFrame([(0, i, v.encode(), None) for i, v in enumerate(vals)], "partition INT, offset BIGINT, value BINARY, timestamp TIMESTAMP")
    rows = decode_clicks(log).orderBy("offset").collect()
    assert rows[0].event_time.hour == 13 and rows[0].event_time.microsecond == 250000 and rows[0].valid
    assert [r.valid for r in rows] == [True, False, False, False, False]
    assert rows[3].page == "/Home" and rows[4].page is None


def test_parquet_upsert_replaces_by_key_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "report")
    schema = "account_id BIGINT, log_ts TIMESTAMP, amount BIGINT"
    first = spark.sql("SELECT 1L AS account_id, TIMESTAMP'2000-01-01 01:00:00' AS log_ts, 25L AS amount "
                      "UNION ALL SELECT 2L, TIMESTAMP'2000-01-02 05:00:00', 7L")
    upsert_parquet(first, path, ["account_id", "log_ts"], F.to_date("log_ts"))
    update = spark.sql("SELECT 1L AS account_id, TIMESTAMP'2000-01-01 01:00:00' AS log_ts, 30L AS amount")
    upsert_parquet(update, path, ["account_id", "log_ts"], F.to_date("log_ts"))
    once = sorted(tuple(r) for r in read_report_table(spark, path, schema).collect())
    upsert_parquet(update, path, ["account_id", "log_ts"], F.to_date("log_ts"))
    twice = sorted(tuple(r) for r in read_report_table(spark, path, schema).collect())
    assert once == twice and [(r[0], r[2]) for r in once] == [(1, 30), (2, 7)]


def report_rows(spark, rows):
    df = spark.createDataFrame(rows, "account_id BIGINT, log_ts STRING, amount BIGINT")
    return df.withColumn("log_ts", F.col("log_ts").cast("timestamp"))


def test_readers_see_a_whole_table_while_an_upsert_fails(spark, tmp_path, monkeypatch):
    path, schema = str(tmp_path / "report"), "account_id BIGINT, log_ts TIMESTAMP, amount BIGINT"
    table = ReportTable(spark, path, ["account_id", "log_ts"], F.to_date("log_ts"))

    def found():
        return sorted(((r.account_id, r.amount) for r in read_report_table(spark, path, schema).collect()), key=str)

    assert found() == []
    table.upsert(report_rows(spark, [(1, "2000-01-01 01:00:00", 25), (2, "2000-01-01 02:00:00", 7), (3, "2000-01-02 02:00:00", 9)]))
    before = found()
    change = report_rows(spark, [(1, "2000-01-01 01:00:00", 30), (None, None, 4)])
    for step in ("_write_partitions", "write_whole"):
        with monkeypatch.context() as broken:
            write = getattr(report_table, step)

            def lose(*args):
                if step == "_write_partitions":
                    write(*args)  # the files are there, but the table does not list them yet
                raise OSError("lost")

            broken.setattr(report_table, step, lose)
            with pytest.raises(OSError):
                table.upsert(change)
        assert found() == before == [(1, 25), (2, 7), (3, 9)]
    for _ in range(2):
        table.upsert(change)
        assert found() == [(1, 30), (2, 7), (3, 9), (None, 4)]


def test_added_amounts_are_counted_once_and_old_files_go(spark, tmp_path):
    path, schema = str(tmp_path / "report"), "account_id BIGINT, log_ts TIMESTAMP, amount BIGINT"
    table = ReportTable(spark, path, ["account_id", "log_ts"], F.to_date("log_ts"))
    for change in (0, 1, 1, 2, 3, 4, 3):  # 1 and 3 are replayed
        table.upsert(report_rows(spark, [(1, "2000-01-01 01:00:00", 10**change)]), add=["amount"], source="a", change=change)
    table.upsert(report_rows(spark, [(1, "2000-01-01 01:00:00", 500_000)]), add=["amount"], source="b", change=0)
    assert [r.amount for r in read_report_table(spark, path, schema).collect()] == [511_111]
    folders = [f for f in os.listdir(path) if f.startswith("change=") and os.listdir(f"{path}/{f}/")]
    held = [f for f in folders if os.path.exists(f"{path}/{f}/table_part=2000-01-01")]
    assert len(held) == 3


def test_publish_messages_offsets_unique_per_partition(spark, tmp_path):
    df = spark.range(100).withColumn("v", F.col("id").cast("string"))
    publish_messages(df, str(tmp_path / "t"), "t", None, F.col("v"), partitions=3)
    publish_messages(df, str(tmp_path / "t"), "t", None, F.col("v"), partitions=3)
    log = read_topic(spark, str(tmp_path / "t"))
    assert log.count() == 200
    assert log.select("partition", "offset").distinct().count() == 200


def test_compaction_of_a_tree_without_csv_files(spark, tmp_path):
    src = tmp_path / "stage"
    (src / "f1").mkdir(parents=True)
    (src / "f1" / "notes_1.txt").write_text("no\n", encoding="utf-8")
    (src / "f2").mkdir()
    out = tmp_path / "ods"
    assert staging.staging_compaction(spark, str(src), str(out)).count() == 0
    assert (out / "f1" / "part-0000.csv").read_bytes() == b"" and (out / "f2" / "part-0000.csv").read_bytes() == b""


def test_click_time_format_is_a_parameter(spark):
    # 13:00 on a 24-hour clock round-trips; the 12-hour pattern without AM/PM writes it as 01:00.
    df = spark.sql("SELECT TIMESTAMP'2024-03-01 13:00:00.250' AS windowStart")
    h24 = df.select(F.to_json(F.struct("windowStart"), {"timestampFormat": "dd-MM-yyyy HH:mm:ss:SSS"})).first()[0]
    h12 = df.select(F.to_json(F.struct("windowStart"), {"timestampFormat": "dd-MM-yyyy hh:mm:ss:SSS"})).first()[0]
    assert h24 == '{"windowStart":"01-03-2024 13:00:00:250"}' and h12 == '{"windowStart":"01-03-2024 01:00:00:250"}'
    log = spark.createDataFrame(
        [(0, 0, b'{"timestamp":"01-03-2024 01:00:00:250","page":"/a"}', None)],
        "partition INT, offset BIGINT, value BINARY, timestamp TIMESTAMP",
    )
    row = decode_clicks(log, "dd-MM-yyyy hh:mm:ss:SSS").first()
    assert row.valid and row.event_time.hour == 1


def test_command_line_runs_a_job(spark, folder, tmp_path):
    from farebox.__main__ import main, resolve
    from farebox.plans.fleet import monthly_trip_trend

    assert resolve("plans.fleet.monthly_trip_trend") is monthly_trip_trend
    main(["plans.fleet.monthly_trip_trend", folder, "--out", str(tmp_path / "trend")])
    assert spark.read.parquet(str(tmp_path / "trend")).count() == monthly_trip_trend(spark, folder).count()
    with pytest.raises(SystemExit):
        resolve("zone_popularity")


def test_compaction_numbers_lines_across_file_blocks(spark, tmp_path):
    src = tmp_path / "stage"
    (src / "f").mkdir(parents=True)
    big = "".join(f"row-{i:05d},{'x' * (i % 40)}\n" for i in range(3000))
    (src / "f" / "a.csv").write_text(big, encoding="utf-8")
    (src / "f" / "b.csv").write_text("tail\n", encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        blocks = spark.read.text(str(src / "f" / "a.csv")).rdd.getNumPartitions()
        lines = staging.folder_lines(spark, str(src))
        got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = list(enumerate(big.split("\n")[:-1] + ["tail"], start=1))
    assert blocks > 1
    assert got == want
