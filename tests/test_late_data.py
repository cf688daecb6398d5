"""Late data adds up with what is kept; tails and Kafka rows."""

import re

from pyspark.sql import functions as F

from farebox.operators.windows import earlier_maximum
from farebox.plans import clicks, spend
from farebox.plans.clicks import tail_starts
from farebox.sinks.topics import kafka_rows, publish_messages
from farebox.sources.tables import read_table
from farebox.streaming.clicks import click_window_counts_late_side_output
from farebox.streaming.spend import spend_late_events


def test_kept_and_late_clicks_add_up(spark, folder):
    late = {(r.windowStart, r.page): r for r in click_window_counts_late_side_output(spark, folder).collect()}
    every = {(r.windowStart, r.page): r["count"] for r in clicks.click_window_counts_batch(spark, folder).collect()}
    assert late and all(r["count"] + r.late_count == every[k] for k, r in late.items())
    dropped = {r.page: r.dropped for r in clicks.click_late_event_count(spark, folder).collect() if r.dropped}
    by_page = {}
    for (_, page), r in late.items():
        by_page[page] = by_page.get(page, 0) + r.late_count
    assert by_page == dropped


def test_kept_and_late_spend_equal_a_pass_in_offset_order(spark, folder):
    late = {(r.account_id, r.log_ts): tuple(r)[2:] for r in spend_late_events(spark, folder).collect()}
    every = {(r.account_id, r.log_ts): r.amount for r in spend.spend_hourly_totals_batch(spark, folder).collect()}
    assert all(kept + dropped == every[k] for k, (kept, dropped, _) in late.items())
    from farebox.operators.messages import decode_spend

    top, counts = {}, {}
    rows = decode_spend(read_table(spark, folder, "spend_feed")).where("valid").orderBy("partition", "offset").collect()
    for r in rows:
        hour = r.event_time.replace(minute=0, second=0)
        if r.partition in top and (top[r.partition] - hour).total_seconds() >= 3660:
            counts[(r.account_id, hour)] = counts.get((r.account_id, hour), 0) + 1
        top[r.partition] = max(r.event_time, top.get(r.partition, r.event_time))
    assert counts == {k: n for k, (_, _, n) in late.items()}


def test_ranking_a_tail_reads_no_message_bodies(spark, folder):
    plan = tail_starts(read_table(spark, folder, "click_log"), 5)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<partition:int,offset:bigint>" in plan


def test_kafka_gets_the_event_time_and_picks_partitions(spark, tmp_path):
    rows = spark.sql("SELECT 'x' AS v, TIMESTAMP'2024-03-01 10:00:00.5' AS t")
    sent = publish_messages(rows, str(tmp_path / "t"), "t", None, F.col("v"), F.col("t"))
    free = kafka_rows(sent, own_partitions=False)
    assert free.columns == ["key", "value", "topic", "headers"]
    header = free.first().headers[0]
    assert header.key == "event_time" and bytes(header.value) == b"2024-03-01T10:00:00.500000Z"
    assert "partition" in kafka_rows(sent, own_partitions=True).columns


def test_earlier_maximum_orders_only_spans_over_a_whole_group(spark):
    rows = spark.range(0, 20000, 7).selectExpr("id % 2 AS g", "id AS at", "(id * 7919) % 10007 + id DIV 4 AS v")
    seen = earlier_maximum(rows, "v", "g", "at", 2, "prior")
    top = {}
    for r in seen.orderBy("at").collect():
        assert r.prior == top.get(r.g)
        top[r.g] = max(r.v, top.get(r.g, r.v))
    plan = seen._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"Window \[.*\], \[([^\]]*)\], \[(\w+)#", plan)
    assert len(windows) == 3 and {order for keys, order in windows if "," not in keys} <= {"_span"}, plan
