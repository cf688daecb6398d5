"""Queries without an exact SQL statement, checked against brute force or their laws."""

import datetime as dt
import math
from collections import Counter

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.plans import clicks, fleet, ledger, rides, spend
from farebox.operators.messages import decode_spend
from farebox.operators.windows import tumbling_count
from farebox.sources.tables import read_table
from farebox.streaming.clicks import click_sliding_window_counts_stream, click_window_counts_stream
from tests.conftest import assert_same_rows, duck


def _rank_ok(values, v, q, tol):
    """Some 1-based position of v in sorted(values) is within tol of ceil(q * n)."""
    s = sorted(values)
    target = math.ceil(q * len(s))
    positions = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(p - target) <= tol for p in positions)


def test_distance_quantiles_within_rank_error(spark, folder):
    row = rides.approx_trip_distance_quantiles(spark, folder).collect()[0]
    values = [r[0] for r in read_table(spark, folder, "rides").where("trip_distance > 0").select("trip_distance").collect()]
    assert row.n_rides == len(values)
    if values:
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert _rank_ok(values, v, q, 0.01 * len(values))


def test_fare_quantiles_per_company_within_rank_error(spark, folder):
    got = fleet.approx_fare_median_by_company(spark, folder).collect()
    fares = {}
    for r in read_table(spark, folder, "fleet_trips").where("fare IS NOT NULL").select("company", "fare").collect():
        fares.setdefault(r.company, []).append(r.fare)
    assert {r.company for r in got} == set(fares)
    for r in got:
        vals = fares[r.company]
        assert r.trips == len(vals)
        assert _rank_ok(vals, r.fare_p50, 0.5, 0.01 * len(vals)) and _rank_ok(vals, r.fare_p90, 0.9, 0.01 * len(vals))


def test_distinct_taxis_close_to_exact(spark, folder):
    got = {(r.company, r.month): (r.trips, r.taxis) for r in fleet.approx_distinct_taxis_by_company_month(spark, folder).collect()}
    exact = duck(folder).execute(
        f"SELECT company, strftime(s, '%Y-%m') AS month, count(*), count(DISTINCT taxi_id) FROM "
        f"(SELECT *, {fleet._FLEET_START} AS s FROM fleet_trips) WHERE s IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for company, month, trips, taxis in exact:
        g_trips, g_taxis = got[(company, month)]
        assert g_trips == trips
        assert abs(g_taxis - taxis) <= (1 if taxis < 20 else 0.05 * taxis)


def test_sample_rows_come_from_rides_and_rates_hold(spark, folder):
    sample = rides.ride_sample_by_month(spark, folder, seed=11)
    cols = rides.SAMPLE_COLUMNS
    src = Counter(tuple(r) for r in read_table(spark, folder, "rides").select(*cols).collect())
    got = Counter(tuple(r) for r in sample.select(*cols).collect())
    assert all(src[k] >= n for k, n in got.items())
    per_month = Counter(r.pickup_month for r in sample.collect())
    months = Counter(r.m for r in read_table(spark, folder, "rides").select(F.date_format(rides.pickup_time(), "yyyy-MM").alias("m")).collect())
    for m, n in months.items():
        assert abs(per_month.get(m, 0) - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 2


def test_preview_and_distinct_pairs_are_subsets(spark, folder):
    table = read_table(spark, folder, "ledger")
    rows = Counter(tuple(r) for r in table.collect())
    prev = ledger.ledger_table_preview(spark, folder).collect()
    assert len(prev) == min(10, sum(rows.values()))
    assert all(rows[k] >= n for k, n in Counter(tuple(r) for r in prev).items())
    pairs = [tuple(r) for r in fleet.distinct_company_payment_pairs(spark, folder).collect()]
    all_pairs = {tuple(r) for r in read_table(spark, folder, "fleet_trips").select("company", "payment_type").collect()}
    assert len(pairs) == len(set(pairs)) == min(10, len(all_pairs)) and set(pairs) <= all_pairs


def test_dashboard_totals_with_fixed_time(spark, folder):
    as_of = dt.datetime(2024, 1, 1, 12, 0)
    got = {r.metric: (r.time, r.value) for r in spend.spend_dashboard_totals(spark, folder, as_of=as_of).collect()}
    valid = decode_spend(read_table(spark, folder, "spend_feed")).where("valid")
    want = {str(r.account_id): r.s for r in valid.groupBy("account_id").agg(F.sum("amount").alias("s")).collect()}
    assert {k: v[1] for k, v in got.items()} == want
    assert {v[0] for v in got.values()} <= {as_of}


def test_late_click_count_equals_brute_force(spark, folder):
    got = {r.page: (r.events, r.dropped) for r in clicks.click_late_event_count(spark, folder).collect()}
    msgs = clicks.decode_clicks(read_table(spark, folder, "click_log")).where("valid").collect()
    by_arrival = sorted(msgs, key=lambda r: r.arrival)
    want, top, i = {}, None, 0
    while i < len(by_arrival):
        j = i
        while j < len(by_arrival) and by_arrival[j].arrival == by_arrival[i].arrival:
            j += 1
        for r in by_arrival[i:j]:
            ms = int((r.event_time - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
            end = (ms // 15000 + 1) * 15000
            late = top is not None and end <= top - 200
            e, d = want.get(r.page, (0, 0))
            want[r.page] = (e + 1, d + int(late))
        for r in by_arrival[i:j]:
            ms = int((r.event_time - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
            top = ms if top is None else max(top, ms)
        i = j
    assert got == want


def _batch_counts(spark, folder, size, slide=None):
    valid = clicks.decode_clicks(read_table(spark, folder, "click_log")).where("valid")
    return {(r.windowStart, r.page): r["count"] for r in tumbling_count(valid, "page", "event_time", size, slide).collect()}


def test_stream_window_counts_within_bounds(spark, folder, tmp_path):
    topic = f"{folder}/click_log.parquet"
    all_counts = _batch_counts(spark, folder, "15 seconds")
    got = {(r.windowStart, r.page): r["count"] for r in click_window_counts_stream(spark, topic, str(tmp_path / "w")).collect()}
    valid = clicks.decode_clicks(read_table(spark, folder, "click_log")).where("valid")
    top = valid.agg(F.max("event_time")).collect()[0][0]
    closed = {k for k in all_counts if k[0] + dt.timedelta(seconds=15) <= top - dt.timedelta(milliseconds=200)}
    assert set(got) <= set(all_counts)
    assert all(got[k] <= all_counts[k] for k in got)
    # Drained in one micro-batch nothing is late, so every closed window is present.
    assert closed <= set(got)


def test_stream_sliding_counts_within_bounds(spark, folder, tmp_path):
    topic = f"{folder}/click_log.parquet"
    all_counts = _batch_counts(spark, folder, "1 minute", "15 seconds")
    got = {(r.windowStart, r.page): r["count"] for r in click_sliding_window_counts_stream(spark, topic, str(tmp_path / "s")).collect()}
    assert set(got) <= set(all_counts) and all(got[k] <= all_counts[k] for k in got)
    assert len(got) >= 0.95 * len(all_counts)


def _stage_in_arrival_slots(log, topic, slots, order=("timestamp", "partition", "offset")):
    """Write a topic table as ``slots`` files in arrival order, one micro-batch each when capped."""
    from farebox.sources.topics import TOPIC_COLUMNS

    ordered = log.withColumn("_slot", F.ntile(slots).over(Window.orderBy(*order)))
    for slot in range(1, slots + 1):
        ordered.where(F.col("_slot") == slot).select(*TOPIC_COLUMNS).write.parquet(f"{topic}/batch={slot}")


@pytest.mark.parametrize("sliding", [False, True])
def test_stream_counts_respect_lateness_bounds_over_many_micro_batches(spark, folder, tmp_path, sliding):
    from farebox.streaming.clicks import click_sliding_window_counts_stream

    log = read_table(spark, folder, "click_log")
    topic = str(tmp_path / "topic")
    _stage_in_arrival_slots(log, topic, 6)
    job = click_sliding_window_counts_stream if sliding else click_window_counts_stream
    size_ms, slide_ms = (60_000, 15_000) if sliding else (15_000, 15_000)
    got = {
        (r.windowStart, r.page): r["count"]
        for r in job(spark, topic, str(tmp_path / "w"), max_files_per_trigger=1).collect()
    }
    msgs = sorted(
        clicks.decode_clicks(log).where("valid").collect(), key=lambda r: (r.arrival, r.partition, r.offset)
    )
    epoch = dt.datetime(1970, 1, 1)

    def windows(ms):
        last = ms // slide_ms * slide_ms
        return [epoch + dt.timedelta(milliseconds=start) for start in range(last, ms - size_ms, -slide_ms)]

    all_counts, on_time, top, i = Counter(), Counter(), None, 0
    while i < len(msgs):
        j = i
        while j < len(msgs) and msgs[j].arrival == msgs[i].arrival:
            j += 1
        for r in msgs[i:j]:
            ms = int((r.event_time - epoch).total_seconds() * 1000)
            for start in windows(ms):
                all_counts[(start, r.page)] += 1
                if top is None or ms >= top - 200:
                    on_time[(start, r.page)] += 1
        for r in msgs[i:j]:
            ms = int((r.event_time - epoch).total_seconds() * 1000)
            top = ms if top is None else max(top, ms)
        i = j
    closed_end = epoch + dt.timedelta(milliseconds=top - 200) if top is not None else None
    for key, n in got.items():
        assert on_time[key] <= n <= all_counts[key]
    for key, n in on_time.items():
        if n and key[0] + dt.timedelta(milliseconds=size_ms) <= closed_end:
            assert key in got


def test_spend_upsert_respects_lateness_bounds_over_many_micro_batches(spark, folder, tmp_path):
    from farebox.sources.topics import TOPIC_COLUMNS
    from farebox.streaming.spend import spend_report_upsert_stream

    feed = read_table(spark, folder, "spend_feed")
    decoded = decode_spend(feed)
    # Arrival order: running maximum of valid event time within the partition, then partition, then offset.
    running = F.max("event_time").over(
        Window.partitionBy("partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    keyed = decoded.withColumn("_arrival", running).select("partition", "offset", "_arrival", "valid", "account_id", "amount", "event_time")
    slots = keyed.withColumn(
        "_slot", F.ntile(6).over(Window.orderBy(F.asc_nulls_first("_arrival"), "partition", "offset"))
    ).select("partition", "offset", "_slot")
    topic = str(tmp_path / "topic")
    staged = feed.join(slots, ["partition", "offset"])
    for slot in range(1, 7):
        staged.where(F.col("_slot") == slot).select(*TOPIC_COLUMNS).write.parquet(f"{topic}/batch={slot}")
    got = {
        (r.account_id, r.log_ts): r.amount
        for r in spend_report_upsert_stream(spark, topic, str(tmp_path / "w"), max_files_per_trigger=1).collect()
    }
    rows = sorted(
        keyed.collect(),
        key=lambda r: (r._arrival is not None, r._arrival or dt.datetime.min, r.partition, r.offset),
    )
    upper, lower, top = Counter(), Counter(), None
    for r in rows:
        if not r.valid:
            continue
        key = (r.account_id, r.event_time.replace(minute=0, second=0, microsecond=0))
        upper[key] += r.amount
        if top is None or r.event_time >= top - dt.timedelta(minutes=1):
            lower[key] += r.amount
        top = r.event_time if top is None else max(top, r.event_time)
    for key, amount in got.items():
        assert lower[key] <= amount <= upper[key]
    assert set(got) <= set(upper)


def test_stream_dedup_exact_over_many_micro_batches(spark, folder, tmp_path):
    from farebox.streaming.clicks import CLICK_STREAM_DEDUP_SQL, click_stream_dedup_stream

    topic = str(tmp_path / "topic")
    _stage_in_arrival_slots(read_table(spark, folder, "click_log"), topic, 5)
    out = click_stream_dedup_stream(spark, topic, str(tmp_path / "w"), max_files_per_trigger=1)
    assert_same_rows(out, duck(folder).execute(CLICK_STREAM_DEDUP_SQL).fetchall())


def test_arrival_counts_exact_over_many_micro_batches(spark, folder, tmp_path):
    from farebox.streaming.clicks import CLICK_COUNTS_ARRIVAL_TIME_SQL, click_counts_arrival_stream

    topic = str(tmp_path / "topic")
    _stage_in_arrival_slots(read_table(spark, folder, "click_log"), topic, 5)
    out = click_counts_arrival_stream(spark, topic, str(tmp_path / "w"), max_files_per_trigger=1)
    assert_same_rows(out, duck(folder).execute(CLICK_COUNTS_ARRIVAL_TIME_SQL).fetchall())
