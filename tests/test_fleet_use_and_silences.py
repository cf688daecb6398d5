"""Busy cabs, empty runs, page silences and drift on rows that the tests make up."""

import datetime as dt
import random

import pytest

from farebox.ml.drift import distribution_drift
from farebox.plans import fleet_use
from farebox.streaming.silences import click_page_silences_stream
from tests.test_slowest_partition import write_partition
from tests.test_streaming import EPOCH, click_json

TRIPS = (
    "unique_key STRING, taxi_id STRING, company STRING, trip_start_timestamp STRING, trip_end_timestamp STRING, trip_miles FLOAT, "
    "pickup_latitude FLOAT, pickup_longitude FLOAT, dropoff_latitude FLOAT, dropoff_longitude FLOAT"
)


def store_trips(spark, tmp_path, trips):
    rows = []
    for n, (taxi, company, start, end, *rest) in enumerate(trips):
        times = [t and f"2021-{t}:00 UTC" for t in (start, end)]
        rows.append((f"k{n}", taxi, company, *times, 1.0, *(rest or [None] * 4)))
    spark.createDataFrame([*rows, rows[0]], TRIPS).write.parquet(str(tmp_path / "fleet_trips.parquet"))
    return str(tmp_path)


def test_peak_counts_cabs_and_not_trips(spark, tmp_path):
    folder = store_trips(spark, tmp_path, [
        ("a", "x", "01-31 23:00", "02-01 01:00"), ("a", "x", "01-31 23:30", "02-01 00:30"),  # one cab, two trips at once
        ("b", "x", "01-31 22:00", "01-31 23:00"), ("c", "x", "02-01 01:00", "02-01 02:00"),  # ends are free again
        ("d", "x", "02-01 00:45", "02-01 01:30"), ("d", "x", "02-03 10:00", "02-03 10:00"), ("e", None, "02-03 10:00", None),
        ("f", None, "03-01 10:00", "03-01 10:15"),
    ])
    got = {(r.company, r.month): (r.peak_cabs, r.peak_at.strftime("%d %H:%M"), r.cabs) for r in fleet_use.company_peak_cabs(spark, folder).collect()}
    assert got == {("x", "2021-01"): (1, "31 22:00", 2), ("x", "2021-02"): (2, "01 00:45", 3), (None, "2021-03"): (1, "01 10:00", 1)}


def test_trips_that_begin_at_once_are_one_spell(spark, tmp_path):
    rng, trips = random.Random(5), []
    for _ in range(150):
        start = rng.randrange(40)
        clock = [f"01-01 {t // 4:02d}:{t % 4 * 15:02d}" for t in (start, start + rng.randrange(5))]
        trips.append((rng.choice(["a", "b", "c", None]), rng.choice(["x", "", None]), *clock))
    found = fleet_use.company_peak_cabs(spark, store_trips(spark, tmp_path, trips))
    # By trip, by cab, by moment and by month.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    want = {}
    for company in {t[1] for t in trips}:
        runs = [t for t in trips if t[1] == company and t[3] > t[2]]
        busy = {at: len({t[0] for t in runs if t[2] <= at < t[3]}) for at in {t[2] for t in runs}}
        first = min(busy, key=lambda at: (-busy[at], at))
        want[company] = (busy[first], first, len({t[0] for t in runs}))
    assert {r.company: (r.peak_cabs, r.peak_at.strftime("%m-%d %H:%M"), r.cabs) for r in found.collect()} == want


def test_empty_runs_go_to_the_next_trip_of_the_cab(spark, tmp_path):
    here, there = (41.0, -87.0), (42.0, -87.0)  # one degree of latitude apart
    folder = store_trips(spark, tmp_path, [
        ("a", "x", "01-01 10:00", "01-01 11:00", *here, *there), ("a", "y", "01-01 10:00", "01-01 10:30", *here, *here),
        ("a", "x", "06-01 10:00", None, *here, None, -87.0), ("a", "y", "06-01 11:00", None, *here, *here),
    ])
    got = {r.company: (r.trips, r.paid_miles, round(r.empty_miles, 2), r.unknown_runs) for r in fleet_use.fleet_empty_miles(spark, folder).collect()}
    assert got == {"x": (2, 2.0, round(2 * 3958.8 * 3.141592653589793 / 360, 2), 0), "y": (2, 2.0, 0.0, 1)}


def test_each_trip_meets_the_dropoff_before_it_in_one_pass(spark, tmp_path):
    rng, trips = random.Random(3), []
    for taxi in ("a", "b", None):
        for _ in range(60):  # one to many trips in each slice of time, also with gaps between them
            start = f"01-{rng.choice([1, 2, 2, 9]):02d} {rng.randrange(24):02d}:{rng.choice([0, 30]):02d}"
            trips.append((taxi, rng.choice(["x", "", None]), start, rng.choice([None, "01-10 00:00"]), 41.0, -87.0, rng.choice([None, rng.random()]), -87.0))
    timed = fleet_use.timed_trips(spark, store_trips(spark, tmp_path, trips), ["dropoff_latitude", "dropoff_longitude"])
    found = fleet_use.with_previous_dropoff(timed)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    want, before = {}, {}
    for r in sorted((r for r in timed.collect() if r.taxi_id), key=lambda r: (r.start, r.end is None, r.end or r.start, r.unique_key)):
        want[r.unique_key] = before.get(r.taxi_id)
        before[r.taxi_id] = (r.dropoff_latitude, r.dropoff_longitude)
    got = [(r.unique_key, r.previous and tuple(r.previous)) for r in found.collect()]
    assert dict(got) == want and len(got) == len(want) == 120  # trips without a cab are left out


@pytest.mark.parametrize("seed", [1, 2])
def test_silences_do_not_depend_on_order_or_batches(spark, tmp_path, seed):
    rng, topic, clicks = random.Random(seed), str(tmp_path / "topic"), []
    for page in ("/a", "/A", "/b/"):
        at = 0
        for _ in range(60):
            at += rng.choice([100, 20_000, 299_999, 300_000, 300_001, 900_000])
            clicks.append((page, at))
    want = set()
    for page in ("/a", "/A", "/b/"):
        times = sorted(t for p, t in clicks if p == page)
        want |= {(page, a, b) for a, b in zip(times, times[1:]) if b - a > 300_000}
    clicks += rng.sample(clicks, 20)
    rng.shuffle(clicks)
    for n in range(0, 200, 50):  # each part is a run of its own
        write_partition(spark, topic, n % 3, [(click_json(t, p), EPOCH) for p, t in clicks[n : n + 50]] + [("junk", EPOCH)], first=n)
        found = click_page_silences_stream(spark, topic, str(tmp_path / "work")).collect()
    millis = lambda t: round((t - EPOCH) / dt.timedelta(milliseconds=1))
    assert {(r.page, millis(r.silent_from), millis(r.silent_until)) for r in found} == want and len(found) == len(want)
    assert all(r.silent_seconds == (millis(r.silent_until) - millis(r.silent_from)) / 1000 for r in found)


def test_drift_is_zero_for_equal_shares_and_one_for_separate_values(spark):
    training = spark.createDataFrame([(1.0, 5.0), (2.0, 6.0), (2.0, None)], "p DOUBLE, q DOUBLE")
    live = training.union(training).selectExpr("p", "q + 100 AS q")
    got = {r.feature: tuple(r)[1:] for r in distribution_drift(training, live, ["p", "q"]).collect()}
    assert got == {"p": (3, 6, 5 / 3, 5 / 3, 0.0), "q": (2, 4, 5.5, 105.5, 1.0)}
    empty = {r.feature: tuple(r)[1:] for r in distribution_drift(training, live.where("false"), ["p"]).collect()}
    assert empty == {"p": (3, 0, 5 / 3, None, None)}
