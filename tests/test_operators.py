"""Operators on small hand-built inputs, including odd rows (NULLs, repeats, gaps)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from farebox.functions.bands import assign_bands
from farebox.operators.aggregates import count_by_hour, positive_value_stats
from farebox.operators.joins import lookup_either_key
from farebox.operators.windows import bucketed_running_sum, period_change, share_of_total, top_n_per_group, trailing_average
from farebox.plans.rides import area_popularity


def test_either_key_counts_zone_ends(spark):
    zones = spark.createDataFrame(
        [(1, "X"), (2, "X"), (3, "Y")], "LocationID INT, Borough STRING"
    )
    trips = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (1, 9), (8, 9), (None, 1)], "PULocationID INT, DOLocationID INT"
    )
    got = {r["Borough"]: r["count"] for r in area_popularity(trips, zones).collect()}
    assert got == {"X": 6, "Y": 1, None: 1}


def test_either_key_equals_or_join(spark):
    rng = random.Random(7)
    zones = spark.createDataFrame([(i, f"b{i % 3}") for i in range(1, 8)], "LocationID INT, Borough STRING")
    rows = [(rng.choice([None, 0, *range(1, 10)]), rng.choice([None, *range(1, 10)])) for _ in range(300)]
    trips = spark.createDataFrame(rows, "a INT, b INT")
    ours = lookup_either_key(trips, zones, ("a", "b"), "LocationID", ["Borough"]).groupBy("Borough").count()
    brute = trips.join(zones, (zones.LocationID == trips.a) | (zones.LocationID == trips.b), "left").groupBy(
        "Borough"
    ).count()
    assert sorted(ours.collect(), key=repr) == sorted(brute.collect(), key=repr)


def test_positive_value_stats(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (None,), (2.0,), (3.0,)], "d DOUBLE")
    row = positive_value_stats(df, "d").collect()[0]
    assert tuple(row) == (2, 3.0, 2.0, 3.0, 0.5)
    empty = positive_value_stats(df.where("d > 100"), "d").collect()[0]
    assert tuple(empty) == (0, None, None, None, None)


def test_count_by_hour_skips_missing_times(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 13, 5),), (dt.datetime(2021, 1, 2, 13, 0),), (dt.datetime(2021, 1, 2, 1, 0),), (None,)],
        "t TIMESTAMP",
    )
    assert [tuple(r) for r in count_by_hour(df, "t").collect()] == [(13, 2), (1, 1)]


def test_bands_leave_holes(spark):
    miles = [-1, 4.99, 5, 15, 15.5, 16, 25, 25.5, 26, 100, 101, None]
    df = spark.createDataFrame([(None if m is None else float(m),) for m in miles], "m FLOAT")
    got = {r[0]: r[1] for r in df.groupBy(assign_bands("m")).count().collect()}
    assert got == {
        "1_trip_miles_lt4": 2,
        "2_trip_miles5_15": 2,
        "3_trip_miles16_25": 2,
        "4_trip_miles26_100": 2,
        "other": 4,
    }


def test_period_change_compares_previous_present_period(spark):
    df = spark.createDataFrame([("2021-01", 3), ("2021-02", 5), ("2021-05", 1)], "m STRING, n BIGINT")
    got = [r["chg"] for r in period_change(df, "m", "n", "chg").orderBy("m").collect()]
    assert got == [0, 2, -4]
    assert sum(got) == 1 - 3


def test_share_of_total_sums_to_one_and_null_for_zero(spark):
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 3.0), ("b", "x", 0.0)], "g STRING, k STRING, v DOUBLE")
    rows = share_of_total(df, "v", "share", ["g"]).collect()
    shares = {(r.g, r.k): r.share for r in rows}
    assert shares[("a", "x")] == 0.25 and shares[("a", "y")] == 0.75
    assert shares[("b", "x")] is None


def test_top_n_per_group_keeps_n_and_breaks_ties(spark):
    df = spark.createDataFrame([("g", i % 3, f"p{i}") for i in range(10)] + [("h", 1, "q")], "g STRING, c INT, p STRING")
    got = top_n_per_group(df, ["g"], [F.desc("c"), "p"], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.p) for r in got] == [("g", 1, "p2"), ("g", 2, "p5"), ("h", 1, "q")]


def test_trailing_average_counts_missing_dates_as_zero(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 1), 7), (dt.date(2021, 1, 3), 7), (dt.date(2021, 1, 10), 14)], "d DATE, n BIGINT"
    )
    got = [r.avg for r in trailing_average(df, "d", "n", 7, "avg").orderBy("d").collect()]
    assert got == [1.0, 2.0, 2.0]


def test_bucketed_running_sum_equals_plain_running_sum(spark):
    rng = random.Random(3)
    base = dt.datetime(2000, 1, 1)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), base + dt.timedelta(minutes=rng.randint(0, 600)), rng.randint(0, 2), i, rng.randint(0, 9))
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "k BIGINT, t TIMESTAMP, p INT, o BIGINT, v BIGINT")
    ours = bucketed_running_sum(df, "k", ["t", "p", "o"], "v", F.date_trunc("hour", "t"), "run")
    want = {}
    for k, t, p, o, v in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        want[(p, o)] = want.get(("acc", k), 0) + v
        want[("acc", k)] = want[(p, o)]
    got = {(r.p, r.o): r.run for r in ours.collect()}
    assert all(got[key] == want[key] for key in got) and len(got) == 400
