"""Deliveries replace trips wherever they lie and leave other months alone."""

import os

from farebox.plans.deliveries import merge_trips, stored_form

RAW = "unique_key STRING, taxi_id STRING, company STRING, trip_start_timestamp STRING, fare FLOAT, tips FLOAT, trip_total FLOAT, x INT"


def trips(spark, rows, delivered):
    full = [(k, "t", None, start, fare, None, fare, 1) for k, start, fare in rows]
    return stored_form(spark.createDataFrame(full, RAW), delivered)


def data_files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if f.startswith("part-")}


def test_a_delivery_moves_trips_and_touches_only_their_months(spark, tmp_path):
    path = str(tmp_path / "store")
    first = [("a", "2022-01-05 10:00:00 UTC", 1.0), ("b", "2022-02-05 10:00:00 UTC", 2.0), ("c", "2022-03-05 10:00:00 UTC", 3.0), ("d", "2022-03-06 10:00:00 UTC", 4.0)]
    merge_trips(trips(spark, first, False), path)
    before = data_files(path)
    delivery = [("b", "2022-04-01 00:00:00 UTC", None), ("c", "2022-03-05 11:00:00 UTC", 9.0), ("e", "2022-04-02 00:00:00 UTC", 5.0), ("f", "soon", 5.0)]
    want = [("a", "2022-01", 1.0, False), ("b", "2022-04", None, True), ("c", "2022-03", 9.0, True), ("d", "2022-03", 4.0, False), ("e", "2022-04", 5.0, True)]
    for _ in range(2):  # the second time changes nothing
        store = merge_trips(trips(spark, delivery * 2, True), path)
        assert sorted((r.unique_key, r.month, r.fare, r.delivered) for r in store.collect()) == want
    assert before.items() <= data_files(path).items()
    january = [f for f in data_files(path) if "table_part=2022-01" in f]
    assert len(january) == 1


def test_one_shuffle_finds_copies_and_brings_months_together(spark, tmp_path):
    rows = [(f"k{i % 300}", f"2022-0{i % 300 % 3 + 1}-05 10:00:00 UTC", 1.0) for i in range(600)]
    form = trips(spark, rows, False)
    plan = form._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning(month" in plan
    assert merge_trips(form, str(tmp_path / "store")).count() == 300


def test_a_trip_reported_in_two_months_is_stored_once(spark, tmp_path):
    rows = [("a", "2022-01-05 10:00:00 UTC", 1.0), ("a", "2022-02-05 10:00:00 UTC", 2.0), ("b", "2022-02-06 10:00:00 UTC", 3.0)]
    store = merge_trips(trips(spark, rows, False), str(tmp_path / "store"))
    assert sorted(r.unique_key for r in store.collect()) == ["a", "b"]


def test_trips_are_read_only_for_merging_and_repeats_in_other_months_are_stored_once(spark, tmp_path):
    path = str(tmp_path / "store")
    merge_trips(trips(spark, [("a", "2022-01-05 10:00:00 UTC", 1.0), ("c", "2022-01-06 10:00:00 UTC", 1.0)], False), path)
    rows = [(k, f"2022-0{m}-05 10:00:00 UTC", 2.0) for k in ("a", "b", None) for m in (2, 3, 3)]
    spark.sparkContext.setJobGroup("form", "")
    delivery = trips(spark, rows, True)
    spark.sparkContext.setJobGroup("merge", "")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("form")
    store = merge_trips(delivery, path)
    assert sorted((r.unique_key or "", r.fare, r.delivered) for r in store.collect()) == [("", 2.0, True), ("a", 2.0, True), ("b", 2.0, True), ("c", 1.0, False)]
