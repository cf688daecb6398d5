"""Text that only resembles the expected form is rejected."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions.bands import assign_bands
from farebox.functions.parsing import spend_fields, strict_time
from farebox.operators.messages import parse_json_stream
from farebox.operators.windows import period_change, share_of_total
from farebox.plans import staging

GOOD = '{"timestamp":"01-03-2024 10:00:00:000","page":"/a"}'


@pytest.mark.parametrize(
    "value, valid",
    [
        (GOOD, True),
        (" " + GOOD + " ", True),
        (GOOD.replace('"', "'"), False),
        (GOOD + " trailing", False),
        (GOOD + GOOD, False),
        (GOOD + "," + GOOD, False),
        ("[" + GOOD + "]", False),
        ("", False),
        ("5", False),
        (GOOD.replace(":000", ":000\\n"), False),
        (None, False),
    ],
)
def test_a_click_is_exactly_one_json_object(spark, value, valid):
    row = (0, 0, None if value is None else value.encode(), dt.datetime(2024, 3, 1))
    log = spark.createDataFrame([row], "partition INT, offset BIGINT, value BINARY, timestamp TIMESTAMP")
    assert parse_json_stream(log).first().valid is valid


def test_json_is_decoded_below_the_filter_only(spark):
    log = spark.createDataFrame([], "partition INT, offset BIGINT, value BINARY, timestamp TIMESTAMP")
    plan = parse_json_stream(log).where("valid")._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("from_json" in line for line in filters)


def test_a_final_line_break_is_not_ignored(spark):
    rows = spark.createDataFrame([("2021-01-01 10:00:00\n", b"1\n, 2, 2000-01-01 01:00:00")], "t STRING, v BINARY")
    out = rows.select(strict_time("t").alias("t"), spend_fields("v")["valid"].alias("v")).first()
    assert out.t is None and out.v is False


def test_compaction_keeps_folders_with_similar_names_apart(spark, tmp_path):
    for folder in ("a+b", "a b", "a%20b"):
        (tmp_path / "in" / folder).mkdir(parents=True)
        for name in ("x y.csv", "p+q.csv"):
            (tmp_path / "in" / folder / name).write_text(f"{folder}/{name}\n")
    lines = staging.staging_compaction(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = [(r.folder, r.file_name) for r in lines.orderBy("folder", "line_no").collect()]
    assert got == [(f, n) for f in ("a b", "a%20b", "a+b") for n in ("p+q.csv", "x y.csv")]
    for folder in ("a+b", "a b", "a%20b"):
        merged = (tmp_path / "out" / folder / "part-0000.csv").read_text()
        assert merged == f"{folder}/p+q.csv\n{folder}/x y.csv\n"


def test_mile_bands_and_monthly_changes_on_worked_examples(spark):
    miles = spark.createDataFrame([(m,) for m in (4.9, 5.0, 15.5, 16.0, 100.0, 101.0, None, 1.0)], "m FLOAT")
    bands = miles.groupBy(assign_bands("m").alias("band")).agg(F.count("*").alias("cnt"))
    shares = {r.band: (r.cnt, r.part) for r in share_of_total(bands, "cnt", "part").collect()}
    assert shares == {
        "1_trip_miles_lt4": (2, 0.25), "2_trip_miles5_15": (1, 0.125), "3_trip_miles16_25": (1, 0.125),
        "4_trip_miles26_100": (1, 0.125), "other": (3, 0.375),
    }
    months = spark.createDataFrame([("2021-01", 5), ("2021-03", 9), ("2021-04", 2)], "month STRING, n BIGINT")
    changes = {r.month: r.change for r in period_change(months, "month", "n", "change").collect()}
    assert changes == {"2021-01": 0, "2021-03": 4, "2021-04": -7}
