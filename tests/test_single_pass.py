"""Jobs read their input once and keep every row; joins and parsers at their edges."""

import json

import pytest
from pyspark.sql import functions as F

from farebox.functions.parsing import click_document
from farebox.operators.joins import lookup_either_key
from farebox.plans import rides, staging
from farebox.sources.tables import read_table


@pytest.fixture
def records_read(spark):
    """Counts the rows that pass a marker while a block runs."""
    counter = spark.sparkContext.accumulator(0)

    def watched(df):
        def count(batches):
            for b in batches:
                counter.add(b.num_rows)
                yield b

        return df.mapInArrow(count, df.schema)

    return counter, watched


def test_rides_are_stored_in_one_pass(spark, folder, tmp_path, records_read, monkeypatch):
    counter, watched = records_read
    raw = read_table(spark, folder, "rides")
    raw = raw.union(raw.limit(1).withColumn("tpep_pickup_datetime", F.lit("soon")).select(*raw.columns))  # made up
    monkeypatch.setattr(rides, "_rides", lambda *_: watched(raw))
    target = str(tmp_path / "rides")
    for _ in range(2):
        valid = rides.rides_ingest_validated(spark, folder, target)
    total = raw.count()
    assert counter.value == 2 * total > 0
    everything = spark.read.parquet(target)
    assert everything.count() == total
    reasons = {r.outcome for r in everything.select("outcome").distinct().collect()}
    assert {"valid", "pickup_unparsable"} <= reasons
    assert valid.count() == everything.where("outcome = 'valid' AND tpep_pickup_datetime IS NULL").count()
    assert everything.where("outcome = 'pickup_unparsable' AND pickup_time IS NOT NULL").count() == 0


def test_conversion_reads_the_text_once(spark, tmp_path, records_read):
    from farebox.plans.fleet import convert_table

    counter, watched = records_read
    spark.range(500).write.parquet(str(tmp_path / "source"))
    watched(spark.read.parquet(str(tmp_path / "source"))).createOrReplaceTempView("single_pass_source")
    spark.sql("DROP TABLE IF EXISTS single_pass_target")
    spark.sql(f"CREATE TABLE single_pass_target (id BIGINT) USING parquet LOCATION '{tmp_path}/target'")
    assert tuple(convert_table(spark, "single_pass_source", "single_pass_target").first()) == (500, 500)
    assert counter.value == 500


def test_either_key_join_equals_the_or_join_on_repeated_keys(spark):
    keys = [None, 1, 2, 3, 9]
    facts = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate((a, b) for a in keys for b in keys)], "a INT, b INT, n INT")
    dim = spark.createDataFrame([(1, "x"), (1, "y"), (1, "x"), (2, "z"), (None, "w"), (3, None)], "k INT, name STRING")
    got = lookup_either_key(facts, dim, ("a", "b"), "k", ["name"])
    want = facts.join(dim, (F.col("k") == F.col("a")) | (F.col("k") == F.col("b")), "left")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_only_a_whole_json_object_is_a_click(spark):
    good = '{"timestamp":"t","page":"p}]"}'
    values = {
        good: True, f" {good}\n": True, '{"timestamp":[1],"page":"{}]"}': True, "{}": True,
        f"{good}]": False, f"{good}] junk": False, f"{good},{good}]": False, f"{good},{good}": False,
        f"{good} junk": False, f"[{good}]": False, f"{good}],[{good}": False, "": False, "{": False,
    }
    rows = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i INT, value BINARY")
    got = {r.i: r.whole for r in rows.select("i", click_document("value").isNotNull().alias("whole")).collect()}
    assert {v: got[i] for i, v in enumerate(values)} == values
    assert json.loads(good)["page"] == rows.where("i = 0").select(click_document("value")["page"]).first()[0]


def test_records_of_far_years_are_kept(spark, tmp_path):
    late, last = 253_402_300_800, (2**63 - 1) // 10**6
    content = f"1,{late},2.5,ok\n2,{last},1,ok\n3,{last + 1},1,ok\n4,{2**63},1,ok"
    spark.createDataFrame([("f", "a.csv", content)], "folder STRING, file_name STRING, content STRING").write.parquet(
        str(tmp_path / "staging_files.parquet")
    )
    loaded = staging.staging_records_load(spark, str(tmp_path), str(tmp_path / "t"), str(tmp_path / "q"))
    assert {r.id: r.s for r in loaded.select("id", F.unix_seconds("event_time").alias("s")).collect()} == {1: late, 2: last}
    assert sorted(r.line[0] for r in spark.read.parquet(str(tmp_path / "q")).collect()) == ["3", "4"]
