"""Properties over generated inputs (few examples each: every example runs Spark jobs)."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.operators.joins import lookup_either_key
from farebox.operators.windows import period_change, share_of_total
from farebox.plans.staging import folder_lines

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
ids = st.one_of(st.none(), st.integers(min_value=0, max_value=6))


@SETTINGS
@given(pairs=st.lists(st.tuples(ids, ids), min_size=0, max_size=40), dim_ids=st.sets(st.integers(1, 6), max_size=6))
def test_either_key_equals_or_join(spark, pairs, dim_ids):
    dim = spark.createDataFrame([(i, f"b{i % 2}") for i in sorted(dim_ids)], "LocationID INT, Borough STRING")
    facts = spark.createDataFrame(pairs, "a INT, b INT")
    ours = lookup_either_key(facts, dim, ("a", "b"), "LocationID", ["Borough"]).groupBy("LocationID").count()
    brute = facts.join(dim, (dim.LocationID == facts.a) | (dim.LocationID == facts.b), "left").groupBy("LocationID").count()
    assert sorted(ours.collect(), key=repr) == sorted(brute.collect(), key=repr)


@SETTINGS
@given(counts=st.dictionaries(st.integers(0, 60), st.integers(0, 1000), min_size=1, max_size=20))
def test_period_changes_sum_to_last_minus_first(spark, counts):
    rows = [(f"{2000 + m // 12}-{m % 12 + 1:02d}", n) for m, n in counts.items()]
    df = period_change(spark.createDataFrame(rows, "m STRING, n BIGINT"), "m", "n", "chg")
    got = df.orderBy("m").collect()
    assert sum(r.chg for r in got) == got[-1].n - got[0].n and got[0].chg == 0


@SETTINGS
@given(counts=st.lists(st.integers(1, 10_000), min_size=1, max_size=10))
def test_shares_sum_to_one(spark, counts):
    df = spark.createDataFrame([(f"k{i}", n) for i, n in enumerate(counts)], "k STRING, n BIGINT")
    total = share_of_total(df, "n", "part").agg(F.sum("part")).collect()[0][0]
    assert abs(total - 1.0) < 1e-9


text = st.lists(st.text(alphabet="ab,\r1", max_size=6), max_size=5).map(lambda ls: "\n".join(ls))


@SETTINGS
@given(files=st.dictionaries(st.sampled_from(["a.csv", "b.csv", "c_csv", "x.txt"]), text, min_size=1))
def test_compaction_keeps_every_line(spark, tmp_path_factory, files):
    root = tmp_path_factory.mktemp("stage")
    os.makedirs(root / "f")
    for name, content in files.items():
        (root / "f" / name).write_bytes(content.encode())
    got = [(r.file_name, r.line) for r in folder_lines(spark, str(root)).orderBy("line_no").collect()]
    want = []
    for name in sorted(n for n in files if n.endswith("csv")):
        body = files[name]
        if body == "":
            continue
        lines = body.split("\n")
        if body.endswith("\n"):
            lines = lines[:-1]
        want += [(name, line) for line in lines]
    assert got == want
