"""Files whose records span lines, read by many tasks, equal the readers that take a file whole."""

import csv
import json
import random

import pytest
from pyspark.sql import types as T

from farebox.sources.records import JSON_ARRAY, read_records
from farebox.sources.tables import scan_csv_typed, scan_json_documents

NASTY = ['"', "}", "{", "]", "[", "\\", ",", "\n", "é", "a b", '""', "\\\"", "}]", "\r\n", " "]
SCHEMA = T.StructType(
    [T.StructField("n", T.LongType()), T.StructField("s", T.StringType()),
     T.StructField("deep", T.ArrayType(T.StructType([T.StructField("t", T.StringType())])))]
)


@pytest.fixture
def small_blocks(spark):
    """Sets how many bytes of a file one task reads."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda size: spark.conf.set(key, str(size))
    spark.conf.set(key, before)


def made_up_text(rng):
    return "".join(rng.choice(NASTY) for _ in range(rng.randrange(8)))


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_json_arrays_are_split_between_elements(spark, tmp_path, small_blocks):
    rng = random.Random(5)
    docs = [{"n": i, "s": made_up_text(rng), "deep": [{"t": made_up_text(rng)} for _ in range(rng.randrange(3))], "x": {}} for i in range(200)]
    docs[7]["s"] = "long }" * 400  # longer than several blocks
    (tmp_path / "a.json").write_text(json.dumps(docs, indent=1), encoding="utf-8")
    (tmp_path / "b.json").write_text(json.dumps(docs[:50]), encoding="utf-8")
    (tmp_path / "c.json").write_text(json.dumps(docs[3], indent=3), encoding="utf-8")
    (tmp_path / "d.json").write_text(" [ ] \n", encoding="utf-8")
    whole = rows_of(scan_json_documents(spark, str(tmp_path), SCHEMA)[0])
    assert len(whole) == 251
    for size in (300, 3001):
        small_blocks(size)
        docs_in_parts = scan_json_documents(spark, str(tmp_path), SCHEMA)[0]
        assert rows_of(docs_in_parts) == whole, size
    assert read_records(spark, str(tmp_path / "a.json"), JSON_ARRAY).rdd.getNumPartitions() > 3


def test_other_content_than_objects_fails(spark, tmp_path, small_blocks):
    small_blocks(40)
    (tmp_path / "a.json").write_text('[{"n": 1}, {"n": 2}, 17, {"n": 3}, {"n": 4}, {"n": 5}]', encoding="utf-8")
    with pytest.raises(Exception):
        scan_json_documents(spark, str(tmp_path), SCHEMA)[0].collect()


def test_csv_fields_with_line_breaks_are_kept(spark, tmp_path, small_blocks):
    rng = random.Random(6)
    columns = [("id", "id", "int"), ("TEXT", "text", "string"), ("more", "more", "string")]
    for name, n in (("a.csv", 150), ("b.csv", 3), ("c.csv", 0)):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow(["id", "text", "more"])
            for i in range(n):
                out.writerow([i, "x" + made_up_text(rng).replace("\r\n", "\n"), 'inch 5" wide' if i % 9 == 0 else "line\n" * (i % 40)])
            f.write('7,5" by 4",plain\n' if n == 3 else "")
    whole = rows_of(scan_csv_typed(spark, str(tmp_path), columns, multi_line=True))
    assert len(whole) == 154
    for size in (300, 3001):
        small_blocks(size)
        assert rows_of(scan_csv_typed(spark, str(tmp_path), columns, multi_line=True)) == whole, size
