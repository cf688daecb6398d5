"""Benchmark passages in documents against a plain scan of word lists."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from farebox.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK = "item_id BIGINT, text STRING"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text, benchmark, window=10):
    words, hit, items = words_of(text), set(), set()
    for item, passage in benchmark:
        own = words_of(passage)
        size = min(window, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                items.add(item)
    return len(words), len(hit), sorted(items - {None})


def made_up(seed=1):
    """Made-up texts over few words, so that windows often occur by chance."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "été", "9x", "Ünder", "it", "日本"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "  "]) for _ in range(n))

    benchmark = [(i, text(rng.choice([1, 3, 4, 5, 7, 12]))) for i in range(20, 60)] + [(7, ""), (8, None), (None, "it it it it"), (21, "?!")]
    long = "x " * 30_000 + benchmark[5][1] + " y" * 1000 + "z" * 3_000_000
    docs = [text(rng.randint(0, 60)) for _ in range(120)] + ["", None, "...", long, benchmark[3][1], benchmark[3][1]]
    return list(enumerate(docs)), benchmark


def test_hits_equal_a_plain_scan(spark, documents):
    rows, benchmark = made_up()
    rows.append(rows[0])
    docs, items = documents(rows), spark.createDataFrame(benchmark, BENCHMARK)
    want = sorted((i, *plain_scan(t, benchmark, 4)) for i, t in rows)
    assert sum(w[2] > 0 for w in want) > 20
    for block_bytes in (1 << 20, 200):
        found = decontaminate.find_passages(docs, items, 4, block_bytes)
        assert found.columns[:-3] == docs.columns
        got = found.select("doc_id", "n_words", decontaminate.hit_words("spans"), "items").collect()
        assert sorted(tuple(r) for r in got) == want, block_bytes


def test_spans_are_cut_out_of_texts(spark, documents):
    benchmark = spark.createDataFrame([(1, "the quick brown fox jumps"), (2, "brown fox jumps over it")], BENCHMARK)
    texts = [
        "Été: «A» — The quick, BROWN fox jumps over it! Then it slept for a long time, as foxes do.",
        "the quick brown fox jumps", "the quick brown fox sleeps", None,
    ]
    rest = "Été: «A» — ! Then it slept for a long time, as foxes do."
    clean = decontaminate.remove_passages(documents(enumerate(texts)), benchmark, window=5)
    assert {r.doc_id: r.text for r in clean.collect()} == {0: rest, 2: texts[2], 3: None}
    whole = decontaminate.find_passages(documents([(0, texts[0])]), benchmark, window=5).first()
    (span,) = whole.spans
    assert texts[0][span.first_char : span.end_char] == "The quick, BROWN fox jumps over it" and whole["items"] == [1, 2]


def test_empty_tables_and_clashing_names(spark, documents):
    none = spark.createDataFrame([], BENCHMARK)
    docs = documents([(1, "a b c")]).withColumn("spans", F.lit(5)).withColumn("text_", F.lit("x"))
    (row,) = decontaminate.find_passages(docs, none).collect()
    assert (row.spans, row.spans_, row.n_words, row["items"]) == (5, [], 3, [])
    assert decontaminate.find_passages(documents([]), none).count() == 0


def test_report_digests_the_items(spark, tmp_path, documents):
    passage = "one two three four five six seven eight nine ten"
    documents([(1, f"x {passage} y"), (2, "clean")]).write.parquet(str(tmp_path / "documents.parquet"))
    items = [(2, passage), (10, passage.upper()), (3, passage + " eleven")]
    spark.createDataFrame(items, BENCHMARK).write.parquet(str(tmp_path / "benchmark.parquet"))
    got = sorted(tuple(r) for r in decontaminate.contamination_report(spark, str(tmp_path)).collect())
    digest = [hashlib.sha256(t).hexdigest() for t in (b"10,2,3", b"")]
    assert got == [(1, 12, 10, 3, digest[0], True), (2, 1, 0, 0, digest[1], False)]
