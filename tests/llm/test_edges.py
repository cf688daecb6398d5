"""Corpus jobs against plain versions, on empty tables and on very long texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from farebox.llm import chats, licences, packing, quality_model, quality_rules, simhash, token_counts
from tests.llm.test_documents import ODD, components, python_fingerprint

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def plain_digest(text):
    """The digest of an English text without copyright lines, case, punctuation and variant spellings."""
    kept = []
    for line in (text or "").split("\n"):
        plain = re.sub(r"[^a-z0-9©]+", " ", line.lower()).strip()
        for variant, usual in licences.SPELLINGS.items():
            plain = plain.replace(variant, usual)
        after = re.match(r"(?:portions )?copyright (.*)", plain)
        names_owner = after and not re.match(rf"({'|'.join(licences.AFTER_COPYRIGHT)})\b", after[1])
        if plain and not names_owner and plain != "all rights reserved" and not re.match(r"©|c \d{4} ", plain):
            kept.append(plain)
    return hashlib.sha256(" ".join(kept).encode()).hexdigest() if kept else None


def test_licence_digests_equal_plain_ones_whatever_the_owner_line(spark, documents):
    # Owners made up for the test.
    owners = [
        "Copyright Jane Doe", "Copyright The Example Authors.", "Portions Copyright (c) 2020 X", "Copyright (c) 2020-2024, Y <y@example.org>",
        "(c) 2019 Z", "© Z", "COPYRIGHT 2001 Q. All rights reserved.", "All rights reserved.",
    ]
    wrapped = re.sub(r"\s+", " ", licences.MIT).replace("COPYRIGHT", "\nCOPYRIGHT").replace("copyright", "\ncopyright")
    texts = [f"{o}\n\n{licences.MIT}" for o in owners] + [f"{owners[0]}\n{wrapped}", licences.MIT[:-20], None, ""]
    docs = documents(enumerate(texts))
    found = licences.find_licences(docs, licences.licence_catalogue(spark)).where("line = 0")
    assert {r.doc_id for r in found.collect()} == set(range(len(owners) + 1))
    digests = {r.doc_id: r.digest for r in licences.text_digests(docs, ["doc_id"]).where("line = 0").collect()}
    assert digests == {i: plain_digest(t) for i, t in enumerate(texts) if plain_digest(t)}


def test_groups_equal_those_of_a_full_comparison(documents):
    rng = random.Random(8)
    base = [f"w{rng.randrange(400)}" for _ in range(400)]
    rows = [*ODD[:6], *ODD[7:]]
    for i in range(60):  # near copies with one to three words changed
        copy = list(base)
        for _ in range(i % 4):
            copy[rng.randrange(400)] = "new"
        rows.append((1000 - i, " ".join(copy)))
    prints = {t: python_fingerprint(t) for _, t in rows}
    roots = components(set(prints.values()), 2)
    least = {}
    for i, t in rows:
        if i is not None:
            root = roots[prints[t]]
            least[root] = min(i, least.get(root, i))
    got = simhash.near_duplicate_groups(documents(rows), carry=["doc_id", "text"]).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == least.get(roots[prints[r.text]]) for r in got)


def test_maximal_conversations_equal_a_comparison_of_all(spark):
    rng = random.Random(9)
    logs = {c: [(rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 6))] for c in range(120)}  # made-up turns
    rows = [(c, n, *turn) for c, turns in logs.items() for n, turn in enumerate(turns)]
    got = {r.conv_id for r in chats.maximal_conversations(spark.createDataFrame(rows, TURNS)).collect()}

    def said_by_another(c):
        own = logs[c]
        return any(o != c and t[: len(own)] == own and (len(t) > len(own) or o < c) for o, t in logs.items())

    assert got == {c for c in logs if not said_by_another(c)}


def test_very_long_texts(spark, documents):
    long = "The river rose in the night. " * 100_000
    turns = spark.createDataFrame([(1, 0, "user", long), (2, 0, "user", long), (2, 1, "assistant", "yes")], TURNS)
    (chat,) = chats.render_conversations(turns).collect()
    assert chat.conv_id == 2 and long in chat.text
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id BIGINT, label INT")
    docs = documents([(1, long), (2, "# # #"), (3, long + "x")])
    kept = quality_model.keep_good_documents(docs, quality_model.train(docs, labels), 0.0)
    assert {r.doc_id: len(r.text) for r in kept.collect()} == {1: len(long), 2: 5, 3: len(long) + 1}
    edits = "array(named_struct('at', 1500000, 'removed', 3, 'added', ' new'))"
    edited = token_counts.count_edited(docs.withColumn("edits", F.expr(edits)), packing.read_ranks())
    by_id = {r.doc_id: r for r in edited.select("doc_id", "tokens_after", "chars_encoded_again").collect()}
    whole = len(packing.load_encoder(packing.read_ranks()).encode(long[:1_500_000] + " new" + long[1_500_003:]))
    assert by_id[1].tokens_after == whole and by_id[1].chars_encoded_again < 10_000


def test_empty_tables(spark, documents):
    none = documents([])
    assert licences.find_licences(none, licences.licence_catalogue(spark)).count() == 0
    assert quality_rules.judge(none, [F.col("doc_id")]).count() == 0
    model = quality_model.train(none, spark.createDataFrame([], "doc_id BIGINT, label INT"))
    assert quality_model.keep_good_documents(none, model).count() == 0
    assert token_counts.count_edited(none.withColumn("edits", F.lit(None).cast("array<struct<at: int, removed: int, added: string>>")), packing.read_ranks()).count() == 0
