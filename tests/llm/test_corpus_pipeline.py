"""The stages of the corpus pipeline in sequence, each on what the one before kept."""

import random

import corpus_pipeline


def test_each_stage_takes_effect_on_the_next(spark, tmp_path, documents):
    rng = random.Random(2)
    vocabulary = "the river of night went up hill and to people town they could carry with what was".split()

    def prose(n):
        return " ".join(rng.choice(vocabulary) + str(rng.randrange(300)) * (rng.random() < 0.5) for _ in range(n))

    good = [f"{prose(60)}\n{prose(60)}" for _ in range(60)]
    shared = "this line stands in many of the documents"
    rows = [(i, t) for i, t in enumerate(good)]
    rows += [(100 + i, good[i].replace(" ", " #$% ")) for i in range(60)]  # low quality
    rows += [(200, good[3]), (201, good[4] + f"\n{shared}"), (202, f"{shared}\n{prose(80)}"), (203, None), (204, "")]
    docs = documents(rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100)) for i, _ in rows if i < 200]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT").write.parquet(str(tmp_path / "labels.parquet"))
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents([]).columns
        ids.append({r.doc_id for r in docs.collect()})
    assert all(after <= before for before, after in zip(ids, ids[1:]))
    assert not ids[0] & set(range(100, 160)) and len(ids[1] & set(range(60))) > 50
    assert not {203, 204} & ids[1]
    left = docs.collect()
    for line in (shared, *good[3].split("\n")):  # the copy of document 3 has lost its lines
        assert sum(line in r.text for r in left) <= 1
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids[3]
