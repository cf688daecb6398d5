"""Document jobs against plain Python versions, on small rows that include odd ones."""

import json
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.llm import licences, line_dedup, packing, pieces, quality_model, quality_rules, simhash, token_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"w{i * 7919 % 5003}" for i in range(20_000))
ODD = [(1, None), (2, ""), (3, "one"), (4, "one two"), (5, " \n\t"), (6, LONG), (7, LONG), (None, "a b c d"), (8, "É a b c d"), (8, "É a b c d")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def python_fingerprint(text):
    w = words((text or "").translate(LOWER))
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    votes = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s, seed=42) >> b & 1)
    return sum(1 << b for b, n in votes.items() if 2 * n > len(shingles))


def test_fingerprints_equal_a_direct_count(documents):
    got = simhash.fingerprints(documents(ODD), carry=["doc_id", "text"]).collect()
    assert len(got) == len(ODD)
    assert all(r.fingerprint % 2**64 == python_fingerprint(r.text) for r in got)


def components(prints, max_bits):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_close_pairs_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(40)}
    centre = rng.getrandbits(62)
    # A crowd around one value, far above the size of a small bucket, and a chain.
    prints |= {centre ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for _ in range(300)}
    chain = [rng.getrandbits(62)]
    for _ in range(12):
        chain.append(chain[-1] ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)))
    prints |= set(chain)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint BIGINT")
    for max_bits in (0, 1, 2):
        edges = simhash.close_pairs(table, max_bits)
        assert all((r.a ^ r.b).bit_count() <= max_bits for r in edges.collect())
        roots = {r.node: r.root for r in simhash.connected_components(edges).collect()}
        assert {p: roots.get(p, p) for p in prints} == components(prints, max_bits)


def test_one_document_of_each_group_stays(documents):
    docs = documents([*ODD, (9, LONG + " tail"), (10, "quite another text of its own")])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 6, 8, 10]
    assert simhash.keep_one_of_each(docs.where("false")).count() == 0


def python_line_dedup(rows):
    def key(line):
        return line.translate(LOWER).strip(" \t\n\x0b\x0c\r")

    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10 and i is not None:
                holders.setdefault(key(line), set()).add(i)

    def stays(i, line):
        owners = holders.get(key(line), set())
        return len(owners) < 2 or min(owners) == i

    return Counter((i, "\n".join(x for x in (t or "").split("\n") if stays(i, x))) for i, t in rows)


def test_shared_lines_stay_in_the_smallest_document(documents):
    rows = [
        *ODD,
        (20, "Shared line here\nown line of 20\n shared LINE here\t"),
        (21, "x\nshared line here\n\nx"),
        (22, "SHARED LINE HERE"),
        (None, "shared line here\nshort"),
        (23, "short\nÉcole maternelle\nécole maternelle"),
        (24, "école maternelle"),
    ]
    got = line_dedup.drop_repeated_lines(documents(rows)).collect()
    assert Counter((r.doc_id, r.text) for r in got) == python_line_dedup(rows)
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in got}[21] == (4, 1)
    assert line_dedup.drop_repeated_lines(documents([])).count() == 0


def repeated_words(w):
    seen = {}
    for i in range(len(w) - 4):
        seen.setdefault(tuple(w[i : i + 5]), []).append(i)
    return len({j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 5)})


def test_text_counts_equal_a_direct_count(documents):
    rng = random.Random(5)
    rows = [(100 + i, " ".join(rng.choice("a b cc # d! the") for _ in range(60))) for i in range(20)]
    rows += [*ODD, (50, "a b c d e a b c d e"), (51, "p q r s t\np q r s t\n\n \np q r s t"), (52, "x " * 30)]
    got = quality_rules.judge(documents(rows), [F.col("text")]).collect()
    assert len(got) == len(rows)
    for r in got:
        text = r.carry_0 or ""
        w, lines = words(text), [x for x in text.split("\n") if words(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated_words(w))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 10 or 100 * want[4] > 20 * len(w))
        assert not (r.kept and r.base_failed)


def test_rules_keep_prose_and_drop_symbol_noise(documents):
    prose = "The river rose in the night and the people of the town went up to the hill with what they could carry."
    docs = documents([(1, prose), (2, prose.replace(" ", "### ")), (3, "too short"), (4, None)])
    kept = quality_rules.keep_good_text(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]


def test_rule_ensemble_separates_held_out_documents(spark, documents):
    rng = random.Random(1)
    prose = [" ".join(rng.choice("the river of night went up hill".split()) + str(rng.randrange(99)) for _ in range(40)) for _ in range(80)]
    rows = [(i, t if i % 4 else t.replace(" ", "%% ")) for i, t in enumerate(prose)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(60)] + [(None, 1), (3, None)], "doc_id BIGINT, label INT")
    model = quality_model.train(documents(rows), labels)
    kept = quality_model.keep_good_documents(documents([*rows, (900, None)]), model)
    assert {r.doc_id for r in kept.collect()} - {900} == {i for i in range(80) if i % 4}
    constant = quality_model.train(documents(rows), labels.where("false"))
    assert constant.weights == {}


def library_ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_encoder_equals_the_library():
    # Made-up texts: an end marker inside a text, and white space too long for a backtracking pattern.
    texts = [
        "a <|endoftext|> b<|endoftext|>", "x" + " " * 1_500_000 + "y z", "\n" * 1_200_000, " " * 150_000 + "\x1c" + "\t" * 150_000 + "b",
        "e\u0301 \u0928\u092e 1\u00b2", "I'LL it's\u00a0 ok\u3000\u200b", "\0",
    ]
    encoder = packing.load_encoder(packing.read_ranks())
    assert [encoder.encode(t).tolist() for t in texts] == library_ids(texts)


def test_packing_is_a_gapless_exact_cover(documents):
    ranks = packing.read_ranks()
    rows = [(1000 + i, f"text number {i} " * (i % 90)) for i in range(300)] + ODD[:8]
    expected = library_ids([text for _, text in rows])
    got = packing.pack_documents(documents(rows).coalesce(1), ranks, window=256).collect()
    per_doc, per_sequence = {}, {}
    for r in got:
        per_doc.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        per_sequence.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for (i, _), ids in zip(rows, expected):
        assert [t for _, piece in sorted(per_doc[i]) for t in piece] == [*ids, 0]
    lengths = []
    for parts in per_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        lengths.append(end)
    assert max(lengths) == 256 and sum(n < 256 for n in lengths) <= 1
    assert packing.pack_documents(documents([]), ranks).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 63), max_size=200))
def test_tails_fill_all_windows_but_the_last(lengths):
    if lengths:
        sequence, offset, n = packing.plan_tails(np.array(lengths), 64, step=4)
        used = np.zeros(n * 64, int)
        for s, at, length in zip(sequence, offset, lengths):
            used[s * 64 + at : s * 64 + at + length] += 1
        assert used.sum() == sum(lengths) and set(used[: sum(lengths)]) == {1}


def test_pieces_equal_the_library_and_decode_to_the_text(documents):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = pieces.read_vocabulary()
    rows = [*ODD[:5], *ODD[7:9], (30, "  two  spaces \n and 漢字 ①\t"), (31, "▁mark"), (32, "internationalisation " * 3)]
    docs = documents(rows)
    got = pieces.decode_documents(pieces.encode_documents(docs, vocabulary), vocabulary).collect()
    by_id = {r.doc_id: r for r in got}
    for i, text in rows:
        assert list(by_id[i].ids) == model.encode(text or "")
        assert by_id[i].text == (text or "").replace("▁", " ")
    at_once = pieces.encode_documents(docs, vocabulary, decoded=True)
    assert sorted(map(str, at_once.collect())) == sorted(map(str, got))
    assert pieces.encode_documents(documents([]), vocabulary).count() == 0


def test_ids_do_not_depend_on_the_words_encoded_beforehand(documents, monkeypatch):
    vocabulary = pieces.read_vocabulary()
    docs = documents([(1, "one two, two"), (2, "two  one 2x"), (3, None)])
    expected = sorted(pieces.encode_documents(docs, vocabulary).collect())
    assert pieces.common_words(docs, vocabulary)
    monkeypatch.setattr(pieces, "COMMON", 0)
    assert pieces.common_words(docs, vocabulary) == []
    assert sorted(pieces.encode_documents(docs, vocabulary).collect()) == expected


def test_words_are_cut_only_where_no_piece_joins_them():
    vocabulary = pieces.read_vocabulary()
    pattern = pieces.word_pattern(vocabulary)
    known = {vocabulary.texts[i] for i in vocabulary.order}

    @settings(max_examples=200, deadline=None)
    @given(st.text(alphabet="ab é漢1²_'.\n▁ ", max_size=40))
    def check(text):
        words = [word for token in pieces.tokens(text) for word in pattern.findall(token)]
        assert "".join(words) == ("▁" + text.replace(" ", "▁") if text else "")
        assert not any(a[-1] + b[0] in known for a, b in zip(words, words[1:]))

    check()


def test_a_word_is_the_same_whatever_punctuation_follows():
    pattern = pieces.word_pattern(pieces.read_vocabulary())
    assert pattern.findall("▁harbour,▁▁harbour.▁harbour") == ["▁harbour", ",", "▁▁harbour", ".", "▁harbour"]


def test_texts_cut_together_have_the_words_that_each_has_alone():
    pattern = pieces.word_pattern(pieces.read_vocabulary())

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text(alphabet="ab é漢1²_'.\n▁ ", max_size=12)))
    def check(texts):
        texts = ["".join(pieces.tokens(text)) for text in texts]
        words, bounds = pattern.cut([text.encode() for text in texts])
        assert [words[a:b].to_pylist() for a, b in zip(bounds, bounds[1:])] == [pattern.findall(text) for text in texts]

    check()


def test_ids_of_incomplete_characters_are_decoded_with_a_replacement(spark):
    vocabulary = pieces.read_vocabulary()
    byte = vocabulary.first_byte
    # Ids made up for the test: the first byte of a longer character alone, then a whole character.
    rows = [(1, [byte + 0xE6]), (2, None), (3, []), (4, [byte + b for b in "漢".encode()])]
    got = pieces.decode_documents(spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), vocabulary).collect()
    assert {r.doc_id: (r.ids, r.text) for r in got} == {1: (rows[0][1], "\ufffd"), 2: (None, ""), 3: ([], ""), 4: (rows[3][1], "漢")}


@given(st.lists(st.integers(-(2**31), 2**31 - 1)))
def test_packed_codes_come_back(codes):
    assert pieces.unpack(pieces.pack(codes)).tolist() == codes


def test_long_words_without_a_space_are_encoded_whole(documents):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = random.Random(3)
    words = ["a" * 20_000, "".join(letters.choice("etaoinshrdlu") for _ in range(20_000)), "x1" * 300 + "語" * 300, "in" * 128, "in" * 129 + "g"]
    got = pieces.encode_documents(documents(enumerate(words)), pieces.read_vocabulary()).collect()
    assert {r.doc_id: list(r.ids) for r in got} == {i: model.encode(w) for i, w in enumerate(words)}


edits = st.tuples(st.integers(0, 3000), st.integers(0, 900), st.sampled_from(["", " ", "x", "\n a", "'s", " more words" * 60]))


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab é\n'1", max_size=2500), st.lists(edits, max_size=6))
def test_counts_after_edits_equal_a_full_count(text, changes):
    encoder = packing.load_encoder(packing.read_ranks())

    def count(part):
        return len(encoder.encode(part))

    tree = token_counts.count_tree(text, count)
    for at, removed, added in changes:
        text, tree, _ = token_counts.edit(text, tree, at, removed, added, count)
        assert (tree.tokens[1], tree.chars[1]) == (count(text), len(text))


def test_edited_counts_handle_missing_texts_and_edits(spark):
    rows = [(1, None, None), (2, "one two", [(3, 1, " and ")]), (None, "x", [])]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, edits ARRAY<STRUCT<at: INT, removed: INT, added: STRING>>")
    got = {r.doc_id: (r.tokens_before, r.tokens_after) for r in token_counts.count_edited(docs, packing.read_ranks()).collect()}
    assert got == {1: (0, 0), 2: (2, 3), None: (1, 1)}


def test_later_edits_start_from_the_stored_leaves(spark):
    text = "some words to count " * 200
    edits = "ARRAY(NAMED_STRUCT('at', 1500, 'removed', 3, 'added', ' new'))"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id BIGINT, text STRING").withColumn("edits", F.expr(edits))
    ranks = packing.read_ranks()
    first = token_counts.count_edited(docs, ranks).select("doc_id", "text", "leaves", "tokens_after").collect()
    assert first[0].text == text[:1500] + " new" + text[1503:]
    assert sum(leaf.tokens for leaf in first[0].leaves) == first[0].tokens_after
    # One token too many in a far leaf shows that the second pass does not encode that leaf.
    rows = [(r.doc_id, r.text, [(leaf.chars, leaf.tokens + (n == 12)) for n, leaf in enumerate(r.leaves)]) for r in first]
    stored = spark.createDataFrame(rows, f"doc_id BIGINT, text STRING, leaves {token_counts.LEAVES}").withColumn("edits", F.expr(edits))
    again = {r.doc_id: r for r in token_counts.count_edited(stored, ranks).collect()}
    fresh = {r.doc_id: r for r in token_counts.count_edited(stored.drop("leaves"), ranks).collect()}
    assert len(first[0].leaves) > 12 and again[1].tokens_after == fresh[1].tokens_after + 1
    assert again[2].tokens_after == fresh[2].tokens_after and again[1].text == fresh[1].text


def test_licences_are_found_despite_case_spelling_and_owner(spark, documents):
    mit = "Copyright (c) 2020 Made-up Owner\n\n" + licences.MIT.upper().replace(",", " ,")
    rows = [(1, mit), (2, "prose\nLicenced under the Apache Licence, version 2.0"), (3, licences.MIT + " with more"), *ODD]
    got = licences.find_licences(documents(rows), licences.licence_catalogue(spark)).collect()
    assert {(r.doc_id, r.line, r.licence) for r in got} == {(1, 0, "MIT"), (2, 2, "Apache-2.0")}


def test_full_texts_of_common_licences_are_found(spark, documents):
    texts = {}
    for entry in json.loads((Path(licences.__file__).parent / "licences.json").read_text("utf-8")):
        texts.setdefault(entry["licence"], entry["body"] + "\n" + entry.get("appendix", ""))
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    # The owners are made up for the test.
    owner = "\n\nCopyright (c) 2020 Made-up Owner\n\n"
    rows = [
        ("MIT", "The MIT License (MIT)" + owner + licences.MIT),
        ("BSD-3-Clause", "BSD 3-Clause License" + owner + texts["BSD-3-Clause"]),
        ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Made-up Owner")),
        ("GPL-2.0", texts["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        ("GPL-3.0", texts["GPL-3.0"].split("How to Apply")[0].replace("https:", "http:")),
        *texts.items(),
    ]
    found = licences.find_licences(documents([(i, t) for i, (_, t) in enumerate(rows)]), licences.licence_catalogue(spark))
    assert {r.doc_id: r.licence for r in found.where("line = 0").collect()} == {i: name for i, (name, _) in enumerate(rows)}
