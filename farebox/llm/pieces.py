"""Encode texts with a SentencePiece vocabulary as a relational job, and decode them.

Common words are encoded once, rare ones per document. A word's substrings of
bounded length are looked up in the piece table; the matches form the word's
lattice, and a fold over the lattice picks the segmentation. The model's pieces
are merges learned one after another, so the best path is the one that applies
them in that order, not the one with the largest sum of scores.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.common import staged
from farebox.sources.tables import read_table

SPACE = "▁"
# Substrings are taken from stretches of so many characters of a word.
STRETCH = 64
# Documents that a task holds at a time beside those Spark hands it.
SLICE = 1000
# At most so many of the commonest words are encoded beforehand and given to every task.
COMMON = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """The pieces of a model by id, their merge order, and where the 256 byte pieces begin."""

    texts: list[str]
    order: dict[int, int]
    first_byte: int

    @property
    def longest(self) -> int:
        return max(len(self.texts[i]) for i in self.order)


def read_vocabulary(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> Vocabulary:
    """Read a merge-based model with byte pieces; the folder defaults to TOKENIZER_DIR.

    Raises for a model whose pieces run on past a space.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    ids = range(model.vocab_size())
    order = {
        i: round(-model.get_score(i)) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in order):
        raise ValueError(f"{name} has pieces that join words across a space")
    return Vocabulary([model.id_to_piece(i) for i in ids], order, model.piece_to_id("<0x00>"))


class WordPattern:
    """Cuts texts where no piece joins two neighbouring characters, and before each run of space marks.

    ``joined`` tells which bytes end and begin neighbouring characters of a
    piece, or stand inside a character. So whole batches are cut at once.
    """

    def __init__(self, joined: np.ndarray) -> None:
        self.joined = joined

    def cut(self, texts: list[bytes]) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The words of all ``texts``, one after another, and where each text's words begin and the last one's end."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        begins = np.ones(len(data) + 1, bool)
        begins[1:-1] = ~self.joined[data[:-1], data[1:]]
        mark = SPACE.encode()
        marks = np.flatnonzero(data[: max(len(data) - 2, 0)] == mark[0])
        marks = marks[(data[marks + 1] == mark[1]) & (data[marks + 2] == mark[2])]
        begins[marks[np.diff(marks, prepend=-len(mark) - 1) != len(mark)]] = True
        ends = np.cumsum([0, *map(len, texts)])
        begins[ends] = True
        offsets = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        return words, np.searchsorted(offsets, ends)

    def findall(self, text: str) -> list[str]:
        """The words of one text."""
        return self.cut([text.encode()])[0].to_pylist()


def word_pattern(vocabulary: Vocabulary) -> WordPattern:
    """Finds the longest stretches without a gap that no piece of ``vocabulary`` joins, such as between letter and digit."""
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True
    for i in vocabulary.order:
        for a, b in pairwise(vocabulary.texts[i]):
            joined[a.encode()[-1], b.encode()[0]] = True
    return WordPattern(joined)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def pack(codes: Sequence[int] | np.ndarray) -> bytes:
    """The codes compressed, all their lowest bytes first."""
    planes = np.array(codes, np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()
    deflate = zlib.compressobj(1, strategy=zlib.Z_HUFFMAN_ONLY)
    return deflate.compress(planes) + deflate.flush()


def unpack(packed: bytes) -> np.ndarray:
    """The codes that ``pack`` compressed."""
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def tokens(text: str | None) -> list[str]:
    """The text with ``SPACE`` for each space and one before it; NULL and empty texts have none."""
    return [SPACE + text.replace(" ", SPACE)] if text else []


def piece_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """``(piece, merged)`` of all merges, and an empty piece that every word matches once."""
    place = {merged: n for n, merged in enumerate(sorted(set(vocabulary.order.values())))}
    rows = [(vocabulary.texts[i], place[merged]) for i, merged in vocabulary.order.items() if len(vocabulary.texts[i]) > 1]
    return spark.createDataFrame([*rows, ("", -1)], "piece string, merged long")


def cut_words(parts: DataFrame, keys: list[str], vocabulary: Vocabulary, carried: tuple[str, ...] = ()) -> DataFrame:
    """``(keys, carried, cuts)``: for each word, a text of 1 where a piece begins or the word ends, else 0.

    ``parts`` holds the words, identified by ``keys``, in stretches: the word's
    ``size``, the place ``base`` where the stretch begins, and its text ``part``,
    which runs on by the longest piece less one character. Substrings that are
    pieces form a word's lattice. The fold takes them in merge order and joins
    two neighbours where they make up the piece; a step looks at the piece's own
    characters only. The piece table has the size of the vocabulary and is
    broadcast. ``carried`` columns hold a value in one part of an empty word.
    """
    last = F.greatest(F.least(F.lit(STRETCH), F.char_length("part")) - 1, F.lit(0))
    starts = parts.select("*", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    least = F.when((F.col("base") == 0) & (F.col("at") == 0), 0).otherwise(1)
    longest = F.least(F.lit(vocabulary.longest), F.char_length("part") - F.col("at"))
    spans = starts.select("*", F.explode(F.sequence(least, longest)).alias("length")).where("length <> 1")
    spans = spans.select(*keys, *carried, "size", (F.col("base") + F.col("at")).alias("start"), "length", F.expr("substring(part, at + 1, length)").alias("piece"))
    edges = spans.join(F.broadcast(piece_table(parts.sparkSession, vocabulary)), "piece")
    # Merge order, start and length in one number, which sorts by merge order.
    packed = F.when(F.col("length") > 1, F.expr("shiftleft(merged, 40) + shiftleft(cast(start as bigint), 8) + length"))
    lattice = edges.groupBy(*keys).agg(
        F.max("size").alias("size"),
        *[F.first(c, ignorenulls=True).alias(c) for c in carried],
        F.sort_array(F.collect_list(packed)).alias("edges"),
    )

    def merge(cuts, edge):
        own = F.substring(cuts, edge["start"], edge["length"] + 1).cast("string")
        joined = F.overlay(cuts, F.substring(F.lit(b"0" * vocabulary.longest), F.lit(1), edge["length"] - 1), edge["start"] + 1)
        return F.when(own.rlike("^10*10*1$"), joined).otherwise(cuts)

    every = F.expr("cast(repeat('1', size + 1) as binary)")
    places = F.expr("transform(edges, e -> struct(cast(shiftright(e, 8) & 4294967295 as int) + 1 as start, cast(e & 255 as int) as length))")
    return lattice.select(*keys, *carried, F.aggregate(places, every, merge).cast("string").alias("cuts"))


def parts_of(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``words`` with their ``text`` in the stretches that ``cut_words`` takes."""
    size = F.char_length("text")
    bases = F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(STRETCH)))
    part = F.substring("text", F.col("base") + 1, F.lit(STRETCH + vocabulary.longest - 1))
    return words.select("*", size.alias("size"), bases.alias("base")).withColumn("part", part).drop("text")


class WordIds:
    """The ids of many words in one array."""

    def __init__(self, words: Iterable[list[int]]) -> None:
        words = list(words)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.ids = np.fromiter(chain.from_iterable(words), np.int32, self.sizes.sum())
        self.starts = np.cumsum(self.sizes) - self.sizes

    def extended(self, words: Iterable[list[int]]) -> WordIds:
        """These words followed by others."""
        more = WordIds(words)
        more.starts = np.concatenate([self.starts, more.starts + len(self.ids)])
        more.sizes = np.concatenate([self.sizes, more.sizes])
        more.ids = np.concatenate([self.ids, more.ids])
        return more

    def joined(self, places: np.ndarray) -> np.ndarray:
        """The ids of the words at ``places``, one after another."""
        sizes = self.sizes[places]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[places] - ends + sizes, sizes) + np.arange(sizes.sum())]


def common_words(docs: DataFrame, vocabulary: Vocabulary) -> list[tuple[str, str]]:
    """``(word, cuts)`` of the commonest words of all documents, commonest first.

    At most ``COMMON`` words of at most ``STRETCH`` characters: all those that
    occur as often as the rarest of them.
    """
    pattern = word_pattern(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2 * SLICE):
            words, _ = pattern.cut(["".join(tokens(text)).encode() for text in batch["text"].to_pylist()])
            found = words.value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n bigint").where(F.char_length("word") <= STRETCH)
    repeated = staged(counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "word_counts")
    words_so_far = F.sum("words").over(Window.orderBy(F.desc("n")))
    sizes = repeated.groupBy("n").agg(F.count("*").alias("words")).select("n", words_so_far.alias("words"))
    least = sizes.where(F.col("words") <= COMMON).agg(F.min("n")).first()[0]
    chosen = repeated.where(F.col("n") >= least).repartition(_partitions(docs), "word")
    parts = parts_of(chosen.withColumn("text", F.col("word")), vocabulary)
    found = cut_words(parts, ["word", "n"], vocabulary).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return list(zip(found["word"].to_pylist(), found["cuts"].to_pylist()))


def _partitions(df: DataFrame) -> int:
    """Words grow many times in their lattice, so their partitions are not merged by size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def decoder(vocabulary: Vocabulary) -> Callable[[np.ndarray, np.ndarray], pa.Array]:
    """Turns the ids of several texts, and where each text's ids begin and the last one's end, into the texts they stand for."""
    texts = [p.replace(SPACE, " ").encode() for p in vocabulary.texts]
    texts[vocabulary.first_byte : vocabulary.first_byte + 256] = [bytes([b]) for b in range(256)]
    spelled = pa.array(texts, pa.large_binary())

    def decode(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        whole = spelled.take(pa.array(ids))
        _, offsets, data = whole.buffers()
        ends = np.frombuffer(offsets, np.int64, len(ids) + 1)[bounds].tolist()
        data = memoryview(data) if data else b""
        return pa.array([str(data[a:b], "utf-8", "replace").removeprefix(" ") for a, b in pairwise(ends)], pa.string())

    return decode


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids array<int>)`` for every row of ``docs``; NULL and empty texts have no ids.

    Texts are cut into words wherever no piece joins two neighbouring
    characters. The commonest words are encoded once and looked up where
    the text is read. The others go through the lattice with their document,
    which is shuffled once, as one number per word. Characters without a piece
    become their UTF-8 bytes. ``decoded`` adds the text that the ids stand for,
    which saves handing them to ``decode_documents``.
    """
    text_of = decoder(vocabulary) if decoded else None
    ids = {vocabulary.texts[i]: i for i in vocabulary.order}
    pattern = word_pattern(vocabulary)

    def spell(word: str, cuts: str) -> list[int]:
        found: list[int] = []
        for a, b in pairwise([m.start() for m in re.finditer("1", cuts)]):
            piece = word[a:b]
            found += [ids[piece]] if piece in ids else [vocabulary.first_byte + c for c in piece.encode()]
        return found

    common = common_words(docs, vocabulary)
    common_texts = pa.array([word for word, _ in common], pa.large_string())
    known = WordIds(spell(*word) for word in common)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The places of each document's words, packed; those of uncommon words count down from -1."""
        for batch in slices(batches, 2 * SLICE):
            words, bounds = pattern.cut(["".join(tokens(text)).encode() for text in batch["text"].to_pylist()])
            coded = words.dictionary_encode()
            own = coded.indices.to_numpy()
            codes = pc.index_in(coded.dictionary, common_texts).fill_null(-1).to_numpy()[own]
            # Each document's uncommon words once, in order of document.
            at = np.flatnonzero(codes < 0)
            document = np.searchsorted(bounds, at, "right") - 1
            others, place = np.unique(document * len(coded.dictionary) + own[at], return_inverse=True)
            firsts = np.searchsorted(others, np.arange(len(bounds)) * len(coded.dictionary))
            codes[at] = ~(place - firsts[document])
            uncommon = coded.dictionary.take(pa.array(others % max(len(coded.dictionary), 1))).cast(pa.string())
            columns = [
                batch["row"],
                batch["doc_id"],
                pa.array([pack(codes[a:b]) for a, b in pairwise(bounds)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), uncommon),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "codes", "others"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            others, cuts = batch["others"].to_pylist(), batch["cuts"].to_pylist()
            table = known.extended(spell(*word) for words in zip(others, cuts) for word in zip(*words))
            places, first = [], len(known.sizes)
            for codes, words in zip(batch["codes"].to_pylist(), others):
                place = unpack(codes)
                places.append(np.where(place < 0, first + ~place, place))
                first += len(words)
            whole = np.concatenate(places)
            ends = np.cumsum([0, *map(len, places)])
            bounds = np.concatenate([[0], np.cumsum(table.sizes[whole])])[ends]
            ids = table.joined(whole)
            columns = {"doc_id": batch["doc_id"], "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))}
            if text_of:
                columns["text"] = text_of(ids, bounds)
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        look_up, "row bigint, doc_id bigint, codes binary, others array<string>"
    )
    # One empty word per document carries its columns through the lattice.
    words = rows.repartition(_partitions(docs), "row").select("*", F.posexplode(F.concat(F.array(F.lit("")), "others")).alias("word", "text"))
    carried = ("doc_id", "codes", "others")
    once = [F.when(F.col("word") == 0, F.col(c)).alias(c) for c in carried]
    cut = cut_words(parts_of(words.select("row", "word", "text", *once), vocabulary), ["row", "word"], vocabulary, carried)
    cuts = F.sort_array(F.collect_list(F.when(F.col("word") > 0, F.struct("word", "cuts"))))["cuts"]
    whole = cut.groupBy("row").agg(*[F.first(c, ignorenulls=True).alias(c) for c in carried], cuts.alias("cuts"))
    return whole.select(*carried, "cuts").mapInArrow(fill, "doc_id bigint, ids array<int>" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text its ids stand for."""
    text_of = decoder(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch["ids"]
            bounds = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, text_of(ids.flatten().to_numpy(), bounds)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every row of ``documents``, and the text decoded from them."""
    return encode_documents(read_table(spark, folder, "documents"), read_vocabulary(), decoded=True)
