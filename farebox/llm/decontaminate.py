"""Find and remove passages of benchmark texts in documents.

Every run of ``window`` words of a benchmark text is hashed; the table of these
hashes is broadcast. Tasks roll the same hash over their documents, compare the
words themselves wherever it is found, and mark the words as hit. Words are runs
of letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.common import columns_of, free_name, with_row_key
from farebox.sources.tables import read_table

# Each byte lower-cased if it belongs to a word, else a space.
WORD_BYTES = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
LETTERS = np.frombuffer(WORD_BYTES, np.uint8)
# Bytes hashed at once, which bounds the memory of the running sums.
PIECE = 1 << 20
# Odd multipliers of the byte and of the word hash, modulo 2**64.
BYTE_FACTOR, WORD_FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1
FILTER_BITS = 22
# Benchmark text whose windows are broadcast at once; more text is scanned for in turns.
BLOCK_BYTES = 8 << 20

SPANS = T.ArrayType(
    T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "end_word", "first_char", "end_char")])
)


def normal_words(text: bytes) -> bytes:
    """The words of a text, separated by single spaces."""
    return b" ".join(text.translate(WORD_BYTES).split())


@lru_cache(maxsize=2)
def _powers(factor: int) -> np.ndarray:
    steps = np.full(PIECE, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of texts laid end to end begin and end, and a 64-bit hash of each.

    A word's hash is a difference of running sums, so its cost does not depend
    on where words lie or how long they are.
    """
    inside = LETTERS[data] != 32
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[offsets < len(data)]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    bounds = np.stack([starts, ends], axis=1).ravel()
    sums = np.zeros(len(bounds), np.uint64)
    powers, total = _powers(BYTE_FACTOR), np.uint64(0)
    for at in range(0, len(data), PIECE):
        part = LETTERS[data[at : at + PIECE]].astype(np.uint64)
        part *= powers[: len(part)] * np.uint64(pow(BYTE_FACTOR, at, 1 << 64))
        running = np.concatenate([[total], part]).cumsum(dtype=np.uint64)
        low, high = np.searchsorted(bounds, at), np.searchsorted(bounds, at + len(part), "right")
        sums[low:high] = running[bounds[low:high] - at]
        total = running[-1]
    inverse = pow(BYTE_FACTOR, -1, 1 << 64)
    far = np.array([pow(inverse, at, 1 << 64) for at in range(0, len(data) + 1, PIECE)], np.uint64)
    hashes = (sums[1::2] - sums[::2]) * _powers(inverse)[starts % PIECE] * far[starts // PIECE]
    return starts, ends, (hashes ^ (hashes >> np.uint64(31))) * np.uint64(WORD_FACTOR)


def rolling_hashes(words: np.ndarray, lengths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``lengths``, a hash of that many words from every word on."""
    total = np.zeros(len(words), np.uint64)
    for k in range(min(max(lengths, default=0), len(words))):
        total = total[: len(words) - k] + words[k:] * np.uint64(pow(WORD_FACTOR, k, 1 << 64))
        if k + 1 in lengths:
            yield k + 1, total ^ (total >> np.uint64(32))


@dataclass(frozen=True)
class Passages:
    """Windows of benchmark texts by ascending hash: place in ``text`` and item."""

    text: bytes
    lengths: frozenset[int]
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(items: list[tuple[int | None, bytes]], window: int) -> Passages:
        """Every ``window`` consecutive words of each text, or the whole of one with fewer words."""
        text = b"".join(t for _, t in items)
        offsets = np.cumsum([0, *(len(t) for _, t in items)])
        starts, ends, words = read_words(np.frombuffer(text, np.uint8), offsets)
        first = np.searchsorted(starts, offsets)
        size = np.minimum(np.diff(first), window)
        lengths = frozenset(size[size > 0].tolist())
        columns = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
        for length, hashes in rolling_hashes(words, lengths):
            at = np.arange(len(hashes))
            item = np.searchsorted(first, at, "right") - 1
            at = at[(size[item] == length) & (at + length <= first[item + 1])]
            columns.append((hashes[at], starts[at], ends[at + length - 1], np.searchsorted(first, at, "right") - 1))
        hashes, begins, stops, item = (np.concatenate(c) for c in zip(*columns))
        # A window that an item repeats counts once.
        by_hash = np.lexsort((item, hashes))
        fresh = np.ones(len(by_hash), bool)
        fresh[1:] = (np.diff(hashes[by_hash]) != 0) | (np.diff(item[by_hash]) != 0)
        order = by_hash[fresh]
        names = np.array([i for i, _ in items] + [None], object)[:-1]
        return Passages(text, lengths, hashes[order], begins[order], stops[order], names[item[order]])

    def items_with(self, passage: bytes, hashed: np.uint64) -> set | None:
        """Items that hold exactly these words in a window with this hash; None if there is no such window."""
        low, high = np.searchsorted(self.hashes, hashed), np.searchsorted(self.hashes, hashed, "right")
        held = [i for i in range(low, high) if normal_words(self.text[self.begins[i] : self.ends[i]]) == passage]
        return {self.items[i] for i in held} - {None} if held else None


def scan_texts(data: np.ndarray, offsets: np.ndarray, passages: Passages, known: dict) -> tuple[np.ndarray, dict]:
    """Words per text, and by the number of each text with hits its ``(spans, items)``.

    Spans are merged and in order. ``known`` remembers the items of passages.
    """
    starts, ends, words = read_words(data, offsets)
    first = np.searchsorted(starts, offsets)
    likely = np.zeros(1 << FILTER_BITS, bool)
    likely[passages.hashes >> np.uint64(64 - FILTER_BITS)] = True
    hits = []
    for length, hashes in rolling_hashes(words, passages.lengths):
        at = np.flatnonzero(likely[hashes >> np.uint64(64 - FILTER_BITS)])
        place = np.minimum(np.searchsorted(passages.hashes, hashes[at]), len(passages.hashes) - 1)
        at = at[passages.hashes[place] == hashes[at]]
        text = np.searchsorted(first, at, "right") - 1
        whole = at + length <= first[text + 1]
        hits += zip(text[whole].tolist(), at[whole].tolist(), [length] * int(whole.sum()), hashes[at[whole]])
    found: dict[int, tuple[list, set]] = {}
    met: set = set()
    for text, at, length, hashed in sorted(hits):
        passage = normal_words(data[starts[at] : ends[at + length - 1]].tobytes())
        if passage not in known:
            known[passage] = passages.items_with(passage, hashed)
        if known[passage] is None:
            continue
        spans, items = found.setdefault(text, ([], set()))
        if (text, passage) not in met:
            met.add((text, passage))
            items |= known[passage]
        if spans and at <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], at + length)
        else:
            spans.append([at, at + length])
    for text, (spans, items) in found.items():
        begins = np.cumsum((data[offsets[text] : offsets[text + 1]] & 0xC0) != 0x80)
        places = [(starts[a] - offsets[text], ends[b - 1] - 1 - offsets[text]) for a, b in spans]
        found[text] = (
            [(a - first[text], b - first[text], begins[x] - 1, begins[y]) for (a, b), (x, y) in zip(spans, places)], items
        )
    return np.diff(first), found


def _scan(docs: DataFrame, passages: Passages, names: list[str]) -> DataFrame:
    """``docs`` with word count, spans and items under ``names``, in one pass without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(passages)
    column = docs.columns.index("text")
    spans_type = pa.list_(pa.struct([(f.name, pa.int64()) for f in SPANS.elementType.fields]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            text = batch.column(column)
            wide = pa.types.is_large_string(text.type)
            _, places, body = text.buffers()
            offsets = np.frombuffer(places, np.int64 if wide else np.int32)[text.offset :][: len(text) + 1].astype(np.int64)
            data = np.frombuffer(body or b"", np.uint8)[offsets[0] : offsets[-1]]
            n_words, found = scan_texts(data, offsets - offsets[0], shared.value, known)
            none: tuple = ([], ())
            each = [found.get(i, none) for i in range(len(text))]
            added = [
                pa.array(n_words, pa.int64()),
                pa.array([[dict(zip(SPANS.elementType.names, map(int, s))) for s in spans] for spans, _ in each], spans_type),
                pa.array([sorted(items) for _, items in each], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names])

    kinds = (T.LongType(), SPANS, T.ArrayType(T.LongType()))
    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, *(T.StructField(n, k) for n, k in zip(names, kinds))]))


def merge_spans(spans: Column) -> Column:
    """Overlapping and touching spans joined into one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        grown = F.struct(
            last["first_word"].alias("first_word"), F.greatest(last["end_word"], span["end_word"]).alias("end_word"),
            last["first_char"].alias("first_char"), F.greatest(last["end_char"], span["end_char"]).alias("end_char"),
        )
        touches = (F.size(done) > 0) & (span["first_word"] <= F.try_element_at(done, F.lit(-1))["end_word"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))).otherwise(
            F.concat(done, F.array(span))
        )

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def benchmark_blocks(benchmark: DataFrame, window: int, block_bytes: int = BLOCK_BYTES) -> Iterator[Passages]:
    """The windows of ``benchmark`` (item_id, text), in blocks of about ``block_bytes`` of text; at least one block."""
    texts = benchmark.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for n in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).collect()
        yield Passages.of([(r.item_id, bytes(r.text)) for r in rows], window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and ``items``: what they hold of the benchmark texts.

    A passage is ``window`` consecutive words of an item, or all words of a
    shorter one. ``spans`` are the hit words, merged, as positions of words and
    characters from 0, ends excluded; ``items`` the ids of all items with a
    passage there, ascending. Items without an id mark words but are not listed;
    those without words match nothing, and NULL texts have no words. Repeated
    rows are each reported. If ``docs`` has a column of a new name already, the
    new one gets an underscore.

    The table of hashes is broadcast, with at most ``block_bytes`` of text
    behind it. A larger benchmark is scanned for block by block, and the hits,
    which alone are shuffled, are put together.
    """
    names = [free_name(docs, n) for n in ("n_words", "spans", "items")]
    head, *tail = benchmark_blocks(benchmark, window, block_bytes)
    if not tail:
        return _scan(docs, head, names)
    keyed, keys = with_row_key(docs)
    narrow = keyed.select(*keys, "text")
    hits = [_scan(narrow, block, ["n", "s", "i"]).where(F.size("s") > 0).select(*keys, "s", "i") for block in tail]
    together = reduce(DataFrame.unionAll, hits).groupBy(*keys).agg(
        F.flatten(F.collect_list("s")).alias("more_spans_"), F.flatten(F.collect_list("i")).alias("more_items_")
    )
    more = [free_name(keyed, n) for n in ("more_spans_", "more_items_")]
    joined = _scan(keyed, head, names).join(together.toDF(*keys, *more), keys, "left")
    spans = F.when(F.col(more[0]).isNull(), F.col(names[1])).otherwise(merge_spans(F.concat(names[1], more[0])))
    items = F.array_sort(F.array_union(names[2], F.coalesce(more[1], F.array().cast("array<bigint>"))))
    return joined.select(*columns_of(docs), names[0], spans.alias(names[1]), items.alias(names[2]))


def hit_words(spans: str) -> Column:
    """The number of words in a column of spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, drop_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: they are cut out of the texts.

    Documents of which more than ``drop_share`` of the words are hit go as a whole.
    """
    found = find_passages(docs, benchmark, window)
    n_words, spans, _ = found.columns[-3:]
    end = F.array(F.struct(*[F.char_length("text").cast("long").alias(n) for n in SPANS.elementType.names]))
    stops = F.concat(spans, end)
    kept = F.transform(
        stops,
        lambda s, i: F.substring(
            F.col("text"),
            (F.when(i > 0, F.get(stops, i - 1)["end_char"]).otherwise(0) + 1).cast("int"),
            (s["first_char"] - F.when(i > 0, F.get(stops, i - 1)["end_char"]).otherwise(0)).cast("int"),
        ),
    )
    text = F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(F.col("text"))
    clean = found.where(hit_words(spans) <= F.col(n_words) * drop_share)
    return clean.select(*[text.alias(c) if c == "text" else own for c, own in zip(docs.columns, columns_of(docs))])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``, how many words come from ``benchmark`` and a digest of the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark")).withColumn("n_hit", hit_words("spans"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
