"""Pack tokenised documents into fixed windows with almost no padding.

Documents may be cut. Each block of documents is cut at full windows; what is
left over (the tails) is packed by a histogram method: combinations of two or
three tail lengths that fill a window exactly are enumerated, non-negative
least squares finds how often to repeat each, and the tails that rounding
leaves are laid end to end and cut where a window ends.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import read_table

PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, `offset` bigint"

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Written out in a text, this marker is one token; its id follows those of the merges.
END_MARKER = "<|endoftext|>"

# White space that the split pattern takes as one word, too long for its backtracking.
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{100000,}(?!\S))")


class Encoder:
    """Byte-level BPE from the content of a rank file."""

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        markers = {END_MARKER: len(merges)}
        self._words = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=markers)
        self._whole = tiktoken.Encoding("whole", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text of any length."""
        if len(text) < 100_000:
            return self._words.encode_to_numpy(text, allowed_special="all")
        parts = LONG_SPACE.split(text)  # every second part is a run of white space
        return np.concatenate(
            [(self._whole if i % 2 else self._words).encode_to_numpy(p, allowed_special="all") for i, p in enumerate(parts)]
        )


@lru_cache(maxsize=2)
def load_encoder(ranks: bytes) -> Encoder:
    """The encoder of a rank file, built once per Python worker."""
    return Encoder(ranks)


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file's content, read once where the job starts and sent along with it.

    The folder defaults to the environment variable TOKENIZER_DIR; the file is
    a fixed vocabulary of about a megabyte.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def combinations_that_fill(window: int, step: int) -> np.ndarray:
    """Rows of three lengths that add up to ``window``; pairs have a 0 first.

    All pairs are listed, and the triples whose shortest length is a multiple of ``step``.
    """
    rows = [(0, a, window - a) for a in range(1, window // 2 + 1)]
    for a in range(step, window // 3 + 1, step):
        rows += [(a, b, window - a - b) for b in range(a, (window - a) // 2 + 1)]
    return np.array(rows, dtype=np.int64).reshape(-1, 3)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Non-negative x that brings ``combos`` closest to ``histogram`` in least squares.

    Projected gradient steps on the normal equations; a combination touches
    three bins at most, so a step is a few gathers. ``histogram[0]`` is ignored.
    """
    weight = (combos > 0).astype(float)
    bins = len(histogram)

    def spread(x: np.ndarray) -> np.ndarray:
        return np.bincount(combos.ravel(), (x[:, None] * weight).ravel(), minlength=bins)

    # Scaling by how crowded a combination's bins are keeps every step a descent.
    crowd = np.bincount(combos.ravel(), weight.ravel(), minlength=bins)
    pull = (np.maximum(crowd, 1)[combos] * weight).max(axis=1)
    x = np.zeros(len(combos))
    x[combos[:, 0] == 0] = np.minimum(histogram[combos[:, 1]], histogram[combos[:, 2]])[combos[:, 0] == 0]
    for _ in range(rounds):
        gap = (histogram - spread(x))[combos] * weight
        x = np.maximum(0.0, x + gap.sum(axis=1) / (weight.sum(axis=1) * pull))
    return x


def plan_tails(lengths: np.ndarray, window: int, step: int = 32) -> tuple[np.ndarray, np.ndarray, int]:
    """Place tails (lengths 1 to window - 1) into sequences.

    Returns each tail's sequence and offset and the number of sequences. A tail
    whose offset plus length passes ``window`` continues at the start of the
    next sequence. All sequences but the last are full.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    histogram = np.bincount(lengths, minlength=window + 1)
    first = np.cumsum(histogram) - histogram
    left = histogram.copy()
    combos = combinations_that_fill(window, step)
    wanted = repeat_counts(combos, histogram.astype(float))
    made = 0
    for k in np.argsort(-wanted, kind="stable"):
        if wanted[k] < 0.5:
            break
        parts, uses = np.unique(combos[k][combos[k] > 0], return_counts=True)
        times = int(min(round(wanted[k]), (left[parts] // uses).min()))
        if times <= 0:
            continue
        at = 0
        for part in combos[k][combos[k] > 0]:
            left[part] -= times
            taken = order[first[part] + left[part] : first[part] + left[part] + times]
            sequence[taken], offset[taken] = made + np.arange(times), at
            at += part
        made += times
    rest = np.concatenate([order[first[n] : first[n] + left[n]] for n in range(window, 0, -1)])
    ends = np.cumsum(lengths[rest])
    begin = ends - lengths[rest]
    sequence[rest], offset[rest] = made + begin // window, begin % window
    total = int(ends[-1]) if len(rest) else 0
    return sequence, offset, made + -(-total // window)


def pack_block(ids: list[np.ndarray], window: int) -> Iterator[tuple[int, int, np.ndarray, int, int]]:
    """Pieces ``(document, start, ids, sequence, offset)`` of one block; sequences count from 0."""
    made, tails = 0, []
    for d, tokens in enumerate(ids):
        full = len(tokens) // window * window
        for start in range(0, full, window):
            yield d, start, tokens[start : start + window], made, 0
            made += 1
        if full < len(tokens):
            tails.append((d, full))
    if not tails:
        return
    sequence, offset, _ = plan_tails(np.array([len(ids[d]) - start for d, start in tails]), window)
    for (d, start), s, at in zip(tails, sequence.tolist(), offset.tolist()):
        room = window - at
        yield d, start, ids[d][start : start + room], made + s, at
        if len(ids[d]) - start > room:
            yield d, start + room, ids[d][start + room :], made + s + 1, 0


def pack_documents(
    docs: DataFrame, ranks: bytes, window: int = 1024, end_id: int = 0, block_tokens: int = 8_000_000
) -> DataFrame:
    """Token sequences of at most ``window`` ids, as pieces of documents.

    Every document becomes its token ids followed by ``end_id`` (a NULL text is
    that id alone). Returns one row per piece: doc_id, start (ids before it in
    its document), ids (little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset in the sequence, where pieces leave no gaps. Each
    task packs blocks of about ``block_tokens`` ids on its own, so nothing is
    shuffled and memory is bounded by a block and the longest text; only a
    block's last sequence is shorter than ``window``. Rows that repeat a doc_id
    are packed as documents of their own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks)
        next_sequence = TaskContext.get().partitionId() << 40

        def flush(names: list, ids: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            base, rows = next_sequence, []

            def batch() -> pa.RecordBatch:
                doc, start, pieces, sequence, offset = zip(*rows)
                columns = [
                    pa.array([names[d] for d in doc], pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array([p.tobytes() for p in pieces], pa.binary()),
                    pa.array([len(ids[d]) for d in doc], pa.int64()),
                    pa.array([base + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64()),
                ]
                return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

            for piece in pack_block(ids, window):
                rows.append(piece)
                next_sequence = max(next_sequence, base + piece[3] + 1)
                if len(rows) == 4096:
                    yield batch()
                    rows.clear()
            if rows:
                yield batch()

        names, ids, held = [], [], 0
        for b in batches:
            for name, text in zip(b.column(0).to_pylist(), b.column(1)):
                tokens = encoder.encode(text.as_py() or "")
                ids.append(np.append(tokens, end_id).astype("<u4"))
                names.append(name)
                held += len(ids[-1])
                if held >= block_tokens:
                    yield from flush(names, ids)
                    names, ids, held = [], [], 0
        yield from flush(names, ids)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` packed into windows of 1024 ids; piece ids as a checksum."""
    pieces = pack_documents(read_table(spark, folder, "documents"), read_ranks())
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
