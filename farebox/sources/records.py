"""Records that span lines, cut out of large text files by many tasks.

A file is read in blocks of pieces between separators. Whether a separator ends
a record depends on what lies before: an open quote or bracket. A first pass sums
each block up, once as if it began outside quotes and once inside. Going through
these summaries in order gives the state in which every block really begins, and
a second pass cuts the records.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Inside quotes?, and how many brackets are open.
State = tuple[bool, int]

ESCAPED = re.compile(r"\\.", re.S)
QUOTED = re.compile(r'"[^"]*("|$)')
# A quoted field with its end, or up to the end of the text where it has none.
FIELD = re.compile(r'(?:^|,)"(?:[^"]|"")*("(?!")|$)', re.S)


@dataclass(frozen=True)
class Grammar:
    """A separator, and how a piece before it changes the state. A record ends in the state (False, ``level``)."""

    separator: str
    step: Callable[[State, str], State]
    level: int


def json_step(state: State, piece: str) -> State:
    """Past a piece of JSON and the closing brace behind it."""
    text = ESCAPED.sub("", piece)
    if state[0]:
        text = '"' + text
    inside = text.count('"') % 2 == 1
    plain = QUOTED.sub("", text)
    opened = plain.count("{") + plain.count("[") - plain.count("]")
    return inside, state[1] + opened - (not inside)


def csv_step(state: State, piece: str) -> State:
    """Past a line of CSV; quotes count only where they open a field or close it."""
    text = '"' + piece if state[0] else piece
    last = None
    for last in FIELD.finditer(text):
        pass
    return last is not None and last.end() == len(text) and not last[1], 0


JSON_ARRAY = Grammar("}", json_step, 1)
CSV_LINES = Grammar("\n", csv_step, 0)


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path``, from the file listing."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The pieces of each (file, block) of a task, in file order."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for key, group in groupby(rows, lambda r: r[:2]):
        yield key, (text for _, _, text in group)


def block_starts(pieces: DataFrame, grammar: Grammar) -> dict[tuple[str, int], State]:
    """The state in which each block begins. One small row per block reaches the driver."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, block), texts in _blocks(batches):
            ends, first = [(False, 0), (True, 0)], None
            for text in texts:
                first = text.lstrip("﻿ \t\r\n")[:1] if first is None else first
                ends = [grammar.step(e, text) for e in ends]
            row = {"file": file, "block": block, "first": first, "ends": [{"inside": i, "depth": d} for i, d in ends]}
            yield pa.RecordBatch.from_pylist([row], schema=summary)

    end = pa.struct([("inside", pa.bool_()), ("depth", pa.int64())])
    summary = pa.schema([("file", pa.string()), ("block", pa.int64()), ("first", pa.string()), ("ends", pa.list_(end))])
    rows = pieces.mapInArrow(sum_up, "file string, block bigint, first string, ends array<struct<inside: boolean, depth: bigint>>")
    starts, state = {}, (False, 0)
    for r in sorted(rows.collect()):
        if r.block == 0:  # a lone object counts as the only element of an array
            state = (False, 1 if grammar.level and r.first != "[" else 0)
        starts[r.file, r.block] = state
        state = (r.ends[state[0]].inside, state[1] + r.ends[state[0]].depth)
    return starts


def read_records(spark: SparkSession, path: str, grammar: Grammar) -> DataFrame:
    """``(first boolean, text)``: every record of the UTF-8 files at ``path``, separators included.

    ``first`` marks the first record of a file. What follows the last record of
    a file comes as a record of its own. The files are read three times.
    """
    source = spark.read.option("lineSep", grammar.separator).text(path)
    pieces = source.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    starts = spark.sparkContext.broadcast(block_starts(pieces, grammar))
    names = ["file", "block", "part", "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Part 0 continues a record of an earlier block, 1 is the file's first, 2 any other whole one, 3 is still open, 4 too and the first.
        for (file, block), texts in _blocks(batches):
            state, held, found = starts.value[file, block], [], []
            part = 1 if block == 0 else 2 if state == (False, grammar.level) else 0
            for text in texts:
                held.append(text + grammar.separator)
                state = grammar.step(state, text)
                if state == (False, grammar.level):
                    found.append((file, block, part, "".join(held)))
                    held, part = [], 2
                if len(found) == 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)
                    found = []
            if held:
                found.append((file, block, {0: 0, 1: 4, 2: 3}[part], "".join(held)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    records = pieces.mapInArrow(cut, "file string, block bigint, part bigint, text string")
    whole = records.where("part IN (1, 2)").select((F.col("part") == 1).alias("first"), "text")
    # At most two parts of a block are left over; each open one starts a record.
    in_file = Window.partitionBy("file").orderBy("block", "part")
    parts = records.where("part IN (0, 3, 4)").withColumn("record", F.count_if(F.col("part") > 0).over(in_file))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "part", "text"))), lambda p: p["text"]), "")
    rest = parts.groupBy("file", "record").agg((F.max("part") == 4).alias("first"), joined.alias("text"))
    return whole.unionAll(rest.select("first", "text"))
