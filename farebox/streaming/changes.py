"""Keyed state of a stream as small change files on shared storage."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from farebox.storage import delete_own, names_in

# So many files of one size are merged into the next larger one.
FAN = 8


def pieces(batches: int) -> list[tuple[int, int]]:
    """The files, as (first, last) micro-batch, that together hold the first ``batches`` micro-batches."""
    found = []
    while batches:
        size = 1
        while batches % (size * FAN) == 0:
            size *= FAN
        found.append((batches - size, batches - 1))
        batches -= size
    return found


class MergedChanges:
    """What a stream knows by key, as the changes of each micro-batch.

    Every micro-batch writes only its own changes; every eighth also takes in
    the seven before it, every 64th the last 63, and so on. So a row is rewritten
    a few times at most however long the stream runs, and a read opens few
    files. ``merge`` reduces rows with equal keys to one and must not depend on
    how they are grouped. A replayed micro-batch writes the same file again.

    Files are deleted once merged into a larger one, as far as this object wrote
    them; those of an earlier run stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge
        self._written: set[tuple[int, int]] = set()

    def _folder(self, piece: tuple[int, int]) -> str:
        return f"{self.path}/{piece[0]}-{piece[1]}"

    def batches(self) -> int:
        """How many micro-batches have been written."""
        return max((int(n.split("-")[1]) + 1 for n in names_in(self.spark, self.path)), default=0)

    def _stored(self, kept: list[tuple[int, int]]) -> DataFrame:
        if not kept:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, kept))

    def read(self, batches: int) -> DataFrame:
        """The state after the first ``batches`` micro-batches."""
        return self.merge(self._stored(pieces(batches)))

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store the changes of micro-batch ``batch_id``."""
        own = pieces(batch_id + 1)[0]
        before = pieces(batch_id)
        # The state before this micro-batch is complete, so what it no longer needs can go.
        for piece in self._written - set(before):
            delete_own(self.spark, self._folder(piece))
        self._written &= set(before)
        inner = [p for p in before if p[0] >= own[0]]
        rows = reduce(DataFrame.unionByName, [changes, self._stored(inner)] if inner else [changes])
        self.merge(rows).write.mode("overwrite").parquet(self._folder(own))
        self._written.add(own)
