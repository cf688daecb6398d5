"""Keyed report tables that accept upserts.

Two backends:

* Parquet -- each upsert writes new versions of the partitions that its rows
  touch and then a list of the files that make up the table from now on. Readers
  follow the newest list, so they see the table before or after an upsert,
  never in between, also when an upsert breaks off.
* JDBC -- rows go to a staging table, then one ``MERGE`` statement replaces
  matching keys and inserts the rest.
"""

from __future__ import annotations

import json
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sinks.files import cluster_for_partitioned_write
from farebox.storage import delete_own, names_in, read_whole, write_whole

# Newest file lists whose folders are kept for readers that started on them.
KEPT_LISTS = 3


def _newest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Number and content of the newest file list: ``folders`` by partition and the last change of each ``applied`` source."""
    number = max((int(n) for n in names_in(spark, f"{path}/tables") if n.isdigit()), default=0)
    return number, json.loads(read_whole(spark, f"{path}/tables/{number}")) if number else {"folders": {}, "applied": {}}


def _rows(spark: SparkSession, path: str, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{f}" for f in folders])


def read_report_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Current content of a Parquet report table; empty when it does not exist yet."""
    path = path.rstrip("/")
    return _rows(spark, path, list(_newest(spark, path)[1]["folders"].values()), schema)


class ReportTable:
    """Upserts into the Parquet report table at ``path``, keyed on ``keys`` and partitioned by ``partition``.

    One writer may run at a time. Superseded files that this object wrote are
    deleted after a few more upserts; those of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], partition: Column) -> None:
        self.spark, self.path, self.keys, self.partition = spark, path.rstrip("/"), keys, partition
        self._written: set[str] = set()
        self._lists: list[set[str]] = []

    def _holding(self, keys: DataFrame, folders: dict[str, str]) -> set[str]:
        """The partitions in which rows with one of ``keys`` lie; only key columns are read."""
        if not folders:
            return set()
        stored = self.spark.read.schema(keys.schema).parquet(*[f"{self.path}/{f}" for f in folders.values()])
        found = stored.select("*", F.col("_metadata.file_path").alias("file")).join(keys, self.keys, "left_semi")
        parents = found.select(F.regexp_extract("file", r"(change=\d+)/[^/]*/[^/]*\z", 1).alias("change"), F.url_decode(
            F.regexp_extract("file", r"([^/]*)/[^/]*\z", 1)).alias("part")).distinct()
        names = {f"{r.change}/{r.part}" for r in parents.collect()}  # partitions, not rows
        return {p for p, folder in folders.items() if folder in names}

    def _partitions(self, folder: str) -> dict[str, str]:
        """The folders written for a change, by partition."""
        names = [n for n in names_in(self.spark, f"{self.path}/{folder}") if n.startswith("table_part=")]
        return {unquote(n.removeprefix("table_part=")): f"{folder}/{n}" for n in names}

    def _written_keys(self, folder: str, rows: DataFrame) -> DataFrame:
        """The keys of ``rows`` as they were written for a change."""
        return _rows(self.spark, self.path, list(self._partitions(folder).values()), rows.schema).select(*self.keys)

    def _with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("table_part", F.coalesce(self.partition.cast("string"), F.lit("none")))

    def _replace(self, rows: DataFrame, folders: dict[str, str], folder: str, moving: bool, clustered: bool) -> set[str]:
        """Write ``rows``, then beside them the stored rows that stay in the partitions touched, and name these."""
        _write_partitions(self._with_part(rows), f"{self.path}/{folder}", clustered)
        new = self._written_keys(folder, rows)
        if clustered and not new.groupBy(F.xxhash64(*self.keys)).count().where("count > 1").isEmpty():
            _write_partitions(self._with_part(rows.dropDuplicates(self.keys)), f"{self.path}/{folder}")
            new = self._written_keys(folder, rows)
        written = self._partitions(folder)
        if clustered:  # many rows, though their files may be small enough to suggest a broadcast
            new = new.hint("merge")
        touched = set(written)
        if moving and written:
            touched |= self._holding(new, {p: f for p, f in folders.items() if p not in touched})
        held = [folders[p] for p in touched if p in folders]
        if held:
            same = reduce(Column.__and__, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.keys])
            stored = self._with_part(_rows(self.spark, self.path, held, rows.schema))
            rest = stored.alias("old").join(new.alias("new"), same, "left_anti")
            _write_partitions(rest, f"{self.path}/{folder}", mode="append")
        return touched

    def _add(self, rows: DataFrame, add: list[str], folders: dict[str, str], folder: str) -> set[str]:
        """Write the partitions that ``rows`` touch with the ``add`` columns summed up, and name them."""
        incoming = self._with_part(rows).persist()  # read twice
        touched = {r.table_part for r in incoming.select("table_part").distinct().collect()}  # partitions, not rows
        held = [folders[p] for p in touched if p in folders]
        current = self._with_part(_rows(self.spark, self.path, held, rows.schema))
        rest = [F.first(c).alias(c) for c in rows.columns if c not in [*self.keys, *add]]
        sums = [F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in add]
        merged = current.unionByName(incoming).groupBy("table_part", *self.keys).agg(*sums, *rest)
        _write_partitions(merged.select(*rows.columns, "table_part"), f"{self.path}/{folder}")
        incoming.unpersist()
        return touched

    def upsert(
        self, rows: DataFrame, add: list[str] | None = None, source: str = "", change: int | None = None,
        moving: bool = False, clustered: bool = False,
    ) -> None:
        """Replace the rows with the same keys and add the others.

        ``rows`` must be unique by key. With ``add`` the named columns are added
        to the stored values instead of replacing them. To make that repeatable,
        number the changes of a ``source`` by ``change``: one that the table
        holds already is skipped. ``moving`` says that a new row may belong to
        another partition than the one it replaces, ``clustered`` that the rows
        of a partition lie together already and need no shuffle. Clustered rows may
        repeat a key: if the written files do, the rows are written again, one per key.
        """
        number, table = _newest(self.spark, self.path)
        if change is not None and table["applied"].get(source, -1) >= change:
            return
        folder = f"change={number + 1}"
        if add:
            touched = self._add(rows, add, table["folders"], folder)
        else:
            touched = self._replace(rows, table["folders"], folder, moving, clustered)
        written = self._partitions(folder)
        for p in touched:
            if p in written:
                table["folders"][p] = written[p]
            else:  # all of its rows have moved away
                table["folders"].pop(p, None)
        if change is not None:
            table["applied"][source] = change
        write_whole(self.spark, f"{self.path}/tables/{number + 1}", json.dumps(table))
        self._written |= {table["folders"][p] for p in touched & set(table["folders"])}
        self._lists = [*self._lists, set(table["folders"].values())][-KEPT_LISTS:]
        for old in self._written - set().union(*self._lists) if len(self._lists) == KEPT_LISTS else ():
            delete_own(self.spark, f"{self.path}/{old}")
        self._written &= set().union(*self._lists)


def _write_partitions(rows: DataFrame, path: str, clustered: bool = False, mode: str = "overwrite") -> None:
    together = rows if clustered else cluster_for_partitioned_write(rows, "table_part")
    together.write.mode(mode).partitionBy("table_part").parquet(path)


def upsert_parquet(rows: DataFrame, path: str, keys: list[str], partition: Column) -> None:
    """Upsert ``rows``, unique by ``keys``, into the Parquet report table at ``path``.

    Only the partitions that ``rows`` touch are rewritten. Doing it again
    changes nothing.
    """
    ReportTable(rows.sparkSession, path, keys, partition).upsert(rows)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace a database table with ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def upsert_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    keys: list[str],
    properties: dict | None = None,
) -> None:
    """Upsert ``df`` into a database table keyed on ``keys``.

    The rows are written to ``<table>_staging`` by the executors, then a single
    standard SQL ``MERGE`` runs on the database. Column names are quoted the
    way Spark's JDBC writer quotes them.
    """
    props = properties or {}
    staging = f"{table}_staging"
    df.write.jdbc(url, staging, mode="overwrite", properties=props)
    cols = df.columns

    def q(c: str) -> str:
        return f'"{c}"'

    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in keys)
    sets = ", ".join(f"{q(c)} = s.{q(c)}" for c in cols if c not in keys)
    merge = (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(q(c) for c in cols)}) "
        f"VALUES ({', '.join('s.' + q(c) for c in cols)})"
    )
    jvm = df.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge)
        stmt.close()
    finally:
        conn.close()
