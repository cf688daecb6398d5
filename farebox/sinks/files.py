"""File writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the Parquet dataset at ``path``.

    ``files=1`` asks for a single file, which funnels the result through one
    task: use it only for small, aggregated results.
    """
    if files:
        df = df.coalesce(files)
    df.write.mode("overwrite").parquet(path)


def cluster_for_partitioned_write(df: DataFrame, *columns: str) -> DataFrame:
    """Bring rows of one partition value together, in tasks of similar size.

    Adaptive execution splits a value that holds a large share of the rows and
    merges small ones from measured sizes, so the input is computed once.
    """
    return df.hint("rebalance", *map(F.col, columns))


def write_partitioned(df: DataFrame, path: str, *columns: str) -> None:
    """Write Parquet partitioned by ``columns``, replacing only the partitions written."""
    (
        cluster_for_partitioned_write(df, *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", files: int | None = 1) -> None:
    """Headerless delimited lines; an existing target path is an error."""
    if files:
        df = df.coalesce(files)
    df.write.mode("errorifexists").option("header", "false").csv(path, sep=sep)


def write_text(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """A text dataset, one line per row of ``column``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def write_json_array(df: DataFrame, path: str, order_by: list, first: int) -> None:
    """Write the ``first`` rows in ``order_by`` order as one JSON array file.

    One task builds and writes the array, so ``first`` bounds its memory;
    write whole tables as JSON Lines instead. NULL fields are written as null.
    """
    top = df.orderBy(*order_by).limit(first)
    ranked = top.withColumn("_pos", F.row_number().over(Window.orderBy(*order_by)))
    doc = ranked.agg(
        F.sort_array(F.collect_list(F.struct("_pos", F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j")))).alias("items")
    ).select(F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["j"]), ","), F.lit("]")).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)


def compact_folder_files(
    spark, written_root: str, target_root: str, folders: list[str], file_name: str = "part-0000.csv"
) -> None:
    """Metadata-only step after a ``partitionBy('folder')`` text write.

    Moves ``written_root/folder=<f>/part-*`` to ``target_root/<f>/<file_name>``
    and creates an empty ``<file_name>`` for folders that received no lines.
    An existing target file is an error, never overwritten. ``written_root``
    must be a folder the caller created in this run; it is removed at the end.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(target_root).getFileSystem(conf)
    for folder in folders:
        target = Path(f"{target_root}/{folder}/{file_name}")
        if fs.exists(target):
            raise FileExistsError(f"{target_root}/{folder}/{file_name} already exists")
    for folder in folders:
        target = Path(f"{target_root}/{folder}/{file_name}")
        written = Path(f"{written_root}/folder={escape_partition(folder)}")
        fs.mkdirs(Path(f"{target_root}/{folder}"))
        parts = []
        if fs.exists(written):
            parts = [s.getPath() for s in fs.listStatus(written) if s.getPath().getName().startswith("part-")]
        if len(parts) > 1:
            raise RuntimeError(f"folder {folder!r} was written as {len(parts)} files, expected one")
        if parts:
            fs.rename(parts[0], target)
        else:
            fs.create(target, True).close()
    fs.delete(Path(written_root), True)


def escape_partition(value: str) -> str:
    """Spark's escaping of partition values in folder names."""
    out = []
    for ch in value:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append("%%%02X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)
