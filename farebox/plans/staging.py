"""Staging-tree compaction: merge each folder's CSV files into one file.

A file is selected when it lies directly in a first-level folder, its whole
name matches ``.*csv`` and it is not hidden (leading '.' or '_'). Files are
read as text split on '\\n' only ('\\r' stays in the line; a final '\\n' adds
no empty line), merged in file-name order, and nothing is de-duplicated or
stripped. Sources stay in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import ensure_utc, run_dir
from farebox.sinks.files import compact_folder_files
from farebox.sources.tables import read_parquet_or_empty, read_table

CSV_NAME = r".*csv"
HIDDEN_NAME = r"^[._].*"


def is_selected(file_name) -> F.Column:
    """Directly in its folder, whole name matching ``.*csv``, not hidden."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (~name.contains("/")) & name.rlike(rf"^{CSV_NAME}\z") & ~name.rlike(HIDDEN_NAME)


def line_count(content) -> F.Column:
    """Lines of a text split on '\\n'; a final '\\n' adds none, empty text has none."""
    c = F.col(content) if isinstance(content, str) else content
    breaks = F.length(c) - F.length(F.regexp_replace(c, "\n", ""))
    return F.when(F.length(c) == 0, 0).otherwise(breaks + F.when(c.endswith("\n"), 0).otherwise(1))


def staging_folder_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per staging folder: files, selected files, their lines and UTF-8 bytes."""
    files = read_table(spark, folder, "staging_files")
    sel = is_selected("file_name")
    return files.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(sel, 1).otherwise(0)).cast("bigint").alias("selected"),
        F.sum(F.when(sel, line_count("content")).otherwise(0)).cast("bigint").alias("lines"),
        F.sum(F.when(sel, F.octet_length("content")).otherwise(0)).cast("bigint").alias("bytes"),
    )


def _path_part(index: int) -> F.Column:
    """A name out of the file's URI; a '+' there is itself and not a space."""
    return F.url_decode(F.replace(F.element_at(F.split("_path", "/"), index), F.lit("+"), F.lit("%2B")))


def folder_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every selected file under ``root``, numbered per folder.

    Lines are numbered without ordering a whole folder in one task: each
    file split numbers its own lines, and a small table of per-split line
    counts gives each split its starting number within the folder.
    """
    root = root.rstrip("/")
    pattern = f"{root}/*/*csv"
    if not _any_match(spark, pattern):
        return spark.createDataFrame([], "folder STRING, line_no BIGINT, file_name STRING, line STRING")
    raw = (
        spark.read.option("lineSep", "\n")
        .text(pattern)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    lines = raw.select("*", _path_part(-2).alias("folder"), _path_part(-1).alias("file_name")).where(is_selected("file_name"))
    split_key = ["folder", "file_name", "_block"]
    numbered = lines.withColumn("_pos", F.row_number().over(Window.partitionBy(*split_key).orderBy("_seq")))
    sizes = lines.groupBy(*split_key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("folder").orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return numbered.join(starts, split_key).select(
        "folder", (F.col("_start") + F.col("_pos")).cast("bigint").alias("line_no"), "file_name", "line"
    )


def _any_match(spark: SparkSession, pattern: str) -> bool:
    """Whether a path pattern matches anything (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return found is not None and len(found) > 0


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the first-level folders under ``root`` (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def staging_compaction(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Merge each folder's selected files into ``target_root/<folder>/part-0000.csv``.

    Each folder's file is written by one task in line order (one output
    file per folder is the point of the job); folders without a selected
    file get an empty file. Returns the merged lines.
    """
    target_root = target_root.rstrip("/")
    written = f"{target_root}/_merge-{uuid.uuid4().hex}"
    lines = folder_lines(spark, source_root)
    (
        lines.repartition("folder")
        .sortWithinPartitions("folder", "line_no")
        .select("folder", "line")
        .write.partitionBy("folder")
        .text(written)
    )
    compact_folder_files(spark, written, target_root, list_folders(spark, source_root))
    return lines


HEADER_LINE = "id,epoch_s,value,status"
RECORD_SCHEMA = "id BIGINT, event_time TIMESTAMP, value DOUBLE, status STRING"
REJECT_SCHEMA = "folder STRING, file_name STRING, line_no INT, line STRING"
LAST_SECOND = (2**63 - 1) // 1_000_000  # the latest that a timestamp holds, in the year 294247


def parse_records(files: DataFrame) -> DataFrame:
    """The lines of selected files, typed: ``folder, file_name, line_no, line, id, event_time, value, status, valid``.

    Empty lines and headers are skipped. A line is valid with exactly four
    unquoted fields: two whole numbers in digits, a decimal number and a text.
    A time later than a timestamp holds makes a line invalid.
    """
    lines = files.where(is_selected("file_name")).select(
        "folder", "file_name", F.posexplode(F.split("content", "\n", -1)).alias("position", "line")
    )
    text = F.when(F.col("line").endswith("\r"), F.expr("left(line, char_length(line) - 1)")).otherwise(F.col("line"))
    rows = lines.withColumn("line", text).where(~F.col("line").isin("", HEADER_LINE))
    fields = [F.get(F.split("line", ",", -1), i) for i in range(4)]
    number, second = (F.when(f.rlike(r"^[0-9]+\z"), f.try_cast("bigint")) for f in fields[:2])
    typed = rows.select(
        "folder", "file_name", (F.col("position") + 1).alias("line_no"), "line",
        number.alias("id"),
        F.when(second <= LAST_SECOND, F.timestamp_seconds(F.least(second, F.lit(LAST_SECOND)))).alias("event_time"),
        F.when(fields[2].rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), fields[2].try_cast("double")).alias("value"),
        F.when((fields[3] != "") & (F.size(F.split("line", ",", -1)) == 4), fields[3]).alias("status"),
    )
    known = [F.col(c).isNotNull() for c in ("id", "event_time", "value", "status")]
    return typed.withColumn("valid", known[0] & known[1] & known[2] & known[3])


def append_missing(rows: DataFrame, path: str, schema: str) -> None:
    """Append the distinct ``rows`` that the Parquet table at ``path`` does not hold yet."""
    stored = read_parquet_or_empty(rows.sparkSession, path, schema)
    rows.distinct().join(stored, rows.columns, "left_anti").write.mode("append").parquet(path)


def staging_records_load(
    spark: SparkSession, folder: str, target: str | None = None, quarantine_target: str | None = None
) -> DataFrame:
    """Load the records of the staging tree into one table, each distinct record once.

    Unreadable lines go to a quarantine table with their file and line number.
    Loading a file again adds nothing to either table.
    """
    ensure_utc(spark)
    target = target or run_dir(spark, "staging_records")
    parsed = parse_records(read_table(spark, folder, "staging_files"))
    append_missing(parsed.where("valid").select("id", "event_time", "value", "status"), target, RECORD_SCHEMA)
    rejected = parsed.where("NOT valid").select("folder", "file_name", "line_no", "line")
    append_missing(rejected, quarantine_target or run_dir(spark, "staging_rejects"), REJECT_SCHEMA)
    return read_parquet_or_empty(spark, target, RECORD_SCHEMA)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_SELECTED_FILES = """
  SELECT * FROM staging_files
  WHERE NOT contains(file_name, '/') AND regexp_full_match(file_name, '.*csv')
    AND NOT regexp_matches(file_name, '^[._]')
"""

STAGING_FOLDER_LINE_COUNTS_SQL = f"""
WITH s AS ({_SELECTED_FILES}),
l AS (SELECT folder, CASE WHEN content = '' THEN 0
                          ELSE len(string_split(content, chr(10))) - CASE WHEN suffix(content, chr(10)) THEN 1 ELSE 0 END END AS lines,
             octet_length(encode(content)) AS bytes FROM s)
SELECT f.folder, f.files, coalesce(x.selected, 0)::BIGINT AS selected, coalesce(x.lines, 0)::BIGINT AS lines,
       coalesce(x.bytes, 0)::BIGINT AS bytes
FROM (SELECT folder, count(*)::BIGINT AS files FROM staging_files GROUP BY 1) f
LEFT JOIN (SELECT folder, count(*) AS selected, sum(lines) AS lines, sum(bytes) AS bytes FROM l GROUP BY 1) x
ON f.folder = x.folder
"""

STAGING_COMPACTION_SQL = f"""
WITH s AS ({_SELECTED_FILES}),
p AS (SELECT folder, file_name,
             CASE WHEN suffix(content, chr(10)) THEN content[1:len(content) - 1] ELSE content END AS body
      FROM s WHERE content <> ''),
l AS (SELECT folder, file_name, unnest(string_split(body, chr(10))) AS line,
             unnest(range(1, len(string_split(body, chr(10))) + 1)) AS pos FROM p)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file_name, pos)::BIGINT AS line_no, file_name, line
FROM l
"""

STAGING_RECORDS_LOAD_SQL = f"""
WITH l AS (SELECT regexp_replace(unnest(string_split(content, chr(10))), '\\r$', '') AS line FROM ({_SELECTED_FILES})),
f AS (SELECT string_split(line, ',') AS f FROM l WHERE line <> '')
SELECT DISTINCT try_cast(f[1] AS BIGINT) AS id, to_timestamp(try_cast(f[2] AS BIGINT))::TIMESTAMP AS event_time,
       f[3]::DOUBLE AS value, f[4] AS status
FROM f
WHERE len(f) = 4 AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
  AND regexp_full_match(f[3], '-?[0-9]+([.][0-9]+)?') AND f[4] <> ''
  AND try_cast(f[1] AS BIGINT) IS NOT NULL AND try_cast(f[2] AS BIGINT) IS NOT NULL
"""
