"""Table readers.

Readers stay lazy and declarative, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever job consumes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.records import CSV_LINES, JSON_ARRAY, largest_file, read_records


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``folder`` as ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet at ``path`` with the declared schema, or an empty frame of that
    schema when nothing has been written there yet."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset; the schema comes from the file footers."""
    return spark.read.parquet(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row, column types inferred (one extra pass over the file).

    Meant for small dimension files; large inputs should declare a schema.
    """
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to the declared types.

    A declared column missing from the input raises ``ValueError``.
    """
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_csv_typed(
    spark: SparkSession, path: str, columns: list[tuple[str, str, str]], multi_line: bool = False
) -> DataFrame:
    """Read UTF-8 CSV with a header and bind columns by header name.

    ``columns`` lists ``(header, output name, Spark type)``; headers match
    case-insensitively. Fields are trimmed of surrounding white space and
    cast with ANSI semantics, so a value that does not parse fails the job.
    Doubled quotes inside quoted fields are an escaped quote. Fields that hold
    line breaks need ``multi_line``; large files are then cut into records first
    (``read_records``), so that several tasks read them.
    """
    raw = spark.read.csv(path, header=True, escape='"', multiLine=multi_line, encoding="UTF-8")
    if multi_line and _is_large(spark, path):
        names = ", ".join("`" + c.replace("`", "``") + "` STRING" for c in raw.columns)
        lines = read_records(spark, path, CSV_LINES).where("NOT first").select(F.regexp_replace("text", r"\r?\n\z", "").alias("line"))
        parsed = F.from_csv("line", names, {"escape": '"', "multiLine": "true"})
        raw = lines.where("line <> ''").select(F.inline(F.array(parsed)))
    by_lower = {c.strip().lower(): c for c in raw.columns}
    out = []
    for header, name, dtype in columns:
        src = by_lower.get(header.lower())
        if src is None:
            raise ValueError(f"CSV at {path} has no column {header!r}")
        out.append(trim_space(F.col(f"`{src}`")).cast(dtype).alias(name))
    return raw.select(*out)


def trim_space(c):
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _is_large(spark: SparkSession, path: str) -> bool:
    """Whether a file at ``path`` is more than one task should read."""
    return largest_file(spark, path) > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _json_elements(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The objects of cut JSON arrays; anything between them but commas and white space fails the job."""
    text = F.regexp_replace("text", r"\A[\s,\[\x{FEFF}]+", "")
    parsed = F.when(text.startswith("{"), F.from_json(text, schema, {"mode": "FAILFAST"})).when(
        ~text.rlike(r"\A[\s\]]*\}\z"), F.raise_error(F.concat(F.lit("not an array of objects: "), F.left(text, F.lit(80))))
    )
    return records.select(F.explode(F.array_compact(F.array(parsed))).alias("element")).select("element.*")


def scan_json_documents(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read files that each hold a JSON array of objects, one row per element.

    Fields outside ``schema`` are ignored. Returns ``(accepted, rejected)``:
    elements lacking any of the ``required`` paths (dotted, e.g.
    ``name.common``) are rejected with a ``reason``, not silently kept.
    Large files are cut into elements first (``read_records``), so that several
    tasks read them.
    """
    if _is_large(spark, path):
        docs = _json_elements(read_records(spark, path, JSON_ARRAY), schema)
    else:
        docs = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    required = required or []
    if not required:
        return docs, docs.limit(0).withColumn("reason", F.lit(None).cast("string"))
    missing = F.filter(
        F.array(*[F.when(F.col(p).isNull(), F.lit(p)) for p in required]),
        lambda x: x.isNotNull(),
    )
    flagged = docs.withColumn("_missing", missing)
    accepted = flagged.where(F.size("_missing") == 0).drop("_missing")
    rejected = flagged.where(F.size("_missing") > 0).withColumn(
        "reason", F.concat(F.lit("missing "), F.array_join("_missing", ", "))
    ).drop("_missing")
    return accepted, rejected


def scan_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Labelled feature vectors in LIBSVM text form: ``label double, features vector``."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def external_parquet_table(spark: SparkSession, name: str, schema: str, location: str) -> DataFrame:
    """Declare Parquet files as a catalog table queried in place.

    Dropping the table later keeps the files. ``schema`` is a DDL column list.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def external_delimited_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    sep: str = ",",
    null_text: str = "\\N",
) -> DataFrame:
    """Declare headerless, unquoted delimited shards as a typed table, by position.

    Columns bind by position. ``null_text`` marks NULL, numbers that do not
    parse become NULL, and empty strings stay empty strings. The raw lines
    are a text table; the typed view splits and casts them leniently.
    """
    raw = f"{name}_lines"
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    spark.sql(f"CREATE TABLE {raw} (value STRING) USING text LOCATION '{location}'")
    fields = F.split(F.col("value"), _regex_literal(sep), -1)
    cols = []
    for i, f in enumerate(schema.fields):
        text = F.get(fields, i)
        text = F.when(text != F.lit(null_text), text)
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        else:
            cols.append(text.try_cast(f.dataType).alias(f.name))
    spark.table(raw).select(*cols).createOrReplaceTempView(name)
    return spark.table(name)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)
