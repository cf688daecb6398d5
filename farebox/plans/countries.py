"""Country document reports: nested names, capital lists, regional rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.rows import top_rows
from farebox.sinks.files import write_json_array
from farebox.sources.tables import read_table, scan_json_documents

COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StructType([T.StructField("common", T.StringType()), T.StructField("official", T.StringType())])),
        T.StructField("capital", T.ArrayType(T.StringType())),
        T.StructField("region", T.StringType()),
        T.StructField("area", T.FloatType()),
    ]
)


def first_capital():
    """First element of the capital list; NULL for an empty or NULL list."""
    return F.try_element_at(F.col("capital"), F.lit(1))


def flatten_fields(df: DataFrame) -> DataFrame:
    """Lift the nested name fields and the first capital into flat columns,
    with the number of capitals listed (0 for none); other columns stay."""
    nested = df.schema["name"].dataType.fieldNames()
    return df.select(
        *[c for c in df.columns if c not in ("name", "capital")],
        F.col("name.common").alias("name"),
        *([F.col("name.official").alias("official")] if "official" in nested else []),
        first_capital().alias("capital"),
        F.coalesce(F.size("capital"), F.lit(0)).cast("int").alias("capitals"),
    )


def countries_flatten_export(spark: SparkSession, folder: str) -> DataFrame:
    """One flat typed row per country document."""
    flat = flatten_fields(read_table(spark, folder, "countries"))
    return flat.select("cca3", "name", "official", "capital", "capitals", "region", "area", "population")


def countries_region_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Countries, total area and the largest country (ties by name) per region."""
    c = read_table(spark, folder, "countries")
    largest = F.min(
        F.when(F.col("area").isNotNull(), F.struct((-F.col("area")).alias("neg_area"), F.col("name.common").alias("n")))
    )
    return c.groupBy("region").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum(F.col("area").cast("double")).alias("total_area"),
        largest["n"].alias("largest"),
    )


def top_african_countries(
    spark: SparkSession,
    json_path: str,
    target: str,
    region: str = "Africa",
    n: int = 10,
) -> DataFrame:
    """Read country documents (files holding JSON arrays) with the declared
    nested schema, reject those without name.common or area (written next to
    the target as JSON Lines with a reason), and write the ``n`` largest
    countries of ``region`` as one JSON array ordered by area, then name."""
    accepted, rejected = scan_json_documents(spark, json_path, COUNTRY_SCHEMA, required=["name.common", "area"])
    rejected.write.mode("overwrite").json(f"{target}_rejected")
    flat = flatten_fields(accepted)
    top = top_rows(flat, F.col("region") == F.lit(region), "area", n, ["name"]).select("name", "capital", "area")
    write_json_array(top, target, order_by=[F.desc("area"), F.asc("name")], first=n)
    return top.orderBy(F.desc("area"), "name")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

COUNTRIES_FLATTEN_EXPORT_SQL = """
SELECT cca3, name.common AS name, name.official AS official,
       CASE WHEN len(capital) > 0 THEN capital[1] END AS capital,
       coalesce(len(capital), 0)::INTEGER AS capitals, region, area, population
FROM countries
"""

COUNTRIES_REGION_AREA_SUMMARY_SQL = """
SELECT region, count(*)::BIGINT AS countries, sum(area::DOUBLE) AS total_area,
       arg_min(name.common, (-area, name.common)) FILTER (WHERE area IS NOT NULL) AS largest
FROM countries GROUP BY 1
"""

TOP_AFRICAN_COUNTRIES_SQL = """
WITH c AS MATERIALIZED (
  SELECT name.common AS common_name, CASE WHEN len(capital) > 0 THEN capital[1] END AS first_capital, area, region
  FROM countries)
SELECT common_name AS name, first_capital AS capital, area FROM c
WHERE region = 'Africa' AND common_name IS NOT NULL AND area IS NOT NULL
ORDER BY area DESC, common_name LIMIT 10
"""
