"""Bestseller catalogue reports and publishing.

The catalogue arrives as text: every field is trimmed of surrounding white
space, ratings and prices become doubles, reviews and years integers (a value
that does not parse fails the job). Reports count a row repeated exactly
(after trimming) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.windows import top_n_per_group
from farebox.sinks.topics import publish_json
from farebox.sources.tables import read_table, scan_csv_typed, trim_space

BOOK_FIELDS = [
    # (CSV header, column, type)
    ("Name", "name", "string"),
    ("Author", "author", "string"),
    ("User Rating", "user_rating", "double"),
    ("Reviews", "reviews", "int"),
    ("Price", "price", "double"),
    ("Year", "year", "int"),
    ("Genre", "genre", "string"),
]
BOOK_COLUMNS = [c for _, c, _ in BOOK_FIELDS]


def type_books(raw: DataFrame) -> DataFrame:
    """Trim every field and cast it to its type."""
    return raw.select(*[trim_space(F.col(c)).cast(t).alias(c) for _, c, t in BOOK_FIELDS])


def _listings(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    raw = read_table(spark, folder, "books").select(*[trim_space(F.col(c)).alias(c) for c in BOOK_COLUMNS])
    if distinct:
        raw = raw.distinct()
    return raw.select(*[F.col(c).cast(t).alias(c) for _, c, t in BOOK_FIELDS])


def book_genre_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Books, mean rating, mean price and total reviews per genre and year."""
    return _listings(spark, folder).groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("books"),
        F.avg("user_rating").alias("avg_rating"),
        F.avg("price").alias("avg_price"),
        F.sum("reviews").cast("bigint").alias("reviews"),
    )


def top_books_by_reviews_per_year(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` most-reviewed listings of each year (ties by name, author, rating, price)."""
    ranked = top_n_per_group(
        _listings(spark, folder),
        ["year"],
        [F.desc("reviews"), "name", "author", "user_rating", "price"],
        n,
    )
    return ranked.select("year", F.col("rank").cast("int"), "name", "author", "reviews", "user_rating")


def author_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles, listings, total reviews and mean rating per author.

    Two-level aggregation (author and title, then author) instead of a
    distinct count, so no single task sees all of a prolific author's rows.
    """
    per_title = _listings(spark, folder).groupBy("author", "name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("reviews").alias("_reviews"),
        F.sum("user_rating").alias("_rating_sum"),
    )
    return per_title.groupBy("author").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("_n").cast("bigint").alias("listings"),
        F.sum("_reviews").cast("bigint").alias("reviews"),
        (F.sum("_rating_sum") / F.sum("_n")).alias("avg_rating"),
    )


def books_latest_edition(spark: SparkSession, folder: str) -> DataFrame:
    """One listing per (name, author): the latest year's, then most reviews,
    lowest price, lowest rating; with the book's listing count."""
    rows = _listings(spark, folder, distinct=False)
    best = F.max(
        F.struct(
            F.col("year"),
            F.col("reviews"),
            (-F.col("price")).alias("neg_price"),
            (-F.col("user_rating")).alias("neg_rating"),
            F.col("genre"),
        )
    )
    return rows.groupBy("name", "author").agg(best.alias("b"), F.count(F.lit(1)).alias("listings")).select(
        "name",
        "author",
        F.col("b.year").alias("year"),
        F.col("b.reviews").alias("reviews"),
        (-F.col("b.neg_price")).alias("price"),
        (-F.col("b.neg_rating")).alias("user_rating"),
        F.col("b.genre").alias("genre"),
        "listings",
    )


def book_catalog_publish(
    spark: SparkSession, csv_path: str, topic_path: str | None, topic: str = "books", servers: str | None = None
) -> DataFrame:
    """Read the catalogue CSV (columns found by header, case-insensitively),
    trim and type every field, and publish each row as compact JSON with the
    payload as message key. Returns the typed rows with their payload."""
    books = scan_csv_typed(spark, csv_path, BOOK_FIELDS)
    out = books.withColumn("payload", F.to_json(F.struct(*BOOK_COLUMNS)))
    publish_json(books, topic_path, topic, key_is_payload=True, servers=servers)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_TRIMMED_BOOKS = """
  SELECT DISTINCT
    regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
    regexp_replace(author, '^\\s+|\\s+$', '', 'g') AS author,
    regexp_replace(user_rating, '^\\s+|\\s+$', '', 'g') AS user_rating,
    regexp_replace(reviews, '^\\s+|\\s+$', '', 'g') AS reviews,
    regexp_replace(price, '^\\s+|\\s+$', '', 'g') AS price,
    regexp_replace(year, '^\\s+|\\s+$', '', 'g') AS year,
    regexp_replace(genre, '^\\s+|\\s+$', '', 'g') AS genre
  FROM books
"""
_TYPED_BOOKS = f"""
  SELECT name, author, user_rating::DOUBLE AS user_rating, reviews::INTEGER AS reviews, price::DOUBLE AS price,
         year::INTEGER AS year, genre FROM ({_TRIMMED_BOOKS})
"""

BOOK_GENRE_YEAR_STATS_SQL = f"""
SELECT genre, year, count(*)::BIGINT AS books, avg(user_rating) AS avg_rating, avg(price) AS avg_price,
       sum(reviews)::BIGINT AS reviews
FROM ({_TYPED_BOOKS}) GROUP BY 1, 2
"""

TOP_BOOKS_BY_REVIEWS_PER_YEAR_SQL = f"""
WITH k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY reviews DESC, name, author, user_rating, price) AS rank
           FROM ({_TYPED_BOOKS}))
SELECT year, rank::INTEGER AS rank, name, author, reviews, user_rating FROM k WHERE rank <= 5
"""

AUTHOR_CATALOG_SUMMARY_SQL = f"""
SELECT author, count(DISTINCT name)::BIGINT AS titles, count(*)::BIGINT AS listings,
       sum(reviews)::BIGINT AS reviews, avg(user_rating) AS avg_rating
FROM ({_TYPED_BOOKS}) GROUP BY 1
"""

BOOKS_LATEST_EDITION_SQL = """
WITH t AS (
  SELECT regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
         regexp_replace(author, '^\\s+|\\s+$', '', 'g') AS author,
         regexp_replace(user_rating, '^\\s+|\\s+$', '', 'g')::DOUBLE AS user_rating,
         regexp_replace(reviews, '^\\s+|\\s+$', '', 'g')::INTEGER AS reviews,
         regexp_replace(price, '^\\s+|\\s+$', '', 'g')::DOUBLE AS price,
         regexp_replace(year, '^\\s+|\\s+$', '', 'g')::INTEGER AS year,
         regexp_replace(genre, '^\\s+|\\s+$', '', 'g') AS genre
  FROM books),
k AS (SELECT *, row_number() OVER (PARTITION BY name, author ORDER BY year DESC, reviews DESC, price, user_rating) AS rn,
             count(*) OVER (PARTITION BY name, author) AS listings FROM t)
SELECT name, author, year, reviews, price, user_rating, genre, listings::BIGINT AS listings FROM k WHERE rn = 1
"""
