"""City fleet trip reports: revenue rankings and trends, utilisation, shifts,
flows, payment mixes, mileage bands and the text-to-Parquet load.

Fleet rows repeated under one ``unique_key`` are exact copies. Reports that
count trips as events keep every row; reports about taxis and trips as
entities (utilisation, shifts, outliers, the typed store) count a key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.bands import assign_bands
from farebox.functions.parsing import fleet_time, month_text
from farebox.operators.aggregates import count_by_month, count_rows, distinct_values, group_summary, top_groups
from farebox.operators.rows import filter_rows
from farebox.operators.windows import period_change, share_of_total, top_n_per_group
from farebox.session import ensure_utc, run_dir
from farebox.sinks.files import write_partitioned
from farebox.sources.tables import external_delimited_table, external_parquet_table, read_table

FLEET_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.StringType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("trip_start_timestamp", T.StringType()),
        T.StructField("trip_end_timestamp", T.StringType()),
        T.StructField("trip_seconds", T.IntegerType()),
        T.StructField("trip_miles", T.FloatType()),
        T.StructField("pickup_census_tract", T.IntegerType()),
        T.StructField("dropoff_census_tract", T.IntegerType()),
        T.StructField("pickup_community_area", T.IntegerType()),
        T.StructField("dropoff_community_area", T.IntegerType()),
        T.StructField("fare", T.FloatType()),
        T.StructField("tips", T.FloatType()),
        T.StructField("tolls", T.FloatType()),
        T.StructField("extras", T.FloatType()),
        T.StructField("trip_total", T.FloatType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("pickup_latitude", T.FloatType()),
        T.StructField("pickup_longitude", T.FloatType()),
        T.StructField("pickup_location", T.StringType()),
        T.StructField("dropoff_latitude", T.FloatType()),
        T.StructField("dropoff_longitude", T.FloatType()),
        T.StructField("dropoff_location", T.StringType()),
    ]
)
FLEET_COLUMNS = [f.name for f in FLEET_SCHEMA.fields]


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "fleet_trips")


def _start():
    return fleet_time("trip_start_timestamp")


def _money(c: str):
    """Single-precision money summed in double precision."""
    return F.col(c).cast("double")


def _revenue():
    return F.coalesce(F.sum(_money("trip_total")), F.lit(0.0)).alias("revenue")


def _by_key(trips: DataFrame, columns: list[str]) -> DataFrame:
    """One row per unique_key (its copies are identical), keeping ``columns``."""
    return trips.select("unique_key", *columns).dropDuplicates(["unique_key"])


# ---------------------------------------------------------------- revenue


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Revenue per (month, company) over trips with a usable start."""
    return (
        trips.withColumn("_start", _start())
        .where(F.col("_start").isNotNull())
        .groupBy(F.date_trunc("month", "_start").alias("_month"), "company")
        .agg(_revenue())
        .select(month_text("_month").alias("month"), "company", "revenue")
    )


def monthly_top_companies(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue companies of each month."""
    ranked = top_n_per_group(
        monthly_revenue(_trips(spark, folder)),
        ["month"],
        [F.desc("revenue"), F.asc_nulls_last("company")],
        n,
    )
    return ranked.select("month", F.col("rank").cast("int"), "company", "revenue")


def company_monthly_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per company and month with the change from that company's previous month present."""
    rev = monthly_revenue(_trips(spark, folder))
    return period_change(rev, "month", "revenue", "revenue_change", partition_by=["company"]).select(
        "company", "month", "revenue", "revenue_change"
    )


def company_revenue_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's share of its month's revenue (NULL when the month sums to 0)."""
    rev = monthly_revenue(_trips(spark, folder))
    return share_of_total(rev, "revenue", "share", partition_by=["month"]).select(
        "month", "company", "revenue", "share"
    )


def top_companies_by_revenue(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` companies with the largest summed trip_total."""
    return top_groups(_trips(spark, folder), "company", _money("trip_total"), "trip_total", n)


def company_payment_summary(spark: SparkSession, folder: str, min_miles: float = 10, n: int = 10) -> DataFrame:
    """For trips over ``min_miles``: mean fare, non-NULL tip count and revenue
    per company and payment type; the ``n`` groups with most revenue."""
    return group_summary(
        _trips(spark, folder),
        ["company", "payment_type"],
        [
            F.avg(_money("fare")).alias("avg_fare"),
            F.count("tips").alias("tips_count"),
            F.sum(_money("trip_total")).alias("revenue"),
        ],
        [F.desc_nulls_last("revenue"), F.asc_nulls_last("company"), F.asc_nulls_last("payment_type")],
        where=F.col("trip_miles") > min_miles,
        n=n,
    )


def payment_mix_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each payment type within each company's trips."""
    per = _trips(spark, folder).groupBy("company", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return share_of_total(per, "trips", "share", partition_by=["company"])


def approx_fare_median_by_company(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile fare per company (rank error <= 1/accuracy)."""
    return (
        _trips(spark, folder)
        .where(F.col("fare").isNotNull())
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("fare", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("company", "trips", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90"))
    )


def approx_distinct_taxis_by_company_month(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Trips and approximate distinct taxis (HyperLogLog++) per company and month."""
    t = _trips(spark, folder).withColumn("_start", _start()).where(F.col("_start").isNotNull())
    per_month = t.groupBy("company", F.date_trunc("month", "_start").alias("_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct("taxi_id", rsd).alias("taxis")
    )
    return per_month.select("company", month_text("_month").alias("month"), "trips", "taxis")


# ---------------------------------------------------------------- trends and bands


def monthly_trip_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per month with the change from the previous month present."""
    per_month = count_by_month(_trips(spark, folder), _start(), "date_month", "trips_amount")
    return period_change(per_month, "date_month", "trips_amount", "trips_changes").orderBy("date_month")


def mile_band_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per mileage band with the unrounded fraction of all trips."""
    per_band = (
        _trips(spark, folder)
        .groupBy(assign_bands("trip_miles").alias("trip_miles_category"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return share_of_total(per_band, "cnt", "part").orderBy("trip_miles_category")


def long_trip_count(spark: SparkSession, folder: str, threshold: float = 50) -> DataFrame:
    """Trips with trip_miles above ``threshold``."""
    return count_long_trips(_trips(spark, folder), threshold)


def count_long_trips(trips: DataFrame, threshold: float = 50) -> DataFrame:
    """Trips with trip_miles above ``threshold`` in any form of the trips table (text or Parquet)."""
    return count_rows(trips, F.col("trip_miles") > threshold)


def distinct_company_payment_pairs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Up to ``n`` distinct (company, payment_type) pairs."""
    return distinct_values(_trips(spark, folder), ["company", "payment_type"], n)


def community_area_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean miles and mean fare between community areas."""
    return (
        _trips(spark, folder)
        .groupBy("pickup_community_area", "dropoff_community_area")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(_money("trip_miles")).alias("avg_miles"),
            F.avg(_money("fare")).alias("avg_fare"),
        )
    )


# ---------------------------------------------------------------- taxis as entities


def taxi_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, driven seconds, miles and revenue per taxi and UTC day, each trip once."""
    t = _trips(spark, folder).withColumn("_start", _start()).where(F.col("_start").isNotNull())
    trips = _by_key(t, ["taxi_id", "_start", "trip_seconds", "trip_miles", "trip_total"])
    return trips.groupBy("taxi_id", F.to_date("_start").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(F.col("trip_seconds").cast("bigint")), F.lit(0).cast("bigint")).alias("seconds"),
        F.coalesce(F.sum(_money("trip_miles")), F.lit(0.0)).alias("miles"),
        F.coalesce(F.sum(_money("trip_total")), F.lit(0.0)).alias("revenue"),
    )


SHIFT_GAP_SECONDS = 6 * 3600


def taxi_shift_sessions(spark: SparkSession, folder: str, gap_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """Each taxi's trips grouped into shifts split by idle gaps over ``gap_seconds``.

    Trips are first summarised per (taxi, slice of ``gap_seconds``): every
    trip in one slice lies within the gap of the previous one, so a slice
    never splits. This is a plain aggregation, combined map-side, so a taxi
    with a huge share of the trips is spread over all tasks. Only the slice
    summaries -- bounded by the time span, not the trip count -- are ordered
    per taxi to find where shifts break.
    """
    t = _trips(spark, folder).withColumn("_start", _start()).where(F.col("_start").isNotNull())
    trips = _by_key(t, ["taxi_id", "_start", "trip_miles"])
    slices = trips.groupBy(
        "taxi_id", F.floor(F.unix_seconds("_start") / F.lit(gap_seconds)).alias("_slice")
    ).agg(
        F.min("_start").alias("_first"),
        F.max("_start").alias("_last"),
        F.count(F.lit(1)).alias("_trips"),
        F.sum(_money("trip_miles")).alias("_miles"),
    )
    w = Window.partitionBy("taxi_id").orderBy("_slice")
    gap = F.unix_seconds("_first") - F.unix_seconds(F.lag("_last").over(w))
    opens = F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0)
    numbered = slices.withColumn("_opens", opens).withColumn(
        "_shift", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("taxi_id", "_shift").agg(
        F.min("_first").alias("shift_start"),
        F.max("_last").alias("shift_last_start"),
        F.sum("_trips").cast("bigint").alias("trips"),
        F.coalesce(F.sum("_miles"), F.lit(0.0)).alias("miles"),
    ).drop("_shift")


# Idle-gap bands in seconds: (label, upper bound, bound inclusive). Exactly six
# hours stays below the shift break, so it closes the '3h-6h' band.
IDLE_BANDS = [
    ("0h-1h", 3600, False),
    ("1h-3h", 3 * 3600, False),
    ("3h-6h", 6 * 3600, True),
    ("6h-12h", 12 * 3600, False),
    ("12h-24h", 24 * 3600, False),
]
IDLE_OVER = "24h+"


def _idle_band(gap):
    expr = None
    for label, bound, inclusive in IDLE_BANDS:
        test = gap <= bound if inclusive else gap < bound
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(IDLE_OVER))


def taxi_idle_gaps(spark: SparkSession, folder: str, slice_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """Distribution of the idle time between consecutive trip starts of each
    taxi (each trip once), in bands around the six-hour shift break.

    Gaps inside a (taxi, time slice) come from a window over that slice only;
    gaps across slices from the slices' first and last starts, ordered per
    taxi. Neither window holds more than one slice of one taxi's trips or
    one taxi's slice summaries, however many trips a taxi has.
    """
    t = _trips(spark, folder).withColumn("_start", _start()).where(F.col("_start").isNotNull())
    trips = _by_key(t, ["taxi_id", "_start"]).withColumn(
        "_slice", F.floor(F.unix_seconds("_start") / F.lit(slice_seconds))
    )
    secs = F.unix_seconds("_start")
    inner = trips.select(
        (secs - F.unix_seconds(F.lag("_start").over(Window.partitionBy("taxi_id", "_slice").orderBy("_start")))).alias("gap")
    )
    slices = trips.groupBy("taxi_id", "_slice").agg(F.min("_start").alias("_first"), F.max("_start").alias("_last"))
    across = slices.select(
        (F.unix_seconds("_first") - F.unix_seconds(F.lag("_last").over(Window.partitionBy("taxi_id").orderBy("_slice")))).alias("gap")
    )
    gaps = inner.unionByName(across).where(F.col("gap").isNotNull())
    per_band = gaps.groupBy(_idle_band(F.col("gap")).alias("gap_band")).agg(F.count(F.lit(1)).alias("gaps"))
    return share_of_total(per_band, "gaps", "share").orderBy("gap_band")


def trip_speed_outliers(spark: SparkSession, folder: str, limit_mph: float = 80.0) -> DataFrame:
    """Trips (once per unique_key) whose average speed exceeds ``limit_mph``."""
    t = filter_rows(_trips(spark, folder), (F.col("trip_seconds") > 0) & (F.col("trip_miles") > 0))
    mph = _money("trip_miles") * F.lit(3600.0) / F.col("trip_seconds").cast("double")
    fast = t.withColumn("mph", mph).where(F.col("mph") > limit_mph)
    return fast.select("unique_key", "taxi_id", "company", "trip_miles", "trip_seconds", "mph").dropDuplicates(
        ["unique_key"]
    )


TYPED_COLUMNS = [
    "unique_key", "taxi_id", "start_time", "end_time", "month", "trip_seconds", "trip_miles",
    "pickup_community_area", "dropoff_community_area", "fare", "tips", "tolls", "extras",
    "trip_total", "payment_type", "company",
]


def type_fleet_trips(trips: DataFrame) -> DataFrame:
    """One row per unique_key with parsed start and end times and the start month."""
    typed = (
        trips.dropDuplicates(["unique_key"])
        .withColumn("start_time", _start())
        .withColumn("end_time", fleet_time("trip_end_timestamp"))
        .withColumn("month", month_text("start_time"))
    )
    rest = [c for c in FLEET_COLUMNS if c not in ("trip_start_timestamp", "trip_end_timestamp")]
    return typed.select("start_time", "end_time", "month", *rest)


def fleet_trips_typed_store(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Deduplicate and type fleet trips and store them partitioned by start
    month, replacing only the months written. Returns the stored trips."""
    target = target or run_dir(spark, "fleet_trips_typed")
    typed = type_fleet_trips(_trips(spark, folder))
    write_partitioned(typed, target, "month")
    return spark.read.schema(typed.schema).parquet(target).select(*TYPED_COLUMNS)


def taxi_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the taxis first seen in a month, how many drive that many months later, and their share.

    A taxi's months are gathered first: a short set, however many trips it made.
    """
    start = _trips(spark, folder).select("taxi_id", _start().alias("start")).where("start IS NOT NULL")
    month = F.year("start") * 12 + F.month("start") - 1
    taxis = start.groupBy("taxi_id").agg(F.collect_set(month).alias("months"))
    active = taxis.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count("*").alias("taxis"))
    cohort = F.max(F.when(F.col("months_after") == 0, F.col("taxis"))).over(Window.partitionBy("first"))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counts.withColumn("cohort_taxis", cohort).select(
        name.alias("cohort_month"), "months_after", "taxis", "cohort_taxis",
        (F.col("taxis") / F.col("cohort_taxis")).alias("retention"),
    )


# ---------------------------------------------------------------- warehouse load


def fleet_ddl() -> str:
    """The fleet trip columns as a DDL column list, in table order."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in FLEET_SCHEMA.fields)


def convert_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace every row of catalog table ``target`` with ``source``'s rows,
    by position, and report both row counts.

    The source is read once: its rows are counted as they are written."""
    written = Observation()
    spark.table(source).observe(written, F.count(F.lit(1)).alias("rows")).write.insertInto(target, overwrite=True)
    return spark.table(target).agg(F.count(F.lit(1)).alias("target_rows")).select(
        F.lit(written.get["rows"]).cast("bigint").alias("source_rows"), "target_rows"
    )


def fleet_csv_to_parquet_load(
    spark: SparkSession,
    text_location: str,
    parquet_location: str,
    text_table: str = "fleet_trips_text",
    parquet_table: str = "fleet_trips_parquet",
) -> DataFrame:
    """Declare headerless comma-separated shards (``\\N`` for NULL) as a
    typed table by position, declare a Parquet table at its own location,
    replace the Parquet table's rows with the text table's, and return both
    row counts."""
    ensure_utc(spark)
    external_delimited_table(spark, text_table, FLEET_SCHEMA, text_location, sep=",", null_text="\\N")
    external_parquet_table(spark, parquet_table, fleet_ddl(), parquet_location)
    return convert_table(spark, text_table, parquet_table)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_FLEET_START = (
    "CASE WHEN regexp_full_match(trip_start_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC') "
    "THEN try_strptime(trip_start_timestamp, '%Y-%m-%d %H:%M:%S UTC') END"
)
_FLEET_END = _FLEET_START.replace("trip_start_timestamp", "trip_end_timestamp")

_MONTHLY_REVENUE = f"""
  SELECT strftime(s, '%Y-%m') AS month, company, coalesce(sum(trip_total::DOUBLE), 0) AS revenue
  FROM (SELECT *, {_FLEET_START} AS s FROM fleet_trips) WHERE s IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_TOP_COMPANIES_SQL = f"""
WITH m AS ({_MONTHLY_REVENUE}),
k AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, company ASC NULLS LAST) AS rank FROM m)
SELECT month, rank::INTEGER AS rank, company, revenue FROM k WHERE rank <= 3
"""

COMPANY_MONTHLY_REVENUE_CHANGE_SQL = f"""
WITH m AS ({_MONTHLY_REVENUE})
SELECT company, month, revenue,
       revenue - coalesce(lag(revenue) OVER (PARTITION BY company ORDER BY month), revenue) AS revenue_change
FROM m
"""

COMPANY_REVENUE_SHARE_BY_MONTH_SQL = f"""
WITH m AS ({_MONTHLY_REVENUE})
SELECT month, company, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY month) END AS share
FROM m
"""

TOP_COMPANIES_BY_REVENUE_SQL = """
SELECT company, sum(trip_total::DOUBLE) AS trip_total FROM fleet_trips GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS LAST LIMIT 10
"""

COMPANY_PAYMENT_SUMMARY_SQL = """
SELECT company, payment_type, avg(fare::DOUBLE) AS avg_fare, count(tips)::BIGINT AS tips_count,
       sum(trip_total::DOUBLE) AS revenue
FROM fleet_trips WHERE trip_miles > 10 GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, company ASC NULLS LAST, payment_type ASC NULLS LAST LIMIT 10
"""

PAYMENT_MIX_BY_COMPANY_SQL = """
SELECT company, payment_type, count(*)::BIGINT AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY company) AS share
FROM fleet_trips GROUP BY 1, 2
"""

LONG_TRIP_COUNT_SQL = "SELECT count(*)::BIGINT AS cnt FROM fleet_trips WHERE trip_miles > 50"

COMMUNITY_AREA_FLOWS_SQL = """
SELECT pickup_community_area, dropoff_community_area, count(*)::BIGINT AS trips,
       avg(trip_miles::DOUBLE) AS avg_miles, avg(fare::DOUBLE) AS avg_fare
FROM fleet_trips GROUP BY 1, 2
"""

TAXI_DAILY_UTILIZATION_SQL = f"""
WITH t AS (SELECT DISTINCT unique_key, taxi_id, {_FLEET_START} AS s, trip_seconds, trip_miles, trip_total
           FROM fleet_trips)
SELECT taxi_id, s::DATE AS trip_date, count(*)::BIGINT AS trips,
       coalesce(sum(trip_seconds), 0)::BIGINT AS seconds,
       coalesce(sum(trip_miles::DOUBLE), 0) AS miles, coalesce(sum(trip_total::DOUBLE), 0) AS revenue
FROM t WHERE s IS NOT NULL GROUP BY 1, 2
"""

TAXI_SHIFT_SESSIONS_SQL = f"""
WITH t AS (SELECT DISTINCT unique_key, taxi_id, {_FLEET_START} AS s, trip_miles FROM fleet_trips),
g AS (SELECT *, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w > INTERVAL 6 HOUR THEN 1 ELSE 0 END AS opens
      FROM t WHERE s IS NOT NULL WINDOW w AS (PARTITION BY taxi_id ORDER BY s, unique_key)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY taxi_id ORDER BY s, unique_key ROWS UNBOUNDED PRECEDING) AS shift FROM g)
SELECT taxi_id, min(s) AS shift_start, max(s) AS shift_last_start, count(*)::BIGINT AS trips,
       coalesce(sum(trip_miles::DOUBLE), 0) AS miles
FROM n GROUP BY taxi_id, shift
"""

TAXI_IDLE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT unique_key, taxi_id, {_FLEET_START} AS s FROM fleet_trips),
g AS (SELECT epoch(s) - epoch(lag(s) OVER (PARTITION BY taxi_id ORDER BY s, unique_key)) AS gap FROM t WHERE s IS NOT NULL),
b AS (SELECT CASE WHEN gap < 3600 THEN '0h-1h' WHEN gap < 10800 THEN '1h-3h' WHEN gap <= 21600 THEN '3h-6h'
                  WHEN gap < 43200 THEN '6h-12h' WHEN gap < 86400 THEN '12h-24h' ELSE '24h+' END AS gap_band
      FROM g WHERE gap IS NOT NULL)
SELECT gap_band, count(*)::BIGINT AS gaps, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY 1
"""

TRIP_SPEED_OUTLIERS_SQL = """
SELECT DISTINCT unique_key, taxi_id, company, trip_miles, trip_seconds,
       trip_miles::DOUBLE * 3600.0 / trip_seconds::DOUBLE AS mph
FROM fleet_trips
WHERE trip_seconds > 0 AND trip_miles > 0 AND trip_miles::DOUBLE * 3600.0 / trip_seconds::DOUBLE > 80
"""

FLEET_TRIPS_TYPED_STORE_SQL = f"""
SELECT DISTINCT unique_key, taxi_id, {_FLEET_START} AS start_time, {_FLEET_END} AS end_time,
       strftime({_FLEET_START}, '%Y-%m') AS month, trip_seconds, trip_miles, pickup_community_area,
       dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company
FROM fleet_trips
"""

FLEET_LOAD_COUNTS_SQL = """
SELECT count(*)::BIGINT AS source_rows, count(*)::BIGINT AS target_rows FROM fleet_trips
"""

TAXI_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT taxi_id, date_trunc('month', {_FLEET_START}) AS m FROM fleet_trips WHERE {_FLEET_START} IS NOT NULL),
c AS (SELECT m, min(m) OVER (PARTITION BY taxi_id) AS f FROM a),
n AS (SELECT f, date_diff('month', f, m) AS k, count(*) AS taxis FROM c GROUP BY 1, 2)
SELECT strftime(f, '%Y-%m') AS cohort_month, k::INTEGER AS months_after, taxis::BIGINT AS taxis,
       (max(taxis) OVER (PARTITION BY f))::BIGINT AS cohort_taxis, taxis / max(taxis) OVER (PARTITION BY f) AS retention
FROM n
"""
