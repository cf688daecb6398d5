"""Yellow-cab ride reports: zone lookups, demand, fares, distances, data quality.

Rides reference the zone dimension by pick-up and drop-off location id.
Jobs that only need counts aggregate the rides on the location ids first
(map-side combined, so a hot zone costs one partial row per task) and join
the zone dimension to that small result, never to the raw rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.parsing import month_text, strict_time
from farebox.operators.aggregates import count_by_hour, positive_value_stats
from farebox.operators.joins import lookup_columns, lookup_either_key
from farebox.operators.rows import filter_rows, sort_rows
from farebox.operators.windows import top_n_per_group, trailing_average
from farebox.session import ensure_utc, run_dir
from farebox.sinks.files import write_delimited, write_parquet, write_partitioned
from farebox.sinks.report_table import write_jdbc
from farebox.sources.tables import conform_schema, read_parquet_or_empty, read_table, scan_csv_inferred, scan_parquet

RIDES_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("tpep_dropoff_datetime", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)
RIDE_COLUMNS = [f.name for f in RIDES_SCHEMA.fields]

PU, DO = "PULocationID", "DOLocationID"


def _rides(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, folder, "rides")


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zones")


def pickup_time():
    """Pick-up time parsed from 'yyyy-MM-dd HH:mm:ss' text, NULL when unusable."""
    return strict_time("tpep_pickup_datetime")


def dropoff_time():
    """Drop-off time, parsed like the pick-up time."""
    return strict_time("tpep_dropoff_datetime")


def _pair_counts(rides: DataFrame) -> DataFrame:
    """Rides per (pick-up id, drop-off id): the only rows the zone joins see."""
    return rides.groupBy(PU, DO).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- popularity


def area_popularity(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ends touched per borough, largest first: ``(Borough, count)``.

    A ride counts once per distinct zone it touches through either id, and
    once under a NULL borough when it touches none.
    """
    touched = lookup_either_key(_pair_counts(rides), zones, (PU, DO), "LocationID", ["Borough"])
    per_borough = touched.groupBy("Borough").agg(F.sum("n").cast("bigint").alias("count"))
    return sort_rows(per_borough, [F.desc("count"), F.asc_nulls_last("Borough")])


def borough_popularity_report(
    spark: SparkSession, rides_path: str, zones_csv_path: str, target: str
) -> DataFrame:
    """Read rides (Parquet) and zones (CSV with header), count zone ends per
    borough and replace ``target`` with the result as a single Parquet file."""
    ensure_utc(spark)
    result = area_popularity(scan_parquet(spark, rides_path), scan_csv_inferred(spark, zones_csv_path))
    write_parquet(result, target, files=1)
    return scan_parquet(spark, target).orderBy(F.desc("count"), F.asc_nulls_last("Borough"))


def zone_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rides touching each zone at either end, with zone name and borough;
    rides touching no zone form one all-NULL row."""
    rides = _rides(spark, folder)
    touched = lookup_either_key(
        _pair_counts(rides), _zones(spark, folder), (PU, DO), "LocationID", ["Zone", "Borough"]
    )
    per_zone = touched.groupBy("LocationID", "Zone", "Borough").agg(F.sum("n").cast("bigint").alias("count"))
    return sort_rows(per_zone, [F.desc("count"), F.asc_nulls_last("LocationID")])


def unmatched_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids (NULL included) found in rides but not in zones, with
    pick-up and drop-off occurrence counts."""
    pairs = _pair_counts(_rides(spark, folder))
    n = F.col("n")
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col(PU).alias("location_id"), n.alias("pu"), F.lit(0).cast("bigint").alias("do")),
                F.struct(F.col(DO).alias("location_id"), F.lit(0).cast("bigint").alias("pu"), n.alias("do")),
            )
        ).alias("e")
    ).select("e.*")
    per_id = ends.groupBy("location_id").agg(
        F.sum("pu").cast("bigint").alias("pickups"), F.sum("do").cast("bigint").alias("dropoffs")
    )
    ids = _zones(spark, folder).select(F.col("LocationID").alias("location_id"))
    return per_id.join(ids, "location_id", "left_anti").orderBy(F.asc_nulls_first("location_id"))


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Rides between pick-up and drop-off boroughs (NULL when an id matches no zone)."""
    pairs = _pair_counts(_rides(spark, folder))
    zones = _zones(spark, folder).select("LocationID", "Borough")
    named = lookup_columns(pairs, zones, PU, "LocationID", {"Borough": "pickup_borough"})
    named = lookup_columns(named, zones, DO, "LocationID", {"Borough": "dropoff_borough"})
    return named.groupBy("pickup_borough", "dropoff_borough").agg(F.sum("n").cast("bigint").alias("trips"))


ENRICHMENT_RIDE_COLUMNS = ["VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"]


def rides_zone_enrichment(spark: SparkSession, folder: str, ride_columns: list[str] | None = None) -> DataFrame:
    """Every ride with pick-up and drop-off zone names and boroughs attached.

    Ride values are carried unchanged; ``ride_columns`` picks which (by
    default the identifying ones; pass ``RIDE_COLUMNS`` for all seventeen).
    """
    rides = _rides(spark, folder)
    zones = _zones(spark, folder).select("LocationID", "Zone", "Borough")
    out = lookup_columns(
        rides, zones, PU, "LocationID", {"Zone": "pickup_zone", "Borough": "pickup_borough"}
    )
    out = lookup_columns(
        out, zones, DO, "LocationID", {"Zone": "dropoff_zone", "Borough": "dropoff_borough"}
    )
    keep = ride_columns or ENRICHMENT_RIDE_COLUMNS
    return out.select(*keep, "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")


def top_pickup_zones_per_borough(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` zones with most pick-ups within each borough."""
    per_zone = _rides(spark, folder).groupBy(PU).agg(F.count(F.lit(1)).alias("pickups"))
    zones = _zones(spark, folder).select("LocationID", "Zone", "Borough")
    joined = per_zone.join(zones, per_zone[PU] == zones["LocationID"]).drop(PU)
    ranked = top_n_per_group(joined, ["Borough"], [F.desc("pickups"), F.asc("LocationID")], n)
    return ranked.select("Borough", F.col("rank").cast("int"), "LocationID", "Zone", "pickups")


# ---------------------------------------------------------------- demand


def pickup_hour_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rides per hour of day of pick-up, busiest first, written as one
    headerless 'hour<TAB>count' file at ``target`` (which must not exist)."""
    result = count_by_hour(_rides(spark, folder), pickup_time())
    target = target or run_dir(spark, "pickup_hour_report")
    write_delimited(result, target, sep="\t", files=1)
    return (
        spark.read.csv(target, sep="\t", schema="hour_of_day INT, total_trips BIGINT")
        .orderBy(F.desc("total_trips"), F.asc("hour_of_day"))
    )


def hourly_demand_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per pick-up borough and hour of day."""
    timed = _rides(spark, folder).select(PU, pickup_time().alias("t")).where(F.col("t").isNotNull())
    per_id = timed.groupBy(PU, F.hour("t").cast("int").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("n"))
    named = lookup_columns(per_id, _zones(spark, folder), PU, "LocationID", {"Borough": "pickup_borough"})
    return named.groupBy("pickup_borough", "hour_of_day").agg(F.sum("n").cast("bigint").alias("trips"))


def weekday_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per weekday (1 = Monday) and hour, with the mean per calendar date
    on which that weekday-hour had rides."""
    t = _rides(spark, folder).select(pickup_time().alias("t")).where(F.col("t").isNotNull())
    per_date = t.groupBy(F.to_date("t").alias("d"), F.hour("t").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_date.groupBy((F.weekday("d") + 1).cast("int").alias("day_of_week"), "hour_of_day")
        .agg(F.sum("n").cast("bigint").alias("trips"), F.count(F.lit(1)).alias("days"))
        .withColumn("avg_per_day", F.col("trips") / F.col("days"))
    )


def daily_trip_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per UTC pick-up date with the trailing seven-calendar-day mean."""
    t = _rides(spark, folder).select(pickup_time().alias("t")).where(F.col("t").isNotNull())
    per_day = t.groupBy(F.to_date("t").alias("pickup_date")).agg(F.count(F.lit(1)).alias("trips"))
    return trailing_average(per_day, "pickup_date", "trips", 7, "avg_7d").orderBy("pickup_date")


def vendor_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rides and summed total amount per vendor and pick-up date."""
    t = _rides(spark, folder).withColumn("t", pickup_time()).where(F.col("t").isNotNull())
    return t.groupBy("VendorID", F.to_date("t").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("rides"), F.sum("total_amount").alias("revenue")
    )


# ---------------------------------------------------------------- money


def fare_stats_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Ride count, mean fare, mean tip and total amount per payment type."""
    return _rides(spark, folder).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("tip_amount").alias("avg_tip"),
        F.sum("total_amount").alias("total"),
    )


def tip_rate_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Summed tips over summed fares of card rides, per pick-up borough."""
    card = filter_rows(
        _rides(spark, folder),
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull(),
    )
    per_id = card.groupBy(PU).agg(
        F.count(F.lit(1)).alias("n"), F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares")
    )
    named = lookup_columns(per_id, _zones(spark, folder), PU, "LocationID", {"Borough": "pickup_borough"})
    return named.groupBy("pickup_borough").agg(
        F.sum("n").cast("bigint").alias("rides"), (F.sum("tips") / F.sum("fares")).alias("tip_rate")
    )


# ---------------------------------------------------------------- distances


def trip_distance_stats(rides: DataFrame) -> DataFrame:
    """Count, max, min, rounded mean and rounded population deviation of positive distances."""
    return positive_value_stats(rides, "trip_distance")


def trip_distance_stats_report(
    spark: SparkSession,
    folder: str,
    jdbc_url: str | None = None,
    table: str = "trip_stat",
    properties: dict | None = None,
) -> DataFrame:
    """The distance summary row; with ``jdbc_url`` it also replaces ``table`` in that database."""
    result = trip_distance_stats(_rides(spark, folder))
    if jdbc_url:
        write_jdbc(result, jdbc_url, table, properties)
    return result


def distance_stats_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """The distance summary per vendor."""
    stats = positive_value_stats(_rides(spark, folder), "trip_distance", by=["VendorID"])
    return stats.select("VendorID", "total", "max_dist", "min_dist", "avg_dist", "std")


def approx_trip_distance_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of positive distances.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so
    the cost does not grow with skew; rank error is at most 1/accuracy.
    """
    d = _rides(spark, folder).where(F.col("trip_distance") > 0)
    q = d.agg(
        F.count(F.lit(1)).alias("n_rides"),
        F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("n_rides", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- quality and ingestion


QUALITY_CHECKS = [
    "pickup_unparsable",
    "dropoff_unparsable",
    "dropoff_before_pickup",
    "distance_null",
    "distance_zero",
    "distance_negative",
    "pickup_zone_unknown",
    "dropoff_zone_unknown",
    "total_negative",
    "repeated_row",
]


def ride_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rides failing each data-quality check, and their share of all rides.

    Identical rows are collapsed with a count first (one shuffle, which also
    yields the repeated-row check); every other check is a property of the
    row's values, so it is evaluated once per distinct row and weighted.
    """
    rides = _rides(spark, folder)
    distinct = rides.groupBy(*RIDE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    ids = _zones(spark, folder).select("LocationID")
    pu_ids = ids.select(F.col("LocationID").alias("_pu_hit"))
    do_ids = ids.select(F.col("LocationID").alias("_do_hit"))
    flagged = distinct.join(pu_ids, distinct[PU] == pu_ids["_pu_hit"], "left").join(
        do_ids, distinct[DO] == do_ids["_do_hit"], "left"
    )
    pt, dt = pickup_time(), dropoff_time()
    dist = F.col("trip_distance")
    tests = {
        "pickup_unparsable": pt.isNull(),
        "dropoff_unparsable": dt.isNull(),
        "dropoff_before_pickup": pt.isNotNull() & dt.isNotNull() & (dt < pt),
        "distance_null": dist.isNull(),
        "distance_zero": dist == 0,
        "distance_negative": dist < 0,
        "pickup_zone_unknown": F.col("_pu_hit").isNull(),
        "dropoff_zone_unknown": F.col("_do_hit").isNull(),
        "total_negative": F.col("total_amount") < 0,
    }
    n = F.col("n")
    sums = [F.sum(F.when(test, n).otherwise(0)).cast("bigint").alias(name) for name, test in tests.items()]
    sums.append(F.sum(n - 1).cast("bigint").alias("repeated_row"))
    sums.append(F.sum(n).cast("bigint").alias("_all"))
    totals = flagged.agg(*sums)
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("rides")) for c in QUALITY_CHECKS])
    )
    return totals.select(rows.alias("r"), "_all").select(
        "r.check_name", "r.rides", F.try_divide(F.col("r.rides").cast("double"), F.col("_all")).alias("share")
    )


def rides_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct ride row once (all seventeen columns, NULL equal to NULL)."""
    return _rides(spark, folder).select(*RIDE_COLUMNS).distinct()


VALID_RIDE_SCHEMA = T.StructType(
    [T.StructField("VendorID", T.IntegerType()), T.StructField("pickup_time", T.TimestampType()),
     T.StructField("dropoff_time", T.TimestampType())]
    + [f for f in RIDES_SCHEMA.fields if f.name not in ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime")]
    + [T.StructField("pickup_month", T.StringType())]
)


def validate_rides(rides: DataFrame) -> DataFrame:
    """Raw rides with typed times, their ``pickup_month`` ('yyyy-MM') and an ``outcome``.

    The outcome is ``valid`` for rows with both times and a drop-off not before
    the pick-up, else the reason against the row. Valid rows lose their two time
    texts; others keep them.
    """
    typed = conform_schema(rides, RIDES_SCHEMA)
    pt, dt = pickup_time(), dropoff_time()
    outcome = (
        F.when(pt.isNull(), F.lit("pickup_unparsable"))
        .when(dt.isNull(), F.lit("dropoff_unparsable"))
        .when(dt < pt, F.lit("dropoff_before_pickup"))
        .otherwise(F.lit("valid"))
    )
    timed = typed.withColumn("pickup_time", pt).withColumn("dropoff_time", dt).withColumn("outcome", outcome)
    bad = F.col("outcome") != "valid"
    texts = {c: F.when(bad, F.col(c)) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")}
    return timed.withColumns(texts | {"pickup_month": month_text("pickup_time")})


def rides_ingest_validated(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Type raw rides and store them below ``target`` in one pass, by outcome and pick-up month.

    Valid rides are in ``outcome=valid``; the others are set aside in folders named
    for the reason, with their time texts. Reruns replace the partitions they
    write. Returns the stored valid rows."""
    target = target or run_dir(spark, "rides_ingest")
    write_partitioned(validate_rides(_rides(spark, folder)), target, "outcome", "pickup_month")
    return read_parquet_or_empty(spark, f"{target}/outcome=valid", VALID_RIDE_SCHEMA)


SAMPLE_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
    "trip_distance", "total_amount",
]


def ride_sample_by_month(
    spark: SparkSession, folder: str, fraction: float = 0.01, seed: int | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Bernoulli sample of rides (each row kept independently) for review, with the pick-up month."""
    sample = _rides(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.select(*(columns or SAMPLE_COLUMNS), month_text(pickup_time()).alias("pickup_month"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Plain SQL over the tables registered as views under their own names; the
# test suite runs each statement on DuckDB and compares it with the job.

_RIDE_PICKUP = (
    "CASE WHEN regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END"
)
_RIDE_DROPOFF = _RIDE_PICKUP.replace("tpep_pickup_datetime", "tpep_dropoff_datetime")

BOROUGH_POPULARITY_SQL = """
SELECT z.Borough, count(*)::BIGINT AS count
FROM rides r LEFT JOIN zones z ON z.LocationID = r.PULocationID OR z.LocationID = r.DOLocationID
GROUP BY z.Borough
"""

ZONE_POPULARITY_SQL = """
SELECT z.LocationID, z.Zone, z.Borough, count(*)::BIGINT AS count
FROM rides r LEFT JOIN zones z ON z.LocationID = r.PULocationID OR z.LocationID = r.DOLocationID
GROUP BY z.LocationID, z.Zone, z.Borough
"""

UNMATCHED_ZONE_IDS_SQL = """
WITH ends AS (
  SELECT PULocationID AS location_id, 1 AS pu, 0 AS dn FROM rides
  UNION ALL SELECT DOLocationID, 0, 1 FROM rides)
SELECT location_id, sum(pu)::BIGINT AS pickups, sum(dn)::BIGINT AS dropoffs
FROM ends WHERE location_id IS NULL OR location_id NOT IN (SELECT LocationID FROM zones)
GROUP BY location_id
"""

ZONE_PAIR_FLOWS_SQL = """
SELECT pz.Borough AS pickup_borough, dz.Borough AS dropoff_borough, count(*)::BIGINT AS trips
FROM rides r LEFT JOIN zones pz ON pz.LocationID = r.PULocationID
LEFT JOIN zones dz ON dz.LocationID = r.DOLocationID
GROUP BY 1, 2
"""

RIDES_ZONE_ENRICHMENT_SQL = """
SELECT r.VendorID, r.tpep_pickup_datetime, r.PULocationID, r.DOLocationID, r.total_amount,
       pz.Zone AS pickup_zone, pz.Borough AS pickup_borough, dz.Zone AS dropoff_zone, dz.Borough AS dropoff_borough
FROM rides r LEFT JOIN zones pz ON pz.LocationID = r.PULocationID
LEFT JOIN zones dz ON dz.LocationID = r.DOLocationID
"""

TOP_PICKUP_ZONES_PER_BOROUGH_SQL = """
WITH c AS (
  SELECT z.Borough, z.LocationID, z.Zone, count(*)::BIGINT AS pickups
  FROM rides r JOIN zones z ON z.LocationID = r.PULocationID GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY Borough ORDER BY pickups DESC, LocationID) AS rank FROM c)
SELECT Borough, rank::INTEGER AS rank, LocationID, Zone, pickups FROM k WHERE rank <= 5
"""

PICKUP_HOUR_REPORT_SQL = f"""
SELECT hour(t)::INTEGER AS hour_of_day, count(*)::BIGINT AS total_trips
FROM (SELECT {_RIDE_PICKUP} AS t FROM rides) WHERE t IS NOT NULL GROUP BY 1
"""

HOURLY_DEMAND_BY_BOROUGH_SQL = f"""
SELECT z.Borough AS pickup_borough, hour(t)::INTEGER AS hour_of_day, count(*)::BIGINT AS trips
FROM (SELECT {_RIDE_PICKUP} AS t, PULocationID FROM rides) r
LEFT JOIN zones z ON z.LocationID = r.PULocationID
WHERE t IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH t AS (SELECT {_RIDE_PICKUP} AS t FROM rides),
d AS (SELECT isodow(t)::INTEGER AS day_of_week, hour(t)::INTEGER AS hour_of_day, t::DATE AS d FROM t WHERE t IS NOT NULL)
SELECT day_of_week, hour_of_day, count(*)::BIGINT AS trips, count(DISTINCT d)::BIGINT AS days,
       count(*) / count(DISTINCT d) AS avg_per_day
FROM d GROUP BY 1, 2
"""

DAILY_TRIP_MOVING_AVERAGE_SQL = f"""
WITH d AS (SELECT ({_RIDE_PICKUP})::DATE AS pickup_date FROM rides),
c AS (SELECT pickup_date, count(*)::BIGINT AS trips FROM d WHERE pickup_date IS NOT NULL GROUP BY 1)
SELECT a.pickup_date, a.trips,
       (SELECT sum(b.trips) FROM c b WHERE b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date) / 7.0 AS avg_7d
FROM c a
"""

VENDOR_DAILY_REVENUE_SQL = f"""
SELECT VendorID, t::DATE AS pickup_date, count(*)::BIGINT AS rides, sum(total_amount) AS revenue
FROM (SELECT *, {_RIDE_PICKUP} AS t FROM rides) WHERE t IS NOT NULL GROUP BY 1, 2
"""

FARE_STATS_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, count(*)::BIGINT AS rides, avg(fare_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       sum(total_amount) AS total
FROM rides GROUP BY 1
"""

TIP_RATE_BY_BOROUGH_SQL = """
SELECT z.Borough AS pickup_borough, count(*)::BIGINT AS rides, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM rides r LEFT JOIN zones z ON z.LocationID = r.PULocationID
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY 1
"""

TRIP_DISTANCE_STATS_SQL = """
SELECT count(trip_distance)::BIGINT AS total, max(trip_distance) AS max_dist, min(trip_distance) AS min_dist,
       round(avg(trip_distance), 0) AS avg_dist, round(stddev_pop(trip_distance), 2) AS std
FROM rides WHERE trip_distance > 0
"""

DISTANCE_STATS_BY_VENDOR_SQL = """
SELECT VendorID, count(*)::BIGINT AS total, max(trip_distance) AS max_dist, min(trip_distance) AS min_dist,
       round(avg(trip_distance), 0) AS avg_dist, round(stddev_pop(trip_distance), 2) AS std
FROM rides WHERE trip_distance > 0 GROUP BY 1
"""

RIDE_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT *, {_RIDE_PICKUP} AS pt, {_RIDE_DROPOFF} AS dt FROM rides),
n AS (SELECT count(*) AS n FROM rides),
c AS (
  SELECT 'pickup_unparsable' AS check_name, count(*) FILTER (WHERE pt IS NULL) AS rides FROM r
  UNION ALL SELECT 'dropoff_unparsable', count(*) FILTER (WHERE dt IS NULL) FROM r
  UNION ALL SELECT 'dropoff_before_pickup', count(*) FILTER (WHERE dt < pt) FROM r
  UNION ALL SELECT 'distance_null', count(*) FILTER (WHERE trip_distance IS NULL) FROM r
  UNION ALL SELECT 'distance_zero', count(*) FILTER (WHERE trip_distance = 0) FROM r
  UNION ALL SELECT 'distance_negative', count(*) FILTER (WHERE trip_distance < 0) FROM r
  UNION ALL SELECT 'pickup_zone_unknown',
    count(*) FILTER (WHERE PULocationID IS NULL OR PULocationID NOT IN (SELECT LocationID FROM zones)) FROM r
  UNION ALL SELECT 'dropoff_zone_unknown',
    count(*) FILTER (WHERE DOLocationID IS NULL OR DOLocationID NOT IN (SELECT LocationID FROM zones)) FROM r
  UNION ALL SELECT 'total_negative', count(*) FILTER (WHERE total_amount < 0) FROM r
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM rides) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rides)))
SELECT check_name, rides::BIGINT AS rides, rides / (SELECT n FROM n) AS share FROM c
"""

RIDES_DEDUP_SQL = "SELECT DISTINCT * FROM rides"

RIDES_INGEST_VALIDATED_SQL = f"""
WITH r AS (SELECT *, {_RIDE_PICKUP} AS pickup_time, {_RIDE_DROPOFF} AS dropoff_time FROM rides)
SELECT VendorID, pickup_time, dropoff_time, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, strftime(pickup_time, '%Y-%m') AS pickup_month
FROM r WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL AND dropoff_time >= pickup_time
"""
