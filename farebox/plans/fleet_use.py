"""How well a fleet is used: cabs busy at once, and miles driven empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.parsing import fleet_time, month_text
from farebox.session import ensure_utc
from farebox.sources.tables import read_table

EARTH_RADIUS_MILES = 3958.8
SLICE_SECONDS = 6 * 3600


def timed_trips(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Fleet trips once per unique_key, with ``start`` and ``end`` times and ``columns``; trips without a start are left out."""
    ensure_utc(spark)
    trips = read_table(spark, folder, "fleet_trips").select(
        "unique_key", "taxi_id", "company", *columns,
        fleet_time("trip_start_timestamp").alias("start"), fleet_time("trip_end_timestamp").alias("end"),
    )
    return trips.where("start IS NOT NULL").dropDuplicates(["unique_key"])


def busy_changes(trips: DataFrame) -> DataFrame:
    """``company, month_start, at, change, new_cab``: when a cab becomes busy (1) or free (-1) in a month.

    Trips of a cab that overlap or touch are one busy spell, and spells are cut
    where a month ends, so months can be worked on apart. ``new_cab`` is 1 at a
    cab's first spell of the month.
    """
    in_months = F.sequence(F.date_trunc("month", "start"), F.date_trunc("month", F.col("end") - F.expr("INTERVAL 1 MICROSECOND")), F.expr("INTERVAL 1 MONTH"))
    parts = trips.select("company", "taxi_id", "start", "end", F.explode(in_months).alias("month_start"))
    next_month = F.col("month_start") + F.expr("INTERVAL 1 MONTH")
    keys = ["company", "month_start", "taxi_id"]
    spans = parts.select(*keys, F.greatest("start", "month_start").alias("begin"), F.least("end", next_month).alias("until"))
    # Of trips that begin at once, in any order, one at most opens a spell, and the sum below gives all of them its number.
    in_order = Window.partitionBy(*keys).orderBy("begin")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", (reached.isNull() | (F.col("begin") > reached)).cast("int"))
    numbered = opened.withColumn("spell", F.sum("opens").over(in_order))
    spells = numbered.groupBy(*keys, "spell").agg(F.min("begin").alias("begin"), F.max("until").alias("until"))
    first = (F.col("spell") == 1).cast("int")
    change = lambda at, by, new: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"), new.alias("new_cab"))
    both = F.array(change("begin", 1, first), change("until", -1, F.lit(0)))
    return spells.select("company", "month_start", F.inline(both))


def company_peak_cabs(spark: SparkSession, folder: str) -> DataFrame:
    """Per company and month, the most cabs busy at one moment, the first such moment, and all cabs that drove."""
    trips = timed_trips(spark, folder, []).where(F.col("end") > F.col("start"))
    # One row per moment is left before anything is ordered.
    moments = busy_changes(trips).groupBy("company", "month_start", "at").agg(F.sum("change").alias("change"), F.sum("new_cab").alias("new_cabs"))
    busy = F.sum("change").over(Window.partitionBy("company", "month_start").orderBy("at"))
    peak = F.max(F.struct(F.col("busy"), (-F.unix_micros("at")).alias("early"))).alias("peak")
    months = moments.withColumn("busy", busy).groupBy("company", "month_start").agg(peak, F.sum("new_cabs").alias("cabs"))
    return months.select(
        "company", month_text("month_start").alias("month"), F.col("peak.busy").alias("peak_cabs"),
        F.timestamp_micros(-F.col("peak.early")).alias("peak_at"), "cabs",
    )


def great_circle_miles(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on the sphere between two points in degrees; NULL if any coordinate is."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c.cast("double")) for c in (lat_a, lon_a, lat_b, lon_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))  # rounding may exceed 1


def with_previous_dropoff(trips: DataFrame) -> DataFrame:
    """Add ``previous``, the drop-off point of the cab's trip before; NULL for its first. Trips without a cab are left out.

    A cab's trips are ordered within slices of time, and only the first and last
    trip of each slice are ordered over all its time, so a cab with very many
    trips is spread over tasks.
    """
    point = F.struct(F.col("dropoff_latitude").alias("lat"), F.col("dropoff_longitude").alias("lon"))
    order = ["start", "open_end", "end", "unique_key"]
    sliced = trips.where("taxi_id IS NOT NULL AND start IS NOT NULL").withColumn("open_end", F.col("end").isNull())
    sliced = sliced.withColumn("slice", F.floor(F.unix_seconds("start") / SLICE_SECONDS))
    in_slice = Window.partitionBy("taxi_id", "slice").orderBy(*order)
    local = sliced.withColumn("place", F.row_number().over(in_slice)).withColumn("local", F.lag(point).over(in_slice))
    followed = local.withColumn("followed", F.lead(F.lit(True), 1, False).over(in_slice))
    # The slice of a trip between two others, NULL for the first and last trips: these form one group per cab.
    grouped = followed.withColumn("inside", F.when((F.col("place") > 1) & F.col("followed"), F.col("slice")))
    across = Window.partitionBy("taxi_id", "inside").orderBy("slice", "place")
    return grouped.withColumn("previous", F.when(F.col("place") == 1, F.lag(point).over(across)).otherwise(F.col("local")))


def fleet_empty_miles(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: trips, paid miles, and the miles its cabs drove empty to the next pick-up.

    An empty run goes straight from a drop-off to the cab's next pick-up and
    belongs to the company of the next trip; runs from or to an unknown place are
    counted apart.
    """
    points = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    trips = with_previous_dropoff(timed_trips(spark, folder, ["trip_miles", *points]))
    run = great_circle_miles(F.col("previous.lat"), F.col("previous.lon"), F.col("pickup_latitude"), F.col("pickup_longitude"))
    return trips.withColumn("run", run).groupBy("company").agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum(F.col("trip_miles").cast("double")), F.lit(0.0)).alias("paid_miles"),
        F.coalesce(F.sum("run"), F.lit(0.0)).alias("empty_miles"),
        F.count_if(F.col("previous").isNotNull() & F.col("run").isNull()).alias("unknown_runs"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)


def _time(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC') "
        f"THEN try_strptime({column}, '%Y-%m-%d %H:%M:%S UTC') END"
    )


COMPANY_PEAK_CABS_SQL = f"""
WITH t AS (SELECT DISTINCT unique_key, taxi_id, company, {_time('trip_start_timestamp')} AS s, {_time('trip_end_timestamp')} AS e
           FROM fleet_trips),
m AS (SELECT *, unnest(generate_series(date_trunc('month', s)::TIMESTAMP, e - INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH)) AS ms
      FROM t WHERE e > s),
p AS (SELECT company, taxi_id, ms, greatest(s, ms) AS f, least(e, ms + INTERVAL 1 MONTH) AS u FROM m),
c AS (SELECT a.company, a.ms, a.f AS moment, count(DISTINCT b.taxi_id) AS busy
      FROM (SELECT DISTINCT company, ms, f FROM p) a
      JOIN p b ON a.company IS NOT DISTINCT FROM b.company AND a.ms = b.ms AND b.f <= a.f AND b.u > a.f GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY company, ms ORDER BY busy DESC, moment) AS rn FROM c),
n AS (SELECT company, ms, count(DISTINCT taxi_id)::BIGINT AS cabs FROM p GROUP BY 1, 2)
SELECT k.company, strftime(k.ms, '%Y-%m') AS month, busy::BIGINT AS peak_cabs, moment AS peak_at, cabs
FROM k JOIN n ON k.company IS NOT DISTINCT FROM n.company AND k.ms = n.ms WHERE rn = 1
"""

FLEET_EMPTY_MILES_SQL = f"""
WITH t AS (SELECT DISTINCT unique_key, taxi_id, company, trip_miles, {_time('trip_start_timestamp')} AS s,
                  {_time('trip_end_timestamp')} AS e, pickup_latitude::DOUBLE AS plat, pickup_longitude::DOUBLE AS plon,
                  dropoff_latitude::DOUBLE AS dlat, dropoff_longitude::DOUBLE AS dlon FROM fleet_trips),
r AS (SELECT *, lag(dlat) OVER w AS lat, lag(dlon) OVER w AS lon, row_number() OVER w AS n FROM t WHERE s IS NOT NULL
      WINDOW w AS (PARTITION BY taxi_id ORDER BY s, e NULLS LAST, unique_key)),
d AS (SELECT *, 2 * {EARTH_RADIUS_MILES} * asin(sqrt(sin(radians(plat - lat) / 2) ** 2
                + cos(radians(lat)) * cos(radians(plat)) * sin(radians(plon - lon) / 2) ** 2)) AS run FROM r)
SELECT company, count(*)::BIGINT AS trips, coalesce(sum(trip_miles::DOUBLE), 0) AS paid_miles, coalesce(sum(run), 0) AS empty_miles,
       count(*) FILTER (n > 1 AND run IS NULL)::BIGINT AS unknown_runs FROM d GROUP BY 1
"""
