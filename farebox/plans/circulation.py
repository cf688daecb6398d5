"""Where cabs go and which rides overlap: inputs to placing ranks and pooling rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.parsing import strict_time
from farebox.session import ensure_utc, shared_dir
from farebox.sources.tables import read_table

PU, DO = "PULocationID", "DOLocationID"


def _places(zones: DataFrame) -> DataFrame:
    return zones.where("Borough <> 'Unknown'")


def _between_places(counts: DataFrame, places: DataFrame) -> DataFrame:
    """Rows of ``counts`` whose two location ids are both places."""
    ids = places.select("LocationID")
    return counts.join(ids, counts[PU] == ids["LocationID"], "left_semi").join(ids, counts[DO] == ids["LocationID"], "left_semi")


def long_run_shares(moves: DataFrame, places: DataFrame, follow: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(place, score)``: the share of moves that end at each place in the long run.

    ``moves`` holds (origin, target, n) with positive counts, ``places`` one row
    per place. A cab follows a move out of its place with probability
    ``follow``; otherwise, and where none starts, it goes anywhere. Each round
    of moves brings the shares nearer to the fixed ones by the factor
    ``follow`` at least, so the last change bounds what is left: rounds end
    when every score is exact to the relative ``tolerance``.
    """
    n = places.count()
    if n == 0:
        return places.select("place", F.lit(0.0).alias("score"))
    shadow = F.lit(0.0).alias("share")
    shares = F.col("n") / F.sum("n").over(Window.partitionBy("origin"))
    links = moves.select("origin", "target", shares.alias("share"), F.lit(False).alias("own")).unionAll(
        places.select(F.col("place").alias("origin"), F.col("place").alias("target"), shadow, F.lit(True).alias("own"))
    ).checkpoint()
    scores = places.select("place", F.lit(1.0 / n).alias("score"))
    enough = tolerance * (1 - follow) / n * (1 - follow) / follow
    change = 1.0
    while change > enough:
        for _ in range(4):
            arrived = links.join(scores, F.col("origin") == F.col("place")).groupBy(F.col("target").alias("place")).agg(
                (F.sum(F.col("share") * F.col("score")) * follow).alias("followed"),
                F.max(F.when(F.col("own"), F.col("score"))).alias("before"),
            )
            # One row per place by now; what no move carried is spread evenly.
            spread = (1 - F.sum("followed").over(Window.partitionBy())) / n
            scores = arrived.select("place", (F.col("followed") + spread).alias("score"), "before")
        scores = scores.checkpoint()
        change = scores.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0]
        scores = scores.select("place", "score")
    return scores


def zone_cab_circulation(spark: SparkSession, folder: str) -> DataFrame:
    """Pick-ups, drop-offs and the long-run share of cab moves that end there, for every zone of a known borough."""
    shared_dir(spark)
    places = _places(read_table(spark, folder, "zones"))
    flows = read_table(spark, folder, "rides").groupBy(PU, DO).agg(F.count("*").alias("n"))
    flows = _between_places(flows, places).checkpoint()
    moves = flows.select(F.col(PU).alias("origin"), F.col(DO).alias("target"), "n")
    scores = long_run_shares(moves, places.select(F.col("LocationID").alias("place")))
    starts = flows.groupBy(F.col(PU).alias("place")).agg(F.sum("n").alias("pickups"))
    ends = flows.groupBy(F.col(DO).alias("place")).agg(F.sum("n").alias("dropoffs"))
    known = places.select(F.col("LocationID").alias("place"), "Borough", "Zone")
    none = F.lit(0).cast("bigint")
    return known.join(scores, "place").join(starts, "place", "left").join(ends, "place", "left").select(
        F.col("place").alias("LocationID"), "Borough", "Zone",
        F.coalesce("pickups", none).alias("pickups"), F.coalesce("dropoffs", none).alias("dropoffs"), "score",
    )


def mark_poolable(starts: DataFrame, seconds: int = 600, slice_seconds: int = 86_400) -> DataFrame:
    """Add ``poolable`` to (pick-up id, drop-off id, second, rides): another ride within ``seconds``.

    A pair of zones is cut into slices of time, so a busy pair is spread over
    many tasks; starts near a slice's edge are shown to the next slice as well.
    """
    own = F.floor(F.col("second") / slice_seconds)
    seen_by = [F.floor((F.col("second") + d) / slice_seconds) for d in (-seconds, seconds)]
    sliced = starts.select("*", own.alias("_own"), F.explode(F.array_distinct(F.array(own, *seen_by))).alias("_slice"))
    in_slice = Window.partitionBy(PU, DO, "_slice").orderBy("second")
    near = [
        F.col("second") - F.lag("second").over(in_slice) <= seconds,
        F.lead("second").over(in_slice) - F.col("second") <= seconds,
    ]
    close = (F.col("rides") > 1) | F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))
    return sliced.withColumn("poolable", close).where("_own = _slice").drop("_own", "_slice")


def ride_pooling_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Rides per pick-up zone, and those that start within ten minutes of another ride between the same zones."""
    ensure_utc(spark)
    zones = _places(read_table(spark, folder, "zones"))
    second = F.unix_timestamp(strict_time("tpep_pickup_datetime"))
    starts = (
        read_table(spark, folder, "rides").distinct().select(PU, DO, second.alias("second")).where("second IS NOT NULL")
        .groupBy(PU, DO, "second").agg(F.count("*").alias("rides"))
    )
    marked = mark_poolable(_between_places(starts, zones))
    sums = marked.groupBy(PU).agg(
        F.sum("rides").alias("rides"), F.sum(F.when(F.col("poolable"), F.col("rides")).otherwise(0)).alias("poolable")
    )
    return sums.join(zones, sums[PU] == zones["LocationID"]).select(
        PU, "Borough", "Zone", "rides", "poolable", (F.col("poolable") / F.col("rides")).alias("poolable_share")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

RIDE_POOLING_POTENTIAL_SQL = """
WITH r AS (
  SELECT PULocationID AS pu, DOLocationID AS d, tpep_pickup_datetime::TIMESTAMP AS t FROM (SELECT DISTINCT * FROM rides)
  WHERE regexp_full_match(tpep_pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND PULocationID IN (SELECT LocationID FROM zones WHERE Borough <> 'Unknown')
    AND DOLocationID IN (SELECT LocationID FROM zones WHERE Borough <> 'Unknown')),
n AS (SELECT pu, count(*) OVER (PARTITION BY pu, d ORDER BY t
                                RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 10 MINUTE FOLLOWING) AS near FROM r)
SELECT pu AS PULocationID, Borough, Zone, count(*)::BIGINT AS rides, count_if(near > 1)::BIGINT AS poolable,
       count_if(near > 1) / count(*) AS poolable_share
FROM n JOIN zones ON pu = LocationID GROUP BY 1, 2, 3
"""
