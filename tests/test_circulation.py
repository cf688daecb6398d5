"""Cab circulation and ride pooling against direct computations."""

import datetime as dt

import numpy as np

from farebox.ml import fares
from farebox.plans import circulation
from farebox.sources.tables import read_table
from tests.conftest import duck


def exact_shares(places, counts):
    at = {p: i for i, p in enumerate(places)}
    moves = np.zeros((len(places), len(places)))
    for origin, target, n in counts:
        moves[at[origin], at[target]] += n
    starts = moves.sum(axis=1, keepdims=True)
    step = np.where(starts > 0, 0.85 * moves / np.maximum(starts, 1) + 0.15 / len(places), 1 / len(places))
    system = np.vstack([step.T - np.eye(len(places)), np.ones(len(places))])
    return dict(zip(places, np.linalg.lstsq(system, np.r_[np.zeros(len(places)), 1.0], rcond=None)[0]))


def test_scores_are_the_fixed_shares(spark, folder):
    con = duck(folder)
    places = [r[0] for r in con.execute("SELECT LocationID FROM zones WHERE Borough <> 'Unknown'").fetchall()]
    counts = con.execute("SELECT PULocationID, DOLocationID, count(*) FROM rides GROUP BY ALL").fetchall()
    counts = [c for c in counts if c[0] in places and c[1] in places]
    expected = exact_shares(places, counts)
    got = {r.LocationID: r for r in circulation.zone_cab_circulation(spark, folder).collect()}
    assert set(got) == set(places)
    assert all(abs(got[p].score / expected[p] - 1) < 1e-4 for p in places)
    assert sum(r.pickups for r in got.values()) == sum(r.dropoffs for r in got.values()) == sum(c[2] for c in counts)


def test_slowly_settling_moves_and_places_without_any(spark):
    # Two places that only send cabs to each other settle as slowly as any can.
    moves = spark.createDataFrame([(1, 2, 5), (2, 1, 1), (3, 1, 2)], "origin INT, target INT, n BIGINT")
    places = spark.createDataFrame([(p,) for p in (1, 2, 3, 4)], "place INT")
    got = {r.place: r.score for r in circulation.long_run_shares(moves, places).collect()}
    expected = exact_shares([1, 2, 3, 4], [(1, 2, 5), (2, 1, 1), (3, 1, 2)])
    assert all(abs(got[p] / expected[p] - 1) < 1e-4 for p in expected)
    assert circulation.long_run_shares(moves, places.where("false")).count() == 0


def test_pooling_at_slice_edges(spark):
    times = [0, 600, 1201, 86_399, 86_999, 87_600, 172_799, 172_800, 300_000]
    starts = spark.createDataFrame([(1, 2, t, 1) for t in times], "PULocationID INT, DOLocationID INT, second BIGINT, rides BIGINT")
    got = {r.second: r.poolable for r in circulation.mark_poolable(starts).collect()}
    assert got == {t: any(u != t and abs(u - t) <= 600 for u in times) for t in times}


def test_expected_fares_follow_past_trips(spark, folder, tmp_path):
    target = str(tmp_path / "model")
    for _ in range(2):  # the second run replaces the model
        rows = fares.fleet_fare_check(spark, folder, model_target=target).collect()
    trips = fares.measured_trips(read_table(spark, folder, "fleet_trips")).collect()
    later = {t.unique_key: t for t in trips if t.start >= dt.datetime(2022, 1, 1)}
    past = [t.fare for t in trips if t.unique_key not in later]
    assert {r.unique_key for r in rows} == set(later) and len(rows) == len(later)
    assert all(r.expected_fare is not None for r in rows)
    flat = np.mean([abs(t.fare - np.mean(past)) for t in later.values()])
    assert np.mean([abs(r.fare - r.expected_fare) for r in rows]) < 0.4 * flat
    assert {r.expected_fare for r in fares.fleet_fare_check(spark, folder, since="1999-01-01").collect()} == {0.0}
