"""Forecasts, shifts, journey times, refunds and weather estimates against plain
Python, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from tests import rows
from tripcast.operators import demand, gaps, journeys, refunds
from tripcast.operators.trips import clean_trips

BASE = rows.BASE_PICKUP


def _ride(start, end, minutes: float, **other) -> dict:
    return rows.trip(PULocationID=start, DOLocationID=end, tpep_dropoff_datetime=BASE + dt.timedelta(minutes=minutes), **other)


def test_journey_times_equal_every_chain_tried(spark):
    rng = np.random.default_rng(5)
    rides = [(int(a), int(b), int(m)) for a, b, m in zip(rng.integers(1, 12, 90), rng.integers(1, 12, 90), rng.integers(2, 90, 90))]
    # A long line of zones, and unknown places that would shorten it.
    rides += [(z, z + 1, 1) for z in range(20, 32) for _ in range(2)] + [(20, 264, 1), (264, 32, 1), (20, None, 1)] * 2
    got = {(r.from_location_id, r.to_location_id): (round(r.minutes, 6), r.direct, r.trips) for r in journeys.expected_journey_times(clean_trips(rows.trips(spark, [_ride(*r) for r in rides])), 2).collect()}

    durations: dict = {}
    for a, b, minutes in rides:
        if None not in (a, b) and a != b and 264 not in (a, b):
            durations.setdefault((a, b), []).append(minutes)
    direct = {pair: float(np.median(m)) for pair, m in durations.items() if len(m) >= 2}
    zones = sorted({z for pair in direct for z in pair})
    best = dict(direct)
    for via in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), np.inf), best[a, via] + best[via, b])
    assert got == {pair: (round(direct.get(pair, m), 6), pair in direct, len(durations.get(pair, []))) for pair, m in best.items()}
    assert got[20, 32] == (12.0, False, 0)


@pytest.mark.parametrize("seed", range(6))
def test_runs_cost_no_more_than_any_other_cut(seed):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.poisson(level, 7) for level in rng.integers(0, 12, 3)]).astype(float)
    penalty = 3 * np.mean((x[7:] - x[:-7]) ** 2) / 2 * np.log(len(x))
    found = []
    for cuts in (c for n in range(len(x) // 4) for c in combinations(range(4, len(x) - 3), n)):
        edges = [0, *cuts, len(x)]
        if min(np.diff(edges)) >= 4:
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + penalty for a, b in zip(edges, edges[1:]))
            found.append((round(cost, 8), len(edges), edges[:-1]))
    assert demand.best_runs(x, min_days=4) == min(found)[2]


def test_steady_demand_is_one_run_and_a_jump_makes_two(spark):
    first = dt.date(2025, 1, 1)
    taken = [rows.trip(PULocationID=zone, tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(minutes=9)) for day in range(90) for zone, n in ((1, 1), (2, 1 if day < 40 else 3), (None, 1)) for at in [dt.datetime(2025, 1, 1, 8) + dt.timedelta(day)] * n]
    taken.append(rows.trip(PULocationID=3, tpep_pickup_datetime=dt.datetime(2002, 1, 1), tpep_dropoff_datetime=dt.datetime(2002, 1, 1, 1)))
    got = demand.demand_change_points(clean_trips(rows.trips(spark, taken)), first, first + dt.timedelta(89)).collect()
    assert sorted(map(tuple, got)) == [
        (1, first, dt.date(2025, 3, 31), 1.0, None),
        (2, first, dt.date(2025, 2, 9), 1.0, None),
        (2, dt.date(2025, 2, 10), dt.date(2025, 3, 31), 3.0, 3.0),
    ]


def test_forecast_learns_only_from_earlier_trips(spark):
    start, rng = dt.date(2025, 3, 3), np.random.default_rng(2)
    begin = dt.datetime(2025, 3, 3)

    def ride(zone, hours: float) -> dict:
        at = begin + dt.timedelta(hours=hours)
        return rows.trip(PULocationID=zone, tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(minutes=5))

    # Zone 3 had trips only long ago, zone 4 has none before the week.
    earlier = [ride([1, 2, 2, None][int(rng.integers(4))], -float(rng.integers(1, 8 * 168))) for _ in range(400)] + [ride(3, -5000), ride(1, -0.0001)]
    later = [ride(1, 0), ride(1, 0.5), ride(2, 167.99), ride(4, 3), ride(1, 168)]
    with_later, without = (
        {(r.pu_location_id, r.hour_start): (r.predicted_trips, r.actual_trips) for r in demand.zone_demand_forecast(clean_trips(rows.trips(spark, trips)), start).collect()}
        for trips in (earlier + later, earlier)
    )
    assert len(with_later) == 3 * 168 and {zone for zone, _ in with_later} == {1, 2, 3}
    assert {k: p for k, (p, _) in with_later.items()} == {k: p for k, (p, _) in without.items()}
    assert {k: n for k, (_, n) in with_later.items() if n} == {(1, begin): 2, (2, begin + dt.timedelta(hours=167)): 1}
    assert all(p >= 0 for p, _ in with_later.values()) and all(p == 0 for (zone, _), (p, _) in with_later.items() if zone == 3)
    in_zone_1 = sum(p for (zone, _), (p, _) in with_later.items() if zone == 1)
    assert in_zone_1 == pytest.approx(sum(t["PULocationID"] == 1 for t in earlier) / 8, rel=0.1)


def test_each_refund_cancels_one_trip_of_the_earliest_period(spark):
    back = {"fare_amount": -10.0, "total_amount": -16.0}
    raw = rows.trips(
        spark,
        [rows.trip(source_period=p) for p in ("2025-01", "2025-02", "2025-02", "2025-03")]
        + [rows.trip(**back, source_period=p) for p in ("2025-01", "2025-03")]
        # Nothing to cancel: another amount, no zone, and more refunds than trips.
        + [rows.trip(**{**back, "total_amount": -15.99}), rows.trip(**back, PULocationID=None), rows.trip(PULocationID=None)]
        + [rows.trip(PULocationID=5, source_period="2025-02")]
        + [rows.trip(**back, PULocationID=5, source_period=p) for p in ("2025-04", "2025-03", "2025-04")]
        + [rows.trip(total_amount=None, source_period="2025-05")],
    )
    got = {r[0]: tuple(r[1:]) for r in refunds.revenue_after_refunds(refunds.matched_refunds(raw), raw).collect()}
    assert got == {
        "2025-01": (2, 32.0, 1, 16.0, 16.0, 2),
        "2025-02": (3, 48.0, 2, 32.0, 16.0, 0),
        "2025-03": (1, 16.0, 0, 0.0, 16.0, 0),
        "2025-04": (0, 0.0, 0, 0.0, 0.0, 2),
        "2025-05": (1, 0.0, 0, 0.0, 0.0, 0),
    }


def _snapshots(spark, series: dict[int, float | None]):
    made = [rows.snapshot(source_file=f"f{hour}", dt=hour * 3600 + 60, main={**rows.snapshot()["main"], "temp": t}) for hour, t in series.items()]
    return rows.snapshots(spark, made + made[:5])


def test_hidden_temperatures_lie_in_the_range(spark):
    rng = np.random.default_rng(3)
    true = {480_000 + h: float(12 + 5 * np.sin(h * np.pi / 12) + 4 * np.sin(h / 300) + rng.normal(0, 1.0)) for h in range(2600)}
    hidden = set(rng.choice(list(true), 300, replace=False).tolist()) - {480_000, 482_599}
    seen = {h: t for h, t in true.items() if h not in hidden}
    got = {int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600: r for r in gaps.weather_gap_estimates(_snapshots(spark, seen)).collect()}
    assert set(got) == hidden
    assert 0.8 <= np.mean([got[h].low <= true[h] <= got[h].high for h in hidden]) <= 0.97
    nearest = [seen[min(seen, key=lambda s: (abs(s - h), s))] - true[h] for h in hidden]
    assert np.mean([abs(got[h].temperature - true[h]) for h in hidden]) < np.mean(np.abs(nearest))


def test_long_silence_and_few_readings(spark):
    far = gaps.weather_gap_estimates(_snapshots(spark, {480_000: 5.0, 480_001: None, 490_000: 15.0})).collect()
    assert len(far) == 9999 and all(None not in r and r.low <= r.temperature <= r.high for r in far)
    assert gaps.weather_gap_estimates(_snapshots(spark, {480_000: 5.0})).count() == 0
    assert gaps.weather_gap_estimates(_snapshots(spark, {480_000: None})).count() == 0
