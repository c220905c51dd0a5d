"""Enrichment, marts, reports and statistics on hand-written rows, and the
laws that tie them together on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import rows
from tripcast.operators import enrich, marts, reports, stats
from tripcast.operators.slots import trip_reading_pairs_by_slot, weather_slots
from tripcast.operators.trips import clean_trips
from tripcast.plans import inputs

WED = dt.datetime(2025, 1, 15, 10, 0)  # a Wednesday: pickup_day_of_week 4


def _fact(spark, raw_rows):
    return clean_trips(rows.trips(spark, raw_rows))


def _readings(spark, rows_):
    return rows.reading(spark, rows_)


def test_enrichment_keeps_one_row_per_trip(spark):
    fact = _fact(
        spark,
        [
            rows.trip(PULocationID=1),
            rows.trip(PULocationID=2, tpep_pickup_datetime=WED.replace(hour=3), tpep_dropoff_datetime=WED.replace(hour=3, minute=9)),
        ],
    )
    readings = _readings(
        spark,
        [
            {"pickup_hour": 10, "day_of_week": 4, "temperature": 1.0, "weather_category": "Clear"},
            {"pickup_hour": 10, "day_of_week": 4, "temperature": 3.0, "weather_category": "Rainy"},
        ],
    )
    slots = weather_slots(readings)
    got = {r.pu_location_id: r for r in enrich.trip_enriched(fact, slots).collect()}
    assert set(got) == {1, 2}
    assert (got[1].temperature, got[1].weather_category) == (2.0, "Rainy")
    assert got[2].weather_category is None
    pairs = {(r.pickup_hour, r.day_of_week): r.pairs for r in trip_reading_pairs_by_slot(fact, readings).collect()}
    assert pairs == {(10, 4): 2}


def test_weekday_numbering_of_the_mart_and_the_aligned_join(spark):
    fact = _fact(spark, [rows.trip()])
    # Readings numbered from 0: Wednesday is 3, Thursday 4.
    readings = _readings(
        spark,
        [
            {"pickup_hour": 10, "day_of_week": 3, "weather_category": "Clear"},
            {"pickup_hour": 10, "day_of_week": 4, "weather_category": "Stormy"},
        ],
    )
    slots = weather_slots(readings)
    assert enrich.trip_enriched(fact, slots).first().weather_category == "Stormy"
    assert enrich.trip_enriched_aligned(fact, slots).first().weather_category == "Clear"


def test_high_value_thresholds_are_strict(spark):
    def zone(zone_id, n, total, tip):
        return [rows.trip(PULocationID=zone_id, total_amount=total, tip_amount=tip, fare_amount=10.0) for _ in range(n)]

    raw = (
        zone(1, 11, 30.0, 1.6)  # qualifies: 11 trips, 330 spent, 16 %
        + zone(2, 10, 40.0, 1.6)  # exactly 10 trips
        + zone(3, 12, 25.0, 1.6)  # exactly 300 spent
        + zone(4, 12, 30.0, 1.5)  # exactly 15 %
    )
    got = [r.pu_location_id for r in marts.high_value_customers(_fact(spark, raw)).collect()]
    assert got == [1]


def test_peak_hour_prefers_the_earlier_hour(spark):
    raw = [rows.trip(tpep_pickup_datetime=WED.replace(hour=h), tpep_dropoff_datetime=WED.replace(hour=h, minute=9)) for h in (8, 9, 9, 8, 7)]
    (row,) = reports.peak_hour(reports.trips_by_hour(_fact(spark, raw))).collect()
    assert (row.pickup_hour, row.nb_trips) == (8, 2)


def test_pair_reports_equal_the_plain_pair_join(spark, data_dir):
    root = str(data_dir / "sf0.01")
    fact, readings = inputs.fact(spark, root), inputs.readings(spark, root)
    pairs = fact.join(
        readings.select(
            F.col("pickup_hour").alias("rh"),
            F.col("day_of_week").alias("rd"),
            F.col("temperature").alias("rt"),
            F.col("wind_speed").alias("rw"),
            F.col("weather_category").alias("rc"),
        ),
        (F.col("pickup_hour") == F.col("rh")) & (F.col("pickup_day_of_week") == F.col("rd")),
    )
    plain = {
        r.rc: (r.n, round(r.w, 6), round(r.d, 6))
        for r in pairs.groupBy("rc").agg(F.count("*").alias("n"), F.avg("rw").alias("w"), F.avg("trip_duration_minutes").alias("d")).collect()
    }
    eager = {
        r.weather_category: (r.nb_trips, r.avg_wind_speed, r.avg_duration)
        for r in reports.weather_impact(fact, readings).collect()
    }
    assert set(plain) == set(eager)
    for cat, (n, w, d) in plain.items():
        assert eager[cat][0] == n
        assert eager[cat][1] == pytest.approx(w, abs=0.005)
        assert eager[cat][2] == pytest.approx(d, abs=0.005)


def test_summary_counts_sum_to_the_fact(spark, data_dir):
    root = str(data_dir / "odd")
    enriched = inputs.enriched(spark, root)
    n = inputs.fact(spark, root).count()
    assert enriched.count() == n
    assert marts.trip_summary_per_hour(enriched).agg(F.sum("total_trips")).first()[0] == n
    weighted = reports.behaviour_by_weather_weighted(enriched).agg(F.sum("total_trips")).first()[0]
    unweighted = reports.behaviour_by_weather(marts.trip_summary_per_hour(enriched)).agg(F.sum("total_trips")).first()[0]
    assert weighted == unweighted


def test_payment_shares_sum_to_one(spark, data_dir):
    mix = reports.payment_mix_by_period(inputs.fact(spark, str(data_dir / "odd")))
    for row in mix.groupBy("source_period").agg(F.sum("share").alias("s")).collect():
        assert row.s == pytest.approx(1.0)


def test_histogram_and_describe(spark):
    minutes = [1, 1, 2, 30, 60, 61, 0.5]
    raw = [rows.trip(tpep_dropoff_datetime=WED + dt.timedelta(minutes=m)) for m in minutes]
    fact = _fact(spark, raw)
    hist = stats.duration_histogram(fact).orderBy("bin").collect()
    assert len(hist) == 60 and sum(r.trips for r in hist) == 5
    assert (hist[0].bin_low, hist[-1].bin_high, hist[-1].trips, hist[0].trips) == (1.0, 60.0, 1, 2)
    (d,) = stats.duration_describe(fact).collect()
    assert (d.trips, d.min_minutes, d.q25, d.q50, d.q75, d.max_minutes) == (5, 1.0, 1.0, 2.0, 30.0, 60.0)
    assert d.mean == 18.8


def test_histogram_and_describe_edge_cases(spark):
    one = _fact(spark, [rows.trip()])
    hist = stats.duration_histogram(one).orderBy("bin").collect()
    assert (hist[0].bin_low, hist[-1].bin_high, sum(r.trips for r in hist)) == (9.5, 10.5, 1)
    (d,) = stats.duration_describe(one).collect()
    assert (d.trips, d.std, d.q50) == (1, None, 10.0)
    none = _fact(spark, [rows.trip(tpep_dropoff_datetime=WED + dt.timedelta(minutes=90))])
    assert stats.duration_histogram(none).count() == 0
    (d,) = stats.duration_describe(none).collect()
    assert (d.trips, d.mean, d.q25) == (0, None, None)


def test_correlation_is_null_for_constant_or_tiny_inputs(spark):
    same = _fact(spark, [rows.trip(tip_amount=float(i)) for i in range(5)])
    assert stats.distance_tip_correlation(same).first().r is None
    assert stats.distance_tip_correlation(_fact(spark, [rows.trip()])).first().r is None


def test_correlation_and_hexbin_over_all_rows(spark, data_dir):
    fact = inputs.fact(spark, str(data_dir / "sf0.01"))
    corr = stats.distance_tip_correlation(fact).first()
    assert corr.n_rows == stats.ordinary_trips(fact).count()
    assert stats.distance_tip_hexbin(fact).agg(F.sum("trips")).first()[0] == corr.n_rows
    sampled = stats.distance_tip_correlation_sampled(fact, sample_size=1000).first()
    assert sampled.n_rows == 1000
    assert -1 <= sampled.r <= 1


def test_approximate_quantiles_hold_their_rank_error(spark, data_dir):
    fact = inputs.fact(spark, str(data_dir / "sf0.01"))
    values = sorted(r[0] for r in fact.select("trip_duration_minutes").collect())
    n = len(values)
    for row in stats.duration_quantiles_approx(fact).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == row.quantile_value]
        assert positions, row
        assert min(abs(p - row.q * n) for p in positions) <= 0.01 * n


def test_heavy_hitters_and_distinct_routes(spark, data_dir):
    fact = inputs.fact(spark, str(data_dir / "sf0.01"))
    n = fact.count()
    exact = {r.pu_location_id: r["count"] for r in fact.groupBy("pu_location_id").count().collect()}
    got = {r.pu_location_id: r.est_trips for r in stats.heavy_hitter_zones_approx(fact).collect()}
    assert {z for z, c in exact.items() if z is not None and c >= 0.01 * n} <= set(got)
    assert all(exact[z] >= 0.009 * n and abs(c - exact[z]) <= 0.001 * n for z, c in got.items())
    true_routes = {
        r.source_period: r.n
        for r in fact.groupBy("source_period").agg(F.count_distinct(F.struct("pu_location_id", "do_location_id")).alias("n")).collect()
    }
    for r in stats.distinct_routes_by_period_approx(fact).collect():
        assert abs(r.routes - true_routes[r.source_period]) <= 0.05 * true_routes[r.source_period]


def test_fare_per_distance_quantiles_hold_their_rank_error(spark, data_dir):
    fact = inputs.fact(spark, str(data_dir / "sf0.01"))
    rates = {}
    for r in fact.select("source_period", "distance_bucket", (F.col("fare_amount") / F.col("trip_distance")).alias("x")).collect():
        rates.setdefault((r.source_period, r.distance_bucket), []).append(r.x)
    got = stats.fare_per_distance_by_period(fact).collect()
    assert len(got) == len(rates)
    for row in got:
        values = sorted(rates[(row.source_period, row.distance_bucket)])
        n = len(values)
        assert row.trips == n
        for q, v in ((0.5, row.median_fare_per_distance), (0.9, row.p90_fare_per_distance)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= max(1, 0.01 * n)
