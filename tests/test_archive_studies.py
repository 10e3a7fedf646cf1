"""Rebuilt and merged archives and studies of accelerograms against brute-force versions, on rows made up for the tests."""

import cmath
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakeset import contract as C
from quakeset.operators import events, signals
from quakeset.operators.events import match_events
from quakeset.plans import archive, studies
from quakeset.sources import store


def good_row(k, **own):
    """A valid archive row, as a dict of all columns."""
    start = datetime(2010, 5, 1, 12)
    values = {"id": k, "event_id": f"e{k}", "station_id": f"s{k}", "origin_time": start, "origin_time_resolution": "s",
              "event_latitude": 10.0, "event_longitude": 20.0, "magnitude": 5.0, "event_depth": 10.0, "epicentral_distance": 30.0,
              "station_latitude": 10.5, "station_longitude": 20.5, "available_components": "HHV", "sampling_rate": 100,
              "region": 0, "filter_order": 0, "vs30measured": True, "PGA": 1.0, "dataset": "a"}
    return {**{name: None for name in C.FIELD_NAMES}, **values, **own}


def table(spark, rows):
    schema = "dataset string, " + ", ".join(f"{f.name} {C.spark_type(f).simpleString()}" for f in C.FIELDS)
    return spark.createDataFrame([tuple(r[c] for c in ("dataset", *C.FIELD_NAMES)) for r in rows], schema)


def test_rebuilding_applies_todays_rules(spark, tmp_path):
    late = datetime(2010, 5, 1, 11)
    rows = [good_row(1, vs30=-999.0, PGA=float("nan"), region=None, sampling_rate=-999, vs30measured=None, fault_type=" "),
            good_row(2, magnitude=-999999.0), good_row(3, magnitude_type="MW"), good_row(4, p_wave_arrival_time=late),
            good_row(6, event_id="e5", station_id="s5"), good_row(5), good_row(5), good_row(7, event_id="E5", station_id="s5"),
            good_row(8, event_id="  "), good_row(9, dataset="b"), good_row(1, dataset="b", event_id="f")]
    kept = {(r.dataset, r.old_id): r for r in archive.republish(spark, table(spark, rows), str(tmp_path)).collect()}
    assert {key: r.id for key, r in kept.items()} == {("a", 7): 1, ("a", 1): 2, ("a", 5): 3, ("b", 9): 1, ("b", 1): 2}
    first = kept["a", 1]
    assert (first.vs30, first.PGA, first.region, first.sampling_rate, first.vs30measured, first.fault_type) == (None, None, 0, 0, True, None)
    rejects = {r.old_id: (r.reason, r.field) for r in store.read_part(spark, f"{tmp_path}/a", "rejects").collect()}
    assert rejects == {2: ("missing_mandatory", "magnitude"), 3: ("invalid_value", "magnitude_type"), 4: ("time_order", None),
                       6: ("duplicate_key", None), 5: ("duplicate_key", None), 8: ("missing_mandatory", "event_id")}
    assert store.read_part(spark, f"{tmp_path}/a", "metadata").columns == list(C.FIELD_NAMES)
    again = archive.republish(spark, table(spark, [r.asDict() for r in kept.values()]), str(tmp_path / "2"))
    assert {tuple(r)[:-1] for r in again.collect()} == {tuple(r)[:-1] for r in kept.values()}


def metres(a, b):
    p, q = ([math.cos(math.radians(x)) * math.cos(math.radians(y)), math.cos(math.radians(x)) * math.sin(math.radians(y)), math.sin(math.radians(x))]
            for x, y in (a, b))
    return 2 * 6371000 * math.asin(min(1, math.dist(p, q) / 2))


def test_merging_keeps_each_recording_once(spark, tmp_path):
    rng, rows = random.Random(4), []
    for k in range(150):
        event, dataset = rng.randrange(12), rng.choice("abc")
        time = datetime(2010, 1, 1) + timedelta(seconds=7 * event)
        rows.append(good_row(k, dataset=dataset, event_id=f"{dataset}{event}", origin_time=time, event_latitude=10 + event / 50,
                             station_latitude=rng.choice([5.0, 5.0005, 5.0008, 5.1, None, float("nan"), -999.0]),
                             station_longitude=179.9999 if k % 2 else -179.9999))
    data = table(spark, rows)
    matches = match_events(data).collect()
    pointer = {}
    for m in sorted(matches, key=lambda m: (m.dataset_a, m.gap_s, m.distance_km, m.event_id_a)):
        pointer.setdefault((m.dataset_b, m.event_id_b), (m.dataset_a, m.event_id_a))

    def quake(r):
        at = r["dataset"], r["event_id"]
        while at in pointer:
            at = pointer[at]
        return at

    def place(r):
        x = r["station_latitude"]
        return None if x is None or math.isnan(x) or x == -999 else (x, r["station_longitude"])

    expected = {(r["dataset"], r["id"]): quake(r) for r in rows if not any(
        s["dataset"] < r["dataset"] and quake(s) == quake(r) and place(r) and place(s) and metres(place(r), place(s)) <= 100 for s in rows)}
    found = archive.merge_datasets(spark, data, str(tmp_path)).collect()
    assert {(r.dataset, r.id): (r.earthquake_dataset, r.earthquake_id) for r in found} == expected
    assert len(found) < 140 and len(found) + store.read_part(spark, str(tmp_path), "left_out").count() == len(rows)


@pytest.mark.parametrize("low, high", [(0.5, 8.0), (None, 8.0), (0.5, -1.0), (None, None)])
@pytest.mark.parametrize("n", [7, 8])
def test_filter_follows_its_definition(n, low, high):
    samples, dt = np.random.default_rng(n).normal(size=n) + 3, 0.02
    padded = [*(samples - samples.mean()), *[0.0] * n]
    size, series = 2 * n, [[0.0] * n for _ in range(3)]
    for k in range(1, size):
        if k == n:
            continue
        f = (k if k < n else k - size) / (size * dt)
        part = sum(a * cmath.exp(-2j * math.pi * k * m / size) for m, a in enumerate(padded))
        part /= (1 + (low / abs(f)) ** 8 if low and low > 0 else 1) * (1 + (abs(f) / high) ** 8 if high and high > 0 else 1)
        for power in range(3):
            for m in range(n):
                series[power][m] += (part / (2j * math.pi * f) ** power * cmath.exp(2j * math.pi * k * m / size)).real / size
    for found, wanted in zip(signals.band_pass(samples, dt, low, high), series):
        assert found == pytest.approx(wanted, abs=1e-10)


def test_band_power_follows_its_definition():
    samples, dt = np.random.default_rng(3).normal(size=41) + 7, 0.05
    found = signals.band_power(samples, dt, (0.2, 1, 5, 30))
    for centre, value in zip((0.2, 1, 5, 30), found):
        own = [dt * dt * abs(sum(a * cmath.exp(-2j * math.pi * k * m / 41) for m, a in enumerate(samples))) ** 2
               for k in range(1, 21) if centre / math.sqrt(2) <= k / (41 * dt) <= centre * math.sqrt(2)]
        assert value == (pytest.approx(np.mean(own)) if own else None)
    assert found[0] is None and signals.band_power(np.ones(50), dt, (1, 2)) == [None, None]


def test_chosen_records_fit_the_target_best(spark):
    rng, target = random.Random(9), {0.2: 2.5, 1.0: 1.0, 2.0: 0.5}
    spectra = {("d", f"e{k % 8}", f"s{k}"): {p: rng.uniform(0.1, 3) for p in (0.0, *target)} for k in range(30)}
    spectra["d", "e1", "zero"] = {p: v * 0 if p == 1.0 else v for p, v in target.items()}
    spectra["d", "e9", "half"] = {0.2: 1.25, 1.0: 0.5, 2.0: 0.25}
    rows = [(*key, p, v) for key, own in spectra.items() for p, v in own.items()] + [("d", "e2", "nan", p, float("nan")) for p in target]
    found = studies.choose_records(spark.createDataFrame(rows, "dataset string, event_id string, station_id string, period double, sa_rotd50 double"), target, 4)
    fits = []
    for key, own in spectra.items():
        if key[2] != "zero":
            off = [math.log(v / own[p]) for p, v in target.items()]
            mean = sum(off) / 3
            fits.append((math.sqrt(sum((o - mean) ** 2 for o in off) / 3), key, math.exp(mean)))
    best = sorted(min(f for f in fits if f[1][1] == event) for event in {f[1][1] for f in fits})[:4]
    rows = sorted(found.collect(), key=lambda r: r["rank"])
    assert [(r.event_id, r.station_id) for r in rows] == [key[1:] for _, key, _ in best] and rows[0].station_id == "half"
    assert [(r.scale, r.misfit) for r in rows] == [pytest.approx((scale, misfit), abs=1e-9) for misfit, _, scale in best]


def test_places_in_reach_meet_in_few_cells(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice([-90.0, 0.0, 89.9995, 41.0]) + rng.uniform(0, 5e-4), rng.choice([-180.0, 0.0, 179.9995]) + rng.uniform(0, 5e-4)) for k in range(80)]
    places = spark.createDataFrame(rows, "k int, lat double, lon double")
    reached = events.in_reached_cells(places, 0.201, 0.1)
    assert reached.count() <= 8 * len(rows)
    pairs = reached.select("x", "y", "z", F.col("k").alias("other")).join(events.in_own_cell(places, 0.201), ["x", "y", "z"]).select("k", "other").collect()
    near = {(a[0], b[0]) for a in rows for b in rows if metres(a[1:], b[1:]) <= 100}
    assert len(pairs) == len(set(pairs)) and near <= {tuple(p) for p in pairs} and len(near) > len(rows)


def test_repeated_events_are_not_gathered(spark):
    data = table(spark, [good_row(k, dataset="ab"[k % 2], event_id=f"e{k}") for k in range(4)])
    matches = match_events(data)
    matches.collect()
    assert "Broadcast" not in matches._jdf.queryExecution().executedPlan().toString()
