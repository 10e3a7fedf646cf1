"""Response spectra, event matching and event terms against closed forms and brute force, on rows made up for the tests."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T

from quakeset.operators import signals, spectra
from quakeset.operators.event_terms import pga_event_terms
from quakeset.operators.events import match_events
from quakeset.plans import adapter


@pytest.mark.parametrize("period", [0.1, 0.5, 5.0])
def test_oscillator_follows_the_closed_solution_of_a_sine(period):
    """Ground a = sin(vt): the steady motion plus the free one that makes the start a rest."""
    dt, v, z = 0.001, 2 * math.pi * 1.3, spectra.DAMPING
    t = np.arange(7001) * dt
    w = 2 * math.pi / period
    wd = w * math.sqrt(1 - z * z)
    size = (w * w - v * v) ** 2 + (2 * z * w * v) ** 2
    sine, cosine = -(w * w - v * v) / size, 2 * z * w * v / size
    free_cos, free_sin = -cosine, -(sine * v + z * w * cosine) / wd
    exact = sine * np.sin(v * t) + cosine * np.cos(v * t) + np.exp(-z * w * t) * (
        free_cos * np.cos(wd * t) + free_sin * np.sin(wd * t))
    found = spectra.relative_displacement(np.sin(v * t)[None], dt, period)[0]
    assert np.abs(found - exact).max() < 2e-5 * np.abs(exact).max()


def test_oscillators_of_all_periods_move_together(monkeypatch):
    ground, calls = np.random.default_rng(5).normal(size=(2, 700)), []
    alone = {period: spectra.relative_displacement(ground, 0.01, period) * (2 * math.pi / period) ** 2 for period in (0.1, 0.5, 5.0)}
    move = spectra.relative_displacements
    monkeypatch.setattr(spectra, "relative_displacements", lambda *args: calls.append(1) or move(*args))
    found = spectra.spectrum(*ground, 0.01, (0.5, 0.0, 5.0, 0.1))
    assert len(calls) == 1 and [row[0] for row in found] == [0.5, 0.0, 5.0, 0.1]
    for period, _, largest in found:
        by_angle = spectra.largest_by_direction(alone.get(period, ground))
        assert largest == pytest.approx(by_angle.max(), rel=1e-12)


def test_one_complex_factor_carries_an_oscillator(monkeypatch):
    ground, step = np.random.default_rng(6).normal(size=(2, 500)), spectra.oscillator
    expected = spectra.relative_displacement(ground, 0.01, 0.5)
    monkeypatch.setattr(spectra, "oscillator", lambda *args: (np.full((2, 2), np.nan), step(*args)[1]))
    assert spectra.relative_displacement(ground, 0.01, 0.5) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("samples", [1, 2, 3, 10, 1000])
def test_blocks_give_the_same_as_single_steps(samples):
    ground = np.random.default_rng(samples).normal(size=(2, samples))
    carry, push = spectra.oscillator(0.3, 0.01)
    for row, found in zip(ground, spectra.relative_displacement(ground, 0.01, 0.3)):
        state, expected = np.zeros(2), [0.0]
        for a in zip(row, row[1:]):
            state = carry @ state + push @ a
            expected.append(state[0])
        assert found == pytest.approx(expected, abs=1e-12)


def test_spectra_do_not_depend_on_orientation(spark):
    rng = np.random.default_rng(1)
    h1, h2 = rng.normal(size=900).tolist(), (rng.normal(size=950) * 0.2).tolist()
    rows = [("plain", 0.01, h1, h2), ("swapped", 0.01, h2, h1), ("reversed", 0.01, [-a for a in h1], h2),
            ("one", 0.01, h1, []), ("missing", 0.01, None, h2), ("no rate", None, h1, h2)]
    waves = spark.createDataFrame(rows, "name string, dt double, h1 array<double>, h2 array<double>")
    found = {(r.name, r.period): (r.sa_rotd50, r.sa_rotd100) for r in spectra.response_spectra(waves).collect()}
    assert {name for name, _ in found} == {"plain", "swapped", "reversed"}
    for period in spectra.PERIODS:
        assert found["swapped", period] == pytest.approx(found["plain", period])
        assert found["reversed", period] == pytest.approx(found["plain", period])
    by_angle = [max(abs(a * math.cos(k) + b * math.sin(k)) for a, b in zip(h1, h2)) for k in np.radians(range(180))]
    assert found["plain", 0.0] == pytest.approx((np.median(by_angle), max(by_angle)))


LENGTH = {"m": "minutes", "H": "hours", "D": "days", "s": "seconds"}


def unit(time, resolution):
    """First moments of the calendar unit that holds a time and of the next one."""
    parts = dict(zip(("month", "day", "hour", "minute", "second", "microsecond"), (1, 1, 0, 0, 0, 0)))
    keep = {"Y": 0, "M": 1, "D": 2, "H": 3, "m": 4}.get(resolution, 5)
    start = time.replace(**dict(list(parts.items())[keep:]))
    if resolution == "Y":
        return start, start.replace(year=start.year + 1)
    if resolution == "M":
        return start, (start + timedelta(days=32)).replace(day=1)
    return start, start + timedelta(**{LENGTH.get(resolution, "seconds"): 1})


def kilometres(a, b):
    p, q = ([math.cos(math.radians(x[0])) * math.cos(math.radians(x[1])), math.cos(math.radians(x[0])) * math.sin(math.radians(x[1])),
             math.sin(math.radians(x[0]))] for x in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(p, q) / 2))


def test_events_match_like_comparison_of_all_pairs(spark):
    rng, rows = random.Random(6), []
    for k in range(240):
        base = datetime(2001 + k % 3, 12, 31, 23, 59, 45) + timedelta(seconds=rng.choice([0, 5, 9, 14, 15, 25, 26, 3600, 86400, 10**6]))
        lat, lon = rng.choice([(10.0, 179.95), (10.0, -179.9), (89.9, 10.0), (89.8, -170.0), (10.3, 179.9), (10.7, 179.9)])
        rows.append((rng.choice("abc"), f"e{k % 90}", k, base, rng.choice(["Y", "M", "D", "H", "m", "s", "s", "s", None]),
                     rng.choice([lat, lat, None, float("nan")]) if k % 20 == 0 else lat + rng.random() / 50, lon))
    archive = spark.createDataFrame(rows, "dataset string, event_id string, id long, origin_time timestamp_ntz, "
                                          "origin_time_resolution string, event_latitude double, event_longitude double")
    events = {}
    for r in sorted(rows, key=lambda r: r[2]):
        events.setdefault((r[0], r[1]), r)
    good = [(*unit(r[3], r[4]), r) for r in events.values() if r[5] is not None and not math.isnan(r[5])]
    expected = {}
    for start, end, a in good:
        for start2, end2, b in good:
            gap = max((start - end2).total_seconds(), (start2 - end).total_seconds(), 0)
            if a[0] < b[0] and gap <= 10 and kilometres(a[5:], b[5:]) <= 50:
                expected[a[0], a[1], b[0], b[1]] = (gap, kilometres(a[5:], b[5:]), a[1] == b[1])
    rows = match_events(archive).collect()
    found = {tuple(r[:4]): tuple(r[4:]) for r in rows}
    assert len(rows) == len(found) > 100 and found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == pytest.approx(value, abs=1e-4)
    assert "Cartesian" not in match_events(archive)._jdf.queryExecution().toString()


def test_event_terms_match_a_dense_solver(spark):
    rng, rows = random.Random(2), []
    for k in range(120):
        event, r, v = f"e{k % 9}", rng.uniform(5, 200), rng.uniform(150, 900)
        rows.append(("a", event, math.exp(len(event) + k % 9 - 1.3 * math.log(r) - 0.4 * math.log(v) + rng.gauss(0, 0.3)), r, v))
    rows += [("a", "single", 3.0, 7.0, 300.0), ("a", "unused", -999.0, 7.0, 300.0), ("a", "e1", float("nan"), 7.0, 300.0),
             ("a", "e1", 1.0, None, 300.0), ("a", "e1", 1.0, float("inf"), 300.0)]
    rows += [("flat", "x", 1.0 + k, 5.0 + k, 400.0) for k in range(5)] + [("line", "x", 1.0 + k, 2.0 ** k, 3 * 4.0 ** k) for k in range(5)]
    archive = spark.createDataFrame(rows, "dataset string, event_id string, PGA double, hypocentral_distance double, vs30 double")
    found = {(r.dataset, r.event_id): r for r in pga_event_terms(archive).collect()}
    used = [r for r in rows[:121]]
    names = sorted({r[1] for r in used})
    design = np.array([[*(float(r[1] == n) for n in names), math.log(r[3]), math.log(r[4])] for r in used])
    target = np.log([r[2] for r in used])
    solution = np.linalg.lstsq(design, target, rcond=None)[0]
    residual = target - design @ solution
    assert len(found) == len(names) + 2
    for k, name in enumerate(names):
        r = found["a", name]
        own = residual[[row[1] == name for row in used]]
        assert (r.n, r.event_term, r.slope_distance, r.slope_vs30) == pytest.approx((len(own), solution[k], *solution[-2:]))
        assert r.spread == pytest.approx(math.sqrt((own ** 2).mean()), abs=1e-6)
    for dataset in ("flat", "line"):
        assert tuple(found[dataset, "x"])[2:] == (5, None, None, None, None)


class Rows:
    """Stands for a table and hands out the function that would run over its batches."""

    def __init__(self, schema):
        self.schema, self.columns = schema, schema.names

    def select(self, *columns):
        return self

    def mapInArrow(self, run, schema):
        return run


def test_series_leave_a_few_rows_at_a_time():
    types = T.StructType().add("dt", "double").add("samples", T.ArrayType(T.DoubleType())).add("low", "double").add("high", "double")
    batch = pa.RecordBatch.from_pydict({"dt": [0.01] * 100, "samples": [[float(k), 1.0, 2.0] for k in range(100)],
                                        "low": [0.1] * 100, "high": [20.0] * 100})
    sizes = [b.num_rows for b in signals.ground_motion(Rows(types))(iter([batch]))]
    assert sum(sizes) == 100 and max(sizes) <= 16


def test_decoded_files_leave_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"path": [f"f{k}" for k in range(100)], "content": [b"1 2"] * 100})
    decode = adapter.python_decoder(lambda path, content: (0.01, [float(x) for x in content.split()]), with_samples=True)
    found = list(decode(Rows(T.StructType().add("path", "string").add("content", "binary")))(iter([batch])))
    assert [p for b in found for p in b.column("path").to_pylist()] == batch.column("path").to_pylist()
    assert max(b.num_rows for b in found) <= 16
