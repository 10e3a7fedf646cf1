"""Response spectra: how strongly oscillators of given periods shake in an accelerogram."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil, cos, exp, pi, sin, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Periods in seconds; 0 stands for the ground itself.
PERIODS = (0.0, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0)
DAMPING = 0.05
#: Directions, in degrees, in which the two horizontals are combined.
ANGLES = np.radians(np.arange(180))
#: Samples of largest amplitude that give a first bound for all directions.
LARGEST = 256


def oscillator(period: float, dt: float, damping: float = DAMPING) -> tuple[np.ndarray, np.ndarray]:
    """Exact step of an oscillator whose ground acceleration runs straight between two samples.

    The state is relative displacement and velocity.  Returns the matrix that
    carries the state over ``dt``, and the one that adds the effect of the two samples.
    """
    w = 2 * pi / period
    wd = w * sqrt(1 - damping ** 2)
    c, s = exp(-damping * w * dt) * cos(wd * dt), exp(-damping * w * dt) * sin(wd * dt)
    carry = np.array([[c + damping * w / wd * s, s / wd], [-w * w / wd * s, c - damping * w / wd * s]])
    # the motion that a straight acceleration would keep up, at the first and at the second sample
    slope = np.array([-1.0, 1.0]) / dt
    first = np.array([-np.array([1.0, 0.0]) / w ** 2 + 2 * damping * slope / w ** 3, -slope / w ** 2])
    second = np.array([-np.array([0.0, 1.0]) / w ** 2 + 2 * damping * slope / w ** 3, -slope / w ** 2])
    return carry, second - carry @ first


def relative_displacement(ground: np.ndarray, dt: float, period: float, damping: float = DAMPING) -> np.ndarray:
    """Displacement of an oscillator relative to the ground at every sample, for each row of ``ground``."""
    return relative_displacements(ground, dt, [period], damping)[0]


def relative_displacements(ground: np.ndarray, dt: float, periods: Sequence[float], damping: float = DAMPING) -> np.ndarray:
    """Displacement of oscillators relative to the ground: by period, row of ``ground`` and sample.

    The oscillators rest at the first sample.  Displacement x and velocity v are held as one complex
    number, v - conj(m) x with m = (-damping + i sqrt(1 - damping^2)) w, which a step without ground motion
    multiplies by exp(m dt).  The samples are cut into about as
    many blocks as each has samples.  All blocks, for all periods, start at rest and move on together;
    then the state at the end of each is carried through the next.
    """
    rows, samples = ground.shape
    turn = 2 * pi / np.array(periods, float)[:, None, None] * complex(-damping, sqrt(1 - damping ** 2))
    push = np.stack([oscillator(period, dt, damping)[1] for period in periods], axis=2)[..., None, None]
    push = push[1] - turn.conj() * push[0]
    size = max(1, ceil(sqrt(samples)))
    blocks = ceil(max(0, samples - 1) / size)
    padded = np.zeros((2, rows, blocks * size))
    padded[:, :, :samples - 1] = ground[:, :-1], ground[:, 1:]
    padded = np.ascontiguousarray(padded.reshape(2, rows, blocks, size).transpose(3, 0, 1, 2))[:, :, None]
    moved = push[0] * padded[:, 0] + push[1] * padded[:, 1]
    powers = np.exp(turn * dt * np.arange(1, size + 1)[:, None, None, None])
    for k in range(1, size):
        moved[k] += powers[0] * moved[k - 1]
    start = np.zeros(moved.shape[1:], complex)
    for k in range(1, blocks):
        start[..., k] = powers[-1, ..., 0] * start[..., k - 1] + moved[-1, ..., k - 1]
    found = (moved.imag + start.real * powers.imag + start.imag * powers.real) / turn.imag
    found = found.transpose(1, 2, 3, 0).reshape(len(periods), rows, -1)[..., :max(0, samples - 1)]
    return np.concatenate([np.zeros((len(periods), rows, 1)), found], axis=2)


def largest_by_direction(pair: np.ndarray) -> np.ndarray:
    """Largest amplitude of a motion in the plane for each of ``ANGLES``.

    Samples that are smaller than the least of these values from the largest
    samples alone can't matter in any direction.
    """
    turn = np.stack([np.cos(ANGLES), np.sin(ANGLES)], axis=1)
    size = np.hypot(*pair)
    if pair.shape[1] > LARGEST:
        top = np.argpartition(size, -LARGEST)[-LARGEST:]
        bound = np.abs(turn @ pair[:, top]).max(1).min()
        pair = pair[:, ~(size < bound * (1 - 1e-12))]
    return np.abs(turn @ pair).max(1)


def spectrum(h1: np.ndarray, h2: np.ndarray, dt: float, periods: Sequence[float] = PERIODS,
             damping: float = DAMPING) -> list[tuple[float, float, float]]:
    """``(period, sa_rotd50, sa_rotd100)`` of two horizontal accelerograms, as far as both go."""
    samples = min(len(h1), len(h2))
    ground, found = np.stack([h1[:samples], h2[:samples]]).astype(float), []
    swinging = [period for period in periods if period != 0]
    motions = dict(zip(swinging, relative_displacements(ground, dt, swinging, damping))) if swinging else {}
    for period in periods:
        pair = ground if period == 0 else motions[period] * (2 * pi / period) ** 2
        by_angle = largest_by_direction(pair)
        found.append((float(period), float(np.median(by_angle)), float(by_angle.max())))
    return found


def response_spectra(waveforms: DataFrame, periods: Sequence[float] = PERIODS, damping: float = DAMPING) -> DataFrame:
    """Orientation-independent response spectra of all records that have both horizontals.

    ``waveforms`` has the columns ``dt, h1, h2``; the result has all others and, for each
    period, ``period, sa_rotd50, sa_rotd100`` in the unit of the samples: the median and the
    largest over 180 directions of the oscillator's greatest pseudo-acceleration.  Records without
    a usable ``dt`` or with an empty horizontal give no row, and a NaN sample gives NaN.
    """
    kept = [c for c in waveforms.columns if c not in ("dt", "h1", "h2", "v")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = [], []
            for k, (dt, h1, h2) in enumerate(zip(*(batch.column(c) for c in ("dt", "h1", "h2")))):
                if (dt.as_py() or 0) > 0 and h1.is_valid and h2.is_valid and len(h1) and len(h2):
                    own = spectrum(*(h.values.to_numpy(zero_copy_only=False) for h in (h1, h2)), dt.as_py(), periods, damping)
                    row += [k] * len(own)
                    found += own
            columns = [pa.array(c, pa.float64()) for c in zip(*found)] or [pa.array([], pa.float64())] * 3
            place = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(place) for c in kept), *columns],
                                             [*kept, "period", "sa_rotd50", "sa_rotd100"])

    types = "".join(f"`{c}` {waveforms.schema[c].dataType.simpleString()}, " for c in kept)
    return waveforms.select(*kept, "dt", "h1", "h2").mapInArrow(
        measure, types + "period double, sa_rotd50 double, sa_rotd100 double")
