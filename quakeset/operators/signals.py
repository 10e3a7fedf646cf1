"""Accelerograms in the frequency domain: filtering, integration and band strengths, each record in one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Order of the Butterworth filter, which runs forwards and backwards.
ORDER = 4


def band_pass(samples: np.ndarray, dt: float, low: float | None, high: float | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filtered acceleration, velocity and displacement of an accelerogram.

    The samples lose their mean and are followed by as many zeros.  A corner that is missing or not
    above 0 filters nothing.
    """
    n = len(samples)
    spectrum = np.fft.rfft(samples - samples.mean(), 2 * n)
    f = np.arange(n + 1) / (2 * n * dt)
    spectrum[[0, n]] = 0
    f[0] = 1  # its part of the spectrum is 0
    if low and low > 0:
        spectrum /= 1 + (low / f) ** (2 * ORDER)
    if high and high > 0:
        spectrum /= 1 + (f / high) ** (2 * ORDER)
    turn = 2j * np.pi * f
    return tuple(np.fft.irfft(spectrum / turn ** k, 2 * n)[:n] for k in range(3))


def ground_motion(components: DataFrame) -> DataFrame:
    """Filter and integrate the ``samples`` (interval ``dt``, corners ``low`` and ``high``) of each row.

    Keeps all other columns and ``dt``, and adds the series ``acceleration, velocity, displacement``.  Rows
    with empty samples or without ``dt`` are left out.
    """
    kept = [c for c in components.columns if c not in ("samples", "low", "high")]
    series = ("acceleration", "velocity", "displacement")

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a few rows at a time, so that their series aren't all held at once
        for batch in (whole.slice(k, 16) for whole in batches for k in range(0, whole.num_rows, 16)):
            place, found = [], []
            for k, (samples, *numbers) in enumerate(zip(*(batch.column(c) for c in ("samples", "dt", "low", "high")))):
                dt, low, high = (x.as_py() for x in numbers)
                if dt and samples.is_valid and len(samples):
                    place.append(k)
                    found.append(band_pass(samples.values.to_numpy(zero_copy_only=False), dt, low, high))
            columns = [pa.array([row[k] for row in found], pa.list_(pa.float64())) for k in range(3)]
            rows = pa.array(place, pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(rows) for c in kept), *columns], [*kept, *series])

    types = ", ".join([*(f"`{c}` {components.schema[c].dataType.simpleString()}" for c in kept), *(f"{s} array<double>" for s in series)])
    return components.select(*kept, "samples", "low", "high").mapInArrow(process, types)


def band_power(samples: np.ndarray, dt: float, centres: Sequence[float]) -> list[float | None]:
    """Mean power of an accelerogram around each frequency, half an octave to either side.

    None where the accelerogram has no frequency there, or only equal samples.
    """
    if not len(samples) or samples.min() == samples.max():
        return [None] * len(centres)
    power = dt * dt * np.abs(np.fft.rfft(samples - samples.mean())) ** 2
    f = np.arange(len(power)) / (len(samples) * dt)
    f[0] = -1
    found = []
    for centre in centres:
        own = power[(f >= centre / sqrt(2)) & (f <= centre * sqrt(2))]
        found.append(float(own.mean()) if len(own) else None)
    return found


def band_strengths(waveforms: DataFrame, centres: Sequence[float]) -> DataFrame:
    """``frequency, strength`` of each record: the root of the summed power of both horizontals around it.

    Keeps all columns but ``dt`` and the samples.  A record that lacks a horizontal, or whose horizontals have
    no power to tell there, has no row.
    """
    kept = [c for c in waveforms.columns if c not in ("dt", "h1", "h2", "v")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, frequency, strength = [], [], []
            for k, (dt, *both) in enumerate(zip(*(batch.column(c) for c in ("dt", "h1", "h2")))):
                if dt.as_py() and all(h.is_valid and len(h) for h in both):
                    powers = [band_power(h.values.to_numpy(zero_copy_only=False), dt.as_py(), centres) for h in both]
                    for centre, p, q in zip(centres, *powers):
                        if p is not None and q is not None:
                            place.append(k)
                            frequency.append(float(centre))
                            strength.append(sqrt(p + q))
            rows = pa.array(place, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(rows) for c in kept), pa.array(frequency, pa.float64()), pa.array(strength, pa.float64())],
                [*kept, "frequency", "strength"])

    types = "".join(f"`{c}` {waveforms.schema[c].dataType.simpleString()}, " for c in kept)
    return waveforms.select(*kept, "dt", "h1", "h2").mapInArrow(measure, types + "frequency double, strength double")
