"""How shaking fades with distance and site stiffness, and how each earthquake departs from that."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Logarithms of these columns explain that of the first.
TERMS = {"y": "PGA", "b": "hypocentral_distance", "c": "vs30"}


def usable(c: Column) -> Column:
    """True for finite numbers above 0; NaN counts as larger than all others."""
    return F.coalesce((c > 0) & (c < float("inf")), F.lit(False))


def pga_event_terms(archive: DataFrame) -> DataFrame:
    """Fit ``ln(PGA) = e + b ln(hypocentral_distance) + c ln(vs30)`` within each dataset by least squares.

    Every event has a constant ``e`` of its own; ``b`` and ``c`` hold for the dataset.  Rows
    whose three values are not all finite and above 0 are left out.  Returns one row per
    (dataset, event_id) that has other rows: ``n`` of them, ``event_term``, ``slope_distance``,
    ``slope_vs30`` and ``spread``, the root of the event's mean squared residual.  Where a dataset's rows
    don't determine both slopes, all but ``n`` are null.

    With a constant per event only the departures from an event's means bear on the slopes.
    Their products are sums over events, so one aggregation of the rows is enough, and the
    equations of a dataset are solved from a handful of numbers.
    """
    logs = {name: F.ln(column) for name, column in TERMS.items()}
    good = usable(F.col("PGA")) & usable(F.col("hypocentral_distance")) & usable(F.col("vs30"))
    rows = archive.where(good).select(
        "dataset", "event_id", *[v.alias(k) for k, v in logs.items()])
    pairs = list(combinations_with_replacement(TERMS, 2))
    events = rows.groupBy("dataset", "event_id").agg(
        F.count("*").alias("n"), *[F.avg(k).alias(f"mean_{k}") for k in TERMS],
        *[F.covar_pop(p, q).alias(p + q) for p, q in pairs])
    sums = events.groupBy("dataset").agg(*[F.sum(F.col("n") * F.col(p + q)).alias(p + q) for p, q in pairs])
    bb, bc, cc, yb, yc = (F.col(k) for k in ("bb", "bc", "cc", "yb", "yc"))
    area = bb * cc - bc * bc
    known = (bb > 1e-12) & (cc > 1e-12) & (area > 1e-10 * bb * cc)  # else the two are in line, but for rounding
    slopes = sums.select(F.col("dataset").alias("of"), F.when(known, (yb * cc - yc * bc) / area).alias("slope_distance"),
                         F.when(known, (yc * bb - yb * bc) / area).alias("slope_vs30"))
    b, c = F.col("slope_distance"), F.col("slope_vs30")
    left = F.col("yy") - 2 * b * yb - 2 * c * yc + b * b * bb + 2 * b * c * bc + c * c * cc
    return events.join(slopes, F.col("dataset").eqNullSafe(F.col("of"))).select(
        "dataset", "event_id", "n", (F.col("mean_y") - b * F.col("mean_b") - c * F.col("mean_c")).alias("event_term"),
        "slope_distance", "slope_vs30", F.when(left.isNotNull(), F.round(F.sqrt(F.greatest(left, F.lit(0.0))), 6)).alias("spread"))
