"""Earthquakes across datasets: which events of different datasets are the same one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Codes of time resolution from fine to coarse, and the calendar unit each stands for.
UNITS = {"s": "second", "m": "minute", "H": "hour", "D": "day", "M": "month", "Y": "year"}
EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places in degrees, on a sphere."""
    half = [F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0)) for a, b in ((lat_a, lat_b), (lon_a, lon_b))]
    root = F.sqrt(half[0] + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half[1])
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(root, F.lit(1.0)))


def positions(lat: Column, lon: Column) -> list[Column]:
    """A place in km along three axes, with the earth's centre as origin."""
    up, east = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_KM * x for x in (F.cos(up) * F.cos(east), F.cos(up) * F.sin(east), F.sin(up))]


def in_own_cell(places: DataFrame, size_km: float) -> DataFrame:
    """Adds ``x, y, z``, the numbers of the cube of ``size_km`` that holds the place ``lat, lon``.

    Cubes need no care at the poles or at the 180th meridian.
    """
    own = [F.floor(at / size_km).cast("int") for at in positions(F.col("lat"), F.col("lon"))]
    return places.withColumns(dict(zip("xyz", own)))


def in_reached_cells(places: DataFrame, size_km: float, km: float) -> DataFrame:
    """Repeats each row for every cube, numbered as in ``in_own_cell``, that may hold a place at most ``km`` away.

    Cubes are at least ``2.01 * km`` wide, so these are one or two along each axis.
    """
    if size_km < 2.01 * km:
        raise ValueError("cubes must be wider than the reach to both sides")
    for axis, at in zip("xyz", positions(F.col("lat"), F.col("lon"))):
        ends = [F.floor((at + side * km * 1.001) / size_km).cast("int") for side in (-1, 1)]
        places = places.withColumn(axis, F.explode(F.array_distinct(F.array(*ends))))
    return places


def by_unit(unit: Column, value: Callable[[str], Column]) -> Column:
    """``value`` of the calendar unit whose name is in a column."""
    out = F.lit(None)
    for name in UNITS.values():
        out = F.when(unit == name, value(name)).otherwise(out)
    return out


def known_events(archive: DataFrame) -> DataFrame:
    """One row per (dataset, event_id) with the time and place of its row of lowest id.

    ``start`` and ``end`` are the first microseconds of the calendar unit that the origin time
    is known to and of the next one.
    """
    row = F.struct("origin_time", "origin_time_resolution", "event_latitude", "event_longitude")
    events = archive.groupBy("dataset", "event_id").agg(F.min_by(row, "id").alias("e")).select("dataset", "event_id", "e.*")
    names = F.create_map(*[F.lit(x) for pair in UNITS.items() for x in pair])
    unit = F.coalesce(F.try_element_at(names, F.col("origin_time_resolution")), F.lit("second"))
    first = by_unit(F.col("unit"), lambda name: F.date_trunc(name, F.col("origin_time").cast("timestamp")))
    after = by_unit(F.col("unit"), lambda name: F.col("first") + F.expr(f"interval 1 {name}"))
    return events.withColumn("unit", unit).withColumn("first", first).select(
        "dataset", "event_id", F.col("event_latitude").alias("lat"), F.col("event_longitude").alias("lon"), "unit",
        F.unix_micros("first").alias("start"), F.unix_micros(after).alias("end"))


def match_events(archive: DataFrame, max_gap_s: float = 10, max_km: float = 50) -> DataFrame:
    """Pairs of events of different datasets that are close in time and place, whatever their ids.

    Two events match if the calendar units that their times are known to overlap or lie at most
    ``max_gap_s`` (less than 60) apart, and their epicentres at most ``max_km``.  Returns ``dataset_a,
    event_id_a, dataset_b, event_id_b, gap_s, distance_km, same_id``, each pair once with the lower
    dataset first.  Events without a time or a whole position have no pair.

    Events meet in an equi-join on a calendar unit, of a minute or more, and a cube of space.  Of two
    events, the one with the coarser time stands in its own unit and in all touching cubes; the other one
    stands in its own cube and, for every resolution as coarse as its own, in the one to three units that it
    could reach.  So a time known to the year costs no more rows than one known to the second.
    """
    if max_gap_s >= 60:
        raise ValueError("the gap must be shorter than a minute, the finest unit in which events meet")
    events = known_events(archive).where("start is not null and lat is not null and lon is not null "
                                         "and not isnan(lat) and not isnan(lon)")
    events = events.withColumn("unit", F.when(F.col("unit") == "second", "minute").otherwise(F.col("unit")))
    own, size_km = F.struct("dataset", "event_id", "lat", "lon", "start", "end"), 2.01 * max_km

    home = by_unit(F.col("unit"), lambda name: F.date_trunc(name, F.timestamp_micros("start")))
    coarse = in_reached_cells(events, size_km, max_km).select(own.alias("a"), "unit", home.alias("bucket"), "x", "y", "z")

    slack, units = int(max_gap_s * 1_000_000), list(UNITS.values())[1:]
    reach = [F.timestamp_micros(t) for t in (F.col("start") - slack - 1, F.col("start"), F.col("end") + slack)]
    stands = F.explode(F.array_distinct(F.array(*[
        F.struct(F.lit(k).alias("rank"), F.lit(name).alias("unit"), F.date_trunc(name, t).alias("bucket"))
        for k, name in enumerate(units) for t in reach])))
    rank = by_unit(F.col("known_to"), lambda name: F.lit(units.index(name) if name in units else 0))
    fine = in_own_cell(events, size_km).select(own.alias("b"), F.col("unit").alias("known_to"), "x", "y", "z", stands.alias("s")) \
        .where(F.col("s.rank") >= rank).select("b", "known_to", "x", "y", "z", "s.unit", "s.bucket")

    a, b = F.col("a"), F.col("b")
    gap = F.greatest(a["start"] - b["end"], b["start"] - a["end"], F.lit(0)) / 1_000_000
    apart = distance_km(a["lat"], a["lon"], b["lat"], b["lon"])
    # of two equally coarse times either could stand for both, so the one of the lower dataset does
    once = F.when(F.col("known_to") == F.col("unit"), a["dataset"] < b["dataset"]).otherwise(a["dataset"] != b["dataset"])
    # repeated rows are more than Spark expects, and must not be gathered to be sent to all tasks
    pairs = coarse.hint("merge").join(fine, ["unit", "bucket", "x", "y", "z"]).where(once).select(
        "a", "b", gap.alias("gap_s"), apart.alias("distance_km")).where(
        (F.col("gap_s") <= max_gap_s) & (F.col("distance_km") <= max_km))
    first, second = (F.when(a["dataset"] < b["dataset"], p).otherwise(q) for p, q in ((a, b), (b, a)))
    return pairs.select(first.alias("a"), second.alias("b"), "gap_s", "distance_km").select(
        a["dataset"].alias("dataset_a"), a["event_id"].alias("event_id_a"), b["dataset"].alias("dataset_b"),
        b["event_id"].alias("event_id_b"), "gap_s", "distance_km", a["event_id"].eqNullSafe(b["event_id"]).alias("same_id"))
