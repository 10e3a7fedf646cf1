"""An archive of several datasets: bringing it up to today's rules, and merging what its datasets share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import contract as C
from ..functions.values import null_if_sentinel
from ..operators import checks, ids
from ..operators.events import distance_km, in_own_cell, in_reached_cells, match_events
from ..session import materialize
from ..sources import store

#: How near two stations must be to count as one site.
SITE_KM = 0.1
#: Width of the cubes of space in which stations meet.
CUBE_KM = 10 * SITE_KM


def cleaned(name: str, kind: str) -> Column:
    """A stored value under today's rules: sentinels, NaN and blank text are missing."""
    c = F.col(name)
    if kind == "float":
        return null_if_sentinel(c)
    if kind == "int":
        return F.when(~c.isin(-999, -999999), c)
    if kind in ("bool", "datetime"):
        return c
    return F.when(F.trim(c) != "", c)


def rebuild(archive: DataFrame) -> DataFrame:
    """Clean and judge every row of an archive: contract fields, ``dataset, old_id`` and ordered ``errors``.

    Missing fields take their default, if they have one.  A row fails for a value outside its list, a missing
    mandatory field, times out of order, or as a repetition: of several good rows of an event and station in one
    dataset the one with the lowest id stays.
    """
    fields = [F.coalesce(cleaned(f.name, f.kind), F.lit(f.default).cast(C.spark_type(f))).alias(f.name)
              for f in C.FIELDS if f.name != "id"]
    rows = archive.select("dataset", F.col("id").alias("old_id"), *fields)
    late = ~checks.time_order_ok(F.col("origin_time"), F.col("p_wave_arrival_time"), F.col("s_wave_arrival_time"))
    errors = [checks.conform_error(), F.when(late, checks.error("checks", "time_order"))]
    judged = materialize(rows.select("*", F.array_compact(F.array(*[e.cast(checks.ERROR_TYPE) for e in errors])).alias("errors"),
                                     F.monotonically_increasing_id().alias("row")), "archive-checked")
    keys = ["dataset", "event_id", "station_id"]
    best = judged.where(F.size("errors") == 0).groupBy(*keys).agg(F.min(F.struct("old_id", "row")).alias("best"))
    out = checks.left_join_skipping_nulls(judged, best, keys)
    again = (F.size("errors") == 0) & (F.col("row") != F.col("best.row"))
    return out.withColumn("errors", F.when(again, F.array(checks.error("dedupe", "duplicate_key").cast(checks.ERROR_TYPE)))
                          .otherwise(F.col("errors"))).drop("best", "row")


def republish(spark: SparkSession, archive: DataFrame, root: str) -> DataFrame:
    """Rebuild an archive, publish each dataset anew under ``root`` with its rejected rows, and return what stays."""
    judged = materialize(rebuild(archive), "archive-rebuilt")
    kept = ids.assign_dense_ids(judged.where(F.size("errors") == 0).drop("errors"), ["event_id", "station_id"], by="dataset")
    kept = materialize(kept.select("dataset", *C.FIELD_NAMES, "old_id"), "archive-kept")
    first = F.get("errors", 0)
    rejects = judged.where(F.size("errors") > 0).select("dataset", "old_id", *[first[c].alias(c) for c in ("reason", "field", "value")])
    for row in judged.select("dataset").distinct().collect():  # a handful of datasets
        own = F.col("dataset").eqNullSafe(F.lit(row.dataset))
        with store.new_version(spark, f"{root.rstrip('/')}/{store.folder_name(row.dataset or '')}") as version:
            store.metadata_for_write(kept.where(own)).write.parquet(f"{version}/metadata")
            rejects.where(own).write.parquet(f"{version}/rejects")
            store.contract_table(spark).coalesce(1).write.parquet(f"{version}/contract")
    return kept


def earthquakes(archive: DataFrame) -> DataFrame:
    """``dataset, event_id, earthquake_dataset, earthquake_id`` of events that are another dataset's earthquake.

    An event points to its nearest match in the lowest dataset that has one, and stands for the event at the end of
    these pointers.  Every pointer leads to a lower dataset, so there are fewer steps than datasets.
    """
    matches = match_events(archive)
    target = F.struct("dataset_a", "gap_s", "distance_km", "event_id_a")
    ways = materialize(matches.groupBy("dataset_b", "event_id_b").agg(F.min(target).alias("to")).select(
        F.col("dataset_b").alias("dataset"), F.col("event_id_b").alias("event_id"),
        F.col("to.dataset_a").alias("earthquake_dataset"), F.col("to.event_id_a").alias("earthquake_id")), "earthquakes")
    while True:
        onward = ways.toDF("earthquake_dataset", "earthquake_id", "next_dataset", "next_id")
        if ways.join(onward, ["earthquake_dataset", "earthquake_id"], "left_semi").isEmpty():
            return ways
        ways = materialize(ways.join(onward, ["earthquake_dataset", "earthquake_id"], "left").select(
            "dataset", "event_id", F.coalesce("next_dataset", "earthquake_dataset").alias("earthquake_dataset"),
            F.when(F.col("next_dataset").isNotNull(), F.col("next_id")).otherwise(F.col("earthquake_id")).alias("earthquake_id")),
            "earthquakes")


def merge_datasets(spark: SparkSession, archive: DataFrame, dest: str) -> DataFrame:
    """Merge all datasets so that each recording of an earthquake at a site stays once; publish and return the rest.

    A row is left out if a lower dataset has a row of the same earthquake from a station at most ``SITE_KM`` away,
    whatever becomes of that row.  Rows left out are written apart, as ``left_out``.

    Rows meet distinct stations of their earthquake in an equi-join on cubes of space, so an earthquake with
    very many rows is spread over its sites.
    """
    columns = archive.columns
    known = archive.join(earthquakes(archive), ["dataset", "event_id"], "left").withColumns({
        "earthquake_id": F.when(F.col("earthquake_dataset").isNotNull(), F.col("earthquake_id")).otherwise(F.col("event_id")),
        "earthquake_dataset": F.coalesce("earthquake_dataset", "dataset")})
    known = materialize(known.select(*columns, "earthquake_dataset", "earthquake_id"), "merged")
    lat, lon = (null_if_sentinel(f"station_{c}") for c in ("latitude", "longitude"))
    sites = known.select("dataset", "earthquake_dataset", "earthquake_id", lat.alias("lat"), lon.alias("lon")) \
        .where("lat is not null and lon is not null").distinct()
    rows = in_own_cell(known.withColumns({"lat": lat, "lon": lon}), CUBE_KM).alias("r")
    # repeated sites are more than Spark expects, and must not be gathered to be sent to all tasks
    others = in_reached_cells(sites, CUBE_KM, SITE_KM).hint("merge").alias("s")
    same = F.lit(True)
    for key in ("earthquake_dataset", "earthquake_id", "x", "y", "z"):
        same = same & (F.col(f"r.{key}") == F.col(f"s.{key}"))
    near = distance_km(*(F.col(c) for c in ("r.lat", "r.lon", "s.lat", "s.lon"))) <= SITE_KM
    held = same & (F.col("s.dataset") < F.col("r.dataset")) & near
    with store.new_version(spark, dest) as version:
        for part, how in (("metadata", "left_anti"), ("left_out", "left_semi")):
            rows.join(others, held, how).drop("lat", "lon", "x", "y", "z").write.parquet(f"{version}/{part}")
    return store.read_part(spark, dest, "metadata")
