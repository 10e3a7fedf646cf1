"""Reports over a harmonized archive (one metadata table labelled by ``dataset``).

All are aggregations with partial (map-side) combine; the per-event summary
groups by (dataset, event, station) first, so a very large event is spread
over many tasks before its rows are packed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import contract as C
from ..functions.values import is_real_value
from ..sources import store

SENTINELS = (-999.0, -999999.0)


def count_events(archive: DataFrame) -> DataFrame:
    per = archive.filter(F.col("event_id").isNotNull()).groupBy("dataset").agg(
        F.countDistinct("event_id").cast("bigint").alias("n_events"))
    total = per.agg(F.lit("total").alias("dataset"),
                    F.coalesce(F.sum("n_events"), F.lit(0)).cast("bigint").alias("n_events"))
    return per.unionByName(total)


def event_station_summary(archive: DataFrame) -> DataFrame:
    rows = archive.filter(F.col("event_id").isNotNull() & F.col("station_id").isNotNull())
    ev = archive.filter(F.col("event_id").isNotNull()).groupBy("dataset", "event_id").agg(
        F.min_by(F.struct("event_latitude", "event_longitude", "magnitude"), "id").alias("e"))
    st = rows.groupBy("dataset", "event_id", "station_id").agg(
        F.min_by(F.struct("station_latitude", "station_longitude"), "id").alias("s"),
        F.sum(F.coalesce(F.length("available_components"), F.lit(0))).cast("bigint").alias("n_waveforms"))
    return st.join(ev, ["dataset", "event_id"]).select(
        "dataset", "event_id", "station_id", "e.event_latitude", "e.event_longitude", "e.magnitude",
        "s.station_latitude", "s.station_longitude", "n_waveforms")


def _num_json(x: Column, digits: int) -> Column:
    """Half-to-even rounding to ``digits`` decimals; whole numbers without fraction; NULL/NaN as null."""
    scale = 10.0 ** digits
    r = F.rint(x * scale) / scale
    whole = r == F.floor(r)
    txt = F.when(whole & (F.abs(r) < 1e15), F.format_string("%d", r.cast("bigint"))) \
        .otherwise(r.cast("string"))
    return F.when(x.isNull() | F.isnan(x), F.lit("null")).otherwise(txt)


def event_map_json(archive: DataFrame) -> DataFrame:
    s = event_station_summary(archive)
    station_txt = F.concat_ws(",", _num_json(F.col("station_latitude"), 3),
                              _num_json(F.col("station_longitude"), 3),
                              F.col("n_waveforms").cast("string"))
    per_event = s.groupBy("dataset", "event_id").agg(
        F.first(F.concat_ws(",", _num_json(F.col("event_latitude"), 3),
                            _num_json(F.col("event_longitude"), 3),
                            _num_json(F.col("magnitude"), 1))).alias("head"),
        F.array_sort(F.collect_list(F.struct("station_id", station_txt.alias("t")))).alias("st"))
    body = F.array_join(F.transform("st", lambda x: x["t"]), ",")
    return per_event.select("dataset", "event_id", F.concat(
        F.lit("["), F.col("head"), F.when(F.size("st") > 0, F.concat(F.lit(","), body)).otherwise(""),
        F.lit("]")).alias("json"))


def column_completeness(archive: DataFrame) -> DataFrame:
    fields = archive.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        text = isinstance(f.dataType, T.StringType)
        numeric = isinstance(f.dataType, T.NumericType)
        c = F.col(f"`{f.name}`")
        good = is_real_value(c, True) if text else (is_real_value(c, False) if numeric else c.isNotNull())
        aggs.append(F.count_if(good).alias(f"g{len(aggs)}"))
    one = archive.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).cast("bigint").alias("ordinal"),
                                         F.col(f"g{i + 1}").alias("good")) for i, f in enumerate(fields)]))
    return one.select("_rows", stack.alias("x")).select(
        "x.column", "x.ordinal",
        F.when(F.col("_rows") == 0, F.lit(0)).otherwise(
            F.floor(F.col("x.good") * 100 / F.col("_rows"))).cast("bigint").alias("pct"))


def rank_complete_columns(profile: DataFrame, above: int = 95) -> DataFrame:
    w = Window.orderBy(F.desc("pct"), F.asc("ordinal"))
    return profile.filter(F.col("pct") > above).select(
        F.row_number().over(w).cast("bigint").alias("rank"), "column", "pct")


def approx_distinct_stations(archive: DataFrame, rsd: float = 0.02) -> DataFrame:
    return archive.groupBy("dataset").agg(
        F.approx_count_distinct("station_id", rsd).cast("bigint").alias("n_stations"),
        F.approx_count_distinct("event_id", rsd).cast("bigint").alias("n_events"))


def pga_percentiles_by_magnitude(archive: DataFrame, accuracy: int = 10000) -> DataFrame:
    ok = (F.col("magnitude").isNotNull() & ~F.isnan("magnitude") & F.col("PGA").isNotNull()
          & ~F.isnan("PGA") & (F.col("PGA") > 0))
    return archive.filter(ok).groupBy((F.floor(F.col("magnitude") * 2) / 2).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("PGA", 0.5, accuracy).alias("p50"),
        F.percentile_approx("PGA", 0.9, accuracy).alias("p90"))


def records_rollup(archive: DataFrame) -> DataFrame:
    df = archive.withColumn("year", F.year("origin_time").cast("bigint"))
    g = df.rollup("dataset", "year").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("event_id").alias("n_events"),
        F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "dataset_year").when(F.col("_gid") == 1, "dataset").otherwise("total")
    return g.select(level.alias("level"), "dataset", "year",
                    F.col("n_records").cast("bigint"), F.col("n_events").cast("bigint"))


def top_stations(archive: DataFrame, n: int = 20) -> DataFrame:
    per = archive.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("event_id").alias("n_events"))
    top = per.orderBy(F.desc("n_records"), F.asc("station_id")).limit(n)
    w = Window.orderBy(F.desc("n_records"), F.asc("station_id"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "station_id",
                      F.col("n_records").cast("bigint"), F.col("n_events").cast("bigint"))


def cross_dataset_events(archive: DataFrame) -> DataFrame:
    per = archive.filter(F.col("event_id").isNotNull()).groupBy("event_id", "dataset").agg(
        F.count(F.lit(1)).alias("n"))
    return per.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_datasets"),
        F.sum("n").cast("bigint").alias("n_records"),
        F.array_sort(F.collect_list("dataset")).alias("datasets")).filter("n_datasets >= 2")


def check_domains(archive: DataFrame) -> DataFrame:
    checks = [F.when(F.col(f.name).isNotNull() & ~F.col(f.name).isin(*f.values),
                     F.struct(F.lit(f.name).alias("field"), F.col(f.name).cast("string").alias("value")))
              for f in C.value_list_fields()]
    return archive.select("dataset", "id", F.coalesce(*checks).alias("v")).filter(
        F.col("v").isNotNull()).select("dataset", "id", "v.field", "v.value")


def check_mandatory(archive: DataFrame) -> DataFrame:
    names = C.mandatory_fields()
    flags = []
    for n in names:
        c = F.col(n)
        miss = c.isNull() | F.isnan(c) if C.BY_NAME[n].kind == "float" else c.isNull()
        flags.append(F.when(miss, F.lit(n)))
    arr = F.array_compact(F.array(*flags))
    return archive.select("dataset", "id", arr.alias("m")).filter(F.size("m") > 0).select(
        "dataset", "id", F.get("m", 0).alias("field"), F.size("m").cast("bigint").alias("n_missing"))


def report_folders(spark: SparkSession, root: str, map_data: str) -> DataFrame:
    """Report on every published dataset under ``root`` and write the map data of those that can be read.

    One row per dataset: ``dataset, readable, n_records, n_events, n_stations, n_waveforms``.  A dataset whose
    metadata can't be read whole has nulls for its counts and no map data, and the others are not
    affected.  ``map_data`` becomes a folder of JSON lines, one per event, with a subfolder for each dataset.
    """
    schema = "dataset string, readable boolean, n_records long, n_events long, n_stations long, n_waveforms long"
    found = []
    for name, folder in store.dataset_folders(spark, root).items():
        try:
            table = store.read_part(spark, folder, "metadata")
            store.check_readable(table)
            counts = table.agg(F.count(F.lit(1)), F.count_distinct("event_id"), F.count_distinct("station_id"),
                               F.coalesce(F.sum(F.length("available_components")), F.lit(0)))
            found.append((name, True, *counts.first()))
        except Exception:  # whatever the damage, only this dataset is left out
            found.append((name, False, None, None, None, None))
            continue
        event_map_json(table.withColumn("dataset", F.lit(name))).select("json").write.text(
            f"{map_data.rstrip('/')}/{store.folder_name(name)}")
    return spark.createDataFrame(found, schema)
