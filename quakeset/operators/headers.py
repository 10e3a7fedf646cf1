"""ESM file headers: per-file entries and the per-record consensus.

A header value is usable for a record only when every present component has
the key with the identical (trimmed) string.  The consensus is computed on the
assembled record row with map higher-order functions, so it needs no extra
shuffle beyond the one that grouped the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import times
from ..functions.values import to_double
from .records import COMPONENTS

# EC8 site classes -> representative Vs30 (m/s).
EC8_VS30 = {"A": 900.0, "B": 580.0, "C": 270.0, "D": 150.0, "E": 100.0}
# Contract fault types; header text is matched against their lower-case form.
FAULT_TYPES = ("Strike-Slip", "Normal", "Reverse", "Reverse-Oblique", "Normal-Oblique")


# Header keys the ESM job reads: agreed values first, then per-component values.
USED_KEYS = (
    "EVENT_ID", "NETWORK", "STATION_CODE", "LOCATION", "INSTRUMENT",
    "EVENT_LATITUDE_DEGREE", "EVENT_LONGITUDE_DEGREE", "EVENT_DEPTH_KM",
    "STATION_LATITUDE_DEGREE", "STATION_LONGITUDE_DEGREE", "EPICENTRAL_DISTANCE_KM",
    "VS30_M/S", "SITE_CLASSIFICATION_EC8", "MAGNITUDE_W", "MAGNITUDE_L", "FOCAL_MECHANISM",
    "EVENT_DATE_YYYYMMDD", "EVENT_TIME_HHMMSS", "FILTER_TYPE", "FILTER_ORDER",
    "DATE_TIME_FIRST_SAMPLE_YYYYMMDD_HHMMSS",
    "PGA_CM/S^2", "LOW_CUT_FREQUENCY_HZ", "HIGH_CUT_FREQUENCY_HZ",
)


def keep_used_keys(components: DataFrame) -> DataFrame:
    """Drop header entries the job never reads, before components are shuffled.

    Agreement on a key depends only on that key's values, so the consensus of
    every kept key is unchanged.
    """
    used = F.array(*[F.lit(k) for k in USED_KEYS])
    return components.withColumn("header", F.map_filter("header", lambda k, v: F.array_contains(used, k)))


def present_components() -> Column:
    return F.array_compact(F.array(*[F.col(c) for c in COMPONENTS]))


def consensus() -> Column:
    """Map of header entries on which all present components agree (NULL on parse error)."""
    comps = present_components()
    ok = ~F.exists(comps, lambda f: f["error"].isNotNull()) & (F.size(comps) > 0)
    first = F.get(comps, 0)["header"]
    agreed = F.map_filter(first, lambda k, v: F.forall(
        comps, lambda f: F.coalesce(F.try_element_at(f["header"], k) == v, F.lit(False))))
    return F.when(ok, agreed)


def agreed(key: str) -> Column:
    return F.try_element_at(F.col("consensus"), F.lit(key))


def agreed_number(key: str) -> Column:
    return to_double(agreed(key))


def own_number(component: str, key: str) -> Column:
    """A component's own header value as a number (blank or bad text is NULL)."""
    v = F.try_element_at(F.col(component)["header"], F.lit(key))
    return to_double(v)


def header_entries(components: DataFrame) -> DataFrame:
    """``path, record_key, component, key, value`` of files decoded without error."""
    return components.filter(F.col("error").isNull()).select(
        "path", "record_key", "component", F.explode("header").alias("key", "value"))


def consensus_entries(records: DataFrame) -> DataFrame:
    return records.select("record_key", F.explode(consensus()).alias("key", "value"))


def header_station_id() -> Column:
    parts = [agreed(k) for k in ("NETWORK", "STATION_CODE", "LOCATION", "INSTRUMENT")]
    return F.when(F.forall(F.array(*parts), lambda p: p.isNotNull()), F.concat_ws(".", *parts))


def ec8_vs30() -> Column:
    text = agreed("SITE_CLASSIFICATION_EC8")
    cls = F.trim(F.substring_index(text, " (inferred", 1))
    m = F.create_map(*[F.lit(x) for kv in EC8_VS30.items() for x in kv])
    return F.try_element_at(m, F.substring(cls, 1, 1))


def header_fault_type() -> Column:
    t = F.lower(F.trim(agreed("FOCAL_MECHANISM")))
    t = F.regexp_replace(t, r" faulting$", "")
    t = F.when(t == "thrust", F.lit("reverse")).otherwise(t)
    m = F.create_map(*[F.lit(x) for v in FAULT_TYPES for x in (v.lower(), v)])
    return F.try_element_at(m, t)


def header_origin_time() -> tuple[Column, Column]:
    day = times.date_from_yyyymmdd(agreed("EVENT_DATE_YYYYMMDD"))
    secs = times.seconds_of_hhmmss(agreed("EVENT_TIME_HHMMSS"))
    ts = F.when(secs.isNotNull(), times.plus_seconds(day, secs)).otherwise(day)
    res = F.when(day.isNull(), None).when(secs.isNotNull(), "s").otherwise("D")
    return ts, res


def header_pga() -> Column:
    h1, h2, v = (own_number(c, "PGA_CM/S^2") for c in COMPONENTS)
    both = h1.isNotNull() & h2.isNotNull()
    return F.when(both, F.sqrt(F.abs(h1) * F.abs(h2)) / 100.0).otherwise(F.abs(v) / 100.0)
