"""File-name rules of the three archive layouts, as native column expressions.

``filter_files`` decides which files start or join a record, and
``parse_path_keys`` derives the join keys (event, station, orientation, sensor
or record sequence number) and the ``record_key`` that groups the component
files of one recording.  The record key is the path with its orientation token
removed, so sibling files share it by construction and grouping by it needs
no lookup of one file from another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCES = ("esm", "knet", "nga")

# Orientation letter / extension letters -> contract component.
ESM_COMPONENTS = {"N": "h1", "E": "h2", "Z": "v"}
KNET_COMPONENTS = {"EW": "h1", "NS": "h2", "UD": "v"}

KNET_EXTENSION = r"\.(EW|NS|UD)([12]?)$"


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def parent_dir(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def parent_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)


def stem(name: Column) -> Column:
    """Name without its last extension (leading dots are not extensions)."""
    return F.regexp_replace(name, r"(?<=[^.])\.[^./]*$", "")


def extension(name: Column) -> Column:
    return F.regexp_extract(name, r"(?<=[^.])(\.[^./]*)$", 1)


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


# ---------------------------------------------------------------- acceptance

def esm_accepted(path: Column) -> Column:
    return extension(base_name(path)).startswith(".ASC")


def knet_accepted(path: Column) -> Column:
    return base_name(path).rlike(KNET_EXTENSION)


def nga_candidate(path: Column) -> Column:
    """Any NGA acceleration file: name starts RSN and extension starts .AT."""
    name = base_name(path)
    return name.startswith("RSN") & extension(name).startswith(".AT")


def nga_anchor(path: Column) -> Column:
    """A vertical NGA file that starts a record."""
    name = base_name(path)
    st = stem(name)
    return (nga_candidate(path) & (F.instr(name, "_") - 1 > 3)
            & (st.endswith("UD") | st.endswith("DWN")))


def filter_files(files: DataFrame, source: str, path_col: str = "path") -> DataFrame:
    """Add ``accepted``: whether a file starts or joins a record of ``source``."""
    p = F.col(path_col)
    rule = {"esm": esm_accepted, "knet": knet_accepted, "nga": nga_anchor}[source]
    return files.withColumn("accepted", F.coalesce(rule(p), F.lit(False)))


# ---------------------------------------------------------------- keys

def esm_keys(path: Column) -> dict[str, Column]:
    name = base_name(path)
    head4 = F.array_join(F.slice(F.split(name, r"\."), 1, 4), ".")
    station = F.substring(head4, F.lit(1), F.length(head4) - 1)
    orientation = F.substring(head4, -1, 1)
    suffix = F.substring(name, F.length(head4) + 1, F.lit(1 << 30))
    event = stem(parent_name(path))
    record_key = F.concat(parent_dir(path), F.lit("/"), station, suffix)
    return {"event_id": event, "station_id": station, "orientation": orientation,
            "record_key": record_key,
            "component": _lookup(ESM_COMPONENTS, orientation)}


def knet_keys(path: Column) -> dict[str, Column]:
    name = base_name(path)
    orientation = F.regexp_extract(name, KNET_EXTENSION, 1)
    return {"event_id": parent_name(path),
            "station_id": F.substring(name, 1, 6),
            "orientation": orientation,
            "sensor": F.regexp_extract(name, KNET_EXTENSION, 2),
            "record_key": F.regexp_replace(path, KNET_EXTENSION, ".$2"),
            "component": _lookup(KNET_COMPONENTS, orientation)}


def nga_rsn_text(path: Column) -> Column:
    return F.regexp_extract(base_name(path), r"^RSN([^_]*)_", 1)


def nga_keys(path: Column) -> dict[str, Column]:
    return {"rsn": nga_rsn_text(path).try_cast("bigint")}


def with_keys(df: DataFrame, source: str, path_col: str = "path") -> DataFrame:
    p = F.col(path_col)
    keys = {"esm": esm_keys, "knet": knet_keys, "nga": nga_keys}[source](p)
    return df.withColumns(keys)


def parse_path_keys(files_by_source: dict[str, DataFrame]) -> DataFrame:
    """Keys of every accepted file (plus NGA horizontals) of the three sources.

    ``files_by_source`` maps 'esm', 'knet' and 'nga' to file tables (ESM after
    archive expansion).  Columns not defined for a source are NULL.
    """
    out = []
    null_s = F.lit(None).cast("string")
    for source, files in files_by_source.items():
        p = F.col("path")
        if source == "esm":
            k = esm_keys(p)
            df = files.filter(esm_accepted(p)).select(
                "path", F.lit("esm").alias("source"), k["event_id"].alias("event_id"),
                k["station_id"].alias("station_id"), k["orientation"].alias("orientation"),
                null_s.alias("sensor"), F.lit(None).cast("bigint").alias("rsn"))
        elif source == "knet":
            k = knet_keys(p)
            df = files.filter(knet_accepted(p)).select(
                "path", F.lit("knet").alias("source"), k["event_id"].alias("event_id"),
                k["station_id"].alias("station_id"), k["orientation"].alias("orientation"),
                k["sensor"].alias("sensor"), F.lit(None).cast("bigint").alias("rsn"))
        else:
            df = files.filter(nga_candidate(p)).select(
                "path", F.lit("nga").alias("source"), null_s.alias("event_id"),
                null_s.alias("station_id"), null_s.alias("orientation"), null_s.alias("sensor"),
                nga_keys(p)["rsn"].alias("rsn"))
        out.append(df)
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result
