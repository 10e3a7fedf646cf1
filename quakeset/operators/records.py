"""Records: the component files of one recording, grouped once.

``assemble_components`` shuffles the narrow components table by
``record_key`` (map-side partial aggregation keeps it cheap) and pivots the
files into ``h1``, ``h2`` and ``v`` structs.  Samples never travel here: every
record-level check needs only ``dt``, the sample count, the peak and, for ESM,
the header map.  NGA records are anchored on a vertical file and matched to
their horizontals by name (``match_nga_siblings``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import paths

COMPONENTS = ("h1", "h2", "v")
FILE_FIELDS = ("path", "dt", "n_samples", "peak", "error")


def _file_struct(df: DataFrame) -> Column:
    fields = [F.col(c) for c in FILE_FIELDS]
    if "header" in df.columns:
        fields.append(F.col("header"))
    return F.struct(*fields)


def assemble_components(components: DataFrame, keys: tuple[str, ...] = ("event_id", "station_id")) -> DataFrame:
    """One row per ``record_key`` with its ``h1``, ``h2`` and ``v`` file structs.

    ``keys`` are columns that are equal for all files of a record (they are
    derived from the shared part of the path) and travel with it.
    """
    file_struct = _file_struct(components)
    aggs = [F.first(k, ignorenulls=True).alias(k) for k in keys]
    aggs += [F.first(F.when(F.col("component") == c, file_struct), ignorenulls=True).alias(c)
             for c in COMPONENTS]
    rec = components.groupBy("record_key").agg(*aggs)
    n_files = sum((F.col(c).isNotNull().cast("bigint") for c in COMPONENTS), F.lit(0).cast("bigint"))
    return rec.withColumn("n_files", n_files)


def record_paths(records: DataFrame) -> DataFrame:
    """``h1_path``, ``h2_path`` and ``v_path`` of each record."""
    return records.withColumns({f"{c}_path": F.col(c)["path"] for c in COMPONENTS})


def first_path(records: DataFrame | None = None) -> Column:
    """The record's h1 file, else h2, else v (used to report a rejected record)."""
    return F.coalesce(*[F.col(c)["path"] for c in COMPONENTS])


def _present() -> list[Column]:
    return [F.col(c) for c in COMPONENTS]


def component_failure() -> Column:
    """First component-level failure of a record, or NULL."""
    comps = _present()
    any_error = F.exists(F.array_compact(F.array(*comps)), lambda f: f["error"].isNotNull())
    dts = F.array_distinct(F.array_compact(F.array(*[c["dt"] for c in comps])))
    empty = F.exists(F.array_compact(F.array(*comps)), lambda f: f["n_samples"] == 0)
    n = F.size(F.array_compact(F.array(*comps)))
    return (F.when(any_error, F.lit("parse_error"))
            .when(n == 0, F.lit("no_waveform"))
            .when(F.size(dts) > 1, F.lit("dt_mismatch"))
            .when(empty, F.lit("empty_waveform")))


def common_dt() -> Column:
    comps = _present()
    return F.get(F.array_compact(F.array(*[c["dt"] for c in comps])), 0)


def check_components(records: DataFrame) -> DataFrame:
    """``record_key, dt, reason``: the first component-level failure of each record."""
    reason = component_failure()
    return records.select(
        "record_key",
        F.when(reason.isNull() | (reason == "empty_waveform"), common_dt()).alias("dt"),
        reason.alias("reason"))


def peaks() -> dict[str, Column]:
    """Per-component peaks (NULL when absent or empty) and the record PGA."""
    p = {c: F.col(c)["peak"] for c in COMPONENTS}
    both = p["h1"].isNotNull() & p["h2"].isNotNull()
    pga = F.when(both, F.sqrt(p["h1"] * p["h2"])).otherwise(F.coalesce(p["h1"], p["h2"], p["v"]))
    return {"peak_h1": p["h1"], "peak_h2": p["h2"], "peak_v": p["v"], "pga": pga}


def peak_acceleration(records: DataFrame) -> DataFrame:
    """``record_key, peak_h1, peak_h2, peak_v, pga`` of records without parse error."""
    ok = ~F.exists(F.array_compact(F.array(*_present())), lambda f: f["error"].isNotNull())
    pk = peaks()
    return records.filter(ok).select("record_key", *[v.alias(k) for k, v in pk.items()])


def available_components() -> Column:
    return F.concat(F.when(F.col("h1").isNotNull(), "H").otherwise(""),
                    F.when(F.col("h2").isNotNull(), "H").otherwise(""),
                    F.when(F.col("v").isNotNull(), "V").otherwise(""))


def sampling_rate(dt: Column) -> Column:
    """1/dt when that is exactly whole in double arithmetic, else 0."""
    rate = F.try_divide(F.lit(1.0), dt)
    whole = rate.isNotNull() & (rate == F.floor(rate)) & (F.abs(rate) < 9.0e18)
    return F.when(whole, rate.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def component_profile(records: DataFrame) -> DataFrame:
    """``record_key, available_components, sampling_rate`` of records without component error."""
    ok = component_failure().isNull()
    return records.filter(ok).select(
        "record_key", available_components().alias("available_components"),
        sampling_rate(common_dt()).alias("sampling_rate"))


# ---------------------------------------------------------------- NGA siblings

def nga_file_names(files: DataFrame) -> DataFrame:
    """NGA acceleration files with their directory, stem, extension and RSN text."""
    p = F.col("path")
    name = paths.base_name(p)
    return files.filter(paths.nga_candidate(p)).select(
        "path", paths.parent_dir(p).alias("dir"), paths.stem(name).alias("stem"),
        paths.extension(name).alias("ext"), paths.nga_rsn_text(p).alias("rsn_text"),
        paths.nga_anchor(p).alias("is_anchor"))


def match_nga_siblings(files: DataFrame) -> DataFrame:
    """Pair each vertical anchor with its horizontals.

    A ``UD`` anchor takes the same name ending in ``NS`` (h1) and ``EW`` (h2).
    A ``DWN`` anchor takes files named stem-minus-``DWN`` + digits, up to two,
    in increasing numeric order of the digits; three or more skip the record.
    Siblings share directory, extension and RSN text, which is the equi-join
    key, so the name test only runs inside one recording's few files.
    """
    names = nga_file_names(files)
    anchors = names.filter("is_anchor").select(
        F.col("path").alias("record_key"), "dir", "ext", "rsn_text",
        F.when(F.col("stem").endswith("DWN"), "DWN").otherwise("UD").alias("kind"),
        F.regexp_replace("stem", "(DWN|UD)$", "").alias("prefix"))
    cands = names.select(F.col("path").alias("c_path"), F.col("dir").alias("c_dir"),
                         F.col("ext").alias("c_ext"), F.col("rsn_text").alias("c_rsn"),
                         F.col("stem").alias("c_stem"))
    rest = F.substring(F.col("c_stem"), F.length("prefix") + 1, F.lit(1 << 30))
    ud_match = (F.col("kind") == "UD") & F.col("c_stem").isin(
        F.concat("prefix", F.lit("NS")), F.concat("prefix", F.lit("EW")))
    dwn_match = ((F.col("kind") == "DWN") & F.col("c_stem").startswith(F.col("prefix"))
                 & rest.rlike(r"^[0-9]+$"))
    joined = anchors.join(
        cands,
        (anchors["dir"] == cands["c_dir"]) & (anchors["ext"] == cands["c_ext"])
        & (anchors["rsn_text"] == cands["c_rsn"]) & (ud_match | dwn_match),
        "left")
    role = (F.when(F.col("c_path").isNull(), None)
            .when(F.col("kind") == "UD",
                  F.when(F.col("c_stem").endswith("NS"), "h1").otherwise("h2"))
            .otherwise("az"))
    az = F.when(role == "az", rest.cast("decimal(38,0)"))
    grouped = joined.groupBy("record_key", "kind").agg(
        F.first(F.when(role == "h1", F.col("c_path")), ignorenulls=True).alias("ud_h1"),
        F.first(F.when(role == "h2", F.col("c_path")), ignorenulls=True).alias("ud_h2"),
        F.array_sort(F.collect_list(F.when(role == "az", F.struct(az.alias("az"), F.col("c_path").alias("path"))))).alias("azs"))
    n_az = F.size("azs")
    skipped = (F.col("kind") == "DWN") & (n_az >= 3)
    h1 = F.when(F.col("kind") == "UD", F.col("ud_h1")).otherwise(F.get("azs", 0)["path"])
    h2 = F.when(F.col("kind") == "UD", F.col("ud_h2")).otherwise(F.get("azs", 1)["path"])
    return grouped.select(
        "record_key",
        F.when(~skipped, h1).alias("h1_path"),
        F.when(~skipped, h2).alias("h2_path"),
        F.when(~skipped, F.col("record_key")).alias("v_path"),
        skipped.alias("skipped"))


def nga_records(siblings: DataFrame, components: DataFrame) -> DataFrame:
    """Attach decoded component structs to matched NGA records (skipped ones dropped).

    The sibling paths are unpivoted into (record_key, component, path) rows,
    joined to the components once on ``path`` and pivoted back by record.
    """
    rec = siblings.filter(~F.col("skipped"))
    long = rec.select("record_key", F.explode(F.array(*[
        F.struct(F.lit(c).alias("component"), F.col(f"{c}_path").alias("path"))
        for c in COMPONENTS])).alias("m")).select("record_key", "m.component", "m.path")
    long = long.filter(F.col("path").isNotNull())
    comp = components.drop("record_key", "component")
    joined = long.join(comp, "path", "left")
    return assemble_components(joined, keys=("rsn",))
