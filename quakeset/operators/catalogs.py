"""Catalog normalizers: provider columns -> contract fields, all native expressions.

Each function maps one provider catalog (every column read as text) onto
contract names and types.  Provider codes are recoded with literal lookup
maps, times parsed without zone conversion, and a present-but-unparseable
required value sets ``source_error`` = 'bad_source_value' so the record is
rejected later instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import times
from ..functions.values import (clean_text, first_present, present, to_double,
                                to_double_no_sentinel, to_whole)
from ..sources.decoders import G

# Provider fault-mechanism codes -> contract fault types.
ESM_FAULT_TYPES = {"SS": "Strike-Slip", "NF": "Normal", "TF": "Reverse", "O": "Normal-Oblique"}
KNET_FAULT_TYPES = {"S": "Strike-Slip", "N": "Normal", "R": "Reverse"}
# NGA mechanism index 0..4 -> contract fault types, in this order.
NGA_FAULT_TYPES = ("Strike-Slip", "Normal", "Reverse", "Reverse-Oblique", "Normal-Oblique")
# JMA magnitude type letters -> contract magnitude types (case-sensitive).
KNET_MAGNITUDE_TYPES = {"J": "MJ", "D": "MD", "d": "Md", "V": "MV", "v": "Mv",
                        "W": "Mw", "B": "mb", "S": "Ms"}
# ESM catalog magnitudes in order of preference, with the type each one carries.
ESM_MAGNITUDES = (("EMEC_Mw", "Mw"), ("Mw", "Mw"), ("Ms", "Ms"), ("ML", "ML"))


def map_columns(df: DataFrame, mapping: dict[str, str | None]) -> DataFrame:
    """Keep the listed columns, renaming those that have a target name.

    Names are matched exactly (backticked), so provider headers with dots,
    spaces or trailing blanks need no cleaning first.
    """
    return df.select(*[F.col(f"`{src}`").alias(dst or src) for src, dst in mapping.items()])


def lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def non_blank(c: str) -> Column:
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")


# ------------------------------------------------------------------ ESM

def esm_keys_present() -> Column:
    return (non_blank("event_id") & non_blank("network_code") & non_blank("station_code")
            & non_blank("instrument_code"))


def esm_station_ids(flatfile: DataFrame) -> DataFrame:
    """Keep rows with every key part and build ``network.station.location.instrument``."""
    sid = F.concat_ws(".", F.col("network_code"), F.col("station_code"),
                      F.coalesce(F.col("location_code"), F.lit("")), F.col("instrument_code"))
    return flatfile.filter(esm_keys_present()).withColumn("station_id", sid)


def esm_magnitude() -> dict[str, Column]:
    pick = first_present(*[(to_double(c), F.lit(t)) for c, t in ESM_MAGNITUDES])
    return {"magnitude": pick["value"], "magnitude_type": pick["tag"]}


def esm_fault_vs30() -> dict[str, Column]:
    v = to_double("vs30_m_sec")
    wa = to_double("vs30_m_sec_WA")
    measured = (F.when(v.isNotNull(), F.lit(True)).when(wa.isNotNull(), F.lit(False))
                .otherwise(present("vs30_meas_type")))
    return {"fault_type": lookup(ESM_FAULT_TYPES, F.col("fm_type_code")),
            "vs30": F.coalesce(v, wa), "vs30measured": measured}


def esm_corner_frequencies() -> dict[str, Column]:
    out = {}
    for comp, code in (("h1", "N"), ("h2", "E")):
        hp = lp = None
        for ch in ("U", "V", "W"):  # the last matching channel wins
            hit = F.trim(F.col(f"{ch}_channel_code")) == code
            hp = F.when(hit, to_double(f"{ch}_hp")) if hp is None else F.when(hit, to_double(f"{ch}_hp")).otherwise(hp)
            lp = F.when(hit, to_double(f"{ch}_lp")) if lp is None else F.when(hit, to_double(f"{ch}_lp")).otherwise(lp)
        out[f"lower_cutoff_frequency_{comp}"] = hp
        out[f"upper_cutoff_frequency_{comp}"] = lp
        out[f"lowest_usable_frequency_{comp}"] = hp
    return out


def esm_pga_time() -> dict[str, Column]:
    ot = times.parse_iso("event_time")
    return {"PGA": F.abs(to_double("rotD50_pga")) / 100.0,
            "origin_time": ot,
            "origin_time_resolution": F.when(ot.isNotNull(), F.lit("s")),
            "source_error": F.when(times.unparseable("event_time", ot), F.lit("bad_source_value"))}


def normalize_esm(flatfile: DataFrame) -> DataFrame:
    """ESM flatfile rows as contract fields keyed by (event_id, station_id)."""
    df = esm_station_ids(flatfile)
    cols = {
        "epicentral_distance": to_double("epi_dist"),
        "joyner_boore_distance": to_double("JB_dist"),
        "rupture_distance": to_double("rup_dist"),
        "fault_normal_distance": to_double("Rx_dist"),
        "event_latitude": to_double("ev_latitude"),
        "event_longitude": to_double("ev_longitude"),
        "event_depth": to_double("ev_depth_km"),
        "depth_to_top_of_fault_rupture": to_double("es_z_top"),
        "fault_rupture_width": to_double("es_width"),
        "strike": to_double("es_strike"),
        "dip": to_double("es_dip"),
        "rake": to_double("es_rake"),
        "station_latitude": to_double("st_latitude"),
        "station_longitude": to_double("st_longitude"),
    }
    cols.update(esm_magnitude())
    cols.update(esm_fault_vs30())
    cols.update(esm_corner_frequencies())
    cols.update(esm_pga_time())
    return df.select("event_id", "station_id", *[v.alias(k) for k, v in cols.items()])


# ------------------------------------------------------------------ K-NET

def knet_keys_present() -> Column:
    return non_blank("eq_code") & non_blank("station_code")


def normalize_knet(flatfile: DataFrame) -> DataFrame:
    """K-NET catalog rows with non-blank keys as contract fields (``station_code`` kept bare)."""
    ot = times.parse_iso("origin_meta")
    st = times.parse_compact("new_record_start_utc")
    tp = times.parse_compact("tp_jma")
    ts = times.parse_compact("ts_jma")
    bad = st.isNull() | tp.isNull() | ts.isNull()
    fc0, fc1 = to_double("fc0"), to_double("fc1")
    cols = {
        "origin_time": ot,
        "origin_time_resolution": F.when(ot.isNotNull(), F.lit("s")),
        "start_time": st, "p_wave_arrival_time": tp, "s_wave_arrival_time": ts,
        "epicentral_distance": to_double("repi"),
        "hypocentral_distance": to_double("rhypo"),
        "joyner_boore_distance": to_double("rjb_0"),
        "joyner_boore_distance2": to_double("rjb_1"),
        "rupture_distance": to_double("rrup_0"),
        "rupture_distance2": to_double("rrup_1"),
        "event_latitude": to_double("ev_lat_meta"),
        "event_longitude": to_double("ev_long_meta"),
        "event_depth": to_double("depth_km_meta"),
        "magnitude": to_double("mag_meta"),
        "magnitude_type": lookup(KNET_MAGNITUDE_TYPES, F.col("jma_magtype")),
        "strike": to_double("fnet_strike_0"), "dip": to_double("fnet_dip_0"),
        "rake": to_double("fnet_rake_0"), "strike2": to_double("fnet_strike_1"),
        "dip2": to_double("fnet_dip_1"), "rake2": to_double("fnet_rake_1"),
        "fault_type": lookup(KNET_FAULT_TYPES, F.col("focal_mechanism_ba")),
        "station_latitude": to_double("station_lat"),
        "station_longitude": to_double("station_long"),
        "lower_cutoff_frequency_h1": fc0, "lower_cutoff_frequency_h2": fc0,
        "lowest_usable_frequency_h1": fc0, "lowest_usable_frequency_h2": fc0,
        "upper_cutoff_frequency_h1": fc1, "upper_cutoff_frequency_h2": fc1,
        "filter_type": F.lit("A"), "filter_order": F.lit(4).cast("bigint"),
        "region": F.lit(0).cast("bigint"),
        "PGA": to_double("pga_rotd50"),
        "source_error": F.when(bad, F.lit("bad_source_value")),
    }
    return flatfile.filter(knet_keys_present()).select(
        F.col("eq_code").alias("event_id"), "station_code", *[v.alias(k) for k, v in cols.items()])


def latest_sites(sites: DataFrame) -> DataFrame:
    """One site row per code: the one with the highest line number wins."""
    return sites.groupBy("site_code").agg(
        F.max_by(F.struct("vs30", "vs30_inferred", "vs30_measured", "zp1_0", "zp2_5"), "row_no").alias("s")
    ).select("site_code", "s.*")


def site_values(z_scale: float = 1.0) -> dict[str, Column]:
    measured = F.coalesce(F.trim(F.col("vs30_measured")) == "1", F.lit(False))
    return {"vs30": F.when(measured, to_double("vs30")).otherwise(to_double("vs30_inferred")),
            "vs30measured": measured,
            "z1": to_double("zp1_0") * z_scale, "z2pt5": to_double("zp2_5") * z_scale}


def enrich_sites(catalog: DataFrame, sites: DataFrame, code_col: str = "station_code") -> DataFrame:
    """Attach Vs30, its flag and basin depths by exact site code (no site: flag false).

    The site table is reference data (one row per station of a network); it is
    reduced to one row per code and Spark broadcasts it when its measured size
    is under the broadcast threshold, else it shuffles.
    """
    site = latest_sites(sites)
    site = site.select(F.col("site_code").alias(code_col), *[v.alias(k) for k, v in site_values().items()])
    out = catalog.join(site, code_col, "left")
    return out.withColumn("vs30measured", F.coalesce("vs30measured", F.lit(False)))


def site_flags(sites: DataFrame) -> DataFrame:
    m = F.coalesce(F.trim(F.col("vs30_measured")) == "1", F.lit(False))
    return sites.agg(F.coalesce(F.bool_or(m), F.lit(False)).alias("has_measured"),
                     F.coalesce(F.bool_or(~m), F.lit(False)).alias("has_inferred")) \
        .withColumn("valid", F.col("has_measured") & F.col("has_inferred"))


# ------------------------------------------------------------------ NGA-West2

def nga_origin_time() -> dict[str, Column]:
    year = F.nullif(to_whole("eq_year"), F.lit(-999))
    mody = to_whole("mody")
    hrmn = to_whole("hrmn")
    no_time = hrmn == -999  # any other text that is no time of day makes the row bad
    hour = F.when(no_time, F.lit(0)).otherwise(F.floor(hrmn / 100))
    minute = F.when(no_time, F.lit(0)).otherwise(hrmn % 100)
    ts = F.try_make_timestamp_ntz(year.cast("int"), F.floor(mody / 100).cast("int"),
                                  (mody % 100).cast("int"), hour.cast("int"), minute.cast("int"),
                                  F.lit(0).cast("decimal(16,6)"))
    valid = (year.isNotNull() & mody.isNotNull() & (mody != -999) & (mody >= 0)
             & (no_time | ((hrmn >= 0) & (minute < 60))))
    ot = F.when(valid, ts)
    return {"origin_time": ot,
            "origin_time_resolution": F.when(ot.isNotNull(), F.when(no_time, "D").otherwise("m")),
            "source_error": F.when(ot.isNull(), F.lit("bad_source_value"))}


def nga_station_id() -> Column:
    raw = F.col("station_id_no")
    use_seq = F.trim(raw).startswith("-999")
    seq = F.coalesce(to_whole("station_sequence_number").cast("string"),
                     clean_text("station_sequence_number"))
    return F.when(use_seq, F.concat(F.lit("SSN_"), seq)).otherwise(raw)


def nga_fields() -> dict[str, Column]:
    mech = to_whole("mechanism_based_on_rake_angle")
    names = F.array(*[F.lit(x) for x in NGA_FAULT_TYPES])
    ftype = clean_text("type_of_filter")
    ftype = F.when(ftype.try_cast("double").isin(-999.0, -999999.0), None).otherwise(ftype)
    nroll = to_double("nroll")
    npass = to_double("npass")
    mt = clean_text("magnitude_type")
    return {
        "event_id": F.col("eqid"),
        "station_id": nga_station_id(),
        "fault_type": F.when((mech >= 0) & (mech <= 4), F.get(names, mech.cast("int"))),
        "magnitude_type": F.when(mt != "U", mt),
        "vs30": to_double_no_sentinel("vs30_selected_for_analysis"),
        "vs30measured": F.coalesce(F.trim(F.col("measured_inferred_class")) == "0", F.lit(False)),
        "filter_type": ftype,
        "filter_order": F.when((ftype == "A") & (nroll == 2.5) & (npass == 1.0), F.lit(5))
                         .otherwise(F.lit(0)).cast("bigint"),
        "z1": to_double_no_sentinel("h11_z1_m"),
        "z2pt5": to_double_no_sentinel("h11_z2_5_m") / 1000.0,
        "PGA": to_double_no_sentinel("pga_g") * G,
    }


def normalize_nga(flatfile: DataFrame) -> DataFrame:
    """NGA flatfile rows as contract fields keyed by integer ``rsn``."""
    n = to_double_no_sentinel
    cols = {
        "rsn": to_whole("record_sequence_number"),
        "epicentral_distance": n("epid_km"), "hypocentral_distance": n("hypd_km"),
        "joyner_boore_distance": n("joyner_boore_dist_km"), "rupture_distance": n("clstd_km"),
        "fault_normal_distance": n("rx"),
        "event_latitude": n("hypocenter_latitude_deg"), "event_longitude": n("hypocenter_longitude_deg"),
        "event_depth": n("hypocenter_depth_km"), "magnitude": n("earthquake_magnitude"),
        "depth_to_top_of_fault_rupture": n("depth_to_top_of_fault_rupture_model"),
        "fault_rupture_width": n("fault_rupture_width_km"),
        "strike": n("strike_deg"), "dip": n("dip_deg"), "rake": n("rake_angle_deg"),
        "station_latitude": n("station_latitude"), "station_longitude": n("station_longitude"),
        "lower_cutoff_frequency_h1": n("hp_h1_hz"), "lower_cutoff_frequency_h2": n("hp_h2_hz"),
        "upper_cutoff_frequency_h1": n("lp_h1_hz"), "upper_cutoff_frequency_h2": n("lp_h2_hz"),
        "lowest_usable_frequency_h1": n("lowest_usable_freq_h1_hz"),
        "lowest_usable_frequency_h2": n("lowest_usable_freq_h2_hz"),
        "region": F.lit(0).cast("bigint"),
    }
    cols.update(nga_fields())
    cols.update(nga_origin_time())
    return flatfile.select(*[v.alias(k) for k, v in cols.items()])


def duplicate_rsn(flatfile: DataFrame) -> DataFrame:
    """Record sequence numbers that occur in two or more flatfile rows."""
    return (flatfile.select(to_whole("record_sequence_number").alias("rsn"))
            .where("rsn IS NOT NULL").groupBy("rsn").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
