"""Source jobs that start from what providers deliver: delimited catalogs and folders of waveform files.

Each catalog is read as text, its columns get the names that the source jobs
use, and the job then runs as it does on Parquet tables.  The results can be
published with ``quakeset.sources.store.publish``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.catalogs import map_columns
from ..sources.catalogs import scan_catalog
from ..sources import store
from ..sources.files import scan_files
from ..sources.zips import scan_unpacked
from . import esm, knet, nga
from .common import Harmonized

#: Column heads of the K-NET and KiK-net flatfile, and the names used here.
KNET_COLUMNS = {
    "EQ_Code": "eq_code", "StationCode": "station_code", "Origin_Meta": "origin_meta",
    "new_record_start_UTC": "new_record_start_utc", "tP_JMA": "tp_jma", "tS_JMA": "ts_jma",
    "PGA_EW": "pga_ew", "PGA_NS": "pga_ns", "PGA_rotd50": "pga_rotd50",
    "Repi": "repi", "Rhypo": "rhypo", "RJB_0": "rjb_0", "RJB_1": "rjb_1", "Rrup_0": "rrup_0", "Rrup_1": "rrup_1",
    "evLat._Meta": "ev_lat_meta", "evLong._Meta": "ev_long_meta", "Depth. (km)_Meta": "depth_km_meta",
    "Mag._Meta": "mag_meta", "JMA_Magtype": "jma_magtype",
    "fnet_Strike_0": "fnet_strike_0", "fnet_Dip_0": "fnet_dip_0", "fnet_Rake_0": "fnet_rake_0",
    "fnet_Strike_1": "fnet_strike_1", "fnet_Dip_1": "fnet_dip_1", "fnet_Rake_1": "fnet_rake_1",
    "Focal_mechanism_BA": "focal_mechanism_ba", "StationLat.": "station_lat", "StationLong.": "station_long",
    "StationHeight(m)": "station_height_m", "fc0": "fc0", "fc1": "fc1",
}

#: Column heads of the K-NET and KiK-net site database; the second Vs30, with two blanks, is the inferred one.
SITE_COLUMNS = {"Site Code": "site_code", "VS30": "vs30", "VS30  ": "vs30_inferred", "Vs30 measured": "vs30_measured",
                "ZP1.0": "zp1_0", "ZP2.5": "zp2_5"}

#: Column heads of the NGA-West2 flatfile, spelled as there, and the names used here.
NGA_COLUMNS = {
    "Record Sequence Number": "record_sequence_number", "EQID": "eqid", "Station ID  No.": "station_id_no",
    "Station Sequence Number": "station_sequence_number", "EpiD (km)": "epid_km", "HypD (km)": "hypd_km",
    "Joyner-Boore Dist. (km)": "joyner_boore_dist_km", "ClstD (km)": "clstd_km", "Rx": "rx",
    "YEAR": "eq_year", "MODY": "mody", "HRMN": "hrmn",
    "Hypocenter Latitude (deg)": "hypocenter_latitude_deg", "Hypocenter Longitude (deg)": "hypocenter_longitude_deg",
    "Hypocenter Depth (km)": "hypocenter_depth_km", "Earthquake Magnitude": "earthquake_magnitude",
    "Magnitude Type": "magnitude_type", "Depth to Top Of Fault Rupture Model": "depth_to_top_of_fault_rupture_model",
    "Fault Rupture Width (km)": "fault_rupture_width_km", "Strike (deg)": "strike_deg", "Dip (deg)": "dip_deg",
    "Rake Angle (deg)": "rake_angle_deg", "Mechanism Based on Rake Angle": "mechanism_based_on_rake_angle",
    "Vs30 (m/s) selected for analysis": "vs30_selected_for_analysis", "Measured/Inferred Class": "measured_inferred_class",
    "Station Latitude": "station_latitude", "Station Longitude": "station_longitude",
    "Northern CA/Southern CA - H11 Z1 (m)": "h11_z1_m", "Northern CA/Southern CA - H11 Z2.5 (m)": "h11_z2_5_m",
    "Type of Filter": "type_of_filter", "npass": "npass", "nroll": "nroll",
    "HP-H1 (Hz)": "hp_h1_hz", "HP-H2 (Hz)": "hp_h2_hz", "LP-H1 (Hz)": "lp_h1_hz", "LP-H2 (Hz)": "lp_h2_hz",
    "Lowest Usable Freq - H1 (Hz)": "lowest_usable_freq_h1_hz", "Lowest Usable Freq - H2 (H2)": "lowest_usable_freq_h2_hz",
    "PGA (g)": "pga_g",
}


def knet_sites(spark: SparkSession, path: str) -> DataFrame:
    """The site database, its lines numbered in their order."""
    lines = scan_catalog(spark, path, skip_before=2, skip_after=1)
    return map_columns(lines, SITE_COLUMNS).withColumn("row_no", F.monotonically_increasing_id())


def esm_from_files(spark: SparkSession, catalog: str, folder: str) -> Harmonized:
    """The ESM job on a flatfile parted by semicolons and a folder of ASCII files and archives."""
    return esm.harmonize_esm(scan_catalog(spark, catalog, sep=";"), scan_unpacked(spark, folder))


def knet_from_files(spark: SparkSession, catalog: str, sites: str, folder: str) -> Harmonized:
    """The K-NET and KiK-net job on a flatfile with three lines before its head, the site database and a folder."""
    flatfile = map_columns(scan_catalog(spark, catalog, skip_before=3), KNET_COLUMNS)
    return knet.harmonize_knet(flatfile, knet_sites(spark, sites), scan_files(spark, folder))


def nga_from_files(spark: SparkSession, catalog: str, folder: str) -> Harmonized:
    """The NGA-West2 job on a flatfile and a folder of AT2 files."""
    return nga.harmonize_nga(map_columns(scan_catalog(spark, catalog), NGA_COLUMNS), scan_files(spark, folder))


def build_datasets(spark: SparkSession, dest: str, esm: tuple[str, str] | None = None, knet: tuple[str, str, str] | None = None,
                   nga: tuple[str, str] | None = None) -> dict[str, store.Published]:
    """Publish datasets under ``dest`` from the deliveries that are given.

    Each delivery is the path of a catalog, for K-NET and KiK-net also that of the site
    database, and the folder of its waveform files.  A source that fails, for example for want of any waveform
    file, raises before its dataset changes; those before it are published by then.
    """
    readers = {"esm": (esm_from_files, esm), "knet": (knet_from_files, knet), "ngawest2": (nga_from_files, nga)}
    return {name: store.publish(read(spark, *paths), f"{dest.rstrip('/')}/{store.folder_name(name)}")
            for name, (read, paths) in readers.items() if paths}
