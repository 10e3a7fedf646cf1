"""Jobs that publish datasets and measure what the waveform store then holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import paths, records as R, spectra
from ..session import scratch_folder
from ..sources import store
from ..sources.decoders import G
from ..sources.files import read_table
from . import knet, runs

SOURCES = {"esm": runs.esm_job, "knet": runs.knet_job, "ngawest2": runs.nga_job}


def publish_dataset_knet(spark: SparkSession, root: str) -> DataFrame:
    """Publish the K-NET/KiK-net dataset twice to one folder and list what the folder holds."""
    dest = scratch_folder(spark, "knet-dataset")
    for _ in range(2):
        store.publish(runs.knet_job(spark, root), dest)
    item = F.concat_ws("/", "event_id", "station_id").alias("item")
    parts = {
        "metadata": [item, F.col("id").alias("position"), "PGA"],
        "waveforms": [item, "dt", *(F.size(c).cast("long").alias(f"n_{c}") for c in store.COMPONENTS)],
        "rejects": [F.col("record_key").alias("item"), "reason", "field"],
        "contract": [F.col("name").alias("item"), F.col("ordinal").alias("position")],
    }
    out = None
    for part, columns in parts.items():
        rows = store.read_part(spark, dest, part).select(F.lit(part).alias("part"), *columns)
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("part", "item", "position", "PGA", "dt", "n_h1", "n_h2", "n_v", "reason", "field")


def waveform_peaks_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stated PGA of every stored record with the peaks of its stored samples."""
    dest = scratch_folder(spark, "datasets")
    store.publish_archive({name: job(spark, root) for name, job in SOURCES.items()}, dest)
    out = reduce(DataFrame.unionByName, [
        store.waveform_peaks(spark, f"{dest}/{name}").select(F.lit(name).alias("dataset"), "*") for name in SOURCES])
    computed = F.coalesce(F.sqrt(F.col("peak_h1") * F.col("peak_h2")), "peak_h1", "peak_h2", "peak_v")
    ok = F.coalesce(~F.isnan("computed") & (F.abs(F.col("computed") - F.col("PGA")) <= 0.25 * F.abs("PGA")), F.lit(False))
    return out.withColumn("computed", computed).select(
        "dataset", "event_id", "station_id", "peak_h1", "peak_h2", "peak_v", "computed", "PGA", ok.alias("ok"))


def kiknet_sensor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Whether the borehole and the surface record of each KiK-net station and event were accepted."""
    checked = knet.harmonize_knet(*(read_table(spark, root, t) for t in
                                    ("kiknet_flatfile", "knet_sites", "kiknet_files"))).checked
    file = R.first_path()
    found = checked.select(paths.parent_name(file).alias("event_id"),
                           F.substring(paths.base_name(file), 1, 6).alias("station_code"),
                           F.right(file, F.lit(1)).alias("sensor"), (F.size("errors") == 0).alias("good"))

    def state(sensor: str) -> Column:
        good = F.bool_or(F.when(F.col("sensor") == sensor, F.col("good")))
        return F.when(good, "accepted").when(~good, "rejected").otherwise("absent")

    return found.where(F.col("sensor").isin("1", "2")).groupBy("event_id", "station_code").agg(
        state("1").alias("borehole"), state("2").alias("surface")).withColumn(
        "both", (F.col("borehole") == "accepted") & (F.col("surface") == "accepted"))


def significant_duration(samples: Column, dt: Column, energy: Column, low: float = 0.05, high: float = 0.95) -> Column:
    """Seconds between the samples at which the running sum of squares reaches two shares of ``energy``, its total."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("k"), F.lit(0).alias("i"), F.lit(0).alias("j"))

    def step(at: Column, a: Column) -> Column:
        total = at["sum"] + a * a
        return F.struct(total.alias("sum"), (at["k"] + 1).alias("k"),
                        (at["i"] + F.when(total < low * energy, 1).otherwise(0)).alias("i"),
                        (at["j"] + F.when(total < high * energy, 1).otherwise(0)).alias("j"))

    return F.aggregate(samples, start, step, lambda at: F.when(energy > 0, (at["j"] - at["i"]) * dt))


def accepted_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Waveforms of all accepted records of the three sources, labelled by dataset."""
    return reduce(DataFrame.unionByName, [
        store.waveform_rows(job(spark, root)).select(F.lit(name).alias("dataset"), "*") for name, job in SOURCES.items()])


def response_spectra(spark: SparkSession, root: str) -> DataFrame:
    """Orientation-independent response spectra of every accepted record with both horizontals."""
    return spectra.response_spectra(accepted_waveforms(spark, root).drop("v"))


def intensity_measures(spark: SparkSession, root: str) -> DataFrame:
    """Arias intensity, cumulative absolute velocity and significant duration of every accepted component."""
    out = accepted_waveforms(spark, root)
    pairs = F.array(*(F.struct(F.lit(c).alias("component"), F.col(c).alias("samples")) for c in store.COMPONENTS))
    each = out.select("dataset", "event_id", "station_id", "dt", F.inline(pairs)).where(F.size("samples") > 0)
    duration = significant_duration(F.col("samples"), F.col("dt"), F.col("energy"))
    velocity = F.aggregate("samples", F.lit(0.0), lambda s, a: s + F.abs(a)) * F.col("dt")
    each = each.withColumn("energy", F.aggregate("samples", F.lit(0.0), lambda s, a: s + a * a))
    known = ~F.isnan("energy")
    return each.select("dataset", "event_id", "station_id", "component",
                       F.when(known, F.pi() / (2 * G) * F.col("energy") * F.col("dt")).alias("arias"),
                       F.when(known, velocity).alias("cav"), F.when(known, duration).alias("d5_95"))
