"""Studies on stored accelerograms: filtered ground motion, records for design, and site amplification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import signals, spectra
from ..session import materialize, scratch_folder
from ..sources import store
from ..sources.files import read_table
from . import knet, published, runs

#: Design spectrum: pseudo-acceleration in m/s2 by period in seconds.
DESIGN = {0.2: 2.5, 0.5: 2.0, 1.0: 1.0, 2.0: 0.5}
#: Frequencies in Hz at which sites are compared.
FREQUENCIES = (0.5, 1, 2, 5, 10, 20)


def process_knet_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Filter and integrate every component of every accepted K-NET record, store the series and return their peaks."""
    dest = scratch_folder(spark, "knet-dataset")
    store.publish(runs.knet_job(spark, root), dest)
    keys = ["event_id", "station_id"]
    corners = store.read_part(spark, dest, "metadata").select(
        *keys, F.col("lower_cutoff_frequency_h1").alias("low"), F.col("upper_cutoff_frequency_h1").alias("high"))
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("samples")) for c in store.COMPONENTS]))
    waves = store.read_part(spark, dest, "waveforms").join(corners, keys).select(*keys, "dt", "low", "high", each)
    series = materialize(signals.ground_motion(waves.where(F.size("samples") > 0)), "ground-motion")
    return series.select(*keys, "component", *[F.array_max(F.transform(c, F.abs)).alias(name) for name, c in (
        ("pga", "acceleration"), ("pgv", "velocity"), ("pgd", "displacement"))])


def choose_records(response: DataFrame, target: dict[float, float], count: int) -> DataFrame:
    """The ``count`` records whose scaled spectra come closest to a target, at most one of each event.

    ``response`` is what ``response_spectra`` gives.  Returns ``dataset, event_id, station_id, rank, scale, misfit``;
    ties go by dataset, event and station.
    """
    wanted = F.create_map(*[F.lit(float(x)) for pair in target.items() for x in pair])
    sa = F.col("sa_rotd50")
    usable = F.coalesce((sa > 0) & (sa < float("inf")), F.lit(False))
    off = F.when(usable, F.ln(F.try_element_at(wanted, F.col("period")) / sa))
    keys = ["dataset", "event_id", "station_id"]
    fits = response.where(F.col("period").isin(*map(float, target))).groupBy(*keys).agg(
        F.count(off).alias("n"), F.exp(F.avg(off)).alias("scale"), F.stddev_pop(off).alias("misfit")).where(F.col("n") == len(target))
    best = fits.groupBy("dataset", "event_id").agg(F.min(F.struct("misfit", "station_id", "scale")).alias("b"))
    first = best.select("dataset", "event_id", "b.*").orderBy("misfit", "dataset", "event_id", "station_id").limit(count)
    order = Window.orderBy("misfit", "dataset", "event_id", "station_id")  # of no more than ``count`` rows
    return first.withColumn("rank", F.row_number().over(order).cast("long")).select(*keys, "rank", "scale", "misfit")


def select_design_records(spark: SparkSession, root: str, target: dict[float, float] = DESIGN, count: int = 7) -> DataFrame:
    """Choose accepted records for a design spectrum, and store their accelerograms, scaled to it."""
    waves = materialize(published.accepted_waveforms(spark, root), "waveforms")
    chosen = materialize(choose_records(spectra.response_spectra(waves.drop("v"), periods=sorted(target)), target, count), "design-records")
    scaled = [F.transform(c, lambda a: a * F.col("scale")).alias(c) for c in store.COMPONENTS]
    waves.join(chosen, ["dataset", "event_id", "station_id"]).select("rank", "dataset", "event_id", "station_id", "dt", *scaled) \
        .write.parquet(scratch_folder(spark, "design-accelerograms"))
    return chosen


def kiknet_site_amplification(spark: SparkSession, root: str) -> DataFrame:
    """How much stronger the surface of each KiK-net station shakes than its borehole, by frequency."""
    job = knet.harmonize_knet(*(read_table(spark, root, t) for t in ("kiknet_flatfile", "knet_sites", "kiknet_files")))
    strengths = signals.band_strengths(store.waveform_rows(job), FREQUENCIES)
    station, sensor = F.substring("station_id", 1, 6), F.right("station_id", F.lit(1))
    pairs = strengths.groupBy("event_id", station.alias("station_code"), "frequency").agg(
        *[F.max(F.when(sensor == digit, F.col("strength"))).alias(name) for digit, name in (("1", "borehole"), ("2", "surface"))])
    ratio = F.ln(F.col("surface") / F.col("borehole"))
    return pairs.where("borehole > 0 and surface > 0").groupBy("station_code", "frequency").agg(
        F.count("*").alias("n_events"), F.exp(F.avg(ratio)).alias("amplification"))
