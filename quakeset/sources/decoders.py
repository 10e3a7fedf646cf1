"""Waveform decoders for the three text formats.

Each decoder maps a file table to a *components* table with one row per file:
``path, record_key, component, dt, n_samples, peak, error`` plus the source's
keys.  A small function over Arrow batches parts each file into the text of its
head and the numbers behind it, which takes a fraction of the time that Spark's
regular expressions and casts need for every number, and finds the largest of
them.  All else is native expressions on the head.
``with_samples=True`` keeps the decoded samples (m/s^2) for the
waveform store; checks only need the narrow columns.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import to_double
from ..operators import paths

G = 9.80665  # standard gravity, m/s^2 per g

# Header keys that carry citations and provenance text rather than metadata.
DROPPED_KEY_PARTS = ("DATA_CITATION", "DATA_CREATOR", "DATA_MEDIATOR", "_REFERENCE")

# The characters of \s, and those of decimal numbers.  Patterns name them one by one: Java looks such up in a table, but
# tries ranges and classes one after the other, which takes over ten times as long on a text of many numbers.
BLANKS = r" \t\n\x0B\f\r"
NOT_IN_NUMBERS = rf"[^0123456789eE+\-.{BLANKS}]"

# Deletes all characters of decimal numbers and blanks from a text.
NUMERIC = dict.fromkeys(map(ord, "0123456789eE+-. \t\n\x0B\f\r"))

# Accepted ESM units and their factor to m/s^2.
ESM_UNITS = {"cm/s^2": 0.01, "m/s^2": 1.0, "g": G}


def strip(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def only_numbers(body: Column) -> Column:
    """True when a text has no character that decimal numbers lack.

    A cast alone would also take the suffixes and hexadecimal forms of program text, such as ``12d``.
    """
    return ~F.coalesce(body, F.lit("")).rlike(NOT_IN_NUMBERS)


def read_numbers(text: str) -> np.ndarray | None:
    """The words of a text as numbers, or None where one is not a decimal number."""
    if text.translate(NUMERIC):
        return None
    text = text.strip()
    if not text:
        return np.empty(0)
    try:
        return pc.ascii_split_whitespace(pa.scalar(text)).values.cast(pa.float64()).to_numpy()
    except pa.ArrowInvalid:  # also where a number has a plus sign, which Python takes
        pass
    try:
        return np.fromiter(map(float, text.split()), float)
    except ValueError:
        return None


def part_file(content: bytes | None, head: re.Pattern) -> tuple[str | None, np.ndarray | None]:
    """A file's text without CR up to the end of ``head``, and the numbers behind; None for what can't be read."""
    try:
        text = (content or b"").decode().replace("\r", "")
    except UnicodeDecodeError:
        return None, None
    found = head.search(text)
    return (text[:found.end()], read_numbers(text[found.end():])) if found else (None, None)


def with_parts(files: DataFrame, head: str) -> DataFrame:
    """Add ``_head`` and ``_values``, what ``part_file`` finds in ``content``, and ``_largest``, their largest magnitude."""
    pattern = re.compile(head)

    @F.arrow_udf("head string, numbers array<double>, largest double")
    def parts(contents: pa.Array) -> pa.Array:
        heads, numbers = zip(*(part_file(content.as_py(), pattern) for content in contents)) if len(contents) else ((), ())
        largest = [None if values is None or not len(values) else float(max(values.max(), -values.min())) for values in numbers]
        return pa.StructArray.from_arrays([pa.array(heads, pa.string()), pa.array(numbers, pa.list_(pa.float64())),
                                           pa.array(largest, pa.float64())], ["head", "numbers", "largest"])

    # Ship this module's code with the task so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("*", parts("content").alias("_parts")).select(
        "*", F.col("_parts.head").alias("_head"), F.col("_parts.numbers").alias("_values"), F.abs("_parts.largest").alias("_largest"))


def _finish(df: DataFrame, keep: list[str], scale, with_samples: bool) -> DataFrame:
    """Final columns.  ``scale(x)`` maps a raw value to m/s^2 with positive factors only,
    which is monotonic under rounding, so the peak is the scaled largest magnitude."""
    ok = F.col("_error").isNull()
    cols = [F.col(c) for c in keep] + [
        F.when(ok, F.col("_dt")).alias("dt"),
        F.when(ok, F.size("_values").cast("bigint")).alias("n_samples"),
        F.when(ok, scale(F.col("_largest"))).alias("peak"),
        F.col("_error").alias("error"),
    ]
    if with_samples:
        cols.append(F.when(ok, F.transform("_values", scale)).alias("samples"))
    return df.select(*cols)


# ------------------------------------------------------------------ ESM (DYNA ASCII)

DYNA_HEAD = r"^((?:[^\n:]*+:[^\n]*+(?:\n|$))*+)"


def esm_header_map(head: Column) -> Column:
    """'KEY: value' lines -> map, trimmed, last repeat winning, provenance keys dropped."""
    lines = F.filter(F.split(head, "\n"), lambda l: F.instr(l, ":") > 0)
    entries = F.transform(lines, lambda l: F.struct(
        strip(F.substring_index(l, ":", 1)).alias("key"),
        strip(F.substr(l, F.instr(l, ":") + 1)).alias("value")))
    kept = F.filter(entries, lambda e: ~F.exists(
        F.array(*[F.lit(p) for p in DROPPED_KEY_PARTS]), lambda p: F.contains(e["key"], p)))

    def first(found: Column) -> Column:
        return F.filter(found, lambda e, i: F.array_position(found["key"], e["key"]) == i + 1)

    # bound to a variable, so that the lines aren't read anew for every entry
    return F.map_from_entries(F.reverse(F.get(F.transform(F.array(F.reverse(kept)), first), 0)))


def ingest_dyna(files: DataFrame, with_samples: bool = False, keep_all: bool = False) -> DataFrame:
    """Decode ESM ASCII accelerograms (loose files and archive members alike).

    Keeps files whose extension starts with ``.ASC`` and whose orientation
    letter is N, E or Z.  Header lines run up to the first line without a
    colon; every later whitespace-separated token must be a finite number.
    With ``keep_all`` every input row stays, flagged by ``decoded`` (and
    ``accepted`` for the name rule), so one pass over an expanded archive
    serves both the file index and the components.
    """
    p = F.col("path")
    keys = paths.esm_keys(p)
    archive_error = F.col("error") if "error" in files.columns else F.lit(None).cast("string")
    df = files.select("*", paths.esm_accepted(p).alias("accepted"), archive_error.alias("archive_error"))
    df = df.withColumns(keys)
    use = F.col("accepted") & F.col("component").isNotNull() & F.col("archive_error").isNull()
    df = df.withColumn("decoded", use)
    if not keep_all:
        df = df.filter("decoded")
    df = with_parts(df, DYNA_HEAD)
    df = df.select("*", esm_header_map(F.col("_head")).alias("header"))
    h = F.col("header")
    units = F.try_element_at(h, F.lit("UNITS"))
    dtype = F.try_element_at(h, F.lit("DATA_TYPE"))
    unit_map = F.create_map(*[F.lit(x) for kv in ESM_UNITS.items() for x in kv])
    factor = F.when(units.isNull(), F.lit(1.0)).otherwise(F.try_element_at(unit_map, units))
    dt = to_double(F.try_element_at(h, F.lit("SAMPLING_INTERVAL_S")))
    df = df.select("*", factor.alias("_factor"), dt.alias("_dt"))
    bad_token = F.col("_values").isNull() | F.coalesce(F.col("_largest") == float("inf"), F.lit(False))
    bad = ((dtype.isNotNull() & (dtype != "ACCELERATION"))
           | F.col("_factor").isNull() | F.col("_dt").isNull() | bad_token)
    df = df.select("*", F.when(bad, F.lit("parse_error")).alias("_error"))
    keep = ["path", "record_key", "component", "event_id", "station_id", "orientation"]
    if keep_all:
        keep += ["accepted", "archive_error", "decoded"]
    out = _finish(df, keep + ["header"], lambda x: x * F.col("_factor"), with_samples)
    if keep_all:
        gate = F.col("decoded")
        out = out.select(*[F.when(gate, F.col(c)).alias(c) if c in ("dt", "n_samples", "peak", "error", "header", "samples")
                           else F.col(c) for c in out.columns])
    return out.withColumn("header", F.when(F.col("error").isNull(), F.col("header")))


# ------------------------------------------------------------------ K-NET / KiK-net ASCII

KNET_HEAD = r"(?m)^Memo[^\n]*"


def ingest_knet(files: DataFrame, with_samples: bool = False) -> DataFrame:
    """Decode K-NET/KiK-net ASCII files.

    ``dt = 1 / Sampling Freq(Hz)``; each count after the ``Memo`` line is
    scaled by the ``Scale Factor`` a(gal)/b to m/s^2 (DC offset kept).
    """
    p = F.col("path")
    df = files.filter(paths.knet_accepted(p)).withColumns(paths.knet_keys(p))
    df = with_parts(df, KNET_HEAD)
    rate_txt = F.regexp_extract("_head", r"(?m)^Sampling Freq\(Hz\)[ \t]*([^\n]*)", 1)
    rate = to_double(F.regexp_replace(strip(rate_txt), r"(?i)hz$", ""))
    scale_txt = strip(F.regexp_extract("_head", r"(?m)^Scale Factor[ \t]*([^\n]*)", 1))
    scale_re = r"^([^(\s]+)\s*\(gal\)\s*/\s*(\S+)$"
    a = to_double(F.regexp_extract(scale_txt, scale_re, 1))
    b = F.nullif(to_double(F.regexp_extract(scale_txt, scale_re, 2)), F.lit(0.0))
    df = df.select("*", F.try_divide(F.lit(1.0), rate).alias("_dt"),
                   a.alias("_a"), b.alias("_b"))
    bad = F.col("_dt").isNull() | F.col("_a").isNull() | F.col("_b").isNull() | F.col("_values").isNull()
    df = df.select("*", F.when(bad, F.lit("parse_error")).alias("_error"))
    keep = ["path", "record_key", "component", "event_id", "station_id", "orientation", "sensor"]
    return _finish(df, keep, lambda x: x * F.col("_a") / F.col("_b") / F.lit(100.0), with_samples)


# ------------------------------------------------------------------ PEER AT2

AT2_HEAD = r"^[^\n]*(?:\n[^\n]*){0,3}"
AT2_HEADER = r"^\s*NPTS\s*=\s*([+-]?\d+)\s*,\s*DT\s*=\s*([^\s,]+)\s*SEC"


def ingest_at2(files: DataFrame, with_samples: bool = False) -> DataFrame:
    """Decode PEER AT2 files: three title lines, ``NPTS=, DT=`` then samples in g."""
    p = F.col("path")
    df = files.filter(paths.nga_candidate(p)).withColumns(paths.nga_keys(p))
    df = with_parts(df, AT2_HEAD)
    line4 = F.get(F.split("_head", "\n"), 3)
    dt = to_double(F.regexp_extract(line4, AT2_HEADER, 2))
    df = df.select("*", F.when(F.coalesce(line4.rlike(AT2_HEADER), F.lit(False)), dt).alias("_dt"))
    bad = F.col("_dt").isNull() | F.col("_values").isNull()
    df = df.select("*", F.when(bad, F.lit("parse_error")).alias("_error"))
    return _finish(df, ["path", "rsn"], lambda x: x * F.lit(G), with_samples)
