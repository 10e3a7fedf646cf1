"""Removing boilerplate lines that many sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakeset.session import materialize

#: Size of the sketches, as a power of two, and how far around the limit sites are counted exactly.
SKETCH_BITS, NEAR = 10, 0.2


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines that stand on at least ``min_sites`` different sites.

    ``lines`` has the columns ``key`` and ``site``.  One sketch per line
    estimates its number of sites; where that is within ``NEAR`` of the limit,
    the sites are counted exactly.
    """
    spread = materialize(
        lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)), "spread")
    close = F.col("sites") <= min_sites * (1 + NEAR)
    # distinct pairs first: a line that a third of the rows have is then a few rows
    exact = (lines.join(spread.where(close), "key", "left_semi").select("key", "site").distinct()
             .groupBy("key").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites))
    return spread.where(~close).select("key").unionByName(exact.select("key"))


def remove_shared_lines(docs: DataFrame, site_column: str = "source", min_sites: int = 10,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Delete lines that stand on at least ``min_sites`` different sites from all documents.

    Returns one row per input row: ``doc_id, text, removed_lines``.  Lines are
    compared without the white space around them and count whatever their length;
    blank lines always stay.  A null
    text stays null; a null site does not count as a site; repeated rows get
    equal results; an empty table gives an empty result; other columns are
    ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                         F.col(site_column).cast("string").alias("site"))
    pieces = F.split("text", "\n")
    filled = F.filter(pieces, lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")) != "")
    lines = materialize(
        source.select("doc_id", "site", F.explode(F.array_distinct(F.transform(filled, line_key))).alias("key")),
        "lines")
    shared = materialize(shared_lines(lines, min_sites), "shared-lines")
    found = (lines.join(shared, "key", "left_semi").groupBy(F.col("doc_id").alias("id"))
             .agg(F.collect_set("key").alias("keys")))  # at most the lines of one document
    kept = F.filter(pieces, lambda line: ~F.array_contains("keys", line_key(line)))
    cleaned = F.when(F.col("keys").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("keys").isNull(), 0).otherwise(F.size(pieces) - F.size(kept))
    return source.join(found, source.doc_id.eqNullSafe(found.id), "left").select(
        "doc_id", cleaned.alias("text"), F.coalesce(removed, F.lit(0)).alias("removed_lines"))
