"""Substring lookup of file names without a cross join.

Finding, for every needle, the files whose base name contains it is a theta
join.  It is blocked on short character n-grams: every base name is exploded
into its distinct n-grams of length 1..K, a needle longer than K is joined
only through its rarest K-gram, and candidates are verified with
``contains``.  A needle of length <= K *is* a gram, so its hit count is the
gram's file count directly.  Gram frequencies come from a partial
aggregation, so a common gram never gathers its files in one task unless a
needle needs them as candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .paths import base_name

K = 4


def grams_of(text: Column, n: int) -> Column:
    """All substrings of length ``n`` of ``text`` (empty when it is shorter)."""
    starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)) \
        .otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(text, i, n))


def name_grams(files: DataFrame, lengths: list[int]) -> DataFrame:
    """Distinct (gram, path) pairs for grams of the given lengths of each base name."""
    name = base_name(F.col("path"))
    grams = F.array_distinct(F.flatten(F.array(*[grams_of(name, n) for n in lengths])))
    return files.select("path", F.explode(grams).alias("gram"))


def match_needles(needles: DataFrame, files: DataFrame, k: int = K) -> DataFrame:
    """For each distinct ``needle``: ``hits`` (files containing it) and ``path`` when hits == 1.

    Only the gram lengths that some needle needs are generated: K for the
    long needles, plus the lengths of the short ones (at most K values).
    """
    distinct = needles.select("needle").filter(F.col("needle").isNotNull() & (F.length("needle") > 0)).distinct()
    short_lengths = [r[0] for r in distinct.filter(F.length("needle") <= k)
                     .select(F.length("needle")).distinct().collect()]
    grams = name_grams(files.select("path"), sorted(set(short_lengths) | {k}))
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n_files"), F.min("path").alias("one_path"))

    short = distinct.filter(F.length("needle") <= k).join(
        freq.withColumnRenamed("gram", "needle"), "needle", "left").select(
        "needle", F.coalesce("n_files", F.lit(0)).alias("hits"),
        F.when(F.col("n_files") == 1, F.col("one_path")).alias("path"))

    longer = distinct.filter(F.length("needle") > k)
    ngrams = longer.select("needle", F.explode(F.array_distinct(grams_of(F.col("needle"), k))).alias("gram"))
    rated = ngrams.join(freq.select("gram", "n_files"), "gram", "left") \
        .withColumn("n_files", F.coalesce("n_files", F.lit(0)))
    rarest = rated.groupBy("needle").agg(F.min_by("gram", F.struct("n_files", "gram")).alias("gram"),
                                         F.min("n_files").alias("n_min"))
    cand = rarest.filter("n_min > 0").join(grams, "gram").filter(
        F.contains(base_name(F.col("path")), F.col("needle")))
    found = cand.groupBy("needle").agg(F.countDistinct("path").alias("hits"), F.min("path").alias("p"))
    long_res = longer.join(found, "needle", "left").select(
        "needle", F.coalesce("hits", F.lit(0)).alias("hits"),
        F.when(F.col("hits") == 1, F.col("p")).alias("path"))
    return short.unionByName(long_res)
