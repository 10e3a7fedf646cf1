"""Mixing document sources to target shares by repetition rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quakeset.session import materialize

#: Documents that share one low-discrepancy sequence of draws, on average.
DRAWS = 1000


def word_count(text: Column) -> Column:
    """Number of words between spaces and the control characters tab to carriage return; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: float) -> DataFrame:
    """Share the total size among the sources by weight, each at most ``max_repeat`` times its size.

    ``sizes`` has one row ``source, source_size, documents`` per source.
    Sources take the weights in turn, in code-point order, null last.  What a
    source cannot take is shared again among the others by weight, until none
    is above its limit.  Adds the column ``target``.
    """
    ordered = materialize(sizes.repartitionByRange(F.col("source").asc_nulls_last())
                          .sortWithinPartitions(F.col("source").asc_nulls_last())
                          .withColumn("part", F.spark_partition_id())
                          .withColumn("place", F.monotonically_increasing_id() % (1 << 33)), "sources")
    # one row per partition gives the number of sources before it
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.withColumn("before", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("n")
    turn = (F.col("before") + F.col("place")) % len(weights)
    weighted = materialize(
        ordered.join(before, "part")
        .select("source", "source_size", "documents",
                F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")).alias("weight"),
                (F.col("source_size") * float(max_repeat)).alias("most")), "sources")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, reached = 0.0, None  # target is level times weight, up to the limit
    while level != reached:
        reached = level
        full = F.col("most") <= F.col("weight") * F.lit(reached)
        taken, open_weight = weighted.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_weight:
            break
        level = max(reached, (total - (taken or 0.0)) / open_weight)
    return weighted.select("source", "source_size", "documents",
                           F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, size: Column, id_column: str = "doc_id", source_column: str = "source",
                weights: Sequence[float] = (1, 2, 3), max_repeat: float = 3) -> DataFrame:
    """Decide how often the mix takes each document, so that sources reach target shares.

    Returns one row per input row: ``doc`` (a struct with all input columns,
    so that none can clash), ``size``, ``source_size``, ``target`` of its source
    and ``copies``.  The repetition rate of a source is its target over its
    size; each document is taken floor(rate) times, plus once more with
    probability equal to the fraction.  Nulls form a source of their own; a
    null ``size`` counts as 0; a source of size 0 has rate 0; repeated rows are
    documents of their own; an empty table gives an empty result.

    The draw of a document comes from a sequence that starts at a hash and
    steps by the fraction over the documents of about the same size.  Every
    document keeps exactly its probability, but the words taken stay within
    about one document of the expected number in each group of ``DRAWS``
    documents, where independent draws would scatter.  The groups also keep
    any source, however large, from meeting in one task.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    source, key = F.col(f"doc.`{source_column}`"), F.col(f"doc.`{id_column}`")
    sizes = rows.groupBy(source.alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = materialize(source_targets(sizes, weights, max_repeat), "sources")
    rated = rows.join(targets, source.eqNullSafe(targets.source))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    groups = F.ceil(F.col("documents") / DRAWS)
    rated = rated.select("doc", "size", "source_size", "target", F.floor(rate).alias("whole"),
                         (rate - F.floor(rate)).alias("fraction"), F.pmod(F.xxhash64(key), groups).alias("group"))
    near = Window.partitionBy("doc." + f"`{source_column}`", "group").orderBy("size", F.xxhash64(key, F.lit("order")), key)
    start = F.pmod(F.xxhash64(source, "group"), F.lit(1 << 30)) / (1 << 30)
    place = F.row_number().over(near)
    extra = F.floor(start + place * F.col("fraction")) - F.floor(start + (place - 1) * F.col("fraction"))
    return rated.select("doc", "size", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies"))


def emit_copies(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: every document as many times as the mix takes it."""
    return (mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))
