"""Stable placement of documents on shards by a permutation-filled lookup table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Slots of the lookup table; a prime, so that every step width visits all slots.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The position in ``shards`` of the owner of each slot.

    Each shard prefers the slots in an order of its own, given by a start and
    a step width that follow from its name.  The shards take turns to claim
    their next free slot, so their numbers of slots differ by one at most, and
    when a shard is added or removed few slots of the others change hands.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > size:
        raise ValueError("shards must be different names, at least one and no more than slots")
    steps = []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        steps.append((int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:], "big") % (size - 1) + 1))
    table, at, free = [-1] * size, [start for start, _ in steps], size
    while free:
        for shard, (_, step) in enumerate(steps):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows ``slot, shard``."""
    owners = F.from_json(F.lit(json.dumps(fill_table(shards, size))), "array<int>")
    names = F.from_json(F.lit(json.dumps(list(shards))), "array<string>")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner"), names.alias("names")).select(
        "slot", F.element_at("names", F.col("owner") + 1).alias("shard"))


def slot_of(key: Column, size: int = TABLE_SIZE) -> Column:
    """The slot of a key; all null keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(size)).cast("int")


def place_on_shards(docs: DataFrame, shards: Sequence[str], id_column: str = "doc_id",
                    size: int = TABLE_SIZE) -> DataFrame:
    """Find the shard of every document by one lookup in a table that all tasks hold.

    Returns one row per input row: ``doc`` (a struct with all input columns, so
    that none can clash), ``slot`` and ``shard``.  Placement depends on the id
    alone, so repeated rows stay together; null ids share a shard; an empty
    table gives an empty result.
    """
    table = F.broadcast(lookup_table(docs.sparkSession, shards, size))  # always ``size`` short rows
    rows = docs.select(F.struct("*").alias("doc")).withColumn("slot", slot_of(F.col(f"doc.`{id_column}`"), size))
    return rows.join(table, "slot").select("doc", "slot", "shard")


def write_shards(placed: DataFrame, folder: str, files: int = 8) -> None:
    """Write the documents as Parquet, one subfolder with at most ``files`` files per shard."""
    part = F.pmod(F.xxhash64("doc"), F.lit(files))
    placed.select("doc", "shard").repartition("shard", part).write.partitionBy("shard").parquet(folder)
