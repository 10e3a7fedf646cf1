"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeset.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    ``edges`` has two columns, the ends of each link; direction, repeats and
    self links do not matter.  Returns ``node, component`` for the nodes that
    have a link to another node; an empty graph gives an empty result.

    Alternates the large-star and small-star steps, which hang every node on
    the smallest neighbour known so far, until the links form stars.  Each
    step first reduces the links to one minimum per node and stores it, so the
    join that follows reads two plain tables and Spark can split the partition
    of a node with very many links.
    """
    a, b = edges.columns[:2]
    links = materialize(
        edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where("hi > lo").distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        either = links.select(F.col("lo").alias("node"), F.col("hi").alias("other")).unionByName(
            links.select(F.col("hi").alias("node"), F.col("lo").alias("other")))
        nearest = materialize(either.groupBy("node").agg(F.min("other").alias("least"))
                              .select("node", F.least("node", "least").alias("least")), "links")
        large = materialize(links.join(nearest, links.lo == nearest.node)
                            .select("hi", F.col("least").alias("lo")).distinct(), "links")
        lowest = materialize(large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least")),
                             "links")
        moved = (large.join(lowest, large.hi == lowest.node)
                 .select(F.col("lo").alias("hi"), F.col("least").alias("lo")).where("hi > lo"))
        links = materialize(
            moved.unionByName(lowest.select(F.col("node").alias("hi"), F.col("least").alias("lo")))
            .distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum of the links, to see whether a step changed them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
