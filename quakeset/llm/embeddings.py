"""Near-duplicate vectors by spherical k-means cells and blocked cosine products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quakeset.llm.components import connected_components
from quakeset.session import materialize

#: Vectors that the cells are fitted on, the ones with the smallest hashes.
SAMPLE = 20_000
#: Vectors per cell, and the most cells there can be, which bounds what is sent to every task.
PER_CELL, MAX_CELLS = 1024, 4096
#: Rows of one side of a block product.
BLOCK = 4096


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def from_bytes(rows: pd.Series, kind: type) -> np.ndarray:
    """Rows of one length that were stored as bytes."""
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres that maximise the cosine of each row with its nearest centre."""
    centres = rows[np.linspace(0, len(rows) - 1, cells).astype(int)]
    for _ in range(rounds):
        home = np.concatenate([(rows[k:k + 4096] @ centres.T).argmax(1) for k in range(0, len(rows), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def visited(visits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of some cells each row visits, by the packed bits of its visits."""
    return (visits[:, cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)


def compare_blocks(a: np.ndarray, b: np.ndarray, visits_a: np.ndarray, home_b: np.ndarray, cell: int,
                   same: bool, threshold: float) -> np.ndarray:
    """Which rows of a block of a cell's own vectors are linked with those of another block there.

    A pair whose rows visit each other's cells meets twice and belongs to the
    lower-numbered cell.
    """
    linked = np.zeros((len(a), len(b)), bool)
    for k in range(0, len(a), 512):
        linked[k:k + 512] = a[k:k + 512] @ b.T >= threshold
    row, column = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    home = home_b[column]
    linked[np.ix_(row, column)] &= (home >= cell) | ~visited(visits_a[row], home)
    if same:
        np.fill_diagonal(linked, False)
    return linked


def spanning_links(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> list[tuple[int, int]]:
    """One link from each linked row to the first row of its component in this block."""
    links, open_a, open_b = [], linked.any(1), linked.any(0)
    while open_a.any():
        front = np.array([open_a.argmax()])
        root = ids_a[front[0]]
        while len(front):
            open_a[front] = False
            reached = np.flatnonzero(linked[front].any(0) & open_b)
            open_b[reached] = False
            links += [(root, x) for x in ids_a[front]] + [(root, x) for x in ids_b[reached]]
            front = np.flatnonzero(linked[:, reached].any(1) & open_a)
    return [(a, b) for a, b in links if a != b]


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           threshold: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and keep one per group.

    Returns one row per input row: ``vec_id, n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own id).  Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths.  Equal vectors are compared once and count
    one by one; an empty table gives an empty result; other columns are
    ignored.

    Cells are fitted by spherical k-means on at most ``SAMPLE`` vectors; every
    vector then goes to its nearest cell.  Partners of a vector may lie across a
    cell's border, so it also visits each cell whose border is within half the
    distance that partners can have.  Of two partners in different cells, at
    least one is that near to the border between them, as their distances from
    it add up to no more than the distance between them: no link is missed.
    Vectors travel as bytes, and the pairs of a cell are
    compared in blocks, so no task holds more than two blocks however full a
    cell is.
    """
    values = F.col(vector_column)
    usable = (F.size(values) > 0) & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) \
        & F.exists(values, lambda x: x != 0)
    rows = materialize(vectors.select(F.col(id_column).alias("vec_id"),
                                      F.when(usable, values).alias("vector")), "vectors")
    nodes = materialize(rows.where("vector is not null").groupBy("vector")
                        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
                        .withColumn("dims", F.size("vector")), "vectors")
    found = []
    for dims, count in nodes.groupBy("dims").count().orderBy("dims").collect():  # one row per vector length
        found.append(_links(nodes.where(F.col("dims") == dims), count, threshold))
    if found:
        links = found[0]
        for more in found[1:]:
            links = links.unionByName(more)
        links = materialize(links, "vector-links")
        groups = connected_components(links.where("other is not null").select("node", "other"))
        counts = links.where("other is null").groupBy("node").agg(F.sum("n").alias("n"))
        nodes = materialize(
            nodes.join(counts, "node", "left").join(groups, "node", "left")
            .select(F.col("vector").alias("v"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "node").alias("component_id")), "vectors")
    else:
        nodes = nodes.select(F.col("vector").alias("v"), F.lit(0).alias("n_links"), F.col("node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(nodes, rows.vector == nodes.v, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def _links(nodes: DataFrame, count: int, threshold: float) -> DataFrame:
    """Links among distinct vectors of one length: rows ``node, n`` to sum up and rows ``node, other``."""
    kind = nodes.schema["node"].dataType
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toPandas()["vector"]
    centres = spherical_kmeans(unit_rows(sample), int(min(MAX_CELLS, max(1, count // PER_CELL), len(sample))))
    # the slack is for rounding, which must not keep both partners at home
    across = 0.5 * np.sqrt(max(0.0, 2 - 2 * threshold)) * np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + 1e-9

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = unit_rows(batch["vector"])
            near = rows @ centres.T
            home = near.argmax(1)
            visits = near >= near.max(1, keepdims=True) - across[home]
            visits[np.arange(len(batch)), home] = True
            packed = np.packbits(visits, axis=1)
            batch = batch[["node", "copies"]].assign(home=home, vector=[row.tobytes() for row in rows],
                                                     visits=[row.tobytes() for row in packed])
            row, cell = np.nonzero(visits)
            yield batch.iloc[row].assign(cell=cell)

    assigned = materialize(nodes.select("node", "copies", "vector").mapInPandas(
        assign, f"node {kind.simpleString()}, copies long, home long, vector binary, visits binary, cell long"), "cells")
    # a cell's own vectors meet all that are there; two visitors never need to meet; at most MAX_CELLS rows
    at_home = F.col("home") == F.col("cell")
    blocks = assigned.groupBy("cell").agg(F.ceil(F.count_if(at_home) / BLOCK).alias("own"),
                                          F.ceil(F.count_if(~at_home) / BLOCK).alias("guests")).where("own > 0")
    place = F.xxhash64("node")
    pairs = assigned.join(F.broadcast(blocks), "cell").withColumn(
        "block", F.when(at_home, F.pmod(place, "own")).otherwise(F.col("own") + F.pmod(place, F.greatest("guests", F.lit(1))))
    ).withColumn("other", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("own") - 1 + F.when(at_home, F.col("guests")).otherwise(0)))).select(
        "cell", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "block", "node", "copies", "vector", "home", "visits")

    ids = "Int64" if isinstance(kind, IntegralType) else "object"  # nullable, and exact for large integers
    types = {"node": ids, "n": "Int64", "other": ids}

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, i, j = key
        a, b = rows[rows["block"] == i], rows[rows["block"] == j]
        if not len(a) or not len(b):
            return pd.DataFrame({"node": [], "n": [], "other": []}).astype(types)
        x = from_bytes(a["vector"], np.float64)
        linked = compare_blocks(x, x if i == j else from_bytes(b["vector"], np.float64), from_bytes(a["visits"], np.uint8),
                                b["home"].to_numpy(), cell, i == j, threshold)
        counts = [(a, linked @ b["copies"].to_numpy())] + ([] if i == j else [(b, a["copies"].to_numpy() @ linked)])
        links = spanning_links(linked, a["node"].to_numpy(), b["node"].to_numpy())
        return pd.concat([*(pd.DataFrame({"node": side["node"], "n": n})[n > 0] for side, n in counts),
                          pd.DataFrame(links, columns=["node", "other"])]).astype(types)

    return pairs.groupBy("cell", "i", "j").applyInPandas(
        compare, f"node {kind.simpleString()}, n long, other {kind.simpleString()}")
