"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakeset.llm.components import connected_components
from quakeset.session import materialize

SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A bit is set when it is set in over half of the XXH64 hashes of all word
    shingles, repeats included.  Letters A-Z are lowered first.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends[:-shingle])] if len(words) > shingle else [0]
    ends = ends[shingle - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), CHUNK):
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[k:k + CHUNK], ends[k:k + CHUNK])],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        """Insert a fingerprint under the chain of parents at its distances."""
        new = len(self.values)
        self.values.append(value)
        self.children.append({})
        at = 0
        while at != new:
            at = self.children[at].setdefault((value ^ self.values[at]).bit_count(), new)

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of all fingerprints at most ``radius`` bits away."""
        open_nodes = [0] if self.values else []
        values, children = self.values, self.children
        while open_nodes:
            at = open_nodes.pop()
            distance = (value ^ values[at]).bit_count()
            if distance <= radius:
                yield at
            below = children[at]
            if below:
                open_nodes += [child for edge, child in below.items()
                               if distance - radius <= edge <= distance + radius]


def link_shard(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints of a shard that are chained within ``radius``.

    Returns position pairs, one for each merge of two chains, so there are
    fewer links than fingerprints however alike they are.  Each chain has a
    tree of its own, and the search of a tree ends at its first hit.
    """
    trees: list[tuple[BKTree, list[int]]] = []
    links = []
    for position, value in enumerate(values):
        joined, rest = [], []
        for tree, members in trees:
            hit = next(tree.within(value, radius), None)
            if hit is None:
                rest.append((tree, members))
            else:
                links.append((members[hit], position))
                joined.append((tree, members))
        joined.sort(key=lambda x: len(x[1]))
        tree, members = joined.pop() if joined else (BKTree(), [])
        tree.add(value)
        members.append(position)
        for other, more in joined:
            for moved, place in zip(other.values, more):
                tree.add(moved)
                members.append(place)
        trees = [*rest, (tree, members)]
    return links


def shard_masks(radius: int) -> list[int]:
    """Bit masks such that fingerprints within ``radius`` agree on all bits of at least one.

    The 64 bits fall into ``radius + 2`` blocks; so many differing bits leave
    at least two blocks untouched, and each mask covers two blocks.
    """
    edges = [round(64 * k / (radius + 2)) for k in range(radius + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are chained by at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id, fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links, itself included.
    Null and empty texts have fingerprint 0, which links like any other.
    Repeated rows get equal results; an empty table gives an empty result;
    other columns are ignored.

    Each distinct fingerprint is one node, so exact copies cost nothing more.
    A node joins one shard per mask of ``shard_masks``; a shard's BK-tree
    travels by key to the task that queries it, and only edges within the
    radius are followed.
    """
    simhash = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    rows = materialize(docs.select(F.col(id_column).alias("doc_id"),
                                   simhash(F.col(text_column).cast("binary")).alias("fingerprint")), "fingerprints")
    nodes = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")

    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in shard_masks(max_bits)]
    keys = F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for k, m in enumerate(signed)))
    shards = nodes.where("node is not null").select("fingerprint", "node", F.explode(keys).alias("shard"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None  # the last shard of a batch may go on in the next one
        for batch in batches:
            batch = batch if left is None else pd.concat([left, batch], ignore_index=True)
            mask, bits = batch["mask"].to_numpy(), batch["bits"].to_numpy()
            cuts = [0, *(np.flatnonzero((mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])) + 1)]
            left = batch.iloc[cuts[-1]:]
            yield linked(batch, cuts)
        if left is not None:
            yield linked(left, [0, len(left)])

    def linked(batch: pd.DataFrame, cuts: list[int]) -> pd.DataFrame:
        values, node, found = batch["fingerprint"].to_numpy(), batch["node"].to_numpy(), []
        for low, high in zip(cuts, cuts[1:]):
            if high - low > 1:
                found += [(node[low + a], node[low + b])
                          for a, b in link_shard([int(v) & (1 << 64) - 1 for v in values[low:high]], max_bits)]
        return pd.DataFrame(found, columns=["a", "b"])

    kind = docs.schema[id_column].dataType.simpleString()
    edges = (shards.select("shard.mask", "shard.bits", "fingerprint", "node")
             .repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint")
             .mapInPandas(link, f"a {kind}, b {kind}"))
    groups = connected_components(edges)
    labels = materialize(
        nodes.join(groups, "node", "left")
        .select(F.col("fingerprint").alias("f"), F.coalesce("component", "node").alias("component_id")), "labels")
    return rows.join(labels, rows.fingerprint == labels.f).select("doc_id", "fingerprint", "component_id")
