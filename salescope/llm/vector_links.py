"""Embeddings joined on cosine similarity through cover trees.

A cover tree nests levels of centres: the points below a centre lie within its covering
radius, and radii halve from level to level. Two trees are walked together. A pair of nodes
whose centres are further apart than the threshold and both covering radii allow is dropped
with all pairs of points below; what reaches the leaves is checked in double precision.

Equal vectors are joined as one. Each label's vectors are dealt into blocks, every pair of
blocks is one task, and tasks return link counts and the links of a spanning forest, never
all pairs. In many dimensions unrelated points are all about as far apart, so the work for a
label grows with the square of its distinct vectors; its memory does not.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.components import connected_components
from salescope.workspace import stored

#: Vectors of a label in one block.
BLOCK_VECTORS = 2048
#: Points closer than this are not separated any further.
FINEST = 1e-3


class CoverTree:
    """Nodes of (centre, covering radius, members, children) over unit vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.root = self._node(0, np.arange(len(points)), 2.0)

    def _node(self, centre: int, members: np.ndarray, radius: float) -> tuple:
        away = self._distance(centre, members)
        cover = float(away.max())
        if cover <= FINEST:
            return centre, cover, members, None
        while radius / 2 >= cover:
            radius /= 2
        children, rest, next_centre = [], members, centre
        while len(rest):
            near = self._distance(next_centre, rest) <= radius / 2
            near |= rest == next_centre
            children.append(self._node(next_centre, rest[near], radius / 2))
            rest = rest[~near]
            next_centre = int(rest[0]) if len(rest) else -1
        return centre, cover, members, children

    def _distance(self, centre: int, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * (self.points[members] @ self.points[centre])))


def tree_pairs(a: CoverTree, b: CoverTree, cosine: float):
    """Arrays (i, j) of points of ``a`` and ``b`` that may reach ``cosine``, and all that do."""
    reach, same = np.sqrt(2 - 2 * cosine) + 1e-6, a is b
    stack = [(a.root, b.root)]
    while stack:
        one, two = stack.pop()
        if one[3] is None and two[3] is None:
            yield np.repeat(one[2], len(two[2])), np.tile(two[2], len(one[2]))
            continue
        ones, twos = one[3] or [one], two[3] or [two]
        left, right = a.points[[n[0] for n in ones]], b.points[[n[0] for n in twos]]
        apart = np.sqrt(np.maximum(0, 2 - 2 * (left @ right.T)))
        near = apart <= reach + np.array([n[1] for n in ones])[:, None] + np.array([n[1] for n in twos])
        if same and one is two:
            near = np.triu(near)
        singles_i, singles_j = [], []
        for i, j in zip(*np.nonzero(near)):
            if len(ones[i][2]) == len(twos[j][2]) == 1:
                singles_i.append(ones[i][0])
                singles_j.append(twos[j][0])
            else:
                stack.append((ones[i], twos[j]))
        if singles_i:
            yield np.array(singles_i), np.array(singles_j)


def _join_blocks(table: pa.Table, cosine: float) -> pa.Table:
    """(a, b, links): each vector's number of linked vectors (b null), and forest links."""
    ids, copies, block = (table[c].to_numpy() for c in ("rep", "copies", "block"))
    raw = np.stack(table["embedding"].to_numpy()).astype(np.float64)
    norms = np.sqrt((raw * raw).sum(axis=1))
    sides = [np.flatnonzero(block == b) for b in np.unique(block)]
    within = table["i"][0].as_py() == table["j"][0].as_py()
    if len(sides) < 2 and not within:
        return _links([], [], [])
    trees = [CoverTree(raw[s] / norms[s, None]) for s in sides]
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    forest = []
    for i, j in tree_pairs(trees[0], trees[-1], cosine):
        i, j = sides[0][i], sides[-1][j]
        if within:  # a leaf paired with itself has each pair twice
            i, j = np.minimum(i, j), np.maximum(i, j)
            i, j = np.unique(np.stack([i, j])[:, i < j], axis=1)
        true = (raw[i] * raw[j]).sum(axis=1) / (norms[i] * norms[j]) >= cosine
        i, j = i[true], j[true]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        for x, y in zip(i, j):
            if group[x] != group[y]:
                forest.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    some = np.flatnonzero(links)
    return _links(
        [*ids[some].tolist(), *(x for x, _ in forest)], [*[None] * len(some), *(y for _, y in forest)], [*links[some].tolist(), *[0] * len(forest)]
    )


def _links(a: list, b: list, n: list) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(n, pa.int64())})


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine reaches the threshold; n_links
    counts the others linked directly, component_id is the smallest vec_id reachable, and
    kept marks the vector that stands for its component. Null labels, null, empty or zero
    vectors, vectors with null or non-finite components and vectors of different lengths
    link with nothing. Other columns are ignored.
    """
    fit = (
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("key", F.when(fit, F.sha2(F.concat_ws(",", "label", F.col("embedding").cast("array<string>")), 256)))
    keyed = stored(rows.select("vec_id", "key"), "vector_keys")
    distinct = stored(
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding")),
        "vector_keys",
    )
    sizes = stored(distinct.groupBy("label", "length").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")), "vector_keys")
    spread = (
        distinct.join(sizes, ["label", "length"])
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "length", "rep", "copies", "embedding", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    found = stored(
        spread.groupBy("label", "length", "i", "j").applyInArrow(lambda t: _join_blocks(t, cosine), "a long, b long, links long"), "vector_links"
    )
    counts = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    groups = stored(
        distinct.select("key", "rep", "copies")
        .join(counts, F.col("rep") == F.col("a"), "left")
        .join(components, F.col("rep") == F.col("node"), "left")
        .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")),
        "vector_links",
    )
    return keyed.join(groups, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
