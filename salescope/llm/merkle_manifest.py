"""A hash tree over a document table, with a witness for every document.

The manifest's root stands for the whole table: it changes with any document's id, source,
language, length or text. A document's witness holds the digests beside its path to the root,
so that one document can be checked against the root without the others.

Documents of one language form a tree in order of their ids, and the languages' roots form
the tree above them. Trees are built by appending: equal open subtrees join at once, and a
join adds each half's digest to the witnesses of the other half, until the path is complete.
A tree of any size is built in blocks of 4,096 leaves, one task's work. The block roots are
appended in the same way, block by block, and complete the witnesses of the leaves below.
So a language with most of the documents is spread over as many tasks as it has blocks.

Only ids and digests are moved between tasks, never texts.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.workspace import stored

#: What a leaf's digest covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_WITNESS = "array<struct<left: string, right: string>>"
_BESIDE = pa.struct([("left", pa.string()), ("right", pa.string())])


def leaf_digest() -> Column:
    """The digest of a document row. Each value is preceded by its length in bytes, so that no
    two rows run together to the same bytes; a null is a mere hyphen."""
    values = [F.col(name).cast("string") for name in FIELDS]
    framed = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*framed), 256)


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf's digest leads to along a witness."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda digest, beside: F.sha2(F.concat(beside["left"], digest, beside["right"]), 256))


class Appender:
    """A tree of at most ``leaves`` leaves and ``height`` joins that grows by one leaf at a time.

    ``left`` and ``right`` hold, for each leaf and height, the digest on that side of its
    path, or nothing. Open subtrees are kept from the largest to the smallest."""

    def __init__(self, leaves: int, height: int):
        self.left = np.zeros((leaves, height), "S64")
        self.right = np.zeros_like(self.left)
        self.open: list[tuple[int, int, bytes]] = []  # height, first leaf, digest
        self.count = 0

    def append(self, digest: bytes) -> None:
        node = (0, self.count, digest)
        self.count += 1
        while self.open and self.open[-1][0] == node[0]:
            node = self._join(self.open.pop(), node)
        self.open.append(node)

    def _join(self, low: tuple[int, int, bytes], high: tuple[int, int, bytes]) -> tuple[int, int, bytes]:
        height, first, digest = low
        self.right[first : high[1], height] = high[2]
        self.left[high[1] : self.count, height] = digest
        return height + 1, first, sha256(digest + high[2]).hexdigest().encode()

    def close(self) -> bytes:
        """The root. A subtree without a right neighbour rises alone."""
        node = self.open.pop()
        while node[0] < self.left.shape[1]:
            if self.open and self.open[-1][0] == node[0]:
                node = self._join(self.open.pop(), node)
            else:
                node = (node[0] + 1, node[1], sha256(node[2]).hexdigest().encode())
        return node[2]


def _grow_block(nodes: pa.Table, height: int) -> pa.Table:
    """Witnesses and root within one block of a tree, or within the whole of a lower one."""
    nodes = nodes.sort_by("position")
    n = nodes.num_rows
    height = min(height, (nodes["size"][0].as_py() - 1).bit_length())
    tree = Appender(n, height)
    for digest in nodes["digest"].to_pylist():
        tree.append(digest.encode())
    root = tree.close().decode()
    sides = [pa.array(side.ravel(), pa.binary()).cast(pa.string()) for side in (tree.left, tree.right)]
    beside = pa.StructArray.from_arrays(sides, fields=list(_BESIDE))
    witness = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * height, pa.int32()), beside)
    return nodes.append_column("witness", witness).append_column("root", pa.array([root] * n, pa.string()))


def with_witnesses(nodes: DataFrame, height: int) -> DataFrame:
    """Every node's witness, and the root of its tree.

    ``nodes`` has tree, position from 0 on, size (the tree's number of nodes) and digest;
    other columns are kept. A task joins nodes up to ``height`` levels above them."""
    leaves = 1 << height
    schema = T.StructType([*nodes.schema, *T.StructType.fromDDL(f"witness {_WITNESS}, root string")])
    block = F.expr(f"position div {leaves}")
    low = stored(nodes.groupBy("tree", block).applyInArrow(lambda block: _grow_block(block, height), schema), "merkle_blocks")
    if (low.agg(F.max("size")).first()[0] or 0) <= leaves:
        return low
    tops = low.where(F.col("position") % leaves == 0)
    high = with_witnesses(tops.select("tree", block.alias("position"), F.expr(f"(size + {leaves - 1}) div {leaves}").alias("size"), F.col("root").alias("digest")), height)
    high = high.select("tree", F.col("position").alias("block"), F.col("witness").alias("above"), F.col("root").alias("top"))
    joined = low.withColumn("block", block).join(high, ["tree", "block"])
    return joined.select(*nodes.columns, F.concat("witness", "above").alias("witness"), F.col("top").alias("root"))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with place, their number from 0 on in ``order``, without one task sorting all.

    Rows are dealt by ranges of ``order``; a range's rows start after those of the ranges
    before it."""
    dealt = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "merkle_order")
    ranges = dealt.groupBy("range").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    starts = ranges.select("range", before.alias("start"))
    return dealt.withColumn("within", within).join(starts, "range").withColumn("place", F.col("start") + F.col("within") - 1).drop("range", "start", "within")


def document_manifest(docs: DataFrame, height: int = 12) -> DataFrame:
    """doc_id, leaf, subroot, root and witness for each row of ``docs``.

    ``docs`` has doc_id, source, lang, n_chars and text, which may be null; other columns are
    ignored. subroot is the root of the document's language (null counts as one, before all
    others), root that of the table. ``fold("leaf", "witness")`` gives the root. Rows with
    equal ids are ordered by their digests. A single document is its own subroot. An empty
    table gives an empty manifest. Blocks have two to the power of ``height`` leaves.
    """
    leaves = numbered(docs.select("doc_id", "lang", leaf_digest().alias("leaf")), ["lang", "doc_id", "leaf"])
    leaves = stored(leaves, "merkle_leaves")
    langs = numbered(leaves.groupBy("lang").agg(F.min("place").alias("first"), F.count("*").alias("size")), ["first"])
    langs = stored(langs.select(F.col("lang").alias("of"), "first", "size", F.col("place").alias("tree")), "merkle_languages")
    position = (F.col("place") - F.col("first")).alias("position")
    below = with_witnesses(leaves.join(langs, F.col("lang").eqNullSafe(F.col("of"))).select("doc_id", "tree", position, "size", F.col("leaf").alias("digest")), height)
    subroots = below.where("position = 0").select("tree", F.col("root").alias("digest"))
    above = with_witnesses(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(langs.count()).cast("long").alias("size"), "digest"), height)
    above = above.select(F.col("position").alias("tree"), F.col("witness").alias("above"), F.col("root").alias("top"))
    return below.join(above, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("witness", "above").alias("witness")
    )


def check_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each document of ``docs`` checked against the manifest entry of its id: doc_id,
    folded_root, the root that it leads to, and verified, whether that is the manifest's.

    A document without an entry is not in the result, and one with several entries is checked
    against each."""
    now = docs.select("doc_id", leaf_digest().alias("now"))
    folded = manifest.select("doc_id", "root", "witness").join(now, "doc_id").select("doc_id", "root", fold("now", "witness").alias("folded_root"))
    return folded.select("doc_id", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
