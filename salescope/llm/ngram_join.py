"""Documents joined on the Jaccard similarity of their word shingles, through prefix trees.

Two documents link when the shares of their distinct 5-word shingles reach the threshold.
Links are exact; only documents that cannot have a partner are left out on the way:

1. Equal sets become one. A set of ``n`` shingles needs ``n - ceil(t*n) + k`` of its first
   shingles, in any common order, to hold ``k`` that its partner's first shingles hold too.
   Sets whose first shingles are mostly their own are therefore alone.
2. The rest is ordered by rarity. Partners share one of their rarest shingles, and sets that
   do so, directly or through others, form a cluster.
3. Each cluster is joined in blocks. A block's sets lie in a prefix tree; a search walks it
   with many sets, counts the overlap of a shared prefix once for all sets below it, and goes
   on below with those that the remaining lengths still let reach the threshold. Every link
   is found once and counted; tasks return counts and the links of a spanning forest, never
   all pairs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.components import connected_components
from salescope.workspace import stored
from salescope.llm.wordcodes import mix, shingle_codes, word_codes

#: Shingles gathered in a task before they are sent on.
FLUSH_SHINGLES = 2_000_000
#: Sets of a cluster in one block.
BLOCK_SETS = 1024
#: Memory for the tokens of the sets that search a tree together.
SEARCH_BYTES = 32 << 20


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """The sorted distinct shingle codes of a text; empty without words."""
    return np.unique(shingle_codes(word_codes(text or b""), size))


def _set_id(codes: np.ndarray) -> int:
    return int(mix(np.array([codes.sum(dtype=np.uint64) + np.uint64(len(codes))]) ^ np.bitwise_xor.reduce(mix(codes))).view(np.int64)[0])


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t, size) for t in batch["text"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
            }
        )


def _needed(n: int, threshold: int) -> int:
    """The overlap that a set of ``n`` shares with any partner at least."""
    return -(-threshold * n // 100)


def _first_shingles(batches: Iterator[pa.RecordBatch], size: int, threshold: int, shards: int) -> Iterator[pa.RecordBatch]:
    """For each shard, the first shingles of many sets: codes, owners and the owners' ids."""
    held: dict[int, np.ndarray] = {}
    total = 0

    def flush() -> Iterator[pa.RecordBatch]:
        if not held:
            return
        ids = np.fromiter(held, np.int64, len(held))
        codes = np.concatenate(list(held.values()))
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), [len(c) for c in held.values()])
        mixed = mix(codes)
        shard = ((mixed >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        rows = []
        for s in range(shards):
            if len(part := order[cuts[s] : cuts[s + 1]]):
                mine, local = np.unique(owner[part], return_inverse=True)
                rows.append((s, codes[part].tobytes(), local.astype(np.int32).tobytes(), ids[mine].tobytes()))
        yield pa.record_batch(
            [pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2, 3))],
            names=["shard", "codes", "owners", "set_ids"],
        )
        held.clear()

    for batch in batches:
        for text in batch["text"].to_pylist():
            codes = shingle_set(text, size)
            if len(codes):
                n = len(codes)
                held[_set_id(codes)] = first = codes[: n - _needed(n, threshold) + max(1, n // 8)]
                total += len(first)
            if total >= FLUSH_SHINGLES:
                yield from flush()
                total = 0
    yield from flush()


def _shared_counts(table: pa.Table) -> pa.Table:
    """How many of a shard's first shingles each set shares with another set."""
    codes = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in table["codes"]])
    sets = np.concatenate(
        [np.frombuffer(i.as_py(), np.int64)[np.frombuffer(o.as_py(), np.int32)] for o, i in zip(table["owners"], table["set_ids"])]
    )
    order = np.argsort(codes)
    codes, sets = codes[order], sets[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    several = np.minimum.reduceat(sets, starts) != np.maximum.reduceat(sets, starts)
    shared = np.repeat(several, np.diff(np.append(starts, len(codes))))
    # copies of a set in several tasks name a shingle more than once
    pairs = np.unique(np.stack([sets[shared].view(np.uint64), codes[shared]]), axis=1)[0] if shared.any() else np.empty(0, np.uint64)
    ids, n = np.unique(pairs.view(np.int64), return_counts=True)
    return pa.table({"set_id": pa.array(ids, pa.int64()), "shared": pa.array(n, pa.int64())})


class PrefixTree:
    """Sets of token numbers in a compressed trie, searched by overlap.

    Nodes hold the run of tokens that all sets below them share next. ``sizes`` are the
    sets' full sizes, which may count tokens that no other set has.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()))
        self.sets, self.sizes = [sets[i] for i in self.order], sizes[self.order]
        self.lengths = np.array([len(s) for s in self.sets])
        self.root = self._node(0, len(sets), 0)

    def _node(self, low: int, high: int, depth: int) -> tuple:
        first, last = self.sets[low], self.sets[high - 1]
        n = min(len(first), len(last))
        differ = np.flatnonzero(first[depth:n] != last[depth:n])
        end = depth + int(differ[0]) if len(differ) else n  # sorted, so all between agree too
        rest = int(self.lengths[low:high].max()) - end
        return [low, high, first[depth:end], end, rest, int(self.sizes[low:high].min()), None]

    def _children(self, node: list) -> list:
        if node[6] is None:
            low, high, _, end, *_ = node
            while low < high and len(self.sets[low]) == end:
                low += 1
            node[6], cut = [], low
            heads = [int(s[end]) for s in self.sets[low:high]]
            for k in range(low, high):
                if k + 1 == high or heads[k + 1 - low] != heads[k - low]:
                    node[6].append(self._node(cut, k + 1, end))
                    cut = k + 1
        return node[6]

    def search(self, sets: list[np.ndarray], sizes: np.ndarray, tokens: int, threshold: int) -> Iterator[tuple[int, np.ndarray]]:
        """(number of a set in the tree, numbers of those of ``sets`` that reach the threshold
        with it), for each set in the tree that has any. Token numbers are below ``tokens``."""
        has = np.zeros((tokens, len(sets)), bool)
        for k, own in enumerate(sets):
            has[own, k] = True
        lengths, partner = np.array([len(s) for s in sets]), _needed(sizes, threshold)
        stack = [(self.root, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
        while stack:
            node, live, overlap = stack.pop()
            low, high, run, end, rest, least, _ = node
            overlap = overlap + np.count_nonzero(has[run][:, live], axis=0)
            most = np.minimum(overlap + rest, lengths[live])
            able = (100 + threshold) * most >= threshold * (sizes[live] + np.maximum(least, partner[live]))
            live, overlap = live[able], overlap[able]
            if not len(live):
                continue
            at = low
            while at < high and self.lengths[at] == end:
                hits = live[(100 + threshold) * overlap >= threshold * (sizes[live] + self.sizes[at])]
                if len(hits):
                    yield int(self.order[at]), hits
                at += 1
            if at < high:
                stack.extend((child, live, overlap) for child in self._children(node))


def tree_links(
    sets: list[np.ndarray], sizes: np.ndarray, copies: np.ndarray, one: np.ndarray, two: np.ndarray, threshold: int
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Each set's number of links, and links that connect what all links connect.

    ``one`` and ``two`` number the sets on either side of the links; they are equal or have
    nothing in common. A link with a set counts once for each of its copies.
    """
    tokens, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.uint32)
    rank[np.lexsort((tokens, -counts))] = np.arange(len(tokens), dtype=np.uint32)
    shared = int(np.count_nonzero(counts > 1))  # the others come last and overlap with nothing
    cuts = np.cumsum([0, *(len(s) for s in sets)])
    dense = [np.sort(r[r < shared]) for r in (rank[where[a:b]] for a, b in zip(cuts, cuts[1:]))]
    tree, within = PrefixTree([dense[k] for k in one], sizes[one]), np.array_equal(one, two)
    links, group, forest = np.zeros(len(sets), np.int64), np.arange(len(sets)), []
    width = max(1, SEARCH_BYTES // max(1, shared))
    for some in (two[k : k + width] for k in range(0, len(two), width)):
        for found, hits in tree.search([dense[k] for k in some], sizes[some], shared, threshold):
            own, hits = one[found], some[hits]
            hits = hits[hits != own]
            links[own] += copies[hits].sum()
            if not within:  # else the other set is found in the tree as well
                links[hits] += copies[own]
            while len(hits := hits[group[hits] != group[own]]):
                forest.append((int(own), int(hits[0])))
                group[group == group[hits[0]]] = group[own]
    return links, forest


def _join_block(table: pa.Table, threshold: int) -> pa.Table:
    """(a, b, links): each set's number of links (b null), and forest links."""
    ids, sizes, copies, block = (table[c].to_numpy() for c in ("doc", "n", "copies", "block"))
    one, two = (np.flatnonzero(block == table[c][0].as_py()) for c in ("i", "j"))
    links, forest = np.zeros(len(ids), np.int64), []
    if len(one) and len(two):
        sets = [np.frombuffer(c, np.uint64) for c in table["codes"].to_pylist()]
        links, forest = tree_links(sets, sizes, copies, one, two, threshold)
    some = np.flatnonzero(links)
    a, b = [*ids[some], *(ids[x] for x, _ in forest)], [*[None] * len(some), *(ids[y] for _, y in forest)]
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array([*links[some], *[0] * len(forest)], pa.int64())})


def similar_documents(docs: DataFrame, threshold: int = 75, size: int = 5) -> DataFrame:
    """(doc_id, n_shingles, n_links, component_id) for every document.

    ``docs`` has doc_id (an integer) and text; other columns are ignored. Documents link when
    100 * intersection >= threshold * union; n_links counts the others linked directly, and
    component_id is the smallest doc_id reachable by links. A text of fewer than ``size`` words is one shingle; a null text or one without
    words has none and stays alone. Repeated rows give repeated result rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    described = stored(
        texts.mapInArrow(lambda it: _describe(it, size), "doc_id long, n_shingles long, set_id long"), "ngram_sets"
    )
    sets = stored(
        described.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.count("*").alias("copies")),
        "ngram_sets",
    )
    shards = max(8, math.ceil(described.count() / 1024))
    counts = (
        texts.select("text")
        .mapInArrow(lambda it: _first_shingles(it, size, threshold, shards), "shard long, codes binary, owners binary, set_ids binary")
        .groupBy("shard")
        .applyInArrow(_shared_counts, "set_id long, shared long")
        .groupBy("set_id")
        .agg(F.sum("shared").alias("shared"))
    )
    enough = F.greatest(F.lit(1), F.floor(F.greatest(F.lit(1), F.floor(F.col("n") / 8)) * threshold / 100))
    hopeful = stored(sets.join(counts, "set_id").where(F.col("shared") >= enough).select("doc", "n", "copies"), "ngram_hopeful")

    def codes_of(batches):
        for b in batches:
            codes = [shingle_set(t, size).tobytes() for t in b["text"].to_pylist()]
            yield pa.record_batch({"doc": b["doc"], "n": b["n"], "copies": b["copies"], "codes": pa.array(codes, pa.binary())})

    kept = stored(
        texts.join(hopeful.hint("merge"), texts.doc_id == hopeful.doc)
        .select("doc", "n", "copies", "text")
        .mapInArrow(codes_of, "doc long, n long, copies long, codes binary")
        .dropDuplicates(["doc"]),
        "ngram_hopeful",
    )

    def singly(batches):
        for b in batches:
            sets = [np.frombuffer(c, np.int64) for c in b["codes"].to_pylist()]
            lens = [len(s) for s in sets]
            yield pa.record_batch(
                {"doc": np.repeat(b["doc"].to_numpy(), lens), "n": np.repeat(b["n"].to_numpy(), lens), "code": np.concatenate(sets)}
            )

    tokens = kept.mapInArrow(singly, "doc long, n long, code long")
    frequent = stored(tokens.groupBy("code").agg(F.count("*").alias("df")).where("df > 1"), "ngram_frequent")
    ranked = (
        tokens.join(frequent, "code")
        .groupBy("doc")
        .agg(F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("df", "code"))).alias("shared"))
        .withColumn("need", F.ceil(F.col("n") * threshold / 100))
        .where(F.size("shared") >= F.col("need"))
    )
    rarest = stored(
        ranked.select("doc", F.explode(F.expr("slice(shared, 1, cast(size(shared) - need + 1 as int))")).alias("t")).select(
            "doc", F.col("t.code").alias("code")
        ),
        "ngram_rarest",
    )
    first = stored(rarest.groupBy("code").agg(F.min("doc").alias("b"), F.count("*").alias("df")).where("df > 1"), "ngram_rarest")
    clusters = stored(
        connected_components(rarest.join(first, "code").select(F.col("doc").alias("a"), "b").distinct()), "ngram_clusters"
    )
    blocks = stored(
        clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks")), "ngram_clusters"
    )
    spread = (
        kept.join(clusters, kept.doc == clusters.node)
        .join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc", "n", "copies", "codes")
    )
    found = stored(
        spread.groupBy("component", "i", "j").applyInArrow(lambda t: _join_block(t, threshold), "a long, b long, links long"), "ngram_links"
    )
    linked = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    owners = stored(
        sets.join(linked, F.col("doc") == F.col("a"), "left")
        .join(components, F.col("doc") == F.col("node"), "left")
        .select("set_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "doc").alias("component")),
        "ngram_links",
    )
    return described.join(owners, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "doc_id").alias("component_id")
    )
