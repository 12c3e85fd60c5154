"""Passages that an earlier document already has, found by distributed prefix doubling.

Every position of a text gets a rank that names the bytes starting there. Ranks grow by
doubling: two ranks of 8 bytes name 16, two of those name 20 and 32 bytes, and two of 32
name the 50 bytes that count as a repeat. Ranks are 64-bit fingerprints, so tasks agree on
them without a global sort, and Spark brings equal ranks together in between:

1. By ranks of 20 bytes. Each 50-byte string is filed under the smallest 20-byte rank in it;
   neighbouring strings with the same one form a cell. Cells whose rank is found nowhere
   else are unique and end here; a cell that an earlier document has whole is repeated.
2. By ranks of 50 bytes, for the strings of the cells that stay open: other text around the
   same 20 bytes, as at the edges of a copied passage.

Documents form blocks of neighbouring ids, and ranks are compared in shards, so neither a
hot passage nor a large group of copies ends up in one task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.workspace import stored
from salescope.llm.wordcodes import mix

#: Bytes of a repeat, and of the ranks that it is filed under.
SPAN, SEED = 50, 20
#: Text bytes read in a task before their ranks are sent on.
FLUSH_BYTES = 24 << 20

_RANKS = "shard long, block long, seeds binary, codes binary, owners binary, docs binary"
_FIRST = "block long, codes binary, firsts binary"
_SPANS = pa.list_(pa.field("element", pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def _pair(ranks: np.ndarray, apart: int) -> np.ndarray:
    """Ranks of longer strings: each rank joined with the one ``apart`` bytes further on."""
    return mix(ranks[:-apart] * np.uint64(0x9E3779B97F4A7C15) + ranks[apart:])


def cells(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, seeds, codes, ranks): the first string of each cell, the cell's 20-byte rank,
    its code, and the ranks of all 50-byte strings. Equal codes mean equal strings inside."""
    if len(text) < SPAN:
        none = np.empty(0, np.uint64)
        return np.empty(0, np.int64), none, none, none
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    sixteen = _pair(eight, 8)
    least = _pair(sixteen, SEED - 16)
    spans = _pair(_pair(sixteen, 16), SPAN - 32)
    reach, width = 1, SPAN - SEED + 1
    while reach < width:  # the smallest rank of 1, 2, 4, ... neighbours
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return starts, least[starts], mix(np.add.reduceat(mix(spans), starts)), spans


def _send(held: dict[int, list], shards: int) -> Iterator[pa.RecordBatch]:
    """Rows of (shard, block) with the seeds, codes and documents gathered for each block."""
    for block, parts in held.items():
        seeds, codes = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
        ids = np.array([p[0] for p in parts], np.int64)
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), [len(p[1]) for p in parts])
        mixed = mix(seeds)
        shard = ((mixed >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        rows = []
        for s in range(shards):
            if len(part := order[cuts[s] : cuts[s + 1]]):
                mine, local = np.unique(owner[part], return_inverse=True)
                rows.append((s, mixed[part].astype(np.uint32).tobytes(), codes[part].tobytes(), local.astype(np.int32).tobytes(), ids[mine].tobytes()))
        yield pa.record_batch(
            [
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([block] * len(rows), pa.int64()),
                *(pa.array([r[k] for r in rows], pa.binary()) for k in (1, 2, 3, 4)),
            ],
            names=["shard", "block", "seeds", "codes", "owners", "docs"],
        )
    held.clear()


def _cells_of(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    held, size = defaultdict(list), 0
    for batch in batches:
        for doc, block, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "block", "text"))):
            if text and len(text) >= SPAN:
                _, seeds, codes, _ = cells(text)
                held[block].append((doc, seeds, codes))
                size += len(text)
            if size >= FLUSH_BYTES:
                yield from _send(held, shards)
                size = 0
    yield from _send(held, shards)


def _firsts(table: pa.Table) -> pa.Table:
    """For each block, the codes that an earlier document has, with the first document, and
    the codes that stay open, with a first document of -1 below their seed's own."""
    n = [len(x) // 8 for x in table["codes"].to_pylist()]
    seeds = np.concatenate([np.frombuffer(x, np.uint32) for x in table["seeds"].to_pylist()])
    codes = np.concatenate([np.frombuffer(x, np.uint64) for x in table["codes"].to_pylist()])
    docs = np.concatenate(
        [np.frombuffer(d, np.int64)[np.frombuffer(o, np.int32)] for o, d in zip(table["owners"].to_pylist(), table["docs"].to_pylist())]
    )
    row = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((docs, codes, seeds))
    seeds, codes, docs, row = seeds[order], codes[order], docs[order], row[order]
    new_seed = np.append(True, seeds[1:] != seeds[:-1])
    new_code = new_seed | np.append(True, codes[1:] != codes[:-1])
    starts = np.flatnonzero(new_code)
    first = np.repeat(docs[starts], np.diff(np.append(starts, len(docs))))
    seed_starts = np.flatnonzero(new_seed)
    lengths = np.diff(np.append(seed_starts, len(docs)))
    several = np.repeat(np.minimum.reduceat(docs, seed_starts) != np.maximum.reduceat(docs, seed_starts), lengths)
    variants = np.repeat(np.add.reduceat(new_code.astype(np.int64), seed_starts) > 1, lengths)
    told = (first < docs) | (several & variants)
    blocks, out = np.array(table["block"].to_pylist(), np.int64), {"block": [], "codes": [], "firsts": []}
    where = blocks[row[told]]
    by_block = np.argsort(where, kind="stable")
    where, codes, first = where[by_block], codes[told][by_block], first[told][by_block]
    for block in np.unique(where):
        a, b = np.searchsorted(where, [block, block + 1])
        mine, at = np.unique(codes[a:b], return_index=True)
        out["block"].append(int(block))
        out["codes"].append(mine.tobytes())
        out["firsts"].append(first[a:b][at].tobytes())
    return pa.table(out, schema=pa.schema([("block", pa.int64()), ("codes", pa.binary()), ("firsts", pa.binary())]))


class _Known:
    """Looks up the first document of codes; those never told have none."""

    def __init__(self, told: pa.Table):
        codes = [np.frombuffer(x, np.uint64) for x in told["codes"].to_pylist()]
        firsts = [np.frombuffer(x, np.int64) for x in told["firsts"].to_pylist()]
        self.codes = np.concatenate([np.empty(0, np.uint64), *codes])
        order = np.argsort(self.codes)
        self.codes, self.firsts = self.codes[order], np.concatenate([np.empty(0, np.int64), *firsts])[order]

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.codes):
            return np.zeros(len(codes), bool), np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return self.codes[at] == codes, self.firsts[at]


def _open_strings(texts: pa.Table, told: pa.Table, shards: int) -> pa.Table:
    """The 50-byte ranks of the cells that are told, but not repeated whole."""
    known, held = _Known(told), defaultdict(list)
    for doc, block, text in zip(*(texts[c].to_pylist() for c in ("doc_id", "block", "text"))):
        if text and len(text) >= SPAN:
            starts, _, codes, ranks = cells(text)
            found, first = known(codes)
            is_open = np.repeat(found & (first >= doc), np.diff(np.append(starts, len(ranks))))
            if is_open.any():
                held[block].append((doc, ranks[is_open], ranks[is_open]))
    batches = list(_send(held, shards))
    return pa.Table.from_batches(batches, schema=batches[0].schema if batches else _empty(_RANKS))


def _empty(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in ddl.split(", "))])


def removed(text: bytes, doc: int, known: _Known) -> np.ndarray:
    """Flags the bytes covered by strings that an earlier document has."""
    starts, _, codes, ranks = cells(text)
    gone = np.zeros(len(text) + 1, np.int32)
    if len(starts):
        whole, first = known(codes)
        single, own_first = known(ranks)
        hit = np.repeat(whole & (first < doc), np.diff(np.append(starts, len(ranks)))) | (single & (own_first < doc))
        at = np.flatnonzero(hit)
        gone[at] += 1
        gone[at + SPAN] -= 1
    return np.cumsum(gone[:-1]) > 0


def _cut(texts: pa.Table, told: pa.Table) -> pa.Table:
    known, kept, spans = _Known(told), [], []
    for doc, text in zip(texts["doc_id"].to_pylist(), texts["text"].to_pylist()):
        text = text or b""
        gone = removed(text, doc, known)
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
    return pa.table({"doc_id": texts["doc_id"], "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, _SPANS)})


def remove_repeats(docs: DataFrame, block_docs: int = 1024) -> DataFrame:
    """(doc_id, kept, removed) for every document: the bytes left of its text, and the spans
    (start, end) cut from it, in bytes of the UTF-8 text, with end after the last byte.

    ``docs`` has doc_id (an integer) and text; other columns are ignored. A byte goes when a
    50-byte string that covers it also starts in a document with a smaller doc_id; strings
    are judged on the input. Null texts are empty; texts under 50 bytes stay whole; rows with
    the same doc_id keep what only they share. ``block_docs`` is the span of ids in a block.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.floor(F.col("doc_id") / block_docs), F.lit(-1)).cast("long").alias("block"),
        F.col("text").cast("binary").alias("text"),
    )
    shards = max(8, math.ceil(docs.count() / 1024))
    seen = stored(rows.mapInArrow(lambda it: _cells_of(it, shards), _RANKS).groupBy("shard").applyInArrow(_firsts, _FIRST), "repeats")
    by_block = rows.groupBy("block")
    open_strings = by_block.cogroup(seen.groupBy("block")).applyInArrow(lambda t, k: _open_strings(t, k, shards), _RANKS)
    exact = stored(open_strings.groupBy("shard").applyInArrow(_firsts, _FIRST), "repeats")
    return by_block.cogroup(seen.unionByName(exact).groupBy("block")).applyInArrow(
        _cut, "doc_id long, kept binary, removed array<struct<start: long, end: long>>"
    )
