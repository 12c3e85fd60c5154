"""Language-model scores from a weighted backoff automaton over word n-grams.

The automaton's states are the known contexts: the n-grams of up to ``order - 1`` words seen in
the training texts, and a start state without words. A state's arcs are the words seen after
it, weighted with their smoothed log-probability, and lead to the longest known context that
the word ends. For any other word the state has a failure arc to the next shorter context, at
the cost of its backoff weight; failures chain down to the start state, which takes every word.
A text is scored in one pass from left to right that carries the state and adds up the weights.

With ``c`` for counts in the training texts, ``N`` their tokens, ``V`` their distinct tokens
and ``m`` the backoff strength:

* start state: ``P(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1))``;
* arc of state ``h``, whose shorter context is ``g``: ``P(w|h) = (c(hw) + m * P(w|g)) / (c(h) + m)``;
* failure arc of ``h``: ``m / (c(h) + m)``.

The counts of all n-grams never meet in one place. Documents form blocks of neighbouring
ids. Each block sends its distinct n-grams to shards, which add up the counts of all blocks
and answer each block with what other blocks add to its own. A block then holds exactly the
part of the automaton that its own texts can reach. Shards are ranges of n-gram codes, so the
answers need no codes: in order of shards they line up with the block's sorted n-grams.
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
from salescope.llm.wordcodes import byte_planes, from_planes, mix, packed, unpacked, word_codes

#: The token after a text's last word.
END = np.uint64(0x5851F42D4C957F2D)
#: Words gathered in a task before their n-grams are sent on, and tokens traversed together.
FLUSH_WORDS, WALK_TOKENS = 500_000, 250_000

_ODD = np.uint64(1)
_COUNTS = "shard long, block long, codes binary, counts binary"
_SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)


def _ngrams(text: bytes | None, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the codes of a text's n-grams in order of their last
    token. Codes of single tokens are even, all others odd."""
    found = [np.append(word_codes(text or b""), END) & ~_ODD]
    for _ in range(1, order):
        found.append(mix(found[-1][:-1] * np.uint64(3) + found[0][len(found) :]) | _ODD)
    return found


def _numbers(data: bytes) -> np.ndarray:
    return from_planes(data).astype(np.int64)


def _tally(grams: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams, sorted, and how often each occurs where ``learned`` holds."""
    codes = np.sort(grams)
    codes = codes[np.append(True, codes[1:] != codes[:-1])] if len(codes) else codes
    seen, times = np.unique(grams[learned], return_counts=True)
    counts = np.zeros(len(codes), np.int64)
    counts[np.searchsorted(codes, seen)] = times
    return codes, counts


def _places(codes: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where each n-gram is in the sorted ``codes``; looked up in order, which memory likes."""
    order = np.argsort(grams)
    places = np.empty(len(grams), np.int64)
    places[order] = np.searchsorted(codes, grams[order])
    return places


def _block_counts(batches: Iterator[pa.RecordBatch], shards: int, order: int) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = defaultdict(list)
    size = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for block, parts in held.items():
            learned = np.repeat([x for _, x in parts], [len(c) for c, _ in parts])
            codes, counts = _tally(np.concatenate([c for c, _ in parts]), learned)
            shard = (codes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            rows = [(s, a, b) for s, a, b in zip(range(shards), cuts, cuts[1:]) if b > a]
            yield pa.record_batch(
                {
                    "shard": pa.array([s for s, _, _ in rows], pa.int64()),
                    "block": pa.array([block] * len(rows), pa.int64()),
                    "codes": pa.array([packed(codes[a:b]) for _, a, b in rows], pa.binary()),
                    "counts": pa.array([byte_planes(counts[a:b]) for _, a, b in rows], pa.binary()),
                }
            )
        held.clear()
        pa.default_memory_pool().release_unused()

    for batch in batches:
        for block, held_out, text in zip(batch["block"].to_pylist(), batch["held_out"].to_pylist(), batch["text"]):
            grams = _ngrams(text.as_py(), order)
            held[block].append((np.concatenate(grams), not held_out))
            size += len(grams[0])
            if size >= FLUSH_WORDS:
                yield from flush()
                size = 0
    yield from flush()


def _shard_totals(table: pa.Table) -> pa.Table:
    """What other blocks add to the count of each of a block's n-grams in this shard, in order
    of their codes, and a row without a block for the shard's tokens and distinct tokens."""
    pa.default_memory_pool().release_unused()  # what the last shard took
    codes = [unpacked(x.as_py()) for x in table["codes"]]
    counts = [_numbers(x.as_py()) for x in table["counts"]]
    known, where = np.unique(np.concatenate(codes), return_inverse=True)
    totals = np.bincount(where, np.concatenate(counts), len(known)).astype(np.int64)
    single = totals[(known & _ODD) == 0]
    parts: dict[int, list[int]] = defaultdict(list)
    for k, block in enumerate(table["block"].to_pylist()):
        parts[block].append(k)
    ends = np.cumsum([len(c) for c in codes])
    shard = table["shard"][0].as_py()
    out = {"block": [None], "shard": [shard], "added": [byte_planes(np.array([single.sum(), (single > 0).sum()], np.int64))]}
    for block, rows in parts.items():
        places = np.concatenate([where[ends[k] - len(codes[k]) : ends[k]] for k in rows])
        mine, at = np.unique(places, return_inverse=True)
        own = np.bincount(at, np.concatenate([counts[k] for k in rows]), len(mine)).astype(np.int64)
        out["block"].append(block)
        out["shard"].append(shard)
        out["added"].append(byte_planes(totals[mine] - own))
    return pa.table(out, schema=pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("added", pa.binary())]))


def traverse(counts: np.ndarray, lengths: np.ndarray, n: int, v: int, strength: float) -> tuple[np.ndarray, np.ndarray]:
    """Base scores and automaton scores of texts laid end to end, longest first.

    ``counts[k]`` has, for each token, the count of the ``k + 1`` tokens that end there, and 0
    where the text has fewer. All texts take their next token together; each carries its state,
    the number of words in its context.
    """
    order = len(counts)
    starts = np.cumsum(lengths) - lengths
    context = np.zeros_like(counts)  # of each token and length, the count of the words before it
    context[1:, 1:] = counts[:-1, :-1]
    context[:, starts] = 0
    arcs = np.empty(counts.shape)
    arcs[0] = (counts[0] + 0.5) / (n + 0.5 * (v + 1))
    for k in range(1, order):
        arcs[k] = (counts[k] + strength * arcs[k - 1]) / (context[k] + strength)
    base = np.add.reduceat(np.log10(arcs[0]), starts)
    arcs, failures = np.log10(arcs), np.log10(strength / (context + strength))
    score, state = np.zeros(len(lengths)), np.zeros(len(lengths), np.int64)
    alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")  # texts with a token there
    for t, texts in enumerate(alive):
        at, now = starts[:texts] + t, state[:texts]
        for k in range(order - 1, 0, -1):  # who has no arc fails to the next shorter context
            fails = (now == k) & (counts[k, at] == 0)
            score[:texts] += np.where(fails, failures[k, at], 0.0)
            now = now - fails
        score[:texts] += arcs[now, at]
        state[:texts] = np.where(counts[0, at] > 0, np.minimum(now + 1, order - 1), 0)
    return base, score


def _score_block(texts: pa.Table, told: pa.Table, n: int, v: int, strength: float, order: int) -> pa.Table:
    if not texts.num_rows:
        return _SCHEMA.empty_table()
    pa.default_memory_pool().release_unused()  # what the last block took
    found, lengths = [], []
    for text in texts["text"]:
        by_size = _ngrams(text.as_py(), order)
        found.append(np.concatenate(by_size))
        lengths.append(len(by_size[0]))
    by_length = np.argsort(-np.array(lengths), kind="stable")
    lengths = np.array(lengths)[by_length]
    held = np.array(texts["held_out"].to_pylist())[by_length]
    sizes = np.array([len(found[i]) for i in by_length])
    grams = np.concatenate([found[i] for i in by_length])
    del found
    codes, totals = _tally(grams, np.repeat(~held, sizes))
    at = 0
    for _, added in sorted(zip(told["shard"].to_pylist(), told["added"].to_pylist())):
        more = _numbers(added)
        totals[at : at + len(more)] += more
        at += len(more)
    ends, parts, first = np.cumsum(sizes), [], 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(np.cumsum(lengths[first:]), WALK_TOKENS, "right")) + first)
        part = totals[_places(codes, grams[ends[first] - sizes[first] : ends[last - 1]])]
        counts, at, to = np.zeros((order, lengths[first:last].sum()), np.int64), 0, 0
        for length in lengths[first:last].tolist():
            to += length
            for k in range(min(order, length)):
                counts[k, to - length + k : to] = part[at : at + length - k]
                at += length - k
        starts = np.cumsum(lengths[first:last]) - lengths[first:last]
        known = np.add.reduceat((counts[0] > 0).astype(np.int64), starts)
        parts.append((known, *traverse(counts, lengths[first:last], n, v, strength)))
        first = last
    known, base, score = map(np.concatenate, zip(*parts))
    ids = texts["doc_id"].take(pa.array(by_length))
    return pa.table([ids, pa.array(held), lengths, known, base, score], schema=_SCHEMA)


def score_documents(docs: DataFrame, held_out, order: int = 3, strength: float = 8.0, block_docs: int = 2048) -> DataFrame:
    """Score every document's whole text; learn from those for which ``held_out`` is false.

    ``docs`` has doc_id (an integer) and text; other columns are ignored. ``order`` is the number
    of tokens in the longest n-grams. Returns doc_id, held_out, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (start state only) and score,
    both log10 probabilities. A null text counts as empty and has just its end token; a null
    ``held_out`` counts as true; without any training text every token is unknown.
    ``block_docs`` is the span of ids in a block.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.col("text").cast("binary").alias("text"),
        F.coalesce(F.floor(F.col("doc_id") / block_docs), F.lit(-1)).cast("long").alias("block"),
    )
    shards = max(8, math.ceil(docs.count() / 512))
    counted = rows.select("block", "held_out", "text").mapInArrow(lambda it: _block_counts(it, shards, order), _COUNTS)
    answers = stored(counted.groupBy("shard").applyInArrow(_shard_totals, "block long, shard long, added binary"), "lm_counts")
    sizes = answers.where("block is null").select("added").mapInArrow(_sum_pairs, "n long, v long")
    n, v = (int(x or 0) for x in sizes.agg(F.sum("n"), F.sum("v")).first())
    score = lambda texts, told: _score_block(texts, told, n, v, strength, order)
    scored = rows.groupBy("block").cogroup(answers.where("block is not null").groupBy("block")).applyInArrow(score, _SCORES)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"
    )


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = np.array([_numbers(x) for x in batch["added"].to_pylist()], np.int64).reshape(-1, 2)
        yield pa.record_batch({"n": pairs[:, 0], "v": pairs[:, 1]})
