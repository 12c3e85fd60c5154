"""Periodic runs of words: stretches in which a sequence of words repeats over and over.

A run of period q is a longest stretch whose words equal those q places on, at least four
times q and six words long, with no smaller period. Broken templates, looping generators and
stuck scrapers leave such runs.

Distances are searched at doubling scales. At scale B a text is cut into blocks of B words,
and every block is compared with the words B to 2B - 1 places on, all distances at once: the
sum of squared differences of word numbers is a convolution, computed by number-theoretic
transforms, and zero only where the block occurs again. Enough primes are taken for the sum's
bound, so zero means equal. Neighbouring blocks that recur at one distance are chained, and
each chain is a seed that is extended word by word over less than a block at either end.
Chains within a run of smaller period repeat it and are left out, which also keeps the number
of seeds in proportion to the text. A text costs n log² n steps, whatever it repeats.

Texts are read whole and need no shuffle; a task holds one batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Primes with roots of unity of order 2^26 and more, each with a generator. Twice the square of
#: each fits 64 bits.
PRIMES = ((2281701377, 3), (2013265921, 31), (1811939329, 13))
#: Words searched together, unless one text is longer.
GROUP_WORDS = 1 << 17
LEAST_WORDS, LEAST_REPEATS = 6, 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@cache
def _roots(p: int, generator: int, size: int, inverse: bool) -> list[np.ndarray]:
    """Powers of the root of unity for each step of a transform, as columns, widest first."""
    root = pow(generator, (p - 1) // size, p)
    root = pow(root, p - 2, p) if inverse else root
    powers = np.ones(size // 2, np.uint64)
    width = 1
    while width < size // 2:
        powers[width : 2 * width] = powers[:width] * np.uint64(pow(root, width, p)) % np.uint64(p)
        width *= 2
    return [powers[:: 1 << k][:, None] for k in range(size.bit_length() - 1)]


def transform(a: np.ndarray, p: int, generator: int) -> np.ndarray:
    """The number-theoretic transform of each column, with frequencies in bit-reversed order."""
    size, m, prime = len(a), a.shape[1], np.uint64(p)
    for roots in _roots(p, generator, size, False):
        low, high = np.moveaxis(a.reshape(-1, 2, len(roots), m), 1, 0)
        total = low + high
        a = np.stack([np.minimum(total, total - prime), (low + (prime - high)) * roots % prime], axis=1)
    return a.reshape(size, m)


def inverse_transform(a: np.ndarray, p: int, generator: int) -> np.ndarray:
    """Columns whose transform is ``a``, times their length."""
    size, m, prime = len(a), a.shape[1], np.uint64(p)
    for roots in reversed(_roots(p, generator, size, True)):
        low, high = np.moveaxis(a.reshape(-1, 2, len(roots), m), 1, 0)
        high = high * roots % prime
        total = low + high
        less = low + (prime - high)
        a = np.stack([np.minimum(total, total - prime), np.minimum(less, less - prime)], axis=1)
    return a.reshape(size, m)


@cache
def _mirrored(size: int) -> np.ndarray:
    """Where bit-reversed order has the frequency opposite to each."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([order * 2, order * 2 + 1])
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    return place[-order % size]


def recurring_blocks(blocks: np.ndarray, largest: int) -> np.ndarray:
    """Whether block j, a column of B word numbers up to ``largest``, equals the words
    B + t places on: true at [t, j]. The last two blocks' words are followed by zeros."""
    size, m = blocks.shape
    equal, bound, product = np.ones((size, m), bool), size * largest * largest, 1
    for p, generator in PRIMES:
        prime = np.uint64(p)
        spectrum = transform(np.concatenate([blocks, np.zeros_like(blocks)]), p, generator)
        window = np.zeros_like(spectrum)
        window[:, :-1] = spectrum[:, 1:]
        window[:size, :-2] += spectrum[:size, 2:]  # even frequencies
        window[size:, :-2] += prime - spectrum[size:, 2:]  # odd ones
        product_sum = inverse_transform(spectrum[_mirrored(2 * size)] * (window % prime) % prime, p, generator)[:size]
        squares = np.zeros((m + 3) * size, np.uint64)  # of all words before each
        np.cumsum((blocks * blocks % prime).T.ravel(), out=squares[1 : m * size + 1])
        squares[m * size + 1 :] = squares[m * size]
        squares = squares.reshape(m + 3, size)
        own, later = squares[1 : m + 1, 0] - squares[:m, 0], squares[2 : m + 2] - squares[1 : m + 1]
        total = (own + later.T) % prime * np.uint64(size) % prime
        equal &= total == product_sum  # both are B times half of the sums
        product *= p
        if product > bound:
            return equal
    raise ValueError("a text has too many words to compare them exactly")


def _extension(codes: np.ndarray, at: np.ndarray, gap: np.ndarray, limit: np.ndarray, step: int, size: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal those ``gap`` later; fewer
    than ``size``, and none at ``limit`` or beyond."""
    reach = np.zeros(len(at), np.int64)
    for part in np.array_split(np.arange(len(at)), max(1, len(at) * size >> 22)):
        place = at[part, None] + step * np.arange(size)
        inside = (place < limit[part, None]) if step > 0 else (place >= limit[part, None])
        place = np.where(inside, place, at[part, None].clip(0, len(codes) - 1))
        later = (place + gap[part, None]).clip(0, len(codes) - 1)
        reach[part] = np.argmin(np.pad(inside & (codes[place] == codes[later]), ((0, 0), (0, 1))), axis=1)
    return reach


def runs_of_words(texts: list[np.ndarray]) -> np.ndarray:
    """Rows of (text, start, length, period) for texts given as word numbers, in that order.
    Numbers start from 0 in each text."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    codes = np.concatenate([*texts, np.zeros(0, np.uint64)]).astype(np.uint64)
    found = np.zeros((0, 4), np.int64)  # text, start in codes, end, period
    size = 1
    while len(chosen := np.flatnonzero(lengths >= max(LEAST_WORDS, LEAST_REPEATS * size))):
        count = -(-lengths[chosen] // size)
        owner = np.repeat(chosen, count)
        first = np.cumsum(count) - count
        at = starts[owner] + (np.arange(count.sum()) - np.repeat(first, count)) * size  # each block's place in codes
        end = (starts + lengths)[owner]
        place = at[:, None] + np.arange(size)
        blocks = np.where(place < end[:, None], codes[place.clip(0, len(codes) - 1)], 0).T
        equal = recurring_blocks(np.ascontiguousarray(blocks), int(codes.max(initial=0)))
        equal &= at + 2 * size + np.arange(size)[:, None] <= end
        joined = np.zeros_like(equal)
        joined[:, 1:] = equal[:, 1:] & equal[:, :-1] & (owner[1:] == owner[:-1])
        shift, head = np.nonzero(equal & ~joined)
        last = np.pad(equal, ((0, 0), (0, 1))) & ~np.pad(joined[:, 1:], ((0, 0), (0, 2)))
        tail = np.nonzero(last)[1]
        gap, begin, stop = shift + size, at[head], at[tail] + size
        # A run has at least two blocks at its distance, and no smaller run around them.
        known = found[np.argsort(found[:, 1], kind="stable")]
        widest = np.concatenate([[-1], np.maximum.accumulate(known[:, 2])]) if len(known) else np.array([-1])
        around = widest[np.searchsorted(known[:, 1], begin, side="right")]
        seed = np.flatnonzero(((tail > head) | (size == 1)) & (around < stop + gap))
        gap, begin, stop, text = gap[seed], begin[seed], stop[seed], owner[head[seed]]
        begin = begin - _extension(codes, begin - 1, gap, starts[text], -1, size)
        stop = stop + gap + _extension(codes, stop, gap, (starts + lengths)[text] - gap, 1, size)
        long = stop - begin >= np.maximum(LEAST_WORDS, LEAST_REPEATS * gap)
        found = np.concatenate([found, np.stack([text, begin, stop, gap], axis=1)[long]])
        size *= 2
    text, begin, stop, period = found[np.lexsort((found[:, 3], found[:, 1]))].T
    return np.stack([text, begin - starts[text], stop - begin, period], axis=1)


def collapse(texts: list[str | None]) -> Iterator[tuple[list[dict], str]]:
    """Each text's runs, by start and period, and its words joined by spaces without those
    that repeat a run's first period."""
    words = [(t or "").encode("utf-8", "replace").split() for t in texts]
    numbers = []
    for found in words:
        known: dict[bytes, int] = {}
        numbers.append(np.fromiter((known.setdefault(w, len(known)) for w in found), np.uint64, len(found)))
    runs: list[list[dict]] = [[] for _ in texts]
    for i, start, length, period in runs_of_words(numbers).tolist():
        runs[i].append({"start": start, "length": length, "period": period})
    for found, own in zip(words, runs):
        if own:
            kept = np.ones(len(found), bool)
            for run in own:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            found = [found[i] for i in np.flatnonzero(kept)]
        yield own, b" ".join(found).decode("utf-8")


def _groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of bounded length in all, or of one text."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "") // 6
        if i > start and size + length > GROUP_WORDS:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = sorted(range(batch.num_rows), key=lambda i: len(batch["text"][i].as_py() or ""))
        batch = batch.take(pa.array(order, pa.int64()))
        texts = batch["text"].to_pylist()
        for start, end in _groups(texts):
            runs, collapsed = zip(*collapse(texts[start:end]))
            columns = [batch["doc_id"].slice(start, end - start), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed for each row of ``docs``.

    ``docs`` has doc_id and text; other columns are ignored. Words are what lies between
    ASCII white space, compared byte by byte. runs are (start, length, period) in words, by
    start and then period. collapsed is the text's words joined by single spaces, without the
    words of each run after its first period. A text that is null or has no words has no runs
    and collapses to "". Repeated rows are kept, and an empty table gives an empty one.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_collapse_batches, schema)
