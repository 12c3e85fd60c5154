"""Language identification by a linear-chain conditional random field over words.

Each word gets a language, so a text may switch between several. A word's own evidence is
the sum of learned weights for its features: the word itself, its beginnings and ends, and
its letter trigrams. Learned transitions say how likely the next word stays in a language or
changes it. Forward and backward passes over the whole text give every word's probability of
each language; a text's language is the one with the largest mean over words with letters.

Training texts have one label each, so switches are made by joining runs of words of
different texts. The model is fitted on at most ``sample_docs`` texts a language; predictions
read every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows of the weight table that features are hashed to; one more stands for no feature.
BUCKETS = 1 << 16
#: By how much a word's evidence for two languages can differ at most.
MOST_EVIDENCE = 40.0
#: Words scored together, and words whose evidence a task remembers.
GROUP_WORDS, KNOWN_WORDS = 400_000, 200_000
UNKNOWN = "und"


def features(word: str) -> list[int]:
    """Weight-table rows of a word's features; only the last row for a word without letters.
    Beginnings, ends and runs are of UTF-8 bytes; a word has all its runs of three."""
    word = word.strip(".,;:!?\"'()[]|*#%&$")
    if not (word.isalpha() or any(map(str.isalpha, word))):
        return [BUCKETS]
    data = word.encode("utf-8", "replace")
    found = [crc32(data, 1) % BUCKETS]
    found += [crc32(data[:n], 2) % BUCKETS for n in (1, 2, 3, 4)] + [crc32(data[-n:], 3) % BUCKETS for n in (1, 2, 3, 4)]
    return found + [crc32(data[k : k + 3], 4) % BUCKETS for k in range(len(data) - 2)]


class Features:
    """The features of many words, laid end to end."""

    def __init__(self, words: list[list[int]]):
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.rows = np.fromiter((f for w in words for f in w), np.int64, self.sizes.sum())
        self.starts = np.cumsum(self.sizes) - self.sizes

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of these words' features, and where each word's begin."""
        sizes = self.sizes[words]
        starts = np.cumsum(sizes) - sizes
        return self.rows[np.repeat(self.starts[words] - starts, sizes) + np.arange(sizes.sum())], starts


@dataclass
class Crf:
    languages: list[str]
    weights: np.ndarray  # of each feature for each language; the last row is zero
    steps: np.ndarray  # from language to language

    def marginals(self, evidence: np.ndarray, lengths: np.ndarray, turns: np.ndarray | None = None) -> np.ndarray:
        """Each word's language probabilities, for texts laid end to end, longest first.
        ``turns`` gets the expected number of steps from language to language added."""
        seen = np.exp(np.maximum(evidence - evidence.max(axis=1, keepdims=True), -MOST_EVIDENCE))
        move = np.exp(self.steps - self.steps.max()).astype(seen.dtype)
        starts = np.cumsum(lengths) - lengths
        alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")  # texts with a word there
        ahead = np.empty_like(seen)
        for t, n in enumerate(alive):
            at = starts[:n] + t
            now = seen[at] if t == 0 else (ahead[at - 1] @ move) * seen[at]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        back = np.ones((len(lengths), seen.shape[1]), seen.dtype)
        for t in range(len(alive) - 1, -1, -1):
            at, n = starts[: alive[t]] + t, alive[t]
            if turns is not None and t:
                pair = ahead[at - 1][:, :, None] * move * (seen[at] * back[:n])[:, None, :]
                turns += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = ahead[at] * back[:n]
            ahead[at] = now / now.sum(axis=1, keepdims=True)
            after = (seen[at] * back[:n]) @ move.T
            back[:n] = after / after.sum(axis=1, keepdims=True)
        return ahead


def fit(texts: list[tuple[str, str]], length: int = 48, rounds: int = 6, rate: float = 0.3, seed: int = 7) -> Crf | None:
    """Fit weights and transitions to (text, language) by stochastic gradient ascent on the
    likelihood of the word languages; None without texts."""
    languages = sorted({lang for _, lang in texts})
    if not languages:
        return None
    k, rng = len(languages), np.random.default_rng(seed)
    rows, labels, once = [], [], cache(features)  # a word's features are held once, however often it occurs
    for text, lang in texts:
        found = [f for f in map(once, text.lower().split()) if f[0] < BUCKETS]
        cuts = np.cumsum(rng.integers(6, 40, len(found) // 6 + 1))
        for run in np.split(np.arange(len(found)), cuts[cuts < len(found)]):
            rows.append([found[i] for i in run])
            labels.append(languages.index(lang))
    order = rng.permutation(len(rows))
    words = Features([w for i in order for w in rows[i]])
    truth = np.repeat(np.array(labels)[order], [len(rows[i]) for i in order])
    n = max(1, len(truth) // length)
    length = min(length, len(truth))
    numbers, truth = np.arange(n * length).reshape(n, length), truth[: n * length].reshape(n, length)
    model = Crf(languages, np.zeros((BUCKETS + 1, k)), np.zeros((k, k)))
    seen_w, seen_s = np.full(BUCKETS + 1, 1e-6)[:, None] * np.ones(k), np.full((k, k), 1e-6)
    for _ in range(rounds if length else 0):
        for part in np.array_split(rng.permutation(n), -(-n // 64)):
            (x, starts), y = words.of(numbers[part].ravel()), truth[part]
            evidence = np.add.reduceat(model.weights[x], starts)
            m = len(part)
            expected = np.zeros((k, k))
            p = model.marginals(evidence, np.full(m, length), expected).reshape(m, length, k)
            error = np.eye(k)[y] - p
            slope = np.zeros_like(model.weights)
            np.add.at(slope, x, np.repeat(error.reshape(-1, k), np.diff(starts, append=len(x)), axis=0) / m)
            slope[BUCKETS] = 0
            real = np.zeros((k, k))
            np.add.at(real, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
            turn = (real - expected) / m
            for value, g, seen in ((model.weights, slope, seen_w), (model.steps, turn, seen_s)):
                seen += g * g
                value += rate * g / np.sqrt(seen)
    return model


class _Numbers(dict):
    """Numbers the words met so far and keeps their features."""

    def __init__(self):
        super().__init__()
        self.features: list[list[int]] = []

    def __missing__(self, word: str) -> int:
        self.features.append(features(word))
        self[word] = number = len(self)
        return number


def _runs(labels: np.ndarray, letters: np.ndarray, languages: list[str]) -> list[dict]:
    """Runs of words of one language; words without letters belong to the run before them, or to
    the first run."""
    at = np.flatnonzero(letters)
    turns = at[np.flatnonzero(np.diff(labels[at], prepend=-1))]
    starts = np.concatenate([[0], turns[1:]])
    return [{"start": int(a), "words": int(b - a), "lang": languages[labels[t]]} for a, b, t in zip(starts, [*starts[1:], len(labels)], turns)]


def _groups(texts: list[str | None]) -> Iterator[list[tuple[int, list[str]]]]:
    """(position, words) of the texts with words, in groups of similar length, longest first. Only
    one group's texts are split at a time, as words take many times the memory of their text."""
    group, size = [], 0
    for i in sorted((i for i, t in enumerate(texts) if t), key=lambda i: -len(texts[i])):
        words = texts[i].lower().split()
        if group and size + len(words) > GROUP_WORDS:
            yield sorted(group, key=lambda x: -len(x[1]))
            group, size = [], 0
        if words:
            group.append((i, words))
            size += len(words)
    if group:
        yield sorted(group, key=lambda x: -len(x[1]))


def label_texts(texts: list[str | None], model: Crf, runs: bool = False) -> Iterator[tuple[int, np.ndarray, list[dict] | None]]:
    """(position, mean language probabilities, runs of languages if asked for) of each text with
    letters."""
    known = _Numbers()
    evidence, lettered = np.empty((0, len(model.languages)), np.float32), np.empty(0, bool)
    weights = model.weights.astype(np.float32)
    for group in _groups(texts):
        if len(known) > KNOWN_WORDS:
            known, evidence, lettered = _Numbers(), evidence[:0], lettered[:0]
        number = np.fromiter((known[w] for _, words in group for w in words), np.int32)
        lengths = np.array([len(words) for _, words in group])
        if new := known.features:
            fresh = Features(new)
            evidence = np.concatenate([evidence, np.add.reduceat(weights[fresh.rows], fresh.starts)])
            lettered = np.concatenate([lettered, fresh.rows[fresh.starts] < BUCKETS])
            new.clear()
        chances, letters = model.marginals(evidence[number], lengths), lettered[number]
        starts = np.cumsum(lengths) - lengths
        total = np.add.reduceat(chances * letters[:, None], starts, dtype=np.float64)
        count = np.add.reduceat(letters.astype(np.int64), starts)
        labels = chances.argmax(axis=1) if runs else None
        for (i, words), t, n, start in zip(group, total, count, starts):
            if n:
                part = slice(start, start + len(words))
                yield i, t / n, _runs(labels[part], letters[part], model.languages) if runs else None


def train(docs: DataFrame, sample_docs: int = 250) -> Crf | None:
    """Fit on the texts of at most ``sample_docs`` documents a language, chosen by a hash of
    their ids, from rows with a text and a lang."""
    by_chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = docs.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("n", F.row_number().over(by_chance))
    ids = [r.doc_id for r in chosen.where(F.col("n") <= sample_docs).collect()]
    rows = docs.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang").collect()
    return fit([(r.text, r.lang) for r in sorted(rows, key=lambda r: r.doc_id)])


def identify_languages(docs: DataFrame, learn: Column, sample_docs: int = 250, runs: bool = False) -> DataFrame:
    """``docs`` with lang_pred and score, learned from the rows for which ``learn`` holds.

    ``docs`` has doc_id, text and lang; columns that have a result's name are replaced, and others
    are kept as they are. Only the text enters a prediction. score is the mean probability of
    the predicted language. A text that is null or has no letter gets "und" and 0, as does every
    text if nothing can be learned. With ``runs``, lang_runs says where a text changes its
    language: (start, words, lang) for each run of words, numbered from 0; null for "und".
    """
    model = train(docs.where(learn), sample_docs)
    rest = docs.drop("lang_pred", "score", *["lang_runs"] * runs)
    run = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("lang", pa.string())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, found = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows, [None] * batch.num_rows
            for i, mean, found[i] in label_texts(batch["text"].to_pylist(), model, runs) if model else ():
                names[i], scores[i] = model.languages[int(mean.argmax())], min(1.0, float(mean.max()))
            new = {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}
            if runs:
                new["lang_runs"] = pa.array(found, pa.list_(run))
            yield pa.record_batch([*batch.columns, *new.values()], names=[*batch.schema.names, *new])

    schema = T.StructType([*rest.schema]).add("lang_pred", "string").add("score", "double")
    if runs:
        schema.add("lang_runs", T.ArrayType(T.StructType().add("start", "long").add("words", "long").add("lang", "string")))
    return rest.mapInArrow(predict, schema)
