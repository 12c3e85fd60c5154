"""The backoff automaton against a plain implementation. All texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm.backoff_lm import score_documents
from salescope.llm.wordcodes import byte_planes, from_planes, packed, unpacked


class Plain:
    """The same model, by recursion over dictionaries."""

    def __init__(self, texts, order, strength):
        self.order, self.strength, self.counts = order, strength, Counter()
        for text in texts:
            tokens = self.tokens(text)
            self.counts.update(tuple(tokens[i : i + k]) for k in range(1, order + 1) for i in range(len(tokens) - k + 1))
        self.single = {g: c for g, c in self.counts.items() if len(g) == 1}
        self.n, self.v = sum(self.single.values()), len(self.single)

    @staticmethod
    def tokens(text):
        return [*(text or "").lower().split(), None]

    def chance(self, context, word):
        if not context:
            return (self.counts[(word,)] + 0.5) / (self.n + 0.5 * (self.v + 1))
        seen, m = self.counts[context], self.strength
        return (self.counts[(*context, word)] + m * self.chance(context[1:], word)) / (seen + m)

    def score(self, text, order):
        tokens = self.tokens(text)
        return sum(math.log10(self.chance(tuple(tokens[max(0, i - order + 1) : i]), w)) for i, w in enumerate(tokens))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_model(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choice("abcdeF") for _ in range(rng.choice([0, 1, 2, 5, 40]))) for _ in range(60)]
    texts += [None, "", " \t", "never seen words", "a b " * 800, texts[4], texts[4]]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    plain = Plain([t for i, t in enumerate(texts) if i % 3], order, 2.5)
    got = score_documents(docs, F.col("doc_id") % 3 == 0, order, 2.5, block_docs=16).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        tokens = plain.tokens(texts[r.doc_id])
        assert (r.n_tokens, r.train_tokens, r.held_out) == (len(tokens), plain.n, r.doc_id % 3 == 0)
        assert r.n_known == sum(plain.counts[(w,)] > 0 for w in tokens)
        assert r.base_score == pytest.approx(plain.score(texts[r.doc_id], 1), rel=1e-9)
        assert r.score == pytest.approx(plain.score(texts[r.doc_id], order), rel=1e-9)


def test_a_state_shares_out_the_whole_chance():
    plain = Plain(["a b c a b d", "b c a"], 3, 4.0)
    words = [g[0] for g in plain.single] + ["unseen"]
    for context in [(), ("a",), ("a", "b"), ("b", "c")]:
        assert sum(plain.chance(context, w) for w in words) == pytest.approx(1.0)


def test_no_rows_and_no_training_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(none, F.lit(False)).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_documents(one, F.lit(True)).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score == pytest.approx(0.0)


def test_numbers_take_few_bytes():
    counts = np.array([0, 3, 1, 255], np.int64)
    assert len(byte_planes(counts)) == 5
    codes = np.sort(np.random.default_rng(5).integers(2**63, 2**63 + 2**40, 1000, dtype=np.uint64))
    assert len(packed(codes)) < 6 * len(codes)
    for numbers in (codes, codes[:1], np.array([0, 2**64 - 1], np.uint64)):
        assert (unpacked(packed(numbers)) == numbers).all()
    for numbers in (counts, counts[:0], np.array([2**62, 7])):
        assert (from_planes(byte_planes(numbers)) == numbers).all()
