"""Periodic runs of words against a search of every period, on texts made up for the tests."""

from __future__ import annotations

import random

from salescope.llm.periodic_runs import collapse_runs


def runs_by_search(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing the words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_texts() -> list[str | None]:
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \t\n", "a", "a b c a b c", "a a a a a", "a a a a a a", "a a " * 3, "é e " * 40, "x " * 5000]
    for _ in range(250):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abcd") for _ in range(rng.randint(1, 12))]
            words += (unit * 20)[: rng.randint(1, 90)]
        texts.append("\n ".join(words))
    unit = [rng.choice("abcdefgh") for _ in range(700)]
    return [*texts, " ".join([*"hgf", *(unit * 5)[:3100], *"abc"]), texts[-1]]


def test_runs_equal_a_search_of_every_period(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, runs int").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_search(words)
        assert [tuple(r) for r in got[i].runs] == runs
        repeated = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert got[i].collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in repeated)


def test_repeated_rows_are_kept_and_an_empty_table_is_empty(spark):
    docs = spark.createDataFrame([(1, "a b " * 9)] * 2, "doc_id long, text string")
    assert [r.collapsed for r in collapse_runs(docs).collect()] == ["a b"] * 2
    assert collapse_runs(docs.limit(0)).collect() == []
