"""Close names against comparing every pair, on names made up for the tests and the odd tables."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from salescope.operators.similar_names import close_pairs
from salescope.plans import reports


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def pairs_one_by_one(names, most: int) -> set[tuple[str, str, int]]:
    near = ((a, b) for a, b in combinations(sorted(names), 2) if abs(len(a) - len(b)) <= most)
    return {(a, b, edits) for a, b in near if (edits := distance(a, b)) <= most}


@pytest.mark.parametrize("most", [1, 2])
def test_close_pairs_equal_comparing_all(spark, most):
    rng = random.Random(4)
    names = {"".join(rng.choices("aé😀", k=rng.randint(1, 7))) for _ in range(150)} | {"maria da silva", "mario da silvo", "aria da silva", "x" * 300, "x" * 298 + "y"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert {tuple(r) for r in close_pairs(df, most).collect()} == pairs_one_by_one(names, most)


def test_misspelt_sellers_of_delivered_sales(spark, tables_root):
    rows, at = Counter(), defaultdict(set)
    for s in reports.ingest_sales(spark, f"{tables_root}/odd").collect():
        key = " ".join(unicodedata.normalize("NFC", s.seller_name or "").lower().split())
        if key:
            rows[key] += 1
            at[key].add(s.distributor_id)
    expected = {(a, b, edits, rows[a], rows[b], len(at[a] & at[b])) for a, b, edits in pairs_one_by_one(rows, 2)}
    assert {tuple(r) for r in reports.misspelt_seller_names(spark, f"{tables_root}/odd").collect()} == expected
