"""The hash tree against one built level by level, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from salescope.llm.merkle_manifest import check_documents, document_manifest, fold

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_and_siblings(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the digests beside each leaf's path from the bottom up."""
    beside, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for i, k in enumerate(at):
            beside[i] += level[k ^ 1 : (k ^ 1) + 1]
        level, at = [digest(*level[k : k + 2]) for k in range(0, len(level), 2)], [k // 2 for k in at]
    return level[0], beside


def made_rows() -> list[tuple]:
    sizes = {None: 1, "": 2, "de": 5, "en": 75, "é": 16, "zh": 17}
    rows, i = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            i = (i * 5 + 7) % 1009
            rows.append((i, None if i % 5 == 0 else f"s{i % 3}", lang, None if i % 7 == 0 else i, None if i % 11 == 0 else "é:1" * (i % 4), "x"))
    return rows


@pytest.mark.parametrize("height", [2, 12])
def test_manifest_equals_a_tree_built_level_by_level(spark, height):
    rows = made_rows()
    groups: dict[str | None, list[tuple]] = {}
    for row in sorted(rows):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: root_and_siblings([leaf(r) for r in groups[lang]]) for lang in langs}
    root, above = root_and_siblings([trees[lang][0] for lang in langs])
    expected = {
        r[0]: (leaf(r), trees[lang][0], root, "".join(trees[lang][1][i] + above[k]))
        for k, lang in enumerate(langs)
        for i, r in enumerate(groups[lang])
    }
    manifest = document_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), height)
    got = manifest.withColumn("folded", fold("leaf", "witness")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, "".join(b.left + b.right for b in r.witness)) for r in got} == expected
    assert len(got) == len(rows) and all(r.folded == root for r in got)


def test_changed_documents_are_found(spark):
    docs = spark.createDataFrame(made_rows(), SCHEMA)
    changed = docs.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.concat(F.coalesce("text", F.lit("")), F.lit("."))).otherwise(F.col("text")))
    checked = check_documents(changed, document_manifest(docs)).collect()
    assert len(checked) == docs.count() and all(r.verified == (r.doc_id % 3 != 0) for r in checked)


def test_repeated_rows_and_small_tables(spark):
    row = (1, "s", "en", 2, "ab", "x")
    twice = document_manifest(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert [r.root for r in twice] == [digest(leaf(row), leaf(row))] * 2
    (alone,) = document_manifest(spark.createDataFrame([row], SCHEMA)).collect()
    assert alone.leaf == alone.subroot == alone.root and alone.witness == []
    assert document_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
