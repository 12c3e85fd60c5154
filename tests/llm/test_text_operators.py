"""The text operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salescope.llm import ngram_join
from salescope.llm.backoff_lm import score_documents
from salescope.operators.components import connected_components
from salescope.llm.language_crf import identify_languages
from salescope.llm.line_dedup import remove_repeated_lines
from salescope.llm.link_trust import judge_urls
from salescope.llm.ngram_join import similar_documents
from salescope.llm.phrase_index import contamination
from salescope.llm.queries import repeated_passages
from salescope.llm.repeated_spans import remove_repeats
from salescope.llm.source_mix import fit_exponent, mix_sources
from salescope.llm.vector_links import similar_vectors
from salescope.llm.warc import parse_record, read_archives, write_archives

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EXTRA = "doc_id long, text string, lang string, source string, component long, code string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts() -> list[str | None]:
    """Random texts, near copies, repeated lines, and null, empty, short and long ones."""
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdgkmé" for b in "aeiou" for c in "rstn"]
    made = ["\n".join(" ".join(rng.choices(words, k=30)) for _ in range(4)) for _ in range(12)]
    near = []
    for k in range(14):
        tokens = made[k % 3].split(" ")
        for _ in range(k % 5):
            tokens[rng.randrange(len(tokens))] = rng.choice(words)
        near.append(" ".join(tokens))
    shared = made[5][:140]
    return [*made, *near, None, "", "  \n ", "Bar", "bar", "one two three", "One two  three", made[0].upper(), shared + made[7], shared * 3, "x" * 5000, made[1], " ".join(made) * 4]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}", i, "c") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, EXTRA).repartition(5).persist()


def components(ids, links) -> dict[int, int]:
    group = {i: i for i in ids}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {i: low if g == high else g for i, g in group.items()}
    return group


def shingle_sets(lines) -> list[frozenset]:
    split = [WORD.findall(lower(t)) for t in lines]
    return [frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset() for w in split]


def alike(a, b) -> bool:
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


@pytest.mark.parametrize("block_sets", [1024, 3])
def test_similar_documents(docs, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    sets = shingle_sets(texts())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if alike(sets[a], sets[b])]
    expected = components(range(len(sets)), links)
    got = {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(s), sum(i in pair for pair in links), expected[i]) for i, s in enumerate(sets)}


def test_repeated_lines(docs):
    seen, expected = [], {}
    for i, text in enumerate(texts()):
        kept = []
        for line in (text or "").split("\n"):
            (own,) = shingle_sets([line])
            if not any(alike(own, s) for s in seen):
                kept.append(line)
            seen.append(own)
        expected[i] = None if text is None else "\n".join(kept)
    got = remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_lines_that_differ_in_white_space_and_case(spark):
    spaced = " one\ttwo\x0b\x0cTHREE  four\r \tfive six\r"
    rows = [(1, "one two three four five six\nélan vital"), (2, f"{spaced}\nÉlan vital"), (3, "one\xa0two three four five six\nélan  VITAL")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "Élan vital", 3: "one\xa0two three four five six"}


def test_repeated_spans(spark, docs, scratch):
    seen: set[bytes] = set()
    expected, parts = {}, {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, span in enumerate(own) if span in seen for j in range(50)}
        seen.update(own)
        expected[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(bytes(c for k, c in enumerate(data) if k not in gone)).hexdigest())
        spans = list(zip(sorted(k for k in gone if k - 1 not in gone), sorted(k + 1 for k in gone if k + 1 not in gone)))
        parts[i] = (bytes(c for k, c in enumerate(data) if k not in gone), spans)
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in remove_repeats(docs, block_docs=7).collect()}
    assert got == parts
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages(spark, scratch).collect()}
    assert got == expected


def test_similar_vectors(spark):
    rng = random.Random(3)
    base = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in base[i % 12]] if i % 4 else base[i % 12], i % 2) for i in range(80)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, base[0]]
    table = rows + [(100 + k, v, 0) for k, v in enumerate(odd)] + [(110, base[0], None)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    fit = rows + [(105, base[0], 0)]
    links = [(a[0], b[0]) for a, b in combinations(fit, 2) if a[2] == b[2] and dot(a[1], b[1]) / (dot(a[1], a[1]) * dot(b[1], b[1])) ** 0.5 >= 0.93]
    group = components([r[0] for r in table], links)
    counts = {i: sum(i in pair for pair in links) for i in group}
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    assert links and {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(df).collect()} == {i: (counts[i], group[i]) for i in group}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (3, 2), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_contamination(spark, docs):
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(0, " ".join(texts()[4].split()[20:50])), (1, "one TWO three"), (2, None), (3, "bar"), (4, "never seen words"), (11, texts()[7][:200])]
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        w = plain.findall(lower(text))
        for k in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts()):
        w, hit, found = plain.findall(lower(text)), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected[i] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w))
    got = contamination(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got.collect()} == expected


def test_archives_round_trip(spark, scratch):
    pages = [(i, f"http://a.b/{i}\r\nX: y" if i % 2 else None, h) for i, h in enumerate(["<p>é</p>", "", None, "<p>é</p>", "z" * 90_000, "\r\n\r\n", "<p>é</p>"])]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), f"{scratch}/archives")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/archives").collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in got.items()} == {
        0: (9, "revisit", 6), 1: (0, "revisit", 2), 2: (0, "response", None), 3: (9, "revisit", 6), 4: (90_000, "response", None), 5: (4, "response", None), 6: (9, "response", None)
    }
    with pytest.raises(ValueError, match="whole"):
        parse_record(b"WARC/1.1\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n")


def test_language_model_scores(docs):
    held = F.col("doc_id") % 4 == 1
    rows = score_documents(docs, held, block_docs=6).collect()
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in enumerate(texts())}
    known = {w for i, t in tokens.items() if i % 4 != 1 for w in t}
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in rows} == {i: (len(t), sum(w in known for w in t)) for i, t in tokens.items()}
    assert {r.train_tokens for r in rows} == {sum(len(t) for i, t in tokens.items() if i % 4 != 1)}
    assert all(r.score < 0 for r in rows) and sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_languages(spark):
    rng = random.Random(1)
    words = {"aa": ["thing", "there", "with", "other"], "bb": ["nicht", "schon", "über", "haben"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    rows += [(90, None, "aa"), (91, "12 -- 34", "bb"), (92, "", None), (93, "schon nicht", None)]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 40).collect()}
    assert all(got[i].lang_pred == lang and got[i].score > 0.8 for i, _, lang in rows[:60])
    assert [got[i].lang_pred for i in (90, 91, 92, 93)] == ["und", "und", "und", "bb"]


def test_mix_meets_its_weights(spark):
    rows = [(i, "w " * (i % 9 + 1), "big" if i % 10 else "small") for i in range(3000)] + [(5000, None, None)]
    order = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_passes=3, block_tokens=1000).collect()
    assert {r.doc_id for r in order} == {r[0] for r in rows}
    assert max(r["pass"] for r in order) <= 3
    total, weights = sum(r.n_tokens for r in order), {r.source: r.weight for r in order}
    for source in ("big", "small"):
        assert abs(sum(r.n_tokens for r in order if r.source == source) / total - weights[source]) < 0.01
    assert sum(weights.values()) == pytest.approx(1)


@pytest.mark.parametrize("target", [0.5, 1.0, 1.05])
def test_mix_meets_a_target_entropy(spark, target):
    sources = spark.createDataFrame([(0.5,), (0.3,), (0.2,)], "share double")
    exponent = fit_exponent(sources, most_passes=10, entropy=target)
    weights = [share**exponent for share in (0.5, 0.3, 0.2)]
    assert -sum(w / sum(weights) * math.log(w / sum(weights)) for w in weights) == pytest.approx(target, abs=1e-5)


def test_corpus_has_one_of_each_group_of_copies(spark, scratch):
    rng = random.Random(2)
    words = {"aa": ["thing", "there", "with", "other", "those"], "bb": ["nicht", "schon", "über", "haben", "werden"]}
    rows = [(i, "\n".join(" ".join(rng.choices(words[lang], k=20)) for _ in range(3)), lang, "s") for i in range(30) for lang in [("aa", "bb")[i % 2]]]
    rows += [(100 + i, rows[4][1] + "\n \n" * (i % 2), "aa", "s") for i in range(6)]
    long = [" ".join(rng.choices(words["aa"], k=20)) for _ in range(10)]
    rows += [(200 + i, "\n".join([*long[:i], " ".join(rng.choices(words["aa"], k=20)), *long[i + 1 :]]), "aa", "s") for i in range(4)]
    spark.createDataFrame([(*row, 5.0) for row in rows], "doc_id long, text string, lang string, source string, score double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, "never seen words")], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    named = corpus_pipeline.keep_known_languages(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert {r.score for r in named.collect()} == {5.0}
    texts = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(texts) == {*range(30), 200} and texts[3] == rows[3][1]


def test_url_verdicts(spark):
    link = '<a href="https://bad.example/x">'
    pages = [(0, "http://Good.org/a?b", ""), (1, "http://bad.example/x/1", ""), (2, "http://friend.net/", link), (3, "none", None), (4, None, ""), (5, "http://org", ""), (6, "http://bad.example/y", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), {"org/": "allow", "bad.example/x/": "block"}).collect()}
    assert got == {
        0: ("good.org", "/a", "org/", "allow"), 1: ("bad.example", "/x/1", "bad.example/x/", "block"), 2: ("friend.net", "/", None, "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("org", "", None, "allow"), 6: ("bad.example", "/y", None, "block")
    }


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for result in (similar_documents(none), remove_repeated_lines(none), remove_repeats(none), score_documents(none, F.lit(False)), identify_languages(none, F.lit(True)), mix_sources(none), contamination(none, none.withColumnRenamed("doc_id", "item_id"))):
        assert result.collect() == []
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
    assert judge_urls(spark.createDataFrame([], "page_id long, url string, html string"), {}).collect() == []
