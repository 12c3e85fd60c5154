"""Far hosts, archives of other writers, and texts without spaces. All rows are made up."""

from __future__ import annotations

import random

import pytest
import zstandard
from pyspark.sql import functions as F

from salescope.llm.language_crf import identify_languages
from salescope.llm.link_trust import host_scores, judge_urls
from salescope.llm.warc import parse_record, payload_digest, read_archives

BAD = {"bad.com/": "block", "good.com/": "allow"}


def plain_walk(links: dict, start: dict, damping: float = 0.85) -> dict:
    """Personalised PageRank over weighted links by many plain steps."""
    scores = dict(start)
    for _ in range(400):
        new = {h: (1 - damping) * s for h, s in start.items()}
        for a, to in links.items():
            for b, n in to.items():
                new[b] = new.get(b, 0.0) + damping * scores.get(a, 0.0) * n / sum(to.values())
        scores = new
    return scores


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    chain = [(k, f"http://h{k}.com/", f'<a href="http://h{k - 1}.com/">' if k else '<a href="http://bad.com/x">') for k in range(40)]
    pages = spark.createDataFrame([*chain, (99, "http://bad.com/x", None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in judge_urls(pages, BAD).collect()}
    assert all(r.verdict == "block" for r in got.values()) and got[39].distrust == 1.0


def test_walk_scores_equal_plain_steps(spark):
    rng = random.Random(5)
    links = {f"h{a}.com": {f"h{b}.com": rng.randint(1, 3) for b in rng.sample(range(12), 3) if b != a} for a in range(12)}
    rows = [(a, "".join(f'<a href="http://{b}/">' for b in to), {"h0.com": "allow", "h1.com": "block"}.get(a)) for a, to in links.items() for _ in range(2)]
    rows = [(a, html, verdict) for a, html, verdict in rows]
    links = {a: dict.fromkeys(to, 1) for a, to in links.items()}
    back = {}
    for a, to in links.items():
        for b in to:
            back.setdefault(b, {})[a] = 1
    got = host_scores(spark.createDataFrame(rows, "host string, html string, verdict string"), tolerance=1e-7).collect()
    trust, distrust = plain_walk(links, {"h0.com": 1.0}), plain_walk(back, {"h1.com": 1.0})
    for r in got:
        assert r.trust == pytest.approx(trust.get(r.host, 0.0), abs=1e-6)
        assert r.distrust == pytest.approx(distrust.get(r.host, 0.0), abs=1e-6)


def raw(kind: str, block: bytes, *fields: str) -> bytes:
    head = ["WARC/1.0", f"warc-type: {kind}", "WARC-Record-ID:<urn:uuid:0-1>", f"content-length: {len(block)}", *fields]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers_are_read(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody"
    records = [
        raw("warcinfo", b"software: made up\r\n", "Content-Type: application/warc-fields"),
        raw("request", b"GET / HTTP/1.1\r\nHost: a.b\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        raw("response", http, "Content-Type: application/http", f"WARC-Payload-Digest: sha1:{payload_digest(b'body')}", "WARC-Target-URI: http://a.b/"),
        raw("revisit", http[:-4], "Content-Type: application/http", "WARC-Refers-To: <urn:uuid:9>"),
    ]
    with open(f"{scratch}/one.warc.zst", "wb") as file:
        file.write(b"".join(zstandard.ZstdCompressor().compress(r) for r in records))
    got = {r.record_type: r for r in read_archives(spark, scratch).collect()}
    assert set(got) == {"warcinfo", "request", "response", "revisit"}
    assert (got["response"].payload_bytes, got["response"].url, got["response"].page_id) == (4, "http://a.b/", None)
    assert got["revisit"].refers_to_id == "<urn:uuid:9>" and got["warcinfo"].record_id == "<urn:uuid:0-1>"


@pytest.mark.parametrize(
    "damaged",
    [b"", b"HTTP/1.1 200 OK\r\n\r\n", raw("resource", b"abc")[:-1], raw("resource", b"abc") + b"x", raw("resource", b"abc", "WARC-Payload-Digest: sha1:AAAA")],
)
def test_damaged_records_give_a_clear_error(damaged):
    with pytest.raises(ValueError, match="record|payload"):
        parse_record(damaged)


def test_long_texts_without_spaces_are_judged_whole(spark):
    """The first and last letters are the same in both languages; only the middle tells."""
    rng = random.Random(3)
    word = lambda letters: "mmmmmmmmmmmm" + "".join(rng.choice(letters) for _ in range(60)) + "mmmm"
    rows = [(k, " ".join(word("abcd" if k % 2 else "wxyz") for _ in range(20)), "l1" if k % 2 else "l2") for k in range(40)]
    tests = [(100 + k, word("abcd" if k % 2 else "wxyz"), None) for k in range(20)]
    docs = spark.createDataFrame(rows + tests, "doc_id long, text string, lang string")
    got = identify_languages(docs, F.col("doc_id") < 100).where("doc_id >= 100").collect()
    assert all(r.lang_pred == ("l1" if r.doc_id % 2 else "l2") for r in got)


def test_runs_show_where_a_text_changes_its_language(spark):
    rng = random.Random(4)
    say = lambda letters, n: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(k, say("abcd" if k % 2 else "wxyz", 60), "l1" if k % 2 else "l2") for k in range(40)]
    mixed = "12 " + say("abcd", 30) + " 7 " + say("wxyz", 20)
    docs = spark.createDataFrame([*rows, (100, mixed, None), (101, "1 2", None), (102, None, None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_runs for r in identify_languages(docs, F.col("doc_id") < 100, runs=True).where("doc_id >= 100").collect()}
    assert [tuple(run) for run in got[100]] == [(0, 32, "l1"), (32, 20, "l2")]
    assert got[101] is None and got[102] is None
