"""Archives, URL verdicts and vector search."""

import base64
import gzip
import hashlib
import io
import math
import random
import zlib
from collections import Counter

import numpy as np

from relaymark.llm.neighbours import search
from relaymark.llm.urls import judge_urls
from relaymark.llm.warc import archive_round_trip, normalise, parsed, record


def test_every_record_becomes_a_member_of_its_own():
    payloads = [b"", b"x" * 3_000_000, "é\r\n\r\nWARC/1.1".encode()]
    stream = gzip.compress(b"".join(record(f"urn:page:{k}", None, "2026-01-01T00:00:00Z", p, None) for k, p in enumerate(payloads)))
    target = io.BytesIO()
    places = list(normalise(io.BytesIO(stream), target))
    got = [parsed(target.getvalue()[a : a + n]) for a, n in places]
    assert [x["payload"] for x in got] == payloads and sum(n for _, n in places) == len(target.getvalue())


def test_archives_return_every_page(spark):
    html = ["<p>a</p>", None, "<p>a</p>", "", "é\r\n\r\n", "<p>a</p>"]
    rows = archive_round_trip(spark, spark.createDataFrame([(k, None if k == 2 else f"http://x/{k} \n", h) for k, h in enumerate(html)], "page_id long, url string, html string")).collect()
    for r in rows:
        raw = (html[r.page_id] or "").encode()
        first = next(k for k, h in enumerate(html) if (h or "").encode() == raw)
        assert r.payload_bytes == len(raw) and r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
    assert len(rows) == len(html)


def test_rules_and_model_judge_urls(spark):
    odd = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/x?q#f", "http://a.example.com/en/", "http://badexample.com/en/", "http://x.net", "http://x.net/es/1"]
    learn = [f"http://good{k}.com/shop/{k}" for k in range(200)] + [f"http://spam{k}.net/fr/{k}" for k in range(200)]
    new = ["http://good7.org/shop/9", "http://spam7.org/fr/9"]
    rows = {r.id: r for r in judge_urls(spark, spark.createDataFrame(list(enumerate(odd + new + learn)), "id long, url string"), "id").collect()}
    assert [rows[k].rule for k in range(8)] == [None, None, None, "www.example.com/en/", "example.com/en/", "com/", None, "net/es/"]
    assert (rows[3].host, rows[3].path, rows[0].host, rows[2].path) == ("www.example.com", "/en/x", "", "")
    assert [rows[k].verdict for k in (3, 4, 5, 7, 8, 9)] == ["allow", "block", "allow", "block", "allow", "block"]
    assert len(rows) == len(odd + new + learn)


def test_url_scores_use_exact_counts(spark):
    rng = random.Random(3)
    tail = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzé0123456789") for _ in range(40))
    urls = [f"http://x.{end}{tail()}" for end in ("com/", "net/fr/", "org/") for _ in range(300)]
    seen = {"com/": Counter(), "net/fr/": Counter()}
    pieces = lambda u, k: [("\0" * 4 + u)[j + 4 - k : j + 5] for j in range(len(u))]
    for u in urls[:600]:
        if zlib.crc32(u.encode()) % 5:
            for k in range(5):
                for g in pieces(u, k):
                    seen["com/" if ".com/" in u else "net/fr/"].update([(k, g), (k, g[:-1], "context")])

    def likelihood(u, n):
        total = 0.0
        for grams in zip(*(pieces(u, k) for k in range(5)), strict=True):
            p = 1 / 256
            for k, g in enumerate(grams):
                p = (n[k, g] + 2 * p) / (n[k, g[:-1], "context"] + 2)
            total += math.log(p)
        return total / len(u)

    for r in judge_urls(spark, spark.createDataFrame(list(enumerate(urls)), "id long, url string"), "id").collect():
        assert abs(r.score - likelihood(urls[r.id], seen["com/"]) + likelihood(urls[r.id], seen["net/fr/"])) < 1e-9


def test_search_finds_nine_of_ten_neighbours(spark):
    x = np.random.default_rng(1).normal(size=(3000, 16)).round(3)
    x[100:1100] = x[100]  # a third of all rows are copies
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in search(spark, table, table.where("vec_id % 50 = 0"), block=500).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = (unit @ unit[q]).round(12)
        near[q] = -2
        want = np.lexsort((np.arange(3000), -near))[:5].tolist()
        hits += len(set(want) & set(got[q]))
    assert hits >= 0.9 * 300
    assert got[500] == [100, 101, 102, 103, 104]
    assert search(spark, table.limit(0), table).count() == 0
