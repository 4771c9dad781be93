"""Importance resampling against brute force; all texts are made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from relaymark.llm import resampling

from .odd_rows import documents, odd_texts, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text: str | None, longest: int, buckets: int) -> list[int]:
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [crc32(" ".join(w[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2, 3])
@pytest.mark.parametrize("block", [1, 7, 1 << 18])
def test_features_of_joined_texts_are_those_of_each_text(longest, block, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", block)
    texts = ["one two three", None, "", "Ünder-score_d 4x4\x00É", "last", words(1, 40)]
    got = [[] for _ in texts]
    for _, buckets, text_of in resampling.features(pa.array(texts), longest, 97):
        for b, t in zip(buckets.tolist(), text_of.tolist(), strict=True):
            got[t].append(b)
    assert [Counter(x) for x in got] == [Counter(grams(t, longest, 97)) for t in texts]


def expected(docs, target, longest, buckets, percent):
    s = Counter(b for _, t in docs for b in grams(t, longest, buckets))
    t = Counter(b for x in target for b in grams(x, longest, buckets))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)}
    out, fit = {}, []
    for i, text in docs:
        own = grams(text, longest, buckets)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        out[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        if len(grams(text, 1, buckets)) >= 20:
            fit.append(i)
    fit.sort(key=lambda i: (-out[i][2], i))
    for k, i in enumerate(fit[: len(fit) * percent // 100], 1):
        out[i][3] = k
    return out


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_brute_force(spark, longest):
    docs = documents(spark, odd_texts() + [words(k, 15 + k) for k in range(60)]).withColumn("weight", docs_clash())
    target = [words(5, 300), None, words(12, 27)]
    rows = resampling.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), longest=longest, buckets=500, percent=30).collect()
    want = expected([(r.doc_id, r.text) for r in docs.collect()], target, longest, 500, 30)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows} == want
    assert len(rows) == len(want) and any(r["rank"] for r in rows)


def docs_clash():
    from pyspark.sql import functions as F

    return F.lit("a column of the table that has the name of a result")


def test_repeated_rows_and_null_keys_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, words(1, 30))] * 10 + [(None, words(2, 30))] * 10, "doc_id long, text string")
    rows = resampling.resample(docs, docs.select("text"), percent=50).collect()
    assert len(rows) == 20 and sorted(r["rank"] for r in rows if r["rank"]) == list(range(1, 11))


def test_nothing_to_draw_from(spark):
    empty = documents(spark, [])
    assert resampling.resample(empty, empty).count() == 0
    only = resampling.resample(documents(spark, ["few words", None]), empty).collect()
    assert [r["rank"] for r in only] == [None, None] and np.isfinite([r.score for r in only]).all()
