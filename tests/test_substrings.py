"""Stored keys inside longer texts. All texts and tokens here are made up for the test."""

import random

from pyspark.sql import functions as F

from relaymark.operators import substrings


def _rows(spark, texts, keys):
    return spark.createDataFrame([(t,) for t in texts], "message string"), spark.createDataFrame([(k,) for k in keys], "key string")


def test_keys_within_finds_what_a_plain_search_finds(spark):
    rnd = random.Random(5)
    letters = "ab\0é€😀 "
    texts = sorted({"".join(rnd.choices(letters, k=rnd.choice([0, 1, 3, 40, 9000]))) for _ in range(60)})
    keys = sorted({"".join(rnd.choices(letters, k=rnd.choice([1, 2, 5, 6]))) for _ in range(80)} | {"", texts[-1][4090:4100], texts[-1] + "x"})
    rows, stored = _rows(spark, texts, keys)
    digests = {bytes(d): t for t, d in rows.select("message", substrings.text_digest("message")).collect()}
    got = sorted((digests[bytes(r.text)], r.key) for r in substrings.keys_within(rows, stored.unionByName(stored)).collect())
    assert got == sorted((t, k) for t in texts for k in keys if k and k in t)
    assert substrings.keys_within(rows, stored.limit(0)).count() == 0


def test_only_likely_stretches_of_a_text_are_joined(spark):
    rnd = random.Random(6)
    keys = [f"acct-{n:010}" for n in range(2000)]
    texts = [f"{k} " + "".join(rnd.choices("acet-0123456789", k=5000)) for k in keys[:100]]
    likely = substrings.likely_keys(*_rows(spark, texts, keys))
    assert likely.where(F.col("key").isin(keys[:100])).count() == 100
    assert likely.count() < 100 + 0.01 * sum(map(len, texts))
