"""Periodic runs against brute force; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from relaymark.llm.periods import find_runs, periodic_runs, run_report, suffix_order

from .odd_rows import documents, odd_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(w: list, least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    """For every period, the longest stretches that keep it and have no smaller one."""
    runs, n = {}, len(w)
    for q in range(1, n // least_periods + 1):
        i = 0
        while i + q < n:
            k = i
            while k + q < n and w[k] == w[k + q]:
                k += 1
            if k > i and k + q - i >= max(least_words, least_periods * q):
                runs.setdefault((i, k + q - i), q)
            i = k + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_words, least_periods", [(6, 4), (1, 2), (9, 3)])
def test_runs_match_brute_force(least_words, least_periods):
    rng = random.Random(least_words)
    for _ in range(1500):
        unit = [rng.randrange(3) for _ in range(rng.randint(1, 7))]
        w = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 20))] + unit * rng.randint(0, 6) + unit[: rng.randint(0, 7)] + [rng.randrange(3) for _ in range(rng.randint(0, 12))]
        assert find_runs(np.array(w, np.int64), least_words, least_periods) == brute_force(w, least_words, least_periods), w


def test_suffixes_are_in_order():
    w = [random.Random(1).randrange(2) for _ in range(400)]
    assert suffix_order(np.array(w)).tolist() == sorted(range(400), key=lambda i: w[i:])


def collapsed(w: list[str], runs) -> str:
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(x for k, x in enumerate(w) if k not in gone)


def test_documents_match_brute_force(spark):
    texts = odd_texts() + ["a b " * 9 + "a c", "x " * 5, "x " * 6, " ".join(["x y x y x y x y z"] * 5), words(1, 30) + " " + "one two three " * 40 + words(2, 20), "so " * 20_000]
    docs = documents(spark, texts).withColumn("runs", F.lit("clashing name"))
    got = periodic_runs(docs).collect()
    assert len(got) == len(texts)
    for r, text in zip(sorted(got, key=lambda r: r.doc_id), texts, strict=True):
        w = WORD.findall(text or "")
        want = brute_force(w) if len(w) < 10_000 else [(0, 20_000, 1)]
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) == (len(w), want, collapsed(w, want))


def test_longest_run_is_reported(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b"), (2, "a a a a a a b b b b b b"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in run_report(periodic_runs(docs)).collect()}
    assert got == {1: (2, 6, 9, 2, 4500), 2: (2, 0, 6, 1, 6000), 3: (0, None, None, None, None)}
    assert periodic_runs(documents(spark, [])).count() == 0
