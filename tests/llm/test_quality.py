"""Outlier rules and the preference model on made-up good and bad texts."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from relaymark.llm.outliers import FEATURES, MAX_DISTANCE_2, PRIOR_ROWS, SHARE, STEPS, judge_documents, outlier_distances
from relaymark.llm.preferences import score_documents
from relaymark.llm.samples import hashed_sample
from relaymark.llm.text_stats import with_text_stats

from .odd_rows import documents, words


def test_statistics_match_brute_force(spark):
    docs = documents(spark)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in with_text_stats(docs).collect()}
    for r in docs.collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(w, w[1:], w[2:], strict=False))
        often = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got[r.doc_id] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def mixed(spark):
    """300 plain texts, every tenth of them with symbols after each word."""
    return documents(spark, [words(k, 80) if k % 10 else words(k, 80).replace(" ", "%%% ") for k in range(300)])


def test_outliers_are_rejected_and_the_rest_kept(spark):
    kept = {r.doc_id: r.kept for r in judge_documents(spark, mixed(spark)).collect()}
    assert {i for i, ok in kept.items() if not ok} == {7 * k + 3 for k in range(0, 300, 10)}


def test_odd_rows_are_judged(spark):
    rows = judge_documents(spark, documents(spark)).collect()
    assert len(rows) == 20 and all(r.kept is not None for r in rows)
    assert judge_documents(spark, documents(spark, [])).count() == 0


def test_held_out_documents_are_scored_right(spark):
    docs = mixed(spark)
    labels = spark.createDataFrame([(7 * k + 3, int(k % 10 > 0)) for k in range(300)], "doc_id long, quality int")
    rows = score_documents(spark, docs, labels).collect()
    assert all(0 <= r.score <= 1 for r in rows) and any(r.held_out for r in rows)
    assert all(r.predicted == int((r.doc_id - 3) // 7 % 10 > 0) for r in rows)


def test_scores_without_labels_keep_everything(spark):
    rows = score_documents(spark, documents(spark), spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(rows) == 20 and all(r.predicted == 1 for r in rows)


def robust_estimate(x: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, centre and covariance of the nearest share, starting from medians."""
    at = lambda v, p: np.sort(v, axis=0)[max(int(np.ceil(p * len(v))) - 1, 0)]
    floors = np.diag(np.square(list(FEATURES.values())))
    centre, cov = at(x, 0.5), np.diag(((at(x, 0.75) - at(x, 0.25)) / 1.349) ** 2 * SHARE)
    for _ in range(STEPS):
        d = distances(x, centre, cov / SHARE + floors)
        near = x[d <= at(d, SHARE)]
        centre, cov = near.mean(axis=0), np.cov(near.T, bias=True)
    return len(x), centre, cov


def distances(x: np.ndarray, centre: np.ndarray, cov: np.ndarray) -> np.ndarray:
    return np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(cov), x - centre)


def test_distances_match_plain_numpy(spark):
    rng, rows = np.random.default_rng(4), []
    for lang, source, n in (("en", "a", 400), ("en", "b", 30), ("de", "a", 3), ("de", None, 120), (None, None, 1)):
        centre = rng.normal(0, 0.3, 4)
        x = rng.normal(centre, [0.1, 0.2, 0.3, 0.2], (n, 4)) + (rng.random((n, 1)) < 0.05) * 4
        rows += [(lang, source, len(rows) + i, *map(float, v)) for i, v in enumerate(x)]
    docs = spark.createDataFrame(rows, "lang string, source string, id long, " + ", ".join(f"{c} double" for c in FEATURES))
    got = {r.id: r.distance_2 for r in outlier_distances(spark, docs.repartition(3), ["lang", "source"], FEATURES).collect()}

    def blend(own, wider):
        (n, a, c), (_, b, d) = own, wider
        w = n**2 / (n**2 + PRIOR_ROWS**2)
        return n, w * a + (1 - w) * b, w * c + (1 - w) * d + SHARE * w * (1 - w) * np.outer(a - b, a - b)

    x = np.array([r[3:] for r in rows])
    everything, want = robust_estimate(x), {}
    for lang in {r[0] for r in rows}:
        wide = blend(robust_estimate(x[[r[0] == lang for r in rows]]), everything)
        for source in {r[1] for r in rows if r[0] == lang}:
            own = np.array([r[:2] == (lang, source) for r in rows])
            _, centre, cov = blend(robust_estimate(x[own]), wide)
            want |= dict(zip([r[2] for r, o in zip(rows, own, strict=True) if o], distances(x[own], centre, cov / SHARE + np.diag(np.square(list(FEATURES.values())))), strict=True))
    assert got.keys() == want.keys()
    assert max(abs(got[i] - want[i]) / (1 + want[i]) for i in want) < 1e-6
    assert 0.02 < np.mean([d > MAX_DISTANCE_2 for d in got.values()]) < 0.1


def test_hashed_samples_are_the_smallest_hashes(spark):
    rows = spark.range(0, 5000, 1, 7)
    for size in (1, 40, 1000, 9000):
        want = rows.orderBy(F.xxhash64("id"), "id").limit(size).collect()
        assert hashed_sample(rows, "id", size).collect() == want
    assert hashed_sample(rows.limit(0), "id", 5).count() == 0
