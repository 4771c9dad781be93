"""Near duplicates, repeated passages and repeated strings against brute force."""

import re
from itertools import combinations

import pytest

from relaymark.llm.near_duplicates import near_duplicates
from relaymark.llm.passages import remove_passages
from relaymark.llm.suffixes import remove_repeats

from .odd_rows import documents, odd_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def components(docs: dict[int, str], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in docs.items():
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, min(len(w), 1)))}
    group = {i: i for i in docs}
    for a, b in combinations(sorted(docs), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in docs}


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, docs, width=3, percent=85).collect()}
    assert got == components(texts(docs), 3, 85)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark, documents(spark, [])).count() == 0


def test_passages_match_brute_force(spark):
    docs, seen, want = documents(spark), set(), {}
    for i, t in sorted(texts(docs).items()):
        w = WORD.findall(t)
        gone = set()
        for k in range(len(w) - 19):
            if (window := tuple(w[k : k + 20])) in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_passages(spark, docs).collect()} == want


@pytest.mark.parametrize("whole_phrases", [0, 2, 1000])
def test_strings_match_brute_force(spark, whole_phrases):
    notice = "all rights to this notice are reserved by its many owners"
    framed = [f"{words(100 + i, 8)} {notice if i % 4 else notice[:45]} {words(100 + i % 3, 9)}" for i in range(40)]
    docs, first, want = documents(spark, odd_texts() + framed), {}, {}
    for i, t in sorted(texts(docs).items()):
        raw, gone = t.encode(), set()
        for k in range(len(raw) - 49):
            if first.setdefault(raw[k : k + 50], i) < i:
                gone.update(range(k, k + 50))
        spans = sum(k in gone and k - 1 not in gone for k in range(len(raw)))
        want[i] = (len(raw), len(gone), spans, bytes(x for k, x in enumerate(raw) if k not in gone))
    cut = remove_repeats(spark, docs, whole_phrases=whole_phrases)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut.collect()} == want


def test_repeats_in_nothing(spark):
    empty = documents(spark, [])
    assert remove_passages(spark, empty).count() == remove_repeats(spark, empty).count() == 0
