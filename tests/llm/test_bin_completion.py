"""Whole-document packing against the tokenizers library and the best packing of small sets."""

import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from relaymark.llm.bin_completion import CAPACITY, END_ID, best_fit, complete, cut_documents, fill_sequences, least_sequences, pack_sizes
from relaymark.llm.tokens import default_tokenizer, load_tokenizer, tokenizer_json

from .odd_rows import documents


def fewest(sizes: list[int], capacity: int) -> int:
    """The best packing by trying all subsets as the last sequence."""
    sums = [sum(x for i, x in enumerate(sizes) if s >> i & 1) for s in range(1 << len(sizes))]

    @cache
    def best(left: int) -> int:
        if not left:
            return 0
        first, rest = left & -left, left & (left - 1)
        out, other = len(sizes), rest
        while True:
            if sums[other | first] <= capacity:
                out = min(out, 1 + best(rest ^ other))
            if not other:
                return out
            other = (other - 1) & rest

    return best((1 << len(sizes)) - 1)


def test_small_sets_get_the_fewest_sequences():
    rng, improved = random.Random(3), 0
    for _ in range(300):
        capacity = rng.choice([10, 30, 100])
        sizes = [rng.randint(1, capacity if rng.random() < 0.2 else capacity * 6 // 10) for _ in range(rng.randint(1, 10))]
        packed, want = pack_sizes(sizes, capacity), fewest(sizes, capacity)
        assert least_sequences(sizes, capacity) <= want == len(packed)
        assert sorted(x for own in packed for x in own) == sorted(sizes) and max(map(sum, packed)) <= capacity
        improved += len(best_fit(sizes, capacity)) > want
    assert improved  # some sets need the search


def test_search_finds_what_best_fit_misses_in_large_sets():
    sizes = [44, 26, 21, 9] * 500 + [1] * 3  # four pieces fill a sequence of 100, but longest first breaks them up
    assert len(pack_sizes(sizes, 100)) == 501
    assert complete([60, 60, 60], 100, 2, 10_000)[0] is None
    assert pack_sizes([1] * 5000 + [2048], 2048)[0] == [2048] and pack_sizes([]) == []


@pytest.mark.parametrize("group", [7, 20_000])
def test_every_token_lies_in_one_place(spark, group):
    tokenizer, docs = load_tokenizer(tokenizer_json(default_tokenizer())), documents(spark)
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, END_ID] for r in docs.collect()}
    cut = cut_documents(docs, "doc_id", "text", default_tokenizer()).withColumns({"length": F.length("ids").cast("long") / 4, "offset": F.lit("clashing name")})
    rows = fill_sequences(cut.withColumn("length", F.col("length").cast("long")), group=group).collect()
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, np.uint32).tolist()
        assert r.start == len(got.setdefault(r.doc_id, [])) == r.piece * CAPACITY
        got[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    assert got == want
    for own in sequences.values():
        ends = [a + n for a, n in sorted(own)]
        assert [a for a, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= CAPACITY
    if group > 100:
        assert len(sequences) == least_sequences([len(np.frombuffer(r.ids, np.uint32)) for r in rows], CAPACITY)


def test_nothing_and_repeated_rows(spark):
    report = lambda docs: fill_sequences(cut_documents(docs, "doc_id", "text", default_tokenizer()).withColumn("length", (F.length("ids") / 4).cast("long")))
    assert report(documents(spark, [])).count() == 0
    again = spark.createDataFrame([(None, "same words")] * 5 + [(1, None)] * 5, "doc_id long, text string")
    assert report(again).count() == 10
