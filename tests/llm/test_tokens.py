"""Encoding, decoding and packing against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from relaymark.llm import packing
from relaymark.llm.tokens import cut_points, decode_texts, default_tokenizer, encode_piece, encode_texts, join_tree, load_tokenizer, tokenizer_json

from .odd_rows import documents, odd_texts


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_json(default_tokenizer()))


def test_joined_pieces_equal_the_whole(tokenizer):
    rng = random.Random(1)
    parts = ["'s", "'", "the", " ", "a", "re", "é", "é", "<|endoftext|>", "<|end", "\U00010410", "!", "1", "\n", "ing", "İ"]
    for k in range(200):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 150)))
        text = text.replace(" ", "") if k % 3 else text
        cuts = cut_points(text, rng.choice([5, 20, 60]))
        pieces = [encode_piece(tokenizer, text[a:b]) for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        assert join_tree(tokenizer, pieces)[1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoding_and_decoding(spark, tokenizer):
    docs = documents(spark)
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    encoded = encode_texts(docs, "doc_id", "text", default_tokenizer(), leaf_chars=700)
    got = decode_texts(encoded, default_tokenizer()).collect()
    assert {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in got} == want
    assert all(r.decoded == tokenizer.decode(want[r.doc_id], skip_special_tokens=False) for r in got)


@pytest.mark.parametrize("file, extra", [("byte_bpe_50k.json", None), ("word_bpe_49k.json", "[MASK]"), ("word_bpe_49k.json", "word"), ("word_bpe_49k.json", "two words")])
def test_other_tokenizers_give_their_own_ids(spark, tmp_path, file, extra):
    """A tokenizer that keeps spaces, and special tokens that hold punctuation, letters or a space."""
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    if extra:
        other.add_special_tokens([extra])
    other.save(path := str(tmp_path / "tokenizer.json"))
    docs = documents(spark, [*odd_texts(), "a [MASK], [MASK]. word, two words [MASK]", " word\n two  words "])
    want = {r.doc_id: other.encode(r.text or "", add_special_tokens=False).ids for r in docs.collect()}
    got = encode_texts(docs, "doc_id", "text", path, leaf_chars=3000).collect()
    assert {r.doc_id: np.frombuffer(r.ids, np.uint32).tolist() for r in got} == want


def test_packing_keeps_every_token_once_and_pads_little(spark, tokenizer):
    docs = documents(spark)
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID] for r in docs.collect()}
    rows = packing.pack(docs, "doc_id", "text", default_tokenizer()).collect()
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, np.uint32).tolist()
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
        got[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    assert got == want
    padding = 0
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else packing.CAPACITY - ends[-1]
    assert padding <= 0.02 * sum(map(len, want.values()))
    assert packing.pack(documents(spark, []), "doc_id", "text", default_tokenizer()).count() == 0
