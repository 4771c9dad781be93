"""BPE encoding and decoding with a public tokenizer file.

Texts up to ``leaf_chars`` are encoded where they are read. Longer texts are cut into
leaves that Spark spreads over tasks. Neighbouring encodings are then joined in a tree: a
window around each join is encoded anew, and grows until one of its tokens equals a token of
the left side and one a token of the right side. Two tokens of a BPE encoding that stand side
by side stay valid whatever surrounds them, so the joined sequence is exactly the encoding of
the whole text.
"""

from __future__ import annotations

import hashlib
import os
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relaymark.llm.batches import ranges, split_words, text_slices

#: Characters up to which a text is encoded in one piece. Offsets in a leaf fit 16 bits.
LEAF_CHARS = 32_768
#: Memory for words kept with their ids in a worker process; when it is used up, keeping starts anew.
MEMO_BYTES = 128 << 20


def tokenizer_json(path: str) -> str:
    """The tokenizer file's text, which travels to the tasks with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def load_tokenizer(spec: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


#: Punctuation that always stands apart from a letter or digit before it. Apostrophes begin tokens such as 's, and
#: special tokens hold < > and |, so these are left out.
TAIL = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
#: Latin-1 letters and digits.
STEM_ENDS = frozenset(chr(c) for c in range(256) if chr(c).isalpha() or chr(c) in "0123456789")


class WordEncoder:
    """Encodes batches of texts.

    If the tokenizer drops white space and never joins text across it, each distinct word goes through it once,
    and texts are put together from the words' ids. If it also splits letters from punctuation, the two count as
    words of their own, and words of English letters alone go straight to its BPE model. Otherwise whole texts
    are encoded.
    """

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        self.memo: dict[str, bytes] = {}
        self.memo_bytes = 0
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        parts = lambda text: [x for x, _ in split.pre_tokenize_str(normal.normalize_str(text) if normal else text)]
        self.by_words = (
            split is not None
            and not any(c.isspace() for t in added for c in t)
            and all(not ids(gap) and parts(f"Ab{gap}.c") == parts("Ab") + parts(".c") and ids(f"Ab{gap}.c") == ids("Ab") + ids(".c") for gap in (" ", "  ", "\n", "\t ", "\r\n", "\x0b", "\x0c"))
        )
        # A special token must neither lie within a word of letters nor be cut where punctuation begins.
        apart = all(not set(t) & set(TAIL) and not t.isalnum() for t in added)
        self.splits = self.by_words and apart and normal is not None and parts("Ab.,") == ["ab", ".,"]

    def learn(self, words: list[str]) -> None:
        """Keep the ids of new words."""
        memo, model, cut, other = self.memo, self.tokenizer.model, [], []

        def add(word: str) -> None:
            if self.splits and word.isascii() and word.isalpha():
                memo[word] = np.array([t.id for t in model.tokenize(word.lower())], np.uint32).tobytes()
            else:
                other.append(word)

        for word in words:
            stem = word.rstrip(TAIL) if self.splits else word
            if len(stem) < len(word) and stem[-1:] in STEM_ENDS:
                cut.append((word, stem, word[len(stem) :]))
            else:
                add(word)
        for word in {x for _, *parts in cut for x in parts}.difference(memo, other):
            add(word)
        for word, got in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            memo[word] = np.array(got.ids, np.uint32).tobytes()
        for word, stem, tail in cut:
            memo[word] = memo[stem] + memo[tail]
        self.memo_bytes += sum(250 + len(w) for w in words)  # with the ids and Python's own overhead

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids begin and end."""
        if not self.by_words:
            got = [x.ids for x in self.tokenizer.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(got), np.uint32), np.cumsum([0, *map(len, got)])
        bounds, words = split_words(texts)
        coded = words.dictionary_encode()
        own = coded.dictionary.to_pylist()
        if self.memo_bytes > MEMO_BYTES:
            self.memo.clear()
            self.memo_bytes = 0
        if new := [w for w in own if w not in self.memo]:
            self.learn(new)
        parts = [self.memo[w] for w in own]
        ids = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begin = np.cumsum(sizes) - sizes
        at = coded.indices.to_numpy(zero_copy_only=False)
        lengths = sizes[at] if len(at) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return ids[ranges(begin[at] if len(at) else lengths, lengths)], ends[bounds]


_ENCODERS: dict[int, WordEncoder] = {}


def word_encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs, so that later tasks find the words of earlier ones."""
    if hash(spec) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[hash(spec)] = WordEncoder(spec)
    return _ENCODERS[hash(spec)]


# A piece of text with its encoding: the text, ids, and each token's first and last character.
Piece = tuple[str, np.ndarray, np.ndarray, np.ndarray]


def encode_piece(tokenizer: Tokenizer, text: str) -> Piece:
    got = tokenizer.encode(text, add_special_tokens=False)
    spans = np.array(got.offsets, np.int64).reshape(-1, 2)
    return text, np.array(got.ids, np.int64), spans[:, 0], spans[:, 1]


def _clean(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens that begin where the one before ended or later: not the inner bytes of a character."""
    before = np.concatenate([[-1], ends[:-1]])
    return starts >= before


def _shared(a: Piece, b: Piece, shift: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of tokens that a and b (which begins ``shift`` characters later) share within low..high."""
    spans = {}
    for i in np.flatnonzero(_clean(a[2], a[3]) & (a[2] >= low) & (a[3] <= high)):
        spans[int(a[2][i]), int(a[3][i]), int(a[1][i])] = i
    pairs = [(spans[key], j) for j in np.flatnonzero(_clean(b[2], b[3])) if (key := (int(b[2][j]) + shift, int(b[3][j]) + shift, int(b[1][j]))) in spans]
    return (np.array([p[0] for p in pairs], int), np.array([p[1] for p in pairs], int))


def join_pieces(tokenizer: Tokenizer, left: Piece, right: Piece, guard: int, window: int = 32) -> Piece:
    """The encoding of ``left``'s text followed by ``right``'s.

    guard: characters beside a cut whose tokens are never trusted; the longest special token fits in it.
    """
    text, cut = left[0] + right[0], len(left[0])
    reach = guard + window
    while reach < cut or reach < len(right[0]):
        low, high = max(0, cut - reach), min(len(text), cut + reach)
        middle = encode_piece(tokenizer, text[low:high])
        moved = (middle[0], middle[1], middle[2] + low, middle[3] + low)
        a, m = _shared(left, moved, 0, low + guard if low else 0, cut - guard)
        n, b = _shared(moved, right, cut, cut + guard, high - guard if high < len(text) else high)
        first = (0, 0) if not low else (a[0], m[0]) if len(a) else None
        last = (len(moved[1]), len(right[1])) if high == len(text) else (n[-1], b[-1]) if len(n) else None
        if first and last and first[1] <= last[0]:
            take = lambda k, add=0: np.concatenate([left[k][: first[0]], moved[k][first[1] : last[0]], right[k][last[1] :] + add])
            return text, take(1), take(2, cut), take(3, cut)
        reach *= 2
    return encode_piece(tokenizer, text)


def shrunk(x: np.ndarray, kind: type) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first; they wrap around at the size of ``kind``."""
    return zstandard.compress(np.ascontiguousarray(x.astype(kind).view(np.uint8).reshape(len(x), -1).T).tobytes(), 1)


def grown(raw: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def join_tree(tokenizer: Tokenizer, pieces: list[Piece]) -> Piece:
    """Join neighbours pairwise, level by level, until one encoding is left."""
    guard = max([8, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    while len(pieces) > 1:
        pieces = [join_pieces(tokenizer, *pair, guard) if len(pair) == 2 else pair[0] for pair in (pieces[i : i + 2] for i in range(0, len(pieces), 2))]
    return pieces[0]


def cut_points(text: str, leaf_chars: int) -> list[int]:
    """Where the leaves of a text begin; a combining mark stays with the character before it."""
    cuts = [0]
    while cuts[-1] + leaf_chars < len(text):
        cut = cuts[-1] + leaf_chars
        while cut > cuts[-1] + 1 and unicodedata.combining(text[cut]):
            cut -= 1
        cuts.append(cut)
    return cuts


def encode_texts(
    docs: DataFrame, key: str, text: str, tokenizer_path: str, leaf_chars: int = LEAF_CHARS, finish: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda x: x, columns: str = "ids binary"
) -> DataFrame:
    """``key`` and the token ids (``ids``, little-endian unsigned 32-bit integers) of every row's whole text.

    Keys must be unique. Null texts count as empty and give no ids. Other columns are left out. ``finish`` may turn
    batches of ``key`` and ``ids`` into other ``columns`` in the same task, so that the ids needn't leave it.
    """
    if not 0 < leaf_chars < 65_536:
        raise ValueError("leaf_chars must lie between 1 and 65535")
    spec = tokenizer_json(tokenizer_path)
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec)
        for part in text_slices(batches):
            ids, ends = encoder.encode(part.column("text"))
            yield finish(pa.record_batch({"key": part.column("key"), "ids": pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            for k, whole in zip(part.column("key"), part.column("text").to_pylist(), strict=True):
                cuts = cut_points(whole, leaf_chars)
                leaves = [whole[a:b] for a, b in zip(cuts, [*cuts[1:], len(whole)], strict=True)]
                yield pa.record_batch({"key": pa.array([k.as_py()] * len(cuts), k.type), "leaf": pa.array(range(len(cuts)), pa.int32()), "text": leaves})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_encoder(spec).tokenizer
        for part in text_slices(batches, limit=1 << 20):
            got = [encode_piece(tokenizer, x) for x in part.column("text").to_pylist()]
            steps = lambda x: shrunk(np.diff(x, prepend=0), np.uint16)
            rows = [(zstandard.compress(text.encode(), 1), shrunk(ids, np.uint32), steps(starts), steps(ends)) for text, ids, starts, ends in got]
            columns = {name: pa.array(x, pa.binary()) for name, x in zip(("text", "ids", "starts", "ends"), zip(*rows, strict=True), strict=True)}
            yield pa.record_batch({n: part.column(n) for n in ("key", "leaf")} | columns)

    def join(table: pa.Table) -> pa.Table:
        leaves = table.sort_by("leaf").to_pylist()
        places = lambda x: np.cumsum(grown(x, np.uint16), dtype=np.uint16).astype(np.int64)
        whole = join_tree(word_encoder(spec).tokenizer, [(zstandard.decompress(x["text"]).decode(), grown(x["ids"], np.uint32).astype(np.int64), places(x["starts"]), places(x["ends"])) for x in leaves])
        keys = table.column("key").slice(0, 1).combine_chunks()
        return pa.Table.from_batches([finish(pa.record_batch({"key": keys, "ids": pa.array([whole[1].astype(np.uint32).tobytes()], pa.binary())}))])

    out = f"key {kind}, {columns}"
    long = (
        rows.where(F.length("text") > leaf_chars)
        .mapInArrow(cut, f"key {kind}, leaf int, text string")
        .repartition("key", "leaf")
        .mapInArrow(encode, f"key {kind}, leaf int, text binary, ids binary, starts binary, ends binary")
        .groupBy("key")
        .applyInArrow(join, out)
    )
    return rows.where(F.length("text") <= leaf_chars).mapInArrow(short, out).unionByName(long).withColumnRenamed("key", key)


def id_lists(part: pa.RecordBatch) -> list[list[int]]:
    return [np.frombuffer(x, np.uint32).tolist() for x in part.column("ids").to_pylist()]


def decode_texts(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``, with special tokens kept."""
    spec = tokenizer_json(tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "ids"):
            texts = word_encoder(spec).tokenizer.decode_batch(id_lists(part), skip_special_tokens=False)
            yield part.append_column("decoded", pa.array(texts, pa.string()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{kinds}, decoded string")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = default_tokenizer()
    spec = tokenizer_json(path)

    def digest(part: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer, ids = word_encoder(spec).tokenizer, id_lists(part)
        texts = tokenizer.decode_batch(ids, skip_special_tokens=False)
        return pa.record_batch({
            "key": part.column("key"),
            "n_tokens": pa.array(map(len, ids), pa.int64()),
            "ids_sha256": pa.array((hashlib.sha256(" ".join(map(str, x)).encode()).hexdigest() for x in ids), pa.string()),
            "decoded_sha256": pa.array((hashlib.sha256(x.encode()).hexdigest() for x in texts), pa.string()),
        })

    docs = spark.read.parquet(f"{root}/documents.parquet")
    return encode_texts(docs, "doc_id", "text", path, finish=digest, columns="n_tokens long, ids_sha256 string, decoded_sha256 string")
