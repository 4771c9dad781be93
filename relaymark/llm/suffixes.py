"""Removal of byte strings that repeat earlier documents, by prefix-free parsing and suffix sorting.

A hash of the ANCHOR bytes from each place on triggers the parse: all strings of ``width`` bytes with
the same smallest hash inside them form one phrase. Where a phrase begins and ends thus depends on the
text alone, and equal strings lie in phrases with the same trigger, wherever they occur.

The dictionary holds phrases whose trigger occurs more than once in the corpus. Its suffixes are
sorted, each up to ``width`` bytes; as equal strings meet under their trigger, the tasks sort their
shares apart. The parse, that is which document holds which phrase, then tells for every run of equal
suffixes the first document, and all later ones lose the string. Copies of a whole phrase are settled
by the parse alone and enter the dictionary once.

A short passage that very many documents hold in different surroundings makes as many phrases with one
trigger. Beyond a number of them, a group of documents splits such phrases into their strings, which are
dealt by their own bytes and meet the strings of all other phrases with that trigger in a second round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.batches import mix, ranges, text_slices
from relaymark.llm.exchange import RECORDS, announce, collected, covered, dealt, packed, repeats, spread, unpacked, unpacked_bytes

#: Bytes whose hash triggers the parse. Shorter ones meet by chance too often, longer ones cut more phrases.
ANCHOR = 24
#: Records that a task gathers before it sends them.
GATHER = 1_000_000
SLICE_BYTES = 2 << 20
#: Different phrases with one trigger that a group of documents sends whole.
WHOLE_PHRASES = 1000
#: Kinds of entries: phrases to compare, phrases to remove, single strings, and triggers whose phrases are split.
PHRASE, REMOVED, STRING, SPLIT = range(4)
ENTRIES = "part int, id binary, at binary, size binary, kind binary, text binary"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, followed by some zeros, and where each text begins and ends."""
    texts = texts.cast(pa.binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    own = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return np.concatenate([own, np.zeros(64, np.uint8)]), bounds - bounds[0]


def words_at(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each place on as a number."""
    return np.ndarray(max(len(data) - 7, 0), kind, data, strides=(1,))


def phrases(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first place, number of strings, and trigger of all phrases.

    A phrase of n strings spans ``n + width - 1`` bytes.
    """
    total = int(bounds[-1])
    eight = words_at(data)
    low = np.zeros(total, np.uint64)
    for k in range(0, ANCHOR, 8):
        low = mix(low * np.uint64(0x9E3779B97F4A7C15) + eight[k : k + total])
    # Smallest hash among the anchors inside each string, by doubling the reach.
    reach, wanted = 1, width - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[: len(low) - step], low[step:]) if len(low) > step else low[:0]
        reach += step
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    own = np.repeat(np.arange(len(counts)), counts)
    starts = ranges(bounds[:-1], counts)
    keys = low[starts]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])])) if len(keys) else np.zeros(0, int)
    return own[new], starts[new], np.diff(np.append(new, len(keys))), keys[new]


def compared_strings(sizes: np.ndarray, ids: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, place in it and hash of every string, and whether it also lies in a phrase with a smaller id.

    sizes: strings in each phrase; text: the phrases' bytes, one after the other, and some zeros.
    """
    begins = np.cumsum(sizes + width - 1) - (sizes + width - 1)
    places, phrase = ranges(begins, sizes), np.repeat(np.arange(len(sizes)), sizes)
    eight = words_at(text, ">u8")
    columns = [eight[places + k].astype(np.uint64) for k in [*range(0, width - 7, 8), *([width - 8] if width % 8 else [])]]
    hashes, again = np.zeros(len(places), np.uint64), np.zeros(len(places), bool)
    for x in columns:
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + x)
    # A string whose hash occurs once has no equal, so only the others are sorted.
    by_hash = np.argsort(hashes)
    same = np.diff(hashes[by_hash]) == 0
    shared = by_hash[np.append(same, False) | np.append(False, same)] if len(same) else by_hash[:0]
    if len(shared):
        order = shared[np.lexsort([x[shared] for x in columns[::-1]])]
        new = np.append(True, np.any([np.diff(x[order]) != 0 for x in columns], axis=0))
        owner = ids[phrase[order]]
        first = np.minimum.reduceat(owner, np.flatnonzero(new))
        again[order] = owner > first[np.cumsum(new) - 1]
    return phrase, places - begins[phrase], hashes, again


def settled(ids: np.ndarray, at: np.ndarray, sizes: np.ndarray, text: np.ndarray, opened: np.ndarray, groups: int, width: int) -> list[pa.RecordBatch]:
    """Entries for the strings of these phrases that lie in a document with a smaller id, as REMOVED.

    Of ``opened`` phrases, the other strings follow as STRING, dealt by their own hash.
    """
    phrase, place, hashes, again = compared_strings(sizes, ids, text, width)
    gone = np.flatnonzero(again)
    head = gone[np.concatenate([[True], (np.diff(gone) != 1) | (np.diff(phrase[gone]) != 0)])] if len(gone) else gone
    runs = np.diff(np.append(np.searchsorted(gone, head), len(gone)))
    own = ids[phrase[head]]
    by_id = np.lexsort((at[phrase[head]] + place[head], own))
    removed = entries(own[by_id] % groups, own[by_id], (at[phrase[head]] + place[head])[by_id], runs[by_id], REMOVED)
    left = np.flatnonzero(opened[phrase] & ~again)
    begins, raw, texts = np.cumsum(sizes + width - 1) - (sizes + width - 1), text.tobytes() if len(left) else b"", np.empty(len(left), object)
    for k, a in enumerate((begins[phrase[left]] + place[left]).tolist()):
        texts[k] = raw[a : a + width]
    own, target = ids[phrase[left]], (hashes[left] % np.uint64(groups)).astype(np.int64)
    return [removed, entries(target, own, at[phrase[left]] + place[left], np.ones(len(left)), STRING, texts)]


def entries(target: np.ndarray, ids: np.ndarray, at: np.ndarray, sizes: np.ndarray, kind: int | np.ndarray, texts: np.ndarray | None = None) -> pa.RecordBatch:
    """Packed rows of phrases: document, first byte, number of strings, kind and (unless settled) bytes."""
    texts = np.full(len(ids), b"", object) if texts is None else texts
    return packed(target, id=ids, at=at.astype(np.int32), size=sizes.astype(np.int32), kind=np.broadcast_to(np.uint8(kind), len(ids)), text=texts)


def remove_repeats(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 50, whole_phrases: int = WHOLE_PHRASES) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the bytes left, in order) and ``kept_text`` of every row.

    A byte of the UTF-8 text goes when a string of ``width`` bytes that covers it also starts in a document
    with a smaller key. Strings are judged on the input; they never cross documents. n_spans counts the
    maximal removed runs. kept_text leaves out characters of which only a part is left. Null texts count as empty. Keys must be unique integers; rows without a key
    are left out.
    """
    if width < ANCHOR:
        raise ValueError(f"width must be at least {ANCHOR}")
    groups = spread(spark, 2)
    rows = dealt(docs, key, text, groups)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def slices() -> Iterator[tuple[np.ndarray, ...]]:
            for part in text_slices(batches, limit=SLICE_BYTES):
                data, bounds = text_bytes(part.column("text"))
                own, starts, _, triggers = phrases(data, bounds, width)
                yield part.column("id").to_numpy()[own], starts - bounds[own], triggers

        for ids, at, triggers in collected(slices(), GATHER):
            yield announce(ids, at, triggers, groups, first_stays=False)

    def dictionary(left: pa.Table, right: pa.Table) -> pa.Table:
        """Phrases with shared triggers; those that this group has seen before are settled at once."""
        found, at = unpacked(right, id=np.int64, at=np.int32)
        seen: dict[bytes, int] = {}
        sent: Counter[int] = Counter()
        many: list[tuple[int, int, int, bytes]] = []
        none = np.zeros(0, np.int64)
        out = [entries(none, none, none, none, PHRASE)]
        for part in text_slices(iter(left.sort_by("id").combine_chunks().to_batches()), limit=SLICE_BYTES):
            ids, (data, bounds) = part.column("id").to_numpy(), text_bytes(part.column("text"))
            own, starts, sizes, triggers = phrases(data, bounds, width)
            mine = np.isin(found, ids)
            shared = np.flatnonzero(np.isin(starts, bounds[np.searchsorted(ids, found[mine])] + at[mine]))
            own, starts, sizes, triggers = own[shared], starts[shared], sizes[shared], triggers[shared]
            raw, texts, kind = data.tobytes(), np.full(len(own), b"", object), np.full(len(own), REMOVED, np.uint8)
            places, own = starts - bounds[own], ids[own]
            for k, (doc, a, n, trigger) in enumerate(zip(own.tolist(), starts.tolist(), sizes.tolist(), triggers.tolist(), strict=True)):
                phrase = raw[a : a + n + width - 1]
                if seen.setdefault(phrase, doc) < doc:
                    continue
                sent[trigger] += 1
                if sent[trigger] > whole_phrases:
                    many.append((doc, int(places[k]), n, phrase))
                    kind[k] = STRING
                else:
                    texts[k], kind[k] = phrase, PHRASE
            go = kind != STRING
            target = np.where(kind == REMOVED, own % groups, (triggers % np.uint64(groups)).astype(np.int64))
            out.append(entries(target[go], own[go], places[go], sizes[go], kind[go], texts[go]))
        if many:
            ids, at, sizes = (np.array(x, np.int64) for x in list(zip(*many, strict=True))[:3])
            text = np.frombuffer(b"".join([*(x[3] for x in many), bytes(64)]), np.uint8)
            out += settled(ids, at, sizes, text, np.ones(len(ids), bool), groups, width)
            split = np.array([t for t, n in sent.items() if n > whole_phrases], np.uint64)
            zero = np.zeros(len(split), np.int64)
            out.append(entries((split % np.uint64(groups)).astype(np.int64), split.view(np.int64), zero, zero, SPLIT))
        return pa.Table.from_batches(out)

    def order(table: pa.Table, last: bool = False) -> pa.Table:
        """Settle the phrases that met here; unless this is the last time, pass on the strings of split ones."""
        ids, at, sizes, kind = unpacked(table, id=np.int64, at=np.int32, size=np.int32, kind=np.uint8)
        text = np.frombuffer(b"".join([*unpacked_bytes(table, "text"), bytes(64)]), np.uint8)
        new, known, split = (kind == PHRASE) | (kind == STRING), kind == REMOVED, ids[kind == SPLIT].view(np.uint64)
        opened, lengths = (kind[new] == STRING) & (not last), sizes[new].astype(np.int64)
        if len(split):
            triggers = phrases(text, np.concatenate([[0], np.cumsum(lengths + width - 1)]), width)[3]
            opened |= np.isin(triggers, split)
        passed = entries(ids[known] % groups, ids[known], at[known], sizes[known], REMOVED)
        return pa.Table.from_batches([passed, *settled(ids[new], at[new].astype(np.int64), lengths, text, opened, groups, width)])

    kinds = pa.schema([(key, pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_text", pa.string())])

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        found, at, sizes, kind = unpacked(right, id=np.int64, at=np.int32, size=np.int32, kind=np.uint8)
        by_id = np.flatnonzero(kind == REMOVED)
        by_id = by_id[np.argsort(found[by_id], kind="stable")]
        found, at, end = found[by_id], at[by_id], at[by_id] + sizes[by_id] + width - 1
        out = []
        for doc, whole in zip(left.column("id").to_pylist(), left.column("text").cast(pa.binary()).to_pylist(), strict=True):
            a, b = np.searchsorted(found, doc), np.searchsorted(found, doc, side="right")
            gone = covered(at[a:b], end[a:b], len(whole))
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = np.frombuffer(whole, np.uint8)[~gone].tobytes() if b > a else whole
            out.append((doc, len(whole), int(gone.sum()), spans, kept, kept.decode("utf-8", "ignore")))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else [()] * 6, kinds.types, strict=True)], schema=kinds)

    by_part = rows.groupBy("part")
    shared = repeats(rows.mapInArrow(parse, RECORDS), groups, first_stays=False)
    found = by_part.cogroup(shared.groupBy("part")).applyInArrow(dictionary, ENTRIES)
    by_trigger = found.groupBy("part").applyInArrow(lambda table: order(table), ENTRIES)
    removed = by_trigger.groupBy("part").applyInArrow(lambda table: order(table, last=True), ENTRIES)
    return by_part.cogroup(removed.groupBy("part")).applyInArrow(cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept binary, kept_text string")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document repeat 50-byte strings of earlier ones, and a digest of the rest."""
    cut = remove_repeats(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

