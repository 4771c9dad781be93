"""WARC archives: writing, normalising and reading back.

Crawlers and gzip tools often leave an archive as one gzip stream, in which no record can be reached
without inflating all before it. The normaliser inflates such a stream once, writes every record as a
gzip member of its own, and lists the members' places in a sidecar index. Readers then open single records.

Tasks write the files themselves, through pyarrow's file systems, under the job's shared folder. A
repeated task writes new files; only files named in the manifest count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaymark.llm.batches import text_slices
from relaymark.session import run_folder

CHUNK = 1 << 20
LEVEL = 4
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset long, length long"
RECORD = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def opened(path: str, write: bool = False) -> BinaryIO:
    system, name = fs.FileSystem.from_uri(path)
    return system.open_output_stream(name, compression=None) if write else system.open_input_file(name)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit record, which keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in uri or "about:blank")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_head(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header lines as they stand, and as a mapping; None at the end."""
    raw = stream.readline()
    while raw in (b"\r\n", b"\n"):
        raw = stream.readline()
    if not raw:
        return None
    if not raw.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {raw[:40]!r}")
    head = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the archive ends within a record's header")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        head[name.strip().lower()] = value.strip()
        raw += line
    return raw + b"\r\n", head


def normalise(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int]]:
    """Copy each record of a gzip stream into a member of its own; yields the members' offsets and lengths.

    Records are copied in chunks, so neither long records nor long archives fill the memory.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while (found := read_head(stream)) is not None:
            raw, head = found
            member = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
            length, left = target.write(member.compress(raw)) or 0, int(head["content-length"])
            while left:
                if not (chunk := stream.read(min(left, CHUNK))):
                    raise EOFError("the archive ends within a record")
                length, left = length + target.write(member.compress(chunk)), left - len(chunk)
            length += target.write(member.compress(b"\r\n\r\n") + member.flush())
            yield offset, length
            offset += length


def parsed(member: bytes) -> dict:
    """One record from its member, with the full payload's size and digest; a revisit's payload is null."""
    raw = gzip.decompress(member)
    start = raw.index(b"\r\n\r\n") + 4
    lines = (x.partition(":") for x in raw[: start - 4].decode("utf-8", "replace").split("\r\n")[1:])
    head = {name.lower(): value.strip() for name, _, value in lines}
    block = raw[start : start + int(head["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = head["warc-type"]
    stored = head["warc-payload-digest"].removeprefix("sha1:")
    if kind == "revisit":
        size = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    elif (size := len(payload)) >= 0 and digest(payload) != stored:
        raise ValueError(f"payload of {head['warc-record-id']} doesn't match its digest")
    return {"record_id": head["warc-record-id"].strip("<>"), "record_type": kind, "refers_to": head.get("warc-refers-to", "").strip("<>") or None, "payload_bytes": size, "payload_digest": stored, "payload": payload if kind == "response" else None}


def write_archives(spark: SparkSession, records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``record_id``, ``uri``, ``payload``, ``refers_to`` as one gzip stream for each task; returns the files' paths."""
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{name}/archives", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz", None
        for part in text_slices(batches, "payload"):
            if stream is None:
                stream = gzip.GzipFile(fileobj=(target := opened(path, write=True)), mode="wb", compresslevel=LEVEL)
            for x in part.to_pylist():
                stream.write(record(x["record_id"], x["uri"], date, x["payload"] or b"", x["refers_to"]))
        if stream is not None:
            stream.close()
            target.close()
            yield pa.record_batch({"archive": [path]})

    records.select("record_id", "uri", "payload", "refers_to").mapInArrow(write, "archive string").write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def normalise_archives(spark: SparkSession, archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each ``archive``; returns the places of all records in the new files (``archive``, ``offset``, ``length``).

    Beside each new file, ``<archive>.idx`` lists the same places, a JSON object a line.
    """
    system, name = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{name}/normalised", recursive=True)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                new = f"{folder}/normalised/{uuid.uuid4().hex}.warc.gz"
                with opened(path) as source, opened(new, write=True) as target:
                    places = list(normalise(source, target))
                with opened(f"{new}.idx", write=True) as index:
                    index.write("".join(json.dumps({"offset": a, "length": n}) + "\n" for a, n in places).encode())
                yield pa.record_batch({"archive": [new] * len(places), "offset": pa.array([a for a, _ in places], pa.int64()), "length": pa.array([n for _, n in places], pa.int64())})

    archives.repartition(spark.sparkContext.defaultParallelism * 4, "archive").mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Open every record listed in an index by its offset alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        path, source = None, None
        for batch in batches:
            held, size = [], 0
            for x in batch.to_pylist():
                if x["archive"] != path:
                    if source:
                        source.close()
                    path, source = x["archive"], opened(x["archive"])
                source.seek(x["offset"])
                held.append(parsed(source.read(x["length"])))
                size += held[-1]["payload_bytes"]
                if size > 4 * CHUNK:
                    yield pa.RecordBatch.from_pylist(held, kinds)
                    held, size = [], 0
            yield pa.RecordBatch.from_pylist(held, kinds)

    return index.mapInArrow(read, RECORD)


def archive_round_trip(spark: SparkSession, pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives, normalise them, and read all records back.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest page_id is
    a response and the others revisit it. Null html counts as empty. Page ids must be unique.
    """
    folder = run_folder(spark, "warc")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("same", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("same").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    records = rows.join(first, "same", "left").select(urn("page_id").alias("record_id"), F.col("url").alias("uri"), "payload", F.when(F.col("first") != F.col("page_id"), urn("first")).alias("refers_to"))
    found = read_records(normalise_archives(spark, write_archives(spark, records, folder), folder))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    return found.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "payload")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it comes back from the archives, without its payload."""
    return archive_round_trip(spark, spark.read.parquet(f"{root}/pages.parquet")).drop("payload")
