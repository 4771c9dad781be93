"""Column expressions for message payloads and record keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never move rows into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two labels a lookup gives a message.
MATCH = "MATCH"
MISMATCH = "MISMATCH"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(value: str | Column) -> Column:
    """Decode payload bytes as UTF-8 text, replacing malformed input.

    A binary-to-string cast keeps the raw bytes, and re-encoding that string
    goes through the JVM's UTF-8 decoder, which substitutes U+FFFD for each
    malformed sequence exactly as a Java ``new String(bytes, UTF_8)`` does:
    ``61 FF 62`` gives ``a\\ufffdb``, a truncated ``61 E2 82`` gives
    ``a\\ufffd``, the encoded surrogate ``ED A0 80`` gives one ``\\ufffd`` and
    the overlong ``C0 AF`` gives two.  Valid UTF-8 comes back unchanged (no
    trimming, case change or normalization); null stays null.
    """
    return F.encode(_col(value).cast("string"), "UTF-8").cast("string")


def utf8_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text column; null stays null, '' gives empty bytes."""
    return F.encode(_col(text), "UTF-8")


def utf8_status(value: str | Column) -> Column:
    """Classify raw payload bytes: 'null', 'empty', 'malformed' or 'ok'.

    'malformed' covers every sequence that is not well-formed UTF-8: stray
    continuation bytes, truncated sequences, overlong forms, encoded
    surrogates, code points above U+10FFFF and the bytes C0, C1, F5-FF.
    """
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.octet_length(v) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def _hyphenate(hex32: Column) -> Column:
    """Lay out 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def stable_key(
    topic: str | Column = "topic",
    partition: str | Column = "partition",
    offset: str | Column = "offset",
) -> Column:
    """A key derived from the log position, identical on every replay.

    The MD5 of ``'topic:partition:offset'`` (decimal numbers) as lower-case
    hex in 8-4-4-4-12 layout, e.g. the position ``input:3:17``.  It is
    shaped like a UUID but is not a version-4 UUID.  Because it depends only
    on the position, a consumer can drop records written twice by a replay.
    """
    text = F.concat_ws(
        ":", _col(topic), _col(partition).cast("string"), _col(offset).cast("string")
    )
    return _hyphenate(F.md5(text))


def random_key() -> Column:
    """A fresh random version-4 UUID per row, lower-case 8-4-4-4-12.

    A rerun (or a replay of the same batch) draws new keys; use
    :func:`stable_key` where a replay must give the same key.
    """
    return F.uuid()


def verdict(found: str | Column) -> Column:
    """``MATCH`` when ``found`` is true, else ``MISMATCH`` (also for null)."""
    return F.when(F.coalesce(_col(found), F.lit(False)), F.lit(MATCH)).otherwise(
        F.lit(MISMATCH)
    )


def utc_hour(ts: str | Column) -> Column:
    """The timestamp truncated to the hour in UTC, whatever the session time
    zone (``date_trunc`` truncates in the session zone)."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
