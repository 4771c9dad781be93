"""relaymark: relay message topics and check them against keyed tables, on Spark.

The library reads a message log (a folder of Parquet files in the record
layout of Spark's Kafka source, or Kafka itself), decodes and keys each
message, labels it ``MATCH`` or ``MISMATCH`` by whether a lookup table holds
its payload, and publishes the result.  Every transform is a plain function
from DataFrame to DataFrame, so one definition serves batch backfills and
Structured Streaming jobs alike.

Subpackages:

* ``sources``   - topic and table readers, consumer positions
* ``functions`` - column expressions: decoding, keys, verdicts
* ``operators`` - lookups (skew-aware existence joins), as-of table state,
                  gap-free numbering, rebalancing, user code, taps
* ``streaming`` - the micro-batch job runner with saved read positions
* ``plans``     - ready-made jobs over a folder of tables
"""

from relaymark.functions.codec import (
    decode_text,
    random_key,
    stable_key,
    utf8_bytes,
    utf8_status,
    verdict,
)
from relaymark.operators.lookup import mark_exists
from relaymark.sources.topics import MESSAGE_SCHEMA, distinct_messages, read_topic

__all__ = [
    "MESSAGE_SCHEMA",
    "decode_text",
    "distinct_messages",
    "mark_exists",
    "random_key",
    "read_topic",
    "stable_key",
    "utf8_bytes",
    "utf8_status",
    "verdict",
]
