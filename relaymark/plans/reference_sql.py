"""Reference SQL for the jobs, written for DuckDB over the same tables.

Each constant states, in plain SQL, what one job returns; the tests run it
in DuckDB against views named after the tables and compare the rows with
the Spark job.  ``DECODED_MESSAGES`` is the shared first step: one row per
log position, with the payload decoded as UTF-8 and malformed input
replaced by U+FFFD the way the JVM decoder does for the sequences the tests
use (a stray FF byte, a truncated E2 82 at the end, the encoded surrogate
ED A0 80 and the overlong C0 AF).
"""

# The decoded text of a payload: valid UTF-8 as is, else with the malformed
# sequences replaced by EF BF BD (U+FFFD); C0 AF counts as two bad bytes.
_DECODE = """CASE WHEN value IS NULL THEN NULL
       WHEN try(decode(value)) IS NOT NULL THEN decode(value)
       ELSE decode(unhex(regexp_replace(replace(replace(replace(hex(value),
            'EDA080', 'EFBFBD'), 'C0AF', 'EFBFBDEFBFBD'), 'FF', 'EFBFBD'),
            'E282$', 'EFBFBD'))) END"""

DECODED_MESSAGES = f"""WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages),
m AS (
  SELECT topic, "partition", "offset", "timestamp", value, {_DECODE} AS message FROM pos),
inp AS (SELECT * FROM m WHERE topic = 'input'),
keyed AS (SELECT DISTINCT message FROM lookup_keys WHERE message IS NOT NULL),
wide AS (
  SELECT DISTINCT row_key FROM wide_lookup
  WHERE lookup.dkkey IS NOT NULL OR meta.owner IS NOT NULL OR meta.since IS NOT NULL),
valid_mut AS (
  SELECT DISTINCT mutation_id, applied_at, upper(op) AS op, message, tags FROM lookup_mutations
  WHERE upper(op) IN ('INSERT', 'DELETE') AND message IS NOT NULL),
saved AS (
  SELECT consumer_id, topic, "partition",
         arg_max(next_offset, (committed_at, next_offset)) AS next_offset,
         max(committed_at) AS committed_at
  FROM consumer_offsets GROUP BY ALL)
"""

_KEYED_VERDICT = """CASE WHEN message IN (SELECT message FROM keyed) THEN 'MATCH'
            ELSE 'MISMATCH' END"""
_WIDE_VERDICT = """CASE WHEN encode(message) IN (SELECT row_key FROM wide) THEN 'MATCH'
            ELSE 'MISMATCH' END"""

DECODED_PAYLOADS_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", message FROM m"""

PAYLOAD_KEYS_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", message AS key, encode(message) AS row_key FROM inp"""

_STABLE = """concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4),
                   substr(h, 17, 4), substr(h, 21, 12))"""

POSITION_KEYS_SQL = DECODED_MESSAGES + f"""
SELECT topic, "partition", "offset", {_STABLE} AS key
FROM (SELECT topic, "partition", "offset",
             md5(topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR)) AS h
      FROM m) t"""

PAYLOAD_STATUS_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
            WHEN try(decode(value)) IS NULL THEN 'malformed' ELSE 'ok' END AS status,
       CAST(octet_length(value) AS INTEGER) AS bytes
FROM m"""

REDELIVERED_POSITIONS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_messages GROUP BY ALL HAVING count(*) > 1"""

PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS messages, count(*) - count(DISTINCT "offset") AS copies,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_messages GROUP BY ALL"""

NUMBERED_KEPT_MESSAGES_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset",
       row_number() OVER (ORDER BY "partition", "offset") - 1 AS id
FROM inp WHERE message IS NOT NULL AND message <> 'heartbeat'"""

KEYED_VERDICTS_SQL = DECODED_MESSAGES + f"""
SELECT topic, "partition", "offset", {_KEYED_VERDICT} AS verdict FROM inp"""

KEYED_FOUND_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset",
       coalesce(message IN (SELECT message FROM keyed), false) AS found FROM inp"""

WIDE_FOUND_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset",
       coalesce(encode(message) IN (SELECT row_key FROM wide), false) AS found FROM inp"""

WIDE_VERDICT_RECORDS_SQL = DECODED_MESSAGES + f"""
SELECT topic, "partition", "offset", encode(message) AS key, encode({_WIDE_VERDICT}) AS value
FROM inp"""

WIDE_VERDICTS_SQL = DECODED_MESSAGES + f"""
SELECT topic, "partition", "offset", message AS key, {_WIDE_VERDICT} AS verdict FROM inp"""

STORE_DISAGREEMENTS_SQL = DECODED_MESSAGES + f"""
SELECT * FROM (
  SELECT topic, "partition", "offset", message, {_WIDE_VERDICT} AS wide_verdict,
         {_KEYED_VERDICT} AS keyed_verdict FROM inp) t
WHERE wide_verdict <> keyed_verdict"""

KEY_HIT_COUNTS_SQL = DECODED_MESSAGES + """
SELECT k.message, count(i.message) AS hits
FROM lookup_keys k LEFT JOIN inp i ON i.message = k.message GROUP BY k.message"""

VERDICTS_PER_PARTITION_SQL = DECODED_MESSAGES + f"""
SELECT "partition", {_KEYED_VERDICT} AS verdict, count(*) AS messages FROM inp GROUP BY ALL"""

VERDICTS_PER_HOUR_SQL = DECODED_MESSAGES + f"""
SELECT date_trunc('hour', "timestamp") AS hour, {_KEYED_VERDICT} AS verdict, count(*) AS messages
FROM inp GROUP BY ALL"""

VERDICT_TOTALS_SQL = DECODED_MESSAGES + f"""
SELECT v.verdict, count(t.verdict) AS messages
FROM (VALUES ('MATCH'), ('MISMATCH')) v(verdict)
LEFT JOIN (SELECT {_KEYED_VERDICT} AS verdict FROM inp) t ON t.verdict = v.verdict
GROUP BY v.verdict"""

MESSAGE_TAGS_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", CAST(p AS INTEGER) AS pos, tags[p + 1] AS tag
FROM (SELECT i.topic, i."partition", i."offset", k.tags
      FROM inp i JOIN lookup_keys k ON i.message = k.message) t,
     unnest(range(len(tags))) u(p)"""

NAMED_KEYED_ROWS_SQL = DECODED_MESSAGES + """
SELECT message, added_at, tags FROM lookup_keys
WHERE message IN (SELECT message FROM inp)"""

NAMED_WIDE_ROWS_SQL = DECODED_MESSAGES + """
SELECT row_key, lookup, meta FROM wide_lookup
WHERE row_key IN (SELECT row_key FROM wide)
  AND row_key IN (SELECT encode(message) FROM inp)"""

LIVE_VERDICTS_SQL = DECODED_MESSAGES + """,
decided AS (
  SELECT i.topic, i."partition", i."offset", arg_max(v.op, (v.applied_at, v.mutation_id)) AS op
  FROM inp i JOIN valid_mut v ON v.message = i.message AND v.applied_at <= i."timestamp"
  GROUP BY ALL)
SELECT i.topic, i."partition", i."offset", i.message,
       CASE WHEN d.op = 'INSERT' THEN 'MATCH'
            WHEN d.op IS NULL AND i.message IN (SELECT message FROM keyed) THEN 'MATCH'
            ELSE 'MISMATCH' END AS verdict
FROM inp i LEFT JOIN decided d USING (topic, "partition", "offset")"""

# Of a key's changes at one instant the last one written counts.
_COUNTING = """, counting AS (
  SELECT message, applied_at, arg_max(struct_pack(op := op, tags := tags), mutation_id) AS c FROM valid_mut GROUP BY ALL),
versions AS (
  SELECT message, added_at AS valid_from, tags, 0 AS later, 'INSERT' AS op FROM lookup_keys
  UNION ALL SELECT message, applied_at, c.tags, 1, c.op FROM counting)
"""

KEY_VERSIONS_SQL = DECODED_MESSAGES.rstrip() + _COUNTING + """
SELECT message, CAST(row_number() OVER (PARTITION BY message ORDER BY later, valid_from) - 1 AS INTEGER) AS version, valid_from, valid_to, tags
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY message ORDER BY later, valid_from) AS valid_to FROM versions)
WHERE op = 'INSERT'"""

LATE_MATCHES_SQL = DECODED_MESSAGES.rstrip() + _COUNTING + """, decided AS (
  SELECT i.topic, i."partition", i."offset", arg_max(v.op, (v.applied_at, v.mutation_id)) AS op
  FROM inp i JOIN valid_mut v ON v.message = i.message AND v.applied_at <= i."timestamp"
  GROUP BY ALL),
missed AS (
  SELECT i.topic, i."partition", i."offset", i.message, i."timestamp" FROM inp i LEFT JOIN decided d USING (topic, "partition", "offset")
  WHERE NOT coalesce(CASE WHEN d.op IS NULL THEN i.message IN (SELECT message FROM keyed) ELSE d.op = 'INSERT' END, false))
SELECT m.topic, m."partition", m."offset", m.message, min(c.applied_at) AS matched_at
FROM missed m LEFT JOIN counting c ON c.message = m.message AND c.c.op = 'INSERT' AND c.applied_at > m."timestamp"
GROUP BY ALL"""

ORDERED_KEYED_VERDICTS_SQL = DECODED_MESSAGES + f"""
SELECT topic, "partition", "offset", {_KEYED_VERDICT} AS verdict,
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS seq
FROM inp"""

INPUT_MESSAGES_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", "timestamp", message FROM inp"""

BACKLOG_SKIPPED_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", message FROM inp WHERE "offset" >= 100"""

STABLE_KEY_RECORDS_SQL = DECODED_MESSAGES + f"""
SELECT encode({_STABLE}) AS key, encode(message) AS value
FROM (SELECT message, md5(topic || ':' || CAST("partition" AS VARCHAR) || ':' ||
                          CAST("offset" AS VARCHAR)) AS h FROM inp) t"""

SAVED_POSITIONS_SQL = DECODED_MESSAGES + """
SELECT consumer_id, topic, "partition", next_offset, committed_at FROM saved"""

UNREGISTERED_CONSUMERS_SQL = """
SELECT consumer_id, count(*) AS commits, max(committed_at) AS last_commit
FROM (SELECT DISTINCT * FROM consumer_offsets) c
WHERE consumer_id NOT IN (SELECT consumer_id FROM consumer_groups)
GROUP BY consumer_id"""

POSITION_RESETS_SQL = """
SELECT consumer_id, topic, "partition", committed_at, next_offset, previous_offset
FROM (SELECT *, lag(next_offset) OVER (PARTITION BY consumer_id, topic, "partition"
                                       ORDER BY committed_at, next_offset) AS previous_offset
      FROM (SELECT DISTINCT * FROM consumer_offsets) c) t
WHERE next_offset < previous_offset"""

_CONSUMER_STARTS = """,
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_messages GROUP BY ALL),
readers AS (
  SELECT consumer_id, topic, start_from FROM consumer_groups
  UNION ALL
  SELECT DISTINCT consumer_id, topic, NULL FROM consumer_offsets
  WHERE consumer_id NOT IN (SELECT consumer_id FROM consumer_groups)),
starts AS (
  SELECT r.consumer_id, r.topic, e."partition", e.end_offset, r.start_from, s.next_offset
  FROM readers r JOIN ends e ON e.topic = r.topic
  LEFT JOIN saved s ON s.consumer_id = r.consumer_id AND s.topic = r.topic
                   AND s."partition" = e."partition")
"""

CONSUMER_LAG_SQL = DECODED_MESSAGES + _CONSUMER_STARTS + """
SELECT consumer_id, topic, "partition", position, end_offset, end_offset - position AS lag
FROM (SELECT *, coalesce(next_offset, CASE WHEN start_from = 'earliest' THEN 0 ELSE end_offset END)
              AS position FROM starts) t"""

NEXT_READS_SQL = DECODED_MESSAGES + _CONSUMER_STARTS + """
SELECT s.consumer_id, m.topic, m."partition", m."offset"
FROM (SELECT *, coalesce(next_offset, CASE WHEN start_from = 'earliest' THEN 0 END) AS start
      FROM starts) s
JOIN m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.start"""

BACKLOG_VERDICTS_SQL = DECODED_MESSAGES + _CONSUMER_STARTS + f"""
SELECT s.consumer_id,
       CASE WHEN m.message IN (SELECT message FROM keyed) THEN 'MATCH' ELSE 'MISMATCH' END
         AS verdict,
       count(*) AS messages
FROM (SELECT *, coalesce(next_offset, CASE WHEN start_from = 'earliest' THEN 0 END) AS start
      FROM starts) s
JOIN m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.start
GROUP BY ALL"""

EMPTY_WIDE_ROWS_SQL = """
SELECT row_key FROM wide_lookup
WHERE (lookup IS NULL OR lookup.dkkey IS NULL)
  AND (meta IS NULL OR (meta.owner IS NULL AND meta.since IS NULL))"""

STORE_ONLY_KEYS_SQL = DECODED_MESSAGES + """
SELECT coalesce(w.row_key, k.key) AS key, w.row_key IS NOT NULL AS in_wide,
       k.key IS NOT NULL AS in_keyed
FROM wide w FULL OUTER JOIN (SELECT DISTINCT encode(message) AS key FROM keyed) k
  ON w.row_key = k.key
WHERE w.row_key IS NULL OR k.key IS NULL"""

INVALID_MUTATIONS_SQL = """
SELECT mutation_id, applied_at, op, message,
       CASE WHEN upper(op) NOT IN ('INSERT', 'DELETE') THEN 'bad_op' ELSE 'null_message' END AS reason
FROM (SELECT DISTINCT * FROM lookup_mutations) t
WHERE upper(op) NOT IN ('INSERT', 'DELETE') OR message IS NULL"""


def _state_sql(until: str) -> str:
    return DECODED_MESSAGES + f""",
decided AS (
  SELECT message, d.op AS op, d.applied_at AS applied_at, d.tags AS tags
  FROM (SELECT message,
               arg_max({{'op': op, 'applied_at': applied_at, 'tags': tags}},
                       (applied_at, mutation_id)) AS d
        FROM valid_mut WHERE {until} GROUP BY message) x)
SELECT message, added_at, tags FROM lookup_keys
WHERE message NOT IN (SELECT message FROM decided)
UNION ALL
SELECT message, applied_at AS added_at, tags FROM decided WHERE op = 'INSERT'"""


KEYED_STATE_AT_INSTANT_SQL = _state_sql("applied_at <= TIMESTAMPTZ '2026-05-07 12:00:00+00'")
MERGED_KEYED_TABLE_SQL = _state_sql("true")

DISTINCT_PAYLOADS_SQL = DECODED_MESSAGES + """
SELECT DISTINCT message FROM inp WHERE message IS NOT NULL"""

RANKED_WIDE_ROWS_SQL = """
SELECT row_key, encode(CAST(row_number() OVER (ORDER BY row_key) - 1 AS VARCHAR)) AS dkkey
FROM (SELECT DISTINCT encode(message) AS row_key FROM lookup_keys
      WHERE message IS NOT NULL AND (tags IS NULL OR NOT list_contains(tags, 'frozen'))) t"""


def _from_start(consumer: str, topic: str, select: str) -> str:
    return DECODED_MESSAGES + _CONSUMER_STARTS + f""",
todo AS (
  SELECT m.*
  FROM (SELECT *, coalesce(next_offset, CASE WHEN start_from = 'earliest' THEN 0 END) AS start
        FROM starts WHERE consumer_id = '{consumer}') s
  JOIN m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.start
  WHERE m.topic = '{topic}')
{select}"""


AUDIT_RELAY_SQL = _from_start("audit-copy", "audit", f"""
SELECT topic, "partition", "offset", {_STABLE} AS key, message
FROM (SELECT *, md5(topic || ':' || CAST("partition" AS VARCHAR) || ':' ||
                    CAST("offset" AS VARCHAR)) AS h FROM todo) t""")

PAYLOAD_KEYED_FROM_POSITION_SQL = _from_start("lookup-bytes", "input", f"""
SELECT topic, "partition", "offset", message AS key, {_WIDE_VERDICT} AS verdict FROM todo""")

STABLE_KEYED_VERDICTS_FROM_POSITION_SQL = _from_start("lookup-text", "input", f"""
SELECT topic, "partition", "offset", {_STABLE} AS key, verdict
FROM (SELECT *, {_KEYED_VERDICT} AS verdict,
             md5(topic || ':' || CAST("partition" AS VARCHAR) || ':' ||
                 CAST("offset" AS VARCHAR)) AS h FROM todo) t""")

RELAY_MAIN_NEXT_MESSAGES_SQL = _from_start("relay-main", "input", """
SELECT topic, "partition", "offset", message FROM todo""")

RELAY_RENAMED_NEXT_MESSAGES_SQL = _from_start("relay-main-v2", "input", """
SELECT topic, "partition", "offset", message FROM todo""")

KEYED_VERDICTS_FROM_POSITION_SQL = _from_start("lookup-text", "input", f"""
SELECT topic, "partition", "offset", {_KEYED_VERDICT} AS verdict FROM todo""")

LIVE_VERDICTS_FROM_POSITION_SQL = _from_start("lookup-text", "input", """
SELECT t.topic, t."partition", t."offset",
       CASE WHEN d.op = 'INSERT' THEN 'MATCH'
            WHEN d.op IS NULL AND t.message IN (SELECT message FROM keyed) THEN 'MATCH'
            ELSE 'MISMATCH' END AS verdict
FROM todo t LEFT JOIN (
  SELECT i.topic, i."partition", i."offset", arg_max(v.op, (v.applied_at, v.mutation_id)) AS op
  FROM todo i JOIN valid_mut v ON v.message = i.message AND v.applied_at <= i."timestamp"
  GROUP BY ALL) d USING (topic, "partition", "offset")""")


BROKER_STARTS_SQL = DECODED_MESSAGES.rstrip() + """, reads AS (
  SELECT consumer_id, topic, start_from FROM consumer_groups
  UNION ALL SELECT DISTINCT consumer_id, topic, NULL FROM consumer_offsets WHERE consumer_id NOT IN (SELECT consumer_id FROM consumer_groups)),
parts AS (SELECT DISTINCT topic, "partition" FROM topic_messages)
SELECT r.consumer_id, r.topic, p."partition",
       coalesce(s.next_offset, CASE WHEN r.start_from = 'earliest' THEN -2 ELSE -1 END) AS start_offset
FROM reads r JOIN parts p USING (topic)
LEFT JOIN saved s ON s.consumer_id = r.consumer_id AND s."partition" = p."partition" AND s.topic = r.topic"""

ARCHIVED_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", CAST("timestamp" AS DATE) AS day, key, value, "timestamp", timestamp_type, headers
FROM topic_messages"""

STORED_ROWS_PER_MESSAGE_SQL = DECODED_MESSAGES + """
SELECT i.topic, i."partition", i."offset", i.message,
       w.row_key IS NOT NULL AS in_wide, w.lookup.dkkey AS dkkey, w.meta.owner AS owner, w.meta.since AS since,
       k.message IS NOT NULL AS in_keyed, k.added_at, k.tags
FROM inp i
LEFT JOIN (SELECT * FROM wide_lookup WHERE row_key IN (SELECT row_key FROM wide)) w ON w.row_key = encode(i.message)
LEFT JOIN lookup_keys k ON k.message = i.message"""

# Without the near keys, which SQL cannot state.
MISSED_PAYLOADS_SQL = DECODED_MESSAGES + """
SELECT message, count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM inp WHERE message IS NOT NULL AND message NOT IN (SELECT message FROM keyed) GROUP BY message"""


# The text of each message that was skipped between two names of a consumer; the keys are random.
SKIPPED_BY_RENAME_SQL = DECODED_MESSAGES.rstrip() + """, gap AS (
  SELECT "partition", max(next_offset) FILTER (consumer_id = 'relay-main') AS a, min(next_offset) FILTER (consumer_id = 'relay-main-v2') AS b
  FROM consumer_offsets WHERE topic = 'input' GROUP BY ALL)
SELECT topic, "partition", "offset", message FROM inp JOIN gap USING ("partition")
WHERE "offset" >= a AND (b IS NULL OR "offset" < b)"""

VERDICT_CHANGES_SQL = LIVE_VERDICTS_SQL.replace("SELECT i.topic, i.\"partition\", i.\"offset\", i.message,", """, judged AS (
SELECT i.topic, i."partition", i."offset", i."timestamp", i.message AS key,""") + """)
SELECT * FROM judged QUALIFY verdict IS DISTINCT FROM lag(verdict) OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset")"""

EMBEDDED_KEYS_SQL = DECODED_MESSAGES + """
SELECT topic, "partition", "offset", k.message AS key
FROM inp i JOIN keyed k ON contains(i.message, k.message) AND k.message <> ''
WHERE i.message NOT IN (SELECT message FROM keyed)"""

_COMMIT_STEPS = DECODED_MESSAGES.rstrip() + """, early AS (SELECT consumer_id FROM consumer_groups WHERE start_from = 'earliest'),
steps AS (
  SELECT *, lag(next_offset, 1, CASE WHEN consumer_id IN (FROM early) THEN 0 ELSE next_offset END)
           OVER (PARTITION BY consumer_id, topic, "partition" ORDER BY committed_at, next_offset) AS p
  FROM (SELECT DISTINCT * FROM consumer_offsets))"""

READ_COVERAGE_SQL = _COMMIT_STEPS + """, reads AS (
  SELECT c.consumer_id, m.topic, m."partition", m."offset",
         (SELECT count(*) FROM steps s WHERE s.consumer_id = c.consumer_id AND s.topic = m.topic AND s."partition" = m."partition"
          AND s.p <= m."offset" AND m."offset" < s.next_offset) AS reads
  FROM (SELECT DISTINCT consumer_id, topic, "partition" FROM consumer_offsets) c JOIN m USING (topic, "partition")),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY consumer_id, topic, "partition" ORDER BY "offset")
          - row_number() OVER (PARTITION BY consumer_id, topic, "partition", reads ORDER BY "offset") AS run FROM reads)
SELECT consumer_id, topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages, reads FROM runs
GROUP BY consumer_id, topic, "partition", reads, run"""

PROCESSING_DELAY_SQL = DECODED_MESSAGES.rstrip() + """, starts AS (
  SELECT consumer_id, c.topic, c."partition", CASE WHEN g.start_from = 'earliest' THEN 0 ELSE first END AS start
  FROM (SELECT consumer_id, topic, "partition", arg_min(next_offset, (committed_at, next_offset)) AS first
        FROM consumer_offsets GROUP BY ALL) c LEFT JOIN consumer_groups g USING (consumer_id)),
waits AS (
  SELECT s.consumer_id, m.topic, date_trunc('hour', m."timestamp") AS hour, m."timestamp" AS t,
         (SELECT min(committed_at) FROM consumer_offsets c WHERE c.consumer_id = s.consumer_id AND c.topic = m.topic
          AND c."partition" = m."partition" AND c.next_offset > m."offset") AS done
  FROM starts s JOIN m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= s.start),
delays AS (SELECT consumer_id, topic, hour, (epoch_us(done) - epoch_us(t)) / 1e6 AS d FROM waits)
SELECT consumer_id, topic, hour, count(*) AS messages, count(*) - count(d) AS open,
       quantile_disc(d, 0.5) AS median_s, quantile_disc(d, 0.95) AS p95_s, max(d) AS max_s FROM delays GROUP BY ALL"""
