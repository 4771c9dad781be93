"""Each batch job returns exactly the rows its reference SQL states."""

import pytest

from relaymark.plans import consumers, lookups, messages, reference_sql as R, tables
from tests.compare import diff, duck_rows, spark_rows

CASES = [
    (messages.decode_payload, R.DECODED_PAYLOADS_SQL),
    (messages.payload_key, R.PAYLOAD_KEYS_SQL),
    (messages.stable_key, R.POSITION_KEYS_SQL),
    (messages.payload_validation, R.PAYLOAD_STATUS_SQL),
    (messages.redelivered_records, R.REDELIVERED_POSITIONS_SQL),
    (messages.partition_end_offsets, R.PARTITION_SUMMARY_SQL),
    (messages.dense_ids, R.NUMBERED_KEPT_MESSAGES_SQL),
    (lookups.verdict_label, R.KEYED_VERDICTS_SQL),
    (lookups.exists_primary_key, R.KEYED_FOUND_SQL),
    (lookups.exists_row_key, R.WIDE_FOUND_SQL),
    (lookups.encode_records, R.WIDE_VERDICT_RECORDS_SQL),
    (lookups.lookup_backfill, R.WIDE_VERDICTS_SQL),
    (lookups.verdict_disagreement, R.STORE_DISAGREEMENTS_SQL),
    (lookups.table_hit_counts, R.KEY_HIT_COUNTS_SQL),
    (lookups.verdict_counts_per_partition, R.VERDICTS_PER_PARTITION_SQL),
    (lookups.verdict_counts_per_hour, R.VERDICTS_PER_HOUR_SQL),
    (lookups.verdict_totals, R.VERDICT_TOTALS_SQL),
    (lookups.lookup_map, R.MESSAGE_TAGS_SQL),
    (lookups.primary_key_read, R.NAMED_KEYED_ROWS_SQL),
    (lookups.wide_row_read, R.NAMED_WIDE_ROWS_SQL),
    (lookups.live_lookup, R.LIVE_VERDICTS_SQL),
    (lookups.enriched_messages, R.STORED_ROWS_PER_MESSAGE_SQL),
    (messages.topic_archive, R.ARCHIVED_RECORDS_SQL),
    (consumers.broker_start_offsets, R.BROKER_STARTS_SQL),
    (consumers.read_coverage, R.READ_COVERAGE_SQL),
    (consumers.processing_delay, R.PROCESSING_DELAY_SQL),
    (lookups.verdict_changes, R.VERDICT_CHANGES_SQL),
    (lookups.embedded_keys, R.EMBEDDED_KEYS_SQL),
    (lookups.ordered_verdicts, R.ORDERED_KEYED_VERDICTS_SQL),
    (lookups.rebalance, R.INPUT_MESSAGES_SQL),
    (lookups.map_records, R.KEYED_VERDICTS_SQL),
    (consumers.saved_positions, R.SAVED_POSITIONS_SQL),
    (consumers.unregistered_consumers, R.UNREGISTERED_CONSUMERS_SQL),
    (consumers.position_resets, R.POSITION_RESETS_SQL),
    (consumers.consumer_lag, R.CONSUMER_LAG_SQL),
    (consumers.resume_by_name, R.NEXT_READS_SQL),
    (consumers.backlog_verdicts, R.BACKLOG_VERDICTS_SQL),
    (tables.empty_wide_rows, R.EMPTY_WIDE_ROWS_SQL),
    (tables.store_reconcile, R.STORE_ONLY_KEYS_SQL),
    (tables.mutation_quarantine, R.INVALID_MUTATIONS_SQL),
    (tables.keyed_state_as_of, R.KEYED_STATE_AT_INSTANT_SQL),
    (tables.keyed_table_merge, R.MERGED_KEYED_TABLE_SQL),
    (tables.lookup_table_load, R.DISTINCT_PAYLOADS_SQL),
    (tables.wide_table_load, R.RANKED_WIDE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, scale):
    from tests.conftest import data_root

    root = f"{data_root()}/{scale}"
    got = spark_rows(job(spark, root))
    want = duck_rows(root, sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookups_with_every_frequent_payload_salted(spark, no_broadcast, scale):
    """The salted paths give the same rows as the reference SQL when many
    payloads count as frequent (a tiny rows-per-task threshold)."""
    from pyspark.sql import functions as F

    from relaymark.functions.codec import verdict
    from relaymark.operators.lookup import map_lookup
    from relaymark.plans import common
    from relaymark.sources.topics import POSITION
    from tests.conftest import data_root

    root = f"{data_root()}/{scale}"
    msgs = lookups.raw_messages(spark, root)
    tiny = {"rows_per_task": 20, "distinct_input": True}

    keyed = lookups.keyed_found(msgs, common.keyed(spark, root), **tiny)
    got = spark_rows(keyed.select(*POSITION, verdict("found").alias("verdict")))
    assert got == duck_rows(root, R.KEYED_VERDICTS_SQL)

    wide = lookups.payload_keyed_verdicts(msgs, common.wide(spark, root), shuffle_table=True, **tiny)
    assert spark_rows(wide) == duck_rows(root, R.WIDE_VERDICTS_SQL)

    live = lookups.live_verdicts(lookups.raw_messages(spark, root, ["timestamp"]),
                                 common.keyed(spark, root), common.mutations(spark, root), **tiny)
    got = spark_rows(live.select(*POSITION, "message", verdict("found").alias("verdict")))
    assert got == duck_rows(root, R.LIVE_VERDICTS_SQL)

    table = common.keyed(spark, root).where(F.size("tags") > 0).select("message", "tags")
    tags = map_lookup(msgs, "message", table, "message", lookups.tag_rows, salt_by=POSITION,
                      rows_per_task=20, distinct_input=True)
    assert spark_rows(tags) == duck_rows(root, R.MESSAGE_TAGS_SQL)


def test_jobs_without_broadcast(spark, no_broadcast):
    from tests.conftest import data_root

    root = f"{data_root()}/sf0.01"
    for job, sql in ((consumers.resume_by_name, R.NEXT_READS_SQL),
                     (consumers.backlog_verdicts, R.BACKLOG_VERDICTS_SQL),
                     (consumers.read_coverage, R.READ_COVERAGE_SQL),
                     (consumers.processing_delay, R.PROCESSING_DELAY_SQL),
                     (lookups.verdict_changes, R.VERDICT_CHANGES_SQL),
                     (lookups.embedded_keys, R.EMBEDDED_KEYS_SQL),
                     (lookups.verdict_disagreement, R.STORE_DISAGREEMENTS_SQL),
                     (lookups.lookup_map, R.MESSAGE_TAGS_SQL)):
        got = spark_rows(job(spark, root))
        want = duck_rows(root, sql)
        assert got == want, diff(got, want)
