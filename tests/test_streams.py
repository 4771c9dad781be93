"""Streaming pipelines: run to completion and compare what they published."""

import re

import pytest

from relaymark.plans import reference_sql as R
from relaymark.plans import streams
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")

EXACT = [
    (streams.topic_scan, R.INPUT_MESSAGES_SQL),
    (streams.audit_relay, R.AUDIT_RELAY_SQL),
    (streams.lookup_payload_keyed, R.PAYLOAD_KEYED_FROM_POSITION_SQL),
    (streams.topic_sink, R.STABLE_KEY_RECORDS_SQL),
    (streams.late_matches, R.LATE_MATCHES_SQL),
    (streams.stream_tap, R.VERDICT_TOTALS_SQL),
]

RANDOM_KEYED = [
    (streams.relay_random_key, R.RELAY_MAIN_NEXT_MESSAGES_SQL),
    (streams.relay_renamed_consumer, R.RELAY_RENAMED_NEXT_MESSAGES_SQL),
    (streams.lookup_uuid_keyed, R.KEYED_VERDICTS_FROM_POSITION_SQL),
    (streams.lookup_live_uuid_keyed, R.LIVE_VERDICTS_FROM_POSITION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_pipeline_output_matches_reference_sql(spark, job, sql, scale):
    root = f"{data_root()}/{scale}"
    got = spark_rows(job(spark, root))
    want = duck_rows(root, sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", RANDOM_KEYED, ids=[c[0].__name__ for c in RANDOM_KEYED])
def test_random_keyed_pipeline(spark, job, sql, scale):
    root = f"{data_root()}/{scale}"
    out = job(spark, root).persist()
    keys = [r.key for r in out.select("key").collect()]
    assert len(keys) == len(set(keys)), "keys must be distinct"
    assert all(UUID4.match(k) for k in keys)
    got = spark_rows(out.drop("key"))
    want = duck_rows(root, sql)
    assert got == want, diff(got, want)


def test_renamed_consumer_skips_what_old_name_left(spark):
    root = f"{data_root()}/sf0.01"
    old = {(r.partition, r.offset) for r in streams.relay_random_key(spark, root).collect()}
    new = {(r.partition, r.offset) for r in streams.relay_renamed_consumer(spark, root).collect()}
    # The successor resumes from its own, later positions: it reads a strict
    # subset of what the old name still had to read, and every skipped
    # message lies below the successor's first offset in that partition.
    assert new < old
    first = {}
    for p, o in new:
        first[p] = min(o, first.get(p, o))
    assert all(p not in first or o < first[p] for p, o in old - new)


def test_messages_skipped_by_a_rename_are_relayed_once(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    first = streams.rename_recovery(spark, odd, output=out)
    assert spark_rows(first.drop("key")) == duck_rows(odd, R.SKIPPED_BY_RENAME_SQL)
    keys = spark_rows(first)
    assert first.select("key").distinct().count() == first.count()
    assert spark_rows(streams.rename_recovery(spark, odd, output=out)) == keys
