"""Lookups over a log of many equal payloads, made up for the test: each task gets a bounded share."""

import datetime as dt

import pytest

from relaymark.operators import asof, skew
from relaymark.plans import lookups
from relaymark.sources import stores, topics


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root, at = str(tmp_path_factory.mktemp("tables")), dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    log = [(None, b"heartbeat" if i % 2 else b"t%d" % i, "input", 0, i, at, 0, None) for i in range(6000)]
    rows = {
        "topic_messages": (log + log[:50], topics.MESSAGE_SCHEMA),
        "lookup_keys": ([("heartbeat", at, ["a", "b"])], stores.KEYED_SCHEMA),
        "wide_lookup": ([(b"t0", (b"1",), None)], stores.WIDE_SCHEMA),
        "lookup_mutations": ([(1, at, "INSERT", "t2", None)], asof.MUTATION_SCHEMA),
    }
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("limit", ["-1", "10m"])
@pytest.mark.parametrize("job, rows", [
    (lookups.lookup_map, 6000),
    (lookups.verdict_disagreement, 3001),
    (lookups.exists_primary_key, 6000),
    (lookups.verdict_label, 6000),
    (lookups.live_lookup, 6000),
])
def test_each_task_of_a_lookup_gets_a_bounded_share_of_the_log(spark, tables, monkeypatch, job, rows, limit):
    monkeypatch.setattr(skew, "TASK_BYTES", 20_000, raising=False)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        out = job(spark, tables)
        assert out.count() == rows
        assert out.rdd.getNumPartitions() >= 30
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("job, rows", [
    (lookups.ordered_verdicts, 6000),
    (lookups.verdict_changes, 3001),
])
def test_jobs_that_write_their_verdicts_size_the_lookup_too(spark, tables, no_broadcast, monkeypatch, job, rows):
    tasks, real = [], getattr(skew, "shuffle_tasks", None)
    monkeypatch.setattr(skew, "TASK_BYTES", 20_000, raising=False)
    monkeypatch.setattr(skew, "shuffle_tasks", lambda *size: tasks.append(real(*size)) or tasks[-1], raising=False)
    assert job(spark, tables).count() == rows
    assert tasks and max(tasks) >= 30
