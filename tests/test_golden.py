"""End-to-end pipeline scenarios on small topics written by the tests.

All payloads and table rows here are plain test data.  Each scenario
starts a pipeline on a topic folder, adds messages while it is stopped and
restarts it under the same name, as a consumer of a live topic would.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from relaymark.functions.records import from_records
from relaymark.plans import streams
from relaymark.sources import stores
from relaymark.sources.topics import MESSAGE_SCHEMA
from relaymark.streaming.jobs import TopicJob

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
T0 = dt.datetime(2026, 5, 4, 12, 0, 0)
FIVE = ["test data 1", "test data 2", "test data 3", "test data 4", "test data 5"]
IN_TABLE = ["test data 1", "test data 2", "test data 4", "test data 5"]


def publish(spark, folder, payloads, partition=0, first_offset=0, topic="input"):
    """Append messages to a topic folder as one new file."""
    rows = []
    for i, p in enumerate(payloads):
        value = p.encode() if isinstance(p, str) else p
        rows.append((None, value, topic, partition, first_offset + i,
                     T0 + dt.timedelta(seconds=first_offset + i), 0, None))
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def keyed_table(spark, path, keys):
    rows = [(k, None, None) for k in keys]
    spark.createDataFrame(rows, stores.KEYED_SCHEMA).write.mode("append").parquet(path)


def wide_table(spark, path, keys, empty=()):
    rows = [(k.encode(), (str(i).encode(),), (None, None)) for i, k in enumerate(keys)]
    rows += [(k.encode(), None, (None, None)) for k in empty]
    spark.createDataFrame(rows, stores.WIDE_SCHEMA).write.mode("append").parquet(path)


def job(spark, tmp, transform, consumer="c", start_from="latest", **kw):
    return TopicJob(spark, str(tmp / "topic"), "input", consumer, str(tmp / f"state-{consumer}"),
                    str(tmp / f"out-{consumer}"), transform, start_from=start_from, **kw)


def records(spark, j, value="message"):
    out = spark.read.schema(streams.RECORD_SCHEMA).parquet(j.output).select("key", "value", "headers")
    return from_records(out, "key", value).orderBy("partition", "offset").collect()


def test_relay_skips_backlog_and_relays_new_message(spark, tmp_path):
    topic = str(tmp_path / "topic")
    publish(spark, topic, ["test-message-ignore"])
    job(spark, tmp_path, streams.relay_transform()).run()
    publish(spark, topic, ["test-message"], first_offset=1)
    job(spark, tmp_path, streams.relay_transform()).run()
    out = records(spark, job(spark, tmp_path, streams.relay_transform()))
    assert [(r.offset, r.message) for r in out] == [(1, "test-message")]
    assert UUID4.match(out[0].key)


@pytest.mark.parametrize("mode", ["payload", "uuid"])
def test_lookup_golden_verdicts_in_order(spark, tmp_path, mode):
    topic = str(tmp_path / "topic")
    if mode == "payload":
        wide_table(spark, str(tmp_path / "wide"), IN_TABLE)
        transform = streams.payload_keyed_transform(str(tmp_path / "wide"))
    else:
        keyed_table(spark, str(tmp_path / "keyed"), IN_TABLE)
        transform = streams.keyed_transform(str(tmp_path / "keyed"))
    publish(spark, topic, FIVE)
    job(spark, tmp_path, transform).run()
    publish(spark, topic, FIVE, first_offset=5)
    job(spark, tmp_path, transform).run()
    out = records(spark, job(spark, tmp_path, transform), "verdict")
    assert [r.offset for r in out] == [5, 6, 7, 8, 9]
    assert [r.verdict for r in out] == ["MATCH", "MATCH", "MISMATCH", "MATCH", "MATCH"]
    if mode == "payload":
        assert [r.key for r in out] == FIVE
    else:
        assert len({r.key for r in out}) == 5 and all(UUID4.match(r.key) for r in out)


def test_edge_payloads(spark, tmp_path):
    topic = str(tmp_path / "topic")
    wide_table(spark, str(tmp_path / "wide"), ["test data 1", "test data 1x", "", "é"],
               empty=["blank row"])
    payloads = ["test data 1", "test data 1", "Test data 1", "test data 1 ", None, b"",
                "é".encode(), "blank row", bytes.fromhex("61FF62")]
    publish(spark, topic, payloads, partition=0)
    publish(spark, topic, ["test data 1"], partition=3)   # a second partition
    relay = job(spark, tmp_path, streams.relay_transform(), consumer="relay", start_from="earliest")
    relay.run()
    look = job(spark, tmp_path, streams.payload_keyed_transform(str(tmp_path / "wide")),
               consumer="look", start_from="earliest")
    look.run()
    r = records(spark, relay)
    assert [x.message for x in r] == [
        "test data 1", "test data 1", "Test data 1", "test data 1 ", None, "", "é",
        "blank row", "a�b", "test data 1"]
    assert len({x.key for x in r}) == len(r)
    raw = spark.read.parquet(relay.output).select("value").collect()
    assert sorted((v.value or b"x") for v in raw).count("é".encode()) == 1
    v = [x.verdict for x in records(spark, look, "verdict")]
    assert v == ["MATCH", "MATCH", "MISMATCH", "MISMATCH", "MISMATCH", "MATCH", "MATCH",
                 "MISMATCH", "MISMATCH", "MATCH"]


def test_empty_table_and_empty_topic(spark, tmp_path):
    topic = str(tmp_path / "topic")
    keyed_table(spark, str(tmp_path / "keyed"), [])
    transform = streams.keyed_transform(str(tmp_path / "keyed"))
    publish(spark, topic, [])
    j = job(spark, tmp_path, transform, start_from="earliest")
    j.run()
    assert spark.read.schema(streams.RECORD_SCHEMA).parquet(j.output).count() == 0
    publish(spark, topic, FIVE)
    job(spark, tmp_path, transform, start_from="earliest").run()
    assert {r.verdict for r in records(spark, j, "verdict")} == {"MISMATCH"}


def test_table_change_between_batches_changes_later_verdicts(spark, tmp_path):
    topic, table = str(tmp_path / "topic"), str(tmp_path / "keyed")
    keyed_table(spark, table, ["test data 1"])
    transform = streams.keyed_transform(table)
    publish(spark, topic, ["test data 1", "test data 3"])
    job(spark, tmp_path, transform, start_from="earliest").run()
    keyed_table(spark, table, ["test data 3"])              # inserted while running
    publish(spark, topic, ["test data 1", "test data 3"], first_offset=2)
    j = job(spark, tmp_path, transform, start_from="earliest")
    j.run()
    assert [r.verdict for r in records(spark, j, "verdict")] == ["MATCH", "MISMATCH", "MATCH", "MATCH"]


def test_stopped_consumer_resumes_once_and_new_name_skips(spark, tmp_path):
    topic = str(tmp_path / "topic")
    publish(spark, topic, ["a", "b"])
    job(spark, tmp_path, streams.relay_transform(), consumer="one", start_from="earliest").run()
    job(spark, tmp_path, streams.relay_transform(), consumer="two", start_from="latest").run()
    publish(spark, topic, ["c", "d"], first_offset=2)        # arrives while stopped
    publish(spark, topic, ["p1"], partition=1)              # a partition first seen now
    one = job(spark, tmp_path, streams.relay_transform(), consumer="one", start_from="earliest")
    one.run()
    assert sorted((r.partition, r.offset) for r in records(spark, one)) == [
        (0, 0), (0, 1), (0, 2), (0, 3), (1, 0)]
    fresh = job(spark, tmp_path, streams.relay_transform(), consumer="three", start_from="latest")
    fresh.run()
    assert spark.read.schema(streams.RECORD_SCHEMA).parquet(fresh.output).count() == 0
    two = job(spark, tmp_path, streams.relay_transform(), consumer="two", start_from="latest")
    two.run()
    assert sorted((r.partition, r.offset) for r in records(spark, two)) == [(0, 2), (0, 3), (1, 0)]


def test_failure_after_write_replays_without_duplicates(spark, tmp_path):
    topic = str(tmp_path / "topic")
    publish(spark, topic, FIVE)
    calls = []

    def fail_once(batch_id):
        calls.append(batch_id)
        if len(calls) == 1:
            raise RuntimeError("failure injected by the test")

    first = job(spark, tmp_path, streams.relay_transform("stable"), start_from="earliest",
                after_write=fail_once)
    with pytest.raises(Exception):
        first.run()
    again = job(spark, tmp_path, streams.relay_transform("stable"), start_from="earliest")
    again.run()
    out = records(spark, again)
    assert [r.offset for r in out] == [0, 1, 2, 3, 4]
    assert len({r.key for r in out}) == 5


def test_positions_are_snapshotted_and_resumed(spark, tmp_path, monkeypatch):
    import relaymark.streaming.jobs as jobs

    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    topic = str(tmp_path / "topic")
    for i in range(5):
        publish(spark, topic, [f"m{i}a", f"m{i}b"], first_offset=2 * i)
    j = job(spark, tmp_path, streams.relay_transform("stable"), start_from="earliest",
            max_files_per_trigger=1)
    j.run()
    assert stores.list_versions(spark, f"{j.state}/positions") == [1, 3]
    publish(spark, topic, ["late"], first_offset=10)
    publish(spark, topic, ["m0a"], first_offset=0)      # a copy of a relayed record
    again = job(spark, tmp_path, streams.relay_transform("stable"), start_from="earliest",
                max_files_per_trigger=1)
    again.run()
    out = records(spark, again)
    assert [r.offset for r in out] == list(range(11))
    commits = again.committed_positions()
    assert commits.agg(F.max("next_offset")).first()[0] == 11
    assert commits.agg(F.max("batch_id")).first()[0] >= 5


def test_files_in_falling_offset_order_lose_nothing(spark, tmp_path):
    topic = str(tmp_path / "topic")
    for first in (8, 4, 0):
        publish(spark, topic, [f"m{k}" for k in range(first, first + 4)], first_offset=first)
    args = dict(start_from="earliest", max_files_per_trigger=1)
    job(spark, tmp_path, streams.relay_transform("stable"), **args).run()
    publish(spark, topic, ["m14", "m15"], first_offset=14)
    publish(spark, topic, ["m12", "m13"], first_offset=12)   # late, and after a restart
    publish(spark, topic, ["m2", "m3"], first_offset=2)      # copies of relayed records
    again = job(spark, tmp_path, streams.relay_transform("stable"), **args)
    again.run()
    assert [r.offset for r in records(spark, again)] == list(range(16))
    assert again.committed_positions().agg(F.max("next_offset")).first()[0] == 16


def test_published_table_versions_and_emptied_folders(spark, tmp_path):
    import os

    from relaymark.sources import stores

    topic, table = str(tmp_path / "topic"), str(tmp_path / "keyed")
    rows = lambda keys: spark.createDataFrame([(k, None, None) for k in keys], stores.KEYED_SCHEMA)
    stores.write_version(rows(["a", "b"]), table)
    publish(spark, topic, ["a", "b"])
    job(spark, tmp_path, streams.keyed_transform(table), start_from="earliest").run()
    stores.write_version(rows(["a"]), table)                 # key b is deleted
    publish(spark, topic, ["a", "b"], first_offset=2)
    j = job(spark, tmp_path, streams.keyed_transform(table), start_from="earliest")
    j.run()
    assert [r.verdict for r in records(spark, j, "verdict")] == ["MATCH", "MATCH", "MATCH", "MISMATCH"]
    emptied = str(tmp_path / "emptied")
    os.makedirs(emptied)                                     # as during an overwrite
    publish(spark, topic, ["a"], first_offset=4)
    with pytest.raises(Exception, match="no data files"):
        job(spark, tmp_path, streams.keyed_transform(emptied), start_from="earliest").run()
    assert j.committed_positions().agg(F.max("next_offset")).first()[0] == 4


def test_second_run_of_a_kept_pipeline_relays_only_new_messages(spark, tmp_path):
    from relaymark.__main__ import main

    root, folder = str(tmp_path / "tables"), str(tmp_path / "relay")
    # Made up for the test: one registered consumer that has no saved position.
    spark.createDataFrame([("copy", "input", "earliest")], "consumer_id string, topic string, start_from string") \
        .selectExpr("*", "timestamp'2026-05-01' AS created_at").write.parquet(f"{root}/consumer_groups.parquet")
    spark.createDataFrame([], "consumer_id string, topic string, partition int, next_offset long, committed_at timestamp") \
        .write.parquet(f"{root}/consumer_offsets.parquet")
    call = ["relay_random_key", root, "--folder", folder, "--consumer", "copy"]
    publish(spark, f"{root}/topic_messages.parquet", ["a", "b"])
    assert main(call) == 0
    first = {r.key for r in spark.read.parquet(f"{folder}/out").collect()}
    publish(spark, f"{root}/topic_messages.parquet", ["c"], first_offset=2)
    assert main(call) == 0
    rows = spark.read.parquet(f"{folder}/out").collect()
    assert len(first) == 2 and first < {r.key for r in rows}
    assert sorted(bytes(r.value) for r in rows) == [b"a", b"b", b"c"]


def test_lookup_pipeline_takes_any_reader(spark, tmp_path):
    from relaymark.sources import stores

    table = str(tmp_path / "keys.json")
    spark.createDataFrame([("a",)], "message string").write.json(table)
    publish(spark, str(tmp_path / "topic"), ["a", "b"])
    read = lambda s: stores.read_store(s, "json", path=table)
    j = job(spark, tmp_path, streams.keyed_transform(read), start_from="earliest")
    j.run()
    assert [r.verdict for r in records(spark, j, "verdict")] == ["MATCH", "MISMATCH"]


def test_ordered_mode_writes_offset_order_per_partition(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    topic, table = str(tmp_path / "topic"), str(tmp_path / "keyed")
    keyed_table(spark, table, ["hit"])
    # A verdict sequence that is not a palindrome, on two partitions.
    pattern = ["hit", "hit", "miss", "hit", "miss", "miss", "miss"] * 30
    publish(spark, topic, pattern, partition=0)
    publish(spark, topic, list(reversed(pattern)), partition=1)
    j = job(spark, tmp_path, streams.keyed_transform(table, "stable"), start_from="earliest",
            ordered=True)
    j.run()
    seen = {}
    for f in sorted(glob.glob(f"{j.output}/batch=0/part-*.parquet")):
        for r in pq.read_table(f).to_pylist():
            _, p, o = r["headers"][0]["value"].decode().split(":")
            seen.setdefault(int(p), []).append((int(o), r["value"].decode()))
    for p, src in ((0, pattern), (1, list(reversed(pattern)))):
        assert [o for o, _ in seen[p]] == list(range(len(src)))
        assert [v for _, v in seen[p]] == ["MATCH" if s == "hit" else "MISMATCH" for s in src]


def change(spark, path, *rows):
    """Append rows (id, minute, op, key) to a change log."""
    from relaymark.operators.asof import MUTATION_SCHEMA

    rows = [(i, T0 + dt.timedelta(minutes=m), op, key, None) for i, m, op, key in rows]
    spark.createDataFrame(rows, MUTATION_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_waiting_messages_are_matched_when_their_key_arrives(spark, tmp_path):
    topic, table, log = (str(tmp_path / x) for x in ("topic", "keys", "log"))
    keyed_table(spark, table, ["known"])
    change(spark, log, (1, 1, "DELETE", "other"))
    held = streams.WaitingMessages(spark, table, log, str(tmp_path / "out-c"), str(tmp_path / "released"))
    run = lambda: job(spark, tmp_path, held.transform, columns=["value", "timestamp"], start_from="earliest", after_write=held.release).run()
    state = lambda: {r.offset: (r.message, r.matched_at) for r in held.misses().collect()}
    publish(spark, topic, ["known", "soon", "much later", None])
    run()
    assert state() == {1: ("soon", None), 2: ("much later", None), 3: (None, None)}
    change(spark, log, (2, 5, "INSERT", "soon"))
    for k in range(4, 7):  # the key comes many batches after the message
        publish(spark, topic, ["soon"], first_offset=k)
        run()
    assert state()[1] == ("soon", T0 + dt.timedelta(minutes=5)) and state()[2][1] is None
    change(spark, log, (3, 90, "INSERT", "much later"), (4, 95, "DELETE", "much later"), (5, 99, "INSERT", "much later"))
    held.release()  # no new message is needed
    before = state()
    assert before[2] == ("much later", T0 + dt.timedelta(minutes=90)) and before[3][1] is None
    held.release()
    assert state() == before and held.misses().count() == len(before)


def test_live_lookup_after_a_merge_and_with_an_emptied_log(spark, tmp_path):
    import os

    from relaymark.plans import tables

    root, topic, merged = str(tmp_path), str(tmp_path / "topic"), str(tmp_path / "merged")
    keyed_table(spark, f"{root}/lookup_keys.parquet", ["old"])
    change(spark, f"{root}/lookup_mutations.parquet", (1, 5, "INSERT", "new"), (2, 5, "DELETE", "old"))
    tables.keyed_table_merge_to(spark, root, merged, f"{root}/quarantine")
    publish(spark, topic, ["new", "old"])  # messages of the first minute
    live = streams.live_keyed_transform(merged, f"{root}/lookup_mutations.parquet")
    j = job(spark, tmp_path, live, columns=["value", "timestamp"], start_from="earliest")
    j.run()
    assert [r.verdict for r in records(spark, j, "verdict")] == ["MISMATCH", "MATCH"]
    os.makedirs(f"{root}/emptied")
    publish(spark, topic, ["new"], first_offset=2)
    with pytest.raises(Exception, match="no data files"):
        job(spark, tmp_path, streams.live_keyed_transform(merged, f"{root}/emptied"), columns=["value", "timestamp"], start_from="earliest").run()
