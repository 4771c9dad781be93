"""Archives, near misses, start positions and saved state of the topic jobs; payloads are plain test data."""

import datetime as dt
import json
from unicodedata import normalize

import pytest

from relaymark.functions.caseless import folded
from relaymark.plans import common, lookups, messages, reference_sql as R, streams
from relaymark.sources import positions, stores
from relaymark.sources.topics import MESSAGE_SCHEMA
from relaymark.streaming import jobs
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root
from tests.test_golden import job, keyed_table, publish, records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missed_payloads_and_their_near_keys(spark, scale):
    root = f"{data_root()}/{scale}"
    out = lookups.missed_payloads(spark, root).persist()
    got, want = spark_rows(out.drop("near_keys")), duck_rows(root, R.MISSED_PAYLOADS_SQL)
    assert got == want, diff(got, want)
    near = {}
    for r in common.keyed(spark, root).where("message is not null").distinct().collect():
        near.setdefault(folded(r.message.strip(" ")), set()).add(r.message)
    rows = out.collect()
    assert all(r.near_keys == sorted(near.get(folded(r.message.strip(" ")), ())) for r in rows)
    assert any(r.near_keys for r in rows)


def test_folding_matches_case_and_accents():
    for a, b in [("Straße", "STRASSE"), ("e\u0301", "\u00c9"), ("\u038c\u03a3\u039f\u03a3", "\u03bf\u0301\u03c3\u03bf\u03c2"), ("ACCT-1", "acct-1")]:
        assert folded(a) == folded(b)
    assert folded("ı") != folded("i") and folded("a\tb") != folded("a b")
    assert folded(normalize("NFC", "Ǆ̣")) == folded(normalize("NFD", "ǆ̣"))


def test_archive_takes_records_once_and_feeds_a_topic_job(spark, tmp_path):
    archive, t = str(tmp_path / "topic"), dt.datetime(2026, 5, 4, 23, 59)
    row = lambda o, v, **kw: (None, v, kw.get("topic", "input"), 0, o, t + dt.timedelta(minutes=o), 0, kw.get("headers"))
    first = [row(0, b"a", headers=[("x", None), ("x", b"")]), row(0, b"a", headers=[("x", None), ("x", b"")]), row(1, b""), row(2, None), row(0, b"q", topic="audit")]
    for rows in (first, first, [*first[2:], row(3, b"d")]):
        messages.archive_records(spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3), archive)
    back = spark.read.schema(messages.ARCHIVE_SCHEMA).parquet(archive).orderBy("topic", "offset").collect()
    assert [(r.topic, r.offset, r.value and bytes(r.value), str(r.day)) for r in back] == [
        ("audit", 0, b"q", "2026-05-04"), ("input", 0, b"a", "2026-05-04"), ("input", 1, b"", "2026-05-05"), ("input", 2, None, "2026-05-05"), ("input", 3, b"d", "2026-05-05")]
    assert [(h.key, h.value and bytes(h.value)) for h in back[1].headers] == [("x", None), ("x", bytearray())]
    j = job(spark, tmp_path, streams.relay_transform("stable"), start_from="earliest")
    j.run()
    assert [r.message for r in records(spark, j)] == ["a", "", None, "d"]


def test_unreadable_store_fails_and_settings_reach_it(spark, sf001, tmp_path):
    keyed = {"fmt": "parquet", "path": common.table_path(sf001, "lookup_keys")}
    common.keyed(spark, sf001).where("message = 'heartbeat'").write.orc(f"{tmp_path}/orc")
    few = lookups.enriched_messages(spark, sf001, keyed={"fmt": "orc", "path": f"{tmp_path}/orc"})
    assert {r.message for r in few.where("in_keyed").select("message").distinct().collect()} == {"heartbeat"}
    (tmp_path / "emptied").mkdir()
    for bad in ("missing", "emptied"):
        with pytest.raises(Exception):
            lookups.enriched_messages(spark, sf001, keyed=keyed | {"path": f"{tmp_path}/{bad}"}).collect()


def test_offsets_are_kept_as_ranges(spark, monkeypatch):
    monkeypatch.setattr(positions, "OFFSET_BLOCK", 10)
    rows = spark.createDataFrame([(p, o) for p in (0, 1) for o in range(100) if p == 0 or o not in (30, 55, 56)], "partition int, offset long")
    got = positions.offset_ranges(rows.repartition(7)).collect()
    assert sorted(tuple(r) for r in got) == [(0, 0, 99), (1, 0, 29), (1, 31, 54), (1, 57, 99)]


def test_long_run_keeps_a_small_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 4)
    topic = str(tmp_path / "topic")
    for k in range(9):
        publish(spark, topic, [f"m{k}-{i}" for i in range(50)], first_offset=50 * k)
    args = dict(start_from="earliest", max_files_per_trigger=1)
    j = job(spark, tmp_path, streams.relay_transform("stable"), **args)
    j.run()
    assert [tuple(r) for r in j.processed_before(99).collect()] == [(0, 0, 449)]
    assert stores.list_versions(spark, f"{j.state}/processed_up_to") == [3, 7]
    publish(spark, topic, ["again"] * 60, first_offset=400)  # 50 copies of positions already read, and 10 new ones
    j = job(spark, tmp_path, streams.relay_transform("stable"), **args)
    j.run()
    assert len(records(spark, j)) == 460
    times = sorted(tuple(r) for r in j.batch_times().collect())
    assert [x[1] for x in times] == [50] * 9 + [10] and all(x[2] >= 0 for x in times)


def test_failed_attempt_gives_no_batch_time(spark, tmp_path):
    publish(spark, str(tmp_path / "topic"), ["a", "b"])
    keyed_table(spark, str(tmp_path / "keys"), ["a"])

    def fail(batch_id):
        raise RuntimeError("before the commit")

    make = lambda hook: job(spark, tmp_path, streams.keyed_transform(str(tmp_path / "keys")), start_from="earliest", after_write=hook)
    with pytest.raises(Exception):
        make(fail).run()
    j = make(None)
    j.run()
    assert [(r.batch_id, r.rows) for r in j.batch_times().collect()] == [(0, 2)]


def test_broker_reader_gets_every_partition(spark, tmp_path):
    commits = spark.createDataFrame([("c", "input", 1, 7, dt.datetime(2026, 5, 4))], positions.COMMIT_SCHEMA)
    j = job(spark, tmp_path, None, prior_commits=commits, partitions=3)
    assert json.loads(j.broker_start("earliest")) == {"input": {"0": -2, "1": 7, "2": -2}}
    assert json.loads(j.broker_start("latest")) == {"input": {"0": -1, "1": 7, "2": -1}}
    assert job(spark, tmp_path, None, consumer="other", prior_commits=commits).broker_start("latest") == "latest"
    with pytest.raises(ValueError, match="partitions"):
        job(spark, tmp_path, None, prior_commits=commits).broker_start("latest")
