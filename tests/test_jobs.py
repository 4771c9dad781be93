"""Jobs whose result is an estimate, random, or a side effect."""

import glob
import re
import uuid

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from relaymark.operators.transforms import RecordMapper, map_records, map_with_store
from relaymark.plans import common, lookups, messages, streams, tables
from relaymark.session import run_folder
from relaymark.sources import stores
from relaymark.streaming.jobs import TopicJob
from tests.conftest import data_root


def test_approx_distinct_within_five_percent(spark):
    root = f"{data_root()}/sf0.1"
    got = {(r.topic, r.partition): r.distinct_payloads
           for r in messages.approx_distinct_payloads(spark, root).collect()}
    exact = duckdb.sql(
        f"""SELECT topic, "partition", count(DISTINCT value) FROM
            read_parquet('{root}/topic_messages.parquet') GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for t, p, n in exact:
        assert abs(got[(t, p)] - n) <= 0.05 * n


def test_random_key_per_message(spark, sf001):
    out = messages.random_key(spark, sf001).persist()
    n = common.log(spark, sf001, "input").select("partition", "offset").distinct().count()
    keys = [r.key for r in out.select("key").collect()]
    assert len(keys) == n == len(set(keys))
    assert all(re.match(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$", k)
               for k in keys)
    again = {r.key for r in messages.random_key(spark, sf001).collect()}
    assert not again & set(keys)


def test_rebalance_spreads_the_hot_payload(spark, sf001):
    out = lookups.rebalance(spark, sf001, tasks=64)
    tasks = out.select(F.spark_partition_id().alias("task"), "message").persist()
    hot = tasks.where(F.col("message") == "heartbeat").select("task").distinct().count()
    assert tasks.select("task").distinct().count() == 64 and hot == 64


@pytest.mark.parametrize("rows_per_task", [1_000_000, 20])
def test_user_code_opens_its_share_of_the_store_once_per_task(spark, sf001, tmp_path, rows_per_task):
    class Counting(lookups.KeyedStoreProbe):
        def open(self, share):
            (tmp_path / uuid.uuid4().hex).write_text(str(share.num_rows))
            super().open(share)

    msgs = common.messages(spark, sf001, distinct=False).select("topic", "partition", "offset", "message")
    keys = common.keyed(spark, sf001)
    out = map_with_store(msgs, "message", keys, "message", Counting(),
                         "topic string, partition int, offset bigint, verdict string",
                         salt_by=["topic", "partition", "offset"], rows_per_task=rows_per_task)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = sorted(tuple(r) for r in out.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shares = [int(f.read_text()) for f in tmp_path.iterdir()]
    assert len(shares) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(shares) >= keys.count() > max(shares)
    assert got == sorted(tuple(r) for r in lookups.verdict_label(spark, sf001).collect())


def test_map_records_sets_up_and_tears_down_once_per_task(spark, tmp_path):
    class Counting(RecordMapper):
        def setup(self):
            (tmp_path / f"setup-{uuid.uuid4().hex}").touch()

        def process(self, batch):
            return batch

        def teardown(self):
            (tmp_path / f"teardown-{uuid.uuid4().hex}").touch()

    rows = spark.range(1000).repartition(5)
    assert sorted(r.id for r in map_records(rows, Counting(), "id long").collect()) == list(range(1000))
    assert len(list(tmp_path.glob("setup-*"))) == len(list(tmp_path.glob("teardown-*"))) == 5


def test_user_code_gets_an_empty_share_and_null_keys(spark):
    class Sizes(RecordMapper):
        def open(self, share):
            self.stored = share.num_rows

        def process(self, batch):
            return batch.append_column("stored", pa.array([self.stored] * batch.num_rows))

    rows = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (3, "")], "_key long, k string")
    none = spark.createDataFrame([(None, 1)], "k string, _record int")
    out = map_with_store(rows, "k", none, "k", Sizes(), "_key long, k string, stored long", ["_key"])
    assert sorted(out.collect()) == [(1, None, 0), (2, "a", 0), (3, "", 0)]


def test_payload_validation_quarantines_bad_payloads(spark, sf001, tmp_path):
    q = str(tmp_path / "quarantine")
    out = messages.payload_validation_to(spark, sf001, q)
    bad = spark.read.parquet(q)
    assert bad.count() == out.where("status <> 'ok'").count() > 0
    assert {r.status for r in bad.select("status").distinct().collect()} == {"null", "empty", "malformed"}


def test_lookup_table_load_replaces_rows_on_rewrite(spark, sf001, tmp_path):
    d = str(tmp_path / "keys")
    stores.write_version(
        spark.createDataFrame([("heartbeat", None, ["old"]), ("gone-key", None, None)],
                              stores.KEYED_SCHEMA), d, key="message")
    tables.lookup_table_load_to(spark, sf001, d)
    t = stores.read_latest(spark, d, stores.KEYED_SCHEMA)
    rows = {r.message: r for r in t.collect()}
    assert rows["heartbeat"].tags is None          # written again: replaced
    assert "gone-key" in rows                     # untouched keys stay
    assert t.count() == t.select("message").distinct().count()


def test_keyed_table_merge_writes_quarantine_and_new_version(spark, sf001, tmp_path):
    run = str(tmp_path)
    path = tables.keyed_table_merge_to(spark, sf001, f"{run}/keys", f"{run}/q")
    assert path.endswith("v=0")
    assert spark.read.parquet(f"{run}/q").count() == tables.mutation_quarantine(spark, sf001).count()


def test_ordered_verdicts_files_hold_offset_order(spark, sf001, tmp_path):
    out = lookups.ordered_verdicts_to(spark, sf001, str(tmp_path / "o"))
    import pyarrow.parquet as pq

    last = {}
    for f in sorted(glob.glob(f"{out}/part-*.parquet")):
        t = pq.read_table(f, columns=["partition", "offset", "seq"]).to_pylist()
        for r in t:
            p = r["partition"]
            assert r["offset"] > last.get(p, (-1, -1))[0]
            assert r["seq"] == last.get(p, (-1, -1))[1] + 1
            last[p] = (r["offset"], r["seq"])


def test_unreadable_table_fails_the_batch(spark, sf001, tmp_path):
    job = TopicJob(spark, sf001, "input", "lookup-text", str(tmp_path / "s"), str(tmp_path / "o"),
                   streams.keyed_transform(str(tmp_path / "missing_table")),
                   start_from="earliest", file_glob=streams.TOPIC_FILE)
    with pytest.raises(Exception):
        job.run()
    assert not glob.glob(str(tmp_path / "o" / "batch=*" / "*.parquet"))
    assert not (tmp_path / "s" / "commits").exists()


def test_start_positions_are_saved_once(spark, sf001):
    run = run_folder(spark, "starts")
    job = TopicJob(spark, sf001, "input", "x", f"{run}/s", f"{run}/o",
                   lambda rows, b: rows.select("partition", "offset"),
                   start_from="latest", file_glob=streams.TOPIC_FILE)
    first = sorted(tuple(r) for r in job.initial_starts().collect())
    job.start_from = "earliest"
    assert sorted(tuple(r) for r in job.initial_starts().collect()) == first
    job.run()
    assert spark.read.parquet(f"{run}/o").count() == 0


def test_kafka_option_maps():
    import json

    from relaymark.sources.positions import kafka_starting_offsets
    from relaymark.sources.topics import kafka_reader_options, kafka_writer_options

    assert json.loads(kafka_starting_offsets("input", [(1, 7), (0, None)])) == {
        "input": {"0": -1, "1": 7}}
    r = kafka_reader_options("broker:9092", "input", "earliest")
    assert r["subscribe"] == "input" and r["startingOffsets"] == "earliest"
    assert r["includeHeaders"] == "true"
    w = kafka_writer_options("broker:9092", "output")
    assert w["topic"] == "output" and w["kafka.acks"] == "1"


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from relaymark.__main__ import JOBS, main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(JOBS) and any(line.startswith("verdict_label") for line in listed)
    assert main(["verdict_totals", f"{data_root()}/sf0.001"]) == 0
    assert "MISMATCH" in capsys.readouterr().out
