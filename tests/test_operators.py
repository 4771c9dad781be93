"""Operators on small rows built here, including odd ones, against brute force."""

import datetime as dt
import random
import re

import pytest

from pyspark.sql import functions as F

from relaymark.functions.codec import decode_text, random_key, stable_key, utf8_status, verdict
from relaymark.operators.asof import mark_present_at, presence_intervals, state_at
from relaymark.operators.lookup import mark_exists
from relaymark.operators.numbering import dense_index
from relaymark.operators.skew import frequent_keys, salted_join
from relaymark.sources import stores

R = "�"


def test_decode_replaces_malformed_utf8_like_the_jvm(spark):
    cases = {
        "61FF62": "a" + R + "b",
        "61E282": "a" + R,
        "EDA080": R,
        "C0AF": R + R,
        "": "",
        "E282AC": "€",
        "65CC81": "é",      # NFD stays NFD
        "20414220": " AB ",       # spaces and case survive
    }
    rows = [(bytes.fromhex(h),) for h in cases] + [(None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "value binary")
           .select(decode_text("value")).collect()]
    assert got == list(cases.values()) + [None]


def test_utf8_status(spark):
    rows = [(None,), (b"",), (b"ok",), (bytes.fromhex("C0AF"),), (bytes.fromhex("EDA080"),),
            (bytes.fromhex("61E282"),), (bytes.fromhex("FF"),), (bytes.fromhex("F09F9880"),)]
    got = [r[0] for r in spark.createDataFrame(rows, "value binary")
           .select(utf8_status("value")).collect()]
    assert got == ["null", "empty", "ok", "malformed", "malformed", "malformed", "malformed", "ok"]


def test_stable_key_layout(spark):
    import hashlib

    h = hashlib.md5(b"input:3:17").hexdigest()
    want = f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
    got = spark.createDataFrame([("input", 3, 17)], "topic string, partition int, offset bigint") \
        .select(stable_key()).first()[0]
    assert got == want


def test_random_keys_are_distinct_version_4(spark):
    keys = [r[0] for r in spark.range(5000).select(random_key()).collect()]
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert len(set(keys)) == 5000 and all(pat.match(k) for k in keys)


def test_verdict_labels_null_as_mismatch(spark):
    got = [r[0] for r in spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
           .select(verdict("f")).collect()]
    assert got == ["MATCH", "MISMATCH", "MISMATCH"]


def _messages(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        text = ("hot" if r < 0.4 else None if r < 0.45 else "" if r < 0.5
                else f"k{rnd.randrange(60)}")
        rows.append(("input", i % 3, i, text))
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, message string")


@pytest.mark.parametrize("shuffled", [False, True])
def test_mark_exists_with_salting_equals_brute_force(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    msgs = _messages(spark)
    # Made-up table: repeated keys, a null key, the empty text and a case variant.
    table = spark.createDataFrame(
        [("hot",), ("k1",), ("k1",), ("k2",), (None,), ("",), ("K3",)], "message string")
    keys = {"hot", "k1", "k2", "", "K3"}
    for salt_by in (None, ["topic", "partition", "offset"]):
        got = mark_exists(msgs, "message", table, "message", salt_by=salt_by,
                          rows_per_task=50)
        rows = {(r.offset, r.found) for r in got.collect()}
        want = {(r.offset, r.message in keys) for r in msgs.collect()}
        assert rows == want and got.count() == msgs.count()


def test_every_frequent_key_is_found(spark):
    msgs = _messages(spark)
    hot = frequent_keys(msgs, F.col("message"), rows_per_task=10).collect()
    counts = [r["count"] for r in msgs.groupBy("message").count().collect()]
    assert sorted(r._ns for r in hot) == sorted(-(-n // 10) for n in counts if n > 10)
    assert max(r._ns for r in hot) > 100 and len(hot) <= msgs.count() / 10


def test_twelve_thousand_frequent_keys_are_all_spread(spark):
    rows = spark.range(36_000).select((F.col("id") % 12_000).cast("string").alias("message"))
    hot = frequent_keys(rows, F.col("message"), rows_per_task=2)
    assert hot.where("_ns = 2").count() == 12_000


def test_salted_join_spreads_a_hot_key(spark):
    # Force a shuffle join whose partitions stay as planned, to see the spread.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        msgs = _messages(spark)
        right = spark.createDataFrame([("hot", 1), ("k5", 2)], "k string, v int")
        out = salted_join(msgs, right, F.col("message"), F.col("k"), "inner",
                          ["topic", "partition", "offset"], rows_per_task=100)
        per_task = out.where(F.col("message") == "hot").groupBy(F.spark_partition_id()).count()
        assert per_task.count() > 1
        brute = msgs.join(right, msgs.message == right.k, "inner")
        assert sorted(out.collect()) == sorted(brute.collect())
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_dense_index_is_gap_free_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(5), o) for o in rnd.sample(range(100000), 4000)]
    df = spark.createDataFrame(rows, "partition int, offset bigint")
    got = sorted((r.partition, r.offset, r.id) for r in dense_index(df, ["partition", "offset"], ranges=7).collect())
    assert [r[2] for r in got] == list(range(len(rows)))
    copies = df.unionByName(df.limit(300))
    deduped = sorted((r.partition, r.offset, r.id) for r in
                     dense_index(copies, ["partition", "offset"], ranges=6, distinct=True).collect())
    assert deduped == got
    grouped = dense_index(df, ["offset"], "seq", group=["partition"], ranges=5).collect()
    for p in range(5):
        seq = sorted((r.offset, r.seq) for r in grouped if r.partition == p)
        assert [s for _, s in seq] == list(range(len(seq)))


def _ts(h):
    return dt.datetime(2026, 5, 4) + dt.timedelta(hours=h)


@pytest.mark.parametrize("shuffled", [False, True])
def test_as_of_lookup_equals_brute_force(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    snapshot = spark.createDataFrame(
        [("a", _ts(-100), ["x"]), ("b", None, None), ("c", _ts(-5), [])],
        "message string, added_at timestamp, tags array<string>")
    # Made-up change log: lower-case ops, an invalid op, a null key, a copy,
    # a tie on applied_at and an id that is out of time order.
    changes = [
        (1, _ts(1), "DELETE", "a", None), (2, _ts(3), "insert", "a", ["y"]),
        (3, _ts(2), "INSERT", "d", ["z"]), (4, _ts(2), "DELETE", "d", None),
        (5, _ts(4), "MERGE", "b", None), (6, _ts(5), "DELETE", None, None),
        (7, _ts(6), "delete", "b", None), (7, _ts(6), "delete", "b", None),
        (9, _ts(0.5), "INSERT", "e", None),
    ]
    m = spark.createDataFrame(changes, "mutation_id bigint, applied_at timestamp, op string, "
                                       "message string, tags array<string>")

    def present(k, t):
        valid = [c for c in changes if c[3] == k and c[2].upper() in ("INSERT", "DELETE")
                 and c[1] <= t]
        if valid:
            return max(valid, key=lambda c: (c[1], c[0]))[2].upper() == "INSERT"
        return k in {"a", "b", "c"}

    probes = [(i, k, _ts(h)) for i, (k, h) in enumerate(
        (k, h) for k in "abcdexy" for h in (-1, 0.5, 1, 2, 2.5, 3, 4, 6, 7))]
    df = spark.createDataFrame(probes + [(999, None, _ts(1))],
                               "offset bigint, message string, timestamp timestamp")
    for salt_by in (None, ["offset"]):
        got = mark_present_at(df, "message", "timestamp", presence_intervals(snapshot, m),
                              salt_by=salt_by, rows_per_task=3)
        rows = {(r.offset, r.found) for r in got.collect()}
        assert rows == {(i, present(k, t)) for i, k, t in probes} | {(999, False)}
    at = {r.message: r for r in state_at(snapshot, m, _ts(2.5)).collect()}
    assert set(at) == {"c", "e", "b"} and at["e"].tags is None and at["e"].added_at == _ts(0.5)


def test_upsert_replaces_rows_by_key(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    new = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    got = sorted(tuple(r) for r in stores.upsert(cur, new, "k").collect())
    assert got == [("a", 1), ("b", 20), ("c", 30)]


def test_versioned_table_write_and_read(spark, tmp_path):
    d = str(tmp_path / "t")
    assert stores.read_latest(spark, d, "k string").count() == 0
    stores.write_version(spark.createDataFrame([("a",)], "k string"), d, key="k")
    stores.write_version(spark.createDataFrame([("b",), ("c",)], "k string"), d, key="k")
    assert stores.list_versions(spark, d) == [0, 1]
    assert sorted(r.k for r in stores.read_latest(spark, d, "k string").collect()) == ["b", "c"]


@pytest.mark.parametrize("method", ["join", "window", "auto"])
def test_with_neighbour_equals_lead_and_lag(spark, method):
    from relaymark.operators.numbering import with_neighbour

    rnd = random.Random(11)
    # One group holds most rows, as a busy key would.
    rows = [("big" if rnd.random() < 0.7 else f"g{rnd.randrange(4)}", t, rnd.randrange(100))
            for t in rnd.sample(range(10000), 600)]
    df = spark.createDataFrame(rows, "g string, t bigint, v int")
    nxt = {(r.g, r.t): r.next_v for r in
           with_neighbour(df, ["t"], ["g"], ["v"], 1, method=method).collect()}
    prv = {(r.g, r.t): r.prev_v for r in
           with_neighbour(df, ["t"], ["g"], ["v"], -1, prefix="prev_", method=method).collect()}
    for g in {r[0] for r in rows}:
        seq = sorted((t, v) for gg, t, v in rows if gg == g)
        for i, (t, _) in enumerate(seq):
            assert nxt[(g, t)] == (seq[i + 1][1] if i + 1 < len(seq) else None)
            assert prv[(g, t)] == (seq[i - 1][1] if i > 0 else None)


def test_utc_hour_ignores_session_zone(spark):
    from relaymark.functions.codec import utc_hour

    df = spark.createDataFrame([(dt.datetime(2026, 5, 4, 10, 59, 59),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_seconds(utc_hour("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = int(dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc).timestamp())
    assert got == want


def test_wide_rows_keep_tags_with_null_elements(spark):
    from relaymark.plans.tables import wide_rows_from_keyed

    # Made-up keys: a null element, an empty list, null tags and a frozen key.
    keyed = spark.createDataFrame(
        [("a", None, ["x", None]), ("b", None, []), ("c", None, None), ("d", None, ["frozen"])],
        stores.KEYED_SCHEMA)
    got = sorted((bytes(r.row_key), bytes(r.dkkey)) for r in wide_rows_from_keyed(keyed).collect())
    assert got == [(b"a", b"0"), (b"b", b"1"), (b"c", b"2")]


def test_fetch_rows_pushes_few_keys_into_the_scan(spark, tmp_path):
    from relaymark.operators.lookup import fetch_rows

    path = str(tmp_path / "t")
    # Made-up table rows with a binary key.
    spark.createDataFrame([(f"k{i}".encode(), i) for i in range(500)], "row_key binary, v int") \
        .write.parquet(path)
    table = spark.read.parquet(path)
    probe = spark.createDataFrame([(b"k1",), (b"k1",), (b"k7",), (None,), (b"zz",)], "k binary")
    few = fetch_rows(table, "row_key", probe, "k", max_literal_keys=10)
    many = fetch_rows(table, "row_key", probe, "k", max_literal_keys=2)
    want = [(b"k1", 1), (b"k7", 7)]
    assert sorted((bytes(r.row_key), r.v) for r in few.collect()) == want
    assert sorted((bytes(r.row_key), r.v) for r in many.collect()) == want
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "In(row_key" in plan or "row_key IN" in plan
