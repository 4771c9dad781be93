"""The history of the primary-key table, and lookups that rest on it."""

import datetime as dt
import random

import pytest

from relaymark.operators import history
from relaymark.operators.asof import MUTATION_SCHEMA, mark_present_at, presence_intervals
from relaymark.operators.numbering import index_within
from relaymark.plans import common, reference_sql as R, tables
from relaymark.sources import stores
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_root

T0 = dt.datetime(2026, 5, 4)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("shuffled", [False, True])
def test_history_matches_reference_sql(spark, request, scale, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    root = f"{data_root()}/{scale}"
    got, want = spark_rows(tables.key_history(spark, root)), duck_rows(root, R.KEY_VERSIONS_SQL)
    assert got == want, diff(got, want)


def test_history_can_be_extended_without_the_old_log(spark, sf001):
    log = common.mutations(spark, sf001)
    whole = history.key_history(common.keyed(spark, sf001), log)
    early = history.key_history(common.keyed(spark, sf001), log.where("applied_at < '2026-05-07'"))
    later = history.recorded_changes(early).unionByName(log.where("applied_at >= '2026-05-07'"))
    assert spark_rows(history.key_history(history.first_table(early), later)) == spark_rows(whole)


def random_log(rng, n_keys: int, n: int):
    rows = [(i, at(rng.randint(0, 400) / 4), rng.choice(["INSERT", "delete"]), "busy" if rng.random() < 0.7 else f"k{rng.randrange(n_keys)}", None) for i in range(n)]
    return rows


@pytest.mark.parametrize("per_bucket", [4, 1000])
@pytest.mark.parametrize("shuffled", [False, True])
def test_lookups_by_time_equal_brute_force(spark, request, per_bucket, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    rng = random.Random(5)
    log, held = random_log(rng, 4, 300), {"k0", "k1"}
    msgs = [(i, rng.choice(["busy", "busy", "k0", "k1", "k2", "never", None]), at(rng.randint(-20, 480) / 4)) for i in range(400)]
    snapshot = spark.createDataFrame([(k, None, None) for k in sorted(held)], stores.KEYED_SCHEMA)
    changes, df = spark.createDataFrame(log, MUTATION_SCHEMA), spark.createDataFrame(msgs, "id long, message string, timestamp timestamp")

    def present(key, t):
        past = [(x[1], x[0], x[2]) for x in log if x[3] == key and x[1] <= t]
        return max(past)[2] == "INSERT" if past else key in held

    want = {}
    for i, key, t in msgs:
        later = sorted({x[1] for x in log if x[3] == key and x[1] > t})
        want[i] = (present(key, t), None if present(key, t) else next((x for x in later if present(key, x)), None))
    ranges = presence_intervals(snapshot, changes)
    got = mark_present_at(df, "message", "timestamp", ranges, salt_by=["id"], rows_per_task=50, per_bucket=per_bucket)
    assert {r.id: r.found for r in got.collect()} == {i: x[0] for i, x in want.items()}
    got = history.mark_next_presence(df, "message", "timestamp", history.key_history(snapshot, changes), salt_by=["id"], per_bucket=per_bucket)
    assert {r.id: (r.found, r.matched_at) for r in got.collect()} == want


@pytest.mark.parametrize("method", ["join", "window"])
def test_index_within_groups(spark, method):
    df = spark.createDataFrame([(g, x) for g in ("a", "b", "c") for x in range({"a": 100, "b": 1, "c": 7}[g])], "g string, x int").repartition(5)
    assert all(r.seq == r.x for r in index_within(df, ["x"], "g", method=method).collect())


def test_merged_table_still_tells_what_it_held_before(spark, tmp_path):
    """A key inserted at minute 5 does not match a message of minute 1, also once the merged table is published."""
    spark.createDataFrame([("old", None, None)], stores.KEYED_SCHEMA).write.parquet(f"{tmp_path}/lookup_keys.parquet")
    log = [(1, at(5), "INSERT", "new", None), (2, at(6), "DELETE", "old", None)]
    spark.createDataFrame(log, MUTATION_SCHEMA).write.parquet(f"{tmp_path}/lookup_mutations.parquet")
    merged = f"{tmp_path}/merged"
    tables.keyed_table_merge_to(spark, str(tmp_path), merged, f"{tmp_path}/q0")
    assert [r.message for r in stores.read_keyed(spark, merged).collect()] == ["new"]
    df = spark.createDataFrame([("new", at(1)), ("new", at(7)), ("old", at(1)), ("old", at(7)), ("late", at(9))], "message string, timestamp timestamp")

    def found():
        known = history.table_and_changes(spark, merged, common.mutations(spark, str(tmp_path)))
        return [r.found for r in mark_present_at(df, "message", "timestamp", presence_intervals(*known)).orderBy("message", "timestamp").collect()]

    assert found() == [False, False, True, True, False]
    spark.createDataFrame([(3, at(8), "INSERT", "late", None)], MUTATION_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/lookup_mutations.parquet")
    assert found() == [True, False, True, True, False]  # the old changes are gone from the log, not from the history
    tables.keyed_table_merge_to(spark, str(tmp_path), merged, f"{tmp_path}/q1")
    assert found() == [True, False, True, True, False]
    assert sorted(r.message for r in stores.read_keyed(spark, merged).collect()) == ["late", "new"]
