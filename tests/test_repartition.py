"""Moving a topic and its consumers to more partitions, against plain Python over the same rows."""

from collections import defaultdict

from relaymark.functions.partitioner import murmur2
from relaymark.operators.running import pieces_between, running_extreme
from relaymark.plans import common, repartition, streams


def test_producer_partitions():
    keys = [b"heartbeat", b"acct-1", b""]
    assert [int(h & 0x7FFFFFFF) % 24 for h in murmur2(keys)] == [11, 14, 9]
    assert len(murmur2([])) == 0
    longer = [b"x" * n for n in range(40)]
    assert [int(h) for h in murmur2(longer)] == [int(murmur2([k])[0]) for k in longer]


def expected_offsets(rows):
    """(old partition, old offset) -> (new partition, new offset)."""
    latest, queue = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        latest[r.partition] = max(latest.get(r.partition, r.timestamp), r.timestamp)
        queue[r.new_partition].append((latest[r.partition], r.partition, r.offset))
    return {(p, o): (new, i) for new, q in queue.items() for i, (_, p, o) in enumerate(sorted(q))}


def test_topic_and_positions(spark, odd, tmp_path):
    copy = str(tmp_path / "copy")
    rows = repartition.topic_repartition(spark, odd, folder=copy).collect()
    source = {(r.partition, r.offset): r for r in common.log(spark, odd, "input").collect()}
    moved = expected_offsets(rows)
    assert len(rows) == len(source) == len(moved)
    for r in rows:
        old = source[r.partition, r.offset]
        assert (r.value, r.timestamp, r.headers) == (old.value, old.timestamp, old.headers)
        assert (r.new_partition, r.new_offset) == moved[r.partition, r.offset]
    assert len({(r.value, r.new_partition) for r in rows}) == len({r.value for r in rows})
    assert streams.topic_scan(spark, copy).count() == len(rows)  # the topic jobs read the copy

    ends = defaultdict(int)
    for p, o in source:
        ends[p] = max(ends[p], o + 1)
    groups = {g.consumer_id: g for g in common.groups(spark, odd).collect()}
    commits = common.commits(spark, odd).where("topic = 'input'").collect()
    consumers = {c for c, g in groups.items() if g.topic == "input"} | {c.consumer_id for c in commits if c.consumer_id not in groups}
    want = {}
    for c in consumers:
        at = {p: 0 if c in groups and groups[c].start_from == "earliest" else end for p, end in ends.items()}
        for x in sorted((x for x in commits if x.consumer_id == c), key=lambda x: (x.committed_at, x.next_offset)):
            at[x.partition] = x.next_offset
        for new in range(24):
            here = [(n, o < at[p]) for (p, o), (q, n) in moved.items() if q == new]
            start = min((n for n, read in here if not read), default=len(here))
            want[c, new] = (start, sum(read and n >= start for n, read in here))
    got = repartition.repartition_positions(spark, odd, folder=copy)
    assert {(r.consumer_id, r.new_partition): (r.next_offset, r.reread) for r in got.collect()} == want
    assert common.commits(spark, copy).count() == len(want)


def test_running_extremes_across_blocks(spark):
    rows = [("a", i, (i * 37) % 101 if i % 5 else None) for i in range(60)] + [("b", 3, None)]
    df = spark.createDataFrame(rows, "g string, at long, v long")
    for largest, pick in ((True, max), (False, min)):
        got = {(r.g, r.at): r.x for r in running_extreme(df, ["g"], "at", "v", "x", largest, block=7).collect()}
        assert got == {(g, at): pick((v for h, a, v in rows if h == g and a <= at and v is not None), default=None) for g, at, _ in rows}
    cuts = spark.createDataFrame([("a", 10), ("a", 33), ("a", 33)], "g string, at long")
    found = {(r.g, r.at): r.c for r in pieces_between(df, ["g"], "at", cuts, "c", block=7).collect()}
    assert found == {(g, at): max([c for c in (10, 33) if g == "a" and c <= at], default=-1) for g, at, _ in rows}
