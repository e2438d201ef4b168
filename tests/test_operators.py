"""Operators against brute-force loops and the worked examples, on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from keyflow.operators.aggregates import latest_by_key, ordered_concat
from keyflow.operators.fold import chunked_fold, ordered_fold
from keyflow.operators.history import state_periods, with_last_event
from keyflow.operators.joins import eager_join_parts, interval_join
from keyflow.operators.running import quantile_buckets, range_buckets, running_aggregate, time_bucket
from keyflow.operators.transforms import branch_first_match, flat_map_records, merge_streams
from keyflow.operators.windows import flag_late
from keyflow.plans.monitoring import unread_records

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
ENVELOPE = "key string, value string, topic string, partition int, offset long, ts timestamp"


def at(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def records(spark, rows, topic="t"):
    """rows: (key, value, seconds) in arrival order; offsets follow the order."""
    data = [(k, v, topic, 0, i, at(s)) for i, (k, v, s) in enumerate(rows)]
    return spark.createDataFrame(data, ENVELOPE)


def test_running_aggregate_matches_loop(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), rnd.randint(-5, 9), rnd.randint(0, 50_000), p, o)
            for o in range(400) for p in [rnd.randint(0, 2)]]
    df = spark.createDataFrame([(k, q, at(s), p, o) for k, q, s, p, o in rows],
                               "key string, q int, ts timestamp, partition int, offset long")
    out = running_aggregate(df, ["key"], ["ts", "partition", "offset"], time_bucket("ts", 3600),
                            {"total": ("sum", F.col("q").cast("long")), "top": ("max", F.col("q"))})
    got = {(r["partition"], r["offset"]): (r["total"], r["top"]) for r in out.collect()}
    expect = {}
    for key in "abc":
        mine = sorted((s, p, o, q) for k, q, s, p, o in rows if k == key)
        total, top = 0, None
        for s, p, o, q in mine:
            total += q
            top = q if top is None else max(top, q)
            expect[(p, o)] = (total, top)
    assert got == expect


def test_running_max_strictly_before_with_quantile_chunks(spark):
    rnd = random.Random(3)
    rows = [(p, o, rnd.randint(0, 1000)) for p in range(2) for o in rnd.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "partition int, offset long, v int")
    chunked = quantile_buckets(df, ["partition"], "offset", buckets=8)
    out = running_aggregate(chunked, ["partition"], ["offset"], "_chunk", {"before": ("max", F.col("v"))},
                            inclusive=False)
    got = {(r["partition"], r["offset"]): r["before"] for r in out.collect()}
    for p in range(2):
        best = None
        for _, o, v in sorted(x for x in rows if x[0] == p):
            assert got[(p, o)] == best
            best = v if best is None else max(best, v)


def test_latest_by_key_applies_deletes_after_ordering(spark):
    df = records(spark, [("k", "1", 0), ("k", None, 1), ("j", None, 0), ("j", "2", 5), ("m", "1", 0), ("m", None, 9)])
    out = latest_by_key(df, "key", ["ts", "partition", "offset"], ["value"], tombstone="value")
    assert sorted((r["key"], r["value"]) for r in out.collect()) == [("j", "2")]


def test_ordered_concat_in_time_order(spark):
    df = records(spark, [("c", "world", 9), ("c", "hello", 2), ("a", "x", 1)])
    out = ordered_concat(df, ["key"], ["ts", "partition", "offset"], "value", chunk=time_bucket("ts", 5))
    assert dict((r[0], r[1]) for r in out.collect()) == {"c": "hello world", "a": "x"}


def test_interval_join_boundaries_eager_and_final(spark):
    left = records(spark, [("a", "a", 0), ("b", "foo", 1), ("c", "x", 20), ("d", "p", 30)], "L")
    right = records(spark, [("a", "a", 10), ("b", "bar", 11), ("c", "y", 320), ("d", "q", 331)], "R")

    def pairs(df):
        return sorted(((r["key"], r["l_value"], r["r_value"]) for r in df.collect()), key=str)
    inner = [("a", "a", "a"), ("b", "foo", "bar"), ("c", "x", "y")]
    assert pairs(interval_join(left, right, 300, "inner")) == sorted(inner, key=str)
    eager = pairs(interval_join(left, right, 300, "outer", emit="eager"))
    assert eager == sorted(inner + [("a", "a", None), ("b", "foo", None), ("c", "x", None),
                                    ("d", "p", None), ("d", None, "q")], key=str)
    final = pairs(interval_join(left, right, 300, "outer", emit="final"))
    assert final == sorted(inner + [("d", "p", None), ("d", None, "q")], key=str)
    left_eager = pairs(interval_join(left, right, 300, "left", emit="eager"))
    assert ("d", None, "q") not in left_eager and ("d", "p", None) in left_eager


def test_eager_join_matches_arrival_loop(spark):
    rnd = random.Random(11)
    left = [(rnd.choice("xy"), f"l{i}", rnd.randint(0, 2000)) for i in range(60)]
    right = [(rnd.choice("xy"), f"r{i}", rnd.randint(0, 2000)) for i in range(60)]
    ldf, rdf = records(spark, left, "L"), records(spark, right, "R")
    pairs, la, ra = eager_join_parts(ldf, rdf, 120)
    got_l = sorted(r["l_value"] for r in la.collect())
    got_r = sorted(r["r_value"] for r in ra.collect())
    # Arrival order: time, then left before right, then offset.
    events = sorted([(s, 0, i, k, v) for i, (k, v, s) in enumerate(left)]
                    + [(s, 1, i, k, v) for i, (k, v, s) in enumerate(right)])
    seen, exp_l, exp_r = [], [], []
    for s, side, _, k, v in events:
        partners = [x for x in seen if x[1] != side and x[3] == k and abs(x[0] - s) <= 120]
        if not partners:
            (exp_l if side == 0 else exp_r).append(v)
        seen.append((s, side, None, k, v))
    assert got_l == sorted(exp_l) and got_r == sorted(exp_r)
    n_pairs = sum(1 for a in left for b in right if a[0] == b[0] and abs(a[2] - b[2]) <= 120)
    assert pairs.count() == n_pairs


def test_late_records_follow_partition_stream_time(spark):
    df = records(spark, [("k", "v", s) for s in (0, 86399, 1, 86400, 2)])
    out = flag_late(df, 10, 86400)
    assert [r["offset"] for r in out.filter("late").collect()] == [4]


def test_branch_and_flat_map(spark):
    df = records(spark, [("akey", "avalue", 0), ("akey", "bvalue", 1), ("bkey", "bvalue", 2), (None, "x", 3)])
    a, rest = branch_first_match(df, [F.col("key").startswith("a"), F.lit(True)])
    assert a.count() == 2 and rest.count() == 2
    kept = a.filter(F.col("value").startswith("a"))
    flat = flat_map_records(kept, [(F.upper("key"), F.upper("value")), (F.upper("key"), F.lower("value"))])
    merged = merge_streams(flat.drop("seq"), rest)
    assert sorted((r["key"], r["value"]) for r in merged.collect() if r["key"]) == [
        ("AKEY", "AVALUE"), ("AKEY", "avalue"), ("bkey", "bvalue")]


def test_ordered_fold_matches_loop(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("pq"), str(rnd.randint(-9, 9)), rnd.randint(0, 999)) for _ in range(300)]
    df = records(spark, rows).withColumn("q", F.col("value").cast("int"))
    out = ordered_fold(df, ["key"], ["ts", "partition", "offset"], "q",
                       lambda acc, q: max(acc + int(q), 0), "long", seed=0)
    got = {r["key"]: (r["records"], r["result"]) for r in out.collect()}
    for k in "pq":
        stock, n = 0, 0
        for _, q, _ in sorted((s, int(v), i) for i, (kk, v, s) in enumerate(rows) if kk == k):
            stock, n = max(stock + q, 0), n + 1
        assert got[k] == (n, stock)


def test_chunked_fold_shares_a_hot_key(spark):
    rnd = random.Random(6)
    rows = [("p" if rnd.random() < 0.9 else "q", str(rnd.randint(-9, 9)), rnd.randint(0, 9999)) for _ in range(500)]
    df = range_buckets(records(spark, rows), ["key"], F.unix_micros("ts"), target_rows=40)
    assert df.filter("key = 'p'").select("_chunk").distinct().count() > 8
    join = lambda a, b: a + " " + b
    out = chunked_fold(df, ["key"], ["ts", "partition", "offset"], "_chunk", "value", join, join, "string")
    got = {r["key"]: (r["records"], r["result"]) for r in out.collect()}
    for k in "pq":
        values = [v for _, _, v in sorted((s, i, v) for i, (key, v, s) in enumerate(rows) if key == k)]
        assert got[k] == (len(values), " ".join(values))


def _events(spark, seed, n=300):
    """Made-up events with many ties in time; a null state deletes."""
    rnd = random.Random(seed)
    rows = [(rnd.choice("aaab"), rnd.randint(0, 150), i, rnd.choice([None, "x", "x", "y"])) for i in range(n)]
    df = spark.createDataFrame([(k, at(s), i, v) for k, s, i, v in rows] + [(None, at(0), n, "x")], "key string, ts timestamp, offset long, v string")
    return rows, df.select("key", "ts", "offset", F.when(F.col("v").isNotNull(), F.struct("v")).alias("state"))


def test_last_event_matches_loop(spark):
    events, df = _events(spark, 3)
    rnd = random.Random(4)
    asked = [(i, rnd.choice(["a", "b", "c", None]), rnd.randint(-5, 160)) for i in range(200)]
    rows = spark.createDataFrame([(i, k, at(s)) for i, k, s in asked], "id int, key string, ts timestamp")
    got = {r["id"]: r["state"] and r["state"]["v"] for r in with_last_event(rows, df, "key", "ts", ["offset"], "state", chunk_rows=20).collect()}
    assert len(got) == len(asked)
    for i, key, s in asked:
        before = [(t, o, v) for k, t, o, v in events if k == key and t <= s]
        assert got[i] == (max(before)[2] if before else None)


def test_state_periods_match_loop(spark):
    events, df = _events(spark, 8)
    got = sorted((r["key"], r["valid_from"], r["valid_to"], r["state"]["v"]) for r in state_periods(df, "key", "ts", ["offset"], "state", chunk_rows=20)
                 .withColumns({c: F.unix_seconds(c) for c in ("valid_from", "valid_to")}).collect())
    expected = []
    for key in "ab":
        last = {t: v for _, t, v in sorted((o, t, v) for k, t, o, v in events if k == key)}
        state, since = None, None
        for t, v in [*sorted(last.items()), (None, "the end")]:
            if v != state:
                if state is not None:
                    expected.append((key, since, t, state))
                state, since = v, t
    assert got == expected


def test_range_buckets_scale_with_rows_and_keep_running_sums_exact(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("ab"), rnd.randint(1, 5), rnd.randint(0, 100_000), o) for o in range(500)]
    df = spark.createDataFrame([(k, q, at(s), 0, o) for k, q, s, o in rows],
                               "key string, q int, ts timestamp, partition int, offset long")
    chunked = range_buckets(df, ["key"], F.unix_micros("ts"), target_rows=40)
    n_chunks = {r[0]: r[1] for r in chunked.groupBy("key").agg(F.countDistinct("_chunk")).collect()}
    assert all(n > 3 for n in n_chunks.values())
    out = running_aggregate(chunked, ["key"], ["ts", "partition", "offset"], "_chunk",
                            {"total": ("sum", F.col("q").cast("long"))})
    got = {r["offset"]: r["total"] for r in out.collect()}
    for key in "ab":
        total = 0
        for s, o, q in sorted((s, o, q) for k, q, s, o in rows if k == key):
            total += q
            assert got[o] == total


def test_stream_time_with_small_chunks(spark):
    df = records(spark, [("k", "v", s) for s in (0, 86399, 1, 86400, 2, 5, 86500, 3)])
    out = flag_late(df, 10, 86400, chunk_rows=2)
    assert [r["offset"] for r in out.filter("late").orderBy("offset").collect()] == [4, 5, 7]


def test_tasks_of_a_running_sum_are_not_merged(spark):
    """Sorted rows take far more memory than their compressed shuffle, by whose size tasks are merged."""
    log = spark.range(20_000).selectExpr("id % 50 AS key", "id AS ts", "1L AS v")
    chunked = range_buckets(log, ["key"], "ts", target_rows=100)
    out = running_aggregate(chunked, ["key"], ["ts"], "_chunk", {"n": ("sum", F.col("v"))}, distinct_on=["ts"])
    tasks = out.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(r["count"] for r in tasks) == 20_000 and out.agg(F.max("n")).first()[0] == 400


def test_unread_records_of_a_log_with_copies_and_wide_gaps(spark):
    """Offsets may lie billions apart; copies count once, also at the position itself."""
    offsets = [i * 10**10 for i in range(1, 101)]
    log = spark.createDataFrame([("t", 0, o) for o in offsets + offsets[::3]], "topic string, partition int, offset long")
    starts = spark.createDataFrame([("t", 0, -1), ("t", 0, 4 * 10**10), ("t", 0, 10**15), ("u", 0, 5)], "topic string, partition int, start long")
    unread = {(r.topic, r.start): r.unread for r in unread_records(log, starts).collect()}
    assert unread.items() >= {("t", -1): 100, ("t", 4 * 10**10): 97, ("t", 10**15): 0, ("u", 5): 0}.items()


def test_running_totals_shuffle_each_row_once(spark, capsys):
    rows = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, None, "y"), ("a", 12, 7, "z"), ("b", 3, 1, None)], "key string, at int, v int, note string")
    out = running_aggregate(rows, ["key"], ["at"], F.floor(F.col("at") / 10), {"total": ("sum", F.col("v"))})
    out.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 1
    assert sorted((r["key"], r["at"], r["note"], r["total"]) for r in out.collect()) == [
        ("a", 1, "x", 5), ("a", 2, "y", 5), ("a", 12, "z", 12), ("b", 3, None, 1)]
