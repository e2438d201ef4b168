"""Streaming jobs stopped and restarted between landed files (made-up records)."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from keyflow.functions.avro import encode_body, frame, parse_record_schema
from keyflow.plans.avro_records import Registry
from keyflow.streaming import jobs
from keyflow.streaming.chunks import KeyedChunksStep, read_changelog, read_sum, read_text
from keyflow.streaming.io import DELETED, UpsertSink, log_stream, read_upserts
from keyflow.streaming.rollout import WaitingFramesStep

SCHEMA = "topic string, partition int, offset long, ts timestamp, key string, value string"
BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def land(spark, folder, rows):
    data = [("inventory_purchases", p, o, BASE + dt.timedelta(seconds=s), k, v) for p, o, s, k, v in rows]
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_totals_and_changelog_survive_restart(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path)
    first = [(0, 1, 10, "apples", "1"), (0, 2, 20, "apples", "3"), (1, 1, 15, "pears", "x")]
    # A copy of offset 2 and a record timed before earlier ones arrive after the restart.
    second = [(0, 2, 20, "apples", "3"), (1, 2, 5, "apples", "5"), (0, 3, 30, "pears", "+7")]
    schema = spark.createDataFrame([], SCHEMA).schema

    def stream():
        return log_stream(spark, src, schema, 1)
    for batch in (first, second):
        land(spark, src, batch)
        run(jobs.start_inventory_totals(stream(), f"{root}/ck1", f"{root}/totals"))
        run(jobs.start_inventory_changelog(stream(), f"{root}/ck2", f"{root}/state", f"{root}/log"))
    totals = dict(tuple(r) for r in read_upserts(spark, f"{root}/totals", ["product"]).collect())
    assert totals == {"apples": 9, "pears": 7}
    log = read_changelog(spark, f"{root}/log", ["quantity"])
    got = {(r["partition"], r["offset"]): r["total_quantity"] for r in log.collect()}
    # apples in time order: (1,2)@5 -> 5, (0,1)@10 -> 6, (0,2)@20 -> 9
    assert got == {(1, 2): 5, (0, 1): 6, (0, 2): 9, (1, 1): 0, (0, 3): 7}
    assert log.filter(F.col("key") == "apples").count() == 3


def test_continuous_select_and_derived_stream(spark, tmp_path):
    schema = "topic string, partition int, offset long, ts timestamp, rowkey string, value string"
    rows = [("ksql-test", 0, 1, BASE, "5", "5,sarah,2"), ("ksql-test", 0, 2, BASE, "7", "7,andy"),
            ("member_signups", 0, 3, BASE, "m1", "Ann,Lee,TRUE"), ("member_signups", 0, 4, BASE, "m2", "Bo,Li,no")]
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    stream = log_stream(spark, src, spark.createDataFrame([], schema).schema)
    run(jobs.start_continuous_select(stream, str(tmp_path / "ck1"), str(tmp_path / "sel")))
    run(jobs.start_email_signups(stream, str(tmp_path / "ck2"), str(tmp_path / "mail")))
    sel = spark.read.parquet(str(tmp_path / "sel")).collect()
    assert [(r["employee_id"], r["name"], r["vacation_days"]) for r in sel] == [(5, "sarah", 2)]
    mail = spark.read.parquet(str(tmp_path / "mail")).collect()
    assert [(r["rowkey"], r["firstname"]) for r in mail] == [("m1", "Ann")]


def test_replayed_batches_give_the_same_output(spark, tmp_path):
    """A micro-batch run twice (as after a crash before its commit) changes nothing."""
    schema = spark.createDataFrame([], SCHEMA).schema
    b0 = spark.createDataFrame([("inventory_purchases", 0, 1, BASE, "apples", "2"),
                                ("inventory_purchases", 1, 1, BASE + dt.timedelta(seconds=9), "apples", "3")], schema)
    b1 = spark.createDataFrame([("inventory_purchases", 1, 2, BASE + dt.timedelta(seconds=5), "apples", "4")], schema)
    prepare = lambda batch: batch.select("topic", "partition", "offset", "ts", "key", F.col("value").cast("int").alias("quantity"))
    out, step = str(tmp_path / "out"), KeyedChunksStep(str(tmp_path / "state"), str(tmp_path / "out"), prepare, ["quantity"], updates=True)
    read = lambda: {(r.partition, r.offset): r.total_quantity for r in read_changelog(spark, out, ["quantity"]).collect()}
    step(b0, 0)
    step(b1, 1)
    first = read()
    step(b1, 1)
    assert first == read() == {(0, 1): 2, (1, 2): 6, (1, 1): 9}


def test_changelog_prepares_each_record_once(spark, tmp_path):
    """The second batch has a late record, and one with a known place but another value, which does not count."""
    prepared = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def quantity(value):
        prepared.add(1)
        return int(value)

    prepare = lambda batch: batch.select("topic", "partition", "offset", "ts", "key", quantity("value").alias("quantity")).distinct()
    step = KeyedChunksStep(str(tmp_path / "state"), str(tmp_path / "out"), prepare, ["quantity"], updates=True)
    row = lambda p, o, s, v: ("inventory_purchases", p, o, BASE + dt.timedelta(seconds=s), "apples", v)
    for i, rows in enumerate([[row(0, 1, 10, "1"), row(0, 2, 20, "2"), row(1, 7, 90_000, "3")], [row(0, 3, 5, "4"), row(0, 2, 20, "9")]]):
        step(spark.createDataFrame(rows, SCHEMA), i)
    log = read_changelog(spark, str(tmp_path / "out"), ["quantity"]).collect()
    assert {(r.partition, r.offset): r.total_quantity for r in log} == {(0, 3): 4, (0, 1): 5, (0, 2): 7, (1, 7): 10} and len(log) == 4
    assert dict(map(tuple, read_sum(spark, str(tmp_path / "out"), "quantity").collect())) == {"apples": 10}
    assert prepared.value == 5


def test_group_consumer_reads_a_first_batch_once(spark, tmp_path):
    """The second batch has a copy from the first, a record before all others, and one without key and value."""
    read, src, out = spark.sparkContext.accumulator(0), str(tmp_path / "src"), str(tmp_path / "out")

    @F.udf("string")
    def seen(value):
        read.add(1)
        return value

    first, counts = [(0, 5, 10, "a", "1"), (0, 6, 20, "a", "2"), (1, 9, 90_000, "b", "3")], []
    for rows in (first, [first[1], (0, 2, 20, "a", "4"), (1, 10, 15, None, None)]):
        land(spark, src, rows)
        stream = log_stream(spark, src, spark.createDataFrame([], SCHEMA).schema, 1).withColumn("value", seen("value"))
        run(jobs.start_group_consumer(stream, "g", str(tmp_path / "ck"), out))
        counts.append(read.value)
    got = spark.read.parquet(f"{out}/group_id=g").select("partition", "offset", "key", "value").collect()
    assert sorted(got, key=lambda r: r[:2]) == [(0, 2, "a", "4"), (0, 5, "a", "1"), (0, 6, "a", "2"), (1, 9, "b", "3"), (1, 10, None, None)]
    assert counts[0] == 3


def test_key_stats_follow_record_time(spark, tmp_path):
    """A late record, a copy that lands after a restart, an emoji and an empty value."""
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    schema = spark.createDataFrame([], SCHEMA).schema
    first = [(0, 1, 10, "a", "x y"), (0, 2, 7300, "a", "😀"), (1, 1, 5, "b", ""), (1, 2, 6, None, "n"), (1, 3, 6, "b", None)]
    for rows in (first, [(0, 3, 20, "a", "late"), first[1], (1, 4, 90_000, "a", "end")]):
        land(spark, src, rows)
        run(jobs.start_key_stats(log_stream(spark, src, schema, 1), str(tmp_path / "ck"), str(tmp_path / "state"), out,
                                 topic="inventory_purchases", updates=True))
    assert dict(map(tuple, read_sum(spark, out, "characters").collect())) == {"a": 12, "b": 0}
    assert dict(map(tuple, read_sum(spark, out, "record_count").collect())) == {"a": 4, "b": 1}
    assert dict(map(tuple, read_text(spark, out, "value").collect())) == {"a": "x y late 😀 end", "b": ""}
    log = read_changelog(spark, out, ["characters", "record_count"]).collect()
    assert {(r.partition, r.offset): (r.total_characters, r.total_record_count) for r in log} == {
        (0, 1): (3, 1), (0, 3): (7, 2), (0, 2): (9, 3), (1, 4): (12, 4), (1, 1): (0, 1)}


def test_stream_joins_set_late_records_aside(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    schema = spark.createDataFrame([], SCHEMA).schema

    def land_sides(rows):
        data = [(t, 0, o, BASE + dt.timedelta(seconds=s), "k", v) for t, o, s, v in rows]
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(src)
        run(jobs.start_stream_joins(log_stream(spark, src, schema, 1), str(tmp_path / "ck"), str(tmp_path / "state"), out, lateness_seconds=600,
                                    left_topic="l", right_topic="r"))

    land_sides([("l", 1, 0, "a"), ("r", 1, 100, "b"), ("l", 2, 1000, "c")])
    land_sides([("r", 2, 750, "d"), ("r", 3, 399, "e"), ("l", 1, 0, "a")])  # 250 s late, 601 s late, and a copy
    rows = spark.read.parquet(f"{out}/joined/*").select("out_topic", "value").collect()
    joined = {(r.out_topic.split("-")[0], r.value) for r in rows}
    assert len(rows) == len(joined) and joined == {
        ("inner", "left=a, right=b"), ("left", "left=a, right=b"), ("outer", "left=a, right=b"), ("left", "left=a, right=null"), ("outer", "left=a, right=null"),
        ("left", "left=c, right=null"), ("outer", "left=c, right=null"), ("inner", "left=c, right=d"), ("left", "left=c, right=d"), ("outer", "left=c, right=d"),
        ("outer", "left=null, right=d")}  # by record time, d comes before c
    # The copy's first record is forgotten by now, so the copy counts as late, too.
    assert sorted((r.side, r.offset) for r in spark.read.parquet(f"{out}/late/*").collect()) == [("l", 1), ("r", 3)]


def test_member_join_counts_records_that_are_too_late(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    schema = spark.createDataFrame([], SCHEMA.replace("key", "rowkey")).schema
    # Made-up members for the test.
    batches = [[("member_signups", 1, 700, "m1", "Ann,Lee"), ("member_contact", 1, 700, "m9", "x@example.org")],
               [("member_contact", 2, 690, "m1", "ann@example.org")], [("member_contact", 3, 400, "m1", "old@example.org")]]
    late = 0
    for batch in batches:
        rows = [(t, 0, o, BASE + dt.timedelta(days=d), k, v) for t, o, d, k, v in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        query = jobs.start_member_email_list(log_stream(spark, src, schema, 1), str(tmp_path / "ck"), out, lateness="100 days")
        run(query)
        late += jobs.late_records(query)
    assert [r.email for r in spark.read.parquet(out).collect()] == ["ann@example.org"]
    assert late == 1


def test_latest_by_key_stream_applies_deletes(spark, tmp_path):
    src = str(tmp_path / "src")
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, src, [(0, 1, 0, "k", "1"), (0, 2, 1, "j", "5"), (0, 3, 2, "m", "7")])
    run(jobs.start_latest_by_key(log_stream(spark, src, schema, 1), "key", "value",
                                 str(tmp_path / "ck"), str(tmp_path / "out")))
    land(spark, src, [(0, 4, 3, "k", None), (1, 1, 4, "j", "6"), (1, 2, 0, "m", None)])
    run(jobs.start_latest_by_key(log_stream(spark, src, schema, 1), "key", "value",
                                 str(tmp_path / "ck"), str(tmp_path / "out")))
    table = {r["key"]: r["value"] for r in read_upserts(spark, str(tmp_path / "out"), ["key"]).collect()}
    # k deleted last; j updated; m's null is older than its value, so m stays.
    assert table == {"j": "6", "m": "7"}


def test_snapshots_of_a_table(spark, tmp_path):
    """Old batches are not read again; a batch that is run twice, or a snapshot cut short, changes nothing."""
    path = str(tmp_path / "table")
    sink = UpsertSink(path, ["k"], snapshot_every=2)
    batches = [[("a", 1, False), ("b", 1, False)], [("b", 2, True), ("c", 2, False)], [("a", 3, False)], [("c", 4, True), ("d", 4, False)], [("b", 5, False)]]
    frames = [spark.createDataFrame(rows, f"k string, v int, {DELETED} boolean") for rows in batches]
    read = lambda: dict(tuple(r) for r in read_upserts(spark, path, ["k"]).collect())
    tables = [{"a": 1, "b": 1}, {"a": 1, "c": 2}, {"a": 3, "c": 2}, {"a": 3, "d": 4}, {"a": 3, "d": 4, "b": 5}]
    for i, table in enumerate(tables):
        sink(frames[i], i)
        assert read() == table
        UpsertSink(path, ["k"], snapshot_every=2)(frames[i], i)
        assert read() == table
    files = read_upserts(spark, path, ["k"]).inputFiles()
    assert any("_snapshots/table/v=3" in f for f in files)
    (tmp_path / "table/_snapshots/table/v=4").mkdir()  # without its success marker
    assert read() == tables[-1]


def test_a_copy_that_lands_days_later_counts_once(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    batches = [[(0, 1, 10, "apples", "5"), (0, 2, 11, "pears", "7")], [(0, 3, 12, "pears", "1")], [(0, 1, 10, "apples", "5"), (0, 4, 13, "pears", "2")]]
    seen = set()
    for day, batch in enumerate(batches):
        land(spark, src, batch)
        for f in set(glob.glob(f"{src}/part-*")) - seen:
            os.utime(f, (1_700_000_000 + day * 86_400 * 3,) * 2)
            seen.add(f)
        run(jobs.start_inventory_totals(log_stream(spark, src, schema, 1), f"{root}/ck1", f"{root}/totals"))
        run(jobs.start_group_consumer(log_stream(spark, src, schema, 1), "g", f"{root}/ck2", f"{root}/groups"))
    assert dict(tuple(r) for r in read_upserts(spark, f"{root}/totals", ["product"]).collect()) == {"apples": 5, "pears": 10}
    assert sorted(r.offset for r in spark.read.parquet(f"{root}/groups/group_id=g").collect()) == [1, 2, 3, 4]


def test_vacation_table_follows_record_time(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA.replace("key", "rowkey")).schema
    first = [(1, 10, "5", "5,sarah,2"), (2, 20, "7", "7,andy,1"), (3, 30, "7", None), (4, 31, "8", "8,bob")]
    # An older row of a deleted key and a copy change nothing; a malformed value does not replace a row.
    second = [(5, 5, "7", "7,andy,9"), (1, 10, "5", "5,sarah,2"), (6, 40, "5", "5,sarah,two"), (7, 41, "9", "9,,+4")]
    for batch in (first, second):
        rows = [("ksql-test", 0, o, BASE + dt.timedelta(seconds=t), k, v) for o, t, k, v in batch]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        run(jobs.start_vacation_latest(log_stream(spark, src, schema, 1), f"{root}/ck", f"{root}/out"))
    table = read_upserts(spark, f"{root}/out", ["rowkey"]).select("rowkey", "employee_id", "name", "vacation_days").collect()
    assert sorted(map(tuple, table)) == [("5", 5, "sarah", 2), ("9", 9, None, 4)]


def test_signup_lines_are_written_once(spark, tmp_path):
    """Made-up signups; the first run's progress is lost after its lines are stored."""
    src, ck, out = (str(tmp_path / n) for n in ("src", "ck", "out"))
    schema = spark.createDataFrame([], "topic string, partition int, offset long, ts timestamp, member_id int, name string").schema
    rows = [("member-signups", 0, 1, BASE, 12, "Lee, Ann"), ("member-signups", 1, 4, BASE, None, None)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    run(jobs.start_signup_record_log(log_stream(spark, src, schema), ck, out))
    for name in ("0", ".0.crc"):
        os.remove(f"{ck}/commits/{name}")
    for _ in range(2):
        run(jobs.start_signup_record_log(log_stream(spark, src, schema), ck, out))
    assert sorted(r.value for r in spark.read.text(out).collect()) == [
        "key=12, value=Lee, Ann, topic=member-signups, partition=0, offset=1",
        "key=null, value=null, topic=member-signups, partition=1, offset=4"]


def test_damaged_frames_do_not_end_the_stream(spark, tmp_path):
    src, ck, out = (str(tmp_path / n) for n in ("src", "ck", "out"))
    names = ["first_name", "last_name", "email", "twitter"]
    fields = parse_record_schema('{"type": "record", "name": "Person", "fields": [{"name": "id", "type": "int"}, '
                                 + ", ".join(f'{{"name": "{n}", "type": "string"}}' for n in names) + "]}")
    body = encode_body(fields, {"id": F.lit(7)} | {n: F.lit(n[:3]) for n in names})
    good = frame(2, body)
    frames = [good, F.lit(b"\x01\x00\x00\x00\x02"), F.lit(b"\x00\xff\xff\xff\xff\x02"), F.lit(b"\x00\x00\x00\x00\x02\x0e\xff\xff"), F.lit(None).cast("binary")]
    rows = spark.range(1).select(F.posexplode(F.array(*frames)).alias("offset", "value")).select(
        F.lit("employees").alias("topic"), F.lit(0).alias("partition"), F.col("offset").cast("long").alias("offset"),
        F.lit(BASE).alias("ts"), F.lit("7").alias("key"), "value")
    registry = Registry({2: ("employees-value", 1, fields)})
    for _ in range(2):
        rows.write.mode("append").parquet(src)
        run(jobs.start_person_ingest(log_stream(spark, src, rows.schema, 1), registry, ck, out))
    got = spark.read.parquet(out).select("offset", "status", "id", "email").collect()
    assert sorted(map(tuple, got)) == [(0, "ok", 7, "ema"), (1, "bad_magic", None, None), (2, "unknown_schema", None, None), (3, "bad_body", None, None)]


def test_frames_wait_for_their_schema(spark, tmp_path):
    first = parse_record_schema('{"type": "record", "name": "P", "fields": [{"name": "id", "type": "int"}]}')
    second = parse_record_schema('{"type": "record", "name": "P", "fields": [{"name": "id", "type": "int"}, {"name": "note", "type": "string", "default": ""}]}')
    old, new = encode_body(first, {"id": F.lit(1)}), encode_body(second, {"id": F.lit(2), "note": F.lit("hi")})
    frames = [frame(1, old), frame(2, new), frame(9, old), frame(1, new), F.lit(b"\x01"), F.lit(None).cast("binary")]
    known = {1: ("t-value", 1, first)}
    step = WaitingFramesStep(str(tmp_path / "state"), str(tmp_path / "out"), lambda batch: Registry(dict(known)), dt.timedelta(days=3))

    def batch(day, values):
        return spark.range(1).select(F.posexplode(F.array(*values)).alias("offset", "value")).select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), (F.col("offset") + 10 * day).cast("long").alias("offset"),
            F.lit(BASE + dt.timedelta(days=day)).alias("ts"), "value")

    read = lambda name, column: {r.offset: r[column] for r in read_upserts(spark, str(tmp_path / "out" / name), ["topic", "partition", "offset"]).collect()}
    step(batch(0, frames), 0)
    assert read("decoded", "record_json") == {0: '{"id":1}'} and read("rejects", "reason") == {3: "bad_body", 4: "bad_magic"}
    known[2] = ("t-value", 2, second)
    for _ in range(2):  # the second time as after a crash
        step(batch(0, frames[:2]), 1)
    assert read("decoded", "record_json") == {0: '{"id":1}', 1: '{"id":2,"note":"hi"}'}
    step(batch(4, frames[:1]), 2)
    assert read("rejects", "reason") == {2: "unknown_schema", 3: "bad_body", 4: "bad_magic"}
    assert read("decoded", "offset").keys() == {0, 1, 40}


def test_group_consumer_holds_no_record_ids_in_a_state_store(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path)
    land(spark, src, [(0, 1, 10, "apples", "5"), (0, 2, 11, "pears", "7"), (0, 1, 10, "apples", "5")])
    schema = spark.createDataFrame([], SCHEMA).schema
    run(jobs.start_group_consumer(log_stream(spark, src, schema, 1), "g", f"{root}/ck", f"{root}/groups"))
    assert sorted(r.offset for r in spark.read.parquet(f"{root}/groups/group_id=g").collect()) == [1, 2]
    assert not glob.glob(f"{root}/ck/state/*")


def test_product_totals_hold_no_record_ids_in_a_state_store(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path)
    schema = spark.createDataFrame([], SCHEMA).schema
    for batch in ([(0, 1, 10, "apples", "5"), (0, 2, 11, "pears", "7")], [(0, 1, 10, "apples", "5"), (0, 3, 90_000, "apples", "1")], [(0, 4, 12, None, "5")]):
        land(spark, src, batch)
        run(jobs.start_inventory_totals(log_stream(spark, src, schema, 1), f"{root}/ck", f"{root}/totals"))
    assert dict(tuple(r) for r in read_upserts(spark, f"{root}/totals", ["product"]).collect()) == {"apples": 6, "pears": 7}
    assert spark.read.parquet(f"{root}/totals/_batch=1").count() == 1  # only the product that changed
    assert not glob.glob(f"{root}/ck/state/*")


def test_changelog_is_read_without_sorting_each_record_by_its_id(spark, tmp_path, capsys):
    src, root = str(tmp_path / "src"), str(tmp_path)
    land(spark, src, [(0, 1, 10, "apples", "5"), (0, 2, 11, "apples", "7")])
    schema = spark.createDataFrame([], SCHEMA).schema
    run(jobs.start_inventory_changelog(log_stream(spark, src, schema, 1), f"{root}/ck", f"{root}/state", f"{root}/log"))
    log = read_changelog(spark, f"{root}/log", ["quantity"])
    assert sorted(r.total_quantity for r in log.collect()) == [5, 12]
    log.explain()
    assert "SortAggregate" not in capsys.readouterr().out
