"""Connector paths: watched text folders, polled tables, file sinks."""

import datetime as dt
import os

import duckdb
from pyspark.sql import functions as F

from keyflow.plans import connectors
from keyflow.sinks.topics import read_topic, with_landing, write_topic
from keyflow.sources.database import DatabaseTable, TableReader, database_stream
from keyflow.sources.lines import lines_by_range, read_file_lines, split_key_value, start_file_line_source
from keyflow.sources.logs import read_table
from keyflow.streaming.state import VersionedTables


def test_file_lines_stream_resumes_without_resending(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Made-up transaction files for the test.
    (inbox / "a.txt").write_text("apples:1\r\npears:2\n")
    (inbox / "b.txt").write_text("no colon\n\nlast")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    start_file_line_source(spark, str(inbox), out, ck).awaitTermination()
    (inbox / "c.txt").write_text("grapes:5\n")
    start_file_line_source(spark, str(inbox), out, ck).awaitTermination()
    rows = spark.read.parquet(out).collect()
    got = sorted((os.path.basename(r["file"]), r["line_no"], r["value"]) for r in rows)
    assert got == [("a.txt", 1, "apples:1"), ("a.txt", 2, "pears:2"), ("b.txt", 1, "no colon"),
                   ("b.txt", 2, ""), ("b.txt", 3, "last"), ("c.txt", 1, "grapes:5")]
    assert all(r["key"] is None and r["topic"] == "connect-test" for r in rows)


def test_lines_keep_their_numbers_across_byte_ranges(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i * 37 % 200) for i in range(3000)]
    lines[1500] = "long " * 5000  # crosses several ranges
    (tmp_path / "big.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "empty.txt").write_text("")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert lines_by_range(spark.read, str(tmp_path), "*.txt").select("_range").distinct().count() > 10
        rows = sorted((r.line_no, r.line) for r in read_file_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == list(enumerate(lines, 1))


def test_polls_of_a_table_go_on_from_the_checkpoint(spark, sf001, tmp_path):
    """DuckDB reads the given file as the database table, inside the tasks."""
    def connect():
        connection = duckdb.connect()
        connection.execute("SET TimeZone = 'UTC'")
        return connection

    table = DatabaseTable(connect, f"read_parquet('{sf001}/source_purchases.parquet')",
                          "purchase_id long, product string, quantity int, created_ts timestamp, update_ts timestamp", "update_ts")
    out = str(tmp_path / "topic")
    polls = [dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc) for day in (2, 9, 9, 30)]
    for poll in polls:  # each is a new query, as after a restart
        rows = database_stream(spark, table, now=lambda poll=poll: poll, slices=5)
        connectors.start_database_pull(rows, str(tmp_path / "checkpoint"), out).awaitTermination()
    pulled = spark.read.parquet(out)
    first = F.when(F.col("update_ts") <= F.lit(polls[0]), F.lit(polls[0])).when(F.col("update_ts") <= F.lit(polls[1]), F.lit(polls[1])).otherwise(F.lit(polls[3]))
    expected = read_table(spark, sf001, "source_purchases").filter(F.col("update_ts") <= F.lit(polls[3])).withColumn("poll_ts", first)
    assert pulled.count() == expected.count() > 0
    assert pulled.select(expected.columns).exceptAll(expected).count() == 0
    slices = TableReader(table, ["purchase_id"], lambda: polls[3], 5)
    assert len(slices.partitions(slices.initialOffset(), slices.latestOffset())) == 5


def test_appends_number_each_partition_without_gaps(spark, tmp_path):
    out = str(tmp_path / "topics")
    for first in (0, 200, 400):
        rows = spark.range(first, first + 200, numPartitions=7).select(
            F.when(F.col("id") % 4 != 0, F.col("id").cast("string")).alias("key"), F.col("id").alias("n"), F.col("id").alias("offset"))
        write_topic(with_landing(rows, F.when(F.col("n") % 10 == 0, "rare").otherwise("busy"), spread=F.col("n")), out)
    stored = read_topic(spark, out).groupBy("topic", "partition").agg(F.sort_array(F.collect_list("offset")).alias("at")).collect()
    assert sum(len(r["at"]) for r in stored) == 600
    assert all(r["at"] == list(range(len(r["at"]))) for r in stored)


def test_append_continues_after_a_crash_and_in_older_folders(spark, tmp_path):
    out = str(tmp_path / "topics")
    old = spark.createDataFrame([("t", 0, 41)], "topic string, partition int, offset long")
    old.write.partitionBy("topic", "partition").parquet(out)
    one = spark.createDataFrame([("a",)], "key string")
    write_topic(with_landing(one, "t", partitions=1), out)
    assert sorted(r["offset"] for r in read_topic(spark, out).collect()) == [41, 42]
    positions = VersionedTables(f"{out}/_positions")  # a writer that took three offsets and stopped before it wrote
    positions.write("next", 1, spark.createDataFrame([("t", 0, 46)], "topic string, partition int, next_offset long"))
    write_topic(with_landing(one, "t", partitions=1), out)
    assert sorted(r["offset"] for r in read_topic(spark, out).collect()) == [41, 42, 46]


JSON_TYPE = "application/vnd.kafka.json.v2+json"


def test_produced_records_report_where_they_landed(spark, tmp_path):
    # Made-up request bodies for the test.
    requests = [(1, "t", JSON_TYPE, '{"records": [{"key": "k", "value": 1}, {"key": "k", "value": 1}, {"value": {"b": [1, null]}}]}'),
                (2, "t", JSON_TYPE, '{"records": [{"key": "x", "value": 1, "key": "k"}], "extra": 1, "extra": 2}'),
                (3, "t", JSON_TYPE, '{"records": []}'), (4, "t", JSON_TYPE, '{"records": [{"key": 1}'), (5, "t", JSON_TYPE, '{"records": [1]}'),
                (6, "t", "application/json", '{"records": [{"key": "k"}]}'), (7, "u", JSON_TYPE, '{"records": [{"key": null, "value": "\\u00e9"}]}')]
    tables, topics, rejects = (str(tmp_path / n) for n in ("tables", "topics", "rejects"))
    spark.createDataFrame(requests, "request_id long, topic string, content_type string, body string").write.parquet(f"{tables}/proxy_requests.parquet")
    for _ in range(2):
        report = connectors.rest_produce_delivery(spark, tables, topics, rejects)
    rows = report.collect()
    expected = [(1, 0, "t", '"k"', "1"), (1, 1, "t", '"k"', "1"), (1, 2, "t", None, '{"b":[1,null]}'), (2, 0, "t", '"k"', "1"), (7, 0, "u", None, '"é"')]
    assert sorted(map(str, (tuple(r)[:5] for r in rows))) == sorted(map(str, expected * 2))
    assert len({tuple(r)[2:3] + tuple(r)[5:] for r in rows}) == 10
    assert len({r["landed_partition"] for r in rows if r["key_json"] == '"k"'}) == 1
    assert sorted(r["request_id"] for r in spark.read.parquet(rejects).collect()) == [4, 4, 5, 5, 6, 6]


def test_appends_to_a_topic_never_reuse_a_position(spark, tmp_path):
    out = str(tmp_path / "topics")
    for start in range(0, 30, 10):
        rows = spark.range(start, start + 10, numPartitions=3).selectExpr("cast(id as string) as key", "id as value")
        write_topic(with_landing(rows, "t"), out)
    stored = read_topic(spark, out, "t")
    assert stored.count() == stored.select("partition", "offset").distinct().count() == 30
    later = stored.where("value >= 20").groupBy("partition").agg(F.min("offset").alias("low"))
    assert stored.where("value < 20").join(later, "partition").where("offset >= low").count() == 0


def test_separators_are_taken_literally(spark):
    row = spark.createDataFrame([("a|b||",)], "line string").select(*split_key_value(F.col("line"), "|")).first()
    assert tuple(row) == (True, "a", "b")
