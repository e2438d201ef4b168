"""Jobs against their reference SQL on the sf0.01 tables, and worked examples."""

import datetime as dt
import json
import os
import re

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflow.plans import (aggregate_topics, avro_records, connectors, delimited, exports, inventory, monitoring, signups,
                           transactions)


def test_json_export_parses_to_the_record(spark, sf001):
    out = {(r["partition"], r["offset"]): json.loads(r["json"])
           for r in exports.purchase_json_export(spark, sf001).collect()}
    log = pd.read_parquet(os.path.join(sf001, "purchase_log.parquet"))
    log = log[log.topic == "inventory_purchases"].drop_duplicates(["topic", "partition", "offset"])
    assert len(out) == len(log)
    for r in log.itertuples():
        doc = out[(r.partition, r.offset)]
        assert doc == {"topic": r.topic, "key": r.key, "value": r.value, "partition": r.partition,
                       "offset": r.offset}


def test_rest_ingest_matches_python_json(spark, sf001):
    got = {(r["request_id"], r["pos"]): (r["topic"], r["key_json"], r["value_json"])
           for r in connectors.rest_produce_ingest(spark, sf001).collect()}
    expect = {}
    for r in pd.read_parquet(os.path.join(sf001, "proxy_requests.parquet")).itertuples():
        if r.content_type != "application/vnd.kafka.json.v2+json":
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        recs = doc.get("records") if isinstance(doc, dict) else None
        if not isinstance(recs, list) or not all(isinstance(x, dict) for x in recs):
            continue
        for i, item in enumerate(recs):
            expect[(r.request_id, i)] = (r.topic, item.get("key"), item.get("value"))
    assert got.keys() == expect.keys()
    for k, (topic, key, value) in expect.items():
        g = got[k]
        assert g[0] == topic
        assert (json.loads(g[1]) if g[1] is not None else None) == key
        assert (json.loads(g[2]) if g[2] is not None else None) == value


def test_delivery_report_every_record_lands_once(spark, sf001):
    rows = transactions.delivery_report(spark, sf001).collect()
    assert rows and all(r["delivered"] and r["error"] is None for r in rows)
    landed = {(r["topic"], r["landed_partition"], r["landed_offset"]) for r in rows}
    assert len(landed) == len(rows)


# ---------------------------------------------------------------- examples

LOG_SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("ts", pa.timestamp("us", tz="UTC")), ("key", pa.string()), ("value", pa.string())])


def write_log(folder, name, topic, rows):
    """rows: (key, value, seconds); made-up records for the example."""
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [(topic, 0, i, base + dt.timedelta(seconds=s), k, v) for i, (k, v, s) in enumerate(rows)]
    table = pa.Table.from_pylist([dict(zip(LOG_SCHEMA.names, d)) for d in data], schema=LOG_SCHEMA)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_inventory_example(spark, tmp_path):
    keys = ["figs", "dates", "figs", "limes", "dates", "dates", "figs"]
    vals = ["+4", "20", "n/a", "-3", "007", "5.0", "2147483648"]
    write_log(tmp_path, "purchase_log", "inventory_purchases", [(k, v, i) for i, (k, v) in enumerate(zip(keys, vals))])
    totals = dict(tuple(r) for r in inventory.inventory_totals(spark, str(tmp_path)).collect())
    assert totals == {"figs": 4, "dates": 27, "limes": -3}
    log = inventory.inventory_totals_changelog(spark, str(tmp_path)).orderBy("offset").collect()
    assert [r["total_quantity"] for r in log] == [4, 20, 4, -3, 27, 27, 4]


def test_vacation_example(spark, tmp_path):
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("ts", pa.timestamp("us", tz="UTC")), ("rowkey", pa.string()), ("value", pa.string())])
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("5", "5,sarah,2"), ("7", "7,andy,1"), ("5", "5,sarah,3"), ("8", "8,bob"), ("9", "9,al,one"),
            ("12", "12, padded ,4")]
    data = [dict(topic="ksql-test", partition=0, offset=i, ts=base + dt.timedelta(seconds=i), rowkey=k, value=v)
            for i, (k, v) in enumerate(rows)]
    pq.write_table(pa.Table.from_pylist(data, schema=schema), os.path.join(tmp_path, "delimited_log.parquet"))
    totals = dict(tuple(r) for r in delimited.vacation_totals(spark, str(tmp_path)).collect())
    assert totals == {5: 5, 7: 1, 12: 4}
    latest = {r["rowkey"]: (r["employee_id"], r["name"], r["vacation_days"])
              for r in delimited.vacation_latest(spark, str(tmp_path)).collect()}
    assert latest["5"] == (5, "sarah", 3) and latest["12"] == (12, " padded ", 4) and "8" not in latest


def test_signup_writers_publish_every_record(spark, sf001, tmp_path):
    routed, mail = str(tmp_path / "routed"), str(tmp_path / "mail")
    signups.write_signup_mail_flow(spark, sf001, routed, mail)
    assert spark.read.parquet(routed).count() == signups.signup_routing(spark, sf001).count()
    landed = spark.read.parquet(mail)
    assert landed.count() == signups.signup_mail_flow(spark, sf001).count()
    assert {r[0] for r in landed.select("topic").distinct().collect()} == {"member-signups-mail"}


def test_totals_writer_reports_unparsable_values(spark, sf001, tmp_path):
    report = inventory.write_inventory_totals(spark, sf001, str(tmp_path))
    log = pd.read_parquet(os.path.join(sf001, "purchase_log.parquet"))
    log = log[(log.topic == "inventory_purchases") & log.key.notna()].drop_duplicates(["topic", "partition", "offset"])
    strict = log.value.fillna("").str.fullmatch(r"[+-]?[0-9]+")
    in_range = pd.to_numeric(log.value.where(strict), errors="coerce").between(-2**31, 2**31 - 1)
    assert report["records"] == len(log)
    assert report["unparsable_values"] == int((~(strict & in_range)).sum())
    written = spark.read.parquet(str(tmp_path / "total_purchases"))
    assert written.count() == inventory.inventory_totals(spark, sf001).count()


def test_reset_policies(spark, tmp_path):
    log = [("t", 0, o, dt.datetime(2026, 3, 2), "k", "1") for o in (10, 20, 20, 30)]
    commits = [("g", "t", 0, 20, dt.datetime(2026, 3, 2)), ("h", "t", 0, -1, dt.datetime(2026, 3, 2))]
    spark.createDataFrame(log, "topic string, partition int, offset long, ts timestamp, key string, value string").write.parquet(str(tmp_path / "purchase_log.parquet"))
    spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp").write.parquet(str(tmp_path / "group_offsets.parquet"))
    rows = {(r.policy, r.group_id): (r.status, r.start_offset, r.unread) for r in monitoring.reset_policy_start(spark, str(tmp_path)).collect()}
    assert {rows[p, "g"] for p in ("earliest", "latest", "none")} == {("committed", 20, 2)}
    for group in ("h", "new-group"):
        assert [rows[p, group] for p in ("earliest", "latest", "none")] == [("reset", 10, 3), ("reset", 31, 0), ("failed", None, None)]
    read = lambda policy: sorted((r.group_id, r.offset) for r in monitoring.scan_from_offset(spark, str(tmp_path), policy).collect())
    assert read("latest") == [("g", 20), ("g", 30)]
    assert read("earliest") == [("g", 20), ("g", 30), ("h", 10), ("h", 20), ("h", 30)]
    with pytest.raises(ValueError, match="group h has no position"):
        read("none")


def test_lag_history_example(spark, tmp_path):
    """Offset 15 has an early time but comes after 12, which ended the partition at the first commit."""
    at = lambda minute: dt.datetime(2026, 3, 2, 10, minute, tzinfo=dt.timezone.utc)
    log = [("t", 0, 10, at(1)), ("t", 0, 12, at(30)), ("t", 0, 15, at(2)), ("t", 0, 20, at(31)), ("t", 0, 20, at(31)), ("t", 1, 5, at(0))]
    commits = [("g", "t", 0, 0, at(5)), ("g", "t", 0, 0, at(5)), ("g", "t", 0, 11, at(30)), ("g", "t", 1, 6, at(40)), ("g", "t", 0, -1, at(50)),
               ("h", "t", 0, 0, at(59)), ("h", "t", 7, 0, at(0)), ("h", "t", 0, 99, at(0) + dt.timedelta(hours=1)), ("h", "t", 0, 9, at(0) - dt.timedelta(minutes=1))]
    spark.createDataFrame([(*r, "k", "1") for r in log], "topic string, partition int, offset long, ts timestamp, key string, value string").write.parquet(
        f"{tmp_path}/purchase_log.parquet")
    spark.createDataFrame([(*r, None) for r in commits], "group_id string, topic string, partition int, committed_offset long, commit_ts timestamp, metadata string").write.parquet(
        f"{tmp_path}/group_offsets.parquet")
    rows = monitoring.consumer_lag_history(spark, str(tmp_path)).selectExpr("group_id", "hour(hour_start) h", "records_lag_max", "commits").collect()
    assert sorted(map(tuple, rows)) == [("g", 10, 2, 3), ("h", 9, 0, 1), ("h", 10, 4, 2), ("h", 11, 0, 1)]


def test_aggregate_topics_hold_every_update(spark, sf001, tmp_path):
    aggregate_topics.write_aggregate_topics(spark, sf001, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path))
    sent = aggregate_topics.aggregate_topic_export(spark, sf001)
    assert stored.select(*sent.columns).exceptAll(sent).count() == 0 and stored.count() == sent.count()
    assert stored.filter("topic <> out_topic").count() == 0
    assert stored.groupBy("topic", "key_bytes").agg({"partition": "max"}).count() == stored.select("topic", "key_bytes", "partition").distinct().count()


def test_decoded_topics_are_written_by_status(spark, sf001, tmp_path):
    avro_records.write_decoded(spark, sf001, avro_records.PURCHASE_TOPIC, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path))
    good, bad = avro_records.purchase_avro_ingest(spark, sf001), avro_records.purchase_frame_rejects(spark, sf001)
    assert stored.filter("status = 'ok'").select(*good.columns).exceptAll(good).count() == 0
    assert (stored.filter("status = 'ok'").count(), stored.filter("status <> 'ok'").count()) == (good.count(), bad.count())
