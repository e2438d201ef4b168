"""Avro framing: fixed vectors, round trips and a byte-level reference decoder."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.functions.avro import decode_frames, encode_body, frame, frame_schema_id, parse_record_schema
from keyflow.plans import avro_records

PURCHASE = parse_record_schema('{"type": "record", "name": "Purchase", "fields": ['
                               '{"name": "id", "type": "int"}, {"name": "product", "type": "string"},'
                               '{"name": "quantity", "type": "int"}]}')
PERSON_V1 = ('{"type": "record", "name": "Person", "fields": [{"name": "id", "type": "int"},'
             '{"name": "first_name", "type": "string"}, {"name": "last_name", "type": "string"},'
             '{"name": "email", "type": "string"}]}')
PERSON_V2 = PERSON_V1[:-2] + ', {"name": "twitter", "type": "string", "default": ""}]}'


def ref_decode(body: bytes, types):
    """Straightforward byte-by-byte decoder used as the reference."""
    pos, out = 0, []
    for t in types:
        raw, shift = 0, 0
        while True:
            if pos >= len(body) or shift > 63:
                return None
            b = body[pos]
            pos += 1
            raw |= (b & 0x7F) << shift
            shift += 7
            if b < 128:
                break
        if t == "int":
            if shift > 35:
                return None
            raw &= 0xFFFFFFFF
            out.append((raw >> 1) ^ -(raw & 1))
        else:
            n = (raw >> 1) ^ -(raw & 1)
            if n < 0 or pos + n > len(body):
                return None
            try:
                out.append(body[pos:pos + n].decode("utf-8"))
            except UnicodeDecodeError:
                return None
            pos += n
    return out if pos == len(body) else None


def test_purchase_vector(spark):
    df = spark.createDataFrame([(101, "Apple", 5)], "id int, product string, quantity int")
    v = df.select(frame(1, encode_body(PURCHASE, {c: F.col(c) for c in df.columns}))).first()[0]
    assert bytes(v).hex().upper() == "0000000001" + "CA010A4170706C650A"


def test_round_trip_extremes(spark):
    rows = [(-2147483648, "", 2147483647), (0, "ß😀\u0000", -1), (64, "x" * 300, -65)]
    df = spark.createDataFrame(rows, "id int, product string, quantity int")
    enc = df.withColumn("v", frame(3, encode_body(PURCHASE, {c: F.col(c) for c in df.columns})))
    enc = enc.withColumn("sid", frame_schema_id(F.col("v")).cast("int"))
    dec = decode_frames(enc, "v", "sid", {3: PURCHASE}, PURCHASE, prefix="d_")
    for r in dec.collect():
        assert r["_avro_ok"] and (r["d_id"], r["d_product"], r["d_quantity"]) == (r["id"], r["product"], r["quantity"])
        assert ref_decode(bytes(r["v"])[5:], ["int", "string", "int"]) == [r["id"], r["product"], r["quantity"]]


def test_evolution_fills_default(spark):
    v1, v2 = parse_record_schema(PERSON_V1), parse_record_schema(PERSON_V2)
    df = spark.createDataFrame([(7, "Ann", "Lee", "a@x")], "id int, first_name string, last_name string, email string")
    enc = df.withColumn("v", frame(1, encode_body(v1, {c: F.col(c) for c in df.columns})))
    enc = enc.withColumn("sid", F.lit(1))
    r = decode_frames(enc, "v", "sid", {1: v1, 2: v2}, v2).first()
    assert r["_avro_ok"] and r["twitter"] == "" and r["first_name"] == "Ann"


def test_decoding_matches_reference_decoder(spark, sf001):
    """Every frame of the log: accepted exactly when the reference decoder accepts it."""
    table = pq.read_table(os.path.join(sf001, "avro_log.parquet")).to_pylist()
    types = {1: ["int", "string", "string", "string"], 2: ["int"] + ["string"] * 4, 3: ["int", "string", "int"]}
    subjects = {1: "employees", 2: "employees", 3: "inventory-purchases"}
    expect = {}
    for r in table:
        v = r["value"]
        if v is None:
            status = "delete"
        elif len(v) < 5 or v[0] != 0:
            status = "bad_magic"
        else:
            sid = int.from_bytes(v[1:5], "big")
            if subjects.get(sid) != r["topic"]:
                status = "unknown_schema"
            else:
                status = "ok" if ref_decode(v[5:], types[sid]) is not None else "bad_body"
        expect[(r["topic"], r["partition"], r["offset"])] = status
    counts = {}
    for k, s in expect.items():
        sid = None
        v = next(r["value"] for r in table if (r["topic"], r["partition"], r["offset"]) == k)
        if v is not None and len(v) >= 5:
            sid = int.from_bytes(v[1:5], "big")
        counts[(k[0], sid, s)] = counts.get((k[0], sid, s), 0) + 1
    got = {(r["topic"], r["schema_id"], r["status"]): r["records"]
           for r in avro_records.avro_frame_audit(spark, sf001).collect()}
    assert got == counts


def test_person_export_reproduces_v2_frames(spark, sf001):
    src = avro_records.decode_topic(spark, sf001, "employees").filter("status = 'ok'") \
        .select("partition", "offset", "schema_id", F.col("value").alias("source"))
    out = avro_records.person_avro_export(spark, sf001)
    rows = src.join(out, ["partition", "offset"]).collect()
    assert rows
    for r in rows:
        if r["schema_id"] == 2:
            assert bytes(r["value"]) == bytes(r["source"])
        else:
            assert bytes(r["value"]) == b"\x00\x00\x00\x00\x02" + bytes(r["source"])[5:] + b"\x00"


def test_purchase_export_reproduces_frames(spark, sf001):
    src = avro_records.decode_topic(spark, sf001, "inventory-purchases").filter("status = 'ok'") \
        .select("partition", "offset", F.col("value").alias("source"))
    rows = src.join(avro_records.avro_purchase_export(spark, sf001), ["partition", "offset"]).collect()
    assert rows and all(bytes(r["value"]) == bytes(r["source"]) for r in rows)


def test_corrupt_frames_are_rejected_not_fatal(spark):
    """Frames damaged on purpose: an id of 2**32 - 1, a string length near 2**63, one beyond the body, an endless number."""
    frames = ["FFFFFFFF" + "020241", "00000003" + "02" + "FE" + "FF" * 8 + "01", "00000003" + "026441", "00000003" + "FF" * 12]
    rows = [(bytes.fromhex("00" + f),) for f in frames]
    df = spark.createDataFrame(rows, "v binary").withColumn("sid", frame_schema_id(F.col("v")))
    got = decode_frames(df, "v", "sid", {3: PURCHASE}, PURCHASE).collect()
    assert [r["_avro_ok"] for r in got] == [False] * 4
    assert got[0]["sid"] == -1


def test_long_string_decodes_in_linear_time(spark):
    df = spark.createDataFrame([(1, "y" * 1_000_000, 2)], "id int, product string, quantity int")
    enc = df.withColumn("v", frame(3, encode_body(PURCHASE, {c: F.col(c) for c in df.columns}))).select("v", F.lit(3).alias("sid"))
    began = time.time()
    row = decode_frames(enc, "v", "sid", {3: PURCHASE}, PURCHASE).first()
    assert row["_avro_ok"] and len(row["product"]) == 1_000_000 and time.time() - began < 20


def test_unsupported_schema_is_named(spark, tmp_path):
    spark.createDataFrame([(9, "t-value", 1, '{"type": "record", "name": "T", "fields": [{"name": "x", "type": "bytes"}]}')],
                          "schema_id long, subject string, version int, schema string").write.parquet(str(tmp_path / "schema_versions.parquet"))
    with pytest.raises(ValueError, match="schema 9 of t-value"):
        avro_records.load_registry(spark, str(tmp_path), "t")
    assert avro_records.load_registry(spark, str(tmp_path), "other").entries == {}
