"""Registry-framed Avro topics of ``avro_log``: typed ingest with rejects,
compacted latest views, totals, archives, re-export and a frame audit.

Writer schemas come from the ``schema_versions`` registry table, which is
metadata (a handful of rows per subject) and is read to the driver to
generate the decoding expressions; the records themselves are decoded on the
executors by ``keyflow.functions.avro``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.avro import (Field, decode_frames, encode_body, frame, frame_magic_ok,
                                    frame_schema_id, parse_record_schema)
from keyflow.functions.text import format_record
from keyflow.operators.aggregates import latest_by_key
from keyflow.sinks.topics import with_landing, write_topic
from keyflow.sources.logs import ARRIVAL_ORDER, read_table, topic_scan

PERSON_TOPIC = "employees"
PURCHASE_TOPIC = "inventory-purchases"


@dataclass(frozen=True)
class Registry:
    """Schema id -> (subject, version, fields)."""
    entries: dict

    def writers(self, subject: str) -> dict[int, list[Field]]:
        return {sid: fields for sid, (subj, _, fields) in self.entries.items() if subj == subject}

    def newest(self, subject: str) -> tuple[int, list[Field]]:
        sid = max((v, sid) for sid, (subj, v, _) in self.entries.items() if subj == subject)[1]
        return sid, self.entries[sid][2]


def load_registry(spark: SparkSession, tables: str, topic: str | None = None) -> Registry:
    """Schemas registered for the values of ``topic`` (or of all topics).

    A schema that cannot be decoded raises an error: skipping it would turn
    its records into rejects.
    """
    rows = read_table(spark, tables, "schema_versions")
    if topic is not None:
        rows = rows.filter(F.col("subject") == f"{topic}-value")
    entries = {}
    for r in rows.select("schema_id", "subject", "version", "schema").collect():
        try:
            fields = parse_record_schema(r["schema"])
        except ValueError as e:
            raise ValueError(f"schema {r['schema_id']} of {r['subject']}: {e}") from e
        entries[int(r["schema_id"])] = (r["subject"], int(r["version"]), fields)
    return Registry(entries)


def decode_topic(spark: SparkSession, tables: str, topic: str, registry: Registry | None = None) -> DataFrame:
    """Distinct records of ``topic``, decoded; see ``decode_records``."""
    recs = topic_scan(spark, tables, "avro_log", topic, ["ts", "key", "value"])
    return decode_records(recs, topic, registry or load_registry(spark, tables, topic))


def decode_records(recs: DataFrame, topic: str, registry: Registry) -> DataFrame:
    """Records of ``topic`` (batch or stream) decoded with the newest schema of its subject.

    Adds ``schema_id``, the reader fields, and ``status``: ``ok``, ``delete``
    (null value), ``bad_magic``, ``unknown_schema`` or ``bad_body``.
    """
    subject = f"{topic}-value"
    writers = registry.writers(subject)
    _, reader = registry.newest(subject)
    recs = recs.withColumn("schema_id", frame_schema_id(F.col("value")).cast("int"))
    dec = decode_frames(recs, "value", "schema_id", writers, reader)
    status = (F.when(F.col("value").isNull(), "delete")
              .when(~frame_magic_ok(F.col("value")), "bad_magic")
              .when(~F.col("schema_id").isin(list(writers)), "unknown_schema")
              .when(~F.col("_avro_ok"), "bad_body")
              .otherwise("ok"))
    return dec.withColumn("status", status).drop("_avro_ok")


def person_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Person records of the employees topic as one typed table across versions."""
    dec = decode_topic(spark, tables, PERSON_TOPIC)
    return dec.filter(F.col("status") == "ok").select(
        "partition", "offset", "key", "schema_id", "id", "first_name", "last_name", "email", "twitter")


def write_decoded(spark: SparkSession, tables: str, topic: str, out: str) -> None:
    """Write the typed records of ``topic`` and its rejected frames in one pass, in a folder for each ``status``."""
    decode_topic(spark, tables, topic).filter("status <> 'delete'").drop("value").write.mode("append").partitionBy("status").parquet(out)


def frame_rejects(spark: SparkSession, tables: str, topic: str) -> DataFrame:
    """Frames of ``topic`` that cannot be decoded, with the reason."""
    dec = decode_topic(spark, tables, topic)
    return (dec.filter(~F.col("status").isin("ok", "delete"))
            .select("partition", "offset", "key", F.col("status").alias("reason")))


def person_frame_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected frames of the employees topic."""
    return frame_rejects(spark, tables, PERSON_TOPIC)


def purchase_frame_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected frames of the inventory-purchases topic."""
    return frame_rejects(spark, tables, PURCHASE_TOPIC)


def purchase_avro_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Purchase records of the inventory-purchases topic as a typed table."""
    dec = decode_topic(spark, tables, PURCHASE_TOPIC)
    return dec.filter(F.col("status") == "ok").select("partition", "offset", "key", "id", "product", "quantity")


def purchase_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded purchases as 'key=…, value={json}' archive lines."""
    return archive_lines(purchase_avro_ingest(spark, tables))


def archive_lines(rows: DataFrame) -> DataFrame:
    """Typed purchases (batch or stream) as archive lines."""
    value = F.to_json(F.struct("id", "product", "quantity"))
    return rows.select("partition", "offset", format_record("key=%s, value=%s", "key", value).alias("line"))


def avro_purchase_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total quantity and record count per product over decoded purchases."""
    return (purchase_avro_ingest(spark, tables).groupBy("product")
            .agg(F.sum("quantity").cast("long").alias("total_quantity"),
                 F.count(F.lit(1)).alias("record_count")))


def _export(rows: DataFrame, schema_id: int, fields: list[Field]) -> DataFrame:
    body = encode_body(fields, {f.name: F.col(f.name) for f in fields})
    return rows.select("partition", "offset", F.col("id").cast("string").alias("key"),
                       frame(schema_id, body).alias("value"))


def avro_purchase_export(spark: SparkSession, tables: str) -> DataFrame:
    """Typed purchases published as framed Avro under the newest Purchase schema."""
    sid, fields = load_registry(spark, tables, PURCHASE_TOPIC).newest(f"{PURCHASE_TOPIC}-value")
    return _export(purchase_avro_ingest(spark, tables), sid, fields)


def person_avro_export(spark: SparkSession, tables: str) -> DataFrame:
    """Typed persons published as framed Avro under the newest Person schema."""
    sid, fields = load_registry(spark, tables, PERSON_TOPIC).newest(f"{PERSON_TOPIC}-value")
    return _export(person_ingest(spark, tables), sid, fields)


def write_avro_export(rows: DataFrame, out: str, topic: str, partitions: int = 3) -> None:
    """Write framed records to a topic folder keyed by id."""
    write_topic(with_landing(rows, topic, partitions, spread=F.col("offset")), out)


def person_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Compacted employees topic: latest decoded Person per key, deletes applied."""
    dec = decode_topic(spark, tables, PERSON_TOPIC).filter(
        F.col("key").isNotNull() & F.col("status").isin("ok", "delete"))
    dec = dec.withColumn("is_delete", F.col("status") == "delete")
    cols = ["id", "first_name", "last_name", "email", "twitter", "schema_id", "ts", "is_delete"]
    latest = latest_by_key(dec, "key", list(ARRIVAL_ORDER), cols)
    return latest.filter(~F.col("is_delete")).select(
        "key", "id", "first_name", "last_name", "email", "twitter", "schema_id", "ts")


def avro_frame_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Framed records per topic, schema id and status (rejects by reason)."""
    registry = load_registry(spark, tables)
    recs = topic_scan(spark, tables, "avro_log", None, ["value"])
    recs = recs.withColumn("schema_id", frame_schema_id(F.col("value")).cast("int"))
    subject_of = F.lit(None).cast("string")
    for sid, (subject, _, _) in registry.entries.items():
        subject_of = F.when(F.col("schema_id") == sid, F.lit(subject)).otherwise(subject_of)
    writers = {sid: fields for sid, (_, _, fields) in registry.entries.items()}
    dec = decode_frames(recs, "value", "schema_id", writers, [])
    status = (F.when(F.col("value").isNull(), "delete")
              .when(~frame_magic_ok(F.col("value")), "bad_magic")
              .when(F.coalesce(subject_of != F.concat("topic", F.lit("-value")), F.lit(True)), "unknown_schema")
              .when(~F.col("_avro_ok"), "bad_body")
              .otherwise("ok"))
    return (dec.withColumn("status", status)
            .groupBy("topic", "schema_id", "status").agg(F.count(F.lit(1)).alias("records")))
