"""Member signups: mailing names, producer routing, record logs, the latest
name per member, and the binary (4-byte key, UTF-8 value) form of the topic.

``signup_log`` records carry ``member_id int`` as key and ``name string``
("Last, First") as value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import bytes_to_int, int_to_bytes, utf8_bytes, utf8_text
from keyflow.functions.text import after_first, first_code_point_bucket, format_record, trim_control
from keyflow.operators.aggregates import latest_by_key
from keyflow.operators.transforms import filter_records
from keyflow.plans.exports import RECORD_LINE
from keyflow.sinks.topics import with_landing, write_topic
from keyflow.sources.logs import ARRIVAL_ORDER, topic_scan

SIGNUP_TOPIC = "member-signups"
MAIL_TOPIC = "member-signups-mail"
SENT_LINE = "key=%s, value=%s"


def signups(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct signup records (all topics of ``signup_log``)."""
    return topic_scan(spark, tables, "signup_log", None, ["ts", "member_id", "name"])


def first_names(df: DataFrame, name: str = "name") -> DataFrame:
    """Drop 'UNKNOWN' and comma-less names; ``first_name`` is the trimmed rest."""
    kept = filter_records(df, F.col(name) != "UNKNOWN", F.col(name).contains(","))
    return kept.withColumn("first_name", trim_control(after_first(name)))


def signup_first_names(spark: SparkSession, tables: str) -> DataFrame:
    """First names of kept signups, for the mailing topic."""
    return first_names(signups(spark, tables)).select("partition", "offset", "member_id", "first_name")


def write_signup_first_names(spark: SparkSession, tables: str, out: str) -> None:
    """Write the kept records (key member_id, value first name) to the mailing topic."""
    recs = signup_first_names(spark, tables).select(
        F.col("member_id").alias("key"), F.col("first_name").alias("value"), "offset")
    write_topic(with_landing(recs, MAIL_TOPIC, spread=F.col("offset")), out)


def routed(df: DataFrame) -> DataFrame:
    """Upper-cased names with the partition chosen by their initial.

    Null and empty names are not sendable and are left out (see
    ``routing_rejects``).
    """
    ok = df.filter(F.col("name").isNotNull() & (F.col("name") != ""))
    value = F.upper("name")
    return ok.withColumn("value", value).withColumn("out_partition", first_code_point_bucket(value))


def signup_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Signup names upper-cased and routed to partition 0 or 1, with the sent line."""
    out = routed(signups(spark, tables))
    return out.select("partition", "offset", "member_id", "value", "out_partition",
                      format_record(SENT_LINE, "member_id", "value").alias("line"))


def routing_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Signups that cannot be routed: null or empty names."""
    df = signups(spark, tables)
    return (df.filter(F.col("name").isNull() | (F.col("name") == ""))
            .select("partition", "offset", "member_id",
                    F.when(F.col("name").isNull(), "null name").otherwise("empty name").alias("reason")))


def write_signup_routing(spark: SparkSession, tables: str, out: str) -> None:
    """Write each routed record to the signup topic in its chosen partition."""
    recs = signup_routing(spark, tables).select(
        F.col("member_id").alias("key"), "value", "out_partition", "line")
    write_topic(with_landing(recs, SIGNUP_TOPIC, partition=F.col("out_partition")), out)


def signup_record_log(spark: SparkSession, tables: str) -> DataFrame:
    """One text line per signup record."""
    return record_lines(signups(spark, tables))


def record_lines(df: DataFrame) -> DataFrame:
    """Signup records (batch or stream) as text lines, with their positions."""
    return df.select("partition", "offset",
                     format_record(RECORD_LINE, "member_id", "name", "topic", "partition", "offset").alias("line"))


def signup_mail_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Producer routing followed by the mailing stream, on upper-cased names."""
    out = first_names(routed(signups(spark, tables)), name="value")
    return out.select("partition", "offset", "member_id", "out_partition", "first_name")


def write_signup_mail_flow(spark: SparkSession, tables: str, routed_out: str, mail_out: str) -> None:
    """Write routed signups to the signup topic and first names to the mailing topic."""
    write_signup_routing(spark, tables, routed_out)
    recs = signup_mail_flow(spark, tables).select(
        F.col("member_id").alias("key"), F.col("first_name").alias("value"), "offset")
    write_topic(with_landing(recs, MAIL_TOPIC, spread=F.col("offset")), mail_out)


def member_latest_name(spark: SparkSession, tables: str) -> DataFrame:
    """The member topic as a table: latest name per member, a null name deletes."""
    df = topic_scan(spark, tables, "signup_log", None, ["ts", "member_id", "name"], distinct=False)
    latest = latest_by_key(df, "member_id", list(ARRIVAL_ORDER), ["name", "ts", "partition", "offset"],
                           tombstone="name")
    return latest.select("member_id", "name", "ts", "partition", "offset")


def encode_records(df: DataFrame, key: str = "member_id", value: str = "name") -> DataFrame:
    """Binary records: key as 4-byte big-endian int, value as UTF-8."""
    return df.select("partition", "offset", int_to_bytes(key, 4).alias("key_bytes"),
                     utf8_bytes(value).alias("value_bytes"))


def typed_topic_export(spark: SparkSession, tables: str) -> DataFrame:
    """Typed signup rows as binary records."""
    return encode_records(signups(spark, tables))


def write_typed_topic_export(spark: SparkSession, tables: str, out: str, partitions: int = 2) -> None:
    """Write the binary records partitioned by key."""
    recs = typed_topic_export(spark, tables).withColumnRenamed("key_bytes", "key")
    write_topic(with_landing(recs, SIGNUP_TOPIC, partitions, key="key", spread=F.col("offset")), out)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode binary records of any key width.

    Input columns: partition, offset, width (4 or 8), key_bytes, value_bytes.
    A key of the wrong length or a value that is not UTF-8 gives ``ok`` false
    with both fields null; null bytes decode to null.
    """
    kb, vb = F.col("key_bytes"), F.col("value_bytes")
    key = F.when(F.col("width") == 4, bytes_to_int(kb, 4)).otherwise(bytes_to_int(kb, 8))
    text = utf8_text(vb)
    ok = (kb.isNull() | key.isNotNull()) & (vb.isNull() | text.isNotNull())
    return records.select("partition", "offset", "width",
                          F.when(ok, key).alias("member_id"), F.when(ok, text).alias("name"),
                          ok.alias("ok"))


def reverse_values(records: DataFrame) -> DataFrame:
    """Decode (4-byte int key, UTF-8 value), reverse the value, encode again.

    The value is reversed by code points, so surrogate pairs stay whole.
    """
    key = bytes_to_int("key_bytes", 4)
    text = F.reverse(utf8_text("value_bytes"))
    return records.select("partition", "offset", int_to_bytes(key, 4).alias("key_bytes"),
                          utf8_bytes(text).alias("value_bytes"))


# Reference SQL.  DuckDB maps a few characters differently from Java's full
# case mapping; JAVA_UPPER / JAVA_LOWER patch the ones present in the data.
def java_upper_sql(x: str) -> str:
    return f"upper(replace(replace({x}, 'ß', 'SS'), 'ﬁ', 'FI'))"


def java_lower_sql(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


TRIM_SQL = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

SIGNUP_FIRST_NAMES_SQL = f"""
SELECT "partition", "offset", member_id,
       {TRIM_SQL.format(x="substr(name, strpos(name, ',') + 1)")} AS first_name
FROM (SELECT DISTINCT * FROM signup_log)
WHERE name IS NOT NULL AND name <> 'UNKNOWN' AND strpos(name, ',') > 0
"""

SIGNUP_ROUTING_SQL = f"""
WITH s AS (SELECT *, {java_upper_sql('name')} AS v FROM (SELECT DISTINCT * FROM signup_log)
           WHERE name IS NOT NULL AND name <> '')
SELECT "partition", "offset", member_id, v AS value,
       CASE WHEN unicode(v) <= 77 THEN 0 ELSE 1 END AS out_partition,
       'key=' || COALESCE(CAST(member_id AS VARCHAR), 'null') || ', value=' || v AS line
FROM s
"""

SIGNUP_RECORD_LOG_SQL = """
SELECT "partition", "offset",
       'key=' || COALESCE(CAST(member_id AS VARCHAR), 'null') || ', value=' || COALESCE(name, 'null')
       || ', topic=' || topic || ', partition=' || CAST("partition" AS VARCHAR) || ', offset=' || CAST("offset" AS VARCHAR) AS line
FROM (SELECT DISTINCT * FROM signup_log)
"""

SIGNUP_MAIL_FLOW_SQL = f"""
WITH s AS (SELECT *, {java_upper_sql('name')} AS v FROM (SELECT DISTINCT * FROM signup_log)
           WHERE name IS NOT NULL AND name <> '')
SELECT "partition", "offset", member_id, CASE WHEN unicode(v) <= 77 THEN 0 ELSE 1 END AS out_partition,
       {TRIM_SQL.format(x="substr(v, strpos(v, ',') + 1)")} AS first_name
FROM s WHERE v <> 'UNKNOWN' AND strpos(v, ',') > 0
"""

MEMBER_LATEST_NAME_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
           FROM (SELECT DISTINCT * FROM signup_log) WHERE member_id IS NOT NULL)
SELECT member_id, name, ts, "partition", "offset" FROM r WHERE rn = 1 AND name IS NOT NULL
"""

TYPED_TOPIC_EXPORT_SQL = """
SELECT "partition", "offset",
       CASE WHEN member_id IS NOT NULL THEN unhex(lpad(hex(CAST(member_id AS BIGINT) & 4294967295), 8, '0')) END AS key_bytes,
       encode(name) AS value_bytes
FROM (SELECT DISTINCT * FROM signup_log)
"""

ROUTING_REJECTS_SQL = """
SELECT "partition", "offset", member_id, CASE WHEN name IS NULL THEN 'null name' ELSE 'empty name' END AS reason
FROM (SELECT DISTINCT * FROM signup_log) WHERE name IS NULL OR name = ''
"""
