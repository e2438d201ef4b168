"""Tables as they were at a time: the history of employees, vacation records
with the employee of their time, and the moment a member joined the mailing list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.history import state_periods, with_last_event
from keyflow.operators.running import range_buckets, running_aggregate
from keyflow.plans.avro_records import PERSON_TOPIC, decode_topic
from keyflow.plans.delimited import CONTACTS, SIGNUPS_WITH_FLAG, typed_topic, vacation_stream
from keyflow.sources.logs import topic_scan

PERSON_FIELDS = ("id", "first_name", "last_name", "email", "twitter")


def _person_events(spark: SparkSession, tables: str, *fields: str) -> DataFrame:
    """Readable records of the employees topic with ``person``, null for a delete."""
    records = decode_topic(spark, tables, PERSON_TOPIC).filter(F.col("key").isNotNull() & F.col("status").isin("ok", "delete"))
    return records.select("key", "ts", "partition", "offset", F.when(F.col("status") == "ok", F.struct(*fields)).alias("person"))


def person_history(spark: SparkSession, tables: str) -> DataFrame:
    """What was known of each employee, from when until when."""
    periods = state_periods(_person_events(spark, tables, *PERSON_FIELDS), "key", "ts", ["partition", "offset"], "person")
    return periods.select("key", "valid_from", "valid_to", "person.*")


def vacation_with_employee(spark: SparkSession, tables: str) -> DataFrame:
    """Vacation records with the name and address that their employee had at that time."""
    names = ("first_name", "last_name", "email")
    vacations = vacation_stream(spark, tables).select("partition", "offset", F.col("rowtime").alias("ts"), "employee_id", "vacation_days",
                                                      F.col("employee_id").cast("string").alias("key"))
    events = _person_events(spark, tables, *names).withColumnsRenamed({"partition": "_partition", "offset": "_offset"})
    joined = with_last_event(vacations, events, "key", "ts", ["_partition", "_offset"], "person")
    return joined.select("partition", "offset", F.col("ts").alias("rowtime"), "employee_id", "vacation_days", *[f"person.{n}" for n in names])


def welcome_mails(spark: SparkSession, tables: str) -> DataFrame:
    """One mail per member, at the first time that an opted-in signup and an address were both current.

    Signups and addresses are both carried forward along a member's records, so
    the mailing list is known after each of them.
    """
    def events(spec: tuple[str, str], name: str, *fields: str) -> DataFrame:
        topic, ddl = spec
        # Copies stay: they do not change which record is the last.
        records = topic_scan(spark, tables, "delimited_log", topic, ["ts", "rowkey", "value"], distinct=False)
        rows = typed_topic(records.filter(F.col("rowkey").isNotNull()), ddl, keep_deletes=True)
        return rows.select("rowkey", "rowtime", F.struct("rowtime", "partition", "offset", *fields).alias(name))

    both = events(SIGNUPS_WITH_FLAG, "signup", "firstname", "lastname", "email_notifications").unionByName(
        events(CONTACTS, "contact", "email"), allowMissingColumns=True)
    last = both.groupBy("rowkey", "rowtime").agg(F.max("signup").alias("signup"), F.max("contact").alias("contact"))
    known = running_aggregate(range_buckets(last, ["rowkey"], F.unix_micros("rowtime")), ["rowkey"], ["rowtime"], "_chunk",
                              {"_signup": ("max", F.col("signup")), "_contact": ("max", F.col("contact"))})
    listed = known.filter(F.col("_signup.email_notifications") & F.col("_contact.email").isNotNull())
    mail = F.struct(F.col("rowtime").alias("mail_ts"), "_signup.firstname", "_signup.lastname", "_contact.email")
    return listed.groupBy("rowkey").agg(F.min_by(mail, "rowtime").alias("mail")).select("rowkey", "mail.*")


WELCOME_MAILS_SQL = """
WITH rec AS (SELECT DISTINCT * FROM delimited_log WHERE rowkey IS NOT NULL),
split AS (SELECT *, string_split(value, ',') AS f FROM rec),
signup AS (SELECT *, lead(ts) OVER (PARTITION BY rowkey ORDER BY ts, "partition", "offset") AS until FROM split
           WHERE topic = 'member_signups' AND (value IS NULL OR (len(f) = 3 AND lower(f[3]) IN ('true', 'false', '')))),
contact AS (SELECT *, lead(ts) OVER (PARTITION BY rowkey ORDER BY ts, "partition", "offset") AS until FROM split
            WHERE topic = 'member_contact' AND (value IS NULL OR len(f) = 1)),
listed AS (
  SELECT rowkey, greatest(s.ts, c.ts) AS mail_ts, nullif(s.f[1], '') AS firstname, nullif(s.f[2], '') AS lastname, c.value AS email
  FROM signup s JOIN contact c USING (rowkey)
  WHERE lower(s.f[3]) = 'true' AND c.value <> ''
    AND greatest(s.ts, c.ts) < coalesce(least(s.until, c.until), TIMESTAMPTZ '9999-01-01 00:00:00+00'))
SELECT * FROM listed QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY mail_ts) = 1
"""
