"""Continuous SQL over delimited topics: typed vacation and signup streams,
grouped sums, latest rows per row key, a derived opt-in stream and a
365-day join of signups to contacts.

``delimited_log`` records carry ``rowkey`` as key and comma-separated text as
value.  Typed views are registered as temporary views so the same queries can
be written in SQL (``spark.sql``) against batch or streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.aggregates import latest_by_key
from keyflow.operators.joins import interval_pairs
from keyflow.sources.delimited import ddl_columns, parse_delimited
from keyflow.sources.logs import ARRIVAL_ORDER, topic_scan

VACATIONS = ("ksql-test", "employee_id int, name string, vacation_days int")
SIGNUPS_WITH_FLAG = ("member_signups", "firstname string, lastname string, email_notifications boolean")
SIGNUPS = ("member_signups", "firstname string, lastname string")
CONTACTS = ("member_contact", "email string")
JOIN_WITHIN_SECONDS = 365 * 24 * 3600


def typed_topic(records: DataFrame, ddl: str, keep_deletes: bool = False) -> DataFrame:
    """Parse a delimited topic into typed rows.

    Columns: partition, offset, rowtime, rowkey, the declared fields, and
    ``well_formed``.  Null values are dropped unless ``keep_deletes`` (they
    then come through with ``well_formed`` false and ``is_delete`` true);
    malformed records are dropped.
    """
    ok, fields = parse_delimited(F.col("value"), ddl_columns(ddl))
    out = records.select("topic", "partition", "offset", F.col("ts").alias("rowtime"), "rowkey",
                         *fields, ok.alias("well_formed"), F.col("value").isNull().alias("is_delete"))
    keep = F.col("well_formed") | (F.col("is_delete") if keep_deletes else F.lit(False))
    return out.filter(keep)


def delimited_records(spark: SparkSession, tables: str, topic: str) -> DataFrame:
    return topic_scan(spark, tables, "delimited_log", topic, ["ts", "rowkey", "value"])


def stream_rows(spark: SparkSession, tables: str, spec) -> DataFrame:
    topic, ddl = spec
    return typed_topic(delimited_records(spark, tables, topic), ddl)


def vacation_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The vacation topic as typed rows; malformed records are skipped."""
    rows = stream_rows(spark, tables, VACATIONS)
    return rows.select("partition", "offset", "rowtime", "rowkey", "employee_id", "name", "vacation_days")


def malformed_records(spark: SparkSession, tables: str, spec: tuple[str, str] = VACATIONS) -> DataFrame:
    """Records of a delimited topic that do not fit its declared columns."""
    topic, ddl = spec
    recs = delimited_records(spark, tables, topic).filter(F.col("value").isNotNull())
    ok, _ = parse_delimited(F.col("value"), ddl_columns(ddl))
    return recs.filter(~ok).select("partition", "offset", "rowkey", "value")


def sum_by_employee(rows: DataFrame) -> DataFrame:
    """Vacation days per employee id parsed from the value (null ids skipped)."""
    return (rows.filter(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.coalesce(F.sum("vacation_days"), F.lit(0)).cast("long").alias("total_vacation_days")))


def vacation_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total vacation days per employee id."""
    return sum_by_employee(stream_rows(spark, tables, VACATIONS))


def vacation_latest(spark: SparkSession, tables: str) -> DataFrame:
    """The vacation topic as a table keyed by row key (null value deletes)."""
    columns = ["employee_id", "name", "vacation_days", "rowtime"]
    return _current_rows(spark, tables, VACATIONS, columns).select("rowkey", *columns)


def _current_rows(spark: SparkSession, tables: str, spec: tuple[str, str], columns: list[str]) -> DataFrame:
    """The last well-formed or deleting record per row key, without the deleted keys."""
    topic, ddl = spec
    records = topic_scan(spark, tables, "delimited_log", topic, ["ts", "rowkey", "value"], distinct=False)
    rows = typed_topic(records, ddl, keep_deletes=True).withColumn("ts", F.col("rowtime"))
    return latest_by_key(rows, "rowkey", list(ARRIVAL_ORDER), [*columns, "is_delete"]).filter(~F.col("is_delete"))


def mailing_list(spark: SparkSession, tables: str) -> DataFrame:
    """Members whose current signup opts into email, with their current address."""
    signups = _current_rows(spark, tables, SIGNUPS_WITH_FLAG, ["firstname", "lastname", "email_notifications"])
    contacts = _current_rows(spark, tables, CONTACTS, ["email"]).filter(F.col("email").isNotNull())
    return (signups.filter(F.col("email_notifications")).join(contacts.select("rowkey", "email"), "rowkey")
            .select("rowkey", "firstname", "lastname", "email"))


def continuous_select(spark: SparkSession, tables: str) -> DataFrame:
    """All columns of the vacation stream with its row time (ms) and row key."""
    rows = stream_rows(spark, tables, VACATIONS)
    rows.createOrReplaceTempView("vacations")
    return rows.sparkSession.sql(
        "SELECT partition, offset, unix_millis(rowtime) AS rowtime, rowkey, employee_id, name, vacation_days "
        "FROM vacations")


def email_signups(spark: SparkSession, tables: str) -> DataFrame:
    """Signups that opted into email notifications."""
    rows = stream_rows(spark, tables, SIGNUPS_WITH_FLAG)
    return (rows.filter(F.col("email_notifications"))
            .select("partition", "offset", "rowtime", "rowkey", "firstname", "lastname", "email_notifications"))


def member_pairs(signups: DataFrame, contacts: DataFrame,
                 within_seconds: int = JOIN_WITHIN_SECONDS) -> DataFrame:
    """Signup/contact pairs with equal row key at most ``within_seconds`` apart."""
    s = signups.filter(F.col("rowkey").isNotNull()).select(
        "rowkey", "partition", "offset", F.col("rowtime").alias("ts"), "firstname", "lastname")
    c = contacts.filter(F.col("rowkey").isNotNull()).select(
        "rowkey", "partition", "offset", F.col("rowtime").alias("ts"), "email")
    s = s.withColumn("email", F.lit(None).cast("string"))
    c = c.withColumn("firstname", F.lit(None).cast("string")).withColumn("lastname", F.lit(None).cast("string"))
    cols = ("partition", "offset", "ts", "firstname", "lastname", "email")
    pairs = interval_pairs(s, c, within_seconds, key="rowkey", columns=cols)
    return pairs.select(F.col("key").alias("rowkey"),
                        F.col("l_partition").alias("s_partition"), F.col("l_offset").alias("s_offset"),
                        F.col("r_partition").alias("c_partition"), F.col("r_offset").alias("c_offset"),
                        F.col("l_firstname").alias("firstname"), F.col("l_lastname").alias("lastname"),
                        F.col("r_email").alias("email"), F.greatest("l_ts", "r_ts").alias("rowtime"))


def member_email_list(spark: SparkSession, tables: str) -> DataFrame:
    """Member signups joined to contacts on row key within 365 days."""
    return member_pairs(stream_rows(spark, tables, SIGNUPS), stream_rows(spark, tables, CONTACTS))


_INT = r"CASE WHEN f[{i}] = '' THEN NULL ELSE TRY_CAST(f[{i}] AS INTEGER) END"
_INT_OK = r"(f[{i}] = '' OR (regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL))"

_VAC_CTE = f"""
WITH rec AS (SELECT DISTINCT * FROM delimited_log WHERE topic = 'ksql-test'),
s AS (SELECT *, string_split(value, ',') AS f FROM rec WHERE value IS NOT NULL),
v AS (SELECT "partition", "offset", ts AS rowtime, rowkey,
             {_INT.format(i=1)} AS employee_id, CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS name,
             {_INT.format(i=3)} AS vacation_days
      FROM s WHERE len(f) = 3 AND {_INT_OK.format(i=1)} AND {_INT_OK.format(i=3)})
"""

VACATION_STREAM_SQL = _VAC_CTE + """
SELECT "partition", "offset", rowtime, rowkey, employee_id, name, vacation_days FROM v
"""

VACATION_TOTALS_SQL = _VAC_CTE + """
SELECT employee_id, CAST(COALESCE(SUM(vacation_days), 0) AS BIGINT) AS total_vacation_days
FROM v WHERE employee_id IS NOT NULL GROUP BY employee_id
"""

CONTINUOUS_SELECT_SQL = _VAC_CTE + """
SELECT "partition", "offset", epoch_ms(rowtime) AS rowtime, rowkey, employee_id, name, vacation_days FROM v
"""

VACATION_LATEST_SQL = f"""
WITH rec AS (SELECT DISTINCT * FROM delimited_log WHERE topic = 'ksql-test' AND rowkey IS NOT NULL),
s AS (SELECT *, string_split(value, ',') AS f FROM rec),
v AS (SELECT "partition", "offset", ts, rowkey, value IS NULL AS is_delete,
             CASE WHEN value IS NOT NULL THEN {_INT.format(i=1)} END AS employee_id,
             CASE WHEN value IS NOT NULL AND f[2] <> '' THEN f[2] END AS name,
             CASE WHEN value IS NOT NULL THEN {_INT.format(i=3)} END AS vacation_days
      FROM s WHERE value IS NULL OR (len(f) = 3 AND {_INT_OK.format(i=1)} AND {_INT_OK.format(i=3)})),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rowkey ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM v)
SELECT rowkey, employee_id, name, vacation_days, ts AS rowtime FROM r WHERE rn = 1 AND NOT is_delete
"""

EMAIL_SIGNUPS_SQL = """
WITH rec AS (SELECT DISTINCT * FROM delimited_log WHERE topic = 'member_signups' AND value IS NOT NULL),
s AS (SELECT *, string_split(value, ',') AS f FROM rec)
SELECT "partition", "offset", ts AS rowtime, rowkey,
       CASE WHEN f[1] = '' THEN NULL ELSE f[1] END AS firstname,
       CASE WHEN f[2] = '' THEN NULL ELSE f[2] END AS lastname, true AS email_notifications
FROM s WHERE len(f) = 3 AND lower(f[3]) = 'true'
  AND (f[1] IS NOT NULL)
"""

MEMBER_EMAIL_LIST_SQL = """
WITH rec AS (SELECT DISTINCT * FROM delimited_log WHERE value IS NOT NULL AND rowkey IS NOT NULL),
sg AS (SELECT rowkey, "partition", "offset", ts, string_split(value, ',') AS f FROM rec WHERE topic = 'member_signups'),
ct AS (SELECT rowkey, "partition", "offset", ts, string_split(value, ',') AS f FROM rec WHERE topic = 'member_contact')
SELECT sg.rowkey, sg."partition" AS s_partition, sg."offset" AS s_offset, ct."partition" AS c_partition, ct."offset" AS c_offset,
       CASE WHEN sg.f[1] = '' THEN NULL ELSE sg.f[1] END AS firstname,
       CASE WHEN sg.f[2] = '' THEN NULL ELSE sg.f[2] END AS lastname,
       CASE WHEN ct.f[1] = '' THEN NULL ELSE ct.f[1] END AS email,
       greatest(sg.ts, ct.ts) AS rowtime
FROM sg JOIN ct ON sg.rowkey = ct.rowkey
 AND ct.ts >= sg.ts - INTERVAL 365 DAY AND ct.ts <= sg.ts + INTERVAL 365 DAY
WHERE len(sg.f) = 2 AND len(ct.f) = 1
"""

VACATION_MALFORMED_SQL = f"""
WITH rec AS (SELECT DISTINCT * FROM delimited_log WHERE topic = 'ksql-test' AND value IS NOT NULL),
s AS (SELECT *, string_split(value, ',') AS f FROM rec)
SELECT "partition", "offset", rowkey, value FROM s
WHERE NOT (len(f) = 3 AND {_INT_OK.format(i=1)} AND {_INT_OK.format(i=3)})
"""

MAILING_LIST_SQL = """
WITH rec AS (SELECT DISTINCT * FROM delimited_log WHERE rowkey IS NOT NULL),
split AS (SELECT *, string_split(value, ',') AS f FROM rec),
signup AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rowkey ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM split
           WHERE topic = 'member_signups' AND (value IS NULL OR (len(f) = 3 AND lower(f[3]) IN ('true', 'false', '')))),
contact AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY rowkey ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM split
            WHERE topic = 'member_contact' AND (value IS NULL OR len(f) = 1))
SELECT rowkey, nullif(s.f[1], '') AS firstname, nullif(s.f[2], '') AS lastname, c.value AS email
FROM signup s JOIN contact c USING (rowkey)
WHERE s.rn = 1 AND c.rn = 1 AND lower(s.f[3]) = 'true' AND c.value <> ''
"""
