"""Transaction log files: load ``product:quantity`` lines as purchase records,
copy apple lines to a second topic, total them, report deliveries, and stream
raw lines as keyless records.

``transaction_lines`` holds the lines of the files (file, line_no, line); a
(file, line_no) present twice is one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import int_or_zero
from keyflow.session import scratch_path
from keyflow.sinks.topics import read_topic, with_landing, write_topic
from keyflow.sources.lines import reject_reason, split_key_value, strip_carriage_return
from keyflow.sources.logs import distinct_records, read_table

MAIN_TOPIC = "inventory-purchases"
APPLE_TOPIC = "apple-purchases"
APPLE_KEY = "apples"


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_records(read_table(spark, tables, "transaction_lines"), ["file", "line_no"])


def load_lines(lines: DataFrame) -> DataFrame:
    """Loaded records (topic, file, line_no, key, value); apple lines twice."""
    loads, key, value = split_key_value(F.col("line"))
    parsed = lines.filter(loads).select("file", "line_no", key.alias("key"), value.alias("value"))
    topics = F.array_compact(F.array(F.lit(MAIN_TOPIC),
                                     F.when(F.col("key") == APPLE_KEY, F.lit(APPLE_TOPIC))))
    return parsed.select(F.explode(topics).alias("topic"), "file", "line_no", "key", "value")


def transaction_log_load(spark: SparkSession, tables: str) -> DataFrame:
    """Transaction lines loaded as keyed purchase records on their topics."""
    return load_lines(_lines(spark, tables))


def transaction_log_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that cannot load, with file, line_no and the reason."""
    lines = _lines(spark, tables)
    return (lines.withColumn("reason", reject_reason(F.col("line")))
            .filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason"))


def write_transaction_log(spark: SparkSession, tables: str, topics_out: str, rejects_out: str) -> None:
    """Write loaded records to their topics and rejected lines to a rejects folder."""
    recs = transaction_log_load(spark, tables)
    write_topic(with_landing(recs, F.col("topic"), spread=F.col("line_no")), topics_out)
    transaction_log_rejects(spark, tables).write.mode("append").parquet(rejects_out)


def transaction_log_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total quantity per product over the loaded main-topic records."""
    recs = transaction_log_load(spark, tables).filter(F.col("topic") == MAIN_TOPIC)
    return (recs.groupBy(F.col("key").alias("product"))
            .agg(F.sum(int_or_zero("value")).cast("long").alias("total_quantity")))


def delivery_report(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Send the loaded records, read the topics back and report each record.

    A record is delivered when exactly one copy landed; its landed partition
    and offset are those the sink assigned.  A failing write raises, failing
    the job with the sink's error.  ``out`` defaults to a fresh folder under
    the session's checkpoint folder.
    """
    out = out or scratch_path(spark, "delivery")
    sent = transaction_log_load(spark, tables)
    write_topic(with_landing(sent, F.col("topic"), spread=F.col("line_no")), out)
    landed = (read_topic(spark, out)
              .groupBy("topic", "file", "line_no")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min("partition").alias("landed_partition"),
                   F.min("offset").alias("landed_offset")))
    report = sent.select("topic", "file", "line_no").join(landed, ["topic", "file", "line_no"], "left")
    delivered = F.coalesce(F.col("copies") == 1, F.lit(False))
    return report.select(
        "topic", "file", "line_no", delivered.alias("delivered"),
        F.when(delivered, F.col("landed_partition")).cast("int").alias("landed_partition"),
        F.when(delivered, F.col("landed_offset")).cast("long").alias("landed_offset"),
        F.when(delivered, F.lit(None).cast("string"))
         .when(F.col("copies").isNull(), "not found in topic")
         .otherwise(F.format_string("%d copies landed", F.col("copies"))).alias("error"))


def file_line_source(spark: SparkSession, tables: str, topic: str = "connect-test") -> DataFrame:
    """Lines as keyless records, one per line, trailing carriage return removed."""
    lines = _lines(spark, tables)
    return lines.select("file", "line_no", F.lit(None).cast("string").alias("key"),
                        strip_carriage_return(F.col("line")).alias("value"))


_LOADED_CTE = """
WITH l AS (SELECT DISTINCT file, line_no, line FROM transaction_lines),
s AS (SELECT file, line_no, string_split(regexp_replace(line, ':+$', ''), ':') AS f FROM l),
ok AS (SELECT file, line_no, f[1] AS key, f[2] AS value FROM s WHERE len(f) >= 2)
"""

TRANSACTION_LOG_LOAD_SQL = _LOADED_CTE + """
SELECT 'inventory-purchases' AS topic, file, line_no, key, value FROM ok
UNION ALL
SELECT 'apple-purchases' AS topic, file, line_no, key, value FROM ok WHERE key = 'apples'
"""

TRANSACTION_LOG_TOTALS_SQL = _LOADED_CTE + """
SELECT key AS product,
       CAST(SUM(COALESCE(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 0)) AS BIGINT) AS total_quantity
FROM ok GROUP BY key
"""

FILE_LINE_SOURCE_SQL = """
SELECT file, line_no, CAST(NULL AS VARCHAR) AS key,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
FROM (SELECT DISTINCT file, line_no, line FROM transaction_lines)
"""

TRANSACTION_LOG_REJECTS_SQL = r"""
WITH l AS (SELECT DISTINCT file, line_no, line FROM transaction_lines),
s AS (SELECT *, string_split(regexp_replace(line, ':+$', ''), ':') AS f FROM l)
SELECT file, line_no, line,
       CASE WHEN regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank'
            WHEN strpos(line, ':') = 0 THEN 'no separator' ELSE 'missing value' END AS reason
FROM s WHERE len(f) < 2
"""
