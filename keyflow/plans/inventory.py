"""Inventory purchases: totals per product, their changelog and the latest
value per product, from the purchase topic of ``purchase_log``.

Keys are product names stored as produced (case and white space matter);
values are quantities as text.  A value counts as its integer only when it is
an optional sign and ASCII digits in the 32-bit range; anything else counts 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import int_or_zero, strict_int
from keyflow.operators.aggregates import latest_by_key
from keyflow.operators.running import range_buckets, running_aggregate
from keyflow.sources.logs import ARRIVAL_ORDER, RECORD_ID, distinct_records, read_table, topic_scan

PURCHASE_TOPIC = "inventory_purchases"


def purchases(spark: SparkSession, tables: str, topic: str = PURCHASE_TOPIC,
              distinct: bool = True) -> DataFrame:
    """Purchase records of ``topic`` with a non-null key, quantity parsed.

    Each record once, unless ``distinct`` is false (the caller then removes
    copies itself).
    """
    recs = read_table(spark, tables, "purchase_log").filter((F.col("topic") == topic) & F.col("key").isNotNull())
    # Parsed before copies are removed, so that no value text is shuffled.
    recs = recs.select(*RECORD_ID, "ts", "key", int_or_zero("value").alias("quantity"),
                       strict_int("value").isNotNull().alias("parsed"))
    return distinct_records(recs) if distinct else recs


def inventory_totals(spark: SparkSession, tables: str, topic: str = PURCHASE_TOPIC) -> DataFrame:
    """Total quantity per product; unparsable quantities count as zero."""
    return (purchases(spark, tables, topic)
            .groupBy(F.col("key").alias("product"))
            .agg(F.sum("quantity").cast("long").alias("total_quantity")))


def write_inventory_totals(spark: SparkSession, tables: str, out: str) -> dict:
    """Write the totals as the ``total_purchases`` table and report bad values.

    Returns counts of records and of values that were not integers, gathered
    in the same pass as the totals (an ``Observation``, no extra scan).
    """
    obs = Observation("purchase_values")
    recs = purchases(spark, tables).observe(
        obs, F.count(F.lit(1)).alias("records"),
        F.sum((~F.col("parsed")).cast("long")).alias("unparsable_values"))
    totals = recs.groupBy(F.col("key").alias("product")).agg(
        F.sum("quantity").cast("long").alias("total_quantity"))
    totals.write.mode("overwrite").parquet(f"{out.rstrip('/')}/total_purchases")
    return dict(obs.get)


def inventory_totals_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Running total per product after every purchase record (caching off)."""
    recs = range_buckets(purchases(spark, tables, distinct=False), ["key"], F.unix_micros("ts"))
    out = running_aggregate(recs, ["key"], list(ARRIVAL_ORDER), "_chunk",
                            {"total_quantity": ("sum", F.col("quantity").cast("long"))},
                            distinct_on=list(RECORD_ID))
    return out.select("topic", "partition", "offset", F.col("key").alias("product"),
                      "quantity", "total_quantity")


def latest_value_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """The purchase topic read as a table: last value per product, null deletes."""
    recs = topic_scan(spark, tables, "purchase_log", PURCHASE_TOPIC, ["ts", "key", "value"], distinct=False)
    latest = latest_by_key(recs, "key", list(ARRIVAL_ORDER), ["value", "ts", "partition", "offset"],
                           tombstone="value")
    return latest.select(F.col("key").alias("product"), "value", "ts", "partition", "offset")


def purchase_log_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Records a dump holds more than once, with their number of copies."""
    log = read_table(spark, tables, "purchase_log").select(*RECORD_ID)
    return (log.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def write_deduplicated_log(spark: SparkSession, tables: str, out: str) -> None:
    """Write the purchase log with every record once, partitioned by topic."""
    log = distinct_records(read_table(spark, tables, "purchase_log"))
    log.write.mode("overwrite").partitionBy("topic").parquet(out)


_PURCHASES_CTE = """
WITH rec AS (SELECT DISTINCT * FROM purchase_log WHERE topic = 'inventory_purchases' AND key IS NOT NULL),
p AS (SELECT *, COALESCE(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 0) AS quantity FROM rec)
"""

INVENTORY_TOTALS_SQL = _PURCHASES_CTE + """
SELECT key AS product, CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM p GROUP BY key
"""

INVENTORY_TOTALS_CHANGELOG_SQL = _PURCHASES_CTE + """
SELECT topic, "partition", "offset", key AS product, quantity,
       CAST(SUM(quantity) OVER (PARTITION BY key ORDER BY ts, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_quantity
FROM p
"""

LATEST_BY_KEY_SQL = """
WITH rec AS (SELECT DISTINCT * FROM purchase_log WHERE topic = 'inventory_purchases' AND key IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY key ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn FROM rec)
SELECT key AS product, value, ts, "partition", "offset" FROM r WHERE rn = 1 AND value IS NOT NULL
"""

PURCHASE_LOG_DEDUPE_SQL = """
SELECT topic, "partition", "offset", COUNT(*) AS copies FROM purchase_log
GROUP BY topic, "partition", "offset" HAVING COUNT(*) >= 2
"""
