"""Compare the feeds that report the same purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.avro_records import avro_purchase_totals
from keyflow.plans.inventory import PURCHASE_TOPIC, inventory_totals
from keyflow.plans.transactions import MAIN_TOPIC, transaction_log_totals
from keyflow.sources.logs import read_table


def purchase_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Each product's total quantity in five feeds, and the gap between the largest and the smallest.

    A feed without the product has a null total, which counts 0 in ``gap``.
    """
    source = read_table(spark, tables, "source_purchases").groupBy("product").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("total_quantity"))
    feeds = {
        "underscore_topic": inventory_totals(spark, tables, PURCHASE_TOPIC),
        "hyphen_topic": inventory_totals(spark, tables, MAIN_TOPIC),
        "files": transaction_log_totals(spark, tables),
        "avro": avro_purchase_totals(spark, tables),
        "source_table": source,
    }
    totals = None
    for name, feed in feeds.items():
        column = feed.select("product", F.col("total_quantity").alias(name))
        totals = totals.unionByName(column, allowMissingColumns=True) if totals else column
    side_by_side = totals.filter(F.col("product").isNotNull()).groupBy("product").agg(*[F.max(name).alias(name) for name in feeds])
    counted = [F.coalesce(name, F.lit(0)) for name in feeds]
    return side_by_side.withColumn("gap", F.greatest(*counted) - F.least(*counted))


#: Reads the decoded purchases of the Avro topic as ``avro_purchases``.
PURCHASE_RECONCILIATION_SQL = """
WITH q AS (SELECT topic, key, COALESCE(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 0) AS n
           FROM (SELECT DISTINCT * FROM purchase_log)),
l AS (SELECT string_split(regexp_replace(line, ':+$', ''), ':') AS f FROM (SELECT DISTINCT file, line_no, line FROM transaction_lines)),
feeds AS (
  SELECT key AS product, topic AS feed, n FROM q
  UNION ALL SELECT f[1], 'files', COALESCE(CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END, 0) FROM l WHERE len(f) >= 2
  UNION ALL SELECT product, 'avro', quantity FROM avro_purchases
  UNION ALL SELECT product, 'source', COALESCE(quantity, 0) FROM source_purchases),
wide AS (SELECT product, CAST(SUM(n) FILTER (feed = 'inventory_purchases') AS BIGINT) AS underscore_topic,
       CAST(SUM(n) FILTER (feed = 'inventory-purchases') AS BIGINT) AS hyphen_topic, CAST(SUM(n) FILTER (feed = 'files') AS BIGINT) AS files,
       CAST(SUM(n) FILTER (feed = 'avro') AS BIGINT) AS avro, CAST(SUM(n) FILTER (feed = 'source') AS BIGINT) AS source_table
FROM feeds WHERE product IS NOT NULL GROUP BY product)
SELECT *, greatest(coalesce(underscore_topic, 0), coalesce(hyphen_topic, 0), coalesce(files, 0), coalesce(avro, 0), coalesce(source_table, 0))
        - least(coalesce(underscore_topic, 0), coalesce(hyphen_topic, 0), coalesce(files, 0), coalesce(avro, 0), coalesce(source_table, 0)) AS gap
FROM wide
"""
