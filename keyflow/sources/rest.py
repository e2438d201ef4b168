"""REST produce payloads: ``{"records": [{"key": …, "value": …}, …]}``.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), so
keys and values of any JSON type survive unchanged and are re-emitted as JSON
text.  A request is accepted when its content type is the JSON embedded
format and its body is an object whose ``records`` member is an array of
objects; otherwise the whole request is rejected with a reason.  Of a member
name that an object repeats, the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP_LAST_OF_REPEATED = "spark.sql.variant.allowDuplicateKeys"
JSON_CONTENT_TYPE = "application/vnd.kafka.json.v2+json"


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def parse_requests(requests: DataFrame, body: str = "body", content_type: str = "content_type") -> DataFrame:
    """Add ``records`` (array of variants, null when rejected) and ``reject_reason``.

    Switches the session to accept repeated member names, which Spark reads
    when it plans the query.
    """
    requests.sparkSession.conf.set(KEEP_LAST_OF_REPEATED, "true")
    doc = F.try_parse_json(F.col(body))
    records = F.try_variant_get(doc, "$.records", "array<variant>")
    all_objects = F.forall(records, _is_object)
    reason = (F.when(F.col(content_type) != JSON_CONTENT_TYPE, "unsupported content type")
              .when(doc.isNull(), "malformed json")
              .when(~_is_object(doc), "body is not an object")
              .when(records.isNull(), "records is not an array")
              .when(~all_objects, "record is not an object"))
    return requests.withColumn("records", F.when(reason.isNull(), records)).withColumn("reject_reason", reason)


def _member_json(item: Column, name: str) -> Column:
    v = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def explode_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of accepted requests: ``pos``, ``key_json``, ``value_json``."""
    items = parsed.filter(F.col("reject_reason").isNull()).select(
        *keep, F.posexplode("records").alias("pos", "_item"))
    return items.select(*keep, F.col("pos").cast("int").alias("pos"),
                        _member_json(F.col("_item"), "key").alias("key_json"),
                        _member_json(F.col("_item"), "value").alias("value_json"))
