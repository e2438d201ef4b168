"""Resolve not-modified revisit records of web archives.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Each is joined, as of its date, to the latest earlier full response for the
same canonical URL.  If the validators agree, the stored response stands for
the page again, with the headers that a 304 may update (RFC 9111, 3.2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that belong to one connection or describe the stored body: an update leaves them alone.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate", "proxy-authentication-info",
                "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """A URL with scheme and host in lower case, no default port, user or fragment, "/" for an empty path and sorted parameters.

    Null stays null; what has no scheme and host is only trimmed.
    """
    url = F.trim(url)
    part = lambda i: F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?", i)
    scheme, query = F.lower(part(1)), part(4)
    host = F.regexp_replace(F.lower(part(2)), F.when(scheme == "https", F.lit(r"\.?(:443|:)?$")).otherwise(F.lit(r"\.?(:80|:)?$")), F.lit(""))
    sorted_query = F.when(query != "", F.concat(F.lit("?"), F.array_join(F.array_sort(F.split(query, "&")), "&"))).otherwise("")
    return F.when(scheme == "", url).otherwise(F.concat(scheme, F.lit("://"), host, F.when(part(3) == "", "/").otherwise(part(3)), sorted_query))


def _header(headers: Column, name: str) -> Column:
    """The last value of a header, or null."""
    return F.try_element_at(F.filter(headers, lambda h: h["name"] == name), F.lit(-1))["value"]


def _merged(stored: Column, update: Column) -> Column:
    allowed = F.filter(update, lambda u: ~u["name"].isin(KEPT_HEADERS))
    return F.concat(F.filter(stored, lambda s: ~F.exists(allowed, lambda a: a["name"] == s["name"])), allowed)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each not-modified revisit: the response that it stands for, or why there is none.

    ``records``: ``record_id``, ``type`` (``response`` or ``revisit``),
    ``status``, ``url``, ``date`` and ``headers`` (an array of name and value,
    as received; names may repeat).  Full responses have status 200; revisits
    with another status than 304 are left out.

    ``outcome`` is ``resolved``, ``no earlier response``, ``validators differ``
    or ``no common validator``: the entity tag decides if both records have one
    (weak and strong tags compare alike), else the date of last modification.
    Only a strictly earlier response counts; of several at one time, the one
    with the largest record id.  A record without URL or date is never found
    and never resolved.  Repeated revisit records each get a row.

    Records are sorted by URL and date in ranges, and only the last response of
    each range is carried on, so that a URL with a third of all captures is
    shared by many tasks.
    """
    names = F.transform(F.coalesce("headers", F.expr("cast(array() as array<struct<name: string, value: string>>)")), lambda h: F.struct(F.lower(F.trim(h["name"])).alias("name"), h["value"].alias("value")))
    full = (F.col("type") == "response") & (F.col("status") == 200)
    rows = records.where(full | (F.col("type") == "revisit") & (F.col("status") == 304)).select("record_id", canonical_url(F.col("url")).alias("url"), "date", names.alias("headers"), full.alias("full"))
    order = ["date", "full", "record_id"]  # a response at the time of a revisit comes after it
    # Rows without a URL are spread by their id: they match nothing.
    ranged = rows.repartitionByRange("url", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    response = F.when(F.col("full"), F.struct("record_id", "date", "headers"))
    own = F.last(response, ignorenulls=True).over(Window.partitionBy("part", "url").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    tails = ranged.where("full and url is not null and date is not null").groupBy("part", "url").agg(F.max_by(F.struct("record_id", "date", "headers"), F.struct("date", "record_id")).alias("tail"))
    parts = ranged.where("url is not null").select("part", "url").distinct().join(tails, ["part", "url"], "left")
    carried = F.last("tail", ignorenulls=True).over(Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    found = ranged.withColumn("own", own).where("not full").join(parts.select("part", "url", carried.alias("carried")), ["part", "url"], "left")
    found = found.withColumn("original", F.when(F.col("url").isNotNull() & F.col("date").isNotNull(), F.coalesce(F.when(F.col("own.date").isNotNull(), F.col("own")), F.col("carried"))))
    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    same = F.coalesce(tag(F.col("headers")) == tag(F.col("original.headers")), _header(F.col("headers"), "last-modified") == _header(F.col("original.headers"), "last-modified"))
    outcome = F.when(F.col("original").isNull(), "no earlier response").when(same, "resolved").when(~same, "validators differ").otherwise("no common validator")
    resolved = lambda c: F.when(F.col("outcome") == "resolved", c)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "date", "outcome", resolved(F.col("original.record_id")).alias("original_id"), resolved(F.col("original.date")).alias("original_date"),
        resolved(_merged(F.col("original.headers"), F.col("headers"))).alias("headers"))
