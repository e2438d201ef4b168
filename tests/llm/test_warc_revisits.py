import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from keyflow.llm.warc_revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, type string, status int, url string, date timestamp, headers array<struct<name: string, value: string>>"
DAY = datetime(2024, 1, 1)


def plain(records):
    """The same outcome, looking through all records for each revisit."""
    out = []
    for i, kind, status, url, date, headers in records:
        if (kind, status) != ("revisit", 304):
            continue
        earlier = [r for r in records if r[1:3] == ("response", 200) and url and date and r[3] == url and r[4] and r[4] < date]
        best = max(earlier, key=lambda r: (r[4], r[0]), default=None)
        if best is None:
            out.append((i, "no earlier response", None))
            continue
        a, b = dict(headers or []), dict(best[5] or [])
        same = next((a[k] == b[k] for k in ("ETag", "Last-Modified") if k in a and k in b), None)
        out.append((i, {True: "resolved", False: "validators differ", None: "no common validator"}[same], best[0] if same else None))
    return sorted(out, key=str)


def test_matches_plain_search(spark):
    rng = random.Random(1)
    records = []
    for i in range(1500):
        kind, status = rng.choice([("response", 200), ("response", 404), ("revisit", 304), ("revisit", 304), ("revisit", 200)])
        url = rng.choice(["http://hot.example/"] * 6 + [f"http://h{rng.randrange(40)}.example/", None])
        headers = [(k, str(rng.randrange(2))) for k in ("ETag", "Last-Modified") if rng.random() < 0.7]
        records.append((i, kind, status, url, DAY + timedelta(hours=rng.randrange(300)) if rng.random() < 0.97 else None, headers or None))
    got = resolve_revisits(spark.createDataFrame(records, SCHEMA)).select("record_id", "outcome", "original_id").collect()
    assert sorted(map(tuple, got), key=str) == plain(records)


def test_merges_permitted_headers(spark):
    records = [(1, "response", 200, "HTTP://A.example:80", DAY, [("ETag", 'W/"x"'), ("Content-Length", "9"), ("Vary", "a"), ("Vary", "b"), ("Age", "1")]),
               (2, "revisit", 304, "http://a.example/#top", DAY + timedelta(1), [("etag", '"x"'), ("Content-Length", "0"), ("AGE", "2"), ("Expires", "never")])]
    row = resolve_revisits(spark.createDataFrame(records * 2, SCHEMA)).collect()
    assert len(row) == 2 and row[0].original_id == 1
    assert [tuple(h) for h in row[0].headers] == [("content-length", "9"), ("vary", "a"), ("vary", "b"), ("etag", '"x"'), ("age", "2"), ("expires", "never")]


def test_canonical_urls(spark):
    urls = {"HTTP://Ex.COM:80/A?b=2&a=1#x": "http://ex.com/A?a=1&b=2", "https://u:p@ex.com:443": "https://ex.com/", "https://ex.com:80/": "https://ex.com:80/", " not a url ": "not a url", "": "", None: None}
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in got] == list(urls.values())


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
