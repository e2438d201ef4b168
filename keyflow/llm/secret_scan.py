"""Find secrets in texts: known formats by pattern, others by how random they look.

Long tokens without a known format go through a battery of randomness tests
over the alphabet of their inferred encoding: chi-squared for uniform use of
its characters, the number of runs of one kind of character, and serial
correlation.  Those that pass are weighed against ordinary text: the likelihood
ratio of a random token to one that keeps to one kind of character.  Longer
tokens carry more evidence.  The cut-off over all tokens of the corpus keeps
the share of false discoveries below ``fdr`` (the e-value form of
Benjamini-Hochberg; Wang and Ramdas, 2022), so it rises with the number of
tokens looked at.

All of it is SQL functions on one row a text; only a histogram of evidence is
gathered over the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known formats.  Where a minimum length could be put into the pattern without changing what it finds, it is.
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
ASSIGNED_CHARS = 6

#: A token: 20 or more characters of the base64 alphabets.
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
LOWER, UPPER, DIGITS, SIGNS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "+/_-"
#: Encodings, the narrowest first: a pattern of the whole token and the alphabet in the order of its values.
ENCODINGS = [("^[0-9]+$", DIGITS), ("^[0-9a-f]+$", DIGITS + LOWER[:6]), ("^[0-9A-F]+$", DIGITS + UPPER[:6]),
             ("^[A-Z2-7]+$", UPPER + DIGITS[2:8]), ("^[0-9a-z]+$", DIGITS + LOWER), ("^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
             ("", UPPER + LOWER + DIGITS + SIGNS)]
#: Least p-value of each randomness test.
REJECT = 0.003
#: In ordinary tokens, at most how likely the next character is of the same kind, a lower-case letter after an
#: upper-case one, an upper-case one after a lower-case one, or any other change of kind.
STAY, DOWN, UP, CHANGE = 0.8, 0.45, 0.05, 0.05

#: Evidence beyond this many bits counts as this much, so that the histogram stays small.
MOST_BITS = 200


#: Matches whose places are listed together: an array is copied with each entry that is appended to it.
PLACES_AT_ONCE = 500


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _places(found: Column, gaps: Column) -> Column:
    """Matches with their start, from the texts between them."""
    none = "cast(array() as array<%s>)"
    place = "struct<start: int, match: string>"

    def add(a: Column, x: Column) -> Column:
        start = a["at"] + F.length(x["gap"])
        listed = F.when(x["match"].isNull(), a["out"]).otherwise(F.array_append(a["out"], F.struct(start.alias("start"), x["match"].alias("match"))))
        return F.struct((start + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"), listed.alias("out"))

    def add_part(a: Column, part: Column) -> Column:
        listed = F.aggregate(part, F.struct(a["at"].alias("at"), F.expr(none % place).alias("out")), add)
        return _let(listed, lambda p: F.struct(p["at"].alias("at"), F.array_append(a["out"], p["out"]).alias("out")))

    def parts(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(steps), F.lit(PLACES_AT_ONCE)), lambda i: F.slice(steps, i, PLACES_AT_ONCE))

    steps = F.arrays_zip(found.alias("match"), gaps.alias("gap"))
    return F.aggregate(_let(steps, parts), F.struct(F.lit(0).alias("at"), F.expr(none % f"array<{place}>").alias("out")), add_part, lambda a: F.flatten(a["out"]))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _alphabet(token: Column) -> Column:
    choice = F.lit(ENCODINGS[-1][1])
    for pattern, alphabet in reversed(ENCODINGS[:-1]):
        choice = F.when(token.rlike(pattern), alphabet).otherwise(choice)
    return choice


def _evidence(token: Column) -> Column:
    """Bits of evidence that a token is random rather than text; null if a randomness test rejects it."""
    kinds = F.translate(token, UPPER + LOWER + DIGITS + SIGNS, "A" * 26 + "a" * 26 + "0" * 10 + "+" * 4)
    facts = F.struct(F.length(token).cast("double").alias("n"), _alphabet(token).alias("alphabet"), F.split(token, "").alias("chars"),
                     F.length(F.regexp_replace(kinds, r"(.)\1*", "x")).cast("double").alias("runs"),
                     *[((F.length(kinds) - F.length(F.replace(kinds, F.lit(k), F.lit("")))) / len(k)).alias(name)
                       for name, k in (("upper", "A"), ("lower", "a"), ("digits", "0"), ("signs", "+"), ("down", "Aa"), ("up", "aA"))])

    def judge(f: Column) -> Column:
        size, n = F.length(f["alphabet"]).cast("double"), f["n"]
        equal = F.aggregate(F.array_distinct(f["chars"]), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2)))
        free = size - 1
        chi = _tail((F.pow((size * equal / n - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
        pairs = f["upper"] * f["upper"] + f["lower"] * f["lower"] + f["digits"] * f["digits"] + f["signs"] * f["signs"]
        differ = F.greatest(1 - pairs / (n * n), F.lit(0.0))  # two random places hold different kinds
        runs = F.when(differ == 0, 1.0).otherwise(2 * _tail(F.abs(f["runs"] - 1 - (n - 1) * differ) / F.sqrt((n - 1) * differ * (1 - differ) + 1)))
        mean, spread = (size + 1) / 2, (size * size - 1) / 12
        values = F.transform(f["chars"], lambda c: F.position(c, f["alphabet"]) - mean)
        turn = F.aggregate(values, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("last")), lambda a, v: F.struct((a["sum"] + a["last"] * v).alias("sum"), v.cast("double").alias("last")), lambda a: a["sum"])
        serial = 2 * _tail(F.abs(turn) / (spread * F.sqrt(n - 1)))
        log2 = lambda x: F.log2(F.greatest(x, F.lit(1e-9)))
        per_kind = sum((f[name] * math.log2(len(k)) for name, k in (("upper", UPPER), ("lower", LOWER), ("digits", DIGITS), ("signs", SIGNS))), F.lit(0.0))
        other = f["runs"] - 1 - f["down"] - f["up"]
        bits = (per_kind - n * log2(size) - (n - f["runs"]) * math.log2(STAY) - f["down"] * math.log2(DOWN) - f["up"] * math.log2(UP)
                - other * math.log2(CHANGE))
        return F.when((chi > REJECT) & (runs > REJECT) & (serial > REJECT), F.least(bits, F.lit(MOST_BITS)))

    return _let(facts, judge)


def evidence_needed(histogram: list[tuple[int, int]], tokens: int, fdr: float) -> float:
    """Least evidence at which the tokens found hold at most a share of ``fdr`` false ones.

    ``histogram``: (whole bits, tokens).  Infinite if no cut-off will do.
    """
    best, found = math.inf, 0
    for bits, n in sorted(histogram, reverse=True):
        found += n
        if 2.0 ** min(bits, 1000) * fdr * found >= tokens:
            best = bits
    return best


def scan_secrets(docs: DataFrame, fdr: float = 0.05, text: str = "text") -> DataFrame:
    """Each row of ``docs``, its text replaced by ``spans``: start, end (exclusive, in code points) and kind of every secret, by start.

    Kinds: ``assign`` (a value given to a name like password), ``access``
    (access key ids), ``hex`` (24 or more hex digits) and ``random`` (any other
    token that passes the randomness tests and does not touch one of the
    others).  Matches of one kind never overlap.  Null and empty texts have
    none.  Columns named ``spans`` or like the working columns are replaced.
    """
    own = ["spans", "__text", "__tokens", "__base", "__random", "__n", *[f"__{k}" for k in PATTERNS]]
    work = docs.drop(*own).withColumn("__text", F.coalesce(text, F.lit("")))
    work = work.withColumns({f"__{k}": F.regexp_extract_all("__text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()} | {"__tokens": F.regexp_extract_all("__text", F.lit(TOKEN), F.lit(0))})

    def places(name: str, pattern: str) -> Column:
        return F.when(F.size(name) > 0, _places(F.col(name), F.split("__text", pattern, -1))).otherwise(F.expr("cast(array() as array<struct<start: int, match: string>>)"))

    def span(x: Column, rank: int, kind: str) -> Column:
        return F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), (x["start"] + F.length(x["match"])).alias("end"), F.lit(kind).alias("kind"))

    def base(kind: str, rank: int) -> Column:
        found = places(f"__{kind}", PATTERNS[kind])
        if kind == "assign":
            found = F.filter(found, lambda x: F.length(F.regexp_extract(x["match"], ASSIGN, 1)) >= ASSIGNED_CHARS)
        return F.transform(found, lambda x: span(x, rank, kind))

    tokens = F.transform(places("__tokens", TOKEN), lambda x: F.struct(span(x, len(PATTERNS), "random").alias("span"), _evidence(x["match"]).alias("bits")))
    marked = work.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in own and c != text], F.size("__tokens").alias("__n"),
        F.array_sort(F.concat(*[base(k, i) for i, k in enumerate(PATTERNS)])).alias("__base"), F.filter(tokens, lambda x: x["bits"] > 0).alias("__random")).checkpoint()
    looked_at = marked.agg(F.sum("__n")).first()[0] or 0
    histogram = marked.select(F.explode("__random.bits").alias("bits")).groupBy(F.floor("bits")).count().collect()
    least = evidence_needed([tuple(r) for r in histogram], looked_at, fdr)
    apart = lambda x: ~F.exists("__base", lambda y: (x["span"]["start"] < y["end"]) & (y["start"] < x["span"]["end"]))
    found = F.transform(F.filter("__random", lambda x: (x["bits"] >= least) & apart(x)), lambda x: x["span"])
    spans = F.transform(F.array_sort(F.concat("__base", found)), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    return marked.withColumn("spans", spans).drop(*own[1:])


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: secrets of each known format, the hash of their places, and the places of all secrets found."""
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *map(number, PATTERNS),
        F.sha2(joined(F.filter("spans", lambda x: x["kind"] != "random")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
