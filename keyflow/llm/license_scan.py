"""Find licences in texts: well-known phrases, and wording that matches a licence template."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.license_templates import LICENSES, NOTICES, WORD_TABLE, compile_template, creative_commons

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
COLUMNS = "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, score double, matches array<struct<first: long, last: long, label: string>>"


def places(joined: bytes, wanted: list[bytes]) -> list[int]:
    """Word positions at which the wanted words stand one after the other; ``joined``: words between single spaces."""
    phrase, found, at, word, before = b" %b " % b" ".join(wanted), [], -1, 0, 0
    while (at := joined.find(phrase, at + 1)) >= 0:
        word += joined.count(b" ", before, at)
        before = at
        found.append(word)
    return found


class Scanner:
    """The phrases and templates, ready to use in a task."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.phrases = [(label, phrase.encode().split()) for phrase, label in phrases.items()]
        self.templates = []
        for label, template in templates:
            automaton, runs = compile_template(template)
            self.templates.append((label, automaton, runs, sum(map(len, runs))))
        #: A text without any of these words holds no phrase and no template.
        self.needed = {max(p, key=len) for _, p in self.phrases} | {max((w for r in t[2] for w in r), key=len) for t in self.templates}

    def starts(self, joined: bytes, automaton, runs: list[list[bytes]]) -> list[int]:
        """Where a match may begin: at the words that a match can begin with, if all mandatory runs are there."""
        if not all(b" %b " % b" ".join(r) in joined for r in runs):
            return []
        first = {automaton.word[s][0] for s in automaton.closure({0}) if s in automaton.word}
        return sorted({i for word in first for i in places(joined, [word])})

    def scan(self, text: str | None) -> tuple:
        words = (text or "").encode().translate(WORD_TABLE)
        if not any(w in words for w in self.needed):
            return len(words.split()), 0, None, None, [], [], 0.0, []
        words = words.split()
        joined = b" %b " % b" ".join(words)
        base = [(i, label) for label, phrase in self.phrases for i in places(joined, phrase)]
        matches, most, score = [], {}, 0.5 if base else 0.0
        for label, automaton, runs, mandatory in self.templates:
            after = 0
            for start in self.starts(joined, automaton, runs):
                if start >= after and (end := automaton.match(words, start)) >= 0:
                    matches.append((mandatory, {"first": start, "last": end, "label": label}))
                    most[start] = max(most.get(start, 0), mandatory)
                    after, score = end, max(score, 1 - 0.4 / mandatory)
        matches = [m for mandatory, m in matches if mandatory == most[m["first"]]]
        at = [i for i, _ in base]
        return (len(words), len(base), min(at, default=None), max(at, default=None), sorted({x for _, x in base}),
                sorted({x for _, x in base} | {m["label"] for m in matches}), score, sorted(matches, key=lambda m: (m["first"], m["last"], m["label"])))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """Each row of ``docs``, its text replaced by what licences it names or holds.

    ``n_base``, ``first_word`` and ``last_word``: the places of the phrases, and
    the smallest and largest word at which one starts (words count from 0).
    ``matches``: word ranges that match a whole template; its mandatory wording
    must be there exactly, in order, with nothing between.  Of templates that
    match from the same word on, the one with most mandatory words counts: "CC
    BY-SA" is no "CC BY".  ``base_labels`` are those of phrases, ``labels`` of
    both, distinct and sorted.  ``score`` is 0 without a licence, 0.5 for a
    phrase alone, and nears 1 with the number of mandatory words of a matched
    template.

    Null and empty texts have no words.  Columns of the input that have the
    name of an added one are replaced.
    """
    templates = [*NOTICES.items(), *creative_commons(), *LICENSES.items()] if templates is None else templates
    added = [c.split()[0] for c in COLUMNS.replace("array<struct<first: long, last: long, label: string>>", "x").split(", ")]
    rest = [f for f in docs.schema if f.name not in (*added, text)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rest] + [COLUMNS])
    kinds = [pa.int64()] * 4 + [pa.list_(pa.string())] * 2 + [pa.float64(), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases, templates)
        for batch in batches:
            found = [scanner.scan(t.as_py()) for t in batch.column(len(rest))]
            columns = [pa.array(list(c), k) for c, k in zip(zip(*found), kinds)] if found else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(rest)] + columns, [f.name for f in rest] + added)

    return docs.select(*[f"`{f.name}`" for f in rest], f"`{text}`").mapInArrow(scan, schema)


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: words, places of licence phrases, and the labels of all licences found."""
    found = scan_licenses(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    return found.selectExpr("doc_id", "n_words", "n_base", "first_word", "last_word", "array_join(base_labels, ',') as base_labels", "array_join(labels, ',') as labels", "score")
