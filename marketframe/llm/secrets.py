"""Secret scans over an inverted index of trigrams.

A regular expression can only match a text that holds certain trigrams. ``trigram_query`` derives them: alternatives,
each a set of trigrams that must all be there. The index lists, for the trigrams that some rule asks for, the documents
that hold them. Intersecting these lists leaves few candidates, and only their texts are searched. A rule with an
alternative that needs no trigram is searched for in every text.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` count if their ``group`` has ``least`` characters. A dropped match still uses up its text."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case, one of which every match of ``pattern`` holds whole.

    Walks the pattern's syntax tree with the literal text that leads up to each point; anything but a literal, an
    alternation, a group or an optional part breaks that text off.
    """
    def walk(items, states: set[tuple[frozenset, str]]) -> set[tuple[frozenset, str]]:
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                longer = {(grams, tail + chr(value).lower()) for grams, tail in states}
                states = {(grams | {tail[-3:]} if len(tail) > 2 else grams, tail[-2:]) for grams, tail in longer}
            elif name == "SUBPATTERN":
                states = walk(value[-1], states)
            elif name == "BRANCH":
                states = set().union(*(walk(branch, states) for branch in value[1]))
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1):
                states = states | walk(value[2], states)
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
                states = {(grams, "") for grams, _ in walk(value[2], states)}
            elif name != "AT":
                states = {(grams, "") for grams, _ in states}
        return states

    found = {grams for grams, _ in walk(re._parser.parse(pattern), {(frozenset(), "")})}
    return sorted((g for g in found if not any(other < g for other in found)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given trigrams."""
    held = F.filter(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]), lambda t: t.isNotNull())
    return docs.select("doc_id", F.lower("text").alias("folded")).select("doc_id", F.explode_outer(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """doc_id and the kinds of rules whose trigram queries it meets; None when no rule can use the index."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if all(query)}
    if not queries:
        return None
    postings = trigram_index(docs, sorted({t for query in queries.values() for grams in query for t in grams}))
    # One pass intersects the lists of all queries: a document meets a set of trigrams if it is in all their lists.
    tests = [reduce(lambda a, b: a | b, [reduce(lambda a, b: a & b, [F.max(F.col("trigram") == t) for t in sorted(grams)]) for grams in query])
             for query in queries.values()]
    met = postings.where("doc_id is not null").groupBy("doc_id").agg(*[t.alias(k) for k, t in zip(queries, tests)])
    kinds = F.filter(F.array(*[F.when(F.col(k), F.lit(k)) for k in queries]), lambda k: k.isNotNull())
    return met.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0)


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, end) of a rule's matches, in code points.

    Spark gives the matches but not their places. A second pass takes the stretch before each match, up to the end of
    the text, and the lengths of both add up to the places.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    judged = whole if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    before = F.regexp_extract_all(text, F.lit(rf"(?s)(.*?)(?:{rule.pattern}|\z)"), F.lit(1))
    pieces = F.zip_with(F.slice(before, 1, F.size(whole)), F.arrays_zip(whole.alias("whole"), judged.alias("judged")),
                        lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["whole"]).alias("length"), F.length(m["judged"]).alias("judged")))
    empty = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,judged:int>>)")
    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), lambda state, m: F.struct(
        (state["at"] + m["gap"] + m["length"]).alias("at"),
        F.concat(state["spans"], F.array(F.struct((state["at"] + m["gap"]).alias("start"), F.lit(order).alias("kind"),
                                                  (state["at"] + m["gap"] + m["length"]).alias("end"), m["judged"].alias("judged")))).alias("spans")))
    return F.filter(placed["spans"], lambda s: s["judged"] >= rule.least)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end, judged) by start, kinds numbered as in ``rules``.

    Texts are searched whole; a null text has no secrets. Rows without a doc_id are not in the index and are searched
    for every rule.
    """
    docs = docs.drop("secrets", "kinds")
    found = candidates(docs, rules)
    if found is not None:
        docs = docs.join(found, "doc_id", "left")
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,judged:int>>)")
    parts = []
    for order, rule in enumerate(rules):
        test = F.col("text").isNotNull()
        if all(trigram_query(rule.pattern)):
            test &= F.col("doc_id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        parts.append(F.when(test & F.regexp_like("text", F.lit(rule.pattern)), spans_of(F.col("text"), rule, order)).otherwise(none))
    return docs.withColumn("secrets", F.array_sort(F.concat(*parts))).drop("kinds")


def count_of(kind: int) -> Column:
    """How many of a row's ``secrets`` are of the rule with number ``kind``."""
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and where.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of ``spans``) and spans: ``kind:start:end`` by start,
    joined by commas; positions count code points, the end is exclusive.
    """
    found = find_secrets(read_table(spark, sf_dir, "documents", ["doc_id", "text"]))
    names = F.array(*[F.lit(rule.kind) for rule in RULES])
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [count_of(k).alias(f"n_{rule.kind}") for k, rule in enumerate(RULES)]
    return found.select("doc_id", *counts, spans.alias("spans")).select(
        "doc_id", *[f"n_{r.kind}" for r in RULES], F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans")
