"""Find secrets in documents by rules, through an inverted index of trigrams.

Every text that matches a rule holds certain trigrams.  These are derived from the rule's pattern,
looked up in an index and intersected; only the documents that remain are matched against the
pattern.  A pattern without mandatory trigrams is matched against every text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstate.sources.tables import read_table


class SecretRule(NamedTuple):
    """A kind of secret: its pattern, and how long the match (or one group of it) has to be."""

    kind: str
    pattern: str
    least: int
    group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)
# Published token formats that name their issuer.
ISSUER_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
)

SPANS = "array<struct<start: bigint, place: int, end: bigint, kind: string>>"
ANY = "\0"
MOST_FORMS = 64
# Code points in a block of text that masking cuts from.
BLOCK = 256


def literal_forms(nodes: Sequence[tuple]) -> set[str]:
    """Lower-cased strings of which a match holds one, with ANY for the parts that are open."""
    forms = {""}
    for kind, value in nodes:
        name = str(kind)
        if name == "LITERAL":
            part = {chr(value).lower()}
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif name == "BRANCH":
            part = set().union(*map(literal_forms, value[1]))
        elif name == "SUBPATTERN":
            part = literal_forms(value[3])
        elif name.endswith("REPEAT") and value[0] <= 1:
            once = literal_forms(value[2])
            part = once if value[1] == 1 else {form + ANY for form in once}
            part |= set() if value[0] else {"" if value[1] == 1 else ANY}
        elif name == "AT":
            part = {""}
        else:
            part = {ANY}
        if len(forms) * len(part) > MOST_FORMS:
            part = {ANY}
        forms = {form + more for form in forms for more in part}
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which every match of ``pattern`` holds one set whole; none if it needs no trigram."""
    sets = {frozenset(run[k : k + 3] for run in form.split(ANY) for k in range(len(run) - 2)) for form in literal_forms(parser.parse(pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: Sequence[str], block_ids: int = 4096) -> DataFrame:
    """trigram, block and ``postings``, the doc_ids of a range of ``block_ids`` ids whose lower-cased text holds it."""
    lowered = docs.where("doc_id is not null").select("doc_id", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    entries = lowered.select("doc_id", F.floor(F.col("doc_id") / block_ids).alias("block"), F.explode(held).alias("trigram"))
    return entries.groupBy("trigram", "block").agg(F.collect_set("doc_id").alias("postings"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """candidate (a doc_id) and ``kinds``, the rules whose trigram query it meets."""
    blocks = index.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias("lists"))
    none = F.array().cast("array<bigint>")

    def documents(kind: str, query: list[frozenset[str]]) -> Column:
        postings = ([F.coalesce(F.col("lists")[t], none) for t in sorted(trigrams)] for trigrams in query)
        ids = reduce(F.array_union, (reduce(F.array_intersect, lists) for lists in postings))
        return F.transform(ids, lambda doc_id: F.struct(doc_id.alias("candidate"), F.lit(kind).alias("kind")))

    found = [documents(kind, query) for kind, query in queries.items()]
    return blocks.select(F.inline(F.concat(*found))).groupBy("candidate").agg(F.collect_set("kind").alias("kinds"))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, ``combine`` over its values up to there, in steps of doubled reach."""
    reaches = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def widen(reached: Column, step: Column) -> Column:
        def add(value: Column, place: Column) -> Column:
            earlier = F.get(reached, place - F.pow(F.lit(2), step).cast("int"))
            return F.when(earlier.isNull(), value).otherwise(combine(earlier, value))

        return F.transform(reached, add)

    return F.aggregate(reaches, values, widen)


def rule_spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Code point spans of the leftmost non-overlapping matches that are long enough."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)), F.length).alias("gap"),
        F.transform(matches, F.length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("secret"),
    )

    def spans(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda part: (part["gap"] + part["length"]).cast("bigint")), lambda a, b: a + b)
        placed = F.filter(F.arrays_zip(parts.alias("part"), ends.alias("end")), lambda span: span["part"]["secret"] >= rule.least)
        return F.transform(
            placed,
            lambda span: F.struct(
                (span["end"] - span["part"]["length"]).alias("start"), F.lit(place).alias("place"), span["end"].alias("end"), F.lit(rule.kind).alias("kind")
            ),
        ).cast(SPANS)

    return F.when(text.rlike(rule.pattern), with_value(parts, spans)).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """``docs`` (doc_id bigint, text and any others) with ``secrets``: start, place of the rule, end and kind of each span.

    Spans are in code points, end exclusive, by start and then in the order of the rules.  A null or
    empty text has none.  Repeated ids share their candidates and are matched row by row; rows
    without an id are matched against every rule.  A column named ``secrets`` is replaced.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    text = F.coalesce("text", F.lit(""))
    kinds = F.lit(None)
    joined = docs
    if queries:
        found = candidates(trigram_index(docs, sorted({t for query in queries.values() for s in query for t in s})), queries)
        joined = docs.join(found, docs["doc_id"] == found["candidate"], "left")
        kinds = found["kinds"]
    spans = []
    for place, rule in enumerate(rules):
        wanted = F.array_contains(kinds, rule.kind) | docs["doc_id"].isNull() if rule.kind in queries else F.lit(True)
        spans.append(F.when(wanted, rule_spans(text, rule, place)).otherwise(F.array().cast(SPANS)))
    kept = [docs[name] for name in docs.columns if name != "secrets"]
    return joined.select(*kept, F.array_sort(F.concat(*spans)).alias("secrets"))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """``text`` with each span of ``secrets`` replaced by its kind in brackets; overlapping spans become one.

    Clear parts are put together from short blocks of the text, as a cut deep inside a long text is slow.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def masked(known: Column) -> Column:
        def clear(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            touched = F.transform(F.sequence(first, F.floor((end - 1) / BLOCK).cast("int")), lambda k: F.get(known["blocks"], k))
            return F.when(start < end, F.substring(F.array_join(touched, ""), (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))).otherwise("")

        def part(span: Column, place: Column) -> Column:
            before = F.coalesce(F.get(known["covered"], place - 1), F.lit(0))
            return F.when(span["start"] < before, "").otherwise(F.concat(clear(before, span["start"]), F.lit("["), span["kind"], F.lit("]")))

        rest = clear(F.element_at(known["covered"], -1), F.length(text).cast("bigint"))
        return F.concat(F.array_join(F.transform(secrets, part), ""), rest)

    covered = running(F.transform(secrets, lambda span: span["end"]), F.greatest)
    return F.when(F.size(secrets) > 0, with_value(F.struct(blocks.alias("blocks"), covered.alias("covered")), masked)).otherwise(text)


def span_list(secrets: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans and a digest of those of the basic rules."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))
