"""Judge web pages by their addresses: allow and block rules first, then the words in the address.

Names in hosts are often words written together.  They are split by the most probable sequence of
words under word frequencies of the pages' own text.  A multinomial naive Bayes model, learned from
the addresses that the rules decide, then judges the others by the words of host and path.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstate.config import ensure_checkpoint_dir
from reelstate.llm.rows import map_rows
from reelstate.sources.tables import read_table

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Verdict and rule; a rule is a host, which stands for its subdomains too, and the start of a path.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def site_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def site_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of rule and verdict for the longest rule that fits, else null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda entry: len(entry[1])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def split_name(name: str, found: list[tuple[int, int, int]], total: int) -> list[str]:
    """The most probable words of ``name``; ``found`` has (start, length, count) of known words in it.

    A letter that no known word covers stands alone, at less than the weight of any known word.
    """
    known: dict[int, list[tuple[int, float]]] = {}
    for start, length, count in found:
        known.setdefault(start + length, []).append((start, math.log(count / total)))
    best = [0.0]
    back = [0]
    for end in range(1, len(name) + 1):
        choices = [(best[end - 1] - math.log(total) - 10, end - 1), *((best[start] + weight, start) for start, weight in known.get(end, []))]
        weight, start = max(choices)
        best.append(weight)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def word_counts(pages: DataFrame, longest_word: int) -> DataFrame:
    """word and n: how often each word of up to ``longest_word`` letters occurs in the pages' text."""
    text = F.lower(F.regexp_replace("html", r"<[^>]*>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    return words.where(F.length("word") <= longest_word).groupBy("word").agg(F.count("*").alias("n"))


def segmented_names(names: DataFrame, counts: DataFrame, longest_word: int) -> DataFrame:
    """name and its words, for each distinct ``name``."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    starts = names.select("name", F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("start")).where(F.length("name") > 0)
    spans = starts.select("name", "start", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest_word), F.length("name") - F.col("start")))).alias("length"))
    spans = spans.withColumn("word", F.col("name").substr(F.col("start") + 1, F.col("length")))
    found = spans.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("start", "length", "n")).alias("found"))

    def split(rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, known in rows:
            yield name, split_name(name, [(k["start"], k["length"], k["n"]) for k in known or []], total)

    return map_rows(names.join(found, "name", "left"), split, T.StructType().add("name", T.StringType()).add("words", T.ArrayType(T.StringType())))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES, *, longest_word: int = 20) -> DataFrame:
    """page_id, host, path, rule, verdict and block_score of every row of ``pages`` (page_id, url, html).

    ``verdict`` is that of the longest fitting rule; without one, block where ``block_score``, the
    log odds of the model, is above 0, else allow.  Addresses are scored once per host and form of
    path (its words, with numbers as 0), so a site with most of the pages costs no more than others.

    A null url, or one without ``://``, has an empty host and path.  If no rule decides any page,
    nothing can be learned and the rest is allowed.  Repeated rows, null page_ids and pages without
    text are kept; an empty table gives no rows.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    form = F.regexp_replace(F.lower("path"), "[0-9]+", "0")
    judged = (
        pages.select("page_id", site_host(F.col("url")).alias("host"), site_path(F.col("url")).alias("path"))
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("form", form)
    )
    addresses = judged.groupBy("host", "form").agg(F.count_if(F.col("found.verdict") == "allow").alias("allowed"), F.count_if(F.col("found.verdict") == "block").alias("blocked"))
    addresses = addresses.withColumn("names", F.split("host", r"[^\p{L}]+")).checkpoint()
    names = addresses.select(F.explode("names").alias("name")).distinct()
    counts = word_counts(pages, longest_word).checkpoint()
    host_words = (
        addresses.select("host", "names").distinct().select("host", F.explode("names").alias("name")).join(segmented_names(names, counts, longest_word), "name")
        .select("host", F.explode("words").alias("token"))
    )
    path_words = F.explode(F.filter(F.split("form", r"[^\p{L}0]+"), lambda word: word != ""))
    tokens = (
        addresses.select("host", "form", "allowed", "blocked").join(host_words, "host")
        .unionByName(addresses.select("host", "form", "allowed", "blocked", path_words.alias("token")))
        .checkpoint()
    )
    model = tokens.groupBy("token").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    seen = model.agg(F.count("*").alias("kinds"), F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()
    prior = addresses.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()
    learned = bool(prior.allowed and prior.blocked)
    start = math.log(prior.blocked / prior.allowed) if learned else 0.0
    odds = F.log((F.col("blocked") + 1) / ((seen.blocked or 0) + seen.kinds + 1)) - F.log((F.col("allowed") + 1) / ((seen.allowed or 0) + seen.kinds + 1))
    weights = model.select("token", (odds if learned else F.lit(0.0)).alias("weight"))
    scores = tokens.select("host", "form", "token").join(weights, "token").groupBy("host", "form").agg((F.sum("weight") + start).alias("block_score"))
    scored = judged.join(scores, ["host", "form"], "left").withColumn("block_score", F.coalesce("block_score", F.lit(start)))
    by_words = F.when(F.col("block_score") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_words).alias("verdict"), "block_score")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict on the address of every crawled page."""
    return judge_pages(read_table(spark, tables_dir, "pages"))
