"""Judging web addresses: listed rules first, then a classifier over the words in host and path.

Host names run words together ("cheappills"); a unigram model splits them
where the words are most probable, and a multinomial naive Bayes classifier,
taught by the addresses that rules decide, scores the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.frames import count_words, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longest word that a host name is split into.
LONGEST_WORD = 24
#: Keeps a-z and A-Z; every other byte separates words.
LETTERS = bytes(b if chr(b).isalpha() and b < 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#`` (A-Z lower-cased), and from there up to ``?`` or ``#``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """``name`` cut into its most probable words (Viterbi); unseen words get less the longer they are."""
    best, cut = [0.0] + [-np.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - LONGEST_WORD), end):
            seen = counts.get(name[start:end], 0)
            score = best[start] + (np.log(seen) if seen else -2.3 * (end - start)) - np.log(total + 1)
            if score > best[end]:
                best[end], cut[end] = score, start
    words, end = [], len(name)
    while end:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words`` for each of the distinct ``names``, given ``word, n``.

    Only the counts of the names' own substrings are looked up, by a join, so
    the vocabulary may be of any size.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    starts = F.explode(F.sequence(F.lit(1), F.length("name")))
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1)))
    parts = names.where("name <> ''").select("name", starts.alias("start")).select("name", "start", sizes.alias("size")).select("name", F.expr("substring(name, start, size)").alias("word")).distinct()
    known = parts.join(counts.select(F.col("word").cast("string").alias("word"), "n"), "word", "left").groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [split_name(r["name"], {k["word"]: k["n"] for k in r["known"]}, total) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return known.mapInArrow(run, "name string, words array<string>")


def judge_pages(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page.

    The longest fitting rule decides (of equal ones the longer host). Where
    none fits, ``rule`` is null and the classifier's ``score``, the log odds
    for ``allow``, decides; a tie allows. Null addresses and those without
    ``://`` have an empty host and path. Words are learned from the pages' own
    text.
    """
    host, path = host_and_path(F.col("url"))
    ordered = sorted(rules, key=lambda r: (-len(r.pattern), -len(r.host)))
    first = lambda what: F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(), F.lit(what(r))) for r in ordered))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": first(lambda r: r.pattern), "verdict": first(lambda r: r.verdict)})

    addresses = stored(judged.groupBy("host", "path", "verdict").agg(F.count("*").alias("n")), "addresses")
    names = addresses.select(F.explode(F.split("host", "[^a-z]+")).alias("name")).distinct()
    words = split_names(names, count_words(pages.select("html"), LETTERS))
    hosts = addresses.select("host").distinct()
    host_words = hosts.select("host", F.explode(F.split("host", "[^a-z]+")).alias("name")).join(words, "name").select("host", F.explode("words").alias("word"))
    host_words = host_words.groupBy("host").agg(F.collect_list(F.concat(F.lit("host "), "word")).alias("host_words"))
    path_words = F.transform(F.filter(F.split(F.translate("path", UPPER, LOWER), "[^a-z0-9]+"), lambda w: w != ""), lambda w: F.concat(F.lit("path "), w))
    empty = F.array().cast("array<string>")
    tokens = stored(addresses.join(host_words, "host", "left").select("host", "path", "verdict", "n", F.concat(F.coalesce("host_words", empty), path_words).alias("words")), "address_words")

    allowed, blocked = (F.coalesce(F.sum(F.when(F.col("verdict") == v, F.col("n"))), F.lit(0)) for v in ("allow", "block"))
    counts = tokens.where("verdict is not null").select("verdict", "n", F.explode("words").alias("word")).groupBy("word").agg(allowed.alias("allowed"), blocked.alias("blocked"))
    total = counts.agg(F.coalesce(F.sum("allowed"), F.lit(0)).alias("a"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("b"), F.count("*").alias("v")).first()
    classes = tokens.agg(allowed.alias("a"), blocked.alias("b")).first()
    odds = F.log(F.coalesce("allowed", F.lit(0)) + F.lit(1.0)) - F.log(F.coalesce("blocked", F.lit(0)) + F.lit(1.0)) - float(np.log((total.a + total.v + 1) / (total.b + total.v + 1)))
    open_ = tokens.where("verdict is null").select("host", "path", F.explode_outer("words").alias("word"))
    scores = open_.join(counts, "word", "left").groupBy("host", "path").agg((F.sum(F.when(F.col("word").isNotNull(), odds).otherwise(0.0)) + float(np.log((classes.a + 1) / (classes.b + 1)))).alias("score"))
    return judged.join(scores, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("score") < 0, "block").otherwise("allow")).alias("verdict"), F.when(F.col("rule").isNull(), F.col("score")).alias("score")
    )
