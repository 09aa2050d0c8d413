"""URL verdicts: explicit rules first, then a naive Bayes model on the words of hosts and paths.

Host names run words together (``cheappills``). A unigram Viterbi pass splits each name into
the likeliest words, judged by how often the pages themselves use them. A multinomial naive
Bayes model then weighs the words of host and path. It learns from the URLs it is to judge: a
host that names one of the ``SEEDS`` teaches what unwanted URLs look like, all others teach
the rest. The seeds that mark an example are left out of it, so that the model learns the company
they keep; the list itself counts as one more unwanted example.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from faultline.llm.staging import Staging

#: Words whose presence in a host name marks it as unwanted for training.
SEEDS = (
    "ads", "adult", "bets", "betting", "bingo", "casino", "escort", "gambling", "jackpot", "loans", "lottery", "pills",
    "poker", "porn", "replica", "sex", "slots", "spam", "tracker", "viagra", "warez", "xxx",
)


@dataclass(frozen=True)
class UrlFilter:
    """``longest`` is the longest word looked for in a name; ``buckets`` bounds the model's size."""

    longest: int = 24
    buckets: int = 1 << 16
    smoothing: float = 0.01
    threshold: float = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty where the URL has no ``://``."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = F.translate(part("^(?s:.*?)://([^/?#]*)"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, part("^(?s:.*?)://[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule ``example.net/en/`` fits the host ``example.net`` and its subdomains on paths that
    start with ``/en/``.
    """
    fits = []
    for rule, verdict in sorted(rules.items(), key=lambda item: (-len(item[0]), item[0])):
        domain, _, start = rule.partition("/")
        test = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        fits.append(F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def split_name(name: str, costs: dict[str, float], unknown: float, longest: int) -> list[str]:
    """The cheapest division of a name into words; each letter outside known words costs ``unknown``."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = [(best[end - 1][0] + unknown, end - 1)]
        for start in range(max(0, end - longest), end):
            cost = costs.get(name[start:end])
            if cost is not None:
                ways.append((best[start][0] + cost, start))
        best.append(min(ways))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented_names(names: DataFrame, word_counts: DataFrame, params: UrlFilter) -> DataFrame:
    """``(name, words)`` for distinct ``names (name)``, given ``word_counts (word, n)``.

    Each name meets only the words that occur in it, so no task ever holds the vocabulary.
    """
    total = word_counts.agg(F.sum("n")).first()[0] or 1
    longest = params.longest
    starts = F.sequence(F.lit(1), F.length("name"))
    lengths = F.sequence(F.lit(1), F.lit(longest))
    pieces = F.flatten(F.transform(starts, lambda i: F.transform(lengths, lambda n: F.substring("name", i, n))))
    inside = names.where("name <> ''").select("name", F.explode(F.array_distinct(pieces)).alias("word"))
    known = inside.join(word_counts, "word").groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("counts"))
    rows = names.join(known, "name", "left")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unknown = np.log(total + 1) + np.log(26)
        for batch in batches:
            found = []
            for name, counts in zip(batch["name"], batch["counts"]):
                costs = {word: float(np.log(total + 1) - np.log(n)) for word, n in dict(counts or {}).items()}
                found.append(split_name(name, costs, unknown, longest))
            yield pd.DataFrame({"name": batch["name"], "words": found})

    return rows.mapInPandas(split, "name string, words array<string>")


def _log_odds(counts: DataFrame, params: UrlFilter) -> tuple[np.ndarray, float]:
    """How much each bucket of words speaks for an unwanted URL, and the odds before any word.

    ``counts`` has ``(bucket, unwanted, n)``; bucket -1 counts the URLs themselves.
    """
    table = np.full((params.buckets + 1, 2), params.smoothing)
    for bucket, unwanted, n in counts.collect():  # two rows per bucket at most
        table[bucket, int(unwanted)] += n
    words, urls = table[:-1], table[-1]
    words = np.log(words / words.sum(axis=0))
    return words[:, 1] - words[:, 0], float(np.log(urls[1] / urls[0]))


def judged_urls(pages: DataFrame, rules: dict[str, str], params: UrlFilter = UrlFilter()) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every page of ``pages (page_id, url, html)``.

    ``verdict`` is the rule's, or else ``block`` where the model's probability ``score`` of an
    unwanted URL is above the threshold. URLs that are null or have no host get the score of a
    URL without words. Rows may repeat; other columns are ignored.
    """
    staging = Staging(pages.sparkSession, "urls")
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))

    text = F.lower(F.regexp_replace("html", "<[^>]*>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit("[a-z]+"), F.lit(0))).alias("word"))
    seeds = pages.sparkSession.createDataFrame([(word, 1) for word in SEEDS], "word string, n long")
    counts = words.where(F.length("word").between(2, params.longest)).groupBy("word").agg(F.count("*").alias("n"))
    counts = staging.keep(counts.union(seeds).groupBy("word").agg(F.sum("n").alias("n")), "words")

    hosts = staging.keep(urls.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    labels = hosts.select("host", F.posexplode(F.split("host", "[^a-z]+")).alias("at", "name"))
    split = segmented_names(labels.select("name").distinct(), counts, params)
    tokens = labels.join(split, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    tokens = tokens.withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, SEEDS))))
    tokens = staging.keep(hosts.join(tokens, "host", "left").withColumn("unwanted", F.coalesce("unwanted", F.lit(False))), "tokens")

    bucket = lambda kind, word: F.pmod(F.xxhash64(F.lit(kind), word), F.lit(params.buckets)).cast("int")
    in_path = F.filter(F.split(F.lower("path"), r"[^\p{L}]+"), lambda word: word != "")
    in_path = F.transform(in_path, lambda word: bucket("path", word))
    in_host = F.coalesce(F.transform("words", lambda word: bucket("host", word)), F.array().cast("array<int>"))
    rows = urls.join(tokens.select("host", "unwanted", in_host.alias("in_host")), "host")
    others = F.filter("words", lambda word: ~word.isin(*SEEDS))
    taught = F.coalesce(F.transform(others, lambda word: bucket("host", word)), F.array().cast("array<int>"))
    from_paths = rows.select("unwanted", F.explode(in_path).alias("bucket"), F.lit(1).alias("n"))
    from_hosts = tokens.select("unwanted", F.explode(F.concat(taught, F.array(F.lit(-1)))).alias("bucket"), F.col("pages").alias("n"))
    from_list = seeds.select(F.lit(True), bucket("host", F.col("word")), "n")
    learned = from_paths.union(from_hosts).union(from_list).groupBy("bucket", "unwanted").agg(F.sum("n").alias("n"))
    pulls, start = _log_odds(learned.select("bucket", "unwanted", "n"), params)
    table = pages.sparkSession.sparkContext.broadcast(pulls)

    @F.pandas_udf(DoubleType())
    def chance(found: pd.Series) -> pd.Series:
        pull = table.value
        return pd.Series([1 / (1 + np.exp(-(start + pull[x].sum()))) if len(x) else 1 / (1 + np.exp(-start)) for x in found])

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    rows = rows.select("page_id", "host", "path", rule.alias("fit"), chance(F.concat("in_host", in_path)).alias("score"))
    verdict = F.when(F.col("score") > params.threshold, "block").otherwise("allow")
    return rows.select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", verdict).alias("verdict"), "score"
    )
