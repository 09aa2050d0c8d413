"""Quality rules as a ledger: every text is measured once, and each rule's outcome is a bit.

A policy is a named set of rules with a version. Applying it to the ledger, comparing two
versions or finding what one rule costs takes a bitwise test of a number and never reads a
text again. Everything here is made of Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.wordcolumns import BLANKS, with_value, words

SYMBOLS = "#*$%&|<>"

#: A rule is true for a text that fails it. Its place here is its bit; add new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "short_or_long_words": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 20 * m.n_words),
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 10 * m.n_dup_lines > 3 * m.n_lines,
    "capitals": lambda m: 2 * m.n_capitals > m.word_chars,
}

#: Versioned policies. A published version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "clean-1": tuple(RULES),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _repeated(found: Column, width: int) -> Column:
    """How many words lie in a run of ``width`` words that occurs at least twice.

    The runs' hashes in order show which of them repeat. Most texts repeat none or a few, whose
    places are then looked up; texts that repeat many get their places by sorting them too.
    """
    next_to = lambda a, b: F.coalesce(a == b, F.lit(False))
    runs = F.transform(
        F.slice(found, 1, F.greatest(F.size(found) - (width - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get(found, i + k) for k in range(1, width))),
    )

    def sorted_places(ordered: Column) -> Column:
        marked = F.transform(
            ordered,
            lambda x, k: F.when(
                next_to(x["run"], F.get(ordered, k - 1)["run"]) | next_to(x["run"], F.get(ordered, k + 1)["run"]), x["at"]
            ),
        )
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    def places(runs: Column, again: Column) -> Column:
        looked_up = F.filter(
            F.transform(runs, lambda run, i: F.when(F.array_contains(again, run), i)), lambda at: at.isNotNull()
        )
        both = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return (
            F.when(F.size(again) == 0, F.array().cast("array<int>"))
            .when(F.size(again) <= 64, looked_up)
            .otherwise(with_value(F.sort_array(both), sorted_places))
        )

    def again(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda run, k: next_to(run, F.get(ordered, k + 1))))

    return F.aggregate(
        with_value(runs, lambda r: with_value(with_value(F.sort_array(r), again), lambda twice: places(r, twice))),
        F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("covered")),
        lambda done, at: F.struct(
            at.alias("last"), (done["covered"] + F.least(F.lit(width), at - done["last"])).alias("covered")
        ),
        lambda done: done["covered"],
    )


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return F.struct(
        with_value(
            words(text),
            lambda x: F.struct(
                F.size(x).alias("n"), F.length(F.array_join(x, "")).alias("chars"), _repeated(x, 3).alias("repeated")
            ),
        ).alias("words"),
        with_value(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds"))).alias("lines"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
    )


def entry(text: Column) -> Column:
    """A text's ledger entry: a struct of seven measurements and ``failed``, the bits of the rules it fails.

    Words are runs without blanks; a line counts if it has a word, and repeats if an earlier
    line of the text is equal. A null text counts as an empty one: all measurements are 0,
    and it fails ``few_words``.
    """
    named = lambda m: F.struct(
        m.words.n.cast("long").alias("n_words"),
        m.words.chars.cast("long").alias("word_chars"),
        m.n_symbols.alias("n_symbols"),
        (m.lines.n - m.lines.kinds).cast("long").alias("n_dup_lines"),
        m.words.repeated.alias("n_repeat_words"),
        m.lines.n.cast("long").alias("n_lines"),
        m.n_capitals.alias("n_capitals"),
    )
    bits = lambda m: [F.when(rule(m), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    judged = lambda m: m.withField("failed", reduce(Column.__add__, bits(m)).cast("long"))
    text = F.coalesce(text, F.lit(""))
    return with_value(text, lambda t: with_value(with_value(_measures(t), named), judged))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the ledger entry of every document; other columns of ``docs`` are ignored."""
    return docs.select(F.col(id_col), entry(F.col(text_col)).alias("entry")).select(id_col, "entry.*")


def passes(policy: str, failed: Column) -> Column:
    """Whether a text with these ``failed`` bits passes a policy."""
    return failed.bitwiseAND(F.lit(mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``(rule, n_failed, n_failed_alone)``.

    ``n_failed_alone`` texts would pass if the rule were dropped. The ledger shrinks to
    one count per distinct set of bits before anything else happens.
    """
    counts = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("failed")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy]))
    each = counts.select("failed", "n", F.inline(rules))
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    return each.groupBy("rule").agg(
        total(hit).alias("n_failed"), total(F.col("failed") == F.col("bit")).alias("n_failed_alone")
    )
