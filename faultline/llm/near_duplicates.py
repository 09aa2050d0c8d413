"""Near-duplicate texts by ProbMinHash sketches, banding and exact verification.

A text is the weighted set of its five-word shingles; a shingle that occurs ``c`` times
weighs ``1 + ln(c)``. Two texts are linked when their probability Jaccard similarity is at
least 0.8. For texts without repeated shingles that is the plain Jaccard similarity.

1. Every text gets a sketch: each shingle lets a Poisson process of its weight drop points
   into the registers, and a register keeps the shingle of its first point. Two registers
   agree with a probability equal to the similarity.
2. Word-for-word copies are folded into the one with the smallest id.
3. Texts that agree in all registers of a band are candidates. Each bucket of candidates names
   a pivot, the member with most company in all its buckets, and every member is compared with it.
4. Two members that the pivot does not connect can only be similar if they deviate from it in
   the same way: both have a shingle that it lacks, or both lack one that it has. Such pairs meet on
   their rarest common deviation, and only while the deviations before it leave room for the threshold.

Step 4 rests on a bound. If ``x`` has a weight of ``p`` in shingles that ``y`` lacks and of ``c`` in
common ones, and ``y`` likewise ``q`` and ``d``, the similarity is at most ``1 / (1 + p / c + q / d)``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from faultline.llm.components import components
from faultline.llm.staging import Staging
from faultline.llm.textcodes import as_bytes, mix, shingle_codes, word_codes

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64((1 << 20) - 1)
#: Shingle codes that a task holds before it hands them on, and members that it compares with one pivot.
_CODES_HELD = 1 << 20
_MEMBERS = 256


@dataclass(frozen=True)
class NearDuplicates:
    """Parameters of the search.

    At the threshold, a pair shares none of the 36 bands of 7 registers with a
    probability of 2 in 10,000, and less above it.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 36
    rows: int = 7

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    @property
    def hopeless(self) -> float:
        """Share of equal registers below which a pair is dropped: six standard errors down."""
        return self.threshold - 6 * (self.threshold * (1 - self.threshold) / self.registers) ** 0.5


def weighted_shingles(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes in ascending order and their weights."""
    codes, counts = np.unique(shingle_codes(words, width), return_counts=True)
    return codes, 1 + np.log(counts)


def sketch(codes: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The shingle that reaches each register first.

    The points of all shingles are drawn in rounds, in order of time for each shingle. A
    shingle stops as soon as its next point would come after every register's first.
    """
    first = np.full(registers, np.inf)
    holder = np.zeros(registers, dtype=np.uint64)
    clock = np.zeros(len(codes))
    enough = registers * np.log(registers)  # points that fill most registers
    drawn = 0
    while len(codes):
        points = int(enough / len(codes)) + 1
        steps = np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64) * _STEP
        drawn += points
        draws = mix(steps[:, None] + codes)  # a row per point: numpy is slow on many short rows
        places = ((draws & _PLACE_BITS) * np.uint64(registers) >> np.uint64(20)).astype(np.int64)
        gaps = -np.log(((draws >> np.uint64(20)) + 0.5) * 2.0**-44) / weights
        times = clock + np.cumsum(gaps, axis=0)
        np.minimum.at(first, places.ravel(), times.ravel())
        sooner = times == first[places]
        holder[places[sooner]] = codes[np.nonzero(sooner)[1]]
        going = times[-1] < first.max()
        codes, weights, clock = codes[going], weights[going], times[-1, going]
    return holder


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted shingle sets, exactly.

    It sums ``1 / sum_j max(a_j / a_i, b_j / b_i)`` over the common shingles ``i``. Ordered
    by ``a_j / b_j``, the inner maximum takes ``b`` below a shingle's ratio and ``a`` from it on.
    """
    common, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    wa, wb = a[1][at_a], b[1][at_b]
    ratio = wa / wb
    order = np.argsort(ratio)
    below = np.concatenate(([0.0], np.cumsum(wb[order])))
    above = np.concatenate((np.cumsum(wa[order][::-1])[::-1], [0.0]))
    at = np.searchsorted(ratio[order], ratio)
    only_a, only_b = a[1].sum() - wa.sum(), b[1].sum() - wb.sum()
    return float(np.sum(1 / ((above[at] + only_a) / wa + (below[at] + only_b) / wb)))


def _sketches(params: NearDuplicates):
    bands = np.arange(params.bands, dtype=np.uint64) * _STEP
    factors = _STEP ** np.arange(1, params.rows + 1, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, content, marks, codes = [], [], [], []
            for key, text in zip(*batch.columns):
                words = word_codes(as_bytes(text))
                if not len(words):
                    continue
                holder = sketch(*weighted_shingles(words, params.words), params.registers)
                ids.append(key)
                content.append(hashlib.blake2b(words, digest_size=16).digest())
                marks.append((holder >> np.uint64(56)).astype(np.uint8).tobytes())
                codes.append(mix((holder.reshape(params.bands, -1) * factors).sum(axis=1, dtype=np.uint64) + bands))
            flat = np.concatenate(codes).view(np.int64) if codes else np.empty(0, dtype=np.int64)
            offsets = pa.array(np.arange(len(ids) + 1, dtype=np.int32) * params.bands)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k.as_py() for k in ids], pa.int64()),
                    pa.array(content, pa.binary()),
                    pa.array(marks, pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(flat)),
                ],
                names=["id", "content", "marks", "bands"],
            )

    return run


@F.pandas_udf(DoubleType())
def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal registers, corrected for the marks that are equal by chance."""
    left, right = (np.frombuffer(b"".join(x), dtype=np.uint8).reshape(len(x), -1) for x in (a, b))
    return pd.Series(((left == right).mean(axis=1) - 1 / 256) * (256 / 255))


def _verified(params: NearDuplicates):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shingles = None, None  # pairs of one pivot tend to follow each other
        for batch in batches:
            score = []
            for i in range(len(batch)):
                pivot = batch["a"][i].as_py()
                if pivot != last:
                    last, shingles = pivot, weighted_shingles(word_codes(as_bytes(batch["text_a"][i])), params.words)
                other = weighted_shingles(word_codes(as_bytes(batch["text_b"][i])), params.words)
                score.append(similarity(shingles, other))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(score, pa.float64())], ["a", "b", "similarity"])

    return run


_COMPARED = "a long, b long, similarity double, weight double, pivot_weight double, added array<long>, missing array<long>"


def _deviations(params: NearDuplicates):
    """Compares texts with their pivots: the similarity, and the shingles that only one of both has."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        a, b, score, weight, pivot_weight, *codes = zip(*rows)
        lists = [
            pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, some)]), pa.int32()), pa.array(np.concatenate(some).view(np.int64))
            )
            for some in codes
        ]
        numbers = [pa.array(x, pa.float64()) for x in (score, weight, pivot_weight)]
        names = ["a", "b", "similarity", "weight", "pivot_weight", "added", "missing"]
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), *numbers, *lists], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, None
        rows, held = [], 0
        for batch in batches:
            for i in range(len(batch)):
                a, b = batch["a"][i].as_py(), batch["b"][i].as_py()
                if a != last:
                    last, pivot = a, weighted_shingles(word_codes(as_bytes(batch["text_a"][i])), params.words)
                text = weighted_shingles(word_codes(as_bytes(batch["text_b"][i])), params.words)
                added = np.setdiff1d(text[0], pivot[0], assume_unique=True)
                missing = np.setdiff1d(pivot[0], text[0], assume_unique=True)
                rows.append((a, b, similarity(pivot, text), text[1].sum(), pivot[1].sum(), added, missing))
                held += len(added) + len(missing)
                if held > _CODES_HELD:
                    yield table(rows)
                    rows, held = [], 0
        if rows:
            yield table(rows)

    return run


def _with_pivots(buckets: DataFrame) -> DataFrame:
    """``(a, b)``: every member ``b`` of a bucket with the bucket's pivot ``a``.

    Texts amid a group share bands with most of it, so that its buckets agree on few pivots.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size"))
    company = buckets.join(sizes, "bucket").groupBy("id").agg(F.sum("size").alias("company"))
    ranked = buckets.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", -F.col("id"))).alias("top"))
    pivots = ranked.select("bucket", (-F.col("top.col2")).alias("a"))
    return buckets.join(pivots, "bucket").where("a <> id").select("a", F.col("id").alias("b")).distinct()


def _compared(pairs: DataFrame, texts: DataFrame, params: NearDuplicates) -> DataFrame:
    """Pivots compared with their members; a pivot with many members is sent to several tasks."""
    slices = pairs.groupBy("a").agg(F.ceil(F.count("*") / _MEMBERS).alias("slices"))
    pivots = slices.join(texts.toDF("a", "text_a"), "a")
    pivots = pivots.select("a", "text_a", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    members = pairs.join(slices, "a").select("a", "b", F.pmod(F.xxhash64("b"), "slices").alias("slice"))
    rows = members.join(texts.toDF("b", "text_b"), "b").join(pivots, ["a", "slice"])
    return rows.select("a", "b", "text_a", "text_b").mapInArrow(_deviations(params), _COMPARED)


def _possible(x: str, y: str, limit: float) -> Column:
    """Whether two texts can reach the threshold, given deviations from their pivot that they do not share."""
    only_x, only_y = F.col(f"{x}.more") + F.col(f"{y}.less"), F.col(f"{y}.more") + F.col(f"{x}.less")
    return _ratio(only_x, F.col(f"{x}.weight")) + _ratio(only_y, F.col(f"{y}.weight")) <= limit


def _ratio(only: Column, weight: Column) -> Column:
    return F.when(only < weight, only / (weight - only)).otherwise(F.lit(float("inf")))


def _same_deviation(compared: DataFrame, roots: DataFrame, params: NearDuplicates, staging: Staging) -> DataFrame:
    """Pairs ``(a, b)`` of texts in different classes that their common pivot does not rule out.

    ``more`` and ``less`` count shingles that a text has beyond its pivot or lacks. Every shingle
    weighs at least 1, so the counts never overstate a difference.
    """
    limit = 1 / params.threshold - 1 + 1e-9
    rows = compared.join(roots.toDF("b", "root"), "b", "left").withColumn("root", F.coalesce("root", "b"))
    mixed = rows.groupBy("a").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max("weight").alias("heaviest"))
    rows = rows.join(mixed.where("low < high").select("a", "heaviest"), "a").withColumnRenamed("a", "pivot")
    more, less = F.size("added"), F.size("missing")
    whole = rows.select("pivot", "b", "root", "weight", "pivot_weight", "similarity", more.alias("more"), less.alias("less"))

    item = lambda codes, way: F.transform(codes, lambda code: F.struct(code.alias("code"), F.lit(way).alias("way")))
    items = rows.select(
        "pivot", "b", "root", "weight", "heaviest", F.explode(F.concat(item("added", 1), item("missing", 0))).alias("item")
    )
    items = staging.keep(items.select("pivot", "b", "root", "weight", "heaviest", "item.code", "item.way"), "deviations")
    key = ["pivot", "code", "way"]
    holders = items.groupBy(*key).agg(F.count("*").alias("holders"), (F.min("root") < F.max("root")).alias("mixed"))
    before = Window.partitionBy("pivot", "b").orderBy("holders", "code").rowsBetween(Window.unboundedPreceding, -1)
    count = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0))
    items = items.join(holders, key).withColumns({"more": count(F.col("way")), "less": count(1 - F.col("way"))})
    near = _ratio(F.col("more"), F.col("weight")) + _ratio(F.col("less"), F.col("heaviest")) <= limit
    items = staging.keep(items.where(F.col("mixed") & near).select(*key, "b", "root", "weight", "more", "less"), "shared")
    apart = F.expr("x.b < y.b and x.root <> y.root")
    pairs = items.alias("x").join(items.alias("y"), key).where(apart & _possible("x", "y", limit))

    # Where texts repeat shingles, one can be kept from its pivot by the counts alone: it may meet any member.
    close = _ratio(F.col("more"), F.col("weight")) + _ratio(F.col("less"), F.col("pivot_weight")) <= limit
    uneven = whole.where(close & (F.col("similarity") < params.threshold))
    rest = uneven.alias("x").join(whole.alias("y"), "pivot").where(F.expr("x.root <> y.root") & _possible("x", "y", limit))
    ends = [F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")]
    return pairs.select(*ends).union(rest.select(*ends)).distinct()


def _links(pairs: DataFrame, suspects: DataFrame, params: NearDuplicates, staging: Staging) -> DataFrame:
    """The pairs whose texts are similar enough."""
    marks, body = suspects.select("id", "marks"), suspects.select("id", "text")
    pairs = pairs.join(marks.toDF("a", "marks_a"), "a").join(marks.toDF("b", "marks_b"), "b")
    pairs = staging.keep(pairs.select("a", "b", _agreement("marks_a", "marks_b").alias("agreement")), "pairs")
    likely = pairs.where(F.col("agreement") >= params.hopeless).select("a", "b")
    likely = likely.join(body.toDF("b", "text_b"), "b").join(body.toDF("a", "text_a"), "a")
    judged = likely.select("a", "b", "text_a", "text_b").mapInArrow(_verified(params), "a long, b long, similarity double")
    return staging.keep(judged.where(F.col("similarity") >= params.threshold).select("a", "b"), "links")


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", params: NearDuplicates = NearDuplicates()
) -> DataFrame:
    """One row ``(<id_col>, class_id)`` per document.

    ``class_id`` is the smallest id among the documents that are connected by links of at
    least ``params.threshold``.

    Ids are integers; rows with the same id are one document. Case and white space do not matter. Texts that are null or
    have no word are like nothing and form classes of their own; texts with fewer words than
    a shingle count as one shingle. Other columns of ``docs`` are ignored. An empty table
    gives an empty result.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = staging.keep(
        texts.mapInArrow(_sketches(params), "id long, content binary, marks binary, bands array<long>"), "sketches"
    )

    firsts = sketched.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = sketched.select("id", "content").join(firsts.where("copies > 1"), "content").where("id > first")
    copies = staging.keep(copies.select("id", "first").distinct(), "copies")
    banded = sketched.select("id", F.explode("bands").alias("bucket")).join(copies, "id", "left_anti")
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    buckets = staging.keep(banded.join(shared, "bucket"), "buckets")
    suspects = sketched.select("id", "marks").join(buckets.select("id").distinct(), "id")
    suspects = staging.keep(texts.join(suspects, "id").dropDuplicates(["id"]), "suspects")
    staging.drop("sketches")

    compared = staging.keep(_compared(_with_pivots(buckets), suspects.select("id", "text"), params), "compared")
    staging.drop("buckets")
    links = compared.where(F.col("similarity") >= params.threshold).select("a", "b")
    roots = components(links, staging, "roots")
    more = _links(_same_deviation(compared, roots, params, staging), suspects, params, staging)
    if not more.isEmpty():
        roots = components(links.union(more), staging, "all-roots")
    staging.drop("suspects", "compared", "deviations", "shared", "pairs")

    classes = texts.select("id").distinct().join(copies, "id", "left").select("id", F.coalesce("first", "id").alias("first"))
    classes = classes.join(roots.toDF("first", "root"), "first", "left")
    return classes.select(F.col("id").alias(id_col), F.coalesce("root", "first").alias("class_id"))
