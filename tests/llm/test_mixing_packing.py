import random
import re
from collections import defaultdict

import pytest

from faultline.llm import jobs
from faultline.llm.mixing import Mix, mixed, source_targets
from faultline.llm.packing import Packing, best_fit, packed
from faultline.llm.staging import Staging
from faultline.llm.wordcolumns import BLANKS


def shared_out(sizes, weights, share, most):
    """Targets by handing out the excess again until no source is above its limit."""
    targets, left, active = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while left > 1e-9 and active:
        total, give, left = sum(weights[i % 3] for i in active), left, 0.0
        for i in sorted(active):
            targets[i] += give * weights[i % 3] / total
            if targets[i] >= most * sizes[i]:
                left += targets[i] - most * sizes[i]
                targets[i] = most * sizes[i]
                active.discard(i)
    return targets


def test_targets(spark):
    sizes = [500, 20, 0, 4000, 90, 90, 7]
    names = ["A", "B", "a", "b", "é", "日", None]
    rows = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long"), Mix())
    found = {row.source: row.target for row in rows.collect()}
    assert [found[name] for name in names] == pytest.approx(shared_out(sizes, (3, 1, 2), 1.5, 2.0))


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "big" if i % 3 else rng.choice(["b", "c", None]), rng.choice([0, 1, 5, 5, 40, 300])) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, source string, size long").repartition(7)
    first = mixed(table, Mix(), Staging(spark, "test")).collect()
    again = mixed(table.repartition(3), Mix(), Staging(spark, "test")).collect()
    assert sorted(first, key=lambda r: r.id) == sorted(again, key=lambda r: r.id)
    taken, target = defaultdict(int), {}
    for row in first:
        assert 0 <= row.copies <= 2
        taken[row.source] += row.copies * row["size"]
        target[row.source] = row.target
    assert len(first) == len(rows)
    assert all(abs(taken[s] - target[s]) <= 600 for s in target)


def test_mix_of_very_many_copies(spark):
    sizes = spark.range(5000).selectExpr("id", "'a' source", "1L size")
    rows = mixed(sizes, Mix(share=1_000_000.5, most=2e6), Staging(spark, "test")).collect()
    assert {row.copies for row in rows} == {1_000_000, 1_000_001}
    assert abs(sum(row.copies for row in rows) - 5_000_002_500) <= 1


def test_large_ids_beside_null(spark):
    large = (1 << 60) + 1
    rows = [(large, 25, "a", large), (large + 1, 3, "a", large + 1), (None, 4, "a", None), (large + 2, 0, "a", None)]
    table = spark.createDataFrame(rows, "id long, length long, source string, duplicates long")
    found = packed(table, Packing(capacity=10), Staging(spark, "test")).collect()
    assert {row.id for row in found} == {row[0] for row in rows}


def test_best_fit_picks_the_tightest_bin_without_conflict():
    # bins after three items have room 4, 3 and 2; the item of 2 conflicts with the last bin
    assert best_fit([6, 7, 8, 2], [1, 1, 3, 2], 10) == [(0, 0), (1, 0), (2, 0), (1, 7)]


def test_a_sequence_takes_any_documents_of_a_source_up_to_the_limit(spark):
    rows = [(1, 7, "a", None), (2, 6, "a", None), (3, 1, "a", None), (4, 1, "a", None), (5, 1, "a", None)]
    table = spark.createDataFrame(rows, "id long, length long, source string, duplicates long")
    place = {row.id: row.sequence for row in packed(table, Packing(capacity=10, per_source=2), Staging(spark, "test")).collect()}
    assert place[3] == place[1] and place[4] == place[2] and place[5] not in (place[1], place[2])


def test_packing_keeps_every_word_and_every_constraint(spark):
    rng = random.Random(4)
    rows = [(i // 2, rng.choice([0, 3, 50, 99, 100, 101, 730]), rng.choice(["a", "a", "b", None]), rng.randrange(40)) for i in range(900)]
    packing = Packing(capacity=100, per_source=2, batch=200)
    table = spark.createDataFrame(rows, "id long, length long, source string, duplicates long")
    out = packed(table, packing, Staging(spark, "test")).collect()
    assert sum(row.n_words for row in out) == sum(row[1] for row in rows)
    assert sum(row.sequence is None for row in out) == sum(row[1] == 0 for row in rows)
    held = defaultdict(list)
    for row in out:
        if row.sequence is not None:
            held[row.sequence].append(row)
    for pieces in held.values():
        pieces.sort(key=lambda row: row["at"])
        assert [row["at"] for row in pieces] == [sum(p.n_words for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(row.n_words for row in pieces) <= 100
        assert len({row.id for row in pieces}) == len(pieces) or len({r[3] for r in rows if r[0] == pieces[0].id}) > 1


def test_near_copies_never_share_a_sequence(spark, scratch):
    # made-up texts: copies with one word changed, in capitals, and without blanks
    words = [f"word{i}" for i in range(100)]
    texts = [" ".join([*words[:50], f"other{i}", *words[51:]]) for i in range(4)]
    texts += [texts[0].upper(), "é É " + "ab cd", "É é " + "abc d", "something else"]
    rows = [(i, text, f"source {i}") for i, text in enumerate(texts)] + [(None, texts[0], "none")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    place = {row.doc_id: row.sequence for row in jobs.sequence_packing(spark, scratch).collect()}
    assert len(place) == len(rows)
    assert len({place[i] for i in (0, 1, 2, 3, 4, None)}) == 6
    assert place[5] != place[6]


def test_lengths_of_texts_with_any_blanks(spark):
    rng = random.Random(6)
    texts = [None, "", " ", *("".join(rng.choices("aÉΣ\x85\xa0" + BLANKS * 2, k=rng.randrange(30))) for _ in range(300))]
    table = spark.createDataFrame([(i, text, "a") for i, text in enumerate(texts)], "doc_id long, text string, source string")
    found = jobs._lengths(table)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "translate(" not in plan and "[ \\t" not in plan  # slow on long texts
    rows = {row.id: row for row in found.collect()}
    assert [rows[i].length for i in range(len(texts))] == [len(re.findall(f"[^{BLANKS}]+", text or "")) for text in texts]
    bare = [text and re.sub(f"[{BLANKS}]", "", text.lower()) for text in texts]
    assert len({(rows[i].duplicates, text) for i, text in enumerate(bare)}) == len({row.duplicates for row in rows.values()}) == len(set(bare))


def test_empty_tables(spark):
    sizes = spark.createDataFrame([], "id long, source string, size long")
    assert mixed(sizes, Mix(), Staging(spark, "test")).collect() == []
    lengths = spark.createDataFrame([], "id long, length long, source string, duplicates long")
    assert packed(lengths, Packing(), Staging(spark, "test")).collect() == []
