"""Repeated passages against a search of every window in a dictionary."""

import hashlib
import random
import re

import pytest

from faultline.llm import jobs
from faultline.llm.repeated_passages import Passages, repeated_passages
from faultline.llm.staging import Staging


def plain(rows, window=20):
    """``{id: (words, removed words, kept text)}`` of rows ``(id, text)``."""
    split = [(key, re.findall("[^\x20\x09-\x0d]+", text or "")) for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    seen, out = set(), []
    for key, words in split:
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        out.append((key, len(words), sum(gone), " ".join(w for w, x in zip(words, gone) if not x)))
    return sorted(out, key=str)


def made_up(seed=3):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(400)}"
    shared = [[word() for _ in range(n)] for n in (12, 19, 20, 21, 30, 55, 80)]
    rows = []
    for key in range(90):
        words = [word() for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            words += rng.choice(shared)[rng.randrange(6) :] + [word() for _ in range(rng.randrange(9))]
        rows.append((key * 7 - 50, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "again and " * 4000), (1004, rows[5][1].upper()), (1005, rows[5][1])]
    return [*rows, rows[7], (None, rows[9][1]), (1006, "é\xa0ü\x1cö " * 25)]


@pytest.mark.parametrize("batch_bytes", [1 << 24, 3000])
def test_passages_equal_a_plain_search(spark, batch_bytes):
    rows = made_up()
    table = spark.createDataFrame([(*row, "x") for row in rows], "id long, text string, batch string").repartition(4)
    found = repeated_passages(table, Staging(spark, "t"), Passages(batch_bytes=batch_bytes)).collect()
    removed = lambda r: sum(z - a for a, z in zip(r.starts, r.ends))
    assert sorted([(r.id, r.n_words, removed(r), r.kept) for r in found], key=str) == plain(rows)


def test_documents(spark, scratch):
    rows = made_up(5)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    want = sorted([(key, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for key, n, gone, kept in plain(rows)], key=str)
    assert sorted(map(tuple, jobs.passages_removed(spark, scratch).collect()), key=str) == want


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "id long, text string"), Staging(spark, "t")).collect() == []
