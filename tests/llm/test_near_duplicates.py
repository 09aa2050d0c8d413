import random
from itertools import combinations

import numpy as np
import pytest

from faultline.llm.near_duplicates import NearDuplicates, near_duplicate_classes, similarity, sketch, weighted_shingles
from faultline.llm.textcodes import word_codes

SCHEMA = "doc_id long, text string, id long, bucket string"


def words_of(text):
    return word_codes(np.frombuffer((text or "").encode(), dtype=np.uint8))


def exact_classes(texts):
    """Smallest id of each connected class, comparing all pairs."""
    root = {key: key for key in texts}

    def top(key):
        while root[key] != key:
            key = root[key]
        return key

    shingles = {key: weighted_shingles(words_of(text), 5) for key, text in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        if similarity(shingles[a], shingles[b]) >= 0.8:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {key: top(key) for key in texts}


def plain_similarity(a, b):
    """Probability Jaccard similarity straight from its definition."""
    a, b = dict(zip(*a)), dict(zip(*b))
    total = 0.0
    for i in a.keys() & b.keys():
        total += 1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys())
    return total


def test_similarity_and_its_estimate():
    rng = random.Random(1)
    text = [str(rng.randrange(30)) for _ in range(300)]
    other = text[:250] + text[:80]
    a, b = weighted_shingles(words_of(" ".join(text)), 2), weighted_shingles(words_of(" ".join(other)), 2)
    exact = similarity(a, b)
    assert exact == pytest.approx(plain_similarity(a, b))
    assert np.mean(sketch(*a, 4096) == sketch(*b, 4096)) == pytest.approx(exact, abs=0.04)


def test_classes_equal_all_pairs(spark):
    rng = random.Random(2)
    rows = {}
    for group in range(6):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = f"x{rng.randrange(9)}"
            rows[len(rows)] = " ".join(text)
    rows |= {900: None, 901: "", 902: " \n ", 903: "Hi there", 904: "hi  THERE", 905: "word " * 30_000}
    table = spark.createDataFrame([(key, text, 0, None) for key, text in rows.items()], SCHEMA).repartition(5)
    found = {row.doc_id: row.class_id for row in near_duplicate_classes(table).collect()}
    assert found == exact_classes(rows)
    assert found[904] == 903 and found[902] == 902


def test_large_class_with_loosely_related_texts(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    rows = {}
    for key in range(120):
        text = list(base) + ["again and again and again"] * (key % 3)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4, 5])):
            text[rng.randrange(100)] = rng.choice(["same", f"y{rng.randrange(10**6)}"])
        rows[key] = " ".join(text[: rng.choice([100, 106, 85])])
    table = spark.createDataFrame([(key, text, 0, None) for key, text in rows.items()], SCHEMA).repartition(3)
    expected = exact_classes(rows)
    assert 3 < len(set(expected.values())) < 100
    assert {row.doc_id: row.class_id for row in near_duplicate_classes(table).collect()} == expected


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA), params=NearDuplicates()).collect() == []
