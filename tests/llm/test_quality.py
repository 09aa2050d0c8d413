import re
from collections import Counter

import numpy as np

from faultline.llm import quality_rules as rules
from faultline.llm import subword_classifier as classifier
from faultline.llm.jobs import quality_scores

TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "a b c a b c a b",
    "same line\nsame line\n\nsame line \nother",
    "A#b $ <tag> %",
    "x " * 300,
    " ".join(str(i % 150) for i in range(900)),  # more than 64 distinct runs repeat
    "Ärger ÜBER é\r\nword\x0bword\x0cword",
]


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements(spark):
    table = spark.createDataFrame([(i, text, 7) for i, text in enumerate(TEXTS)], "doc_id int, text string, failed int")
    for row in rules.ledger(table).collect():
        got = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert got == measured(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_policies_and_ablation(spark):
    rows = spark.createDataFrame([(0,), (1,), (3,), (2,), (2,), (8,)], "failed long")
    assert rows.where(rules.passes("base-1", rows.failed)).count() == 2
    found = {row.rule: (row.n_failed, row.n_failed_alone) for row in rules.ablation(rows, "base-1").collect()}
    assert found == {"few_words": (2, 1), "repeated_words": (3, 2)}


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    scored = quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right, n = scored.selectExpr("sum(int(predicted = quality))", "count(*)").first()
    assert right / n > 0.9


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(i, text, 1.0) for i, text in enumerate(TEXTS)], "id int, text string, Score double")
    labels = spark.createDataFrame([(3, 1), (4, None), (5, 9), (99, 0)], "id int, label int")
    model = classifier.fit(docs, labels)
    rows = classifier.score(docs, "text", model, classifier.SubwordClassifier(), "score").orderBy("id").collect()
    assert len(rows) == len(TEXTS) and all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == rows[1].score
    start = classifier.fit(docs, labels.limit(0))
    assert start[1] == 0 and not np.any(start[0])
