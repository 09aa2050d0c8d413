"""Text quality scores from supervised subword embeddings.

Every word and every run of 3 and of 5 bytes is hashed to one of ``buckets`` vectors. A text
is the mean of its vectors, and a softmax layer on top gives the probability of each label.
Vectors and layer are trained together by stochastic gradient descent in numpy, on a bounded
sample of labelled texts. Once trained, a bucket's share in the outcome is one number, so
scoring a text is a lookup and a mean, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from faultline.llm.textcodes import as_bytes, blocks, word_codes


@dataclass(frozen=True)
class SubwordClassifier:
    """Training parameters. ``max_texts`` and ``max_chars`` bound the sample."""

    max_texts: int = 4000
    max_chars: int = 100_000
    bits: int = 18
    size: int = 16
    epochs: int = 6
    rate: float = 0.5
    seed: int = 7


def features(data: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Bucket numbers of all words and byte runs of a text, in several arrays."""
    shift = np.uint32(32 - bits)
    for block in blocks(data):
        yield (word_codes(block) >> np.uint64(64 - bits)).astype(np.uint32)
        letters = block.astype(np.uint32)
        if len(letters) >= 3:
            threes = letters[:-2] + (letters[1:-1] << np.uint32(8)) + (letters[2:] << np.uint32(16))
            threes = threes * np.uint32(0x9E3779B1)
            yield threes >> shift
            if len(letters) >= 5:
                yield ((threes[:-2] ^ (threes[2:] >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> shift


def _weights(data: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct buckets and the share of its features in each."""
    found, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *features(data, bits)]), return_counts=True)
    return found, (counts / max(1, counts.sum())).astype(np.float32)


def train(texts: list[np.ndarray], labels: np.ndarray, params: SubwordClassifier) -> tuple[np.ndarray, float]:
    """The log-odds of label 1 that each bucket adds, and those of a text without features.

    Adaptive step sizes let rare and common buckets learn alike. Without texts, or with one
    label only, the log-odds stay near the smoothed share of the labels.
    """
    rng = np.random.default_rng(params.seed)
    vectors = rng.uniform(-1, 1, (1 << params.bits, params.size)).astype(np.float32) / params.size
    steps = np.full(1 << params.bits, 1e-8, dtype=np.float32)
    layer = np.zeros((params.size, 2), dtype=np.float32)
    layer_steps = np.full((params.size, 2), 1e-4, dtype=np.float32)
    counts = np.bincount(labels, minlength=2)[:2] + 1
    bias = np.log(counts / counts.sum()).astype(np.float32)
    bags = [_weights(text, params.bits) for text in texts]
    for epoch in range(params.epochs):
        rate = params.rate * (1 - epoch / params.epochs)
        for i in rng.permutation(len(bags)):
            buckets, shares = bags[i]
            if not len(buckets):
                continue
            rows = vectors[buckets]
            hidden = shares @ rows
            odds = np.exp(hidden @ layer + bias - np.max(hidden @ layer + bias))
            error = odds / odds.sum()
            error[labels[i]] -= 1
            pull, turn = layer @ error, np.outer(hidden, error)
            steps[buckets] += shares * shares * (pull @ pull)
            layer_steps += turn * turn
            vectors[buckets] = rows - np.outer(0.1 * rate * shares / np.sqrt(steps[buckets]), pull)
            layer -= rate * turn / np.sqrt(layer_steps)
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, params: SubwordClassifier = SubwordClassifier()) -> tuple[np.ndarray, float]:
    """Train on ``docs (id, text)`` with ``labels (id, label)``, in one task on one of the workers.

    The sample is the ``max_texts`` labels whose ids have the smallest hashes. Labels other than
    0 and 1 are ignored, and so are null texts and those of more than ``max_chars`` characters.
    Without any labelled text, every text scores 0.5.
    """
    picked = labels.where(F.col("label").isin(0, 1)).select("id", F.col("label").cast("int"), F.xxhash64("id").alias("order"))
    picked = picked.orderBy("order", "id").limit(params.max_texts)
    sample = docs.select("id", "text").join(F.broadcast(picked), "id").where(F.length("text") <= params.max_chars)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch[c] for c in ("order", "label", "text")))]
        rows.sort(key=lambda row: row[0].as_py())
        labels = np.array([label.as_py() for _, label, _ in rows], dtype=np.int64)
        pull, start = train([as_bytes(text) for _, _, text in rows], labels, params)
        yield pa.RecordBatch.from_arrays([pa.array([pull.astype(np.float32).tobytes()]), pa.array([start])], ["pull", "start"])

    model = sample.select("text", "label", "order").repartition(1).mapInArrow(learn, "pull binary, start double").first()
    if model is None:  # no labelled text
        return np.zeros(1 << params.bits, dtype=np.float32), 0.0
    return np.frombuffer(model["pull"], dtype=np.float32), model["start"]


def score(docs: DataFrame, text_col: str, model: tuple[np.ndarray, float], params: SubwordClassifier, out: str) -> DataFrame:
    """``docs`` with column ``out``: the probability of label 1, from the whole text.

    Null and empty texts get the probability of a text without features. All other columns
    pass unchanged, except that one already named ``out`` is replaced.
    """
    table, start = docs.sparkSession.sparkContext.broadcast(model[0]), model[1]
    kept = [c for c in docs.columns if c.lower() != out.lower()]
    places, place = [docs.columns.index(c) for c in kept], docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pull = table.value
        for batch in batches:
            scores = np.empty(len(batch))
            for i, text in enumerate(batch.column(place)):
                total, n = 0.0, 0
                for found in features(as_bytes(text), params.bits):
                    total += float(pull[found].sum(dtype=np.float64))
                    n += len(found)
                scores[i] = 1 / (1 + np.exp(-(start + total / max(1, n))))
            columns = [batch.column(i) for i in places]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores)], [*kept, out])

    schema = StructType([docs.schema[c] for c in kept]).add(out, DoubleType())
    return docs.mapInArrow(run, schema)
