"""Token counts of texts under a unigram tokenizer, without encoding any text.

A text is cut at white space into pre-tokens, and the count of a pre-token is that of its
likeliest division into pieces of the vocabulary. Distinct pre-tokens are taken in
alphabetical order, which walks the trie that holds them: what two neighbours share at their
start has been worked out already, so every node of the trie is scored once. The counts at
the ends of pre-tokens are kept and added up per text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

WORD_START = "▁"
_WORD = re.compile("[^\x20\x09-\x0d]+")
#: Characters of texts, and known pre-tokens, that a task holds at a time.
CHUNK_CHARS = 4_000_000
KNOWN_WORDS = 1_000_000


def piece_scores(path: str | None = None) -> dict[str, float]:
    """Log-probabilities of a SentencePiece vocabulary's pieces; by default the one in ``TOKENIZER_DIR``.

    Unigram vocabularies have them. BPE vocabularies only rank their pieces; there the
    probability of a piece falls as the inverse of its rank, as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    normal = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal}
    if all(score == int(score) for score in scores.values()):
        scores = {piece: -math.log(2 - score) - math.log(math.log(len(scores) + 2)) for piece, score in scores.items()}
    return scores


def count_pieces(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """How many tokens each distinct word takes.

    A character outside the vocabulary takes one token per byte of its UTF-8 form and costs
    more than any piece. Of equally likely divisions, the one with fewer tokens counts.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    counts, path, before = {}, [(0.0, 0)], ""
    for word in sorted(set(words)):
        text = WORD_START + word
        shared = 0
        for a, b in zip(before, text):
            if a != b:
                break
            shared += 1
        del path[shared + 1 :]
        for end in range(len(path), len(text) + 1):
            size = len(text[end - 1].encode(errors="replace"))
            score, tokens = path[end - 1]
            best = (score + unknown * size, -size + tokens)
            for start in range(max(0, end - longest), end):
                known = scores.get(text[start:end])
                if known is not None:
                    best = max(best, (path[start][0] + known, path[start][1] - 1))
            path.append(best)
        counts[word] = -path[-1][1]
        before = text
    return counts


def token_counts(docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, n_tokens)`` for every row, from its whole text; 0 for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for ids, texts in _chunks(batch):
                words = [_WORD.findall(text) for text in texts]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = set().union(*words).difference(known)
                known.update(count_pieces(new, shared.value))
                tokens = [sum(map(known.__getitem__, found)) for found in words]
                columns = [ids, pa.array(map(len, words), pa.int64()), pa.array(tokens, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_tokens"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """Consecutive rows that hold about ``CHUNK_CHARS`` characters together."""
    start, some, size = 0, [], 0
    for text in batch["text"]:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= CHUNK_CHARS:
            yield batch["id"].slice(start, len(some)), some
            start, some, size = start + len(some), [], 0
    if some:
        yield batch["id"].slice(start, len(some)), some
