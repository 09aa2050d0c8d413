"""Alignments against a plain one that encodes whole texts at once."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultline.llm import jobs, token_alignment
from faultline.llm.staging import Staging
from faultline.llm.token_alignment import Aligner, aligned

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SPACES = [" ", " ", " ", "\n", "  ", "\n\n", "\t", " \n ", " ", "　", "\x1c", "   ", ";\r", "\r\n", "\r \n"]
#: Invented words, some with marks that tokenizers treat in their own way.
WORDS = ["The", "house", "ciónmente", "x", "3.14", "don't", "日本語", "<|endoftext|>", "<s>", "<0x41>", "é", "👍🏽", "--", "\x00", "Straße,"]


def plain(text, first=Tokenizer.from_file(FIRST), second=SentencePieceProcessor(model_file=SECOND)):
    """``[(ids a, ids b), ...]`` of the groups, or nothing where the bytes differ."""
    if not text:
        return []
    first.encode_special_tokens = True
    want = f" {text}".encode()
    a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
    table = {c: i for i, c in enumerate(byte_chars())}
    pieces_a = [bytes(table[c] for c in token) for token in a.tokens]
    names = [second.id_to_piece(i) for i in b]
    pieces_b = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if b"".join(pieces_a) != want or b"".join(pieces_b) != want:
        return []
    groups, i, j, x, y = [([], [])], 0, 0, 0, 0
    while i < len(pieces_a) or j < len(pieces_b):
        if x <= y and i < len(pieces_a):
            x, i = x + len(pieces_a[i]), i + 1
            groups[-1][0].append(a.ids[i - 1])
        else:
            y, j = y + len(pieces_b[j]), j + 1
            groups[-1][1].append(b[j - 1])
        if x == y:
            groups.append(([], []))
    return groups[:-1]


def byte_chars():
    """The character that stands for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(i) if i in shown else chr(next(hidden)) for i in range(256)]


def written(groups):
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


def texts(n=60, seed=4):
    rng = random.Random(seed)
    made = ["".join(rng.choice(WORDS) + rng.choice(SPACES) for _ in range(rng.randrange(1, 40))) for _ in range(n)]
    return [None, "", " ", "\n", "a", "  a ", "▁ is changed by one tokenizer", "word " * 3000, " " * 5000 + "x", *made, made[0]]


@pytest.mark.parametrize("chunk,fanout", [(1 << 20, 16), (7, 2), (64, 3)])
def test_alignment_equals_whole_encoding(spark, chunk, fanout):
    rows = texts()[:7] + texts()[9:] if chunk < 64 else texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "id long, text string, groups string").repartition(3)
    found = {r.id: r for r in aligned(table, Staging(spark, "t"), FIRST, SECOND, chunk, fanout).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        groups = plain(text)
        assert found[i].groups == written(groups), repr(text)
        links = Counter((a, b) for x, y in groups for a in x for b in y)
        assert Counter({(a, b): n for a, b, n in zip(found[i].a, found[i].b, found[i].times)}) == links
        assert (found[i].n_a, found[i].n_b) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups))


def test_fragments_join_in_any_order():
    with open(FIRST) as a, open(SECOND, "rb") as b:
        own = Aligner(a.read(), b.read())
    rng = random.Random(1)
    for text in filter(None, texts(30, 9)):
        text = f" {text[:200]}"
        cuts = sorted(rng.choices(range(len(text) + 1), k=6))
        parts = [own.fragment(text[i:j]) for i, j in zip([0, *cuts], [*cuts, len(text)])]
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i : i + 2] = [own.joined(parts[i], parts[i + 1])]
        whole = own.whole(parts[0])
        differs = whole.counts[3] > 0
        assert ("" if differs else ";".join(filter(None, whole.groups))) == written(plain(text[1:]))


def test_texts_share_what_is_learnt(monkeypatch):
    with open(FIRST) as a, open(SECOND, "rb") as b:
        own = Aligner(a.read(), b.read())
    calls = []
    learn = own.second.encode
    monkeypatch.setattr(own.second, "encode", lambda pieces, **options: calls.append(len(pieces)) or learn(pieces, **options))
    rows = [(i, text or "") for i, text in enumerate(texts(200))]
    for (key, text), (found, whole) in zip(rows, own.texts(rows), strict=True):
        assert found == key
        assert whole.counts[3] > 0 or ";".join(filter(None, whole.groups)) == written(plain(text))
    assert len(calls) == 1 and calls[0] == len(own.known)


def test_pieces_are_learnt_again_after_the_memory_was_full(monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_PIECES", 20)
    monkeypatch.setattr(token_alignment, "TOGETHER", 50)
    with open(FIRST) as a, open(SECOND, "rb") as b:
        own = Aligner(a.read(), b.read())
    rows = [(i, text or "") for i, text in enumerate(texts(100))]
    for (_, text), (_, whole) in zip(rows, own.texts(rows), strict=True):
        assert whole.counts[3] > 0 or ";".join(filter(None, whole.groups)) == written(plain(text))


def test_link_counts_of_documents(spark, scratch):
    rows = [*enumerate(texts(25)), (None, "The house"), (3, "The house")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    links = [[(a, b) for x, y in plain(text) for a in x for b in y] for _, text in rows]
    counts = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = []
    for (key, text), found in zip(rows, links):
        groups = plain(text)
        code = hashlib.sha256(written(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[pair] == most[pair[0]] for pair in found)
        sizes = sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups)
        want.append((key, *sizes, len(found), best, sum(counts[pair] for pair in found), code))
    assert sorted(map(tuple, jobs.token_alignment(spark, scratch).collect()), key=str) == sorted(want, key=str)


def test_empty_table(spark):
    assert aligned(spark.createDataFrame([], "id long, text string"), Staging(spark, "t"), FIRST, SECOND).collect() == []
