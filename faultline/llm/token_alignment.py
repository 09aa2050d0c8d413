"""Which tokens of one tokenizer stand for which tokens of another, text by text.

The ends that both tokenizers share cut a text into groups; within a group every token of the
one is linked to every token of the other.

Neither tokenizer merges what precedes a blank or line feed with it, so a text is aligned piece by
piece, and each piece that a task meets again costs a look-up. A chunk cut anywhere from a
text is a ``Fragment``: an open start, whose piece may have begun before, closed pieces, and
an open end. Two neighbouring fragments make one, in whatever order neighbours are joined. So
a very long text is cut into chunks for many tasks and put together level by level.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.staging import Staging
from faultline.operators.joins import broadcast_if_small

#: White space as Unicode lists it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A piece starts at white space that begins with a blank or line feed; other kinds may be merged with what precedes.
_PIECE = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+(?:(?![ \n])[{_SPACE}]+[^{_SPACE}]*)*|[{_SPACE}]+")
_CHAR_BYTE = re.compile(r"<0x([0-9A-F]{2})>\Z")
#: Pieces whose alignment a task remembers.
KNOWN_PIECES = 400_000
#: Characters of texts whose new pieces are aligned together.
TOGETHER = 1 << 19


@dataclass
class Aligned:
    """Closed pieces: their groups as text and numbers that add up."""

    groups: list[str] = field(default_factory=list)
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, dtype=np.int64))  # tokens a, tokens b, groups, pieces that differ
    links: list[bytes] = field(default_factory=list)  # pairs of 32-bit ids

    def __add__(self, other: Aligned) -> Aligned:
        return Aligned(self.groups + other.groups, self.counts + other.counts, self.links + other.links)


@dataclass
class Fragment:
    """A stretch of text; without ``closed`` it holds no start of a piece and is all ``head``."""

    head: str
    closed: Aligned | None = None
    tail: str = ""


def _runs(rows: Iterable[tuple], size: Callable[[tuple], int], limit: int) -> Iterator[list[tuple]]:
    """Consecutive rows in lists that end as soon as their sizes exceed ``limit``."""
    run, total = [], 0
    for row in rows:
        run.append(row)
        total += size(row)
        if total > limit:
            yield run
            run, total = [], 0
    if run:
        yield run


class Aligner:
    """Aligns pieces with a byte-level BPE (JSON) and a SentencePiece model with byte fallback."""

    def __init__(self, first: str, second: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        self.first = Tokenizer.from_str(first)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=second)
        visible = [i for i in range(256) if chr(i).isprintable() and not chr(i).isspace() and i != 0xAD]
        hidden = [i for i in range(256) if i not in visible]
        byte_of = {chr(i): i for i in visible} | {chr(256 + n): i for n, i in enumerate(hidden)}
        assert set(byte_of) == set(pre_tokenizers.ByteLevel.alphabet())
        size = self.first.get_vocab_size()
        self.a = [bytes(byte_of.get(c, 0) for c in self.first.id_to_token(i) or "") for i in range(size)]
        names = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        if any(re.search("[^▁]▁|\n", name) for name in names):
            raise ValueError("the second vocabulary merges across blanks or line feeds")
        byte = [_CHAR_BYTE.match(name) for name in names]
        self.b = [bytes([int(m[1], 16)]) if m else name.replace("▁", " ").encode() for m, name in zip(byte, names)]
        self.start = self.second.piece_to_id("▁")
        self.size_a, self.size_b = (np.array([len(token) for token in tokens]) for tokens in (self.a, self.b))
        #: Every id as it stands in a list of groups: before another of its side, as the last of the first side, as the last of a group.
        self.written = [f"{i}{mark}" for i in range(max(len(self.a), len(self.b))) for mark in ",|;"]
        self.written_size = np.array([len(text) for text in self.written])
        self.known: dict[str, tuple[str, int, int, int, int, bytes]] = {}

    def learn(self, pieces: Iterable[str]) -> None:
        """Align those of the pieces that are not known; many at once cost less."""
        pieces = set(pieces)
        new = pieces.difference(self.known)
        if new and len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = pieces
        if not new:
            return
        new = list(new)
        first = self.first.encode_batch_fast(new, add_special_tokens=False)
        # The second tokenizer puts a blank before every text; it stands for the one the piece has, or is dropped again.
        second = self.second.encode([p[1:] if p[0] == " " else p for p in new], num_threads=1)
        same, a, b = [], [], []
        for piece, x, y in zip(new, first, second):
            x = x.ids
            if piece == " ":
                y = [self.start]
            elif piece[0] != " ":
                y = y[1:] if y[0] == self.start else []
            data = piece.encode()
            if b"".join([self.a[i] for i in x]) == data == b"".join([self.b[i] for i in y]):
                same.append(piece)
                a.append(x)
                b.append(y)
            else:
                self.known[piece] = "", 0, 0, 0, 1, b""
        if same:
            self.known.update(zip(same, self._align(a, b)))

    def _align(self, a: list[list[int]], b: list[list[int]]) -> Iterator[tuple[str, int, int, int, int, bytes]]:
        """What is known of pieces with the tokens ``a[i]`` and ``b[i]``, worked out for all of them as one text."""
        n_a, n_b = (np.array([len(ids) for ids in tokens]) for tokens in (a, b))
        x, y = (np.fromiter(chain.from_iterable(tokens), np.int64) for tokens in (a, b))
        ends_a, ends_b = np.cumsum(self.size_a[x]), np.cumsum(self.size_b[y])
        shared = np.zeros(ends_a[-1] + 1, dtype=np.int8)
        shared[ends_a] = 1
        shared[ends_b] += 1
        last_a, last_b = shared[ends_a] == 2, shared[ends_b] == 2  # of their group
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b

        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        shown = np.concatenate((3 * x + last_a, 3 * y + 2 * last_b))[order]
        text = "".join([self.written[i] for i in shown.tolist()])
        text_ends = np.cumsum(self.written_size[shown])[np.cumsum(n_a + n_b) - 1].tolist()

        size = np.bincount(group_b)  # tokens b of each group
        times = size[group_a]
        links = np.cumsum(times)
        nth = np.arange(links[-1]) - np.repeat(links - times, times)
        other = y[np.repeat((np.cumsum(size) - size)[group_a], times) + nth]
        pairs = np.stack((np.repeat(x, times), other), axis=1).astype("<u4").tobytes()
        last = np.cumsum(n_a) - 1  # token a of each piece
        link_ends = (8 * links[last]).tolist()
        n_groups = np.diff(group_a[last] + 1, prepend=0).tolist()

        texts = (text[i : j - 1] for i, j in zip([0, *text_ends], text_ends))
        linked = (pairs[i:j] for i, j in zip([0, *link_ends], link_ends))
        return zip(texts, n_a.tolist(), n_b.tolist(), n_groups, [0] * len(a), linked)

    def closed(self, pieces: list[str]) -> Aligned:
        if not pieces:
            return Aligned()
        try:
            rows = [self.known[piece] for piece in pieces]
        except KeyError:
            self.learn(pieces)
            rows = [self.known[piece] for piece in pieces]
        groups, *counts, links = zip(*rows)
        return Aligned([";".join(filter(None, groups))], np.array([sum(count) for count in counts], dtype=np.int64), [b"".join(links)])

    def texts(self, rows: Iterable[tuple[int | None, str]]) -> Iterator[tuple[int | None, Aligned]]:
        """Whole texts, each with its key."""
        for run in _runs(rows, lambda row: len(row[1]), TOGETHER):
            cut = [(key, _PIECE.findall(f" {text}") if text else []) for key, text in run]
            self.learn(chain.from_iterable(pieces for _, pieces in cut))
            yield from ((key, self.closed(pieces)) for key, pieces in cut)

    def fragment(self, text: str) -> Fragment:
        pieces = _PIECE.findall(text)
        if len(pieces) < 2:
            return Fragment(text)
        return Fragment(pieces[0], self.closed(pieces[1:-1]), pieces[-1])

    def joined(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of ``x`` followed by ``y``; associative."""
        if x.closed is not None and y.closed is not None:
            return Fragment(x.head, x.closed + self.closed(_PIECE.findall(x.tail + y.head)) + y.closed, y.tail)
        seam = self.fragment((x.head if x.closed is None else x.tail) + y.head)
        if x.closed is None and y.closed is None:
            return seam
        if x.closed is None:
            if seam.closed is None:
                return Fragment(seam.head, y.closed, y.tail)
            return Fragment(seam.head, seam.closed + self.closed([seam.tail]) + y.closed, y.tail)
        if seam.closed is None:
            return Fragment(x.head, x.closed, seam.head)
        return Fragment(x.head, x.closed + self.closed([seam.head]) + seam.closed, seam.tail)

    def whole(self, fragment: Fragment) -> Aligned:
        """What a fragment that is a whole text comes to."""
        if fragment.closed is None:
            return self.closed([fragment.head] if fragment.head else [])
        return self.closed([fragment.head]) + fragment.closed + self.closed([fragment.tail])


_aligners: dict[int, Aligner] = {}  # a worker keeps what it has learnt from one task to the next


def _aligner(first: str, second: bytes) -> Aligner:
    key = hash((first, second))
    if key not in _aligners:
        _aligners[key] = Aligner(first, second)
    return _aligners[key]


FRAGMENT = "row long, id long, chunk long, open boolean, head string, tail string, groups string, counts array<long>, links binary"
ALIGNED = "id long, n_a long, n_b long, n_groups long, groups string, a array<int>, b array<int>, times array<int>"


def _stored(row: dict, chunk: int, f: Fragment) -> tuple:
    closed = f.closed or Aligned()
    return row["row"], row["id"], chunk, f.closed is None, f.head, f.tail, ";".join(filter(None, closed.groups)), closed.counts.tolist(), b"".join(closed.links)


def _loaded(row: dict) -> Fragment:
    closed = None if row["open"] else Aligned([row["groups"]], np.array(row["counts"], dtype=np.int64), [row["links"]])
    return Fragment(row["head"], closed, row["tail"])


def _result(key: int | None, found: Aligned) -> tuple:
    """One row of ``ALIGNED``; a text that a tokenizer does not give back byte for byte has no tokens."""
    n_a, n_b, n_groups, differ = found.counts.tolist()
    if differ or not n_a:
        return key, 0, 0, 0, "", [], [], []
    pairs, times = np.unique(np.frombuffer(b"".join(found.links), dtype="<u8"), return_counts=True)
    pairs = pairs.view("<u4").reshape(-1, 2).astype(np.int32)
    return key, n_a, n_b, n_groups, ";".join(filter(None, found.groups)), pairs[:, 0], pairs[:, 1], times.astype(np.int32)


def _batches(rows: Iterable[tuple], schema: pa.Schema, limit: int = 16_000_000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``limit`` characters of groups."""
    at = schema.get_field_index("groups")
    for run in _runs(rows, lambda row: len(row[at]) + 200, limit):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*run), schema)], schema=schema)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}
    kinds |= {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


def aligned(
    texts: DataFrame, staging: Staging, first_path: str | None = None, second_path: str | None = None, chunk: int = 1 << 20, fanout: int = 16
) -> DataFrame:
    """The alignment of every ``(id, text)``, with the blank that both tokenizers put before a text.

    ``groups`` lists the groups in order, as ``a1,a2|b1;a3|b2,b3`` in ids of the first and
    second tokenizer; ``a``, ``b`` and ``times`` are the distinct pairs linked and how often.
    Null and empty texts, and those that one tokenizer changes, have no tokens. Ids
    are integers; they may repeat or be null. Texts of more than ``chunk`` characters are spread over tasks. The paths default
    to files in ``TOKENIZER_DIR``.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(first_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(second_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        second = file.read()

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(first, second)
        rows = ((key.as_py(), text.as_py() or "") for batch in batches for key, text in zip(*batch.columns))
        yield from _batches((_result(key, found) for key, found in own.texts(rows)), _arrow(ALIGNED))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(first, second)
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches((_stored(r, r["chunk"], own.fragment(r["text"])) for r in rows), _arrow(FRAGMENT))

    def join(group: pa.Table) -> pa.Table:
        own, rows = _aligner(first, second), group.sort_by("chunk").to_pylist()
        whole = _loaded(rows[0])
        for row in rows[1:]:
            whole = own.joined(whole, _loaded(row))
        return pa.Table.from_batches(_batches([_stored(rows[0], rows[0]["up"], whole)], _arrow(FRAGMENT)), _arrow(FRAGMENT))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(first, second)
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches((_result(r["id"], own.whole(_loaded(r))) for r in rows), _arrow(ALIGNED))

    size = F.coalesce(F.length("text"), F.lit(0))
    near = texts.where(size <= chunk).select("id", "text").mapInArrow(short, ALIGNED)
    far = texts.where(size > chunk).select(F.monotonically_increasing_id().alias("row"), "id", "text", size.alias("size"))
    far = staging.keep(far, "long")
    most = far.agg(F.max("size")).first()[0]
    if most is None:
        return near
    start = F.col("chunk") * F.lit(chunk)
    places = F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / F.lit(chunk)).cast("int"))).alias("chunk")
    chunks = far.select("row", "id", "text", places).select(
        "row",
        "id",
        F.col("chunk").cast("long").alias("chunk"),
        F.concat(F.when(F.col("chunk") == 0, " ").otherwise(""), F.substring("text", start + 1, F.lit(chunk))).alias("text"),
    )
    fragments = staging.keep(chunks.repartition("row", "chunk").mapInArrow(cut, FRAGMENT), "fragments-0")
    level, left = 0, -(-most // chunk)
    while left > 1:
        level, left = level + 1, -(-left // fanout)
        groups = fragments.withColumn("up", F.floor(F.col("chunk") / F.lit(fanout))).groupBy("row", "up")
        fragments = staging.keep(groups.applyInArrow(join, FRAGMENT), f"fragments-{level}")
        staging.drop(f"fragments-{level - 1}")
    return near.union(fragments.mapInArrow(finish, ALIGNED))


def link_scores(links: DataFrame, staging: Staging) -> DataFrame:
    """``(row, n_links, n_best, count_sum)`` for ``(row, a, b, times)`` with the links of each text.

    The count of a pair is the number of texts that link it. ``n_best`` counts the links whose
    pair has the highest count of its first token; ``count_sum`` adds up the counts of all
    links. ``row`` is unique; texts without links are left out.
    """
    pairs = links.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    counts = staging.keep(pairs.groupBy("a", "b").agg(F.count("*").alias("n")), "counts")
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))
    scored = pairs.join(broadcast_if_small(counts), ["a", "b"])
    return scored.groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
