"""Passages that occur more than once, in one text or in several, found word for word.

A passage of ``window`` words holds a whole block of half as many, wherever the blocks begin.

1. Every text is laid out in blocks side by side, which form the index, and probed with
   the run of words at every place. Most texts meet no block but their own and are done.
2. Around a hit, the passages of ``window`` words are compared in full. Of each passage the
   first place counts; at all others it is a repeat. Overlapping repeats make up the longest one.

Texts stay where they are, in a table bucketed by batch. Between batches only codes travel:
each batch sends a code once, so a passage that half of all texts share costs no task more
than one entry per batch, and no two texts are ever paired.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.staging import Staging
from faultline.llm.textcodes import as_bytes, blocks, mix, prefix_codes, shingle_codes, span_codes, word_bounds

_SALT = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Passages:
    """Passages of ``window`` words are compared; tasks take ``batch_bytes`` of text at a time."""

    window: int = 20
    batch_bytes: int = 1 << 24

    @property
    def block(self) -> int:
        return self.window // 2


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones: small numbers compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _steps(ascending: np.ndarray) -> bytes:
    return packed(np.diff(ascending, prepend=np.uint64(0)))


def _climbed(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)


def _firsts(*ascending: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted columns."""
    new = np.zeros(len(ascending[0]), dtype=bool)
    new[:1] = True
    for column in ascending:
        new[1:] |= column[1:] != column[:-1]
    return new


class Batch:
    """The words of a batch of texts, one after the other by id; a row is a text."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("place", "ascending"), ("text", "ascending")])
        self.places = (self.table["place"].to_numpy() ^ np.int64(-(2**63))).view(np.uint64)
        words = [np.empty(0, dtype=np.uint64)]
        sizes = np.zeros(len(table), dtype=np.int64)
        for row, text in enumerate(self.table["text"]):
            for part in blocks(as_bytes(text)):
                words.append(span_codes(prefix_codes(part), *word_bounds(part)))
                sizes[row] += len(words[-1])
        self.words, self.sizes = np.concatenate(words), sizes
        self.starts = np.cumsum(sizes) - sizes
        self.rows = np.repeat(np.arange(len(sizes)), sizes)

    def runs(self, width: int) -> np.ndarray:
        """Where runs of ``width`` words begin that lie within one text."""
        last = len(self.words) - width + 1
        return np.flatnonzero(self.rows[: max(last, 0)] == self.rows[width - 1 :]) if last > 0 else np.empty(0, dtype=np.int64)

    def codes(self, width: int, at: np.ndarray, salt: np.uint64 = np.uint64(0)) -> np.ndarray:
        return shingle_codes(mix(self.words ^ salt) if salt else self.words, width)[at] if len(at) else np.empty(0, dtype=np.uint64)


def _parts(codes: np.ndarray, bits: int, buckets: int) -> Iterator[tuple[int, slice]]:
    """The buckets of ascending codes of ``bits`` bits, each with its stretch of them."""
    found = ((codes >> np.uint64(max(0, bits - 32))) * np.uint64(buckets)) >> np.uint64(min(bits, 32))
    edges = np.flatnonzero(_firsts(found)).tolist() if len(found) else []
    for start, end in zip(edges, [*edges[1:], len(codes)]):
        yield int(found[start]), slice(start, end)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, (_, kind) in enumerate(fields)], names=[n for n, _ in fields])


PROBES = "bucket long, batch long, codes binary"
HITS = "batch long, codes binary"
SEEN = "bucket long, batch long, high binary, low binary, place binary"
KNOWN = "batch long, high binary, low binary"
RESULT = "id long, n_words long, starts array<int>, ends array<int>, kept string"


def repeated_passages(docs: DataFrame, staging: Staging, params: Passages = Passages()) -> DataFrame:
    """``(id, n_words, starts, ends, kept)`` for every ``(id, text)``.

    Words ``starts[i]`` to ``ends[i]`` (not included) repeat passages that begin earlier: in a text with a smaller
    id, or before in the same text. ``kept`` is the text without them, its words joined by
    single blanks. Ids are integers, null the smallest; texts of equal id follow each other in
    the order of their text. A null text has no words. An empty table gives an empty result.
    """
    window, block = params.window, params.block
    rows = docs.select("id", "text", F.coalesce("id", F.lit(-(2**63))).alias("place"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = total // params.batch_bytes + 1
    bits = min(61, total.bit_length() + 8)  # few codes of different blocks agree
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"texts_{uuid.uuid4().hex}"
    spread = rows.withColumn("batch", F.pmod(F.xxhash64("place"), F.lit(batches))).repartition(min(tasks, batches), "batch")
    writer = spread.write.option("path", staging.folder("texts")).option("compression", "zstd")
    writer.bucketBy(min(tasks, batches), "batch").sortBy("batch").saveAsTable(name)
    texts = docs.sparkSession.table(name)
    docs.sparkSession.sql(f"drop table {name}")  # its files stay

    def probe(table: pa.Table) -> pa.Table:
        own = Batch(table)
        at = own.runs(block)
        aligned = (at - own.starts[own.rows[at]]) % block == 0
        codes = np.sort((own.codes(block, at) >> np.uint64(64 - bits)) << np.uint64(1) | aligned.astype(np.uint64))
        ends = np.flatnonzero(_firsts(codes >> np.uint64(1)))
        last = np.append(ends[1:], len(codes)) - 1 if len(ends) else ends
        indexed, again = codes[last] & np.uint64(1), (last > ends).astype(np.uint64)
        codes = codes[last] >> np.uint64(1)
        marked = codes << np.uint64(2) | again << np.uint64(1) | indexed
        batch = table["batch"][0].as_py()
        return _table([(number, batch, _steps(marked[part])) for number, part in _parts(codes, bits, batches)], PROBES)

    def meet(table: pa.Table) -> pa.Table:
        sent = [_climbed(codes) for codes in table["codes"].to_pylist()]
        marked = np.concatenate(sent)
        order = np.argsort(marked >> np.uint64(2), kind="stable")
        edges = np.flatnonzero(_firsts(marked[order] >> np.uint64(2)))
        sizes = np.diff(np.append(edges, len(order)))
        again, indexed = (np.bitwise_or.reduceat(marked[order], edges) >> np.uint64(bit) & np.uint64(1) for bit in (1, 0))
        hit = np.zeros(len(marked), dtype=bool)
        hit[order] = np.repeat((indexed > 0) & ((sizes > 1) | (again > 0)), sizes)
        found = zip(table["batch"].to_pylist(), sent, np.split(hit, np.cumsum([len(x) for x in sent])[:-1]))
        return _table([(batch, _steps(codes[own] >> np.uint64(2))) for batch, codes, own in found if own.any()], HITS)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(hits):
            return _table([], SEEN)
        own, known = Batch(table), np.sort(np.concatenate([_climbed(codes) for codes in hits["codes"].to_pylist()]))
        at = own.runs(block)
        codes = own.codes(block, at) >> np.uint64(64 - bits)
        met = np.zeros(len(own.words) + 1, dtype=np.int64)
        met[at + 1] = known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes
        met = np.cumsum(met)
        at = own.runs(window)
        at = at[met[at + window - block + 1] > met[at]]
        high, low = own.codes(window, at), own.codes(window, at, _SALT) >> np.uint64(32)
        order = np.lexsort((at, low, high))
        order = order[_firsts(high[order], low[order])] if len(order) else order
        high, low, place = high[order], low[order], own.places[own.rows[at[order]]]
        batch = table["batch"][0].as_py()
        parts = _parts(high, 64, batches)
        return _table([(n, batch, _steps(high[part]), packed(low[part]), packed(place[part])) for n, part in parts], SEEN)

    def first(table: pa.Table) -> pa.Table:
        sent = [_climbed(x) for x in table["high"].to_pylist()]
        high = np.concatenate(sent)
        low, place = (np.concatenate([unpacked(x) for x in table[name].to_pylist()]) for name in ("low", "place"))
        order = np.lexsort((place, low, high))
        later = np.zeros(len(high), dtype=bool)
        later[order] = ~_firsts(high[order], low[order])
        cuts = np.cumsum([len(x) for x in sent])[:-1]
        found = zip(table["batch"].to_pylist(), *[np.split(x, cuts) for x in (high, low, later)])
        return _table([(batch, _steps(h[own]), packed(x[own])) for batch, h, x, own in found if own.any()], KNOWN)

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        own = Batch(table)
        at = own.runs(window)
        high, low = own.codes(window, at), own.codes(window, at, _SALT) >> np.uint64(32)
        order = np.lexsort((at, low, high))
        repeat = np.zeros(len(at), dtype=bool)
        if len(at):
            repeat[order] = ~_firsts(high[order], low[order])
        if len(known):
            codes = np.concatenate([_climbed(x) for x in known["high"].to_pylist()])
            more = np.concatenate([unpacked(x) for x in known["low"].to_pylist()])
            by = np.argsort(codes)
            found = by[np.minimum(np.searchsorted(codes, high, sorter=by), len(by) - 1)]
            repeat |= (codes[found] == high) & (more[found] == low)
        cover = np.zeros(len(own.words) + 1, dtype=np.int64)
        np.add.at(cover, at[repeat], 1)
        np.add.at(cover, at[repeat] + window, -1)
        gone = np.cumsum(cover)[:-1] > 0
        starts, ends, kept = [], [], []
        for text, start, size in zip(own.table["text"], own.starts, own.sizes):
            mask = gone[start : start + size]
            edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
            starts.append(edges[0::2])
            ends.append(edges[1::2])
            words = as_bytes(text).tobytes().split()
            kept.append(b" ".join(words if not len(edges) else [words[i] for i in np.flatnonzero(~mask)]))
        lists = [pa.array(x, pa.list_(pa.int32())) for x in (starts, ends)]
        columns = [own.table["id"], pa.array(own.sizes), *lists, pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.table(columns, names=["id", "n_words", "starts", "ends", "kept"])

    by_batch = texts.groupBy("batch")
    hits = staging.keep(by_batch.applyInArrow(probe, PROBES).groupBy("bucket").applyInArrow(meet, HITS), "hits")
    seen = by_batch.cogroup(hits.groupBy("batch")).applyInArrow(extend, SEEN)
    known = staging.keep(seen.groupBy("bucket").applyInArrow(first, KNOWN), "known")
    return by_batch.cogroup(known.groupBy("batch")).applyInArrow(remove, RESULT)
