"""Token sequences in training order, written to shards of fixed stride.

Texts are encoded, joined with an end mark after each and cut into sequences of equal length.
A keyed permutation gives every sequence its global slot in training, so the order is random
but needs no sorting by random numbers and can be worked out again from the key. A shard
holds a range of slots; slot ``s`` stands at a known offset, so training reads straight
through and resumes anywhere.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from faultline.llm.staging import Staging
from faultline.llm.textcodes import mix
from faultline.llm.warc import open_path

#: How the byte-level vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space beyond what the pattern's look-ahead can go back over.
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{100000,}")

#: Size of the tokens shared by all tasks to compress sequences.
COMMON_BYTES = 1 << 20


@dataclass(frozen=True)
class Shards:
    """``length`` tokens to a sequence and ``sequences`` of them to a shard; two bytes per token."""

    length: int = 1024
    sequences: int = 8192
    end_mark: int = 50256
    key: int = 17

    @property
    def stride(self) -> int:
        return 2 * self.length


def permuted(index: np.ndarray, n: int, key: int, rounds: int = 4) -> np.ndarray:
    """The slots of sequences ``index`` out of ``n``: a bijection of ``0 .. n - 1`` for every key.

    A Feistel network permutes the next larger power of four; a value outside the range goes
    through it again until it falls inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    value = index.astype(np.uint64)
    outside = np.ones(len(value), dtype=bool)
    while outside.any():
        left, right = value[outside] >> half, value[outside] & low
        for turn in range(rounds):
            salt = np.uint64((key * rounds + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & low)
        value[outside] = (left << half) | right
        outside = value >= np.uint64(n)
    return value.astype(np.int64)


def pieces(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a text that can be encoded apart, and whether a part is a single run of white space.

    As in the pattern, the last blank of a run belongs to what follows.
    """
    start = 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        yield text[start : run.start()], False
        yield text[run.start() : end], True
        start = end
    yield text[start:], False


def _encoder(ranks: bytes, shards: Shards) -> Callable[[str | None], np.ndarray]:
    """A function that gives the tokens of a text, the end mark included."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoder = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    blanks = tiktoken.Encoding("blanks", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})

    def encode(text: str | None) -> np.ndarray:
        found = [token for some, blank in pieces(text or "") for token in (blanks if blank else encoder).encode_ordinary(some)]
        return np.array([*found, shards.end_mark], dtype="<u2")

    return encode


def _common_tokens(docs: DataFrame, text_col: str, encode: Callable[[str | None], np.ndarray]) -> bytes:
    """Tokens of the starts of up to 1,000 texts, which the compressed sequences refer back to.

    A sequence alone is too short to repeat much. The choice of texts changes sizes, never tokens.
    """
    some = docs.select(F.substring(text_col, 1, 4096)).limit(1000).collect()
    return b"".join(encode(text).tobytes() for (text,) in some)[:COMMON_BYTES]


def _dictionary(common: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _sequences(ranks: bytes, common: bytes, shards: Shards):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks, shards)
        pack = zstandard.ZstdCompressor(level=6, dict_data=_dictionary(common))
        part, place, rest = TaskContext.get().partitionId(), 0, np.empty(0, dtype="<u2")

        def rows(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal place
            packed = [pack.compress(row.tobytes()) for row in tokens.reshape(-1, shards.length)]
            places = np.arange(place, place + len(packed))
            place += len(packed)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(packed), part, dtype=np.int32)), pa.array(places), pa.array(packed, pa.binary())],
                ["part", "place", "tokens"],
            )

        for batch in batches:
            for text in batch["text"]:
                rest = np.concatenate((rest, encode(text.as_py())))
                if len(rest) >= 256 * shards.length:
                    whole = len(rest) // shards.length * shards.length
                    yield rows(rest[:whole])
                    rest = rest[whole:]
        if len(rest):
            yield rows(np.pad(rest, (0, -len(rest) % shards.length), constant_values=shards.end_mark))

    return encoded


def write_shards(
    docs: DataFrame, folder: str, staging: Staging, ranks_path: str | None = None, text_col: str = "text", shards: Shards = Shards()
) -> DataFrame:
    """Write the texts' tokens under ``folder``; returns ``(slot, shard, path, offset, checksum)`` per sequence.

    ``ranks_path`` is a vocabulary of merge ranks, by default the one in ``TOKENIZER_DIR``. A
    null or empty text is an end mark alone. The last sequence of a task is filled up with end
    marks. Files of lost or repeated attempts are never named in the result.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    common = _common_tokens(docs, text_col, _encoder(ranks, shards))
    encoded = docs.select(F.col(text_col).alias("text")).mapInArrow(
        _sequences(ranks, common, shards), "part int, place long, tokens binary"
    )
    encoded = staging.keep(encoded, "sequences")
    parts = encoded.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = staging.keep(parts.select("part", "n", F.coalesce(before, F.lit(0)).alias("first")), "parts")
    total = parts.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf(LongType())
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), total, shards.key))

    rows = encoded.join(parts, "part").select(slot(F.col("first") + F.col("place")).alias("slot"), "tokens")
    rows = rows.withColumn("shard", F.floor(F.col("slot") / shards.sequences).cast("int"))
    rows = rows.repartition(-(-total // shards.sequences) or 1, "shard").sortWithinPartitions("shard", "slot")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_path(folder)
        system.create_dir(root)
        unpack, shard, out, name = zstandard.ZstdDecompressor(dict_data=_dictionary(common)), None, None, ""
        for batch in batches:
            paths, offsets, checks = [], [], []
            for number, place, tokens in zip(batch["shard"].to_pylist(), batch["slot"].to_pylist(), batch["tokens"]):
                if number != shard:
                    if out is not None:
                        out.close()
                    shard, name = number, f"shard-{number:06d}-{uuid.uuid4().hex[:8]}.bin"
                    out = system.open_output_stream(f"{root}/{name}")
                data = unpack.decompress(tokens.as_py())
                out.write(data)
                paths.append(f"{folder}/{name}")
                offsets.append(place % shards.sequences * shards.stride)
                checks.append(int(mix(np.frombuffer(data, dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64)))
            columns = [batch["slot"], batch["shard"], pa.array(paths), pa.array(offsets, pa.int64()), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "path", "offset", "checksum"])
        if out is not None:
            out.close()

    written = rows.mapInArrow(write, "slot long, shard int, path string, offset long, checksum long")
    written = staging.keep(written, "manifest")
    staging.drop("sequences")
    return written


def read_from(paths: list[str], slot: int, shards: Shards = Shards()) -> Iterator[np.ndarray]:
    """The sequences from a slot on, given the shards' paths in order."""
    for number in range(slot // shards.sequences, len(paths)):
        system, place = open_path(paths[number])
        with system.open_input_file(place) as file:
            file.seek(max(0, slot - number * shards.sequences) * shards.stride)
            while data := file.read(shards.stride):
                yield np.frombuffer(data, dtype="<u2")
