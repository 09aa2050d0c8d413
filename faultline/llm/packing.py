"""Packing documents into training sequences by conflict-constrained best fit.

A sequence holds up to ``capacity`` words. It may hold at most ``per_source`` documents of
one source, and never two of the same group of duplicates. Documents are placed from the
longest down, each into the fullest open sequence that has room for it and no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.staging import Staging


@dataclass(frozen=True)
class Packing:
    """``batch`` documents are packed together; more would fill sequences hardly better."""

    capacity: int = 2048
    per_source: int = 4
    batch: int = 4096


def best_fit(
    lengths: list[int], conflicts: list[int], capacity: int, seats: list[int] | None = None
) -> list[tuple[int, int]]:
    """The bin and the offset in it for every item, none longer than ``capacity``.

    ``conflicts`` are bitmaps: items that share a bit never share a bin. ``seats`` are bitmaps
    of other bits: an item takes one of its seats that is free in the bin. Items are placed in
    the given order. Open bins are kept in order of their room; the search starts at the
    least room that suffices and goes on until a bin without a conflict turns up.
    """
    places, held = [], []
    rooms: list[int] = []
    bins_with = defaultdict(list)
    for length, bits, own in zip(lengths, conflicts, seats or [0] * len(lengths)):
        chosen, room = len(held), capacity
        for candidate in rooms[bisect_left(rooms, length) :]:
            free = next((b for b in bins_with[candidate] if not held[b] & bits and (not own or held[b] & own != own)), None)
            if free is not None:
                chosen, room = free, candidate
                bins_with[room].remove(free)
                if not bins_with[room]:
                    rooms.pop(bisect_left(rooms, room))
                break
        else:
            held.append(0)
        vacant = own & ~held[chosen]
        held[chosen] |= bits | (vacant & -vacant)
        places.append((chosen, capacity - room))
        if room > length:
            if not bins_with[room - length]:
                insort(rooms, room - length)
            bins_with[room - length].append(chosen)
    return places


def _bitmaps(sources: list, groups: list, per_source: int) -> tuple[list[int], list[int]]:
    """For every item a bit for its group, if that has several members, and the seats of its source."""
    places = {source: i * per_source for i, source in enumerate(dict.fromkeys(sources))}
    shared = (group for group, n in Counter(groups).items() if n > 1)
    bits = {group: 1 << i for i, group in enumerate(shared, len(places) * per_source)}
    return [bits.get(group, 0) for group in groups], [((1 << per_source) - 1) << places[source] for source in sources]


def packed(docs: DataFrame, packing: Packing, staging: Staging) -> DataFrame:
    """``(id, sequence, at, start, n_words)``: which words of a document stand where.

    ``docs`` has ``(id, length, source, duplicates)`` with integer ids; rows may repeat, and
    each is packed. ``n_words`` words from word ``start`` of the document on stand in
    ``sequence`` from position ``at`` on. A document longer than a sequence fills sequences of
    its own, and its rest is packed like a document. One without words has one row with a null
    sequence. Null sources are one source; null ``duplicates`` have no duplicates.
    """
    # pandas would turn whole numbers beside nulls into floats and round them
    rows = docs.select(
        F.coalesce("id", F.lit(0)).cast("long").alias("id"),
        F.col("id").isNotNull().alias("named"),
        "length",
        "source",
        F.col("duplicates").cast("string").alias("duplicates"),
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = staging.keep(rows, "lengths")
    batches = -(-rows.count() // packing.batch) or 1
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("serial"), F.lit(batches)))

    def pack(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.assign(rest=batch["length"] % packing.capacity)
        batch = batch.sort_values(["rest", "named", "id", "serial"], ascending=[False, False, True, True], ignore_index=True)
        whole = (batch["length"] // packing.capacity).to_numpy()
        tail = batch[batch["rest"] > 0]
        groups = [g if pd.notna(g) else ("alone", i) for i, g in enumerate(tail["duplicates"])]
        sources = [s if pd.notna(s) else None for s in tail["source"]]
        conflicts, seats = _bitmaps(sources, groups, packing.per_source)
        places = best_fit(tail["rest"].tolist(), conflicts, packing.capacity, seats)
        bins, at = np.array(places, dtype=np.int64).reshape(-1, 2).T
        used = int(bins.max()) + 1 if len(bins) else 0
        order = np.repeat(np.arange(len(batch)), whole)
        nth = np.arange(len(order)) - np.repeat(np.cumsum(whole) - whole, whole)
        none = batch[batch["length"] == 0]
        first = int(batch["batch"].iloc[0]) << 32
        full = pd.DataFrame(
            {
                "id": batch["id"].to_numpy()[order],
                "named": batch["named"].to_numpy()[order],
                "sequence": first + used + np.arange(len(order)),
                "at": 0,
                "start": nth * packing.capacity,
                "n_words": packing.capacity,
            }
        )
        rest = pd.DataFrame(
            {
                "id": tail["id"],
                "named": tail["named"],
                "sequence": first + bins,
                "at": at,
                "start": tail["length"] - tail["rest"],
                "n_words": tail["rest"],
            }
        )
        empty = pd.DataFrame({"id": none["id"], "named": none["named"], "sequence": None, "at": 0, "start": 0, "n_words": 0})
        parts = [part.astype({"sequence": "Int64"}) for part in (rest, full, empty) if len(part)]
        return pd.concat(parts, ignore_index=True)

    places = rows.groupBy("batch").applyInPandas(pack, "id long, named boolean, sequence long, at int, start long, n_words int")
    return places.select(F.when(F.col("named"), F.col("id")).alias("id"), "sequence", "at", "start", "n_words")
