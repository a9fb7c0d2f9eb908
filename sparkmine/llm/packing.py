"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only how many pieces there are of each length matters to the plan, and there are at
most ``capacity`` lengths, so the plan is made on that histogram whatever the size of
the corpus. First come sets that dominate every alternative (Martello and Toth): a piece
that nothing fits beside, a pair that fills a sequence exactly, and a pair whose partner
is at least as large as anything else that would fit. They are fixed for good, which
shrinks the instance; best fit, longest first, packs what is left. Spark then numbers the
pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.llm.word_ids import WordEncoder
from sparkmine.plans.output import write_table

CAPACITY = 2048
END_ID = 0

# Pieces of one length that are numbered together in one group.
GROUP_PIECES = 5_000


class Run(NamedTuple):
    """Pieces ``first`` to ``first + each * sequences - 1`` of one length: ``each`` of them
    lie side by side from ``offset`` in every sequence from ``sequence`` on."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take sets that some optimal packing contains out of ``counts``; return them with multiplicity."""
    fixed = []

    def fix(group: tuple[int, ...], times: int) -> None:
        fixed.append((group, times))
        for length in group:
            counts[length] -= times
            if not counts[length]:
                del counts[length]

    def partners(length: int) -> list[int]:
        """Lengths that fit beside ``length``, ascending, repeated as often as up to three are there."""
        room = capacity - length
        return [x for x in sorted(counts) if x <= room for _ in range(min(3, counts[x] - (x == length)))]

    changed = True
    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            while length in counts:
                other = capacity - length
                if other in counts and (other != length or counts[length] > 1):
                    fix((length, other), counts[length] // 2 if other == length else min(counts[length], counts[other]))
                    changed = True
                    continue
                if length * 2 <= capacity and length != max(counts):
                    break  # many fit beside it; only exact pairs are sure
                fits = partners(length)
                if not fits:
                    fix((length,), 1 if 2 * length <= capacity else counts[length])
                elif len(fits) == 1 or fits[0] + fits[1] > other or (
                    (len(fits) == 2 or sum(fits[:3]) > other) and _best_pair(fits, other) <= fits[-1]
                ):
                    best = fits[-1]
                    fix((length, best), 1 if best == length else min(counts[length], counts[best]))
                else:
                    break
                changed = True
    return fixed


def _best_pair(fits: list[int], room: int) -> int:
    """The largest sum of two of ``fits`` within ``room``."""
    best, a, b = 0, 0, len(fits) - 1
    while a < b:
        if fits[a] + fits[b] <= room:
            best = max(best, fits[a] + fits[b])
            a += 1
        else:
            b -= 1
    return best


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[tuple[tuple[int, int], ...], int]]:
    """Best fit, longest first: groups of equal sequences as ((length, how many), ...) and their number."""
    open_: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = {}
    rooms: list[int] = []

    def put(room: int, group: tuple[tuple[int, int], ...], sequences: int) -> None:
        if room not in open_:
            insort(rooms, room)
        open_.setdefault(room, []).append((group, sequences))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, group, sequences = capacity, (), left
            else:
                room = rooms[at]
                group, sequences = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            each = min(room // length, left)
            filled = min(sequences, left // each)
            left -= filled * each
            put(room - each * length, (*group, (length, each)), filled)
            if group and sequences > filled:
                put(room, group, sequences - filled)
    return [pack for packs in open_.values() for pack in packs]


def plan_sequences(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Where the pieces of each length go. ``counts`` says how many there are of each length."""
    remaining = dict(counts)
    groups = [(tuple((length, 1) for length in group), times) for group, times in dominating_sets(remaining, capacity)]
    runs, used, sequence = [], dict.fromkeys(counts, 0), 0
    for group, sequences in groups + best_fit(remaining, capacity):
        offset = 0
        for length, each in group:
            runs.append(Run(length, used[length], each, sequence, offset))
            used[length] += each * sequences
            offset += length * each
        sequence += sequences
    return runs


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those over ``capacity`` tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise documents and give each piece its sequence and its offset there.

    Null and empty texts are one ``end_id`` long. Repeated rows are packed as often as
    they occur. An empty table gives an empty result.
    """
    pieces = write_table(token_pieces(documents, vocabulary, capacity, end_id), "token_pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = sorted(plan_sequences(counts, capacity))
    starts = np.array([(r.length << 48) + r.first for r in runs], np.int64)
    places = np.array(runs, np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first, each, sequence, offset = places[np.searchsorted(starts, (length << 48) + rank, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": offset + (rank - first) % each * length})

    # Number the pieces of each length from 0: within small groups, then across them.
    groups = 1 + sum(counts.values()) // GROUP_PIECES
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("length", "group").count().select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "group"])
    return ranked.withColumn("at", place("length", F.col("rank") + F.col("base"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"
    )
