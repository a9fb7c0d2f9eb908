"""Document fingerprints: threshold-scaled sketches of five-word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so its size
follows the document. Whatever two documents hold, the same hashes were
kept from both: sketches of very unequal documents can be compared, and the sketch of
several texts together is the union of theirs. The error of a likeness falls with the
square root of the hashes kept, so a few words are judged roughly and long texts closely.
Only a text so short that it has no hash in that range is told apart by its smallest one.

A fingerprint is text: the kept hashes in ascending order as base64 of big-endian 32-bit
integers; a text without words has an empty one.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import shingle_hashes, split_words, text_blocks

SHINGLE_WORDS = 5
FRACTION = 1 / 4

_LOWEST_ID = -(2**63)


@dataclass
class Sketch:
    """The shingle hashes below the fraction, ascending."""

    kept: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, fraction: float = FRACTION) -> Sketch:
        found = np.unique(hashes)
        return Sketch(found[: max(1, int(np.searchsorted(found, fraction * 2.0**32)))])

    def text(self) -> str:
        return base64.b64encode(self.kept.astype(">u4").tobytes()).decode()

    @staticmethod
    def parse(fingerprint: str) -> Sketch:
        return Sketch(np.frombuffer(base64.b64decode(fingerprint), ">u4").astype(np.uint32))

    def merge(self, other: Sketch, fraction: float = FRACTION) -> Sketch:
        """The sketch of both texts together, shingles across their border left out."""
        return Sketch.of(np.concatenate([self.kept, other.kept]), fraction)


def sketches(texts: pa.Array, fraction: float = FRACTION, shingle: int = SHINGLE_WORDS) -> list[Sketch]:
    """One sketch for each text; null and empty texts have an empty one."""
    words = split_words(texts)
    hashes = words.hashes()
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        out.append(Sketch.of((shingle_hashes(hashes[a:b], shingle) >> np.uint64(32)).astype(np.uint32), fraction))
    return out


def likeness(a: Sketch, b: Sketch) -> tuple[float, float]:
    """Estimated Jaccard similarity of two documents, and how much of ``a`` is in ``b``.

    Two documents without words are equal (1, 1); one without words shares nothing.
    """
    if not len(a.kept) and not len(b.kept):
        return 1.0, 1.0
    both = len(np.intersect1d(a.kept, b.kept, assume_unique=True))
    return both / max(1, len(a.kept) + len(b.kept) - both), both / max(1, len(a.kept))


def _slices(documents: DataFrame, key: str) -> DataFrame:
    """Deal rows into ranges of descending ``key``, with the next range's first row as a guest.

    Adds ``slice`` and ``guest``. The last range gets the first row of all, which closes
    the circle. The driver sees two numbers for each range, never a row of text.
    """
    spark = documents.sparkSession
    count = max(1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    ids = documents.select(key)
    bounds = np.array(sorted({int(b) for b in ids.stat.approxQuantile(key, [i / count for i in range(1, count)], 0.2 / count)}), np.int64)

    @F.pandas_udf("int")
    def slice_of(ids: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, ids.to_numpy(np.int64), "right")).astype("int32")

    heads = {r[0]: r[1] for r in ids.groupBy(slice_of(key).alias("slice")).agg(F.max(key)).collect()}
    order = sorted(heads)
    guests = {heads[s]: order[i - 1] for i, s in enumerate(order)}  # the first row of all goes to the last range

    @F.pandas_udf("int")
    def visits(ids: pd.Series) -> pd.Series:
        return ids.map(guests).fillna(-1).astype("int32")

    homes = F.struct(slice_of(key).alias("slice"), F.lit(False).alias("guest"))
    visit = F.struct(visits(key).alias("slice"), F.lit(True).alias("guest"))
    return documents.select("*", F.explode(F.filter(F.array(homes, visit), lambda x: x["slice"] >= 0)).alias("at")).select(
        *documents.columns, "at.slice", "at.guest"
    )


def fingerprint_report(documents: DataFrame, fraction: float = FRACTION) -> DataFrame:
    """Fingerprint each whole text and an edited form of it, and compare them.

    In the edited form, the last half of the characters (rounded down) makes way for as
    many of the first characters of the next document in descending doc_id (all, if it has
    fewer); the last document is followed by the first. Null texts count as empty, null ids
    come last, and rows with the same id follow one another by text, each with its own
    result. near_* are Jaccard estimates, contained_* the share of the document found in
    the other text. An empty table gives an empty result.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(_LOWEST_ID)).alias("key"))
    dealt = _slices(rows, "key").repartition("slice").sortWithinPartitions("slice", "guest", F.desc("key"), "text").drop("key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row whose next document has not come yet
        for block in text_blocks(batches):
            rows = list(zip(block["slice"].to_pylist(), block["guest"].to_pylist(), block["doc_id"].to_pylist(), block["text"].to_pylist(), sketches(block["text"], fraction)))
            if held:
                rows.insert(0, held)
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
            held = rows[-1]
            halves = [len(a[3]) // 2 for a, _ in pairs]
            edited = [a[3][: len(a[3]) - half] + b[3][:half] for (a, b), half in zip(pairs, halves)]
            prints = sketches(pa.array(edited, pa.large_string()), fraction)
            to_edited = [likeness(a[4], e) for (a, _), e in zip(pairs, prints)]
            to_next = [likeness(a[4], b[4]) for a, b in pairs]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([a[2] for a, _ in pairs], pa.int64()),
                    pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    pa.array([a[4].text() for a, _ in pairs], pa.string()),
                    pa.array([e.text() for e in prints], pa.string()),
                    *(pa.array([x[i] for x in found], pa.float64()) for i in (0, 1) for found in (to_edited, to_next)),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "contained_edited", "contained_next"],
            )

    return dealt.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, contained_edited double, contained_next double",
    )
