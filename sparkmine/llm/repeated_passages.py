"""Removal of passages that occur earlier in the corpus, by exact counting of word windows.

A window is ``size`` consecutive words. Its minimiser is the smallest hash among its short
word runs; neighbouring windows mostly share it, and such a stretch travels as one packed
string to the bucket of its minimiser. Equal windows have equal minimisers, so each bucket
can settle its windows alone: it sorts them and keeps the first of each kind.

Copies are folded before the shuffle: among equal stretches in a block of documents only
the first travels as text, so a passage that a third of the corpus repeats reaches its
bucket once for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import mix, range_hashes, split_words, text_blocks, window_hashes

WINDOW_WORDS = 20
MINIMISER_WORDS = 3
BUCKET_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_STRETCH = np.dtype([("id", "<i8"), ("text_key", "<i8"), ("start", "<i8"), ("windows", "<i8"), ("bytes", "<i8")])
_ALIKE = np.uint64(0xA0761D6478BD642F)  # makes a second, independent hash of the same words


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach : width - reach + n])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``length`` values each."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def _stretches(block: pa.RecordBatch, size: int, minimiser: int):
    """The stretches of a block: their fields, bucket hashes, whether they repeat an earlier one, and their text."""
    words = split_words(block["text"])
    hashes = words.hashes()
    counts = np.maximum(np.diff(words.first) - size + 1, 0)
    windows = _ranges(words.first[:-1], counts)
    if not len(windows):
        return None
    smallest = _smallest(window_hashes(hashes, minimiser), size - minimiser + 1)[windows]
    document = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(windows), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (document[1:] != document[:-1])
    at = np.flatnonzero(new)
    found = np.zeros(len(at), _STRETCH)
    first, found["windows"], document = windows[at], np.diff(np.append(at, len(windows))), document[at]
    last = first + found["windows"] + size - 2
    found["id"], found["text_key"] = (block[c].to_numpy()[document] for c in ("id", "text_key"))
    found["start"] = first - words.first[document]
    begin, end = words.starts[first], words.ends[last]
    found["bytes"] = end - begin
    marks = [range_hashes(h, first, last + 1) for h in (hashes, mix(hashes ^ _ALIKE))]
    order = np.lexsort((found["start"], found["text_key"], found["id"], *marks))
    same = np.zeros(len(order), bool)
    same[1:] = (marks[0][order[1:]] == marks[0][order[:-1]]) & (marks[1][order[1:]] == marks[1][order[:-1]])
    leader = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
    keys = found[["id", "text_key", "start"]]
    repeats = np.zeros(len(order), bool)
    repeats[order] = same & (keys[order] != keys[leader])
    return found, smallest[at], repeats, words.data, begin, end


def _packed(stretches: np.ndarray, text: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=6).compress(len(stretches).to_bytes(8, "little") + stretches.tobytes() + text)


def _unpacked(blob: bytes) -> tuple[np.ndarray, bytes]:
    raw = zstandard.ZstdDecompressor().decompress(blob)
    end = 8 + int.from_bytes(raw[:8], "little") * _STRETCH.itemsize
    return np.frombuffer(raw[8:end], _STRETCH), raw[end:]


def _repeated_runs(stretches: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows in a bucket that also start earlier: stretch, first word, word after the last."""
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(stretches["bytes"])])
    column = pa.LargeStringArray.from_buffers(len(stretches), pa.py_buffer(offsets), pa.py_buffer(text))
    words = split_words(column)
    order = np.lexsort((stretches["start"], stretches["text_key"], stretches["id"]))
    windows = _ranges(words.first[order], stretches["windows"][order])  # by document and place
    owner = np.repeat(order, stretches["windows"][order])
    place = stretches["start"][owner] + windows - words.first[owner]
    hashes = words.hashes()
    one, two = (window_hashes(h, size)[windows] for h in (hashes, mix(hashes ^ _ALIKE)))
    ranked = np.argsort(one, kind="stable")
    same = one[ranked[1:]] == one[ranked[:-1]]
    if (same & (two[ranked[1:]] != two[ranked[:-1]])).any():  # a hash collision: sort by both
        ranked = np.lexsort((two, one))
        same = (one[ranked[1:]] == one[ranked[:-1]]) & (two[ranked[1:]] == two[ranked[:-1]])
    same = np.concatenate([np.zeros(1, bool), same])
    leader = ranked[np.maximum.accumulate(np.where(same, 0, np.arange(len(ranked))))]
    document = np.unique(stretches[["id", "text_key"]], return_inverse=True)[1]
    repeated = np.zeros(len(ranked), bool)
    repeated[ranked] = same & ((document[owner[ranked]] != document[owner[leader]]) | (place[ranked] != place[leader]))
    flags = np.flatnonzero(repeated)
    joined = np.zeros(len(flags), bool)
    joined[1:] = (flags[1:] == flags[:-1] + 1) & (owner[flags[1:]] == owner[flags[:-1]])
    first = flags[~joined]
    last = flags[np.append(~joined[1:], True)] if len(flags) else flags
    return owner[first], place[first], place[last] + size


def repeated_ranges(documents: DataFrame, size: int = WINDOW_WORDS, minimiser: int = MINIMISER_WORDS) -> DataFrame:
    """Word ranges [from_word, to_word) covered by windows that also start earlier.

    ``documents`` has id, text_key and text; the first two name a document and order it.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            found = _stretches(block, size, minimiser)
            if found is None:
                continue
            stretches, smallest, repeats, data, begin, end = found
            # A bucket below 0 holds stretches already known to be repeated, which need no text.
            bucket = (smallest % np.uint64(buckets)).astype(np.int64)
            bucket[repeats] = -1 - stretches["text_key"][repeats] % buckets
            order = np.argsort(bucket, kind="stable")
            view, rows = memoryview(data), []
            for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                to = int(bucket[part[0]])
                text = b"" if to < 0 else b"".join([view[b:e] for b, e in zip(begin[part].tolist(), end[part].tolist())])
                rows.append((to, _packed(stretches[part], text)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "packed"])

    def settle(table: pa.Table) -> pa.Table:
        parts = [_unpacked(blob.as_py()) for blob in table["packed"]]
        stretches = np.concatenate([p[0] for p in parts])
        if table["bucket"][0].as_py() < 0:
            owner, first, last = np.arange(len(stretches)), stretches["start"], stretches["start"] + stretches["windows"] + size - 1
        else:
            owner, first, last = _repeated_runs(stretches, np.frombuffer(b"".join(p[1] for p in parts), np.uint8), size)
        columns = (stretches["id"][owner], stretches["text_key"][owner], first, last)
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["id", "text_key", "from_word", "to_word"])

    packed = documents.select("id", "text_key", "text").mapInArrow(pack, "bucket long, packed binary")
    return packed.groupBy("bucket").applyInArrow(settle, "id long, text_key long, from_word long, to_word long")


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Drop each word covered by a window whose words also start earlier in the corpus.

    Earlier means in a document with a smaller doc_id or further up in the same one; windows
    are judged on the input. Returns doc_id, n_words, n_removed, kept_sha256 and kept_text,
    the kept words joined by one space. Null texts have no words, and texts shorter than a
    window keep all. Null ids come first. Exact repeats of a row do not remove each other;
    different texts under one doc_id count as separate documents, in order of their hash.
    """
    named = documents.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(2**63))).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("text").alias("text_key"),
    )
    ranges = repeated_ranges(named, size).groupBy("id", "text_key").agg(F.collect_list(F.struct("from_word", "to_word")).alias("ranges"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(batch["text"], batch["ranges"]):
                words = text.as_py().encode().split()
                counts.append(len(words))
                if found.is_valid:
                    left = np.ones(len(words), bool)
                    for r in found.as_py():
                        left[r["from_word"] : r["to_word"]] = False
                    words = [words[i] for i in np.flatnonzero(left)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                    pa.array([k.decode() for k in kept], pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return named.join(ranges, ["id", "text_key"], "left").select("doc_id", "text", "ranges").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
