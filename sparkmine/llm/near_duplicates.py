"""Near-duplicate documents: an exact n-gram Jaccard join with signature trees.

Two documents link when their sets of word shingles are similar enough; documents connected
by links form a component. The trees need likely partners side by side, so the corpus is first
dealt into clusters:

1. Documents with equal sets become one representative.
2. Banded minimum hashes put similar representatives into common buckets. A pair at the
   threshold shares none of the 64 buckets with a chance below 1 in 100 million.
3. In each bucket every member is compared with a pivot by a 512-bit sketch and joins its
   cluster unless it is far. If some are, they and all members that may resemble them go on:
   a few are compared with each other, more of them with another pivot. The sketch distance is
   a metric, so no two similar documents part ways.
4. Each cluster is joined exactly by a signature tree. Clusters too large for one task are
   dealt to several, which share some members; what stays apart is then compared tile by tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.signature_tree import SignatureTree
from sparkmine.llm.words import mix, range_hashes, shingle_hashes, split_words, text_blocks
from sparkmine.operators.components import connected_components
from sparkmine.plans.output import write_table

BANDS = 64
HASHES = 512
MISSED = 1e-8

# Sketch bits that differ at a similarity of 0.35; documents further apart never share a cluster.
FAR_BITS = round(HASHES / 2 * 0.65)

# Up to this many members that a pivot leaves in a bucket are compared with each other at once.
FEW_MEMBERS = 100

TILE_DOCUMENTS = 2000
SHARED_DOCUMENTS = 50

_RANDOM = np.random.Generator(np.random.PCG64(4093))
_FACTORS = _RANDOM.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)
_WEIGHTS = _RANDOM.integers(0, 2**63, (BANDS, HASHES // BANDS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _band_rows(percent: int) -> int:
    """The most hashes per band that still leave a pair at the threshold unmissed."""
    share = 1 - MISSED ** (1 / BANDS)
    return max(1, min(HASHES // BANDS, int(math.log(share) / math.log(min(percent, 99) / 100))))


def minimum_hashes(members: np.ndarray) -> np.ndarray:
    """For each of HASHES orders of all hashes, the first among ``members``."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    best = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(best, (short[at : at + 1024, None] * _FACTORS + _SHIFTS).min(0), out=best)
    return best


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, A-Z lower-cased; see shingle_hashes."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    return [shingle_hashes(hashes[a:b], shingle) for a, b in zip(words.first[:-1], words.first[1:])]


def _sketches(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per row: doc_id, n_shingles, two keys of the set, its band buckets and its sketch bits."""
    rows = _band_rows(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = shingle_sets(block["text"], shingle)
            found = np.array([minimum_hashes(s) for s in sets], np.uint64).reshape(-1, BANDS, HASHES // BANDS)
            bands = mix((mix(found[:, :, :rows]) * _WEIGHTS[:, :rows]).sum(2) + np.arange(BANDS, dtype=np.uint64))
            bits = np.packbits((mix(found.reshape(-1, HASHES)) & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            keys = [[range_hashes(np.concatenate([s ^ np.uint64(salt), s[:1]]), np.array([0]), np.array([len(s)]))[0] for s in sets] for salt in (0, 0x5851F42D4C957F2D)]
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(np.array(k, np.uint64).view(np.int64)) for k in keys),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array(list(bits), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "key", "key2", "bands", "bits"],
            )

    schema = "doc_id long, n_shingles long, key long, key2 long, bands array<long>, bits array<long>"
    return write_table(documents.select("doc_id", "text").mapInArrow(sketch, schema), "shingle_sketches")


def _candidate_edges(sketches: DataFrame, percent: int) -> DataFrame | None:
    """Pairs (a, b) of representatives whose connected components hold all links; None without any."""
    bits = sketches.select(F.col("rep").alias("a"), F.col("bits").alias("bits_a"))
    spread = math.sqrt(HASHES / 2 * (1 - percent / 100))
    alike = HASHES / 2 * (1 - percent / 100) + 6 * spread
    other = bits.select(F.col("a").alias("b"), F.col("bits_a").alias("bits_b"))
    differ = sum(F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i])) for i in range(HASHES // 64))

    def compared(pairs: DataFrame) -> DataFrame:
        return write_table(pairs.distinct().join(bits, "a").join(other, "b").select("a", "b", differ.alias("differ")), "bucket_pairs")

    left = sketches.select("rep", F.explode("bands").alias("bucket"), F.lit(True).alias("far"))
    edges = None
    while True:
        pivots = left.groupBy("bucket").agg(F.min(F.when(F.col("far"), F.col("rep"))).alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
        members = write_table(left.select("rep", "bucket").join(pivots, "bucket").where("rep <> pivot"), "bucket_members")
        if members.isEmpty():
            return edges
        near = compared(members.select(F.col("rep").alias("a"), F.col("pivot").alias("b")))
        found = near.where(F.col("differ") <= FAR_BITS).select("a", "b")
        edges = found if edges is None else edges.unionByName(found)
        # A bucket goes on only if it has members outside the pivot's cluster; one of them is the next pivot.
        unsure = near.where(F.col("differ") > FAR_BITS - alike).select(F.col("a").alias("rep"), F.col("b").alias("pivot"), (F.col("differ") > FAR_BITS).alias("far"))
        rest = members.join(unsure, ["rep", "pivot"]).select("rep", "bucket", "far")
        open_ = rest.groupBy("bucket").agg(F.max("far").alias("any"), F.count("*").alias("n")).where("any and n > 1").drop("any")
        rest = write_table(rest.join(open_, "bucket"), "open_buckets")
        least, most = rest.agg(F.min("n"), F.max("n")).first()
        if least is None:
            return edges
        if least <= FEW_MEMBERS:
            few = rest.where(F.col("n") <= FEW_MEMBERS)
            pairs = few.select(F.col("rep").alias("a"), "bucket").join(few.select(F.col("rep").alias("b"), "bucket"), "bucket").where("a < b")
            edges = edges.unionByName(compared(pairs.select("a", "b")).where(F.col("differ") <= alike).select("a", "b"))
        if most <= FEW_MEMBERS:
            return edges
        left = rest.where(F.col("n") > FEW_MEMBERS)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The runs of equal ``task`` in sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        tasks = batch["task"].to_numpy()
        cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
        for a, b in zip(cuts, cuts[1:]):
            if held and a < b and held[-1]["task"][0].as_py() != int(tasks[a]):
                yield pa.Table.from_batches(held)
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _tree_links(members: DataFrame, documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Join the documents of each task exactly. ``members``: rep, key, task, known (component or rep).

    Returns (a, b): every member with the smallest of its component within the task.
    """
    texts = documents.select(F.col("doc_id").alias("rep"), "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches):
            reps, known = group["rep"].to_numpy(), group["known"].to_numpy()
            sets = shingle_sets(group["text"].combine_chunks(), shingle)
            order = np.lexsort(([int(s[0]) if len(s) else 0 for s in sets], known))
            labels = np.unique(known[order], return_inverse=True)[1]
            SignatureTree([sets[i] for i in order]).link(percent, labels)
            first = np.full(len(order), np.iinfo(np.int64).max)
            np.minimum.at(first, labels, reps[order])
            yield pa.RecordBatch.from_arrays([pa.array(reps[order]), pa.array(first[labels])], ["a", "b"])

    # Members grow with the corpus, so they are never broadcast.
    joined = texts.join(members.hint("merge"), "rep").select("task", "rep", "known", "text")
    return joined.repartition("task").sortWithinPartitions("task").mapInArrow(link, "a long, b long")


def near_duplicate_components(documents: DataFrame, shingle: int = 5, percent: int = 80, tile: int = TILE_DOCUMENTS) -> DataFrame:
    """Per row of ``documents``: doc_id, n_shingles and component_id, the smallest doc_id it is connected with.

    A text's set holds its distinct shingles of ``shingle`` words, or its whole sequence if that
    is shorter; sets link when 100 * overlap >= percent * union. Null and empty texts have an
    empty set and stay alone, as do rows without an id (their component is null). An empty table gives an empty
    result; rows that share a doc_id are expected to share their text.
    """
    sketches = _sketches(documents, shingle, percent)
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = write_table(usable.groupBy("key", "key2").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("bits").alias("bits")), "shingle_classes")
    edges = _candidate_edges(classes, percent)
    reps = classes.select("key", "key2", "rep")
    if edges is not None and not edges.isEmpty():
        links = _cluster_links(connected_components(edges), documents, shingle, percent, tile)
        reps = reps.join(links.withColumnsRenamed({"node": "rep"}), "rep", "left")
        reps = reps.select("key", "key2", F.coalesce("component", "rep").alias("component"))
    else:
        reps = reps.withColumnRenamed("rep", "component")
    own = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (
        sketches.select("doc_id", "n_shingles", "key", "key2")
        .join(reps, ["key", "key2"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))
    )


def _cluster_links(clusters: DataFrame, documents: DataFrame, shingle: int, percent: int, tile: int) -> DataFrame:
    """Exact components (node, component) within ``clusters`` (node, component)."""
    clusters = clusters.withColumnsRenamed({"node": "rep", "component": "cluster"})
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("n"))
    tiles = F.ceil(F.col("n") / tile)
    placed = clusters.join(sizes, "cluster").withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("rep"), F.col("tiles")))
    # A few members of a large cluster visit all its tiles and connect what the tiles find.
    shared = F.pmod(F.xxhash64(F.lit("shared"), "rep"), F.col("n")) < SHARED_DOCUMENTS
    visits = F.when((F.col("tiles") > 1) & shared, F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(F.array("tile"))
    members = placed.select("rep", "cluster", "tiles", F.explode(visits).alias("tile")).select("rep", F.xxhash64("cluster", "tile").alias("task"), F.col("rep").alias("known"))
    links = write_table(_tree_links(members, documents, shingle, percent), "near_duplicate_links")
    large = write_table(placed.where("tiles > 1").select("rep", "cluster", "n"), "large_clusters")
    if large.isEmpty():
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return _join_tiles(large, links, documents, shingle, percent, tile)


def _join_tiles(large: DataFrame, links: DataFrame, documents: DataFrame, shingle: int, percent: int, tile: int) -> DataFrame:
    """Compare what the tiles of large clusters left apart, then return all components.

    The largest component of a cluster need not be compared with itself, so only the members
    outside it (``rest``) meet every tile.
    """
    found = connected_components(links)
    known = large.join(found.withColumnsRenamed({"node": "rep", "component": "known"}), "rep", "left").withColumn("known", F.coalesce("known", "rep"))
    sizes = known.groupBy("cluster", "known").count()
    main = sizes.groupBy("cluster").agg(F.max_by("known", F.struct("count", "known")).alias("main"), F.sum("count").alias("n"), F.max("count").alias("most"))
    open_ = known.drop("n").join(main.where("n > most"), "cluster")
    rest_tiles, all_tiles = F.ceil((F.col("n") - F.col("most")) / tile), F.ceil(F.col("n") / tile)
    home = F.pmod(F.xxhash64("rep"), all_tiles)
    every = open_.select("rep", "known", "cluster", home.alias("column"), F.explode(F.sequence(F.lit(0).cast("long"), rest_tiles - 1)).alias("row"))
    rest = open_.where("known <> main").select(
        "rep", "known", "cluster", F.explode(F.sequence(F.lit(0).cast("long"), all_tiles - 1)).alias("column"), F.pmod(F.xxhash64(F.lit("rest"), "rep"), rest_tiles).alias("row")
    )
    members = every.unionByName(rest).distinct().select("rep", "known", F.xxhash64("cluster", "row", "column").alias("task"))
    more = _tree_links(members, documents, shingle, percent)
    return connected_components(links.unionByName(write_table(more, "near_duplicate_links")))
