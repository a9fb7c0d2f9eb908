"""The highest-scoring documents for each of a set of queries, by K2-treaps over blocks of documents.

A block of documents is a grid of terms by documents whose cells hold a term's impact on a
document's score. A K2-treap stores the grid as a quadtree without its empty quarters, where every
node knows the largest impact below it. For a query, the paths to the rows of its terms go down
together over halving ranges of documents. The largest impacts on the paths, weighted and added,
bound the score of every document in the range, so the most promising ranges are opened first and
those that cannot reach the best documents found so far are never opened.

Documents are indexed where they lie; only the best of each block are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.words import text_blocks
from sparkmine.operators.selection import top_per_group
from sparkmine.plans.output import write_table

BEST = 50

# Queries that one pass serves, by the size of their texts; a larger set takes several passes.
QUERY_BYTES = 16 << 20

# A block holds at most this many documents, and at most this many cells beyond its last document.
BLOCK_DOCUMENTS = 1 << 15
BLOCK_CELLS = 1 << 22

# Ranges of documents that are opened together.
OPENED = 256

_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z as a-z."""
    return (text or "").encode().translate(_FOLDED).split()


@dataclass
class Treap:
    """A grid of 2**depth by 2**depth cells; node 0 is all of it.

    ``largest`` is the largest value in each node. Bit 2 * i + j of ``quarters`` tells whether
    half i of the rows and half j of the columns has any; those that do follow each other from
    node ``first`` on.
    """

    depth: int
    largest: np.ndarray
    quarters: np.ndarray
    first: np.ndarray

    @staticmethod
    def build(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Treap:
        depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        code = np.zeros(len(rows), np.int64)
        for bit in range(depth):
            code |= ((rows.astype(np.int64) >> bit & 1) << (2 * bit + 1)) | ((columns.astype(np.int64) >> bit & 1) << (2 * bit))
        order = np.argsort(code)
        code, largest = code[order], values[order].astype(np.int64)
        levels = [(largest, np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64))]
        for _ in range(depth):
            starts = np.flatnonzero(np.append(True, code[1:] >> 2 != code[:-1] >> 2))
            quarters = np.bitwise_or.reduceat(np.uint8(1) << (code & 3).astype(np.uint8), starts)
            largest = np.maximum.reduceat(largest, starts)
            code = code[starts] >> 2
            levels.append((largest, quarters, starts))
        levels.reverse()
        below = np.cumsum([len(level[0]) for level in levels])
        first = [starts + at for (_, _, starts), at in zip(levels, below)]
        return Treap(depth, *(np.concatenate(parts) for parts in ([x[0] for x in levels], [x[1] for x in levels], first)))

    def halves(self, nodes: np.ndarray, rows: np.ndarray, half: int) -> np.ndarray:
        """The quarter of each node in the given halves; -1 stands for an empty one."""
        quarter = (2 * rows + half).astype(np.uint8)
        held = self.quarters[nodes]
        before = np.bitwise_count(held & ((np.uint8(1) << quarter) - np.uint8(1)))
        return np.where((nodes >= 0) & (held >> quarter & 1 == 1), self.first[nodes] + before, -1)

    def best(self, rows: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` columns with the largest weighted sum over ``rows``, if above 0, and the sums.

        Equal sums go to the smaller column.
        """
        rows, weights = rows[weights > 0], weights[weights > 0]
        fits = rows < 1 << self.depth
        rows, weights = rows[fits], weights[fits]
        found_columns, found_sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        nodes = np.zeros((1, len(rows)), np.int64)
        bounds, starts, levels = np.array([self.largest[0] * weights.sum()]), np.zeros(1, np.int64), np.zeros(1, np.int64)
        while len(bounds):
            if len(found_sums) == count:  # what can still get in
                least, last = found_sums[-1], found_columns[-1]
                open_ = (bounds > least) | ((bounds == least) & (starts < last))
                nodes, bounds, starts, levels = nodes[open_], bounds[open_], starts[open_], levels[open_]
            order = np.lexsort((starts, -bounds)) if len(bounds) > OPENED else np.arange(len(bounds))
            now, later = order[:OPENED], order[OPENED:]
            shift = self.depth - 1 - levels[now]
            row_halves = rows[None, :] >> shift[:, None] & 1
            opened = []
            for half in (0, 1):
                below = self.halves(nodes[now], row_halves, half)
                sums = np.where(below >= 0, self.largest[below], 0) @ weights
                some = sums > 0
                opened.append((below[some], sums[some], (starts[now] + (half << shift))[some], levels[now][some] + 1))
            below, sums, at, level = (np.concatenate(parts) for parts in zip(*opened))
            done = level == self.depth
            if done.any():
                found_columns, found_sums = np.append(found_columns, at[done]), np.append(found_sums, sums[done])
                top = np.lexsort((found_columns, -found_sums))[:count]
                found_columns, found_sums = found_columns[top], found_sums[top]
            nodes = np.concatenate([nodes[later], below[~done]])
            bounds, starts, levels = np.append(bounds[later], sums[~done]), np.append(starts[later], at[~done]), np.append(levels[later], level[~done])
        return found_columns, found_sums


def _postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms and, of those in the vocabulary, which occur how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sizes, found, times, ends = [], [], [], [0]
            for text in block["text"].to_pylist():
                words = terms(text)
                sizes.append(len(words))
                for word, n in Counter(words).items():
                    if word in vocabulary:
                        found.append(vocabulary[word])
                        times.append(n)
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (found, times))
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return write_table(documents.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>"), "term_postings")


def _best_of_blocks(postings: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], documents: int, length: int, best: int) -> DataFrame:
    """The best documents of every block for each query (item_id, terms, weights)."""

    def search(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(block).sort_by("doc_id").combine_chunks()
        ids, n = table["doc_id"].to_numpy(), table["n"].to_numpy()
        held, times = (table[c].combine_chunks() for c in ("terms", "times"))
        column = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
        tf, m = times.flatten().to_numpy().astype(np.int64), 50 + 50 * n * documents // length
        treap = Treap.build(held.flatten().to_numpy(), column, 1_000_000_000 * tf // (1000 * tf + 20 * m[column])) if len(tf) else None
        found = [(item, *treap.best(rows, weights, best)) for item, rows, weights in queries] if treap else []
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.array([f[0] for f in found], np.int64), [len(f[1]) for f in found])),
                pa.array(ids[np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])]),
                pa.array(np.concatenate([np.zeros(0, np.int64), *(f[2] for f in found)])),
            ],
            ["item_id", "doc_id", "score"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, cells = [], 0, 0
        for batch in batches:
            ends = batch["terms"].offsets.to_numpy()
            ends = ends - ends[0]
            at = 0
            while at < batch.num_rows:
                by_cells = int(np.searchsorted(ends, ends[at] + BLOCK_CELLS - cells, "right")) - 1
                to = min(batch.num_rows, at + BLOCK_DOCUMENTS - rows, max(at + 1, by_cells))
                block.append(batch.slice(at, to - at))
                rows, cells, at = rows + to - at, cells + int(ends[to] - ends[at]), to
                if rows == BLOCK_DOCUMENTS or cells >= BLOCK_CELLS or at < batch.num_rows:
                    yield search(block)
                    block, rows, cells = [], 0, 0
        if block:
            yield search(block)

    return postings.mapInArrow(run, "item_id long, doc_id long, score long")


def _pass(documents: DataFrame, items: dict[int, set[bytes]], best: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    postings = _postings(documents, vocabulary)
    count, length = postings.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        holding[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    rows = {item: np.array(sorted(vocabulary[t] for t in held), np.int64) for item, held in items.items()}
    queries = [(item, r, weight[r]) for item, r in rows.items() if len(r)]
    return _best_of_blocks(postings, queries, count, max(1, length), best)


def search_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item, of those that share a term with it: item_id, rank, doc_id, score.

    A term counts once for an item. It scores more the fewer documents hold it, and the more often it occurs
    in a short document. Equal scores rank by doc_id. Null and empty texts have no terms and are
    never found, nor are rows without a doc_id; rows that share one are ranked each on its own. Items
    that share an item_id are one item with the terms of all; those without an id are left out.
    Empty tables give an empty result. Other columns play no part.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // QUERY_BYTES + 1
    found = None
    for number in range(passes):
        held: dict[int, set[bytes]] = {}
        for row in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            held.setdefault(row["item_id"], set()).update(terms(row["text"]))
        part = _pass(texts, held, best)
        found = part if found is None else found.unionByName(part)
    ranked = top_per_group(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], best)
    return ranked.select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
