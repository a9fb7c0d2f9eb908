"""Ranked search, whitening and sharding against brute force."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from sparkmine.llm import ranked_search
from sparkmine.llm.ranked_search import Treap, search_documents
from sparkmine.llm.sharding import Shard, balanced_shards, place_documents, shard_of, with_new_region, write_shards
from sparkmine.llm.whitening import leading_directions, whiten
from tests.llm.corpus import COLUMNS, invented

ROWS = invented()
ITEMS = [(1, ROWS[5][1]), (2, "one WORD, word; é-Ünï"), (3, None), (4, ""), (5, ROWS[62][1]), (6, "nothing-like-this"), (2, "changed")]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _ranking(rows, items, best):
    held = [(i, Counter(_terms(t))) for i, t in rows]
    count, length = sum(1 for _, h in held if h), sum(sum(h.values()) for _, h in held)
    df = Counter(t for _, h in held for t in h)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(_terms(text))
    found = []
    for item, words in wanted.items():
        scores = []
        for doc, h in held:
            m = 50 + 50 * sum(h.values()) * count // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * h[t] // (1000 * h[t] + 20 * m)) for t in words if h[t])
            scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("best,documents,cells,passes", [(50, 1 << 15, 1 << 22, 1), (7, 9, 40, 4)])
def test_search_equals_scoring_every_document(spark, monkeypatch, best, documents, cells, passes):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", documents)
    monkeypatch.setattr(ranked_search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", sum(len((t or "").encode()) for _, t in ITEMS) // (passes - 1) if passes > 1 else 1 << 24)
    rows = [(*r, "other") for r in ROWS + [(2000, "É é Ünï 中文 A1b")]]
    found = search_documents(spark.createDataFrame(rows, COLUMNS + ", score string"), spark.createDataFrame(ITEMS, "item_id long, text string"), best)
    assert sorted(tuple(r) for r in found.collect()) == _ranking([r[:2] for r in rows], ITEMS, best)


def test_search_of_empty_tables(spark):
    documents, items = spark.createDataFrame(ROWS[:3] + [(None, "one")], COLUMNS), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search_documents(documents.limit(0), items).collect() == []
    assert search_documents(documents, items.limit(0)).collect() == []


def test_treap_finds_the_largest_sums():
    pick = np.random.default_rng(3)
    for _ in range(200):
        grid = pick.integers(0, 5, (pick.integers(1, 40), pick.integers(1, 700))) * (pick.random() < 0.8)
        rows, columns = np.nonzero(grid)
        if not len(rows):
            continue
        asked = np.flatnonzero(pick.random(len(grid)) < 0.4)
        weights = pick.integers(0, 4, len(asked))
        found = Treap.build(rows, columns, grid[rows, columns]).best(asked, weights, 10)
        sums = weights @ grid[asked] if len(asked) else np.zeros(grid.shape[1], int)
        expected = sorted((-s, c) for c, s in enumerate(sums) if s)[:10]
        assert [(-s, c) for c, s in zip(*found)] == expected


def _vectors(n, length, seed=1):
    return [(i, [float(v) for v in row], i % 3) for i, row in enumerate(np.random.default_rng(seed).standard_normal((n, length)) * np.arange(1, length + 1))]


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    odd = [(900, None, 0), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (902, [math.nan] * 6, 0), (903, [math.inf] * 6, 0), (904, [], 0), (905, [1.0], 0)]
    good = _vectors(300, 6) + [(7, [0.5] * 6, 1), (7, [0.5] * 6, 1)]
    found = whiten(spark.createDataFrame(good + odd, "vec_id long, embedding array<float>, component int").repartition(5), components=4).toPandas()
    x = np.floor(64 * np.array([np.float32(v) for _, v, _ in good], float)).astype(int)
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors[:, :4] / np.sqrt(values[:4])
    assert len(found) == 4 * n and set(found.n) == {n} and found.identity_error.max() < 1e-10
    for component in range(4):
        rows = found[found.component == component + 1]
        got = rows.groupby("vec_id").whitened.first()
        want = {v[0]: e for v, e in zip(good, expected[:, component])}
        sign = np.sign(got[0] * want[0])
        assert max(abs(sign * got[i] - want[i]) for i in want) < 1e-9
        assert abs(rows.explained.iloc[0] / (values[component] / values.sum()) - 1) < 1e-10
    deviation = ((n * x - sums) ** 2).sum(1)
    assert {(r.vec_id, int(r.deviation)) for r in found.itertuples()} == {(v[0], int(d)) for v, d in zip(good, deviation)}


def test_deviations_stay_exact_beyond_64_bits(spark):
    rows = [(0, [2.0**36, 0.0]), (1, [-(2.0**36), 1.0]), (2, [5.0, 3.0])]
    x = [[int(64 * c) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whiten(spark.createDataFrame(rows, schema)).collect() == []


def test_repeated_singular_values_are_all_found():
    x = np.eye(8)[np.arange(800) % 8]
    x -= x.mean(0)
    values, directions = leading_directions(lambda c: np.append(x.T @ (x @ c), (x @ c) @ (x @ c)), 8, 8)
    assert len(values) == 7 and np.allclose(values, 10)
    assert np.allclose((x @ directions).T @ (x @ directions), 100 * np.eye(7))


def test_shards_hold_every_document_once(spark):
    rows = [(*r, 1) for r in ROWS]
    shards = balanced_shards(8)
    found = place_documents(spark.createDataFrame(rows, COLUMNS + ", shard int").repartition(5), shards, with_new_region(shards)).collect()
    data = {i: (t or "").encode() for i, t in ROWS}
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted((i, len(data[i]) + 1, zlib.crc32(data[i])) for i, _ in ROWS)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert place_documents(spark.createDataFrame([], COLUMNS), shards, shards).collect() == []


def test_rows_move_only_out_of_or_into_changed_subtrees(spark):
    before = [Shard(i, f"r{i // 4}", f"k{i // 2}", 1 + i % 3) for i in range(12)]
    after = [Shard(s.number, s.region, s.rack, 5.0 if s.number == 5 else s.weight) for s in before]
    keys = spark.range(30000)
    rows = keys.select(shard_of("id", before).alias("a"), shard_of("id", after).alias("b")).collect()
    moved = [(r.a, r.b) for r in rows if r.a != r.b]
    assert moved and all(b // 4 == 1 for _, b in moved)  # all into the region that gained weight
    assert all(b == 5 for a, b in moved if a // 2 == 2)  # within its rack, only to the shard itself
    shares, total = Counter(r.a for r in rows), sum(s.weight for s in before)
    assert all(abs(shares[s.number] / len(rows) - s.weight / total) < 0.01 for s in before)


def test_shards_without_weight_get_nothing(spark):
    shards = [Shard(0, "a", "a"), Shard(1, "a", "b", 0.0), Shard(2, "b", "c")]
    assert {r[0] for r in spark.range(500).select(shard_of("id", shards)).collect()} == {0, 2}
    with pytest.raises(ValueError):
        shard_of("id", [Shard(0, "a", "a", 0.0)])


def test_written_shards_hold_the_rows_of_each(spark, tmp_path):
    documents = spark.createDataFrame([(*r, "x") for r in ROWS], COLUMNS + ", shard string")
    write_shards(documents, balanced_shards(3), f"{tmp_path}/shards")
    found = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted((r.doc_id, r.text or "") for r in found.collect()) == sorted((i, t or "") for i, t in ROWS)
    assert found.where(found.shard != shard_of("doc_id", balanced_shards(3))).count() == 0
