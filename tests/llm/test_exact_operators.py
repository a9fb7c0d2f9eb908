"""Operators with one right answer, against brute force."""

import collections
import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm.fingerprints import Sketch, fingerprint_report, likeness, sketches
from sparkmine.llm.near_duplicates import HASHES, _candidate_edges as candidate_edges, near_duplicate_components
from sparkmine.llm.packing import pack_documents, plan_sequences
from sparkmine.llm.repeated_passages import remove_repeated_passages
from sparkmine.llm.similar_lines import _frequencies as word_frequencies, remove_similar_lines
from sparkmine.llm.tokens import ByteLevelEncoder, count_tokens, token_counts
from sparkmine.llm.toxicity import maximal_segments
from sparkmine.operators.components import connected_components
from sparkmine.session import checkpoint_root
from tests.llm.corpus import COLUMNS, invented

ROWS = invented()
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _roots(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    found = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(spark.createDataFrame(ROWS, COLUMNS), _vocabulary("byte_bpe_50k.json"), chunk=500).collect()}
    counts = [(i, t or "", len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS]
    assert found == {(i, len(t.encode()), n, n > 512) for i, t, n in counts}


def test_spliced_counts_on_odd_text():
    library, encoder, pick = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json")), ByteLevelEncoder(_vocabulary("byte_bpe_50k.json")), random.Random(2)
    parts = ["a", "'re", " ", "  ", "\n", "é", "<|endoftext|>", "<|endo", "12", "!", "中文", "́", "\x85", "_", " the", "½"]
    for _ in range(2000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 80)))
        assert count_tokens(encoder, text, chunk=pick.choice([20, 60]), overlap=16) == len(library.encode(text, add_special_tokens=False).ids), text


@pytest.mark.parametrize("tile", [2000, 4])
def test_near_duplicates_match_all_pairs(spark, tile):
    sets = {}
    for i, t in ROWS:
        w = SPACE.findall((t or "").lower())
        sets[i] = {tuple(w[a : a + 4]) for a in range(max(1, len(w) - 3))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    roots = _roots(sets, links)
    found = near_duplicate_components(spark.createDataFrame(ROWS, COLUMNS), shingle=4, percent=85, tile=tile).collect()
    assert len(links) > 5 and len(found) == len(ROWS)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), roots[i]) for i, s in sets.items()}


def test_few_documents_left_by_a_pivot_are_compared_at_once(spark):
    # Made-up sketches: all share a bucket, and only the last two are alike.
    pick = np.random.default_rng(6)
    bits = [pick.integers(-(2**63), 2**63 - 1, HASHES // 64).tolist() for _ in range(12)]
    sketches = spark.createDataFrame([(i, [7], b) for i, b in enumerate([*bits, bits[-1]])], "rep long, bands array<long>, bits array<long>")
    steps = os.path.join(checkpoint_root(spark), "sparkmine", "bucket_members")
    before = len(os.listdir(steps)) if os.path.exists(steps) else 0
    assert [tuple(r) for r in candidate_edges(sketches, 85).collect()] == [(11, 12)]
    assert len(os.listdir(steps)) - before == 1


def test_components_of_paths(spark):
    pick = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(pick.randrange(100, 200), pick.randrange(100, 200)) for _ in range(60)]
    roots = _roots({x for e in edges for x in e}, edges)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: r for n, r in roots.items() if n in found} and set(range(41)) <= set(found)


def test_repeated_passages_match_brute_force(spark):
    seen, expected = {}, set()
    for i, t in sorted({(i, t or "") for i, t in ROWS}):
        w = SPACE.findall(t)
        gone = [False] * len(w)
        for a in range(len(w) - 19):
            if seen.setdefault(tuple(w[a : a + 20]), (i, a)) != (i, a):
                gone[a : a + 20] = [True] * 20
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        expected.add((i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    assert {tuple(r) for r in remove_repeated_passages(spark.createDataFrame(ROWS, COLUMNS)).collect()} == expected
    assert sum(r[2] for r in expected) > 3000


@pytest.mark.parametrize("percent", [80, 60, 100])
def test_similar_lines_match_all_pairs(spark, percent):
    rows = sorted({(i, t) for i, t in ROWS if t is not None})
    earlier, expected = [], {900: None}
    for i, t in rows:
        kept = []
        for line in t.split("\n"):
            words = set(SPACE.findall(line.lower()))
            if not words or not any(100 * len(words & e) >= percent * len(words | e) for e in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        expected[i] = "\n".join(kept)
    documents = spark.createDataFrame(ROWS, COLUMNS).withColumns({"n_lines": F.lit("old"), "size": F.lit(1), "gone_lines": F.lit(2), "marked_doc": F.lit(3)})
    found = remove_similar_lines(documents, percent)
    assert found.columns == ["doc_id", "text", "size", "gone_lines", "marked_doc", "n_lines", "n_removed"]
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_short_lines_are_kept_once(spark):
    rows = [(1, "All rights reserved.\n\none two three four"), (2, "all rights reserved.\n\n版权所有\none two three four five"), (3, "版权所有\n\nrights reserved.")]
    found = remove_similar_lines(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "\n版权所有", 3: "\nrights reserved."}


def test_lines_that_only_share_words_are_not_compared(spark):
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(pick.sample(vocabulary, 40))) for i in range(400)]
    compared = f"{checkpoint_root(spark)}/sparkmine/line_pairs"
    before = set(os.listdir(compared)) if os.path.isdir(compared) else set()
    assert remove_similar_lines(spark.createDataFrame(rows, COLUMNS)).where("n_removed > 0").isEmpty()
    tables = [f"{compared}/{name}" for name in set(os.listdir(compared)) - before]
    assert sum(spark.read.parquet(t).count() for t in tables) < 400


def test_fingerprints_follow_the_edited_text(spark):
    order = sorted(((i, t or "") for i, t in ROWS), key=lambda r: (-r[0], r[1]))
    expected = collections.Counter()
    for (i, t), (_, after) in zip(order, order[1:] + order[:1]):
        edited = t[: len(t) - len(t) // 2] + after[: len(t) // 2]
        expected[i, len(t), hashlib.sha256(edited.encode()).hexdigest()] += 1
    found = fingerprint_report(spark.createDataFrame(ROWS, COLUMNS)).collect()
    assert collections.Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    texts, prints = dict(ROWS), {r.doc_id: r.fingerprint for r in found}
    assert all((prints[a] == prints[b]) for a in texts for b in texts if texts[a] == texts[b])


def test_likeness_estimates_shared_shingles():
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = [rng.choice(vocabulary) for _ in range(4000)]

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    texts = [base, base[:400], base[1000:] + [rng.choice(vocabulary) for _ in range(1000)], [rng.choice(vocabulary) for _ in range(900)]]
    found = sketches(pa.array([" ".join(t) for t in texts]))
    for a, words_a in zip(found, texts):
        for b, words_b in zip(found, texts):
            left, right = shingles(words_a), shingles(words_b)
            near, contained = likeness(a, b)
            assert abs(near - len(left & right) / len(left | right)) < 0.05 and abs(contained - len(left & right) / len(left)) < 0.12
    halves = sketches(pa.array([" ".join(base[:2004]), " ".join(base[2000:])]))
    assert halves[0].merge(halves[1]).text() == found[0].text() == Sketch.parse(found[0].text()).text()
    empty, none = sketches(pa.array(["", None]))
    assert likeness(empty, none) == (1, 1) and likeness(empty, found[0]) == likeness(found[0], empty) == (0, 0)


def test_packing_keeps_every_token(spark):
    library = Tokenizer.from_file(_vocabulary("word_bpe_49k.json"))
    found = pack_documents(spark.createDataFrame(ROWS, COLUMNS), _vocabulary("word_bpe_49k.json"), capacity=256).collect()
    expected, places = collections.Counter(), collections.defaultdict(list)
    for i, t in ROWS:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 256)):
            expected[i, piece, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())] += 1
    assert collections.Counter(tuple(r)[:5] for r in found) == expected
    for r in found:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))] and sum(n for _, n in parts) <= 256
    assert len(places) <= sum(r.length for r in found) / 256 * 1.1 + 1


def test_plans_of_no_pieces_and_of_halves():
    assert plan_sequences({}, 8) == []
    assert max(r.sequence for r in plan_sequences({4: 10}, 8)) == 0 and len(plan_sequences({4: 10}, 8)) == 2


def test_maximal_segments_match_their_definition():
    def best(x, a, b):
        spans = [(sum(x[i:j]), i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
        top = max(spans, default=(0, 0, 0))
        return [*best(x, a, top[1]), top[1:], *best(x, top[2], b)] if top[0] > 0 else []

    pick = random.Random(3)
    for _ in range(500):
        x = [pick.uniform(-3, 3) for _ in range(pick.randint(0, 12))]
        assert [s[:2] for s in maximal_segments(np.array(x))] == best(x, 0, len(x))


def test_word_frequencies_stay_small_in_the_driver(spark):
    # Made-up words, enough to fill nearly all slots.
    texts = spark.range(1_000_000).select(F.concat(F.lit("w"), "id").alias("text"))
    tracemalloc.start()
    try:
        word_frequencies(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40_000_000


@pytest.mark.parametrize("operator", [near_duplicate_components, remove_repeated_passages, remove_similar_lines, fingerprint_report, lambda d: pack_documents(d, _vocabulary("word_bpe_49k.json"))])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).collect() == []
