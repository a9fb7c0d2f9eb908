"""Toxic passages by maximum-scoring segments of word log-odds.

Each word is worth its log-odds between toxic and other labelled documents, shrunk by a
Dirichlet prior in proportion to overall use; words without clear odds cost a little. A linear
scan finds all maximal segments of a text. How surprising the best one is in a text of that
length follows an extreme-value law, whose scale comes from the word scores and whose location
is fitted on documents that are not toxic; a calibration makes it a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.labelled import Calibration, calibrate, held_out, labelled_sample

SAMPLE_PER_CLASS = 4000
PRIOR_SHARE = 0.1
CLEAR_ODDS = 3.0
MAX_WORDS = 50_000
WORD_COST = 0.05
ACCEPT = 0.5

# Beyond this many powers of ten more evidence changes nothing.
MOST_EVIDENCE = 6.0

_WORD = re.compile(r"\w+")


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments [start, end) in linear time (Ruzzo and Tompa), in order."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, nearest with a smaller sum before
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, after = i, sums[i], sums[i + 1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= after:
                found.append((start, i + 1, before, after, j))
                break
            start, _, before, _, link = found[j]
            del found[j:]
            j = link
    return [(s, e, float(after - before)) for s, e, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, the extreme-value law of clean text and the calibration."""

    words: dict[str, float]
    scale: float
    location: float
    calibration: Calibration | None = None

    def scores(self, text: str | None) -> np.ndarray:
        found = _WORD.findall((text or "").lower())
        return np.fromiter((self.words.get(w, 0.0) for w in found), float, len(found)) - WORD_COST

    def evidence(self, best: float, length: int) -> float:
        """-log10 of the chance that clean text of this length has a segment as good."""
        expected = self.location * max(length, 1) * math.exp(-self.scale * best)
        return min(MOST_EVIDENCE, -math.log10(max(-math.expm1(-expected), 1e-300)))


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of sum(share * exp(x * score)) = 1: how fast high segment scores become rare."""
    rest = max(0.0, 1 - shares.sum())

    def excess(x: float) -> float:
        return float((shares * np.exp(np.minimum(x * (scores - WORD_COST), 500))).sum() + rest * math.exp(-x * WORD_COST)) - 1

    low, high = 1e-3, 50.0
    if excess(low) > 0 or excess(high) < 0:  # no toxic word in clean text, or no cost: any scale ranks alike
        return 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if excess(middle) > 0 else (middle, high)
    return high


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of each class outside the held-out fold.

    Two thirds of them count words; the rest, in whole texts, fits the law and the calibration.
    A word counts once for each document and for each pair of neighbours, so a much copied
    text does not make its words look typical. At most MAX_WORDS words with the clearest odds
    are kept.
    """
    sample = labelled_sample(documents, labels, label, per_class)

    def first_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, mark in zip(batch["text"], batch["label"].to_pylist()):
                found = ["", *_WORD.findall((text.as_py() or "").lower()), ""]
                uses = {w: f"{a} {b}" for a, w, b in reversed(list(zip(found, found[1:], found[2:])))}
                columns = [pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.string()), pa.array([mark] * len(uses), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "beside", "label"])

    counts = (
        sample.where("turn < 667")
        .select("text", "label")
        .mapInArrow(first_uses, "word string, beside string, label int")
        .select("word", F.xxhash64("beside").alias("beside"), "label")
        .distinct()
        .groupBy("word")
        .agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic"))
    )
    totals = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    clean, toxic = totals.clean or 0, totals.toxic or 0
    prior = PRIOR_SHARE * (F.col("clean") + F.col("toxic"))
    mass = PRIOR_SHARE * (clean + toxic)

    def log_odds(count: str, total: int):
        with_prior = F.col(count) + prior
        return F.log(with_prior / (total + mass - with_prior))

    odds = counts.select("word", "clean", (log_odds("toxic", toxic) - log_odds("clean", clean)).alias("odds"), F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("error"))
    clear = odds.where(F.abs("odds") > CLEAR_ODDS * F.col("error")).orderBy(F.desc(F.abs("odds") / F.col("error")), "word").limit(MAX_WORDS).collect() if clean and toxic else []
    scores, shares = np.array([r.odds for r in clear]), np.array([r.clean / max(clean, 1) for r in clear])
    model = ToxicityModel({r.word: r.odds for r in clear}, _decay(scores, shares), 1.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(text.as_py()) for text in batch["text"]]
            best = [max((s[2] for s in maximal_segments(x)), default=0.0) for x in found]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(best, pa.float64()), pa.array(list(map(len, found)), pa.int32())], ["label", "best", "length"])

    rows = sample.where("turn >= 667").select("label", "text").mapInArrow(measure, "label int, best double, length int").collect()
    background = [max(r.length, 1) * math.exp(-model.scale * r.best) for r in rows if r.label == 0]
    model.location = len(background) / sum(background) if background else 1.0
    evidence = np.array([[model.evidence(r.best, r.length)] for r in rows], float).reshape(-1, 1)
    model.calibration = calibrate(evidence, np.array([r.label for r in rows], float))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, accept: float = ACCEPT) -> DataFrame:
    """Per whole text: doc_id, score, predicted (score >= accept) and its toxic passages.

    ``passages`` lists the segments whose own score would be accepted, as word positions
    (from 0, end excluded). Null and empty texts have none and get the lowest evidence.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence, owners, segments = [], [], []
            for text in batch["text"]:
                scores = model.scores(text.as_py())
                found = maximal_segments(scores)
                each = [model.evidence(s[2], len(scores)) for s in found]
                owners.append(len(found))
                segments += zip(found, each)
                evidence.append(max(each, default=model.evidence(0.0, len(scores))))
            totals = model.calibration.score(np.array(evidence, float).reshape(-1, 1))
            singles = model.calibration.score(np.array([e for _, e in segments], float).reshape(-1, 1)).tolist()
            passages, at = [], 0
            for n in owners:
                passages.append([{"from_word": s[0], "to_word": s[1], "score": p} for (s, _), p in zip(segments[at : at + n], singles[at : at + n]) if p >= accept])
                at += n
            kind = pa.list_(pa.struct([("from_word", pa.int32()), ("to_word", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(totals), pa.array(totals >= accept).cast(pa.int32()), pa.array(passages, kind)], ["doc_id", "score", "predicted", "passages"])

    schema = "doc_id long, score double, predicted int, passages array<struct<from_word:int,to_word:int,score:double>>"
    return documents.select("doc_id", "text").mapInArrow(score, schema)


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen the held-out fold."""
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passages")
