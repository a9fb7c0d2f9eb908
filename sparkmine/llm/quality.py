"""Quality scores from compression with dictionaries of good and of bad text.

A zstandard dictionary is built from excerpts of documents labelled good, another from bad
ones. Text compresses better with the dictionary that resembles it, so the difference of the
two sizes, relative to their sum, tells good from bad. A calibration turns that, and how well
the text compresses at all, into a probability. Texts are compressed in short segments, which
keeps a long document from becoming its own dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.llm.labelled import Calibration, calibrate, held_out, labelled_sample

SEGMENT_BYTES = 1000
EXCERPT_CHARS = 1024
DICTIONARY_DOCUMENTS = 1000
SAMPLE_PER_CLASS = 4000
LEVEL = 3
ACCEPT = 0.3


class Compressors:
    """Compressed sizes of texts with each of two dictionaries, and alone."""

    def __init__(self, bad: bytes, good: bytes):
        self._alone = zstandard.ZstdCompressor(level=1, write_content_size=False)
        self._with = []
        for content in (bad, good):
            dictionary = zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self._with.append(zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False, write_dict_id=False))

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Relative size difference, size with dictionaries and size alone, both per byte; zeros without text."""
        data = (text or "").encode()
        if not data:
            return 0.0, 0.0, 0.0
        bad, good = (sum(len(c.compress(data[at : at + SEGMENT_BYTES])) for at in range(0, len(data), SEGMENT_BYTES)) for c in self._with)
        return (bad - good) / (bad + good), (bad + good) / len(data), len(self._alone.compress(data)) / len(data)


@dataclass
class QualityModel:
    """Two dictionaries and the calibration of the sizes they give."""

    bad: bytes
    good: bytes
    calibration: Calibration


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class outside the held-out fold.

    A third of them gives the dictionaries (at most DICTIONARY_DOCUMENTS excerpts a class), the
    rest, in whole texts, the calibration.
    """
    sample = labelled_sample(documents, labels, label, per_class)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int") + 1
    excerpts = sample.where("turn < 333 and text is not null").select("label", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt"), "turn", "doc_id")
    contents = [
        "\n".join(r.excerpt for r in excerpts.where(F.col("label") == k).orderBy("turn", "doc_id").limit(DICTIONARY_DOCUMENTS).collect()).encode()
        for k in (0, 1)
    ]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(*contents)
        for batch in batches:
            found = [compressors.features(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.float64()))], ["label", "features"])

    rows = sample.where("turn >= 333").select("label", "text").mapInArrow(measure, "label int, features array<double>").collect()
    features = np.array([r.features for r in rows], float).reshape(-1, 3)
    return QualityModel(*contents, calibrate(features, np.array([r.label for r in rows], float)))


def score_quality(documents: DataFrame, model: QualityModel, accept: float = ACCEPT) -> DataFrame:
    """Add ``score``, the probability that a whole text is good, and ``predicted`` (score >= accept).

    Columns of these names are replaced. Null and empty texts get the score of a text without
    features; every input row is kept.
    """
    kept = documents.drop("score", "predicted")
    schema = T.StructType([*kept.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(model.bad, model.good)
        for batch in batches:
            features = np.array([compressors.features(text.as_py()) for text in batch["text"]], float).reshape(-1, 3)
            scores = model.calibration.score(features)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(scores >= accept).cast(pa.int32())], [*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(score, schema)


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that has not seen the held-out fold."""
    model = fit_quality(documents, labels)
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
