"""Quality scores from compression dictionaries.

Two Zstandard dictionaries are made, one from text labelled good and one from
text labelled bad.  A document is compressed with either, segment by segment;
text that resembles the good examples comes out smaller with the good
dictionary.  The difference of the two sizes, relative to the larger, and the
compressed size per byte (text that repeats itself shrinks to almost nothing
with either dictionary) go through a logistic curve, fitted on labelled
documents that were measured with dictionaries they are not part of.

Whole texts are scored.  A missing or empty text has no evidence and gets the
curve's value for an empty text.  Without usable labels every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import load_table
from .calibration import Logistic, held_out, labelled_sample
from .corpus import add_text_columns, encoded, written

SCORE_FIELDS = (T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()))
ACCEPT_FROM = 0.7
SEGMENT_BYTES = 2048  # compressed on its own, so that the dictionary counts everywhere in a long text
EXCERPT_BYTES = 600  # of a labelled text that go into a dictionary
LEVEL = 3


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    curve: Logistic | None


def _compressors(model: QualityModel) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in (model.good, model.bad):
        # A dictionary shorter than 8 bytes is refused; spaces stand in for it.
        dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, level=LEVEL, write_content_size=False))
    return made


def _features(texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    rows = np.zeros((len(texts), 5))
    for i, text in enumerate(texts):
        data = encoded(text)
        good, bad = (
            sum(len(c.compress(data[s : s + SEGMENT_BYTES])) for s in range(0, len(data), SEGMENT_BYTES)) for c in compressors
        )
        gap, density = (bad - good) / max(good, bad, 1), min(good, bad) / (len(data) + 20)
        rows[i] = gap, density, gap * gap, density * density, gap * density
    return rows


def fit(documents: DataFrame, labels: DataFrame, usable, *, at_most: int = 12_000, dictionary_bytes: int = 250_000) -> QualityModel:
    """Fit on at most `at_most` labelled documents; the driver sees excerpts and features only.

    The curve is fitted on the whole sample, each quarter of it measured with
    dictionaries made from the other three.
    """
    sample = written(labelled_sample(documents, labels, "quality", usable, at_most), "quality-sample")
    length = F.length("text")
    start = F.pmod(F.xxhash64("text"), F.greatest(length - EXCERPT_BYTES, F.lit(1))).cast("int") + 1
    excerpt = F.substring("text", start, F.lit(EXCERPT_BYTES)).alias("x")
    excerpts = sample.filter(length > 0).select("fold", "label", excerpt).distinct().orderBy(F.xxhash64("x"), "x", "fold", "label").collect()

    def dictionaries(without: int | None) -> QualityModel:
        texts = ([r.x for r in excerpts if r.label == label and r.fold != without] for label in (1, 0))
        return QualityModel(*("\n".join(t).encode("utf-8", "replace")[:dictionary_bytes] for t in texts), None)

    names = ["f0", "f1", "f2", "f3", "f4"]
    fields = [T.StructField(n, T.DoubleType()) for n in names]

    def measured(fold: int) -> DataFrame:
        model = dictionaries(without=fold)

        def prepare():
            compressors = _compressors(model)
            return lambda texts: _features(texts, compressors).T

        return add_text_columns(sample.filter(F.col("fold") == fold), fields, prepare, keep=["label"])

    rows = reduce(DataFrame.union, map(measured, range(4))).toPandas()
    model = dictionaries(without=None)
    if len(rows):
        model.curve = Logistic(rows[names].to_numpy(), rows["label"].to_numpy())
    return model


def score(documents: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 from 0.7 on) to each document."""

    def prepare():
        compressors = _compressors(model)

        def compute(texts):
            scores = model.curve(_features(texts, compressors)) if model.curve else np.full(len(texts), 0.5)
            return scores, (scores >= ACCEPT_FROM).astype(np.int32)

        return compute

    return add_text_columns(documents, SCORE_FIELDS, prepare, keep=keep)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for measuring."""
    documents, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit(documents, labels, ~held_out("doc_id", 4, 2))
    return score(documents, model, keep=["doc_id"]).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")
