"""Toxic passages by maximum-scoring segments.

Every word gets the log-odds of appearing in toxic rather than clean labelled
documents.  The counts are smoothed with Dirichlet priors along the word's
prefixes: a word's prior is the rate of its longest proper prefix, and so on
down to the overall rate, so an unseen form of a toxic stem inherits the
stem's odds.  Less a constant drift, ordinary words score below zero, and the
linear-time search of Ruzzo and Tompa finds all maximal passages whose words
sum highest.

How high a passage may score by chance in a text of n words follows an
extreme-value law: with the scale L, for which the mean of exp(L * score) over
clean text is 1, the excess L * S - ln(n) has the same distribution at any
length.  A document's score is the calibrated excess of its best passage and
of its significant passages together.

Whole texts are read.  A missing text, or one without words, has no passage
and gets the value of an empty text.  Without usable labels scores are 0.5.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import load_table
from .calibration import Logistic, held_out, labelled_sample
from .corpus import add_text_columns, written

TOXIC_FROM = 0.7
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
PRIOR_STRENGTH = 5.0  # documents that a prior counts for
DRIFT = 0.7
EDGES = ".,;:!?\"'()[]"
STEP = 0.001  # to which word scores are rounded when they are counted
REMEMBERED = 300_000  # word scores a task keeps at hand; others are computed again


def prefixes(word: str) -> list[str]:
    """The word's prefixes from short to long, last the whole word with an end mark."""
    return [word[:n] for n in PREFIX_LENGTHS if n < len(word)] + [word + "$"]


def plain(word: str) -> str:
    return word.lower().strip(EDGES)


def segments(scores: list[float]) -> list[tuple[float, int, int]]:
    """All maximal scoring runs as (sum, first, last), in one pass (Ruzzo and Tompa)."""
    total, found = 0.0, []  # found: (sum before, sum through, first, last)
    for i, s in enumerate(scores):
        if s > 0:
            before, through, first = total, total + s, i
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][0] >= before:
                    j -= 1
                if j < 0 or found[j][1] >= through:
                    found.append((before, through, first, i))
                    break
                before, first = found[j][0], found[j][2]
                del found[j:]
        total += s
    return [(through - before, first, last) for before, through, first, last in found]


@dataclass
class ToxicityModel:
    counts: dict[str, tuple[int, int]]  # prefix or word: toxic and clean documents that hold it
    base: float
    scale: float = 1.0
    curve: Logistic | None = None
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            rate = self.base
            for node in prefixes(plain(word)):
                toxic, clean = self.counts.get(node, (0, 0))
                rate = (toxic + PRIOR_STRENGTH * rate) / (toxic + clean + PRIOR_STRENGTH)
            score = math.log(rate / (1 - rate)) - math.log(self.base / (1 - self.base)) - DRIFT
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = score
        return score

    def text_scores(self, text: str | None) -> list[float]:
        """Word scores in order; a word counts once a passage, and repeated in it only drifts.

        A passage is over when the sum of its scores is back at zero; from there
        on every word counts again.
        """
        seen: set[str] = set()
        scores, height = [], 0.0
        for word in (text or "").split():
            s = self.word_score(word)
            if s > 0:
                if word in seen:
                    s = -DRIFT
                seen.add(word)
            height += s
            if height <= 0:
                height = 0.0
                seen.clear()
            scores.append(s)
        return scores

    def passages(self, text: str | None) -> list[tuple[float, int, int]]:
        """Significant passages as (excess, first word, last word)."""
        scores = self.text_scores(text)
        chance = math.log(len(scores) + 1)
        return [(x, a, b) for s, a, b in segments(scores) if (x := self.scale * s - chance) > 0]

    def features(self, text: str | None) -> tuple[float, float]:
        scores = self.text_scores(text)
        chance = math.log(len(scores) + 1)
        excess = [self.scale * s - chance for s, _, _ in segments(scores)]
        return min(max(excess, default=-chance), 20.0), min(sum(x for x in excess if x > 0), 60.0)


def _count_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = Counter(), Counter()
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            nodes: set[str] = set()
            for word in {plain(w) for w in (text or "").split()}:
                nodes.update(prefixes(word))
            held[label].update(nodes)
        names = list(held[0].keys() | held[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([held[y][n] for n in names], pa.int64()) for y in (1, 0))], ["node", "toxic", "clean"]
        )


def score_counts(documents: DataFrame, load: Callable[[], ToxicityModel]) -> pd.DataFrame:
    """How often each word score occurs in the texts: value, in steps of STEP, and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = load(), Counter()
        for batch in batches:
            for text in batch.column(0):
                values, n = np.unique(np.rint(np.array(own.text_scores(text.as_py())) / STEP).astype(np.int64), return_counts=True)
                for v, k in zip(values.tolist(), n.tolist()):
                    held[v] += k
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (held.keys(), held.values())], ["value", "n"])

    counts = documents.select("text").mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    table = counts.orderBy("value").toPandas()  # few rows, as log-odds lie close together
    return table.assign(value=table["value"] * STEP)


def _scale(scores: np.ndarray, weights: np.ndarray) -> float:
    """The L > 0 with mean(exp(L * score)) = 1, for scores of negative mean."""
    low, high = 0.0, 10.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if np.average(np.exp(middle * scores), weights=weights) > 1 else (middle, high)
    return max(low, 0.05)


def _shared(spark: SparkSession, model: ToxicityModel) -> Callable[[], ToxicityModel]:
    """Send the counts, at most `model_size` of them, to each executor once."""
    counts, rest = spark.sparkContext.broadcast(model.counts), replace(model, counts={}, known={})
    return lambda: replace(rest, counts=counts.value, known={})


def fit(documents: DataFrame, labels: DataFrame, usable, *, at_most: int = 20_000, model_size: int = 300_000) -> ToxicityModel:
    """Fit on at most `at_most` labelled documents and keep at most `model_size` word counts.

    Counted are the prefixes and words of three quarters of the sample; those
    held by most documents come first when there are more than `model_size`.
    The rest of the sample fits the extreme-value scale and the curve.
    """
    sample = written(labelled_sample(documents, labels, "toxic", usable, at_most), "toxicity-sample")
    sizes = {r.label: r["count"] for r in sample.filter("fold > 0").groupBy("label").count().collect()}
    base = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    counts = (
        sample.filter("fold > 0")
        .mapInArrow(_count_nodes, "node string, toxic long, clean long")
        .groupBy("node")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic + clean >= 3")
        .orderBy(F.desc(F.col("toxic") + F.col("clean")), "node")
        .limit(model_size)
        .toPandas()
    )
    model = ToxicityModel(dict(zip(counts["node"], zip(counts["toxic"].tolist(), counts["clean"].tolist()))), base)
    rest = sample.filter("fold = 0")
    if not rest.head(1):
        return model

    load = _shared(documents.sparkSession, model)
    clean = score_counts(rest.filter("label = 0"), load)
    scores, weights = np.r_[clean["value"], -DRIFT, 0.1], np.r_[clean["n"], 1, 1]
    model.scale = _scale(scores - max(0.0, np.average(scores, weights=weights) + 0.1), weights)
    load = _shared(documents.sparkSession, model)

    def features():
        own = load()
        return lambda texts: list(zip(*map(own.features, texts)))

    fields = [T.StructField(n, T.DoubleType()) for n in ("best", "total")]
    rows = add_text_columns(rest, fields, features, keep=["label"]).toPandas()
    model.curve = Logistic(rows[["best", "total"]].to_numpy(), rows["label"].to_numpy())
    return model


def score(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add `score` (0 to 1, higher is likelier toxic) and `predicted` (1 from 0.7 on)."""
    load = _shared(documents.sparkSession, model)

    def prepare():
        own = load()

        def compute(texts):
            scores = own.curve(np.array([own.features(t) for t in texts])) if own.curve else np.full(len(texts), 0.5)
            return scores, (scores >= TOXIC_FROM).astype(np.int32)

        return compute

    fields = (T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()))
    return add_text_columns(documents, fields, prepare, keep=keep)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for measuring."""
    documents, labels = (load_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = fit(documents, labels, ~held_out("doc_id", 3, 1))
    return score(documents, model, keep=["doc_id"]).select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")
