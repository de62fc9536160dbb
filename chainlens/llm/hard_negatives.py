"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

For an anchor and each of its positives (the best-scored rows of its own label), the
wanted negatives are the best rows of other labels whose score lies in a window below
the positive's: near enough to be hard, not so near as to be mislabelled.

All rows are dealt out in blocks, and every anchor visits every block.  A block keeps
its rows sorted by each dimension.  An anchor reads these lists from the end that its
own sign in the dimension prefers, a stretch of all lists at a time, and scores each
row when it first meets it.  The values that the lists have come to bound the score of
every row not met yet; once this threshold is below the last place of each window,
the block holds nothing better.  The best of the blocks are then ranked together.

Scores are inner products of whole numbers, so they are exact and ties are real.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .corpus import written

BLOCK = 16_384  # rows
STRETCH = 4  # the first stretch of all lists together names a fourth of a block's rows
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def whole_vectors(embeddings: DataFrame, scale: int) -> tuple[DataFrame, str, str]:
    """Usable rows with whole-number vectors, and the number types that hold a component and every score."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    most = rows.agg(F.max(F.size("embedding")).alias("width"), F.max(largest).alias("value")).first()
    width, value = most["width"] or 0, int(most["value"] or 0) * scale + scale
    stored = next((kind for kind, limit in (("<i2", 2**15), ("<i4", 2**31)) if value < limit), "<f8")
    scored = next((kind for kind, limit in (("<f4", 2**24), ("<f8", 2**53)) if width * value * value < limit), "O")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            sizes = column.value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            numbers = np.zeros((len(sizes), width), stored)  # shorter vectors end in zeros
            numbers[row, np.arange(len(row)) - (np.cumsum(sizes) - sizes)[row]] = np.floor(column.flatten().to_numpy().astype("f8") * scale)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([v.tobytes() for v in numbers], pa.binary())], ["vec_id", "label", "vector"])

    read = rows.select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), "embedding")
    return read.mapInArrow(run, "vec_id long, label long, vector binary"), stored, scored


def as_numbers(vectors: list[bytes], stored: str, scored: str) -> np.ndarray:
    """Vectors as rows of a matrix whose products are exact."""
    numbers = np.frombuffer(b"".join(vectors), stored).reshape(len(vectors), -1)
    return np.frompyfunc(int, 1, 1)(numbers) if scored == "O" else numbers.astype(scored)


class Block:
    """Rows with a list of them for each dimension, sorted by value."""

    def __init__(self, ids: list[int], labels: list[int], matrix: np.ndarray) -> None:
        by_id = np.argsort(ids)
        self.ids, self.labels, self.matrix = np.array(ids)[by_id], np.array(labels)[by_id], matrix[by_id]
        self.order = np.argsort(self.matrix, axis=0)
        self.values = np.take_along_axis(self.matrix, self.order, 0)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], places: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first `places` wanted rows with a score in each window, by score, then id."""
        n, used = len(self.ids), np.flatnonzero(anchor)
        weights, falling = anchor[used], anchor[used] > 0
        scores, met = np.zeros(n, self.matrix.dtype), np.zeros(n, bool)

        def leading(low: float, high: float) -> np.ndarray:
            rows = np.flatnonzero(wanted & met & (scores >= low) & (scores <= high))
            if len(rows) > places:
                rows = rows[scores[rows] >= np.partition(scores[rows], -places)[-places]]
            return rows[np.argsort(-scores[rows], kind="stable")[:places]]

        def bar(low: float, high: float) -> float:
            rows = leading(low, high)
            return low if len(rows) < places else scores[rows[-1]]

        read, step = 0, n // (STRETCH * max(len(used), 1)) + 1
        while not met.all():
            if 2 * met.sum() > n or not len(used):
                # Most of what the lists name from here on is known, so the rest is scored without reading them.
                scores, met = self.matrix @ anchor, np.ones(n, bool)
                break
            stretch = np.arange(read, min(read + step, n))
            named = np.where(falling, self.order[n - 1 - stretch][:, used], self.order[stretch][:, used])
            fresh = np.unique(named)
            fresh = fresh[~met[fresh]]
            scores[fresh], met[fresh] = self.matrix[fresh] @ anchor, True
            read, step = read + len(stretch), 2 * step
            threshold = np.where(falling, self.values[n - read, used], self.values[read - 1, used]) @ weights
            if all(threshold < bar(*w) for w in windows):
                break
        return [(self.ids[rows], scores[rows]) for rows in (leading(*w) for w in windows)]


def searched(vectors: DataFrame, anchors: DataFrame, types: tuple[str, str], places: int, share: tuple[int, int]) -> DataFrame:
    """The best of every block for every anchor.

    An anchor without `positives` (id, score) looks for these, in its own label; one
    with them looks for negatives of each.
    """
    blocks = -(-vectors.count() // BLOCK) or 1
    rows = vectors.withColumn("block", (F.monotonically_increasing_id() % blocks).cast("int"))
    visits = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("visit", F.lit(True))
    both = rows.withColumn("visit", F.lit(False)).unionByName(visits, allowMissingColumns=True)
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = [], [], []
        number, block = None, None
        for batch in batches:
            made: list[tuple] = []
            for at, visit, vec_id, label, vector, positives in zip(*(c.to_pylist() for c in batch.columns)):
                if at != number:
                    held, number, block = ([], [], []), at, None
                if not visit:
                    for kept, value in zip(held, (vec_id, label, vector)):
                        kept.append(value)
                    continue
                if not held[0]:
                    continue
                block = block or Block(held[0], held[1], as_numbers(held[2], *types))
                anchor = as_numbers([vector], *types)[0]
                if positives is None:
                    known, windows = [(None, None)], [(-(2**63), 2**63 - 1)]
                    wanted = (block.labels == label) & (block.ids != vec_id)
                else:
                    known = [(p["id"], p["score"]) for p in positives if p["score"] >= 0]
                    windows = [(-(-share[0] * score // 100), share[1] * score // 100) for _, score in known]
                    wanted = block.labels != label
                for positive, (ids, scores) in zip(known, block.best(anchor, wanted, windows, places) if windows else []):
                    made += [(vec_id, *positive, i, s) for i, s in zip(ids.tolist(), map(int, scores))]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*made)], names)

    dealt = both.repartitionById(blocks, "block").sortWithinPartitions("block", "visit")
    return dealt.select("block", "visit", "vec_id", "label", "vector", "positives").mapInArrow(run, FOUND)


def first(found: DataFrame, places: int, *keys: str) -> DataFrame:
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= places)


def mine(embeddings: DataFrame, anchors: Column, *, scale: int = 256, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of every row for which `anchors` holds.

    `embeddings` has vec_id (integer, one row each), label and embedding (an array of
    floating-point numbers); further columns are not read.  Components are multiplied
    by `scale` and rounded down; a shorter vector ends in zeros.  Rows without id,
    label or vector, or with a component that is missing or not finite, take no part.
    An anchor's positives are its best other rows of the same label, its negatives
    rows of other labels that score from `share[0]` to `share[1]` per cent of the
    positive.  Higher scores come first, equal ones by id; scores too large for a long
    are left out.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Anchors without positives, and positives without negatives, have
    no rows.
    """
    whole, *types = whole_vectors(embeddings, scale)
    vectors = written(whole, "whole-vectors")
    asking = vectors.filter(F.coalesce(anchors, F.lit(False)))
    near = first(searched(vectors, asking.withColumn("positives", F.lit(None).cast("array<struct<id:bigint,score:bigint>>")), types, positives, share), positives, "anchor_id")
    known = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    found = first(searched(vectors, asking.join(known, "vec_id"), types, negatives, share), negatives, "anchor_id", "positive_id")
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
