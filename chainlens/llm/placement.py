"""Placing many pieces into sequences by their lengths alone.

Pieces of one length are interchangeable, so a packing is planned on the
number of pieces per length, which is a short list however many pieces there
are, and written down as runs: so many pieces of a length go, one each, into
so many consecutive sequences at a given offset.  Every piece then finds its
place from its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKETS = 256


class OpenSequences:
    """Runs of consecutive sequences by free room, with a segment tree that finds the tightest room."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.free: dict[int, list[tuple[int, int]]] = {}  # room: runs (first sequence, number)
        self.leaves = 1 << (capacity + 1).bit_length()
        self.tree = bytearray(2 * self.leaves)  # a node is 1 if any room below it is on offer
        self.placed: list[tuple[int, int, int, int, int]] = []  # length, first rank, number, first sequence, offset
        self.ranks: dict[int, int] = {}

    def _mark(self, room: int, there: bool) -> None:
        node = room + self.leaves
        self.tree[node] = there
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] | self.tree[2 * node + 1]

    def offer(self, room: int, first: int, number: int) -> None:
        if room and number:
            self.free.setdefault(room, []).append((first, number))
            self._mark(room, True)

    def tightest(self, length: int) -> int | None:
        """The least free room of at least `length`."""
        node = length + self.leaves
        if not self.tree[node]:
            while node > 1 and (node % 2 or not self.tree[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.tree[2 * node])
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        runs = self.free[room]
        run = runs.pop()
        if not runs:
            self._mark(room, False)
        return run

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def put(self, length: int, first: int, number: int, offset: int) -> None:
        """One piece of `length` into each of `number` sequences from `first` on."""
        rank = self.ranks.get(length, 0)
        self.ranks[length] = rank + number
        self.placed.append((length, rank, number, first, offset))

    def best_fit(self, length: int, number: int) -> None:
        """Place pieces one after another where the least room is left, all of one length at once."""
        while number:
            room = self.tightest(length)
            if room is None:
                room = self.capacity
                each = room // length
                run = (self.open(-(-number // each)), -(-number // each))
            else:
                each = room // length
                run = self.take(room)
            first, width = run
            full = min(width, number // each)
            for k in range(each if full else 0):
                self.put(length, first, full, self.capacity - room + k * length)
            self.offer(room - each * length, first, full)
            number -= full * each
            first, width = first + full, width - full
            if width and number:  # the rest fills one more sequence in part
                for k in range(number):
                    self.put(length, first, 1, self.capacity - room + k * length)
                self.offer(room - number * length, first, 1)
                first, width, number = first + 1, width - 1, 0
            self.offer(room, first, width)


def place(pieces: DataFrame, capacity: int, plan: Callable[[dict[int, int], int], OpenSequences]) -> DataFrame:
    """Add sequence_id and offset to pieces with a `length` column.

    `plan` gets the number of pieces per length, at most `capacity` entries.
    Ranks are counted within 256 hash buckets of each length and shifted by the
    buckets before, so that no length is ranked in a single task.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).cast("int")
    pieces = pieces.withColumn("_bucket", bucket)
    sizes = pieces.groupBy("length", "_bucket").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("count")
    starts = sizes.select(F.col("length").alias("_length"), F.col("_bucket").alias("_b"), before.alias("_before"))
    done = plan({r.length: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    runs = np.array(sorted(done.placed), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(runs)  # a few runs for each length
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (
        pieces.withColumn("_rank", F.row_number().over(order) - 1)
        .join(starts, (F.col("length") == F.col("_length")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .drop("_bucket", "_length", "_b", "_before")
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = (runs[:, 0] << 44) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            run = runs[np.searchsorted(keys, (length << 44) + rank, "right") - 1]
            sequence, offset = run[:, 3] + rank - run[:, 1], run[:, 4]
            kept = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(find, schema)
