"""Removal of long passages that occur more than once, by merged Burrows-Wheeler transforms.

A byte is removed when it lies in a 200-byte string that also starts anywhere
else in the corpus, in the same document or another.

Every 200-byte window is assigned to its anchor, the 32-byte string in it with
the least hash.  Equal windows have equal anchors, so passages can only repeat
among windows of one anchor, and those meet in one task: neighbouring windows
with the same anchor form a run, and runs are compared by anchor.

- An anchor with a single run has no repeats.
- Runs that are equal, as in copies of a text, are repeats throughout.
- Different runs of an anchor are searched for common windows, but for those that
  differ from all others both right before and right behind the anchor.  Their texts
  are cut into shards; each shard is sorted into a Burrows-Wheeler transform, with
  50-byte blocks for symbols, and the transforms are merged: starting from all
  shards one after another, each round reads the transforms in the present
  interleave and sorts their symbols, which refines the interleave by one
  symbol.  No suffix is sorted again.  After four rounds, suffixes between which
  no round drew a border share four symbols, which is 200 bytes.
- An anchor whose different runs have more text than one task should hold, as
  of a common phrase with other text around it, is divided.  Equal windows have
  their anchor at the same place, so runs are cut into parts by that place, and
  parts meet when they agree in all bytes that their windows share.  Equal parts
  are repeats throughout, different ones are searched like runs.

Texts are compared as UTF-8 bytes and never joined.  A missing text is empty; a
text shorter than a window keeps everything.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import load_table
from .corpus import encoded, written

WINDOW = 200
ANCHOR = 32  # a power of two
BLOCK = 50  # WINDOW is a multiple
ROUNDS = WINDOW // BLOCK
CHUNK = 1 << 22  # bytes of a text whose anchors are computed at once
SHARD = 1 << 17
TOGETHER = 1 << 19  # bytes of runs that are searched together; an anchor with more is divided
PARTS = (13, 1)  # windows in a part when an anchor is divided, and when a group of its parts is still too large
ROWS_AT_ONCE = 20_000
BESIDE = (WINDOW - ANCHOR) // 2  # a window has at least this many bytes before or behind its anchor
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def runs(data: bytes) -> Iterator[tuple[int, int, int, int]]:
    """Runs of window starts that share an anchor: (anchor, first start, number, bytes from there to the anchor)."""
    keys = WINDOW - ANCHOR + 1  # anchors to choose from in a window
    for at in range(0, len(data) - WINDOW + 1, CHUNK):
        part = np.frombuffer(data, np.uint8, min(CHUNK + WINDOW - 1, len(data) - at), at)
        value, factor, size = part.astype(np.uint64) + np.uint64(1), FACTOR, 1
        with np.errstate(over="ignore"):
            while size < ANCHOR:
                value = value[:-size] + factor * value[size:]
                factor, size = factor * factor, 2 * size
            value ^= value >> np.uint64(29)
            value *= np.uint64(0xBF58476D1CE4E5B9)
        # The place in the low bits makes the first of equal anchors the least.
        value = (value >> np.uint64(24) << np.uint64(24)) | np.arange(len(value), dtype=np.uint64)
        size = 1
        while size < keys:
            step = min(size, keys - size)
            value = np.minimum(value[:-step], value[step:])
            size += step
        first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        number = np.diff(np.r_[first, len(value)])
        ahead = (value[first] & np.uint64(0xFFFFFF)).astype(np.int64) - first
        yield from zip((value[first] >> np.uint64(24)).tolist(), (first + at).tolist(), number.tolist(), ahead.tolist())


def _ranks(values: np.ndarray) -> np.ndarray:
    """A stable sorting order of numbers below 2 ** 32."""
    packed = values.astype(np.uint64) << np.uint64(32) | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    return (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Texts:
    """Texts one after another, each with a block of ends behind it, read in steps of a block."""

    def __init__(self, texts: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(np.r_[0, self.lengths + BLOCK])[:-1]
        size = int((self.lengths + BLOCK).sum())
        self.owner = np.repeat(np.arange(len(texts)), self.lengths + BLOCK)
        self.place = np.arange(size) - self.starts[self.owner]
        data = np.frombuffer((b"\0" * BLOCK).join([*texts, b""]), np.uint8).astype(np.uint64)
        real = self.place < self.lengths[self.owner]
        data += real  # a zero byte of a text is not an end
        with np.errstate(over="ignore"):
            powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size + BLOCK - 1, FACTOR)])
            sums = np.r_[np.uint64(0), np.cumsum(np.r_[data, np.zeros(BLOCK, np.uint64)] * powers)]
            hashes = (sums[BLOCK : size + BLOCK] - sums[:size]) * powers[:size][::-1]
        self.symbols = np.where(real, np.unique(hashes, return_inverse=True)[1] + 1, 0)  # of the block from each byte on
        last = self.place >= self.lengths[self.owner]
        self.following = np.arange(size) + np.where(last, -self.lengths[self.owner], BLOCK)
        self.before = np.empty(size, np.int64)
        self.before[self.following] = self.symbols  # of the block that ends before each byte


def repeated_windows(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, whether the window from each byte on also starts elsewhere in the texts."""
    t = Texts(texts)
    # Sort each shard by the first ROUNDS symbols, last symbol first; read off its transform.
    shard = (t.starts // SHARD)[t.owner]
    ahead = [np.arange(len(shard))]
    for _ in range(ROUNDS - 1):
        ahead.append(t.following[ahead[-1]])
    order = np.arange(len(shard))
    for step in reversed(ahead):
        order = order[_ranks(t.symbols[step[order]])]
    order = order[_ranks(shard[order])]
    transform = t.before[order]
    # Merge: `source` is the shard of each suffix in the merged order, `interval` the symbols shared so far.
    source, interval = shard[order], np.zeros(len(order), np.int64)
    for _ in range(ROUNDS):
        symbols = np.empty(len(order), np.int64)
        symbols[_ranks(source)] = transform
        refined = _ranks(symbols)
        source, symbols, interval = source[refined], symbols[refined], interval[refined]
        border = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(np.r_[0, border])
    shared = np.bincount(interval)[interval] > 1
    repeated = np.empty(len(order), bool)
    repeated[order] = shared[_ranks(source)]
    return [repeated[s : s + n - WINDOW + 1] for s, n in zip(t.starts.tolist(), t.lengths.tolist())]


def covered(starts: np.ndarray) -> list[tuple[int, int]]:
    """The spans that windows from these ascending starts cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > WINDOW)
    return list(zip(starts[np.r_[0, cut + 1]].tolist(), (starts[np.r_[cut, len(starts) - 1]] + WINDOW).tolist()))


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all equal runs of a thousand texts, so that copies hardly multiply what is shuffled."""
    kinds = (*[pa.int64()] * 4, pa.list_(pa.int64()), pa.list_(pa.int64()))
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            places: dict[tuple[int, int, int, int], tuple[list[int], list[int]]] = {}
            part = batch.slice(first, 1000)
            for row, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                data = encoded(text)
                for anchor, start, number, ahead in runs(data):
                    digest = xxhash.xxh3_64_intdigest(data[start : start + number + WINDOW - 1])
                    rows, starts = places.setdefault((anchor, digest - (1 << 63), number, ahead), ([], []))
                    rows.append(row)
                    starts.append(start)
            if places:
                columns = [*zip(*places), *zip(*places.values())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "run", "number", "ahead", "rows", "starts"])


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted run."""
    names = ["anchor", "row", "start", "once", "large", "ahead", "data"]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.binary())

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    rows: list[tuple] = []
    for batch in batches:
        for row, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "wanted"))):
            data = encoded(text)
            for w in wanted:
                start = w["start"]
                rows.append((w["anchor"], row, start, w["once"], w["large"], w["ahead"], data[start : start + w["number"] + WINDOW - 1]))
                if len(rows) >= ROWS_AT_ONCE:
                    yield made(rows)
                    rows = []
    if rows:
        yield made(rows)


def may_repeat(runs: list[tuple[int, bytes]]) -> list[bool]:
    """Whether each of an anchor's runs (bytes to the anchor, text) may share a window with another.

    Equal windows hold the anchor at the same place, so they agree in the `BESIDE`
    bytes before it or in those behind it.
    """
    sides = [(text[ahead - BESIDE : ahead] if ahead >= BESIDE else b"", text[ahead + ANCHOR : ahead + ANCHOR + BESIDE]) for ahead, text in runs]
    seen = [Counter(s[i] for s in sides if len(s[i]) == BESIDE) for i in (0, 1)]
    return [seen[0][before] > 1 or seen[1][behind] > 1 for before, behind in sides]


def _search_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the runs of whole groups together; the input is sorted by anchor and part."""
    held: list[tuple[int, int, bool, bytes]] = []
    group: list[tuple[int, int, bool, int, bytes]] = []  # the runs of the present group

    def found(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in spans], pa.int64()) for i in range(3)], ["row", "from", "to"])

    def search() -> pa.RecordBatch:
        return found(
            [
                (row, start + a, start + b)
                for (row, start, once, _), windows in zip(held, repeated_windows([h[3] for h in held]))
                if once
                for a, b in covered(np.flatnonzero(windows))
            ]
        )

    def close() -> int:
        """Take over what has to be searched of the group just read; returns its bytes."""
        kept = [(*g[:3], g[4]) for g, wanted in zip(group, may_repeat([g[3:] for g in group])) if wanted]
        held.extend(kept)
        group.clear()
        return sum(len(k[3]) for k in kept)

    present, size = None, 0
    for batch in batches:
        for anchor, window, row, start, once, ahead, data in zip(*(c.to_pylist() for c in batch.columns)):
            if (anchor, window) != present:
                size += close()
                present = anchor, window
                if size > TOGETHER:
                    yield search()
                    held.clear()
                    size = 0
            group.append((row, start, once, ahead, data))
    close()
    if held:
        yield search()


def row_key(documents: DataFrame) -> Column:
    """Tells rows apart without relying on ids: equal for rows with the same id and text, whose results are the same."""
    return F.xxhash64("doc_id", "text").alias("_row")


def shared_runs(texts: DataFrame) -> DataFrame:
    """Runs whose anchor occurs more than once, with the number of their `copies`.

    `differ` tells that the anchor has different runs, `large` that these have
    more text than is searched together.
    """
    found = texts.mapInArrow(_find_runs, "anchor long, run long, number long, ahead long, rows array<long>, starts array<long>")
    anchor, run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "run")
    return (
        found.withColumn("copies", F.sum(F.size("rows")).over(run))
        .withColumn("bytes", (F.col("number") + WINDOW - 1) / F.count("*").over(run))  # all rows of a run make up its text once
        .withColumn("times", F.sum(F.size("rows")).over(anchor))
        .withColumn("differ", F.min("run").over(anchor) != F.max("run").over(anchor))
        .withColumn("large", F.sum("bytes").over(anchor) > TOGETHER)
        .filter("times > 1")
        .drop("times", "bytes")
    )


def divided(runs: DataFrame, size: int) -> DataFrame:
    """Cut runs into parts of `size` windows, by the bytes from a window to its anchor.

    `window` is a hash of the bytes that all windows of a part share, so equal
    windows meet in one group.  Adds the `copies` of each part's text in its group,
    `first` for one of them, and whether the group's texts `differ` and are `large`.
    """
    least = F.col("ahead") - F.length("data") + WINDOW  # bytes from the last window to the anchor
    low = F.col("nth") * size
    skipped = F.greatest(F.col("ahead") - low - (size - 1), F.lit(0))
    end = F.col("ahead") - F.greatest(least, low) + WINDOW
    common = F.substring("data", (F.col("ahead") - low + 1).cast("int"), F.lit(WINDOW - size + 1))
    parts = runs.withColumn("nth", F.explode(F.sequence(F.floor(least / size), F.floor(F.col("ahead") / size)))).select(
        "anchor",
        F.xxhash64("nth", common).alias("window"),
        "row",
        (F.col("start") + skipped).alias("start"),
        "once",
        (F.col("ahead") - skipped).alias("ahead"),
        F.substring("data", (skipped + 1).cast("int"), (end - skipped).cast("int")).alias("data"),
    )
    group, same = Window.partitionBy("anchor", "window"), Window.partitionBy("anchor", "window", "data")
    return (
        parts.repartition("anchor", "window")
        .withColumn("copies", F.count("*").over(same))
        .withColumn("first", F.row_number().over(same.orderBy("row", "start")) == 1)
        .withColumn("differ", F.min("data").over(group) != F.max("data").over(group))
        .withColumn("large", F.sum(F.when(F.col("first"), F.length("data"))).over(group) > TOGETHER)
    )


def searched_pieces(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """What is compared where runs of an anchor differ; rows with equal `anchor` and `window` have to meet.

    `repeated` tells of parts whether they are repeats throughout; it is null where a search has to find out.
    """
    # One of each different run is searched; what is found counts for runs that occur once.
    one_each = (
        shared.filter("differ")
        .groupBy("anchor", "run")
        .agg(
            F.min(F.struct(F.get("rows", F.lit(0)).alias("row"), F.get("starts", F.lit(0)).alias("start"), "number", "ahead")).alias("at"),
            (F.first("copies") == 1).alias("once"),
            F.first("large").alias("large"),
        )
    )
    wanted = one_each.groupBy(F.col("at.row").alias("_row")).agg(
        F.collect_list(F.struct("anchor", "at.start", "at.number", "at.ahead", "once", "large")).alias("wanted")
    )
    cut = (
        texts.join(wanted, "_row")
        .select(F.col("_row").alias("row"), "text", "wanted")
        .mapInArrow(_cut_runs, "anchor long, row long, start long, once boolean, large boolean, ahead long, data binary")
    )
    columns = ["anchor", "window", "row", "start", "once", "ahead", "data"]
    unknown = F.lit(None).cast("boolean").alias("repeated")
    whole = cut.withColumn("window", F.lit(0).cast("long"))
    if shared.filter("large").isEmpty():
        return whole.select(*columns, unknown)
    whole = written(whole, "cut-runs")
    pieces, large = whole.filter("not large").select(*columns, unknown), whole.filter("large")
    for size in PARTS:
        parts = written(divided(large, size), "run-parts")
        alike = parts.filter("copies > 1 or not differ").select(*columns, (F.col("copies") > 1).alias("repeated"))
        one_each = parts.filter("first and differ").withColumn("once", F.col("once") & (F.col("copies") == 1))
        # The windows of a part of one are all equal, so nothing is left to divide then.
        large = one_each.filter("large")
        pieces = pieces.union(alike).union(one_each.filter(~F.col("large") | F.lit(size == 1)).select(*columns, unknown))
    return pieces


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of repeated bytes by document: _row (see `row_key`) and spans (from, to), which may overlap."""
    texts = documents.select(row_key(documents), "text")
    shared = written(shared_runs(texts), "shared-runs")
    copied = shared.filter("copies > 1").select("number", F.inline(F.arrays_zip("rows", "starts")).alias("row", "from"))
    whole = copied.select("row", "from", (F.col("from") + F.col("number") + WINDOW - 1).alias("to"))
    pieces = searched_pieces(texts, shared)
    parts = pieces.filter("repeated and once").select("row", F.col("start").alias("from"), (F.col("start") + F.length("data")).alias("to"))
    searched = (
        pieces.filter("repeated is null")
        .drop("repeated")
        .repartition("anchor", "window")
        .sortWithinPartitions("anchor", "window")
        .mapInArrow(_search_runs, "row long, from long, to long")
    )
    return whole.union(parts).union(searched).groupBy(F.col("row").alias("_row")).agg(F.collect_list(F.struct("from", "to")).alias("_spans"))


def joined_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes, in order."""
    joined: list[tuple[int, int]] = []
    for a, b in sorted((s["from"], s["to"]) for s in spans or ()):
        if joined and a <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(b, joined[-1][1])
        else:
            joined.append((a, b))
    return joined


FIELDS = (
    *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
    T.StructField("kept_sha256", T.StringType()),
)


def remove_repeats(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Take repeated passages out of every document.

    Adds n_bytes (of the whole text), n_removed, n_spans and kept_sha256 (of the
    bytes that remain).  A returned `text` column holds the remaining text; where
    a passage begins or ends inside a character, the rest of that character goes
    too.
    """
    new = {f.name for f in FIELDS}
    columns = [c for c in (documents.columns if keep is None else keep) if c not in new]
    needed = list(dict.fromkeys([*columns, "text"]))
    whole = documents.select(F.struct(*needed).alias("document"), row_key(documents))
    rows = whole.join(repeated_spans(documents), "_row", "left").select("document", "_spans")
    schema = T.StructType([*(documents.schema[c] for c in columns), *FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                document = dict(zip(needed, part.column("document").flatten()))
                texts, made = [], []
                for text, spans in zip(document["text"].to_pylist(), part.column("_spans").to_pylist()):
                    data, gone = encoded(text), joined_spans(spans)
                    edges = [0, *(x for span in gone for x in span), len(data)]
                    left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    texts.append(left.decode("utf-8", "ignore") if gone else text)
                    made.append((len(data), len(data) - len(left), len(gone), hashlib.sha256(left).hexdigest()))
                kept = [pa.array(texts, pa.string()) if c == "text" else document[c] for c in columns]
                arrays = [pa.array(c, k) for c, k in zip(zip(*made), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([*kept, *arrays], schema.names)

    return rows.mapInArrow(run, schema)


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from each document."""
    return remove_repeats(load_table(spark, tables_dir, "documents"), keep=["doc_id"])
