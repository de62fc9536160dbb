"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when it is set in over half the hashes
of the text's word shingles.  Two fingerprints are linked when they differ in
at most three bits, and linked documents, directly or through others, form a
group.

Links are found with a Gray-order index.  Fingerprints that differ in three
bits agree in at least one of four 16-bit blocks, so each fingerprint goes to
four groups, one per block.  A group sorted by Gray rank has similar
fingerprints next to each other.  Runs of neighbours form nodes that keep the
bits all of them share, and runs of nodes form higher nodes.  Comparing two
nodes adds up the differences in their shared bits: with more than three the
whole pair of subtrees is skipped, and when even the bits they do not share
cannot lead beyond three, it is linked as a whole.  A group too large for one
task is divided once more by blocks of its other bits, which loses no link.

Texts without words have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import load_table
from .corpus import add_text_columns, encoded, written

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
FAN = 8  # nodes under a higher node
MOST_IN_GROUP = 20_000
PAIRS_AT_ONCE = 100_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: lower-cased (A to Z), split at ASCII white space."""
    parts = encoded(text).lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 100_000):
        part = hashes[start : start + 100_000]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The position of each fingerprint in Gray-code order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def near_links(groups: np.ndarray, prints: np.ndarray, most: int = MOST_BITS) -> tuple[np.ndarray, np.ndarray]:
    """For fingerprints with near ones in their group: (fingerprint, least-placed one it is connected to)."""
    order = np.lexsort((gray_rank(prints), groups))
    groups, prints = groups[order], prints[order]
    # Nodes of a level: bits that are one, and zero, in all fingerprints below; number of the first child and leaf.
    levels = [(prints, ~prints, None, np.arange(len(prints)))]
    group = groups
    while len(group) > 1 and (group[1:] == group[:-1]).any():
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        place = np.arange(len(group)) - np.repeat(starts, np.diff(np.r_[starts, len(group)]))
        first = np.flatnonzero(place % FAN == 0)
        ones, zeros, _, leaf = levels[-1]
        levels.append((np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first), first, leaf[first]))
        group = group[first]
    label = np.arange(len(prints))

    def connect(a: np.ndarray, b: np.ndarray) -> None:
        """Join the trees of each pair; only roots get a new label, so no earlier link is lost."""
        while len(a):
            from_a, from_b = a, b
            a, b = label[a], label[b]
            while (label[a] != a).any() or (label[b] != b).any():
                a, b = label[a], label[b]
            label[from_a], label[from_b] = a, b
            apart = a != b
            a, b = a[apart], b[apart]
            # Of the pairs that give one root a label, the least wins; the others come round again.
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))

    roots = np.arange(len(group))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        ones, zeros, first, leaf = levels[level]
        least = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
        greatest = 64 - np.bitwise_count((ones[a] & ones[b]) | (zeros[a] & zeros[b])).astype(int)
        whole = greatest <= most
        same = a == b
        connect(leaf[a[whole & ~same]], leaf[b[whole & ~same]])
        if level == 0:
            continue
        leaves = np.r_[leaf, len(prints)]
        for n in a[whole & same]:  # all fingerprints below are near each other
            members = np.arange(leaves[n], leaves[n + 1])
            connect(np.full(len(members), members[0]), members)
        a, b = a[(least <= most) & ~whole], b[(least <= most) & ~whole]
        children = np.r_[first, len(levels[level - 1][0])]
        left, right = (children[x + 1] - children[x] for x in (a, b))
        pair = np.repeat(np.arange(len(a)), left * right)
        nth = np.arange(len(pair)) - np.repeat(np.cumsum(left * right) - left * right, left * right)
        i, j = children[a[pair]] + nth // right[pair], children[b[pair]] + nth % right[pair]
        stack.append((level - 1, i[i <= j], j[i <= j]))
    while (label[label] != label).any():
        label = label[label]
    near = np.flatnonzero(label != np.arange(len(label)))
    return prints[near], prints[label[near]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search whole groups at a time; the input is sorted by group."""
    held_groups, held_prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def found(groups: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = near_links(groups, prints)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["src", "dst"])

    for batch in batches:
        groups, prints = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "print"))
        held_groups, held_prints = np.r_[held_groups, groups], np.r_[held_prints, prints.view(np.uint64)]
        whole = int(np.searchsorted(held_groups, held_groups[-1])) if len(held_groups) else 0
        if whole > 50_000:
            yield found(held_groups[:whole], held_prints[:whole])
            held_groups, held_prints = held_groups[whole:], held_prints[whole:]
    if len(held_groups):
        yield found(held_groups, held_prints)


def linked(prints: DataFrame) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints (`print`) within three bits."""
    by_block = prints.select("print", F.posexplode(F.array(*(F.expr(f"shiftrightunsigned(print, {s}) & 65535") for s in (0, 16, 32, 48)))))
    by_block = by_block.select("print", "pos", (F.col("pos") * 65536 + F.col("col")).cast("long").alias("part"))
    large = by_block.groupBy("part").count().filter(F.col("count") > MOST_IN_GROUP).select("part", F.lit(True).alias("large"))
    # The 48 bits outside the block, in four blocks of 12.
    others = F.expr("shiftleft(shiftrightunsigned(print, 16 * pos + 15) >> 1, 16 * pos) | (print & (shiftleft(1L, 16 * pos) - 1))")
    finer = F.array(*(F.xxhash64("part", F.lit(s), F.expr(f"shiftrightunsigned(others, {s}) & 4095")) for s in (0, 12, 24, 36)))
    groups = (
        by_block.join(large, "part", "left")
        .withColumn("others", others)
        .select("print", F.explode(F.when(F.col("large"), finer).otherwise(F.array("part"))).alias("part"))
    )
    return groups.repartition("part").sortWithinPartitions("part").mapInArrow(_links, "src long, dst long")


def group(documents: DataFrame) -> DataFrame:
    """Each document's `fingerprint` (16 hex digits) and `component_id`, the least doc_id of its group."""

    def prepare():
        return lambda texts: [np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)]

    prints = written(add_text_columns(documents, [T.StructField("print", T.LongType())], prepare, keep=["doc_id"]), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    links = written(linked(distinct.select("print")).distinct(), "fingerprint-links")
    labels = connected_components(links).withColumnRenamed("node", "print")
    least = labels.join(distinct, "print").groupBy("component").agg(F.min("first").alias("least"))
    joined = labels.join(least, "component").select("print", "least")
    groups = distinct.join(joined, "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    hexadecimal = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(groups, "print").select("doc_id", hexadecimal.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return group(load_table(spark, tables_dir, "documents"))
