"""Prefix trie of conversations, found by digests of fixed-length blocks of turns.

Conversations that begin alike share nodes of a trie; training and serving code
uses it to compute every shared beginning once.  The trie is never built in one
place:

- Conversations with the same turns become one class with its number of members.
- The turns of a class are cut into blocks of `BLOCK`, and each block gets a digest
  of everything up to its end.  Classes are grouped by these digests first.
- Where all members of a block's beginning also share its end, nothing branches or
  ends inside, so its turns belong to the same members.  Only in the other blocks are
  the single turns digested and grouped.

The least conversation among a node's members owns it, so (owner, depth) names a
node, and what a class adds to the totals of the nodes on its path follows from the
owners along that path.  Sums are combined before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .corpus import written

BLOCK = 4  # turns
SIGN = 32  # characters of a digest
TOGETHER = 50_000  # ids that are passed on as one row
COMMON = 1000  # digests with a thousandth of all rows or more are looked up by broadcast; there are at most this many


def sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row a conversation: its turns' digests in order, joined, their digest, and the code points of each text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    sign = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select("conv_id", F.struct("turn", sign.alias("sign"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    signs = F.array_join("turns.sign", "")
    return ordered.select(F.col("conv_id").cast("long"), F.md5(signs).alias("key"), signs.alias("signs"), F.col("turns.chars").alias("chars"))


def _pack_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of equal conversations that follow each other; the input is sorted by key and id."""
    names, kinds = ["key", "first", "n", "ids", "signs", "chars"], (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()))
    ids: list[int] = []
    same: tuple | None = None
    for batch in batches:
        made = []
        for conv, key, signs, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "signs", "chars"))):
            if same and (key != same[0] or len(ids) == TOGETHER):
                made.append((same[0], ids[0], len(ids), ",".join(map(str, ids)), *same[1:]))
                ids = []
            same = key, signs, chars
            ids.append(conv)
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names)
    if same:
        last = same[0], ids[0], len(ids), ",".join(map(str, ids)), *same[1:]
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(last, kinds)], names)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of every class, behind an empty one for the root; the input is sorted by key and first id."""
    names = ["conv", "n", "ends_sha256", "block", "before", "key", "signs", "chars"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.int32()))
    same: list | None = None  # key, least id, members, signs and code points of the class being read
    ends = hashlib.sha256()

    def blocks() -> list[tuple]:
        _, conv, n, signs, chars = same
        made, before, key = [], "", ""
        for block in range(-(-len(chars) // BLOCK) + 1):
            a, b = max(block - 1, 0) * BLOCK, block * BLOCK
            before, key = key, hashlib.md5((key + signs[a * SIGN : b * SIGN]).encode()).hexdigest()
            made.append((conv, n, ends.hexdigest(), block, before, key, signs[a * SIGN : b * SIGN], chars[a:b]))
        return made

    for batch in batches:
        made = []
        for key, first, n, ids, signs, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if same and same[0] == key:
                same[2] += n
                ends.update(b"," + ids.encode())
            else:
                made += blocks() if same else []
                same, ends = [key, first, n, signs, chars], hashlib.sha256(ids.encode())
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names)
    if same:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*blocks()), kinds)], names)


def class_blocks(found: DataFrame) -> DataFrame:
    """Classes of equal conversations, one row a block.

    A class of any size is spread over tasks first, in order of id, and then only
    its packed ids pass through one task, because SHA-256 has to read them in order.
    """
    packed = (
        found.repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
        .mapInArrow(_pack_ids, "key string, first long, n long, ids string, signs string, chars array<int>")
    )
    return (
        packed.repartition("key")
        .sortWithinPartitions("key", "first")
        .mapInArrow(_cut_blocks, "conv long, n long, ends_sha256 string, block long, before string, key string, signs string, chars array<int>")
    )


def with_members(rows: DataFrame) -> DataFrame:
    """Add to each row the members and the least conversation of all rows with its key.

    `rows` has to be a written table.  Keys that a large share of the rows have in
    common, such as that of a usual first turn, are joined by broadcast, the others
    by shuffle.
    """
    members = rows.groupBy("key").agg(F.sum("n").alias("members"), F.min("conv").alias("owner"), F.count("*").alias("rows"))
    facts = written(members, "trie-members")
    common = F.col("rows") * COMMON >= rows.count()
    looked_up = rows.join(F.broadcast(facts.filter(common).drop("rows")), "key", "left")
    rest = looked_up.filter("owner is null").drop("members", "owner").join(facts.filter(~common).drop("rows"), "key")
    return looked_up.filter("owner is not null").unionByName(rest)


def paths(blocks: DataFrame) -> DataFrame:
    """Every class with every node on its path: depth, code points of the last text, members and owner."""
    along = Window.partitionBy("conv").orderBy("block")
    grouped = with_members(blocks).withColumn("same", F.coalesce(F.col("members") == F.lag("members").over(along), F.lit(True)))
    turn = F.posexplode_outer("chars").alias("at", "chars")
    kept = ("conv", "n", "ends_sha256", "members", "owner")
    depth = F.when(F.col("block") == 0, 0).otherwise((F.col("block") - 1) * BLOCK + F.col("at") + 1).alias("depth")
    single = written(grouped.select(*kept, "block", "before", "signs", "same", turn).select("*", depth), "trie-turns")
    whole = single.filter("same").select(*kept, "depth", "chars")
    key = F.md5(F.concat("before", F.substring("signs", F.lit(1), ((F.col("at") + 1) * SIGN).cast("int")))).alias("key")
    branching = written(single.filter("not same").select("conv", "n", "ends_sha256", "depth", "chars", key), "trie-branches")
    return whole.unionByName(with_members(branching).drop("key"))


def _sum(value: Column, name: str) -> Column:
    return F.sum(value.cast("long")).alias(name)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations.

    `turns` has conv_id (integer), turn, role and text; turns are read in order of
    `turn`, missing ones first and equal ones in a fixed order.  A missing role or
    text is empty.  Rows without conv_id are left out, and further columns are not
    read.  `conversations` may list ids that count even if they have no turns.

    Returns a row for each distinct beginning, from the root at depth 0, which has no
    text: conv_id (least member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (nodes without children below, itself included), saved_tokens (code points
    spared below, itself included, when each node is read once instead of once a
    member) and ends_sha256 (of the ids, joined by commas, that end here).  Without any
    conversation there is no row.
    """
    blocks = written(class_blocks(written(sequences(turns, conversations), "trie-sequences")), "trie-blocks")
    path = Window.partitionBy("conv").orderBy("depth")
    below = path.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    own, last = F.col("owner") == F.col("conv"), F.lead("depth").over(path).isNull()
    chars = F.coalesce("chars", F.lit(0)).cast("long")
    added = paths(blocks).select(
        "owner",
        "depth",
        "n",
        F.when(own, F.lag("owner").over(path)).alias("parent"),
        F.coalesce(F.lead(own).over(path), F.lit(False)).cast("int").alias("child"),
        (F.last(F.col("members") == F.col("n")).over(below)).cast("int").alias("leaf"),
        (F.col("n") * F.sum(chars).over(below) - F.sum(F.when(own, chars).otherwise(0)).over(below)).alias("saved"),
        F.when(last, F.col("ends_sha256")).alias("ends"),
    )
    return added.groupBy(F.col("owner").alias("conv_id"), F.col("depth").cast("long")).agg(
        F.max("parent").alias("parent_conv_id"),
        _sum(F.col("n"), "n_convs"),
        _sum(F.col("child"), "n_children"),
        _sum(F.col("leaf"), "n_leaves"),
        _sum(F.col("saved"), "saved_tokens"),
        F.coalesce(F.max("ends"), F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
