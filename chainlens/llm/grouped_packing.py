"""Sequence packing by linear grouping.

Large pieces are sorted by length and cut into groups of equal cardinality;
within a group every length counts as the group's greatest.  That leaves few
sizes, for which the best mix of sequence patterns is a small linear program,
solved by column generation: a knapsack over the current prices proposes the
next pattern until none improves.  Real pieces then take the places of their
group, and what is left over, with all small pieces, goes where it fits best.

Where "large" begins is tried at several shares of a sequence, and the plan
with the fewest sequences is taken.  A plan needs only the number of pieces per
length; see `placement`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ..session import load_table
from .corpus import written
from .placement import OpenSequences, place
from .tokens import token_pieces, tokenizer_file

SEQUENCE = 2048
GROUPS = 60
LARGE_SHARES = (2, 3, 6)  # a piece is large if over this part of a sequence


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """Sequence patterns (pieces of each size) with the fractional number of times to use each."""
    n = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)  # a column per pattern
    while True:
        use = np.linalg.solve(basis, demand)
        price = np.linalg.solve(basis.T, np.ones(n))
        value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            value[room] = value[room - 1]
            if len(fits):
                worth = value[room - sizes[fits]] + price[fits]
                best = int(worth.argmax())
                if worth[best] > value[room] + 1e-12:
                    value[room], choice[room] = worth[best], fits[best]
        if value[capacity] <= 1 + 1e-7:
            return [(basis[:, j].astype(int), use[j]) for j in range(n)]
        column, room = np.zeros(n), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= sizes[choice[room]]
        rate = np.linalg.solve(basis, column)
        ratio = np.where(rate > 1e-9, use / np.where(rate > 1e-9, rate, 1), np.inf)
        basis[:, int(ratio.argmin())] = column


def plan(lengths: dict[int, int], capacity: int) -> OpenSequences:
    """Plan all pieces, given as number per length, in as few sequences as the tried shares allow."""
    least = -(-sum(x * n for x, n in lengths.items()) // capacity)
    best = None
    for share in LARGE_SHARES:
        bins = group_and_fill(lengths, capacity, capacity // share)
        best = bins if best is None or bins.sequences < best.sequences else best
        if best.sequences == least:
            break
    return best


def group_and_fill(lengths: dict[int, int], capacity: int, small: int) -> OpenSequences:
    """One plan in which pieces longer than `small` are grouped."""
    bins = OpenSequences(capacity)
    left = dict(lengths)
    large = [(x, left[x]) for x in sorted(left, reverse=True) if capacity > x > small]
    total = sum(n for _, n in large)
    groups: list[list[list[int]]] = []  # per group: [length, number] from long to short
    share = max(1, -(-total // GROUPS))
    room = 0  # left in the last group
    for length, number in large:
        while number:
            if not room:
                groups.append([])
                room = share
            part = min(room, number)
            groups[-1].append([length, part])
            room, number = room - part, number - part
    merged: dict[int, list[list[int]]] = {}
    for g in groups:
        merged.setdefault(g[0][0], []).extend(g)
    if merged:
        sizes = np.array(list(merged))
        demand = np.array([sum(n for _, n in g) for g in merged.values()], float)
        for pattern, use in patterns(sizes, demand, capacity):
            _fill(bins, pattern, int(use + 1e-9), list(merged.values()), left)
    for length in sorted(left, reverse=True):
        if left[length]:
            bins.best_fit(length, left[length])
    return bins


def _fill(bins: OpenSequences, pattern: np.ndarray, times: int, groups: list[list[list[int]]], left: dict[int, int]) -> None:
    """Use a pattern so many times, with the real pieces of each group in its places."""
    runs = [(bins.open(times), times, 0)] if times else []  # first sequence, number, used
    for group, places in zip(groups, pattern):
        for _ in range(int(places)):
            after = []
            for first, number, used in runs:
                while number:
                    while group and not group[0][1]:
                        group.pop(0)
                    if not group:  # rounding may leave a place empty
                        after.append((first, number, used))
                        break
                    length, part = group[0][0], min(group[0][1], number)
                    bins.put(length, first, part, used)
                    group[0][1] -= part
                    left[length] -= part
                    after.append((first, part, used + length))
                    first, number = first + part, number - part
            runs = after
    for first, number, used in runs:
        bins.offer(bins.capacity - used, first, number)


def pack(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE) -> DataFrame:
    """Cut documents into token pieces and place each in a sequence.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  An empty table gives no rows.
    """
    pieces = written(token_pieces(documents, vocabulary, capacity), "token-pieces")
    return place(pieces, capacity, plan)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack(load_table(spark, tables_dir, "documents"), tokenizer_file())
