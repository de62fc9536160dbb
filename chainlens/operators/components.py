"""Connected components of an undirected graph given as an edge list.

Min-label propagation with pointer jumping: every node starts labelled with
itself; each round a node takes the least label among itself and its
neighbours, then jumps to its label's label.  Labels only decrease and stay
inside the component, so at the fixed point every node carries the least
node id of its component.  The number of rounds grows with the logarithm of
the component diameter in practice.  Each round is a pair of joins and
aggregations; lineage is cut with `checkpoint()` into the session's
checkpoint folder so a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

import itertools
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return (node, component) where component is the least node of its component.

    Self-loops (src == dst) add isolated nodes.  Node ids must be orderable
    (strings compare in byte order).
    """
    spark = edges.sparkSession
    shared_root(spark)  # makes sure a checkpoint folder exists
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a is not null and b is not null")
    # The edge list is read by every round; it is kept cached, and each
    # round's labels are checkpointed so the plans stay one round deep.
    und = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    labels = und.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("lab")).withColumnRenamed("a", "node")
    labels = labels.checkpoint()
    try:
        for rounds in itertools.count(1):  # labels only decrease, so this ends
            # 1. take the least label among neighbours
            nb = und.join(labels.withColumnRenamed("node", "b"), on="b").groupBy("a").agg(F.min("lab").alias("nlab"))
            step = labels.join(nb.withColumnRenamed("a", "node"), on="node", how="left").select(
                "node", F.col("lab").alias("old"), F.least("lab", F.coalesce("nlab", "lab")).alias("lab")
            )
            # 2. pointer jumping: a node adopts the label of its label
            jump = step.join(
                step.select(F.col("node").alias("lab"), F.col("lab").alias("lab2")), on="lab", how="left"
            ).select("node", "old", F.least("lab", F.coalesce("lab2", "lab")).alias("lab"))
            jump = jump.checkpoint()
            labels = jump.select("node", "lab")
            if jump.filter("lab <> old").limit(1).count() == 0:
                log.info("connected components converged after %d rounds", rounds)
                break
    finally:
        und.unpersist()
    return labels.select(F.col("node"), F.col("lab").alias("component"))
