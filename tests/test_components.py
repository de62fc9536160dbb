"""Connected components equal a union-find over the same edges."""

import random

from chainlens.operators.components import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: min(members) for members in comps.values() for x in members}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"addr{i:04d}" for i in range(300)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(220)]
    # a long chain and a hub, the two shapes that need most rounds and most fan-in
    edges += [(f"chain{i:03d}", f"chain{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"spoke{i:03d}") for i in range(80)]
    edges += [("lonely", "lonely")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == union_find(edges)
