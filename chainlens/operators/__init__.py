"""Reusable DataFrame operators.

Each operator is a composition of built-in Spark operations designed to stay
balanced when one key holds a large share of the rows: ordered work runs in
(key, time bucket) partitions, and state that crosses bucket borders is
carried through small per-bucket summaries.
"""
