"""Named queries.  Each takes (spark, tables_dir) and returns a DataFrame.

Every query reads the landed tables from `tables_dir` and computes over the
whole of them.  The DataFrame-level building blocks they use are public too,
so a pipeline can feed its own inputs (streams, other folders) to the same
logic.
"""
