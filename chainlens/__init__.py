"""chainlens: Spark jobs for crypto-market and on-chain monitoring data.

The package turns landed API responses, explorer pages, feed frames and
producer logs into typed tables, 24-hour change indicators, data-quality
reports and dashboard series.  Everything is expressed with the DataFrame
API so that Catalyst plans it and the work spreads over the cluster.

Layout:
  sources/    decoders for each landed table and the price topic
  functions/  column expressions (indicators, JSON type checks, text rules)
  operators/  reusable DataFrame operators (as-of joins, ordered sequences,
              latest-by, connected components, top-k)
  plans/      the named queries, one function (spark, tables_dir) each
  streaming/  Structured Streaming jobs with checkpointed, idempotent sinks
"""

__version__ = "0.1.0"
