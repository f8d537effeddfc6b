"""verdictflow: keyed, deadline-driven decisions over event tables, on Spark.

The library decides content verification, user registration and content
moderation cases from append-only event tables (requests, peer verdicts,
human task completions, reports, objections, signature writes and
revocations), keeps the signature registry, and decodes, routes and writes
notification messages.  Every operator is a function from DataFrames to a
DataFrame built from Spark SQL expressions, so Catalyst plans the joins,
aggregations and windows and the work scales with the cluster.

Layout:
    functions/  column expressions: JSON coercion, ids, hashes, ordering
    sources/    table readers, topic readers and sinks
    operators/  the per-flow DataFrame operators
    plans/      jobs that read a table folder and run a whole flow
    streaming/  Structured Streaming versions of the stateful flows
"""

__version__ = "0.1.0"
