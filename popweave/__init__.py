"""popweave: locality population ingest and ranking jobs on Apache Spark.

Landed comma-delimited lines are parsed into typed records under three
policies (strict, lenient, gated), audited, and ranked into reports: the rows
above a threshold, each state's top distinct values (ties kept) and each
state's top N rows (ties cut), written as CSV or text. Every job is a
composition of DataFrame operations; see ``popweave.plans`` for the jobs,
``popweave.operators`` for the building blocks and ``popweave.streaming`` for
the continuous versions.
"""
