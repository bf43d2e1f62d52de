"""riskstream: transaction-risk and event-stream analytics on Apache Spark.

Subpackages:

- ``sources``: readers and writers for tables, CSV, message topics, text and databases.
- ``functions``: column expressions (JSON typing, reply parsing, prompt text, validity rules).
- ``operators``: DataFrame-to-DataFrame transforms (case queries, keyed writes, text jobs,
  documents, table edits, the fraud model).
- ``streaming``: Structured Streaming jobs built from the same transforms.
- ``plans``: ready-made jobs that read a folder of Parquet tables and return a result.
"""

__version__ = "0.1.0"
