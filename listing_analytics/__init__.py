"""Batch and streaming analytics for short-term rental listing exports, on Spark.

Subpackages:

* ``functions``: column expressions (tokenizers, price/coordinate/date parsing).
* ``sources``: readers for the listing tables, TSV lines and CSV files; sinks.
* ``operators``: DataFrame-to-DataFrame building blocks (counts, rankings,
  snapshot state, clustering, estimates).
* ``plans``: end-to-end jobs that publish tables and files.
* ``streaming``: Structured Streaming versions of the running summaries.
* ``jobs``: one function per job, taking a session and a tables folder.
"""
