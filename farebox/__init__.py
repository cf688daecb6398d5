"""farebox: trip, ledger, catalogue and topic analytics as Spark DataFrame jobs.

Subpackages:
  sources    readers for Parquet, CSV, JSON documents, LIBSVM, external tables and topics
  sinks      writers for files, keyed report tables, databases and topics
  functions  column expressions: strict time parsing, message decoding, bands
  operators  reusable DataFrame -> DataFrame building blocks (joins, aggregates, windows)
  plans      the batch jobs, one function per report
  streaming  Structured Streaming jobs over topics
  ml         flower-species classifier: training, saving, scoring
"""

__version__ = "0.1.0"
