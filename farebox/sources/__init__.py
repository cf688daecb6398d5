"""Readers: Parquet, CSV, JSON documents, LIBSVM, external tables and topics."""

from farebox.sources.tables import (
    conform_schema,
    external_delimited_table,
    external_parquet_table,
    read_table,
    scan_csv_inferred,
    scan_csv_typed,
    scan_json_documents,
    scan_libsvm,
    scan_parquet,
)
from farebox.sources.topics import read_topic, stream_topic

__all__ = [
    "conform_schema",
    "external_delimited_table",
    "external_parquet_table",
    "read_table",
    "read_topic",
    "scan_csv_inferred",
    "scan_csv_typed",
    "scan_json_documents",
    "scan_libsvm",
    "scan_parquet",
    "stream_topic",
]
