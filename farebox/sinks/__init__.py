"""Writers: files, keyed report tables, databases and topics."""

from farebox.sinks.files import (
    compact_folder_files,
    write_delimited,
    write_json_array,
    write_parquet,
    write_partitioned,
    write_text,
)
from farebox.sinks.report_table import ReportTable, read_report_table, upsert_jdbc, upsert_parquet, write_jdbc
from farebox.sinks.topics import publish_json, publish_keyed_text, publish_messages

__all__ = [
    "ReportTable",
    "compact_folder_files",
    "publish_json",
    "publish_keyed_text",
    "publish_messages",
    "read_report_table",
    "upsert_jdbc",
    "upsert_parquet",
    "write_delimited",
    "write_jdbc",
    "write_json_array",
    "write_parquet",
    "write_partitioned",
    "write_text",
]
