"""Sources and sinks: declared schemas, raw readers, ingestion and table publishing."""

from parcelscope.sources.readers import Sources, read_csv_table, scan_table, with_parsed_times
from parcelscope.sources.schemas import KEY_COLUMNS, SCHEMAS, TABLES, TIME_COLUMNS
from parcelscope.sources.tables import TableStore, checkpoint_dir, publish_concurrently, table_root

__all__ = [
    "KEY_COLUMNS",
    "SCHEMAS",
    "Sources",
    "TABLES",
    "TIME_COLUMNS",
    "TableStore",
    "checkpoint_dir",
    "publish_concurrently",
    "read_csv_table",
    "scan_table",
    "table_root",
    "with_parsed_times",
]
