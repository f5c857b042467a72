"""Keyed tables, call histories and related batch jobs on PySpark.

Commonly used operators and jobs are re-exported here. The rest are in the subpackages.
"""

from linebook.model import TableSpec
from linebook.operators.bundles import (
    inspect_bundles,
    merge_bundles,
    pack_days,
    unpack_days,
    validate_bundles,
)
from linebook.operators.edits import edit_bundles
from linebook.operators.lines import LineFormat, filter_arity
from linebook.operators.packed import decode_bundles, encode_bundles
from linebook.operators.puts import latest_cells, upsert
from linebook.operators.scans import (
    filter_prefix,
    filter_value,
    get_row,
    get_rows,
    has_prefix,
    has_value,
    order_by_key,
    scan_filtered,
    scan_range,
    select_columns,
    select_family,
)
from linebook.operators.series import load_series, scan_time_range, with_series_key
from linebook.sources.catalog import (
    create_table,
    drop_table,
    get_from_table,
    scan_table,
)
from linebook.sources.generator import generate_calls, generate_subscribers
from linebook.sources.jdbc import Database
from linebook.sources.table import StoredTable, read_table

__version__ = "0.2.0"

__all__ = [
    "Database",
    "LineFormat",
    "StoredTable",
    "TableSpec",
    "create_table",
    "decode_bundles",
    "drop_table",
    "edit_bundles",
    "encode_bundles",
    "filter_arity",
    "filter_prefix",
    "filter_value",
    "generate_calls",
    "generate_subscribers",
    "get_from_table",
    "get_row",
    "get_rows",
    "has_prefix",
    "has_value",
    "inspect_bundles",
    "latest_cells",
    "load_series",
    "merge_bundles",
    "order_by_key",
    "pack_days",
    "read_table",
    "scan_filtered",
    "scan_range",
    "scan_table",
    "scan_time_range",
    "select_columns",
    "select_family",
    "unpack_days",
    "upsert",
    "validate_bundles",
    "with_series_key",
]
