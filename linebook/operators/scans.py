"""Reads of a keyed table: by key, by range, by prefix and by cell value.

Every predicate is a simple comparison on a stored column, so it is pushed down to the Parquet scan, which
skips the files and row groups that cannot match.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import any_present
from linebook.model import KEY, TableSpec
from linebook.operators.ordering import number_rows
from linebook.operators.skew import salted_join

# A row key, given as a string or a constant expression.
Key = str | Column


def cell_columns(rows: DataFrame) -> list[str]:
    """Return the names of all non-key columns."""
    return [column for column in rows.columns if column != KEY]


def select_columns(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Select the key and `columns`, dropping rows where all `columns` are null. If None, return `rows` unchanged."""
    if columns is None:
        return rows
    return rows.filter(any_present(columns)).select(KEY, *columns)


def select_family(rows: DataFrame, spec: TableSpec, family: str) -> DataFrame:
    """Apply `select_columns` to one column family, or filter to its cells if the table has dynamic qualifiers."""
    columns = spec.family(family)
    return (
        rows.filter(F.col("family") == family)
        if spec.free_qualifiers
        else select_columns(rows, columns)
    )


def get_row(
    rows: DataFrame, key: Key, columns: Sequence[str] | None = None
) -> DataFrame:
    """Look up a row by its exact key, returning an empty DataFrame if there is no match."""
    return select_columns(rows.filter(F.col(KEY) == key), columns)


def get_rows(
    rows: DataFrame, requests: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Join each request to its row's cells on `rowkey`. Unmatched requests are dropped."""
    lookup_df = select_columns(rows, columns)
    valid_requests = requests.filter(F.col(KEY).isNotNull())
    joined_df = salted_join(
        valid_requests, lookup_df, on=[KEY], spread_by=requests.columns
    )
    return joined_df.select(*requests.columns, *cell_columns(lookup_df))


def scan_range(
    rows: DataFrame, start: Key | None = None, stop: Key | None = None
) -> DataFrame:
    """Return the rows with `start <= rowkey < stop`. Omitting a bound leaves that side unbounded."""
    if start is not None:
        rows = rows.filter(F.col(KEY) >= start)
    if stop is not None:
        rows = rows.filter(F.col(KEY) < stop)
    return rows


def has_prefix(prefix: str) -> Column:
    """Check whether the key starts with the literal `prefix`."""
    return F.col(KEY).startswith(prefix)


def has_value(column: str, value: str, keep_missing: bool = True) -> Column:
    """Check whether a cell equals `value`. Null cells also match unless `keep_missing` is False."""
    is_equal = F.col(column) == value
    return is_equal | F.col(column).isNull() if keep_missing else is_equal


def filter_prefix(rows: DataFrame, prefix: str) -> DataFrame:
    """Return the rows that satisfy `has_prefix`."""
    return rows.filter(has_prefix(prefix))


def filter_value(
    rows: DataFrame, column: str, value: str, keep_missing: bool = True
) -> DataFrame:
    """Return the rows that satisfy `has_value`."""
    return rows.filter(has_value(column, value, keep_missing))


def scan_filtered(
    rows: DataFrame,
    start: Key | None = None,
    stop: Key | None = None,
    predicates: Iterable[Column] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Scan a key range, apply all predicates and select the given columns."""
    rows = scan_range(rows, start, stop)
    for predicate in predicates:
        rows = rows.filter(predicate)
    return select_columns(rows, columns)


def order_by_key(rows: DataFrame) -> DataFrame:
    """Return the rows in ascending key order, with a zero-based `position`."""
    return number_rows(rows, order=[KEY])
