"""Predicates and conversions for string cells."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from linebook.functions import ColumnOrName, as_column


def is_non_empty(cell: ColumnOrName) -> Column:
    """Check whether a cell is neither null nor empty. Never returns null."""
    cell = as_column(cell)
    return cell.isNotNull() & (cell != "")


def any_present(cells: Iterable[ColumnOrName]) -> Column:
    """Check whether any cell is non-null. Empty strings count as present."""
    return reduce(
        operator.or_, (as_column(cell).isNotNull() for cell in cells), F.lit(False)
    )


def all_present(cells: Iterable[ColumnOrName]) -> Column:
    """Check whether all cells are non-null."""
    return reduce(
        operator.and_, (as_column(cell).isNotNull() for cell in cells), F.lit(True)
    )


def parse_unsigned_int(cell: ColumnOrName, max_digits: int = 9) -> Column:
    """Parse 1 to `max_digits` ASCII digits as a long. Values with signs, spaces or decimals become null."""
    cell = as_column(cell)
    return F.when(cell.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), cell.try_cast("long"))


def byte_size(cell: ColumnOrName) -> Column:
    """Return the size of a cell in bytes, using UTF-8 for strings."""
    return F.octet_length(cell).cast("long")


def printed(cell: ColumnOrName) -> Column:
    """Format a cell for text export, rendering nulls as the string `null`."""
    return F.coalesce(cell, F.lit("null"))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
