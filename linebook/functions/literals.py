"""Helpers for embedding lists of values as literals in a query plan."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build an array literal of strings, integers or structs of those types (passed as dicts).

    Uses a single JVM call, whereas `lit` makes one per element. Spark constant-folds the result during planning.
    """
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def is_among(column: str, values: Iterable[int]) -> Column:
    """Build an `isin` predicate for a long list of integers in one JVM call. Parquet pushdown still applies."""
    in_list = ", ".join(str(int(value)) for value in values)
    return F.expr(f"`{column}` IN ({in_list})") if in_list else F.lit(False)
