"""Upserts into a keyed table, expressed as transformations from the existing table to the updated one.

A put is a row with a key and some cells. Null means that the cell is not supplied, so a put never deletes
a cell; `''` is treated as a regular value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import any_present
from linebook.model import KEY, merge_schemas
from linebook.operators.scans import cell_columns

_IS_NEW = "_is_new"


def latest_cells(puts: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Aggregate puts to one row per key, taking each column's non-null value with the highest `seq_col`.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    columns = [column for column in cell_columns(puts) if column != seq_col]
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col(seq_col))).alias(name)
        for name in columns
    ]
    return puts.filter(any_present(columns)).groupBy(KEY).agg(*latest_values)


def apply_puts(
    base: DataFrame | None,
    changes: DataFrame,
    key: Sequence[str] = (KEY,),
    keep_empty_puts: bool = False,
) -> DataFrame:
    """Upsert one put per key into `base`, which may be None. New keys add rows and new columns extend the schema.

    A put with no cells adds no row unless `keep_empty_puts` is set. A column type that differs from the table's is
    rejected. Both sides are range-partitioned in one shuffle, so writing in key order needs no further shuffle.
    """
    puts = (
        changes
        if keep_empty_puts
        else changes.filter(any_present(map(_cell, changes.drop(*key).columns)))
    )
    if base is None:
        return puts
    columns = merge_schemas(base.schema, changes.schema).names
    existing_df = base.withColumn(_IS_NEW, F.lit(False))
    incoming_df = puts.withColumn(_IS_NEW, F.lit(True))
    cells = {name: _cell(name) for name in columns if name not in key}
    latest_values = [
        F.max_by(cell, F.when(cell.isNotNull(), F.col(_IS_NEW))).alias(name)
        for name, cell in cells.items()
    ]
    combined_df = existing_df.unionByName(
        incoming_df, allowMissingColumns=True
    ).repartitionByRange(*key)
    return combined_df.groupBy(*key).agg(*latest_values).select(*map(_cell, columns))


def upsert(base: DataFrame, puts: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Apply the puts to `base` in ascending `seq_col` order. The operation is idempotent."""
    return apply_puts(base, latest_cells(puts, seq_col))


def build_copy_puts(
    source: DataFrame, columns: Sequence[str], keep_absent: bool = False
) -> DataFrame:
    """Build the puts that copy the given columns of `source`.

    A null cell is copied as an empty value, so it clears the target's cell. With `keep_absent` it stays
    null instead, and the target keeps its existing value.
    """
    if keep_absent:
        return source.filter(any_present(columns)).select(KEY, *columns)
    types = dict(source.dtypes)
    return source.select(
        KEY,
        *(
            F.coalesce(name, F.lit("").try_cast(types[name])).alias(name)
            for name in columns
        ),
    )


def _cell(name: str) -> Column:
    """Reference a column by its exact name, quoted because it may contain dots."""
    return F.col(f"`{name.replace('`', '``')}`")
