"""Ordered lists for each key, built so that no task has to sort or deduplicate all rows of a hot key.

A key's rows are first collected in parallel into *chunks* of bounded size, each a contiguous range of the sort order
identified by the `piece` column. Only the finished chunks are shuffled to one task and concatenated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.model import KEY
from linebook.operators.sampling import min_task_rows

# The span of a chunk, as a multiple of the minimum number of rows per task.
_CHUNK_SPAN = 20


def with_chunk_id(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Add the chunk ID `piece` by bucketing the write order, which bounds the distinct rows per chunk."""
    return df.withColumn(
        "piece",
        F.expr(f"`{seq_col}` div {_CHUNK_SPAN * min_task_rows(df.sparkSession)}"),
    )


def collect_chunks(
    df: DataFrame,
    order_col: str,
    item: Column,
    group: Sequence[str] = (KEY,),
    ascending: bool = True,
) -> DataFrame:
    """Collect `items` per group and chunk, sorted by `order_col`. Duplicates are dropped before the shuffle."""
    entries = F.sort_array(
        F.collect_set(F.struct(order_col, item.alias("item"))), ascending
    )
    return df.groupBy(*group, "piece").agg(entries["item"].alias("items"))


def join_pieces(
    pieces: DataFrame, ascending: bool = True, in_key_ranges: bool = True
) -> DataFrame:
    """Merge chunks into one row per `rowkey`, concatenating array and binary columns and summing numeric ones.

    Chunks are range-partitioned by key, so writing the result to a table needs no further shuffle. Spark computes
    them a second time to sample the boundaries; disable `in_key_ranges` if the result is shuffled again anyway.
    """

    def merge_column(column: str, dtype: str) -> Column:
        ordered_values = F.sort_array(
            F.collect_list(F.struct("piece", column)), ascending
        )[column]
        if dtype == "binary":
            return concat_binary(ordered_values)
        return F.flatten(ordered_values) if dtype.startswith("array") else F.sum(column)

    value_fields = pieces.drop(KEY, "piece").dtypes
    partitioned = (
        pieces.repartitionByRange(KEY) if in_key_ranges else pieces.repartition(KEY)
    )
    return partitioned.groupBy(KEY).agg(
        *(merge_column(*field).alias(field[0]) for field in value_fields)
    )


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values. Spark joins strings byte for byte, without validating them."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")
