"""Row numbers, running sums and previous values over groups of any size.

A plain window sends each group to one task, and a whole table to one task when there are no groups. Here
the rows are split into range partitions of about equal size, regardless of where groups end. The window
runs within each partition, and a group that spans a boundary carries over one value from the previous
partition. The boundaries (`cuts`) are literals in the query plan, so a retried task gets the same rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from linebook.functions import ColumnOrName
from linebook.functions.literals import array_literal, is_among
from linebook.operators.sampling import sample_keys

_SLICE = "_slice"
_GROUP_HASH = "_group_hash"


def with_range_index(
    df: DataFrame, name: str, key: Column, bounds: list, key_type: DataType
) -> DataFrame:
    """Add each row's range index: the number of ascending `bounds` that are less than or equal to `key`.

    This is a binary search with one projection per level, which Spark compiles with the rest of the stage.
    """
    df = df.withColumn(name, F.lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        midpoints = array_literal(bounds[2**level - 1 :: 2 ** (level + 1)], key_type)
        upper_half = F.when(F.get(midpoints, name) <= key, 1).otherwise(0)
        df = df.withColumn(name, F.col(name) * 2 + upper_half)
    return df


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending order within groups. Create with `order_rows` and finish with `to_frame`.

    Chained operations share one shuffle. Each operation first scans the groups that span a boundary,
    so the input must be deterministic. Values must be small: strings, integers or
    structs of them.
    """

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    cuts: list[dict]
    shuffled: bool = False

    def with_running_sum(self, name: str, value: Column) -> "OrderedRows":
        """Add the sum of a non-null integer over the group's rows up to and including each row."""
        carry = self._carried(F.sum(value), lambda acc, x: (acc or 0) + (x or 0))
        local_sum = F.sum(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._with(name, local_sum + F.coalesce(carry, F.lit(0)))

    def with_previous(self, name: str, value: Column) -> "OrderedRows":
        """Add the last non-null value among the group's preceding rows."""
        last_in_partition = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        carry = self._carried(last_in_partition, lambda acc, x: acc if x is None else x)
        preceding_window = self._window().rowsBetween(Window.unboundedPreceding, -1)
        return self._with(
            name,
            F.coalesce(F.last(value, ignorenulls=True).over(preceding_window), carry),
        )

    def to_frame(self) -> DataFrame:
        """Return the rows with the added columns. After any operation they are sorted within and across partitions."""
        return self.rows.drop(_SLICE)

    def _window(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.group).orderBy(*self.order)

    def _with(self, name: str, value: Column) -> "OrderedRows":
        df = (
            self.rows
            if self.shuffled
            else self.rows.repartitionById(max(2, len(self.cuts) + 1), _SLICE)
        )
        return replace(self, rows=df.withColumn(name, value), shuffled=True)

    def _carried(self, agg_expr: Column, combine: Callable) -> Column:
        """Return the aggregate that a row's group carries over from earlier partitions.

        Only groups that span a boundary carry a value, so at most two partial aggregates per boundary are collected.
        """
        if not self.cuts:
            return F.lit(None)
        spanning_rows = self.rows.withColumn(_GROUP_HASH, _hash_group(self.group))
        spanning_rows = spanning_rows.filter(
            is_among(_GROUP_HASH, {bound[_GROUP_HASH] for bound in self.cuts})
        )
        partials = spanning_rows.groupBy(_SLICE, *self.group).agg(
            agg_expr.alias("summary")
        )
        by_partition = {
            row[:-1]: row.asDict(recursive=True)["summary"]
            for row in partials.collect()
        }

        by_group, carries = {}, []
        for index, bound in enumerate(self.cuts):
            group_key = tuple(bound[column] for column in self.group)
            by_group[group_key] = combine(
                by_group.get(group_key), by_partition.get((index, *group_key))
            )
            carries.append(by_group[group_key])

        bound_index = F.col(_SLICE) - 1
        same_group = F.lit(True)
        for column in self.group:
            bound_groups = array_literal(
                (bound[column] for bound in self.cuts),
                self.rows.schema[column].dataType,
            )
            same_group &= F.get(bound_groups, bound_index).eqNullSafe(F.col(column))
        return F.when(
            same_group,
            F.get(
                array_literal(carries, partials.schema["summary"].dataType), bound_index
            ),
        )


def order_rows(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    like: DataFrame | None = None,
) -> OrderedRows:
    """Order `df` by string or integer columns, which should have no ties within a group.

    Partition boundaries come from a sample. If `df` is expensive to compute, pass a cheaper DataFrame with a
    similar distribution as `like`.
    """
    keys = (df if like is None else like).select(*group, *order)
    sample = sample_keys(keys.withColumn(_GROUP_HASH, _hash_group(group)))
    sorted_keys = sorted(
        sample.keys, key=lambda key: [(part is not None, part) for part in key]
    )
    bounds = [
        sorted_keys[len(sorted_keys) * task // sample.tasks].asDict()
        for task in range(1, sample.tasks)
    ]
    # Invalid UTF-8 reaches Python as replacement characters, so such a boundary would no longer match its group hash.
    bounds = [
        bound
        for bound in bounds
        if not any("\ufffd" in str(bound[column]) for column in group)
    ]
    # With no boundaries, a sentinel below every key gives small inputs the same plan shape as large ones.
    indexed = with_range_index(
        df, _SLICE, F.struct(*group, *order), bounds or [{}], keys.schema
    )
    return OrderedRows(indexed, group, order, bounds)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    name: str = "position",
    first: int = 0,
) -> DataFrame:
    """Prepend a column of consecutive row numbers within each group, starting at `first`."""
    numbered = order_rows(df, order, group).with_running_sum(name, F.lit(1)).to_frame()
    return numbered.select((F.col(name) + (first - 1)).alias(name), *df.columns)


def number_rows_with_boundaries(
    df: DataFrame, key: str, bounds: list[str]
) -> DataFrame:
    """Like `number_rows`, for a unique string `key` with known range boundaries, so the input is read only once.

    One aggregation passes the rows through and counts them per partition. Each count is then replicated to all later
    partitions, where it sorts ahead of the rows and offsets their row numbers.
    """
    wrapped = df.select(F.struct("*").alias("row"))
    indexed = with_range_index(wrapped, _SLICE, F.col("row")[key], bounds, StringType())
    rows_and_counts = indexed.groupingSets(
        [[_SLICE, "row"], [_SLICE]], _SLICE, "row"
    ).count()
    partition_id = F.col(_SLICE)
    is_count = F.col("row").isNull()
    target_ids = F.when(
        is_count, F.sequence(partition_id + 1, F.lit(len(bounds) + 1))
    ).otherwise(F.array(partition_id))
    routed = rows_and_counts.withColumn(_SLICE, F.explode(target_ids)).filter(
        partition_id <= len(bounds)
    )
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(F.col("row")[key])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = routed.repartitionById(len(bounds) + 1, _SLICE).withColumn(
        "position", F.sum("count").over(window) - 1
    )
    return numbered.filter(~is_count).select("position", "row.*")


def top_n_per_group(
    df: DataFrame, n: int, order: Sequence[ColumnOrName], group: Sequence[str]
) -> DataFrame:
    """Return the first `n` rows of each group, with their one-based row number in `place`.

    This needs no range partitioning: Spark applies a limit of up to 1,000 in every task before the shuffle, so even
    the largest group sends only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def _hash_group(group: Sequence[str]) -> Column:
    return F.xxhash64(*group) if group else F.lit(0)
