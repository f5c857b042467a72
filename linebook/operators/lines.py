"""Conversion between delimited text lines, in a `value` column, and keyed rows.

This is not CSV. There is no header, quoting or trimming, and trailing empty fields are ignored.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import printed
from linebook.model import KEY, PERSON_COLUMNS


@dataclass(frozen=True)
class LineFormat:
    """A mapping of columns to zero-based field indexes. A field may be used twice or not at all."""

    columns: Mapping[str, int]
    field_count: int
    key_field: int = 0
    separator: str = ","

    def __post_init__(self) -> None:
        if len(self.separator) != 1:
            raise ValueError(
                f"the separator must be one character, got {self.separator!r}"
            )
        if not all(
            0 <= index < self.field_count
            for index in (self.key_field, *self.columns.values())
        ):
            raise ValueError(f"fields are numbered 0 to {self.field_count - 1}")
        if KEY in self.columns:
            raise ValueError(f"{KEY} is chosen with key_field, not among the columns")

    @classmethod
    def of(cls, columns: Sequence[str], separator: str = ",") -> "LineFormat":
        """Create a format for lines with the key followed by one field per column."""
        return cls(
            {name: index for index, name in enumerate(columns, 1)},
            len(columns) + 1,
            0,
            separator,
        )

    def field(self, line: Column, index: int) -> Column:
        return F.split_part(line, F.lit(self.separator), F.lit(index + 1))

    def cells(self, line: Column) -> list[Column]:
        return [
            self.field(line, index).alias(name) for name, index in self.columns.items()
        ]

    def count_fields(self, line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(self.separator))
        return F.when(trimmed == "", 0).otherwise(
            F.array_size(F.split(trimmed, re.escape(self.separator)))
        )

    def drop_reason(self, line: Column) -> Column:
        """Return `too_few` or `too_many` for a wrong field count, `empty_key`, or null for a valid line."""
        num_fields = self.count_fields(line)
        return (
            F.when(num_fields < self.field_count, "too_few")
            .when(num_fields > self.field_count, "too_many")
            .when(self.field(line, self.key_field) == "", "empty_key")
        )


PERSON_LINES = LineFormat.of(PERSON_COLUMNS)


def filter_arity(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Keep the lines that have exactly the expected number of fields."""
    return lines.filter(
        line_format.count_fields(F.col("value")) == line_format.field_count
    )


def keyed_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the valid lines with their `rowkey`."""
    key = line_format.field(F.col("value"), line_format.key_field)
    return (
        filter_arity(lines, line_format)
        .select(key.alias(KEY), "value")
        .filter(F.col(KEY) != "")
    )


def parse_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse the valid lines into one row per key.

    Text files have no write order, so deduplication keeps the lexicographically greatest line for each key.
    This makes the result independent of how the lines are distributed across files.
    """
    deduplicated = (
        keyed_lines(lines, line_format).groupBy(KEY).agg(F.max("value").alias("value"))
    )
    return deduplicated.select(KEY, *line_format.cells(F.col("value")))


def find_dropped_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return each distinct line that `parse_lines` rejects, with its `field_count`, `reason` and `occurrences`."""
    line = F.col("value")
    reason = line_format.drop_reason(line)
    rejected_counts = (
        lines.filter(reason.isNotNull())
        .groupBy("value")
        .agg(F.count("*").alias("occurrences"))
    )
    num_fields = line_format.count_fields(line)
    return rejected_counts.select(
        "value", num_fields.alias("field_count"), reason.alias("reason"), "occurrences"
    )


def format_lines(
    df: DataFrame, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Format the given columns of each row as a delimited line, without quoting or escaping."""
    return df.select(F.concat_ws(separator, *map(printed, columns)).alias("value"))
