"""A keyed table in long format: one row per cell, identified by `rowkey`, `family` and `qualifier`.

This format suits tables with dynamic qualifiers. A *log* adds `seq`, the write order, and holds every
write. Rows with a null `value` are ignored, and rows with the same `seq` are duplicates that count once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.clock import parse_date, seconds_to_timestamp_ntz
from linebook.model import KEY, TableSpec
from linebook.operators.ordering import order_rows

CELL_KEY = (KEY, "family", "qualifier")


def to_cells(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Unpivot a table to one row per non-null cell. If any column is binary, all values are cast to binary."""
    value_type = "binary" if spec.binary else "string"
    cells = [
        F.struct(
            F.lit(family).alias("family"),
            F.lit(column).alias("qualifier"),
            F.col(column).cast(value_type).alias("value"),
        )
        for family, columns in spec.families.items()
        for column in columns
    ]
    return df.select(KEY, F.inline(F.array(*cells))).filter(F.col("value").isNotNull())


def get_latest_values(log: DataFrame) -> DataFrame:
    """Return each cell's latest `value`. Writes are partially aggregated before the shuffle."""
    return (
        _non_null_writes(log)
        .groupBy(*CELL_KEY)
        .agg(F.max_by("value", "seq").alias("value"))
    )


def get_current_cells(log: DataFrame) -> DataFrame:
    """Return each cell's latest `value` and `seq`, with its write count as `versions`."""
    return (
        _non_null_writes(log)
        .distinct()
        .groupBy(*CELL_KEY)
        .agg(
            F.max_by("value", "seq").alias("value"),
            F.max("seq").alias("seq"),
            F.count("*").alias("versions"),
        )
    )


def rows_as_of(
    log: DataFrame, as_of: str, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Build a wide-format snapshot from the writes whose `put_at` is at or before `as_of`.

    The given qualifiers of one family are pivoted to columns. `other_cells` counts a row's remaining cells, and
    `last_seq` identifies its latest write.
    """
    writes = _non_null_writes(
        log.filter(
            F.col("put_at") <= seconds_to_timestamp_ntz(F.lit(parse_date(as_of)))
        )
    )
    selected = (F.col("family") == family) & F.col("qualifier").isin(*qualifiers)
    cells = writes.groupBy(*CELL_KEY).agg(
        F.max_by(F.when(selected, F.col("value")), "seq").alias("value"),
        F.max("seq").alias("seq"),
    )
    return cells.groupBy(KEY).agg(
        *(
            F.max(
                F.when(selected & (F.col("qualifier") == name), F.col("value"))
            ).alias(name)
            for name in qualifiers
        ),
        F.count_if(~selected).alias("other_cells"),
        F.max("seq").alias("last_seq"),
    )


def build_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one version per run of equal values in a cell, numbered from 1.

    A version is valid from `from_seq` until the next one starts at `to_seq`, which is null for the current one.
    """
    writes = _non_null_writes(log)
    # Values carried across partitions must be small, so long values are compared by their hash.
    fingerprint = F.when(F.octet_length("value") < 64, F.col("value")).otherwise(
        F.sha2("value", 256)
    )
    starts_version = ~fingerprint.eqNullSafe(F.col("content_before"))
    versioned = (
        order_rows(writes.distinct(), order=["seq"], group=CELL_KEY, like=writes)
        .with_previous("content_before", fingerprint)
        .with_running_sum("own_version", starts_version.cast("int"))
        .to_frame()
    )

    # The write that starts a version is also assigned to the previous version, to supply its `to_seq`.
    version = F.col("own_version")
    versions = F.when(
        starts_version & (version > 1), F.array(version, version - 1)
    ).otherwise(F.array(version))
    in_version = F.col("version") == version
    return (
        versioned.withColumn("version", F.explode(versions))
        .groupBy(*CELL_KEY, "version")
        .agg(
            F.max(F.when(in_version, F.col("value"))).alias("value"),
            F.min("seq").alias("from_seq"),
            F.max(F.when(~in_version, F.col("seq"))).alias("to_seq"),
            F.count_if(in_version).alias("writes"),
        )
    )


def _non_null_writes(log: DataFrame) -> DataFrame:
    return log.filter(F.col("value").isNotNull()).select(*CELL_KEY, "seq", "value")
