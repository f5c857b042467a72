"""Determine which files of a key-sorted table a write must replace.

Each file covers the range from its minimum key up to, but excluding, the next file's minimum key. Reads do not need
this module because Parquet statistics already provide file skipping.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from linebook.functions.cells import all_present
from linebook.functions.literals import array_literal
from linebook.operators.ordering import with_range_index
from linebook.workspace import materialize

_RANGE = "_range"
_DATA_FILE_PATTERN = r"data/[0-9a-f]{32}/(_range=\d+/)?[^/]+$"


@dataclass(frozen=True)
class KeyRanges:
    """Each file's minimum key, in key order, and the `touched` files to rewrite. The default retains no files."""

    first_keys: Mapping[str, str] = field(default_factory=dict)
    touched: Sequence[str] = ()
    # Rows with a null key, if `touched_by` separated them out.
    keyless: DataFrame | None = None

    @classmethod
    def touched_by(
        cls,
        keys_df: DataFrame,
        key: Sequence[str],
        ranges: Mapping[str, str | None],
        scan: Callable[[Sequence[str]], DataFrame],
        set_keyless_apart: bool = False,
    ) -> "KeyRanges":
        """Find the ranges containing the keys in `keys_df`. Collects one row per file, like Spark's file listing.

        Parts whose minimum keys are not yet known are scanned once. Only string or binary keys with no null component
        can be assigned to a range; any other key touches every range. With `set_keyless_apart`, rows with a null key
        component touch no range and are instead materialized as `keyless` in the pass that assigns the other rows.
        """
        min_keys = {
            file: min_key for file, min_key in ranges.items() if min_key is not None
        }
        unindexed_df = scan([part for part in ranges if part not in min_keys])
        full_rewrite = cls(touched=list(ranges))
        is_byte_ordered = all(
            dtype in ("string", "binary")
            for _, dtype in unindexed_df.select(*key).dtypes
        )
        if not is_byte_ordered or len(min_keys) + len(unindexed_df.inputFiles()) < 2:
            return full_rewrite
        file_stats_df = unindexed_df.groupBy("_metadata.file_path").agg(
            F.min(F.struct(*key)).alias("first"),
            F.bool_and(all_present(key)).alias("has_whole_keys"),
        )
        min_keys_df = file_stats_df.withColumn(
            "first", F.when(F.col("has_whole_keys"), F.col("first"))
        )
        files_df = min_keys_df.select(
            F.regexp_extract("file_path", _DATA_FILE_PATTERN, 0).alias("file"),
            "first.*",
        )
        min_keys |= dict(files_df.select("file", _to_sortable_hex(key)).collect())
        if None in min_keys.values():
            return full_rewrite
        sorted_ranges = cls(dict(sorted(min_keys.items(), key=lambda entry: entry[1])))
        indexed_df = sorted_ranges._located(keys_df, key).withColumn(
            _RANGE, F.when(all_present(key), F.col(_RANGE))
        )
        if set_keyless_apart:
            touched_indices, null_key_df = _get_touched_ranges_and_keyless_rows(
                indexed_df
            )
        else:
            touched_indices, null_key_df = {
                index for (index,) in indexed_df.select(_RANGE).distinct().collect()
            }, None
        if None in touched_indices:
            return full_rewrite
        touched_files = [
            file
            for index, file in enumerate(sorted_ranges.first_keys)
            if index in touched_indices
        ]
        return cls(sorted_ranges.first_keys, touched_files, null_key_df)

    @property
    def kept(self) -> dict[str, str]:
        """The minimum key of each retained (untouched) file."""
        touched_files = set(self.touched)
        return {
            file: min_key
            for file, min_key in self.first_keys.items()
            if file not in touched_files
        }

    def writer(self, df: DataFrame, key: Sequence[str]) -> DataFrameWriter:
        """Return a key-sorted writer for the touched ranges, partitioned so no output file spans a retained range."""
        if not (retained_files := self.kept):
            return (df.orderBy(*key) if key else df).write
        retained_flags = [int(file in retained_files) for file in self.first_keys]
        partition_ids = [
            None if retained else count
            for retained, count in zip(retained_flags, accumulate(retained_flags))
        ]
        out_of_range_error = F.raise_error(
            "a write reached beyond the keys that it announced"
        )
        partition_id = F.coalesce(
            F.get(array_literal(partition_ids, IntegerType()), _RANGE),
            out_of_range_error,
        )
        output_df = self._located(df, key).withColumn(_RANGE, partition_id)
        return output_df.orderBy(_RANGE, *key).write.partitionBy(_RANGE)

    def _located(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return with_range_index(
            df,
            _RANGE,
            _to_sortable_hex(key),
            list(self.first_keys.values())[1:],
            StringType(),
        )


def _get_touched_ranges_and_keyless_rows(
    indexed_df: DataFrame,
) -> tuple[set[int], DataFrame]:
    """Collect the touched range indices and materialize the rows with no range in a single pass."""
    observation = Observation()
    observed_df = indexed_df.observe(observation, F.collect_set(_RANGE).alias("hit"))
    null_key_df = materialize(
        observed_df.filter(F.col(_RANGE).isNull()).drop(_RANGE), "keyless"
    )
    return set(observation.get["hit"]), null_key_df


def _to_sortable_hex(key: Sequence[str]) -> Column:
    """Encode a key as JSON-safe hex that preserves bytewise sort order, or null if any component is null."""
    return F.when(all_present(key), F.concat_ws(" ", *map(F.hex, key)))
