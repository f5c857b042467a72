"""Parquet tables stored in a `VersionedFolder`, so an interrupted job never leaves a partially written table."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linebook.files import Location
from linebook.model import (
    KEY,
    TableSpec,
    is_reserved,
    check_no_reserved_columns,
    merge_schemas,
)
from linebook.operators.merge_rules import MergeRule
from linebook.operators.puts import apply_puts
from linebook.sources.key_ranges import KeyRanges
from linebook.sources.names import resolve_table_folder
from linebook.sources.versions import Version, VersionedFolder

Transform = Callable[[DataFrame], DataFrame]


class BatchId(NamedTuple):
    """An idempotency key that makes a write safe to retry. Batch numbers must increase within each source."""

    source: str
    number: int = 0


class RangeLookupResult(NamedTuple):
    """The input rows with a null key, and the `ranges` touched by the remaining rows if `base` has key ranges."""

    keyless: DataFrame
    base: Version
    ranges: KeyRanges | None = None


class StoredTable(VersionedFolder):
    """A versioned table, identified by its path or by the name it was created with.

    Batch jobs write sorted files with disjoint key ranges. Streams append micro-batches alongside those files until
    the next compaction. The key defaults to `rowkey`. To override it, pass other columns as `key` when creating or
    replacing the table, or an empty sequence for an unkeyed table.
    """

    def __init__(
        self, spark: SparkSession, table: str, key: Sequence[str] | None = None
    ):
        resolved_path = resolve_table_folder(spark, table)
        super().__init__(spark, resolved_path or table)
        self._given_key = None if key is None else list(key)
        if resolved_path and not self.exists():
            raise FileNotFoundError(
                f"no table is named {table}; create it first, or write ./{table} for a folder"
            )

    def exists(self) -> bool:
        return self.version().schema is not None

    def has_applied(self, batch: BatchId) -> bool:
        return _has_applied(self.version(), batch)

    def spec(self) -> TableSpec:
        """Return the table's column families with their current columns."""
        return TableSpec.from_dict(self.version().spec, self.read().schema)

    def read(
        self, version: int | None = None, narrow: Transform | None = None
    ) -> DataFrame:
        """Read the latest version of the table, or time travel to an earlier `version`.

        `narrow` filters keys before streaming batches are merged, which avoids shuffling the other keys. It is not
        needed for simple key predicates, which Spark pushes down.
        """
        return _drop_reserved_columns(self._merged(self.version(version), narrow))

    def last_batch(self) -> DataFrame:
        """Return the rows written by the latest `append`."""
        current_version = self.version()
        return self._scan(current_version, current_version.parts[-1:])

    def companion(self, name: str, key: Sequence[str] = ()) -> "StoredTable":
        """Return an auxiliary table inside this table's directory. It is not inherited if this table is recreated."""
        generation = self.version().generation
        return StoredTable(
            self.spark,
            f"{self.path}/{name}" + (f"-{generation}" if generation else ""),
            key,
        )

    def quarantine(self, name: str) -> "StoredTable":
        """Return the auxiliary table for the named category of rejected input."""
        return self.companion(f"quarantine/{name}")

    def adopt(self, parquet_path: str) -> Self:
        """Register existing Parquet files as the table's data. They are never modified: the first write sorts a copy."""
        location = Location(self.spark, parquet_path)
        schema = self.spark.read.parquet(location.path).schema
        check_no_reserved_columns(schema.names)
        self.commit(self._emptied(), parts=[location.uri()], schema=schema.jsonValue())
        return self

    def replace(self, rows: DataFrame) -> Self:
        """Overwrite the table with `rows`."""
        check_no_reserved_columns(rows.columns)
        self._store(self._emptied(), rows)
        return self

    def locate(self, rows: DataFrame) -> RangeLookupResult:
        """Find the rows with a null `rowkey` and the key ranges a `put` of the rest will touch, in a single pass."""
        base = self.version()
        null_key_df = rows.filter(rows[KEY].isNull())
        if base.parts or not base.ranges or self._key(base) != [KEY]:
            return RangeLookupResult(null_key_df, base)
        ranges = KeyRanges.touched_by(
            rows, [KEY], base.ranges, partial(self._scan, base), set_keyless_apart=True
        )
        return RangeLookupResult(
            null_key_df if ranges.keyless is None else ranges.keyless, base, ranges
        )

    def put(
        self,
        puts_df: DataFrame,
        family: str | None = None,
        keep_bare_keys: bool = False,
        located: RangeLookupResult | None = None,
    ) -> Self:
        """Upsert one put per key with `apply_puts`, creating the table if needed.

        New columns are added to `family`, which defaults to the first column family. Pass the result of `locate` as
        `located` to avoid recomputing `puts_df` to find the touched files.
        """
        base, ranges = (
            (located.base, located.ranges) if located else (self.version(), None)
        )
        key, metadata = self._key(base), {}
        if family:
            metadata["spec"] = (
                self.spec().with_columns(puts_df.drop(*key).columns, family).to_dict()
            )
        if base.schema is None:
            return self.replace(apply_puts(None, puts_df, key, keep_bare_keys))
        return self.rewrite(
            lambda rows: apply_puts(rows, puts_df, key, keep_bare_keys),
            puts_df,
            base,
            ranges,
            **metadata,
        )

    def rewrite(
        self,
        transform: Transform,
        keys: DataFrame | None = None,
        base: Version | None = None,
        touched: KeyRanges | None = None,
        **metadata,
    ) -> Self:
        """Apply `transform` to the rows of `base` (default: the latest version) and commit the result with `metadata`.

        If `keys` is given, `transform` must write only to those keys. Where possible, it then receives only the rows in
        their key ranges and all other files are retained. Pass the ranges as `touched` if already computed for `base`.
        """
        base, ranges = base or self.version(), KeyRanges()
        if keys is None or base.parts or not base.ranges:
            existing_df = self._merged(base)
        else:
            ranges = touched or KeyRanges.touched_by(
                keys, self._key(base), base.ranges, partial(self._scan, base)
            )
            existing_df = self._scan(base, ranges.touched)
        rows = transform(_drop_reserved_columns(existing_df))
        check_no_reserved_columns(rows.columns)
        if base.merge_rule:
            rows = MergeRule.from_dict(base.merge_rule).carry_over(existing_df, rows)
        self._store(base, rows, ranges, **metadata)
        return self

    def append(
        self,
        rows: DataFrame,
        rule: MergeRule | None = None,
        batch: BatchId | None = None,
    ) -> Self:
        """Append a batch. The cost scales with the batch size rather than the table size.

        With a merge `rule`, the batch must contain one row per key and is merged with the existing rows on read.
        """
        base = self.version()
        serialized_rule = rule.to_dict() if rule else None
        if _has_applied(base, batch):
            return self
        if base.merge_rule not in (None, serialized_rule):
            raise ValueError(
                f"a batch under the rule {serialized_rule} does not fit a table under {base.merge_rule}"
            )
        if not rule:
            check_no_reserved_columns(rows.columns)
        existing_schema = (
            StructType.fromJson(base.schema) if base.schema else rows.schema
        )
        schema = merge_schemas(
            existing_schema, rows.schema, may_differ=not rule or rule.takes_partial_rows
        )
        part = self.write_part(
            (rows.sortWithinPartitions(*rule.key) if rule else rows).write.format(
                "parquet"
            )
        )
        applied_batches = (
            base.applied | {batch.source: batch.number} if batch else base.applied
        )
        metadata = {
            "key": self._key(base),
            "schema": schema.jsonValue(),
            "merge_rule": serialized_rule,
        }
        self.commit(
            base, parts=[*base.parts, part], applied=applied_batches, **metadata
        )
        return self

    def add_missing(self, rows: DataFrame) -> Self:
        """Idempotently append the distinct rows that are not already in the table."""
        return self.append(
            rows.subtract(self.read().select(*rows.columns))
            if self.exists()
            else rows.distinct()
        )

    def compact(self) -> Self:
        """Rewrite the whole table into key ranges so that subsequent reads need no shuffle."""
        base = self.version()
        # A restarted stream may request the `last_batch` of its append-only table, so exclude that from compaction.
        excluded_parts = base.parts[-1:] if base.applied and not base.merge_rule else []
        repartition_fn = (
            MergeRule.from_dict(base.merge_rule).deal_for_compaction
            if base.merge_rule
            else None
        )
        rows = self._merged(
            replace(base, parts=base.parts[: len(base.parts) - len(excluded_parts)]),
            repartition_fn,
        )
        self._store(base, rows, parts=excluded_parts)
        return self

    def _key(self, version: Version) -> list[str]:
        if version.merge_rule:
            return version.merge_rule["key"]
        return next(
            key for key in (version.key, self._given_key, [KEY]) if key is not None
        )

    def _emptied(self) -> Version:
        version = self.version().emptied()
        return (
            version
            if self._given_key is None
            else replace(version, key=self._given_key)
        )

    def _scan(self, version: Version, parts: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.read_parts(parts, StructType.fromJson(version.schema))

    def _merged(self, version: Version, narrow: Transform | None = None) -> DataFrame:
        rows = self._scan(version, [*version.ranges, *version.parts])
        rows = narrow(rows) if narrow else rows
        if not version.merge_rule or len(version.parts) + bool(version.ranges) < 2:
            return rows
        return (
            MergeRule.from_dict(version.merge_rule).combine(rows).select(*rows.columns)
        )

    def _store(
        self,
        base: Version,
        rows: DataFrame,
        ranges: KeyRanges = KeyRanges(),
        **metadata,
    ) -> None:
        key = self._key(base)
        schema = (
            merge_schemas(StructType.fromJson(base.schema), rows.schema)
            if ranges.kept
            else rows.schema
        )
        writer = ranges.writer(rows, key).format("parquet")
        part = self.write_part(
            writer.option("maxRecordsPerFile", base.rows_per_file)
            if base.rows_per_file
            else writer
        )
        write_metadata = {
            "ranges": ranges.kept | {part: None},
            "parts": [],
            "key": key,
            "schema": schema.jsonValue(),
        }
        self.commit(base, **write_metadata | metadata)


def read_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a stored table by name or path, falling back to plain Parquet. Raise if the table was dropped."""
    table = StoredTable(spark, source)
    return table.read() if table.version().number else spark.read.parquet(table.path)


def _drop_reserved_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*filter(is_reserved, rows.columns))


def _has_applied(version: Version, batch: BatchId | None) -> bool:
    return batch is not None and version.applied.get(batch.source, -1) >= batch.number
