"""Helpers for building small test DataFrames and files and comparing results."""

import contextlib
import io
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linebook.sources.datasets import CALL_RECORD_SCHEMA, SCHEMAS, dataset_path

TIME_ZONE = "+08:00"

# Disable AQE partition coalescing so that small inputs stay spread across the shuffle partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def record(
    seq, pnum="a", dnum="x", date="20171214080000", length="5", kind="1"
) -> tuple:
    """Build a raw call record, using defaults for unspecified fields."""
    return seq, datetime(2017, 12, 14, 8, 30), pnum, dnum, date, length, kind


def make_arrow_table(rows: Iterable[tuple], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType | str = CALL_RECORD_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet_file(
    path: Path, rows: Iterable[tuple], schema: StructType | str = CALL_RECORD_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(dataset_path(data_dir, name)).create_view(name)
    return connection.execute(sql)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates and allowing for floating-point rounding."""
    actual_rows, expected_rows = (
        [_to_hashable(row) for row in rows] for rows in (actual.collect(), expected)
    )
    if "double" not in dict(actual.dtypes).values():
        assert Counter(actual_rows) == Counter(expected_rows)
        return

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def to_approx(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert sorted(actual_rows, key=non_float_key) == [
        to_approx(row) for row in sorted(expected_rows, key=non_float_key)
    ]


def collect_keys_by_file(df: DataFrame, column: str = "rowkey") -> list[list[str]]:
    """Return the keys of each non-empty input file of `df` in stored order, with files sorted by first key."""
    return sorted(
        filter(
            None,
            (
                pq.ParquetFile(file).read([column])[column].to_pylist()
                for file in df.inputFiles()
            ),
        )
    )


def assert_range_partitioned(
    df: DataFrame, min_files: int, column: str = "rowkey"
) -> None:
    keys_by_file = collect_keys_by_file(df, column)
    keys = [key for file_keys in keys_by_file for key in file_keys]
    assert len(keys_by_file) >= min_files and keys == sorted(set(keys))


def get_max_partition_fraction(df: DataFrame, weight: str = "1") -> float:
    """Return the largest partition's fraction of the total row count, or of the total `weight` if given."""
    sizes = Counter()
    for *_, row_weight, partition_id in df.selectExpr(
        "*", weight, "spark_partition_id()"
    ).collect():
        sizes[partition_id] += row_weight
    return max(sizes.values()) / sizes.total()


@contextlib.contextmanager
def started_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    job_ids, group_id = [], uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


@contextlib.contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's `read`, `sent` and `fetched` record counts.

    These are input, shuffle write and shuffle read records. `fetched` exceeds `sent` if a stage is recomputed.
    """
    totals = Counter()
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_job() -> int:
        with started_jobs(spark) as job_ids:
            spark.range(1).collect()
            jvm_context.listenerBus().waitUntilEmpty()
        return job_ids[0]

    start_job_id = run_marker_job()
    tracker = spark.sparkContext.statusTracker()
    yield totals
    for stage_id in {
        sid
        for job_id in range(start_job_id + 1, run_marker_job())
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        totals.update(
            read=stage.inputRecords(),
            sent=stage.shuffleWriteRecords(),
            fetched=stage.shuffleReadRecords(),
        )


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
