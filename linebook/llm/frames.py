"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linebook.llm.arrays import SLICE_BYTES, find_run_boundaries, text_slices
from linebook.workspace import materialize

Batches = Iterator[pa.RecordBatch]

# Column names produced by `document_key`.
DOCUMENT_KEY = ["id", "text_hash"]

# A materialized step is never recomputed, so its shuffle files can be deleted as soon as it finishes.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark configuration used to materialize a step."""
    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared storage so that it survives executor loss."""
    with step_settings(df.sparkSession):
        return materialize(df, label)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def valid_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, for processing characters rather than bytes."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> list[Column]:
    """Return a non-null composite key that distinguishes documents even if their `doc_id` is null or duplicated."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty(), doc_id.isNull()).alias("text_hash"),
    ]


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Expand the `pack_row` struct and append `result_columns`, which replace input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def with_row_schema(df: DataFrame, result_ddl: str) -> StructType:
    """Build an output schema with the `pack_row` struct followed by the columns declared in `result_ddl`."""
    return StructType([df.schema["row"], *StructType.fromDDL(result_ddl)]).toNullable()


def task_count(df: DataFrame) -> int:
    """Return a partition count for compute-heavy steps with small inputs, which Spark must not coalesce."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on a few hundred kilobytes of whole texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_slices(texts)] or [func(texts)]
        )

    return F.arrow_udf(apply, return_type)


def slice_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about `size` bytes in the `text` column."""
    return (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"], size)
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Batches]]:
    """Yield each value of the integer `key` with an iterator over its batches. Input must be sorted by `key`."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            bounds = find_run_boundaries(keys).tolist()
            yield from (
                (int(keys[start]), batch[start:end])
                for start, end in zip(bounds, bounds[1:])
            )

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(split_by_key(), itemgetter(0))
    )


def streaming_cogroup(
    buffered: DataFrame,
    streamed: DataFrame,
    key: str,
    func: Callable[[pa.Table, Batches], Batches],
    schema: StructType | str,
) -> DataFrame:
    """For each integer `key` in `streamed`, call `func` with a table of `buffered` rows and its `streamed` batches.

    Unlike a regular cogroup, only the `buffered` side of a key is held in memory, so the other side can be any size.
    """

    def extract_side(batch: pa.RecordBatch, side: str) -> pa.RecordBatch:
        num_buffered = batch["streamed"].null_count
        return pa.RecordBatch.from_struct_array(
            batch[side][:num_buffered] if side == "held" else batch[side][num_buffered:]
        )

    def process_partition(batches: Batches) -> Batches:
        for _, group in iter_sorted_groups(batches, key):
            buffer = []
            for batch in group:
                buffer.append(extract_side(batch, "held"))
                if len(buffer[-1]) < len(batch):
                    stream = (
                        extract_side(next_batch, "streamed")
                        for next_batch in chain([batch], group)
                    )
                    yield from func(pa.Table.from_batches(buffer), stream)
                    break

    combined = buffered.select(key, F.struct("*").alias("held")).unionByName(
        streamed.select(key, F.struct("*").alias("streamed")), allowMissingColumns=True
    )
    return (
        combined.repartition(key)
        .sortWithinPartitions(key, F.col("held").isNull())
        .mapInArrow(process_partition, schema)
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labelled ids and return the `doc_id`, `text` and `label` of their documents.

    `labels` has `doc_id` and `label` columns. Labels other than 0 and 1 are ignored, and an id with both gets 1.
    Ids are sampled by hash, so the result does not depend on partitioning.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(deduped_labels.count(), 1)))
    sampled_labels = (
        deduped_labels.filter(hash_bucket < max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def collect_examples(examples: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most `max_rows` distinct training examples of bounded width in a deterministic pseudo-random order."""
    return (
        examples.distinct()
        .orderBy(F.xxhash64(*examples.columns))
        .limit(max_rows)
        .toArrow()
    )
