"""Split documents into evenly sized partitions, even when heavily duplicated rows skew the corpus."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    store,
    task_count,
    text_or_empty,
    pack_row,
)

_ROW_OVERHEAD_BYTES = 32

# A skewed key accounts for more than 1 / _MAX_SKEWED_KEYS of all bytes, which caps the broadcast table at 6 MB.
_MAX_SKEWED_KEYS = 1 << 18


@dataclass(frozen=True)
class PartitionedDocuments:
    """Document `rows` (the `DOCUMENT_KEY` columns plus the `pack_row` column) and their partition count, `parts`."""

    rows: DataFrame
    parts: int

    @property
    def part(self) -> Column:
        """The partition id, computed by hashing the document key."""
        return F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(self.parts))


def estimate_partition_count(docs: DataFrame, size: int) -> int:
    """Estimate the number of partitions needed to hold about `size` bytes of text each."""
    return (docs.select(F.sum(_row_bytes())).first()[0] or 0) // size + 1


def partition_documents(docs: DataFrame, size: int) -> PartitionedDocuments:
    """Assign all rows, unchanged, to partitions of about `size` bytes of text. Rows sharing a key have the same text.

    Hash partitioning cannot separate identical rows. When duplicates of one id and text would overflow a partition,
    they are counted map-side and regenerated in chunks, each with its own salted key. Unlike random salting, this is
    deterministic regardless of input partitioning and task retries.
    """
    counts = (
        docs.select(*document_key(), _row_bytes().alias("bytes"))
        .groupBy(*DOCUMENT_KEY, "bytes")
        .count()
    )
    key_bytes = F.col("bytes") * F.col("count")
    is_dup = F.col("count") > 1
    total_bytes, max_dup_bytes = (
        x or 0
        for x in counts.agg(F.sum(key_bytes), F.max(F.when(is_dup, key_bytes))).first()
    )
    rows = docs.select(*document_key(), pack_row())
    chunk_bytes = max(size, total_bytes // _MAX_SKEWED_KEYS)
    if max_dup_bytes > chunk_bytes:
        chunk_rows = F.ceil(chunk_bytes / F.col("bytes")).alias("lot_rows")
        skewed = store(
            counts.filter(is_dup & (key_bytes > chunk_bytes)).select(
                *DOCUMENT_KEY, chunk_rows
            ),
            "crowded-keys",
        )
        unskewed_rows = rows.join(F.broadcast(skewed), DOCUMENT_KEY, "left_anti")
        rows = unskewed_rows.unionByName(
            _salt_duplicate_rows(rows.join(F.broadcast(skewed), DOCUMENT_KEY))
        )
    return PartitionedDocuments(rows, total_bytes // size + 1)


def _row_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long") + _ROW_OVERHEAD_BYTES


def _salt_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Assign a deterministic salted key to each chunk of up to `lot_rows` identical rows."""
    row_counts = rows.groupBy(*rows.columns).count()
    chunks = row_counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), F.col("count") - 1, "lot_rows"))
    ).select(
        "id",
        F.xxhash64("text_hash", "first", F.col("row").cast("string")).alias(
            "text_hash"
        ),
        "row",
        F.least("lot_rows", F.col("count") - F.col("first"))
        .cast("int")
        .alias("copies"),
    )
    repartitioned = store(chunks, "lots").repartition(task_count(rows), *DOCUMENT_KEY)
    return repartitioned.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(True), "copies"))
    ).drop("copies")
