"""Apply each row of a feed to a table exactly once, regardless of batching or redelivery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.sources.table import StoredTable, Transform
from linebook.workspace import materialize

_RECEIPT_SCHEMA = "seq bigint, _digest bigint"


def apply_once(
    table: StoredTable,
    feed: str,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    keys_of: Transform = lambda df: df,
) -> StoredTable:
    """Rewrite a table with `merge_fn(existing_df, new_df)`, where `new_df` holds the rows with an unprocessed `seq`.

    The table stores a receipt (`seq` and content hash) for each row of `feed`, committed atomically with the data.
    A row that reuses a processed `seq` with different content is quarantined in `<feed>-conflicts` instead of being
    applied. `keys_of` derives the target keys of the new rows if they do not already contain them. The new rows may
    include duplicates, which `merge_fn` must deduplicate.
    """
    base_version = table.version()
    receipt_parts = base_version.receipts.get(feed, [])
    row_hash = F.xxhash64(F.to_json(F.struct(*sorted(batch_df.columns))))
    if receipt_parts:
        hashed_df = batch_df.distinct().withColumn("_digest", row_hash)
        # `seq` increases within a feed, so Parquet min/max statistics skip nearly all older receipts.
        in_seq_range = F.col("seq").between(
            *batch_df.agg(F.min("seq"), F.max("seq")).first()
        )
        receipts_df = table.read_parts(receipt_parts, _RECEIPT_SCHEMA).filter(
            in_seq_range
        )
        joined_df = hashed_df.join(
            receipts_df.groupBy("seq").agg(F.collect_set("_digest").alias("_known")),
            "seq",
            "left",
        )
        is_new = F.col("_known").isNull()
        unseen_df = materialize(
            joined_df.filter(is_new | ~F.array_contains("_known", F.col("_digest"))),
            "delivery",
        )
        conflicts_df = unseen_df.filter(~is_new).select(
            *batch_df.columns, F.lit("seq_reused").alias("problem")
        )
        table.quarantine(f"{feed}-conflicts").add_missing(conflicts_df)
        hashed_df = unseen_df.filter(is_new)
    else:
        # Every row in the first batch is new, so read it from the source without materializing it.
        hashed_df = batch_df.withColumn("_digest", row_hash)

    new_df = hashed_df.select(*batch_df.columns)
    new_part = table.write_part(
        hashed_df.select("seq", "_digest")
        .sortWithinPartitions("seq")
        .write.format("parquet")
    )
    receipts = base_version.receipts | {feed: [*receipt_parts, new_part]}
    return table.rewrite(
        lambda existing_df: merge_fn(existing_df, new_df),
        keys_of(new_df),
        base_version,
        receipts=receipts,
    )
