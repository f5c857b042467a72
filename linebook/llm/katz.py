"""A word n-gram language model with Katz back-off, stored in distributed tables that scale with the corpus.

    P(w | h) = c*(h w) / c(h)           if "h w" was seen
             = alpha(h) P(w | h')       otherwise, where h' is h without its first word

`c*` is the Good-Turing discounted count, and `alpha(h)` redistributes exactly the discounted probability mass to the
words never seen after `h` (Katz, 1987). The mass discounted from unigrams is split evenly among V + 1 unknown words,
where V is the vocabulary size. No n-gram is pruned. `linebook.llm.katz_scoring` applies the model.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.files import Location
from linebook.llm.arrays import find_run_boundaries, lookup_sorted, to_struct_array
from linebook.llm.dealing import estimate_partition_count
from linebook.llm.frames import (
    Batches,
    slice_batches_by_text_size,
    store,
    streaming_cogroup,
    text_or_empty,
)
from linebook.llm.ngrams import (
    argsort_hashes,
    assign_buckets,
    sort_by_key,
    ngrams_by_order,
    sort_hashes_with_indices,
    rebatch_by_size,
    ngram_keys,
    packed,
    pack_for_storage,
    packed_schema,
    sum_by_key,
    tokenize,
    unpack_columns,
)

ORDER = 2

# Counts above this threshold are considered reliable, as Katz suggests.
MAX_DISCOUNTED_COUNT = 5

# Target bytes of input text per model bucket and per block of scored documents.
BLOCK_BYTES = 1 << 22

# Small discount for reliable counts, so a context with only frequent continuations still reserves mass for unseen ones.
_TOKEN_LOSS = 0.01

# Fallback discount when the counts of counts are too irregular for Good-Turing, as in a tiny or repetitive corpus.
_FALLBACK_LOSS = 0.5

# Caps the keys and counts of hot suffixes at 16 MB.
_MAX_HOT_SUFFIXES = 1 << 20

_NGRAM_SCHEMA = packed_schema("key", "count", "suffix_count")
_PARTIAL_COUNT_COLUMNS = ("prefix", "suffix", "count")

# Counts and discounts summed over a context's continuations, at the current order and the next lower one.
_CONTEXT_SUM_COLUMNS = ("context", "count", "lower_count", "saved", "lower_saved")


@dataclass(frozen=True)
class KatzModel:
    """A trained model. Its tables are Parquet files in the shared folder, partitioned by order and by hash.

    Rows use the packed format of `linebook.llm.ngrams`, and each belongs to one of the `buckets` hash buckets.
    `ngrams[k]` holds the `key` and `count` of the n-grams of `k + 1` words, and `losses[k][r]` is the discount
    subtracted from such a count `r`; the last entry applies to all higher counts. `backoffs[k]` holds the key as
    `context` and the log10 of alpha as `backoff` for the contexts of `k + 1` words.
    """

    ngrams: list[DataFrame]
    backoffs: list[DataFrame]
    buckets: int
    totals: "Totals"

    def save(self, folder: str) -> None:
        """Save the model to a new folder that persists after the application exits. Metadata is written last."""
        for name, tables in (("ngrams", self.ngrams), ("backoffs", self.backoffs)):
            for order, table in enumerate(tables, 1):
                table.write.parquet(
                    f"{folder}/{name}/order={order}", compression="zstd"
                )
        metadata_json = json.dumps(
            {"buckets": self.buckets, **asdict(self.totals)}, default=np.ndarray.tolist
        )
        Location(self.ngrams[0].sparkSession, f"{folder}/model.json").write_text(
            metadata_json
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(Location(spark, f"{folder}/model.json").read_text())
        buckets = metadata.pop("buckets")
        discounts = list(map(np.array, metadata.pop("losses")))
        ngrams, backoffs = (
            [
                spark.read.parquet(f"{folder}/{name}/order={order}")
                for order in range(1, max_order + 1)
            ]
            for name, max_order in (
                ("ngrams", len(discounts)),
                ("backoffs", len(discounts) - 1),
            )
        )
        if "prefix" in ngrams[0].columns:
            ngrams, backoffs = _convert_legacy_tables(ngrams, backoffs, buckets)
        return cls(ngrams, backoffs, buckets, Totals(losses=discounts, **metadata))


@dataclass(frozen=True)
class Totals:
    """Training corpus statistics that every task needs."""

    texts: int
    tokens: int
    vocabulary: int
    losses: list[np.ndarray]
    unseen_mass: float


def fit_katz_model(
    docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> KatzModel:
    """Count all n-grams of up to `order` tokens in all texts, discount them and derive the back-off weights.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. A null or empty text has
    only the end token. Duplicate rows are counted each time. With an empty corpus, every token has probability 1.
    """
    if order < 1:
        raise ValueError("the order is at least 1")
    texts = docs.select(text_or_empty())
    buckets = estimate_partition_count(texts, block_bytes)
    ngrams, continuations, histograms = [], [], []
    for size in range(1, order + 1):
        total_tokens = histograms[0].tokens if ngrams else 0
        ngram_counts = store(
            _count_ngrams(
                texts,
                size,
                ngrams[-1] if ngrams else None,
                total_tokens,
                buckets,
                size < order,
            ),
            "ngrams",
        )
        for tables, projection in ((ngrams, "ngram.*"), (continuations, "follower.*")):
            tables.append(
                ngram_counts.select(projection).filter(F.col("bucket").isNotNull())
            )
        histograms.append(_CountsOfCounts.of(ngrams[-1]))

    discounts = [good_turing_losses(histogram.kinds) for histogram in histograms]
    unigram_hist = histograms[0]
    unseen_mass = (
        float(unigram_hist.kinds @ np.append(discounts[0], _TOKEN_LOSS))
        / unigram_hist.tokens
        if unigram_hist.tokens
        else 1.0
    )
    totals = Totals(
        texts.count(),
        unigram_hist.tokens,
        int(unigram_hist.kinds.sum()),
        discounts,
        unseen_mass,
    )
    backoffs = [
        store(
            _compute_backoff_weights(
                continuations[level], ngrams[level - 1], level, totals, buckets
            ),
            "backoffs",
        )
        for level in range(1, order)
    ]
    return KatzModel(
        [table.drop("suffix_count") for table in ngrams], backoffs, buckets, totals
    )


def good_turing_losses(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the Katz discount to subtract from each count from 0 to `MAX_DISCOUNTED_COUNT + 1`.

    `counts_of_counts[r]` is the number of distinct n-grams with count `r`.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = (
            (MAX_DISCOUNTED_COUNT + 1)
            * counts_of_counts[MAX_DISCOUNTED_COUNT + 1]
            / counts_of_counts[1]
        )
        turing_counts = (
            (counts + 1) * counts_of_counts[counts + 1] / counts_of_counts[counts]
        )
        discounts = (counts - turing_counts) / (1 - cutoff_ratio)
    is_valid = (discounts > 0) & (discounts < counts) & (cutoff_ratio < 1)
    return np.concatenate(
        [[0], np.where(is_valid, discounts, _FALLBACK_LOSS), [_TOKEN_LOSS]]
    )


@dataclass(frozen=True)
class _CountsOfCounts:
    """A histogram of n-gram counts (`kinds`, whose last bin covers all higher counts) and their sum (`tokens`)."""

    kinds: np.ndarray
    tokens: int

    @classmethod
    def of(cls, ngrams: DataFrame) -> "_CountsOfCounts":
        histogram = np.zeros(MAX_DISCOUNTED_COUNT + 3, np.int64)

        def compute_partial_histograms(batches: Batches) -> Batches:
            for batch in batches:
                for start in range(0, len(batch), 1024):
                    values, frequencies = np.unique(
                        *unpack_columns(batch[start : start + 1024], "count"),
                        return_counts=True,
                    )
                    yield pa.record_batch({"count": values, "number": frequencies})

        partial_histograms = ngrams.select("count").mapInArrow(
            compute_partial_histograms, "count long, number long"
        )
        by_count = partial_histograms.groupBy(
            F.least("count", F.lit(len(histogram) - 1))
        )
        rows = by_count.agg(
            F.sum("number"), F.sum(F.col("count") * F.col("number"))
        ).collect()
        for count, frequency, _ in rows:
            histogram[count] = frequency
        return cls(histogram, sum(token_count for *_, token_count in rows))


def _count_ngrams(
    texts: DataFrame,
    size: int,
    shorter: DataFrame | None,
    total_tokens: int,
    buckets: int,
    are_contexts: bool,
) -> DataFrame:
    """Count the n-grams of `size` words and emit each twice: as `ngram` by its own key and as `follower` by its prefix.

    N-grams are aggregated in the bucket of their suffix, co-located with that suffix's count. A hot suffix, one with
    over a sixteenth of a bucket's tokens, would cause skew, so its n-grams are partitioned by their own key and its
    count is sent to all tasks. The threshold is always high enough that at most `_MAX_HOT_SUFFIXES` can exceed it.
    """
    if shorter is None:
        shorter = texts.sparkSession.createDataFrame([], _NGRAM_SCHEMA).limit(0)
    hot = _collect_frequent_ngrams(
        total_tokens / min(16 * buckets, _MAX_HOT_SUFFIXES), shorter
    )
    count_locally = partial(
        _compute_partial_counts, size=size, hot=hot, buckets=buckets
    )
    partial_counts = texts.mapInArrow(
        count_locally, packed_schema(*_PARTIAL_COUNT_COLUMNS)
    )
    merge_counts = partial(
        _merge_partial_counts, hot=hot, buckets=buckets, are_contexts=are_contexts
    )
    schema = f"ngram struct<{_NGRAM_SCHEMA}>, follower struct<{_NGRAM_SCHEMA}>"
    return streaming_cogroup(
        shorter.drop("suffix_count"), partial_counts, "bucket", merge_counts, schema
    )


def _collect_frequent_ngrams(threshold: float, ngrams: DataFrame) -> list[np.ndarray]:
    """Collect the keys and counts of the n-grams whose count exceeds `threshold`, sorted by key."""

    def filter_frequent(batches: Batches) -> Batches:
        for chunk in rebatch_by_size(batches):
            keys, counts = unpack_columns(chunk, "key", "count")
            yield pa.record_batch(
                {"key": keys[counts > threshold], "count": counts[counts > threshold]}
            )

    frequent = (
        ngrams.select("key", "count")
        .mapInArrow(filter_frequent, "key long, count long")
        .toArrow()
    )
    return sort_by_key(*(column.to_numpy() for column in frequent.columns))


def _compute_partial_counts(
    batches: Batches, size: int, hot: list[np.ndarray], buckets: int
) -> Batches:
    hot_keys = pa.array(hot[0])
    suffix_bits = 63 - buckets.bit_length()
    for batch in slice_batches_by_text_size(batches, size=BLOCK_BYTES):
        *_, ngrams = ngrams_by_order(*tokenize(batch["text"]), size)
        keys, sort_order = sort_hashes_with_indices(ngrams.keys)
        run_bounds = find_run_boundaries(keys)
        keys = keys[run_bounds[:-1]]
        indices = sort_order[run_bounds[:-1]]
        counts = np.diff(run_bounds)
        suffixes = ngrams.suffixes[indices]
        is_hot = pc.is_in(suffixes, hot_keys).to_numpy(zero_copy_only=False)
        bucket_ids = assign_buckets(np.where(is_hot, keys, suffixes), buckets)
        # Cluster equal suffixes to improve shuffle compression.
        sort_order = argsort_hashes(
            bucket_ids << suffix_bits | suffixes & (1 << suffix_bits) - 1
        )
        columns = {
            "prefix": ngrams.prefixes[indices[sort_order]],
            "suffix": suffixes[sort_order],
            "count": counts[sort_order],
        }
        yield pa.record_batch(packed(bucket_ids[sort_order], **columns))


def _merge_partial_counts(
    shorter: pa.Table,
    partial_counts: Batches,
    hot: list[np.ndarray],
    buckets: int,
    are_contexts: bool,
) -> Batches:
    keys = prefixes = suffixes = counts = np.zeros(0, np.int64)
    for chunk in rebatch_by_size(partial_counts):
        column_pairs = zip(
            (prefixes, suffixes, counts), unpack_columns(chunk, *_PARTIAL_COUNT_COLUMNS)
        )
        prefixes, suffixes, counts = map(np.concatenate, column_pairs)
        keys, sort_order = sort_hashes_with_indices(ngram_keys(prefixes, suffixes))
        run_starts = find_run_boundaries(keys)[:-1]
        keys = keys[run_starts]
        indices = sort_order[run_starts]
        counts = np.add.reduceat(counts[sort_order], run_starts)
        prefixes = prefixes[indices]
        suffixes = suffixes[indices]
    lookup_keys, lookup_counts = map(
        np.concatenate, zip(hot, unpack_columns(shorter, "key", "count"))
    )
    suffix_counts = (
        pa.array(lookup_counts)
        .take(pc.index_in(suffixes, pa.array(lookup_keys)))
        .fill_null(0)
        .to_numpy()
    )

    # An n-gram only needs its suffix count when used as a context. Otherwise store zeros, which compress away.
    views = {
        "ngram": (keys, counts, suffix_counts * are_contexts),
        "follower": sort_by_key(prefixes, counts, suffix_counts),
    }
    for view, (key, count, suffix_count) in views.items():
        rows = to_struct_array(
            **pack_for_storage(
                assign_buckets(key, buckets),
                key=key,
                count=count,
                suffix_count=suffix_count,
            )
        )
        yield pa.record_batch(
            {
                name: rows if name == view else pa.nulls(len(rows), rows.type)
                for name in views
            }
        )


def _compute_backoff_weights(
    continuations: DataFrame,
    shorter: DataFrame,
    level: int,
    totals: Totals,
    buckets: int,
) -> DataFrame:
    """Compute the log10 back-off weight of each context of `level` words.

    The weight is the context's discounted probability mass divided by the lower-order mass of its unseen continuations.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        for chunk in rebatch_by_size(batches):
            contexts, counts, lower_counts = unpack_columns(
                chunk, "key", "count", "suffix_count"
            )
            discounts = totals.losses[level].take(counts, mode="clip")
            lower_discounts = totals.losses[level - 1].take(lower_counts, mode="clip")
            sums = sum_by_key(
                contexts, counts, lower_counts, discounts, lower_discounts
            )
            yield pa.record_batch(
                packed(
                    assign_buckets(sums[0], buckets),
                    **dict(zip(_CONTEXT_SUM_COLUMNS, sums)),
                )
            )

    def compute_bucket_weights(
        bucket_ngrams: pa.Table, partial_sums: Batches
    ) -> Batches:
        sums = [np.zeros(0, np.int64)] * len(_CONTEXT_SUM_COLUMNS)
        for chunk in rebatch_by_size(partial_sums):
            chunk_sums = unpack_columns(
                chunk, *_CONTEXT_SUM_COLUMNS[:3]
            ) + unpack_columns(chunk, *_CONTEXT_SUM_COLUMNS[3:], dtype=np.float64)
            sums = sum_by_key(*map(np.concatenate, zip(sums, chunk_sums)))
        contexts, counts, lower_counts, discounts, lower_discounts = sums
        lower_total = totals.tokens
        if level > 1:
            # Each context is a lower-order n-gram, whose entry stores its suffix count. The exception is start-of-text
            # padding, whose suffix (shorter padding) has the same count as the padding itself.
            suffix_counts = lookup_sorted(
                contexts,
                *sort_by_key(*unpack_columns(bucket_ngrams, "key", "suffix_count")),
            )
            lower_total = np.where(suffix_counts > 0, suffix_counts, counts)
        lower_unseen_mass = (lower_total - lower_counts + lower_discounts) / lower_total
        weights = np.log10(discounts / counts / lower_unseen_mass)
        yield pa.record_batch(
            pack_for_storage(
                assign_buckets(contexts, buckets), context=contexts, backoff=weights
            )
        )

    partial_sums = continuations.mapInArrow(
        compute_partial_sums, packed_schema(*_CONTEXT_SUM_COLUMNS)
    )
    context_ngrams = shorter if level > 1 else shorter.limit(0)
    return streaming_cogroup(
        context_ngrams,
        partial_sums,
        "bucket",
        compute_bucket_weights,
        packed_schema("context", "backoff"),
    )


def _convert_legacy_tables(
    ngrams: list[DataFrame], backoffs: list[DataFrame], buckets: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Convert tables saved in the legacy layout (lists of prefixes, suffixes and counts) to the packed format."""

    def pack_counts(batches: Batches) -> Batches:
        for batch in batches:
            prefixes, suffixes, counts = (
                batch[name].flatten().to_numpy()
                for name in ("prefix", "suffix", "count")
            )
            keys, counts = sort_by_key(ngram_keys(prefixes, suffixes), counts)
            yield pa.record_batch(
                pack_for_storage(assign_buckets(keys, buckets), key=keys, count=counts)
            )

    def pack_backoffs(batches: Batches) -> Batches:
        for batch in batches:
            keys, weights = sort_by_key(
                batch["prefix"].to_numpy(), batch["backoff"].to_numpy()
            )
            yield pa.record_batch(
                pack_for_storage(
                    assign_buckets(keys, buckets), context=keys, backoff=weights
                )
            )

    return (
        [
            table.mapInArrow(pack_counts, packed_schema("key", "count"))
            for table in ngrams
        ],
        [
            table.mapInArrow(pack_backoffs, packed_schema("context", "backoff"))
            for table in backoffs
        ],
    )
