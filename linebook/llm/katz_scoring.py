"""Score texts by their probability under a `KatzModel`.

The model tables are never broadcast. Each block of documents looks up its distinct n-grams in the model's buckets and
then evaluates the back-off recursion for every token, as in Brants et al., "Large language models in machine
translation" (2007). A frequent word thus costs one lookup per block, however often it occurs.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.llm.arrays import counts_to_offsets, find_run_boundaries, lookup_sorted
from linebook.llm.dealing import partition_documents
from linebook.llm.frames import Batches, store, streaming_cogroup, text_or_empty
from linebook.llm.katz import BLOCK_BYTES, KatzModel, Totals
from linebook.llm.ngrams import (
    NGrams,
    assign_buckets,
    sort_by_key,
    cells,
    ngrams_by_order,
    sort_hashes_with_indices,
    rebatch_by_size,
    packed,
    packed_schema,
    tokenize,
    unpack_columns,
)

# Number of scoring passes. Each pass reshuffles the model and frees its shuffle files for the next.
PASSES = 3


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    block_bytes: int = BLOCK_BYTES,
    passes: int = PASSES,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `score` and `unigram_score` for each row, dropping other input columns.

    `score` is the log10 probability of the whole text, including its end token. `unigram_score` is the same under a
    unigram model with add-0.5 smoothing, a baseline for the gain from context. `n_known` counts the tokens seen in
    training. A null text is treated as empty. Duplicate rows and rows with a null id each get an output row.
    """
    partitioning = partition_documents(
        docs.select(F.col("doc_id").cast("long"), text_or_empty()), block_bytes
    )
    partitioned_docs = partitioning.rows.select(
        partitioning.part.alias("block"), "row.*"
    )
    blocks_per_pass = max(
        -(-partitioning.parts // passes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    scores = [
        store(
            _score_blocks(
                partitioned_docs.filter(
                    F.col("block").between(start, start + blocks_per_pass - 1)
                ),
                model,
            ),
            "text-scores",
        )
        for start in range(0, partitioning.parts, blocks_per_pass)
    ]
    # Duplicate rows are scored once, so explode the scores back to one per input row.
    exploded_scores = reduce(DataFrame.union, scores).withColumn(
        "copies", F.explode(F.array_repeat(F.lit(True), "copies"))
    )
    return exploded_scores.drop("copies")


def _score_blocks(partitioned_docs: DataFrame, model: KatzModel) -> DataFrame:
    totals, buckets = model.totals, model.buckets

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.sort(
            np.concatenate(_build_lookup_keys(*_extract_block_ngrams(block, totals)))
        )
        keys = keys[find_run_boundaries(keys)[:-1]]
        requests = packed(assign_buckets(keys, buckets), key=keys)
        return pa.table(
            requests | {"block": pa.repeat(block["block"][0], len(requests["bucket"]))}
        )

    def evaluate(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _evaluate_block(block, responses.sort_by("bucket"), totals)

    # Deduplicate rows to keep each block within its target size.
    blocks = (
        partitioned_docs.repartition("block")
        .groupBy(*partitioned_docs.columns)
        .agg(F.count("*").cast("int").alias("copies"))
    )
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, f"{packed_schema('key')}, block long"
    )
    entries = reduce(DataFrame.union, model.ngrams)
    entries = entries.selectExpr(
        "*", "cast(NULL AS binary) AS context", "cast(NULL AS binary) AS backoff"
    )
    for table in model.backoffs:
        entries = entries.unionByName(table, allowMissingColumns=True)
    schema = f"block long, {packed_schema('tagged_count', 'backoff')}"
    responses = streaming_cogroup(entries, requests, "bucket", _serve_lookups, schema)
    schema = "doc_id long, n_tokens long, n_known long, score double, unigram_score double, copies int"
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(evaluate, schema)
    )


def _extract_block_ngrams(
    block: pa.Table, totals: Totals
) -> tuple[list[NGrams], np.ndarray]:
    tokens, offsets = tokenize(block["text"].combine_chunks())
    return list(ngrams_by_order(tokens, offsets, len(totals.losses))), offsets


def _build_lookup_keys(
    ngrams_per_order: list[NGrams], offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the n-gram keys of each order, then the keys of the start-of-text padding contexts (not n-grams)."""
    return [
        *(ngrams.keys for ngrams in ngrams_per_order),
        np.array(
            [ngrams.prefixes[offsets[0]] for ngrams in ngrams_per_order[1:]], np.int64
        ),
    ]


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank in ascending order, which is its index in the lookup responses."""
    (sorted_keys, sort_order), ranks = sort_hashes_with_indices(keys), np.zeros(
        len(keys), np.int32
    )
    run_lengths = np.diff(find_run_boundaries(sorted_keys))
    ranks[sort_order] = np.repeat(
        np.arange(len(run_lengths), dtype=np.int32), run_lengths
    )
    return ranks


def _serve_lookups(entries: pa.Table, requests: Batches) -> Batches:
    """Look up the count and back-off weight of each requested key, in request order. Missing values default to 0.

    Weights are sparse, so only existing ones are sent. `tagged_count` is twice the count, plus one if the key has a
    weight.
    """
    counts = sort_by_key(*unpack_columns(entries, "key", "count"))
    contexts, weights = sort_by_key(
        *unpack_columns(entries, "context"),
        *unpack_columns(entries, "backoff", dtype=np.float64),
    )
    is_context = np.ones(len(contexts), np.int8)
    for chunk in rebatch_by_size(requests):
        (keys,) = unpack_columns(chunk, "key")
        offsets = counts_to_offsets(
            pc.binary_length(chunk["key"]).to_numpy() // keys.itemsize
        )
        # Lookups are several times faster with sorted keys.
        (sorted_keys, sort_order), tagged_counts = sort_hashes_with_indices(
            keys
        ), np.empty_like(keys)
        tagged_counts[sort_order] = 2 * lookup_sorted(
            sorted_keys, *counts
        ) + lookup_sorted(sorted_keys, contexts, is_context)
        context_indices = np.flatnonzero(tagged_counts & 1 == 1)
        columns = cells(offsets, tagged_count=tagged_counts)
        columns |= cells(
            np.searchsorted(context_indices, offsets),
            backoff=lookup_sorted(keys[context_indices], contexts, weights),
        )
        yield pa.record_batch(
            {name: chunk[name].combine_chunks() for name in ("block", "bucket")}
            | columns
        )


def _evaluate_block(block: pa.Table, responses: pa.Table, totals: Totals) -> pa.Table:
    """Run the back-off recursion for all tokens of a block at once, from unigrams upwards."""
    ngrams_per_order, offsets = _extract_block_ngrams(block, totals)
    lookup_keys = _build_lookup_keys(ngrams_per_order, offsets)
    ranks = _dense_ranks(np.concatenate(lookup_keys))
    *ngram_indices, padding_indices = np.split(
        ranks, counts_to_offsets(list(map(len, lookup_keys)))[1:-1]
    )
    (tagged_counts,), (weights,) = unpack_columns(
        responses, "tagged_count"
    ), unpack_columns(responses, "backoff", dtype=np.float64)
    counts = tagged_counts >> 1
    backoffs = np.zeros(len(tagged_counts))
    backoffs[tagged_counts & 1 == 1] = weights

    def compute_log_probs(
        level: int, context_counts: np.ndarray | int, fallback: np.ndarray | float
    ) -> np.ndarray:
        ngram_counts = counts[ngram_indices[level]]
        discounted = ngram_counts - totals.losses[level].take(ngram_counts, mode="clip")
        probs = np.where(
            ngram_counts > 0, discounted / np.maximum(context_counts, 1), 1
        )
        return np.where(ngram_counts > 0, np.log10(probs), fallback)

    log_probs = compute_log_probs(
        0, totals.tokens, np.log10(totals.unseen_mass / (totals.vocabulary + 1))
    )
    for level in range(1, len(ngrams_per_order)):
        context_indices = np.roll(ngram_indices[level - 1], 1)
        context_indices[offsets[:-1]] = padding_indices[level - 1]
        context_counts = counts[context_indices]
        context_counts[offsets[:-1]] = totals.texts
        log_probs = compute_log_probs(
            level, context_counts, backoffs[context_indices] + log_probs
        )

    word_counts = counts[ngram_indices[0]]
    unigram_log_probs = np.log10(
        (word_counts + 0.5) / (totals.tokens + 0.5 * (totals.vocabulary + 1))
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(word_counts > 0, offsets[:-1], dtype=np.int64),
            "score": np.add.reduceat(log_probs, offsets[:-1]),
            "unigram_score": np.add.reduceat(unigram_log_probs, offsets[:-1]),
            "copies": block["copies"],
        }
    )
