"""Exact substring deduplication with sharded Aho-Corasick automata.

1. **Generate candidates.** Each sliding window of words is represented by its *minimiser*, the n-gram in it with the
   smallest hash. Adjacent windows usually share a minimiser, so only about one row per thirteen words is shuffled. A
   window whose minimiser is selected nowhere else cannot be a duplicate; the remaining spans are the *excerpts*.
2. **Verify.** Identical excerpts are grouped and all their windows are counted by a 128-bit hash. Runs of windows
   that occur at least twice are the repeated *passages*.
3. **Match.** Documents are partitioned into small shards. Each shard compiles the passages verified in its excerpts
   into one automaton, and streams its full documents through it to find every occurrence.

Counting uses partial aggregation and a passage is sent to each shard only once, so even a passage that appears in a
third of all documents causes no task skew.
"""

from collections.abc import Sequence
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.llm.arrays import (
    NOT_WHITE_SPACE,
    Spans,
    Texts,
    counts_to_offsets,
    coverage_mask,
    find_run_boundaries,
    to_list_array,
    ranges,
    rolling_reduce,
    to_struct_array,
    find_true_runs,
)
from linebook.llm.dealing import partition_documents
from linebook.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    slice_batches_by_text_size,
    store,
    streaming_cogroup,
    text_or_empty,
    unpack_row,
    with_row_schema,
)
from linebook.operators.skew import salted_join

WINDOW_WORDS = 35

# An automaton uses about 40x the memory of its passages, whose size is bounded by the shard's text size.
SHARD_BYTES = 1 << 18

_EXCERPT_KEY = ["excerpt_high", "excerpt_low"]
_OCCURRENCE_SCHEMA = "first int, windows int, copies long"

# Long passages are compiled in overlapping chunks of this many windows, which bounds the depth of the automaton.
_WINDOWS_PER_PATTERN = 1000


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including
    the first. Adds `n_words`, `n_removed`, `removed_spans` (zero-based word offsets, `start` and exclusive `end`) and
    `kept_text`, the text without the removed words and their trailing whitespace. Null texts and texts shorter than
    `window` words are unchanged. Duplicate rows count as repeats too, and ids do not affect the result.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    partitioned = partition_documents(
        docs.withColumn("text", F.col("text").cast("string")), shard_bytes
    )
    rows = partitioned.rows
    shard = partitioned.part.alias("shard")
    excerpts = _find_candidate_excerpts(
        rows.select(*DOCUMENT_KEY, "row.text").withColumn("text", text_or_empty()),
        window,
    )
    hash_cols = [F.xxhash64(F.lit(name), "text").alias(name) for name in _EXCERPT_KEY]
    excerpts = store(excerpts.select(shard, *hash_cols, "text"), "excerpts")
    passages = store(_find_repeated_passages(excerpts, window), "passages")

    shard_excerpts = excerpts.select("shard", *_EXCERPT_KEY).distinct()
    patterns = salted_join(
        shard_excerpts, passages, on=_EXCERPT_KEY, spread_by=["shard"]
    ).select("shard", "text")
    schema = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"
    remove_fn = partial(_remove_in_shard, window=window)
    cleaned = streaming_cogroup(
        patterns,
        rows.select(shard, "row"),
        "shard",
        remove_fn,
        with_row_schema(rows, schema),
    )
    return unpack_row(cleaned, "n_words", "n_removed", "removed_spans", "kept_text")


def _find_candidate_excerpts(texts: DataFrame, window: int) -> DataFrame:
    """Return the document spans that may contain duplicate windows."""
    schema = f"minimiser long, id long, text_hash long, {_OCCURRENCE_SCHEMA}"
    occurrences = texts.mapInArrow(
        partial(_minimiser_occurrences, window=window), schema
    )
    return _drop_unique_occurrences(
        texts, occurrences, ["minimiser"], DOCUMENT_KEY, window
    )


def _find_repeated_passages(excerpts: DataFrame, window: int) -> DataFrame:
    """Return the spans of the distinct excerpts in which every window is a verified duplicate."""
    distinct = store(
        excerpts.groupBy(*_EXCERPT_KEY, "text").agg(F.count("*").alias("copies")),
        "distinct-excerpts",
    )
    schema = f"high long, low long, excerpt_high long, excerpt_low long, {_OCCURRENCE_SCHEMA}"
    occurrences = distinct.mapInArrow(
        partial(_window_occurrences, window=window), schema
    )
    return _drop_unique_occurrences(
        distinct.drop("copies"), occurrences, ["high", "low"], _EXCERPT_KEY, window
    )


def _drop_unique_occurrences(
    texts: DataFrame,
    occurrences: DataFrame,
    hash_cols: Sequence[str],
    key: Sequence[str],
    window: int,
) -> DataFrame:
    """Drop the windows of occurrences whose hash appears only once, and return the remaining text spans."""
    # For a hash that occurs once, min() of each column recovers that occurrence. This avoids a skewed join on the hash.
    min_exprs = [F.min(name).alias(name) for name in (*key, "first", "windows")]
    unique = (
        occurrences.groupBy(*hash_cols)
        .agg(F.sum("copies").alias("copies"), *min_exprs)
        .filter(F.col("copies") == 1)
    )
    unique_by_text = unique.groupBy(*key).agg(
        F.collect_list(F.struct("first", "windows")).alias("lone")
    )
    extract_fn = partial(_extract_remaining_spans, key=key, window=window)
    return texts.join(unique_by_text, key, "left").mapInArrow(
        extract_fn, f"{key[0]} long, {key[1]} long, text binary"
    )


def _minimiser_occurrences(batches: Batches, window: int) -> Batches:
    """Emit one row per run of windows that share the same minimiser at the same position."""
    ngram_size = max(1, window // 3)
    position_mask = np.uint64(0xFFFFFFFF)
    for batch in slice_batches_by_text_size(batches):
        texts = Texts.of(batch["text"])
        words = texts.words()
        ngram_hashes = rolling_reduce(texts.hashes(words), ngram_size)
        # Break ties by earliest position, so identical windows always select minimisers at different positions.
        sort_keys = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        starts = words.window_starts(window)
        min_positions = (
            rolling_reduce(sort_keys, window - ngram_size + 1, np.minimum)[starts]
            & position_mask
        )
        runs = find_run_boundaries(min_positions)
        columns = _build_occurrence_columns(
            batch,
            DOCUMENT_KEY,
            words,
            starts[runs[:-1]],
            np.diff(runs),
            np.ones(len(batch), np.int64),
        )
        yield pa.record_batch(
            {
                "minimiser": ngram_hashes[min_positions[runs[:-1]]].view(np.int64),
                **columns,
            }
        )


def _window_occurrences(batches: Batches, window: int) -> Batches:
    """Emit one row per window, with its 128-bit hash and position."""
    for batch in slice_batches_by_text_size(batches):
        texts = Texts.of(batch["text"])
        words = texts.words()
        starts = words.window_starts(window)
        high, low = (
            rolling_reduce(texts.hashes(words, seed), window)[starts].view(np.int64)
            for seed in (2, 3)
        )
        columns = _build_occurrence_columns(
            batch,
            _EXCERPT_KEY,
            words,
            starts,
            np.ones_like(starts),
            batch["copies"].to_numpy(),
        )
        yield pa.record_batch({"high": high, "low": low, **columns})


def _build_occurrence_columns(
    batch: pa.RecordBatch,
    key: Sequence[str],
    words: Spans,
    starts: np.ndarray,
    window_counts: np.ndarray,
    copies: np.ndarray,
) -> dict:
    text_idx = words.owners[starts]
    span_cols = {
        "first": (starts - words.bounds[text_idx]).astype(np.int32),
        "windows": window_counts.astype(np.int32),
    }
    return (
        {name: batch[name].take(text_idx) for name in key}
        | span_cols
        | {"copies": copies[text_idx]}
    )


def _extract_remaining_spans(
    batches: Batches, key: Sequence[str], window: int
) -> Batches:
    for batch in slice_batches_by_text_size(batches):
        texts = Texts.of(batch["text"])
        words = texts.words()
        run_starts, window_counts = (
            field.to_numpy() for field in batch["lone"].flatten().flatten()
        )
        text_starts = np.repeat(
            words.bounds[:-1],
            pc.list_value_length(batch["lone"]).fill_null(0).to_numpy(),
        )
        keep_mask = np.zeros(len(words.starts), bool)
        keep_mask[words.window_starts(window)] = True
        keep_mask[ranges(text_starts + run_starts, window_counts)] = False
        starts, ends = find_true_runs(keep_mask)
        span_texts = texts.cut(words.starts[starts], words.ends[ends + window - 2])
        yield pa.record_batch(
            {name: batch[name].take(words.owners[starts]) for name in key}
            | {"text": span_texts}
        )


class PassageFinder:
    """An Aho-Corasick automaton that matches passages on word boundaries, ignoring whitespace differences.

    Each word is encoded as its index in the passage vocabulary, using fixed-width base-32 digits. Every digit
    position has its own alphabet, so matches align with word boundaries and states have a low branching factor.
    """

    def __init__(self, passages: pa.Array, window: int):
        texts = Texts.of(pc.unique(passages))
        words = texts.words()
        encoded = _word_array(texts, words).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._digits = max(1, -(-len(self._vocabulary).bit_length() // 5))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        symbols = self._spell(encoded.indices.to_numpy())
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            for chunk_start in range(start, end - window + 1, _WINDOWS_PER_PATTERN):
                chunk_end = min(chunk_start + _WINDOWS_PER_PATTERN + window - 1, end)
                self._automaton.add_word(
                    symbols[chunk_start * self._digits : chunk_end * self._digits]
                )
        self._automaton.make_automaton()

    def covered_words(self, texts: Texts, words: Spans) -> np.ndarray:
        """Return a boolean mask of the words covered by a passage match."""
        if not len(self._automaton):
            return np.zeros(len(words.starts), bool)
        word_ids = pc.index_in(_word_array(texts, words), self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        symbols = self._spell(word_ids.to_numpy())
        bounds = (words.bounds * self._digits).tolist()
        matches = (
            (start + last + 1 - length, start + last + 1)
            for start, end in zip(bounds, bounds[1:])
            for last, length in self._automaton.iter(symbols[start:end])
        )
        match_bounds = (
            np.fromiter(chain.from_iterable(matches), np.int64) // self._digits
        )
        return coverage_mask(match_bounds[::2], match_bounds[1::2], len(words.starts))

    def _spell(self, word_ids: np.ndarray) -> str:
        digits = [
            (word_ids >> 5 * pos & 31).astype(np.uint8) + (32 * pos + 1)
            for pos in range(self._digits)
        ]
        return np.stack(digits, axis=1).tobytes().decode("latin-1")


def _word_array(texts: Texts, words: Spans) -> pa.Array:
    offsets = counts_to_offsets(words.ends - words.starts).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(texts.codes[texts.is_among(NOT_WHITE_SPACE)]),
    ]
    return pa.Array.from_buffers(pa.binary(), len(words.starts), buffers)


def _remove_in_shard(passages: pa.Table, documents: Batches, window: int) -> Batches:
    finder = PassageFinder(passages["text"].combine_chunks(), window)
    text_batches = (
        pa.record_batch({"row": batch["row"], "text": batch["row"].field("text")})
        for batch in documents
    )
    for batch in slice_batches_by_text_size(text_batches):
        texts = Texts.of(batch["text"])
        words = texts.words()
        # Insert a False sentinel after each text so removed runs do not merge across adjacent texts.
        starts, ends = find_true_runs(
            np.insert(finder.covered_words(texts, words), words.bounds[1:], False)
        )
        text_starts = words.bounds + np.arange(len(words.bounds))
        runs = Spans(starts, ends, np.searchsorted(starts, text_starts))
        text_idx = runs.owners
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_words": words.counts,
                "n_removed": np.diff(counts_to_offsets(ends - starts)[runs.bounds]),
                "removed_spans": to_list_array(
                    runs.bounds,
                    to_struct_array(
                        start=starts - text_starts[text_idx],
                        end=ends - text_starts[text_idx],
                    ),
                ),
                "kept_text": pc.if_else(
                    batch["text"].is_valid(),
                    _remove_word_spans(
                        texts, words, starts - text_idx, ends - text_idx, text_idx
                    ),
                    None,
                ),
            }
        )


def _remove_word_spans(
    texts: Texts,
    words: Spans,
    starts: np.ndarray,
    ends: np.ndarray,
    text_idx: np.ndarray,
) -> pa.Array:
    """Remove the given disjoint word spans, and their trailing whitespace, from the texts."""
    text_ends = texts.bounds[1:] - 1
    byte_starts = words.starts[starts]
    lengths = (
        np.minimum(np.append(words.starts, len(texts.data))[ends], text_ends[text_idx])
        - byte_starts
    )
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[text_ends] = keep_mask[ranges(byte_starts, lengths)] = False
    sizes = (
        np.diff(texts.bounds)
        - 1
        - np.bincount(text_idx, lengths, len(texts)).astype(np.int64)
    )
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(texts.codes[keep_mask]),
    ]
    return pa.Array.from_buffers(pa.string(), len(texts), buffers)
