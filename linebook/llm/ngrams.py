"""Hashed word n-grams of texts, and a packed row format for shuffling them.

An n-gram is identified by a 64-bit `key` derived from the keys of its `prefix` (all words but the last) and `suffix`
(all words but the first). Shuffles transfer one row per source and bucket rather than one row per n-gram.
Values are packed into binary cells, which Spark copies in bulk, whereas arrays are converted element by element.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from linebook.llm.arrays import (
    Texts,
    counts_to_offsets,
    combine,
    find_run_boundaries,
    hash_words,
    to_struct_array,
    text_slices,
)

# End-of-text and start-padding tokens. Both contain a space, so they cannot match a real word.
_END, _START = hash_words(["< end>", "< start>"]).view(np.int64)

# Most counts fit in one byte. This sentinel marks a count that is stored in the `large` field instead.
_LARGE_COUNT = 255

# Parquet is read in batches of a few thousand rows, so stored rows must stay small.
_VALUES_PER_STORED_ROW = 1024

_CHUNK_BYTES = 1 << 24
_KEYS_IN_CACHE = 1 << 14


@dataclass(frozen=True)
class NGrams:
    """N-grams of a single order, one ending at each token in a batch of texts."""

    prefixes: np.ndarray
    suffixes: np.ndarray
    keys: np.ndarray


def ngram_keys(prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    keys = np.empty(len(prefixes), np.uint64)
    for start in range(0, len(keys), _KEYS_IN_CACHE):
        block = slice(start, start + _KEYS_IN_CACHE)
        keys[block] = combine(
            prefixes[block].view(np.uint64), suffixes[block].view(np.uint64)
        )
    return keys.view(np.int64)


def tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of ASCII-lowercased words, with an end token after each text, and the offsets of the texts."""
    tokens, counts = [], []
    for text_slice in text_slices(column):
        texts = Texts.of(column[text_slice]).lowered()
        words = texts.words()
        tokens.append(
            np.insert(texts.hashes(words).view(np.int64), words.bounds[1:], _END)
        )
        counts.append(words.counts + 1)
    return np.concatenate(tokens), counts_to_offsets(np.concatenate(counts))


def ngrams_by_order(
    tokens: np.ndarray, bounds: np.ndarray, max_order: int
) -> Iterator[NGrams]:
    """Yield the n-grams of orders 1 to `max_order`. A unigram has prefix 0 and its token as the suffix."""
    prefixes = np.zeros_like(tokens)
    suffixes = tokens
    padding = np.array([_START])
    for _ in range(max_order):
        keys = ngram_keys(prefixes, suffixes)
        yield NGrams(prefixes, suffixes, keys)
        padding = ngram_keys(padding, padding)
        prefixes, suffixes = np.roll(keys, 1), keys
        prefixes[bounds[:-1]] = padding


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition keys into equal-width buckets, so that sorted keys are also sorted by bucket."""
    return ((keys >> 32) + (1 << 31)) * buckets >> 32


def packed_schema(*names: str) -> str:
    """Return the DDL schema of packed rows. Columns ending in `count` hold counts; others hold any 64-bit values."""
    column_types = (
        "struct<small: binary, large: binary>" if _is_count_column(name) else "binary"
        for name in names
    )
    return ", ".join(["bucket long", *map(" ".join, zip(names, column_types))])


def packed(
    buckets: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Pack the column values into one row per run of equal `buckets`."""
    bounds = find_run_boundaries(buckets)
    return {"bucket": buckets[bounds[:-1]]} | cells(bounds, **columns)


def pack_for_storage(
    buckets: np.ndarray, **columns: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Pack values like `packed`, but split long runs across multiple rows."""
    bounds = np.union1d(
        find_run_boundaries(buckets), np.arange(0, len(buckets), _VALUES_PER_STORED_ROW)
    )
    return {"bucket": buckets[bounds[:-1]]} | cells(bounds, **columns)


def cells(bounds: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Build packed columns in which row `i` holds `values[bounds[i] : bounds[i + 1]]`."""
    return {
        name: (_encode_count_cells if _is_count_column(name) else _encode_binary_cells)(
            bounds, values
        )
        for name, values in columns.items()
    }


def unpack_columns(
    rows: pa.Table | pa.RecordBatch, *names: str, dtype: type = np.int64
) -> list[np.ndarray]:
    """Decode each named packed column into a flat array."""

    def decode_column(name: str) -> np.ndarray:
        chunks = rows[name].chunks if isinstance(rows, pa.Table) else [rows[name]]
        if not _is_count_column(name):
            return _decode_binary_cells(chunks, dtype)
        counts = _decode_binary_cells(
            [chunk.field("small") for chunk in chunks], np.uint8
        ).astype(np.int64)
        counts[counts == _LARGE_COUNT] = _decode_binary_cells(
            [chunk.field("large") for chunk in chunks], np.int64
        )
        return counts

    return list(map(decode_column, names))


def _is_count_column(name: str) -> bool:
    return name.endswith("count")


def _encode_binary_cells(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def _encode_count_cells(bounds: np.ndarray, counts: np.ndarray) -> pa.Array:
    small_counts = np.minimum(counts, _LARGE_COUNT).astype(np.uint8)
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return to_struct_array(
        small=_encode_binary_cells(bounds, small_counts),
        large=_encode_binary_cells(
            np.searchsorted(large_indices, bounds), counts[large_indices]
        ),
    )


def _decode_binary_cells(chunks: list[pa.Array], dtype: type) -> np.ndarray:
    def get_data_buffer(chunk: pa.Array) -> pa.Buffer:
        _, offsets, data = chunk.buffers()
        start, end = np.frombuffer(offsets, np.int32, chunk.offset + len(chunk) + 1)[
            [chunk.offset, -1]
        ].tolist()
        return data[start:end]

    non_null_chunks = (
        chunk.drop_null().cast(pa.binary())
        for chunk in chunks
        if chunk.null_count < len(chunk)
    )
    return np.frombuffer(b"".join(map(get_data_buffer, non_null_chunks)), dtype)


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup packed rows into tables of about `_CHUNK_BYTES`, regardless of the input batch sizes."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        step = max(len(batch) * _CHUNK_BYTES // (4 * batch.nbytes + 1), 1)
        for start in range(0, len(batch), step):
            buffered.append(batch[start : start + step])
            buffered_bytes += buffered[-1].nbytes
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.Table.from_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by the per-key sums of each value column."""
    keys, order = sort_hashes_with_indices(keys)
    group_starts = find_run_boundaries(keys)[:-1]
    return [
        keys[group_starts],
        *(np.add.reduceat(column[order], group_starts) for column in values),
    ]


def sort_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the keys in ascending order, followed by each value column reordered to match."""
    keys, order = sort_hashes_with_indices(keys)
    return [keys, *(column[order] for column in values)]


def sort_hashes_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices, several times faster than `np.sort` and `np.argsort`.

    Sorting with each key's index in its low bits leaves few keys out of order, so the final merge sort is cheap.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    keys = keys[order]
    if np.any(keys[1:] < keys[:-1]):
        fixup_order = np.argsort(keys, kind="stable")
        return keys[fixup_order], order[fixup_order]
    return keys, order


def argsort_hashes(keys: np.ndarray) -> np.ndarray:
    return sort_hashes_with_indices(keys)[1]
