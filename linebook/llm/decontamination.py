"""Detect benchmark items in a corpus, whether verbatim or re-parameterised with other numbers, units and names.

Items and documents are normalised to canonical templates, and their token windows are joined by hash. Windows with
the same offset between item and document form an *alignment*. It counts only if its slots are substituted consistently,
as they are when a question is rewritten: each item value has a single replacement, and distinct names stay distinct.

Each text has two tokenization *variants* (the `reading` column). In one, every name and number is a single placeholder,
regardless of its word count. In the other, names are plain words, since they cannot be detected in all-uppercase or
all-lowercase text. A fixed-size Bloom filter over the item windows drops nearly all other windows map-side, so only
likely matches reach the join. *Boilerplate* windows, such as a prefix that many questions share, are compared only
where another window of the item has matched.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.llm.arrays import counts_to_offsets, to_list_array, ranges, rolling_reduce
from linebook.llm.canonical import NAME, WORD, Tokens
from linebook.llm.frames import (
    DOCUMENT_KEY,
    Batches,
    document_key,
    slice_batches_by_text_size,
    store,
    unpack_row,
    valid_text,
    pack_row,
)
from linebook.operators.skew import salted_join

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13

# Shorter token sequences occur in many texts by chance, so items below this length are skipped.
MIN_ITEM_TOKENS = 5

_BITMAP_BITS = 1 << 25
_ITEM_KEY = ["item_hash", "item_tokens"]
_WINDOW_SCHEMA = "window long, place int, values array<long>"


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Add a `contaminated` flag and `overlaps`, the `benchmark` items (`item_id`, `text`) found in each document.

    A document contains an item if matching windows cover `min_tokens` of the item's tokens, or all of a shorter item.
    Quotations match regardless of case and punctuation. Each overlap has the `item_id`, its `item_tokens`, the
    `matched_tokens` and how many of those are `changed_slots`, taken from the variant with the fewest unmatched tokens.
    Overlaps are sorted by item. Null and empty texts on either side never match, nor do items shorter than
    `MIN_ITEM_TOKENS`. Duplicate items count once, and duplicate documents get the same result.
    """
    flagged = _join_overlaps(docs, benchmark, window, min_tokens, "left").withColumns(
        {
            "contaminated": F.col("overlaps").isNotNull(),
            "overlaps": F.coalesce("overlaps", F.array()),
        }
    )
    return unpack_row(flagged, "contaminated", "overlaps")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Drop the rows that `find_benchmark_overlaps` would flag, leaving the rest unchanged."""
    return unpack_row(_join_overlaps(docs, benchmark, window, min_tokens, "left_anti"))


def _join_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, min_tokens: int, how: str
) -> DataFrame:
    if window < MIN_ITEM_TOKENS:
        raise ValueError(f"a window has at least {MIN_ITEM_TOKENS} tokens")
    text = valid_text()
    items = benchmark.select(F.col("item_id").cast("long"), text).distinct()
    items = items.withColumn("item_hash", F.xxhash64("item_id", "text"))
    schema = f"item_id long, item_hash long, item_tokens int, reading int, {_WINDOW_SCHEMA}, kinds array<tinyint>"
    item_windows = store(
        items.mapInArrow(partial(_extract_item_windows, window=window), schema),
        "benchmark-windows",
    )
    item_windows = store(
        _flag_boilerplate_windows(item_windows, min_tokens), "marked-windows"
    )

    prefilter = partial(
        _extract_candidate_windows, bitmap=_WindowBitmap.of(item_windows)
    )
    doc_windows = docs.select(*document_key(), text).mapInArrow(
        prefilter, f"id long, text_hash long, {_WINDOW_SCHEMA}"
    )
    doc_windows = store(doc_windows.distinct(), "document-windows")
    matches = _match_windows(
        doc_windows.withColumnsRenamed({"place": "doc_place", "values": "doc_values"}),
        item_windows,
    )
    overlaps = store(
        _aggregate_overlaps(_consistent_matches(matches), min_tokens), "overlaps"
    )
    return docs.select(*document_key(), pack_row()).join(overlaps, DOCUMENT_KEY, how)


def _required_token_count(min_tokens: int) -> Column:
    return F.least(F.lit(min_tokens), "item_tokens")


def _flag_boilerplate_windows(windows: DataFrame, min_tokens: int) -> DataFrame:
    """Add each window's token positions (`places`) and a boilerplate flag (`is_stock`).

    An item's boilerplate windows are those most frequent in the benchmark, limited so that together they cover too few
    tokens for an overlap. A document that contains the item therefore always matches a non-boilerplate window.
    """
    with_positions = windows.withColumn(
        "places", F.sequence("place", F.col("place") + F.size("values") - 1)
    )
    window_counts = windows.groupBy("window").agg(F.count("*").alias("uses"))
    counted = salted_join(
        with_positions, window_counts, on=["window"], spread_by=_ITEM_KEY
    )
    tokens = counted.select(*_ITEM_KEY, "uses", F.explode("places").alias("token"))
    max_counts = tokens.groupBy(*_ITEM_KEY, "token").agg(F.max("uses").alias("uses"))
    cutoff = F.element_at(
        F.sort_array(F.collect_list("uses"), asc=False),
        _required_token_count(min_tokens),
    )
    cutoffs = max_counts.groupBy(*_ITEM_KEY).agg(cutoff.alias("limit"))
    return counted.join(cutoffs, _ITEM_KEY).select(
        *with_positions.columns, (F.col("uses") > F.col("limit")).alias("is_stock")
    )


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return all matching windows for document-item pairs that share at least one non-boilerplate window."""
    boilerplate = item_windows.filter("is_stock")
    distinctive = item_windows.filter(~F.col("is_stock"))
    distinctive_matches = salted_join(
        doc_windows, distinctive, on=["window"], spread_by=DOCUMENT_KEY
    )
    candidate_pairs = distinctive_matches.select(*DOCUMENT_KEY, *_ITEM_KEY).distinct()
    candidate_boilerplate = salted_join(
        candidate_pairs, boilerplate, on=_ITEM_KEY, spread_by=DOCUMENT_KEY
    )
    return distinctive_matches.unionByName(
        candidate_boilerplate.join(doc_windows, [*DOCUMENT_KEY, "window"])
    )


def _consistent_matches(matches: DataFrame) -> DataFrame:
    """Return each alignment with the item token positions it matches (`covers`) and matches verbatim (`quotes`).

    An inconsistent alignment still covers its verbatim windows, so that a single edit does not hide a quotation.
    """

    def count_distinct(structs: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(F.arrays_zip(*(structs[field] for field in fields)))
        )

    def collect_union(values: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_list(values)))

    tokens = F.arrays_zip("places", "kinds", "values", "doc_values")
    offset = (F.col("doc_place") - F.col("place")).alias("offset")
    alignments = matches.groupBy(
        *DOCUMENT_KEY, "item_id", *_ITEM_KEY, "reading", offset
    ).agg(
        collect_union(tokens).alias("tokens"),
        collect_union(
            F.when(F.col("values") == F.col("doc_values"), F.col("places"))
        ).alias("verbatim"),
    )
    slots = F.filter("tokens", lambda token: token["kinds"] != WORD)
    names = F.filter("tokens", lambda token: token["kinds"] == NAME)
    is_consistent = (
        count_distinct(slots, "values") == count_distinct(slots, "values", "doc_values")
    ) & (count_distinct(names, "values") == count_distinct(names, "doc_values"))
    return alignments.withColumns(
        {
            "covers": F.when(is_consistent, F.col("tokens.places")).otherwise(
                F.col("verbatim")
            ),
            "quotes": F.filter(
                "tokens", lambda token: token["values"] == token["doc_values"]
            )["places"],
        }
    )


def _aggregate_overlaps(alignments: DataFrame, min_tokens: int) -> DataFrame:
    pair_key = [*DOCUMENT_KEY, "item_id", *_ITEM_KEY]
    tokens = alignments.select(*pair_key, "quotes", F.explode("covers").alias("place"))
    covered = tokens.groupBy(*pair_key, "place").agg(
        F.bool_or(F.array_contains("quotes", F.col("place"))).alias("quoted")
    )
    match_counts = covered.groupBy(*pair_key).agg(
        F.count("*").cast("int").alias("matched_tokens"),
        F.count_if(~F.col("quoted")).cast("int").alias("changed_slots"),
    )
    qualifying = match_counts.filter(
        F.col("matched_tokens") >= _required_token_count(min_tokens)
    )
    overlap = F.struct("item_id", "item_tokens", "matched_tokens", "changed_slots")
    best_overlap = F.min_by(
        overlap,
        F.struct(F.col("item_tokens") - F.col("matched_tokens"), -F.col("item_tokens")),
    )
    by_item = qualifying.groupBy(*DOCUMENT_KEY, "item_id", "item_hash").agg(
        best_overlap.alias("overlap")
    )
    return by_item.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("overlap")).alias("overlaps")
    )


@dataclass(frozen=True)
class _WindowBitmap:
    """A 4 MB Bloom filter that sets two bits per benchmark window, plus the distinct window `widths`."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, item_windows: DataFrame) -> "_WindowBitmap":
        hash_halves = F.explode(
            F.array("window", F.shiftrightunsigned("window", 32))
        ).alias("half")
        positions = item_windows.select(hash_halves).select(
            F.col("half").bitwiseAND(_BITMAP_BITS - 1).alias("bit")
        )
        mask = F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("mask")
        words = (
            positions.groupBy(F.shiftright("bit", 6).alias("index")).agg(mask).toArrow()
        )
        bits = np.zeros(_BITMAP_BITS // 64, "<i8")
        bits[words["index"].to_numpy()] = words["mask"].to_numpy()
        widths = item_windows.select(F.size("values")).distinct().collect()
        return cls(bits.view(np.uint8), sorted(width for (width,) in widths))

    def likely(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may belong to benchmark windows."""
        candidates = np.flatnonzero(self._is_set(hashes))
        return candidates[self._is_set(hashes[candidates] >> np.uint64(32))]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        positions = hashes.view(np.int64) & (_BITMAP_BITS - 1)
        return (self.bits[positions >> 3] >> (positions.astype(np.uint8) & 7) & 1).view(
            bool
        )


def _extract_item_windows(batches: Batches, window: int) -> Batches:
    """Yield the token windows of each item. An item shorter than `window` forms a single window of its own length."""
    for batch in slice_batches_by_text_size(batches):
        for variant, tokens in _tokenize_variants(batch["text"]):
            counts, row_indices = tokens.spans.counts, tokens.spans.owners
            widths = np.minimum(counts, window)
            for width in np.unique(widths[widths >= MIN_ITEM_TOKENS]).tolist():
                starts = tokens.spans.window_starts(width)
                starts = starts[widths[row_indices[starts]] == width]
                item_columns = {
                    name: batch[name].take(row_indices[starts])
                    for name in ("item_id", "item_hash")
                }
                item_columns["item_tokens"] = counts[row_indices[starts]].astype(
                    np.int32
                )
                item_columns["reading"] = np.full(len(starts), variant, np.int32)
                windows = _window_columns(
                    tokens, _window_hashes(tokens, variant, width), starts, width
                )
                yield pa.record_batch(
                    item_columns
                    | windows
                    | {"kinds": _slice_windows(tokens.kinds, starts, width)}
                )


def _extract_candidate_windows(batches: Batches, bitmap: _WindowBitmap) -> Batches:
    for batch in slice_batches_by_text_size(batches):
        for variant, tokens in _tokenize_variants(batch["text"]):
            for width in bitmap.widths:
                hashes = _window_hashes(tokens, variant, width)
                starts = bitmap.likely(hashes)
                row_indices = np.searchsorted(tokens.spans.bounds, starts, "right") - 1
                in_bounds = starts + width <= tokens.spans.bounds[row_indices + 1]
                if in_bounds.any():
                    key_columns = {
                        name: batch[name].take(row_indices[in_bounds])
                        for name in DOCUMENT_KEY
                    }
                    yield pa.record_batch(
                        key_columns
                        | _window_columns(tokens, hashes, starts[in_bounds], width)
                    )


def _tokenize_variants(texts: pa.Array) -> Iterator[tuple[int, Tokens]]:
    tokens = Tokens.of(texts)
    return enumerate((tokens.with_whole_slots(), tokens.with_plain_names()))


def _window_hashes(tokens: Tokens, variant: int, width: int) -> np.ndarray:
    """Hash the template window starting at each token. Positions differ between variants, so their hashes never match.

    Number sequences and name lists all look alike as templates, so a window in which under a third of the tokens are
    plain words must match on exact values.
    """
    hashes = rolling_reduce(tokens.template(), width)
    cumulative_words = counts_to_offsets(tokens.kinds == WORD)
    exact_starts = np.flatnonzero(
        3 * (cumulative_words[width:] - cumulative_words[:-width]) < width
    )
    hashes[exact_starts] = rolling_reduce(
        tokens.values[ranges(exact_starts, np.full_like(exact_starts, width))], width
    )[::width]
    return hashes + np.uint64(variant)


def _window_columns(
    tokens: Tokens, hashes: np.ndarray, starts: np.ndarray, width: int
) -> dict:
    text_starts = tokens.spans.bounds[
        np.searchsorted(tokens.spans.bounds, starts, "right") - 1
    ]
    return {
        "window": hashes[starts].view(np.int64),
        "place": (starts - text_starts).astype(np.int32),
        "values": _slice_windows(tokens.values.view(np.int64), starts, width),
    }


def _slice_windows(values: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
    return to_list_array(
        np.arange(len(starts) + 1) * width,
        values[ranges(starts, np.full_like(starts, width))],
    )
