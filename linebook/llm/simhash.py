"""Near-duplicate document detection using SimHash and an anchor-point join on Hamming distance.

The anchors are the codewords of a covering code: the 63-bit Hamming code plus one free bit. Every fingerprint is
therefore at most one bit from an anchor, stored in the `home` column. Two fingerprints within the threshold are both
within the covering radius plus the threshold of either one's home anchor, so that anchor can serve as the join key.
Key skew is bounded for any input: an anchor is assigned at most 64 distinct fingerprints, and only a fixed number of
others are close enough to probe it.

See Charikar (2002) for SimHash, and Afrati et al., "Fuzzy joins using MapReduce" (2012), for anchor points.
"""

from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.llm.arrays import (
    NOT_WHITE_SPACE,
    Spans,
    Texts,
    counts_to_offsets,
    to_list_array,
    ranges,
)
from linebook.llm.components import find_component_roots
from linebook.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    store,
    task_count,
    make_text_udf,
    text_or_empty,
    pack_row,
)
from linebook.operators.ordering import top_n_per_group
from linebook.operators.skew import salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

BITS = 64
COVERING_RADIUS = 1

# Each additional bit multiplies the number of anchors to probe by about 15.
MAX_SUPPORTED_DISTANCE = 3

# The five primes of the XXH64 specification.
_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_4, _PRIME_5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are consecutive ASCII-lowercased words joined by a space. A text shorter than `shingle_words` forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of every row, dropping other input columns.

    Fingerprints are linked if they differ in at most `max_distance` bits. `component_id` is the smallest `doc_id` in
    the connected component. Null and empty texts share fingerprint 0, so they form one group. Duplicate rows are
    preserved. Ids only label the groups: unrelated texts stay separate even if they share an id, and a group whose
    ids are all null has a null `component_id`.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each `simhash_groups` group, unchanged. If rows tie, only one is kept."""
    groups = _assign_components(docs, shingle_words, max_distance)
    representatives = top_n_per_group(
        groups, 1, [F.col("doc_id").asc_nulls_last(), "text_hash"], ["root"]
    )
    # Deduplicate by key both before and after the shuffle that the join already requires.
    tie_breaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    deduplicated = top_n_per_group(
        docs.select(*document_key(), pack_row()), 1, [tie_breaker], DOCUMENT_KEY
    )
    return deduplicated.join(
        representatives.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
    ).select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each pair of distinct `fingerprint` values within Hamming distance `max_distance` once, as two columns."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_SUPPORTED_DISTANCE}")
    fingerprint = F.col("fingerprint")
    repartitioned = fingerprints.repartition(task_count(fingerprints), fingerprint)
    with_anchors = repartitioned.withColumn(
        "syndrome", _syndrome(fingerprint)
    ).withColumn(
        "home",
        fingerprint.bitwiseXOR(F.expr("if(syndrome = 0, 0L, shiftleft(1L, syndrome))")),
    )
    # Small enough to broadcast: 64 rows, and under 6 MB at the maximum distance.
    anchor_masks = F.broadcast(
        fingerprints.sparkSession.createDataFrame(
            _build_anchor_masks(COVERING_RADIUS + max_distance)
        )
    )
    probe_side = (
        with_anchors.join(anchor_masks, "syndrome")
        .select("fingerprint", "home", F.explode("flips").alias("flips"))
        .withColumn("anchor", fingerprint.bitwiseXOR(F.col("flips")))
        # A pair would match at both home anchors. Keep only the one with the larger hash to halve the shuffle.
        .filter(F.xxhash64("anchor") >= F.xxhash64("home"))
        .select("anchor", "flips")
    )
    build_side = with_anchors.select(
        F.col("home").alias("anchor"),
        fingerprint.bitwiseXOR(F.col("home")).alias("own"),
    )
    is_within_distance = (
        F.bit_count(F.col("flips").bitwiseXOR(F.col("own"))) <= max_distance
    )
    is_cross_anchor = (F.bit_count("flips") > COVERING_RADIUS) | (F.col("flips") == 1)
    candidates = probe_side.join(build_side.hint("shuffle_hash"), "anchor")
    pairs = candidates.filter(
        is_within_distance & (is_cross_anchor | (F.col("flips") < F.col("own")))
    )
    return pairs.selectExpr("anchor ^ flips AS visitor", "anchor ^ own AS resident")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprinted = store(
        docs.select(F.col("doc_id").cast("long"), *document_key(), fingerprint),
        "fingerprints",
    )
    # Collapse exact duplicates to one row per fingerprint.
    distinct = store(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
        "distinct-fingerprints",
    )
    roots = find_component_roots(
        find_near_duplicate_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = store(with_roots, "rooted-fingerprints")
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    with_components = salted_join(
        with_roots.drop("least_id"),
        component_ids,
        on=["root"],
        spread_by=["fingerprint"],
    )
    return salted_join(
        fingerprinted, with_components, on=["fingerprint"], spread_by=DOCUMENT_KEY
    )


def _syndrome(fingerprint: Column) -> Column:
    """Return the XOR of the positions of a fingerprint's set bits. Anchors are the values with syndrome 0."""
    parities = []
    for bit in range(6):
        parity_mask = sum(
            1 << position for position in range(BITS) if position >> bit & 1
        ) - (1 << BITS)
        parities.append(
            F.bit_count(fingerprint.bitwiseAND(F.lit(parity_mask).cast("long")))
            % 2
            * (1 << bit)
        )
    return sum(parities)


def _build_anchor_masks(radius: int) -> pa.Table:
    """For each `syndrome`, list the XOR masks with at most `radius` set bits that map its fingerprints to anchors."""
    positions = np.arange(BITS, dtype=np.uint64)
    masks = [np.zeros(1, np.uint64)]
    syndromes = [np.zeros(1, np.uint64)]
    for _ in range(radius):
        mask_indices, new_bits = np.nonzero(
            masks[-1][:, None] < np.uint64(1) << positions
        )
        masks.append(masks[-1][mask_indices] | np.uint64(1) << positions[new_bits])
        syndromes.append(syndromes[-1][mask_indices] ^ positions[new_bits])
    syndromes = np.concatenate(syndromes).view(np.int64)
    sorted_masks = np.concatenate(masks)[np.argsort(syndromes, kind="stable")].view(
        np.int64
    )
    flip_masks = to_list_array(
        counts_to_offsets(np.bincount(syndromes, minlength=BITS)), sorted_masks
    )
    return pa.table({"syndrome": np.arange(BITS, dtype=np.int32), "flips": flip_masks})


def _compute_fingerprints(column: pa.Array, shingle_words: int) -> pa.Array:
    texts, words = _normalize_whitespace(Texts.of(column).lowered())
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    shingle_starts = ranges(words.bounds[:-1], shingle_counts)
    hashes = _xxh64(
        texts,
        words.starts[shingle_starts],
        words.ends[shingle_starts + np.repeat(widths, shingle_counts) - 1],
    )

    has_shingles = shingle_counts > 0
    starts = counts_to_offsets(shingle_counts)[:-1][has_shingles]
    byte_planes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    majority_bits = (
        (
            2 * np.add.reduceat(byte_planes >> bit & 1, starts, axis=1, dtype=np.uint32)
            > shingle_counts[has_shingles]
        )
        << bit
        for bit in range(8)
    )
    fingerprints = np.zeros((len(texts), 8), np.uint8)
    fingerprints[has_shingles] = reduce(or_, majority_bits).T
    return pa.array(fingerprints.view(np.int64).ravel())


def _normalize_whitespace(texts: Texts) -> tuple[Texts, Spans]:
    """Rewrite the texts with exactly one space after each word, so that a shingle is a contiguous byte range."""
    is_word_byte = texts.is_among(NOT_WHITE_SPACE)
    words = texts.spans(is_word_byte)
    codes = texts.codes.copy()
    keep_mask = is_word_byte.copy()
    codes[words.ends], keep_mask[words.ends] = ord(" "), True
    bounds = counts_to_offsets(words.ends - words.starts + 1)
    return Texts(codes[keep_mask].tobytes(), bounds[words.bounds]), Spans(
        bounds[:-1], bounds[1:] - 1, words.bounds
    )


def _xxh64(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges with XXH64. Ranges under 32 bytes (nearly all) are vectorised to avoid one call per range."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << np.uint64(bits) | values >> np.uint64(BITS - bits)

    octets, lengths = texts.octets(), ends - starts
    hashes = lengths.astype(np.uint64) + (_PRIME_5 + np.uint64(SEED))
    for offset in (0, 8, 16):
        indices = np.flatnonzero(lengths >= offset + 8)
        lane = rotate_left(octets[starts[indices] + offset] * _PRIME_2, 31) * _PRIME_1
        hashes[indices] = rotate_left(hashes[indices] ^ lane, 27) * _PRIME_1 + _PRIME_4
    indices = np.flatnonzero(lengths & 4 > 0)
    lane = (
        octets[ends[indices] - (lengths[indices] & 7)] & np.uint64(0xFFFFFFFF)
    ) * _PRIME_1
    hashes[indices] = rotate_left(hashes[indices] ^ lane, 23) * _PRIME_2 + _PRIME_3
    for remaining in (3, 2, 1):
        indices = np.flatnonzero(lengths & 3 >= remaining)
        lane = texts.codes[ends[indices] - remaining].astype(np.uint64) * _PRIME_5
        hashes[indices] = rotate_left(hashes[indices] ^ lane, 11) * _PRIME_1
    for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * prime
    hashes ^= hashes >> np.uint64(32)

    long_indices = np.flatnonzero(lengths >= 32)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.array(
        [xxhash.xxh64_intdigest(texts.data[start:end], SEED) for start, end in spans],
        np.uint64,
    )
    return hashes
