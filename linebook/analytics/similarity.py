"""Find subscribers with similar contact sets using rare contacts and MinHash LSH, then verify each pair exactly.

A rare contact belongs to few subscribers, so all their pairs can be enumerated. This finds every similar pair except
those that could meet the threshold on popular contacts alone. LSH runs only on subscribers who could be in such a pair.

Two sets have the same MinHash with probability equal to their Jaccard similarity. A band combines several MinHashes,
so subscribers with little overlap rarely collide, while a similar pair is likely to collide in at least one of
many bands. Bucket sizes are not capped, and all returned metrics are exact.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import is_non_empty
from linebook.operators.sampling import compute_task_count
from linebook.operators.skew import salted_join
from linebook.workspace import materialize

# Use the widest band in which a pair at the threshold still collides with at least this probability.
_BAND_COLLISION_PROBABILITY = 0.05
_MAX_BAND_HASHES = 8

# Contacts shared by more than this many subscribers are considered popular.
_MAX_RARE_CONTACT_FREQUENCY = 32

# Target sizes for MinHash tasks. Large contact sets are hashed in chunks.
_SUBSCRIBERS_PER_TASK = 5_000
_CONTACTS_PER_CHUNK = 2_000

_PAIR_COLUMNS = ["small_pnum", "large_pnum", "small_size", "large_size"]


def find_similar_pairs(
    records: DataFrame,
    threshold: float = 0.4,
    min_contacts: int = 10,
    recall: float = 0.999,
) -> DataFrame:
    """Find subscriber pairs with at least `min_contacts` contacts each and Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability at least `recall`; the probability rises with similarity.
    """
    pairs = records.filter(is_non_empty("pnum") & is_non_empty("dnum")).select(
        "pnum", "dnum"
    )
    contacts = materialize(pairs.distinct(), "contacts")
    candidates = materialize(
        generate_candidate_pairs(contacts, threshold, min_contacts, recall).distinct(),
        "candidates",
    )

    # Semi-join the smaller contact set against the larger one to avoid collecting either set into a single row.
    small_contacts = contacts.select(F.col("pnum").alias("small_pnum"), "dnum")
    large_contacts = contacts.select(F.col("pnum").alias("large_pnum"), "dnum")
    overlap = F.col("count")
    return (
        salted_join(small_contacts, candidates, on=["small_pnum"], spread_by=["dnum"])
        .join(large_contacts, ["large_pnum", "dnum"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .count()
        .filter(_meets_jaccard_threshold(overlap, threshold))
        .select(
            F.least("small_pnum", "large_pnum").alias("pnum_a"),
            F.greatest("small_pnum", "large_pnum").alias("pnum_b"),
            overlap.alias("shared"),
            (overlap / (F.col("small_size") + F.col("large_size") - overlap)).alias(
                "similarity"
            ),
        )
    )


def generate_candidate_pairs(
    contacts: DataFrame, threshold: float, min_contacts: int, recall: float
) -> DataFrame:
    """Generate subscriber pairs that may meet the threshold. `contacts` must be distinct; pairs may be duplicated."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    hashed = contacts.select("pnum", F.xxhash64("dnum").alias("contact"))
    frequencies = materialize(
        hashed.groupBy("contact")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1"),
        "holders",
    )
    contacts_with_freq = materialize(
        salted_join(
            hashed, frequencies, on=["contact"], spread_by=["pnum"], how="left"
        ),
        "rated-contacts",
    )
    is_popular = F.col("holders") > _MAX_RARE_CONTACT_FREQUENCY
    set_sizes = contacts_with_freq.groupBy("pnum").agg(
        F.count("*").alias("size"), F.count_if(is_popular).alias("popular")
    )
    set_sizes = materialize(set_sizes.filter(F.col("size") >= min_contacts), "sizes")

    rare_contacts = salted_join(
        contacts_with_freq.filter(F.col("holders") <= _MAX_RARE_CONTACT_FREQUENCY),
        set_sizes,
        on=["pnum"],
        spread_by=["contact"],
    )
    return _find_rare_contact_candidates(rare_contacts, threshold).union(
        _find_lsh_candidates(contacts_with_freq, set_sizes, threshold, recall)
    )


def _find_rare_contact_candidates(
    rare_contacts: DataFrame, threshold: float
) -> DataFrame:
    """Find candidate pairs that need rare contacts to meet the threshold and share enough of them."""
    return (
        _select_join_side(rare_contacts, "small", "contact")
        .join(_select_join_side(rare_contacts, "large", "contact"), "contact")
        .filter(
            _is_ordered()
            & _meets_jaccard_threshold(F.col("small_size"), threshold)
            & ~_meets_jaccard_threshold(_max_popular_overlap(), threshold)
        )
        .groupBy(*_PAIR_COLUMNS, _max_popular_overlap().alias("popular"))
        .count()
        .filter(_meets_jaccard_threshold(F.col("count") + F.col("popular"), threshold))
        .select(*_PAIR_COLUMNS)
    )


def _find_lsh_candidates(
    contacts: DataFrame, set_sizes: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Find pairs that could meet the threshold on popular contacts alone, with one row per colliding band."""
    band_width = max(
        1,
        sum(
            threshold**width >= _BAND_COLLISION_PROBABILITY
            for width in range(1, _MAX_BAND_HASHES + 1)
        ),
    )
    num_bands = (
        math.ceil(math.log1p(-recall) / math.log1p(-(threshold**band_width)))
        if threshold < 1
        else 1
    )

    # Best case: the other set contains exactly this set's popular contacts or, if it cannot be smaller,
    # contains them all and is the same size as this set.
    num_popular = F.col("popular")
    set_size = F.col("size")
    may_be_larger, may_be_smaller = (
        _meets_jaccard_threshold(num_popular, threshold, set_size + other_size)
        for other_size in (num_popular, set_size)
    )
    subscribers = materialize(set_sizes.filter(may_be_larger), "subscribers")

    # Co-locate each subscriber's contacts so that MinHashes are partially aggregated before the next shuffle.
    chunk_id = F.pmod("contact", F.ceil(set_size / _CONTACTS_PER_CHUNK))
    min_hashes = [
        F.min(F.xxhash64("contact", F.col("band") * band_width + offset))
        for offset in range(band_width)
    ]
    signatures = (
        salted_join(contacts, subscribers, on=["pnum"], spread_by=["contact"])
        .repartition(
            compute_task_count(subscribers, _SUBSCRIBERS_PER_TASK), "pnum", chunk_id
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("pnum", "size", "popular", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
    )
    signatures = materialize(signatures.drop("band"), "signatures")
    small_signatures = _select_join_side(
        signatures.filter(may_be_smaller), "small", "bucket"
    )
    large_signatures = _select_join_side(signatures, "large", "bucket")
    return (
        salted_join(
            large_signatures, small_signatures, on=["bucket"], spread_by=["large_pnum"]
        )
        .filter(
            _is_ordered() & _meets_jaccard_threshold(_max_popular_overlap(), threshold)
        )
        .select(*_PAIR_COLUMNS)
    )


def _select_join_side(df: DataFrame, side: str, key: str) -> DataFrame:
    return df.select(
        key,
        *(F.col(name).alias(f"{side}_{name}") for name in ("pnum", "size", "popular")),
    )


def _is_ordered() -> Column:
    return F.struct("small_size", "small_pnum") < F.struct("large_size", "large_pnum")


def _max_popular_overlap() -> Column:
    """Return an upper bound on the number of popular contacts a pair shares."""
    return F.least("small_popular", "large_popular")


def _meets_jaccard_threshold(
    overlap: Column, threshold: float, size_sum: Column | None = None
) -> Column:
    """Check whether a pair with `overlap` shared contacts meets the Jaccard threshold, using integer arithmetic."""
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    size_sum = (
        F.col("small_size") + F.col("large_size") if size_sum is None else size_sum
    )
    return (
        overlap * min_similarity.denominator
        >= (size_sum - overlap) * min_similarity.numerator
    )
