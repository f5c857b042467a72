"""Salted joins that handle key skew on the left side."""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from linebook.functions.literals import array_literal
from linebook.operators.sampling import KeySample, sample_keys
from linebook.operators.sizes import fits_broadcast

_SALT = "_salt"

# Salt buckets per task's share of a hot key. Using several keeps tasks balanced even if some hash to one partition.
_SALT_BUCKETS_PER_SHARE = 8


class HotKeys:
    """The join keys that account for more than half of one task's share of a DataFrame's rows.

    They are detected lazily in a single pass and can be reused for any join whose left side has a
    similar key distribution.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._rows = rows
        self._on = list(on)

    @cached_property
    def sample(self) -> KeySample:
        return sample_keys(self._rows.select(F.xxhash64(*self._on).alias("key")))

    @cached_property
    def pieces(self) -> dict[int, int]:
        """A mapping from each hot key's hash to its number of salt buckets."""
        sample_counts = Counter(key for (key,) in self.sample.keys)
        task_shares = {
            key: count * self.sample.tasks / len(self.sample.keys)
            for key, count in sample_counts.items()
        }
        return {
            key: round(_SALT_BUCKETS_PER_SHARE * share)
            for key, share in task_shares.items()
            if share > 0.5
        }

    @property
    def salted_on(self) -> list[str]:
        """The join columns for the outputs of `salt` and `repeat`."""
        return [*self._on, _SALT] if self.pieces else self._on

    def salt(self, left: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Assign each hot key's rows to salt buckets, using a hash so that task retries are deterministic."""
        if not self.pieces:
            return left
        return left.withColumn(_SALT, F.pmod(F.hash(*spread_by), self._pieces_of_key()))

    def repeat(self, right: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt bucket."""
        if not self.pieces:
            return right
        return right.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._pieces_of_key() - 1))
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join that distributes each hot key's left rows across tasks.

        The `spread_by` columns should vary among those rows. A right side that is small enough to broadcast
        needs no salting, because the left side is then not shuffled.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join cannot be salted, as it would repeat unmatched right rows"
            )
        if fits_broadcast(right):
            return left.join(F.broadcast(right), self._on, how)
        return (
            self.salt(left, spread_by)
            .join(self.repeat(right), self.salted_on, how)
            .drop(_SALT)
        )

    def _pieces_of_key(self) -> Column:
        key_hashes = array_literal(self.pieces.keys(), LongType())
        bucket_counts = array_literal(self.pieces.values(), IntegerType())
        return F.coalesce(
            F.try_element_at(
                F.map_from_arrays(key_hashes, bucket_counts), F.xxhash64(*self._on)
            ),
            F.lit(1),
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run `HotKeys.join` with the hot keys detected in `left`."""
    return HotKeys(left, on).join(left, right, spread_by, how)
