"""Rules for merging rows from different batches into one row per key.

Every rule is associative and commutative: batches can be combined in any order and any grouping, so the
result does not depend on when a row arrived. Columns prefixed with `_` hold merge metadata and are not
part of the table.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import any_present
from linebook.model import KEY, is_reserved, check_no_reserved_columns
from linebook.operators.lists import collect_chunks, join_pieces, with_chunk_id


@dataclass(frozen=True)
class MergeRule:
    """A strategy for merging rows with the same values in the `key` columns."""

    key: Sequence[str] = (KEY,)

    # Whether batches may omit table columns or add new ones.
    takes_partial_rows: ClassVar[bool] = False

    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce rows to one per key, keeping their columns."""
        raise NotImplementedError

    def deal_for_compaction(self, batches: DataFrame) -> DataFrame:
        """Partition stored batches for a `combine` whose result is then sorted by key."""
        return batches

    def carry_over(self, stored: DataFrame, rewritten: DataFrame) -> DataFrame:
        """Restore merge metadata on rows rewritten by a batch job, so later batches can be merged with them."""
        raise ValueError(
            f"only its stream can write to a table that is merged by {type(self).__name__}; copy it first"
        )

    def to_dict(self) -> dict:
        """Serialize the rule for storage with a table."""
        settings = {
            name: value if isinstance(value, str) else list(value)
            for name, value in asdict(self).items()
        }
        return {"kind": type(self).__name__, **settings}

    @staticmethod
    def from_dict(config: dict) -> "MergeRule":
        rule_classes = {
            rule_class.__name__: rule_class for rule_class in MergeRule.__subclasses__()
        }
        return rule_classes[config["kind"]](
            **{name: value for name, value in config.items() if name != "kind"}
        )

    def _others(self, df: DataFrame) -> list[str]:
        return [column for column in df.columns if column not in self.key]


@dataclass(frozen=True)
class LatestCellWins(MergeRule):
    """Keep each cell's latest value, using `by` as its version. A cell stored without a version is the oldest."""

    by: str = "seq"

    takes_partial_rows: ClassVar[bool] = True

    def stamp(self, puts: DataFrame) -> DataFrame:
        """Prepare puts for merging by recording `by` as the version of each non-null cell."""
        cells = [column for column in self._others(puts) if column != self.by]
        check_no_reserved_columns(cells)
        versions = [
            F.when(F.col(cell).isNotNull(), F.col(self.by)).alias(self._stamp_of(cell))
            for cell in cells
        ]
        return puts.filter(any_present(cells)).select(*self.key, *cells, *versions)

    def combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = {
            column: F.first(column, ignorenulls=True) for column in self._others(df)
        }
        for cell in self._others(df):
            if (version_col := self._stamp_of(cell)) in agg_exprs:
                agg_exprs[cell] = F.max_by(
                    cell, F.when(F.col(cell).isNotNull(), F.struct(version_col))
                )
                agg_exprs[version_col] = F.max(version_col)
        return df.groupBy(*self.key).agg(
            *(expr.alias(column) for column, expr in agg_exprs.items())
        )

    def deal_for_compaction(self, batches: DataFrame) -> DataFrame:
        """Range-partition by key so the merge and sort share a shuffle. Even a hot key has just one row per batch."""
        return batches.repartitionByRange(*self.key)

    def carry_over(self, stored: DataFrame, rewritten: DataFrame) -> DataFrame:
        """Preserve each cell's version, so a stale put cannot overwrite the cell even after a rewrite."""
        return rewritten.join(
            stored.select(*self.key, *filter(is_reserved, stored.columns)),
            list(self.key),
            "left",
        )

    def _stamp_of(self, cell: str) -> str:
        return f"_{self.by}_{cell}"


@dataclass(frozen=True)
class MaxRowWins(MergeRule):
    """For each key, keep the entire row with the greatest values in the `by` columns."""

    by: Sequence[str] = ()

    def combine(self, df: DataFrame) -> DataFrame:
        max_row = F.max_by(F.struct(*self._others(df)), F.struct(*self.by))
        return (
            df.groupBy(*self.key).agg(max_row.alias("row")).select(*self.key, "row.*")
        )


@dataclass(frozen=True)
class Totals(MergeRule):
    """Sum all non-key columns. Keys whose totals are all zero are dropped, so negated rows act as retractions."""

    def combine(self, df: DataFrame) -> DataFrame:
        measures = self._others(df)
        totals = df.groupBy(*self.key).agg(
            *(F.sum(column).alias(column) for column in measures)
        )
        return totals.filter(any_present(F.nullifzero(column) for column in measures))


@dataclass(frozen=True)
class UnionCallsBySeq(MergeRule):
    """Union and deduplicate the `calls` arrays, in ascending order of their sequence numbers in `_seqs`."""

    def combine(self, df: DataFrame) -> DataFrame:
        entries = df.select(KEY, F.inline(F.arrays_zip("_seqs", "calls")))
        chunks = collect_chunks(
            with_chunk_id(entries, "_seqs"), "_seqs", F.struct("calls", "_seqs")
        )
        return join_pieces(chunks).select(KEY, "items.calls", "items._seqs")
