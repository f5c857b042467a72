"""Cross-batch call deduplication, so that streaming aggregations never count a call twice."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.clock import SECONDS_PER_DAY
from linebook.functions.literals import is_among
from linebook.sources.table import BatchId, StoredTable


class DeduplicatedBatch(NamedTuple):
    """A batch's previously unseen calls, and the days the batch covered before deduplication."""

    calls: DataFrame
    days: list[int]


class CallLedger:
    """A table of seen calls, each with a `seq` and a local-time `second`, stored in the target table's folder.

    A duplicate has the same day and `seq` as its original. Each batch is checked only against its own days and
    `seq` range, so Parquet statistics let the scan skip nearly all of the history.
    """

    def __init__(self, target_table: StoredTable):
        self._served = target_table
        self._table = target_table.companion("ledger", key=["day", "seq"])

    def admit(self, calls: DataFrame, batch_id: BatchId) -> DeduplicatedBatch:
        """Deduplicate a batch and record its new calls. Retrying the batch returns the same result."""
        self._check_nothing_is_pending(batch_id)
        calls_with_day = calls.withColumn(
            "day", F.floor(F.col("second") / SECONDS_PER_DAY)
        )
        days, min_seq, max_seq = calls_with_day.agg(
            F.collect_set("day"), F.min("seq"), F.max("seq")
        ).first()
        new_calls = calls_with_day.distinct()
        if self._table.exists():
            new_calls = new_calls.join(
                self.calls_on(days).filter(F.col("seq").between(min_seq, max_seq)),
                "seq",
                "left_anti",
            )
        self._table.append(new_calls.sortWithinPartitions("day"), batch=batch_id)
        return DeduplicatedBatch(self._table.last_batch(), days)

    def calls_on(self, days: Iterable[int]) -> DataFrame:
        """Return all recorded calls for `days`, given as days since 1970-01-01."""
        return self._table.read().filter(is_among("day", days))

    def _check_nothing_is_pending(self, current_batch_id: BatchId) -> None:
        """Raise if another batch was recorded in the ledger but never committed to the target table.

        Its calls would otherwise be dropped as duplicates without ever being counted.
        """
        for batch_id in (
            BatchId(*entry) for entry in self._table.version().applied.items()
        ):
            if batch_id != current_batch_id and not self._served.has_applied(batch_id):
                raise RuntimeError(
                    f"{self._served.path} has an unfinished batch whose checkpoint is gone"
                )


def days_around(days: Iterable[int], before: int, after: int) -> set[int]:
    """Expand each day to include the preceding `before` days and the following `after` days."""
    return {day + offset for day in days for offset in range(-before, after + 1)}
