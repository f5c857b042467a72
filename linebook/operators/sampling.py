"""Key sampling, used to choose the partitioning for ordered operations and joins.

The sample only affects which task processes a row. It never affects results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from linebook.operators.sizes import estimate_size_bytes

# The minimum number of rows that justifies a separate task.
MIN_TASK_ROWS_SETTING = "spark.linebook.minTaskRows"
MIN_TASK_ROWS = 5_000

MAX_TASKS = 16_384
SAMPLES_PER_TASK = 50

_BYTES_PER_KEY = 8


@dataclass(frozen=True)
class KeySample:
    """The target task count for a DataFrame and a uniform sample of its keys."""

    tasks: int
    keys: list[Row]


def min_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_TASK_ROWS_SETTING, str(MIN_TASK_ROWS)))


def compute_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the task count for at most about `rows_per_task` rows each, using all cores. Triggers a count."""
    return max(
        -(-df.count() // rows_per_task), df.sparkSession.sparkContext.defaultParallelism
    )


def sample_keys(keys: DataFrame) -> KeySample:
    """Sample `keys` in one pass, collecting at most `SAMPLES_PER_TASK` rows per shuffle partition."""
    spark = keys.sparkSession
    min_rows = min_task_rows(spark)
    if estimate_size_bytes(keys) < min_rows * _BYTES_PER_KEY:
        return KeySample(1, [])
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_tasks = min(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), MAX_TASKS
    )
    fraction = min(1.0, SAMPLES_PER_TASK / min_rows)

    # Assign each row a random value, bucket those below `max_tasks` by integer part, and keep the lowest per bucket.
    candidates = keys.withColumn(
        "_lot", F.rand(seed=0) * (max_tasks / fraction)
    ).filter(F.col("_lot") < max_tasks)
    rank = F.row_number().over(Window.partitionBy(F.floor("_lot")).orderBy("_lot"))
    sample = (
        candidates.withColumn("_place", rank)
        .filter(F.col("_place") <= SAMPLES_PER_TASK)
        .select(*keys.columns)
        .collect()
    )
    num_tasks = (
        round(len(sample) / SAMPLES_PER_TASK)
        if fraction < 1
        else min(max_tasks, len(sample))
    )
    return KeySample(num_tasks, sample) if num_tasks > 1 else KeySample(1, [])
