"""Scratch storage shared by all executors, for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linebook.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where all tasks share one machine and one JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Where it names none, local mode falls back to a temporary folder. A cluster cannot, because each of
    its machines would see a different one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linebook-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def write_scratch(spark: SparkSession, writer: DataFrameWriter, label: str) -> str:
    """Write to a new folder that is removed when the application ends, and return its path."""
    folder = Location(spark, new_folder(spark, label))
    writer.save(folder.path)
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once by writing it to Parquet in the shared folder and reading it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the result supports column
    pruning and has size statistics, which the optimizer uses to choose broadcast joins.
    """
    return ScratchDataset(df.sparkSession, label).add(df)


class ScratchDataset:
    """Intermediate results with a common schema, stored in a new folder that is removed when the application ends."""

    def __init__(self, spark: SparkSession, label: str):
        self._reader = spark.read
        self._folder = Location(spark, new_folder(spark, label))
        self._paths: list[str] = []

    def add(self, df: DataFrame) -> DataFrame:
        """Write `df` and return a DataFrame backed by the written files."""
        path = f"{self._folder.path}/{len(self._paths)}"
        df.write.parquet(path)
        self._folder.remove_at_exit()
        self._paths.append(path)
        self._reader = self._reader.schema(df.schema)
        return self._reader.parquet(path)

    def read_all(self) -> DataFrame:
        """Read all added data in a single scan."""
        return self._reader.parquet(*self._paths)
