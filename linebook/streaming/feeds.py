"""File-based streaming sources."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linebook.files import Location
from linebook.sources.text import text_writer
from linebook.workspace import write_scratch

LINE_SCHEMA = "value string"

_MIN_FILE_ROWS = 20_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Read existing and newly arriving files in `folder` as a stream."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).load(str(folder))


def replay(df: DataFrame, batches: int = 3, file_format: str = "parquet") -> DataFrame:
    """Replay a static DataFrame unchanged as a stream of about `batches` micro-batches, to backfill a streaming job."""
    spark, row_count = df.sparkSession, df.count()
    files_per_batch = max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            row_count // (batches * _MIN_FILE_ROWS),
        ),
    )
    rows_per_file = math.ceil(row_count / (batches * files_per_batch))
    is_text = file_format == "text"
    writer = (
        text_writer(df, rows_per_file)
        if is_text
        else df.write.option("maxRecordsPerFile", rows_per_file)
    )
    folder = write_scratch(spark, writer.format(file_format), "replay")
    file_count = len(Location(spark, folder).names("part-*"))
    return read_file_stream(
        spark, folder, df.schema, file_format, max(1, math.ceil(file_count / batches))
    )
