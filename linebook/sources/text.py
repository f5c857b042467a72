"""Read and write folders of UTF-8 text files with one record per line."""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from linebook.files import Location
from linebook.functions import ColumnOrName

BYTE_ORDER_MARK = "\ufeff"

_SUCCESS_MARKER = "_SUCCESS"


def text_writer(lines: DataFrame, lines_per_file: int | None = None) -> DataFrameWriter:
    """Return a text writer for the `value` column whose lines round-trip unchanged.

    Readers treat a U+FEFF at the start of a file as a byte order mark (BOM) and strip it. To preserve the character,
    a BOM is prepended only to files whose first line starts with it.
    """
    max_records = lines_per_file or int(
        lines.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    partition_offset = F.monotonically_increasing_id() % 2**33
    is_first_line = (
        partition_offset % max_records if max_records > 0 else partition_offset
    ) == 0
    bom = F.when(
        is_first_line & F.col("value").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    return (
        lines.select(F.concat(bom, "value").alias("value"))
        .write.format("text")
        .option("maxRecordsPerFile", max_records)
    )


def percent_encode(text: ColumnOrName, characters: str) -> Column:
    """Percent-encode `characters` and the percent sign itself in `text`."""
    for character in "%" + characters:
        text = F.replace(text, F.lit(character), F.lit(quote(character)))
    return text


def percent_decode(text: ColumnOrName, characters: str) -> Column:
    """Decode text produced by `percent_encode`."""
    for character in characters + "%":
        text = F.replace(text, F.lit(quote(character)), F.lit(character))
    return text


def write_lines(lines: DataFrame, folder: str) -> None:
    """Atomically write the `value` column to `folder`, which must not already exist."""
    writer = text_writer(lines).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    Location(lines.sparkSession, folder).write_whole(writer)


def is_export_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the success marker of a completed export."""
    return (Location(spark, folder) / _SUCCESS_MARKER).exists()


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a completed export. LF, CR and CRLF are all treated as line terminators."""
    if not is_export_complete(spark, folder):
        raise FileNotFoundError(f"{folder} holds no finished export")
    return spark.read.text(str(folder))
