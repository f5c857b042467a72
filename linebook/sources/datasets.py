"""Schemas and readers for the feeds and tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from linebook.model import (
    CALL,
    CALL_FIELDS,
    CALL_LIST,
    PACKED_DAY,
    PERSON_COLUMNS,
    TableSpec,
)

PEOPLE = TableSpec({"cf1": PERSON_COLUMNS, "cf2": ("pnum", "note")})
PHONE_ROWS = TableSpec(
    {"cf": ("name", "age", *CALL_FIELDS, PACKED_DAY)}, binary=(PACKED_DAY,)
)

# In every feed, `seq` is the write order, and rows with the same `seq` are exact duplicates.
CALL_RECORD_SCHEMA = "seq bigint, logged_at timestamp_ntz, pnum string, dnum string, date string, length string, type string"
PERSON_PUT_SCHEMA = "seq bigint, put_at timestamp_ntz, rowkey string, name string, age string, height string, weight string"

SCHEMAS = {
    "call_records": CALL_RECORD_SCHEMA,
    "phone_rows": PHONE_ROWS.schema,
    "day_bundles": f"rowkey string, calls {CALL_LIST.simpleString()}",
    "late_bundles": f"seq bigint, rowkey string, calls {CALL_LIST.simpleString()}",
    "bundle_edits": f"seq bigint, rowkey string, op string, pos int, detail {CALL.simpleString()}",
    "people": PEOPLE.schema,
    "people_replica": "rowkey string, name string, age string, height string, note string",
    "people_lines": "value string",
    "people_puts": PERSON_PUT_SCHEMA,
    "cell_log": (
        "seq bigint, put_at timestamp_ntz, rowkey string, family string, qualifier string, value string"
    ),
    "get_requests": "request_id bigint, rowkey string",
    "scan_requests": "request_id bigint, pnum string, from_date string, to_date string, type string",
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def read_call_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch of raw call records. Raise on missing columns, which would otherwise be read as all null."""
    records_df = spark.read.schema(CALL_RECORD_SCHEMA).parquet(str(path))
    if missing_columns := set(records_df.columns) - set(
        spark.read.parquet(str(path)).columns
    ):
        raise ValueError(
            f"{path} holds no call records: it lacks the columns {sorted(missing_columns)}"
        )
    return records_df
