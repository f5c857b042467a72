"""Store a small model's parameters as a Parquet table, so that it can be fitted once and reused by later jobs."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from linebook.files import Location

_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "dtype": pa.string(),
        "shape": pa.list_(pa.int64()),
        "data": pa.binary(),
    }
)


def save_parameters(
    spark: SparkSession, path: str, parameters: Mapping[str, ArrayLike]
) -> None:
    """Write named arrays to a new directory, one row per array."""
    arrays = {name: np.asarray(values) for name, values in parameters.items()}
    rows = [
        {
            "name": name,
            "dtype": array.dtype.str,
            "shape": array.shape,
            "data": array.tobytes(),
        }
        for name, array in arrays.items()
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))
    Location(spark, path).write_whole(df.write.format("parquet"))


def load_parameters(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_parameters`."""
    rows = spark.read.parquet(path).toArrow().to_pylist()
    return {
        row["name"]: np.frombuffer(row["data"], row["dtype"]).reshape(row["shape"])
        for row in rows
    }
