"""Versioned folders with atomic commits.

Plain Parquet has no transactions, and a job cannot overwrite the folder it reads from. Data is therefore always
written to new subfolders (parts), and a small numbered manifest, published last, lists the active ones:

    <folder>/data/<random name>/       immutable data, written by Spark
    <folder>/_versions/0000000007.json the latest manifest defines the current state

An interrupted job leaves orphaned data that no version references. Nothing is overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from linebook.files import Location


@dataclass(frozen=True)
class Version:
    """A snapshot of a versioned folder. Version 0 is the state before the first write."""

    number: int = 0
    # Data sorted by key: individual files with their first key, and whole parts whose files have not been inspected.
    ranges: dict[str, str | None] = field(default_factory=dict)
    # Parts with unsorted data, oldest first.
    parts: list[str] = field(default_factory=list)
    schema: dict | None = None
    merge_rule: dict | None = None
    # The last batch committed by each stream, and the parts that list the rows applied from each feed.
    applied: dict[str, int] = field(default_factory=dict)
    receipts: dict[str, list[str]] = field(default_factory=dict)
    # Table properties set at creation.
    key: list[str] | None = None
    spec: dict | None = None
    rows_per_file: int | None = None
    # Number of tables previously dropped from this folder.
    generation: int = 0

    def emptied(self) -> "Version":
        """Return a copy of this version with its data, schema, merge rule and ingestion history cleared."""
        return replace(
            self,
            ranges={},
            parts=[],
            schema=None,
            merge_rule=None,
            applied={},
            receipts={},
        )


class VersionedFolder:
    """A versioned folder that supports one writer at a time and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = Location(spark, f"{self.path}/_versions")

    def version(self, number: int | None = None) -> Version:
        """Load the version with the given number, or the latest version by default."""
        name = (
            self._versions.last_name("*.json") if number is None else _file_name(number)
        )
        return (
            Version(**json.loads((self._versions / name).read_text()))
            if name
            else Version()
        )

    def part_path(self, part: str) -> str:
        """Resolve a part's full path. Parts inside the folder use relative paths so that the folder can be moved."""
        return f"{self.path}/{part}" if part.startswith("data/") else part

    def read_parts(self, parts: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the Parquet files in the given parts."""
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*map(self.part_path, parts))
        )

    def write_part(self, writer: DataFrameWriter) -> str:
        """Write a new, uncommitted part and return its relative path."""
        if Location(self.spark, self.path).last_name("{part-*,*.parquet,*=*}"):
            raise FileExistsError(
                f"{self.path} holds plain data files, which a new version there would hide"
            )
        part = f"data/{uuid.uuid4().hex}"
        writer.save(self.part_path(part))
        return part

    def commit(self, base: Version, **changes) -> Version:
        """Commit the next version after `base`. Fails if another writer has already committed it."""
        version = replace(base, number=base.number + 1, **changes)
        temp_file = self._versions / f"{uuid.uuid4().hex}.draft"
        temp_file.write_text(json.dumps(asdict(version)))
        temp_file.publish_as(self._versions / _file_name(version.number))
        return version

    def unused_parts(self) -> list[str]:
        """List the paths that the latest version does not reference, for cleanup by a retention policy."""
        version = self.version()
        referenced = {
            *version.ranges,
            *version.parts,
            *chain(*version.receipts.values()),
        }
        referenced_parents = {
            str(folder) for part in referenced for folder in PurePosixPath(part).parents
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in Location(self.spark, f"{self.path}/{folder}").names("[^.]*"):
                if f"{folder}/{name}" in referenced_parents:
                    yield from find_unreferenced(f"{folder}/{name}")
                elif f"{folder}/{name}" not in referenced and name != "_SUCCESS":
                    yield self.part_path(f"{folder}/{name}")

        return list(find_unreferenced("data"))


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
