"""The data model: sparse rows with a string key, calls, and daily bundles of calls.

A keyed table is a DataFrame with a unique `rowkey` and one nullable column per qualifier. Null is an
absent cell and `''` is a present but empty one. Keys are never trimmed or parsed as numbers, and they sort by
their UTF-8 bytes.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

KEY = "rowkey"

# A call's fields: the other party's number, the start time, the duration in seconds and the direction.
# In a packed day they map to protobuf fields 1 to 4, in this order.
CALL_FIELDS = ("dnum", "date", "length", "type")
CALL = StructType([StructField(name, StringType()) for name in CALL_FIELDS])
CALL_LIST = ArrayType(CALL)

# The values of a call's `type`.
OUTGOING = "1"
INCOMING = "0"

# The binary cell that holds one subscriber's calls for one day.
PACKED_DAY = "day_phone"

PERSON_COLUMNS = ("name", "age", "height")

# The column family used for tables created without one.
DEFAULT_FAMILY = "cf"


def is_reserved(column: str) -> bool:
    """Return whether a name is reserved for internal columns, such as a stream's write order."""
    return column.startswith("_")


def check_no_reserved_columns(columns: Iterable[str]) -> None:
    if reserved := list(filter(is_reserved, columns)):
        raise ValueError(
            f"column names that start with '_' are reserved, got {reserved}"
        )


def merge_schemas(
    existing: StructType, incoming: StructType, may_differ: bool = True
) -> StructType:
    """Append new columns to a table's schema. Reject type changes and, unless `may_differ`, differing column sets."""
    old, new = (
        {field.name.lower(): field.dataType.simpleString() for field in schema}
        for schema in (existing, incoming)
    )
    if any(old[name] != new[name] for name in old.keys() & new.keys()) or not (
        may_differ or old == new
    ):
        raise ValueError(
            f"a write with the columns {new} does not fit a table with {old}"
        )
    return StructType(
        existing.fields + [field for field in incoming if field.name.lower() not in old]
    )


@dataclass(frozen=True)
class TableSpec:
    """The column families of a keyed table. Columns are strings unless they are listed in `binary`.

    With `free_qualifiers`, writers may use arbitrary qualifiers, even ones that differ only in case. Such a table
    has one row per cell: `rowkey`, `family`, `qualifier` and `value`. Its files are sorted by family first, so a
    scan of one family skips the others.
    """

    families: Mapping[str, Sequence[str]]
    binary: Sequence[str] = ()
    free_qualifiers: bool = False

    def __post_init__(self) -> None:
        names = [KEY, *self.columns]
        check_no_reserved_columns(names)
        if not self.families or len(set(names)) < len(names):
            raise ValueError(
                f"a table needs at least one family and no name twice, got {dict(self.families)}"
            )

    @classmethod
    def from_dict(cls, spec_dict: dict | None, schema: StructType) -> "TableSpec":
        """Deserialize a saved spec and reconcile it with the table's current `schema`."""
        spec = cls(**spec_dict or {"families": {DEFAULT_FAMILY: []}})
        if spec.free_qualifiers:
            return spec
        spec = spec.with_columns(
            [name for name in schema.names if name != KEY], next(iter(spec.families))
        )
        families = {
            family: [name for name in names if name in schema.names]
            for family, names in spec.families.items()
        }
        return cls(
            families,
            tuple(field.name for field in schema if field.dataType == BinaryType()),
        )

    def to_dict(self) -> dict:
        """Serialize the spec as table metadata. Column types are omitted because the table's schema has them."""
        families = {name: self.family(name) for name in self.families}
        return {"families": families, "free_qualifiers": self.free_qualifiers}

    @property
    def key(self) -> list[str]:
        """The primary key columns, in the table's sort order."""
        return ["family", KEY, "qualifier"] if self.free_qualifiers else [KEY]

    @property
    def columns(self) -> list[str]:
        return [column for columns in self.families.values() for column in columns]

    @property
    def schema(self) -> StructType:
        names = [
            KEY,
            *(
                ["family", "qualifier", "value"]
                if self.free_qualifiers
                else self.columns
            ),
        ]
        return StructType(
            [
                StructField(name, BinaryType() if name in self.binary else StringType())
                for name in names
            ]
        )

    def with_columns(self, columns: Iterable[str], family: str) -> "TableSpec":
        """Return a copy of the spec with any new `columns` added to `family`."""
        new_columns = [column for column in columns if column not in self.columns]
        return replace(
            self, families={**self.families, family: self.family(family) + new_columns}
        )

    def family(self, name: str) -> list[str]:
        """Return the columns in the given family."""
        if name not in self.families:
            raise ValueError(
                f"unknown column family {name!r}; the table has {sorted(self.families)}"
            )
        return list(self.families[name])
