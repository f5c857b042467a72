"""Tests for tables with column families, referenced by catalog name or by path."""

import itertools
import uuid

import pytest
from linebook.model import TableSpec
from linebook.sources import catalog
from linebook.sources.table import read_table
from tests.support.frames import assert_rows_equal, make_dataframe, collect_tuples

SPEC = TableSpec({"cf1": ["name", "age"], "cf2": ["photo"]}, binary=("photo",))


@pytest.fixture
def name(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, database, str(tmp_path / "it's here"))
    return f"{database}.phone"


@pytest.mark.parametrize("by_name", [True, False])
def test_recreating_table_resets_schema_data_and_quarantine(
    spark, name, tmp_path, by_name
):
    name_or_path = name if by_name else str(tmp_path / "table")
    df = make_dataframe(spark, [("1", "ann")], "rowkey string, name string")
    catalog.create_table(spark, name_or_path, SPEC).put(df).quarantine(
        "rows"
    ).add_missing(df)
    assert (
        not catalog.create_table(spark, name_or_path, TableSpec({"cf": ["height"]}))
        .quarantine("rows")
        .exists()
    )
    assert catalog.scan_table(spark, name_or_path).columns == ["rowkey", "height"]
    assert_rows_equal(catalog.scan_table(spark, name_or_path), [])
