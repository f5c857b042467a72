import itertools
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from linebook import workspace
from linebook.operators.merge_rules import LatestCellWins, Totals
from linebook.sources.catalog import drop_table
from linebook.sources.table import BatchId, StoredTable, read_table
from tests.support.frames import (
    NO_COALESCE_CONF,
    assert_range_partitioned,
    assert_rows_equal,
    make_dataframe,
    write_parquet_file,
    get_physical_plan,
    settings,
    task_totals,
)
from tests.support.stops import Stopped, stopping

NAMES_SCHEMA = "rowkey string, name string"
COUNTS_SCHEMA = "rowkey string, calls bigint"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table")


def populate_table(table: StoredTable, num_rows: int) -> set[str]:
    """Write rows with sequential keys from 0 to at most eight range partitions and return the data file paths."""
    with settings(table.spark, NO_COALESCE_CONF):
        table.replace(
            table.spark.range(num_rows).selectExpr(
                "string(id) AS rowkey", "'007' AS name"
            )
        )
    return set(table.read().inputFiles())


def test_read_fails_for_missing_table_but_not_empty_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.replace(make_dataframe(spark, [], NAMES_SCHEMA)).read().columns == [
        "rowkey",
        "name",
    ]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    table.replace(make_dataframe(spark, [("a", "ann")], NAMES_SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.rewrite(
            lambda df: df.withColumn("name", F.raise_error("lost").cast("string"))
        )
    with pytest.raises(Stopped), stopping(itertools.repeat(True)):
        table.put(make_dataframe(spark, [("b", "bea")], NAMES_SCHEMA))
    assert_rows_equal(table.read(), [("a", "ann")])


def test_reads_support_snapshot_isolation_and_time_travel(spark, table):
    snapshot_df = table.replace(
        make_dataframe(spark, [("a", "ann")], NAMES_SCHEMA)
    ).read()
    table.put(make_dataframe(spark, [("a", "bea")], NAMES_SCHEMA))
    assert_rows_equal(snapshot_df, [("a", "ann")])
    assert_rows_equal(table.read(version=1), [("a", "ann")])
    assert_rows_equal(table.read(), [("a", "bea")])
    assert table.unused_parts() == [
        table.part_path(part) for part in table.version(1).ranges
    ]


def test_rewrite_fails_on_concurrent_write_conflict(spark, table):
    table.replace(make_dataframe(spark, [("a", "ann")], NAMES_SCHEMA))

    def commit_concurrent_write(df):
        table.put(make_dataframe(spark, [("b", "bea")], NAMES_SCHEMA))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite(commit_concurrent_write)
    assert_rows_equal(table.read(), [("a", "ann"), ("b", "bea")])


def test_put_fails_if_table_changed_after_key_lookup(spark, table):
    populate_table(table, 100)
    late_df = make_dataframe(spark, [("5", "late")], NAMES_SCHEMA)
    key_locations = table.locate(late_df)
    table.put(make_dataframe(spark, [("5", "early")], NAMES_SCHEMA))
    with pytest.raises(FileExistsError):
        table.put(late_df, located=key_locations)
    assert_rows_equal(table.read().filter("name <> '007'"), [("5", "early")])


def test_append_is_idempotent_per_batch_id(spark, table):
    batch_df = make_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
    for batch_id in (
        BatchId("feed", 0),
        BatchId("feed", 1),
        BatchId("feed", 1),
        BatchId("feed", 0),
        BatchId("other", 0),
    ):
        table.append(batch_df, Totals(), batch_id)
    assert_rows_equal(table.read(), [("a", 3)])


def test_append_preserves_existing_files_until_compaction(spark, table):
    table.replace(make_dataframe(spark, [("a", 1), ("b", 1)], COUNTS_SCHEMA))
    for _ in range(10):
        files_before = set(table.read().inputFiles())
        assert files_before < set(
            table.append(make_dataframe(spark, [("a", 2)], COUNTS_SCHEMA), Totals())
            .read()
            .inputFiles()
        )
    assert_rows_equal(table.read(), [("a", 21), ("b", 1)])
    assert_rows_equal(table.compact().read(), [("a", 21), ("b", 1)])
    assert_range_partitioned(table.read(), min_files=1)


def test_compaction_avoids_shuffle_on_read_and_preserves_write_order(spark, table):
    rule = LatestCellWins()

    def append_row(seq: int, name: str) -> None:
        table.append(
            rule.stamp(
                make_dataframe(spark, [(seq, "a", name)], f"seq bigint, {NAMES_SCHEMA}")
            ),
            rule,
        )

    append_row(1, "first")
    append_row(5, "newest")
    assert "Exchange" not in get_physical_plan(table.compact().read())
    append_row(3, "overtaken")
    assert_rows_equal(table.read(), [("a", "newest")])


def test_compaction_range_partitions_streamed_cells_in_one_shuffle(spark, table):
    rule = LatestCellWins()
    keys = [None, "", *map(str, range(98))]
    for seq, name in ((2, "newer"), (1, "older")):
        table.append(
            rule.stamp(
                make_dataframe(
                    spark,
                    [(seq, key, name) for key in keys],
                    f"seq bigint, {NAMES_SCHEMA}",
                )
            ),
            rule,
        )
    with settings(spark, NO_COALESCE_CONF), task_totals(spark) as metrics:
        table.compact()
    assert metrics["sent"] == metrics["fetched"] == 2 * len(keys)
    assert_rows_equal(table.read(), [(key, "newer") for key in keys])
    assert len(table.read().inputFiles()) == 8


@pytest.mark.parametrize("count", [3, 50_000])
def test_put_is_consistent_across_table_sizes(spark, table, count):
    populate_table(table, count)
    table.put(
        make_dataframe(
            spark,
            [("no cell", None, None), ("1", None, "30")],
            f"{NAMES_SCHEMA}, `in.years` string",
        )
    )
    with pytest.raises(ValueError, match="does not fit"):
        table.put(make_dataframe(spark, [("1", 7)], "rowkey string, NAME int"))
    for write in (table.put, table.replace):
        with pytest.raises(ValueError, match="reserved"):
            write(make_dataframe(spark, [("1", "feed")], "rowkey string, _src string"))
    assert_rows_equal(
        table.read().groupBy("name", "`in.years`").count(),
        [("007", None, count - 1), ("007", "30", 1)],
    )


def test_put_rewrites_only_affected_key_ranges(spark, table):
    files_before = populate_table(table, 5_000)
    table.put(make_dataframe(spark, [("2500", "one")], NAMES_SCHEMA))
    (replaced_file,) = files_before - set(table.read().inputFiles())
    assert [f"file://{path}" for path in table.unused_parts()] == [replaced_file]

    updates = [("", "before all"), ("4", "between"), ("é", "after all")]
    assert (
        len(
            files_before
            & set(
                table.put(make_dataframe(spark, updates, NAMES_SCHEMA))
                .read()
                .inputFiles()
            )
        )
        == 4
    )
    table.put(make_dataframe(spark, [], NAMES_SCHEMA)).put(
        make_dataframe(spark, [("éé", "later")], NAMES_SCHEMA)
    )
    assert_rows_equal(
        table.read().filter("name <> '007'"),
        [*updates, ("2500", "one"), ("éé", "later")],
    )
    assert table.read().count() == 5_003
    assert_range_partitioned(table.read(), min_files=8)


@pytest.mark.parametrize(
    "key",
    [
        {"number": "id - 1000"},
        {"area": "nullif(string(id % 2), '0')", "line": "string(id)"},
    ],
    ids=["numbers", "null parts"],
)
def test_put_matches_rows_on_numeric_and_nullable_composite_keys(spark, tmp_path, key):
    def make_rows(step: int, name: str):
        key_exprs = (f"{expr} AS {column}" for column, expr in key.items())
        return spark.range(step - 1, 5_000, step).selectExpr(
            *key_exprs, f"'{name}' AS name"
        )

    with settings(spark, NO_COALESCE_CONF):
        table = StoredTable(spark, tmp_path / "table", key=list(key)).replace(
            make_rows(1, "old")
        )
        table.put(make_rows(1_201, "new"))
    assert_rows_equal(
        table.read().groupBy("name").count(), [("old", 4_996), ("new", 4)]
    )


def test_orphan_files_of_dropped_table_are_not_read_as_plain_parquet(spark, table):
    populate_table(table, 5_000)
    drop_table(
        spark, table.put(make_dataframe(spark, [("2500", "one")], NAMES_SCHEMA)).path
    )
    with pytest.raises(FileNotFoundError, match="no table"):
        read_table(spark, table.path)


def test_rewrite_outside_declared_keys_fails_without_duplicating_rows(spark, table):
    populate_table(table, 5_000)
    with pytest.raises(Exception, match="announced"):
        declared_df, undeclared_df = (
            make_dataframe(spark, [(key, "x")], NAMES_SCHEMA) for key in ("1", "999")
        )
        table.rewrite(lambda df: df.union(undeclared_df), keys=declared_df)
    assert table.read().count() == 5_000


def test_batch_writes_preserve_streaming_write_order(spark, table):
    rule = LatestCellWins()

    def append_micro_batch(seq: int, name: str) -> None:
        table.append(
            rule.stamp(
                make_dataframe(
                    spark,
                    [(seq, key, name) for key in "ab"],
                    f"seq bigint, {NAMES_SCHEMA}",
                )
            ),
            rule,
        )

    append_micro_batch(900, "streamed")
    table.put(
        make_dataframe(spark, [("b", "put"), ("c", "put")], NAMES_SCHEMA)
    ).rewrite(lambda df: df.filter("rowkey < 'c'"))
    append_micro_batch(1, "stale")
    assert_rows_equal(table.read(), [("a", "streamed"), ("b", "put")])
    append_micro_batch(901, "newer")
    assert_rows_equal(table.read(), [("a", "newer"), ("b", "newer")])


def test_streaming_totals_table_rejects_other_writes(spark, table):
    batch_df = make_dataframe(spark, [("a", 1)], COUNTS_SCHEMA)
    with pytest.raises(ValueError, match="only its stream"):
        table.append(batch_df, Totals()).put(batch_df)
    with pytest.raises(ValueError, match="does not fit"):
        table.append(batch_df, LatestCellWins())


def test_rejects_batch_with_incompatible_schema(spark, table):
    table.replace(make_dataframe(spark, [("a", "ann")], NAMES_SCHEMA))
    with pytest.raises(ValueError, match="does not fit"):
        table.put(make_dataframe(spark, [("a", 1)], "rowkey string, name int"))
    with pytest.raises(ValueError, match="does not fit"):
        table.append(make_dataframe(spark, [("a", 1)], COUNTS_SCHEMA), Totals())
    assert_rows_equal(table.read(), [("a", "ann")])


def test_put_does_not_modify_adopted_files(spark, table, tmp_path):
    source_path = Path(
        write_parquet_file(tmp_path / "people.parquet", [("a", "ann")], NAMES_SCHEMA)
    )
    original_bytes = source_path.read_bytes()
    table.adopt(str(source_path)).put(
        make_dataframe(spark, [("b", "bea")], NAMES_SCHEMA)
    )
    assert_rows_equal(table.read(), [("a", "ann"), ("b", "bea")])
    assert source_path.read_bytes() == original_bytes


def test_plain_parquet_directory_is_not_treated_as_empty_table(spark, table):
    write_parquet_file(
        Path(table.path) / "people.parquet", [("a", "ann")], NAMES_SCHEMA
    )
    with pytest.raises(FileExistsError, match="plain data files"):
        table.put(make_dataframe(spark, [("b", "bea")], NAMES_SCHEMA))
    assert_rows_equal(read_table(spark, table.path), [("a", "ann")])


def test_copied_directory_is_independent_table(spark, table, tmp_path):
    table.replace(make_dataframe(spark, [("a", "ann")], NAMES_SCHEMA))
    copy_df = read_table(spark, shutil.copytree(table.path, tmp_path / "a copy"))
    assert_rows_equal(copy_df, [("a", "ann")])
    assert all("copy/" in file for file in copy_df.inputFiles())


def test_materialize_writes_to_checkpoint_directory(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_never_falls_back_to_local_directory(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
