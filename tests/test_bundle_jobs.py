import pytest

from linebook.jobs import bundles
from linebook.plans.bundles.queries import edit_day_bundles
from linebook.sources.datasets import SCHEMAS, dataset_path
from linebook.sources.table import StoredTable
from tests.support import plain
from tests.support.frames import (
    NO_COALESCE_CONF,
    assert_range_partitioned,
    assert_rows_equal,
    read_dataset_rows,
    make_dataframe,
    write_parquet_file,
    settings,
)
from tests.support.stops import run_with_injected_failures

A, B, C = (("x", "20171214080000", length, "1") for length in "abc")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, tmp_path / "table").replace(
        make_dataframe(spark, [("k", [A])], SCHEMAS["day_bundles"])
    )


def apply_edits_sequentially(data_dir: str) -> tuple[dict[str, list[tuple]], list[int]]:
    """Apply all edits in `seq` order and return the calls by row key and the `seq` values of skipped edits."""
    bundle_rows = read_dataset_rows(data_dir, "day_bundles")
    calls_by_key = {
        row["rowkey"]: [plain.call_of(call) for call in row["calls"] or []]
        for row in bundle_rows
    }
    skipped_seqs = []
    for seq, edit in sorted(
        {row["seq"]: row for row in read_dataset_rows(data_dir, "bundle_edits")}.items()
    ):
        key = edit["rowkey"]
        detail = plain.call_of(edit["detail"])
        result = (
            plain.apply_edit(calls_by_key[key], edit["op"], edit["pos"], detail)
            if key in calls_by_key
            else None
        )
        if result is None:
            skipped_seqs.append(seq)
        else:
            calls_by_key[key] = result
    return calls_by_key, skipped_seqs


def test_edits_match_sequential_reference(spark, data_dir):
    calls_by_key, _ = apply_edits_sequentially(data_dir)
    expected = [
        (key, position, *call)
        for key, calls in calls_by_key.items()
        for position, call in list(enumerate(calls)) or [(-1, plain.NULL_CALL)]
    ]
    assert_rows_equal(edit_day_bundles(spark, data_dir), expected)


def test_quarantine_matches_skipped_edits(spark, tiny_tasks, awkward_dir, table):
    table.adopt(dataset_path(awkward_dir, "day_bundles"))
    bundles.apply_edits(spark, dataset_path(awkward_dir, "bundle_edits"), table.path)
    _, skipped_seqs = apply_edits_sequentially(awkward_dir)
    assert_rows_equal(
        table.quarantine("edits").read().select("seq"), [(seq,) for seq in skipped_seqs]
    )


def test_edits_are_applied_exactly_once_and_skip_reasons_are_recorded(
    spark, table, tmp_path
):
    edits = [
        (1, "k", "insert", 1, B),
        (2, "k", "insert", 3, C),
        (3, "k", "patch", 0, (None, None, "", None)),
        (4, "k", "APPEND", None, C),
        (5, "k", "set", 0, (None, *C[1:])),
        (6, "k", "remove", -1, None),
        (7, "other", "clear", None, None),
    ]
    source_path = write_parquet_file(
        tmp_path / "edits.parquet", edits, SCHEMAS["bundle_edits"]
    )
    run_with_injected_failures(
        lambda: bundles.apply_edits(spark, source_path, table.path)
    )
    bundles.apply_edits(spark, source_path, table.path)

    assert_rows_equal(table.read(), [("k", [(*A[:2], "", "1"), B])])
    assert_rows_equal(
        table.quarantine("edits").read().select("seq", "problem"),
        [
            (2, "bad_position"),
            (4, "unknown_op"),
            (5, "incomplete_call"),
            (6, "bad_position"),
            (7, "unknown_key"),
        ],
    )


def test_late_batches_are_appended_once_in_write_order(spark, table, tmp_path):
    late_batches = [(2, "k", [A]), (1, "k", [C, B]), (1, "k", [C, B]), (3, "new", None)]
    source_path = write_parquet_file(
        tmp_path / "late.parquet", late_batches, SCHEMAS["late_bundles"]
    )
    run_with_injected_failures(
        lambda: bundles.append_late_batches(spark, source_path, table.path)
    )
    assert_rows_equal(table.read(), [("k", [A, C, B, A]), ("new", [])])


def test_empty_list_overwrites_day_and_null_list_is_ignored(spark, table, tmp_path):
    resent_days = [(1, "k", [B]), (2, "k", []), (3, "k", None), (4, "new", None)]
    bundles.put_resent_days(
        spark,
        write_parquet_file(
            tmp_path / "late.parquet", resent_days, SCHEMAS["late_bundles"]
        ),
        table.path,
    )
    assert_rows_equal(table.read(), [("k", [], 2)])


def test_result_is_independent_of_range_partition_count(spark, awkward_dir, tmp_path):
    bundles_path, late_path, edits_path = (
        dataset_path(awkward_dir, name)
        for name in ("day_bundles", "late_bundles", "bundle_edits")
    )

    def run_bundle_jobs(name: str) -> StoredTable:
        table = StoredTable(spark, tmp_path / name).adopt(bundles_path)
        bundles.put_resent_days(spark, late_path, table.path)
        bundles.apply_edits(spark, edits_path, table.path)
        return bundles.append_late_batches(spark, late_path, table.path)

    with settings(spark, NO_COALESCE_CONF | {"spark.sql.files.maxRecordsPerFile": "2"}):
        partitioned_df = run_bundle_jobs("many").read()
    assert_range_partitioned(partitioned_df, min_files=20)
    assert_rows_equal(partitioned_df, run_bundle_jobs("one").read().collect())


def test_redelivered_batches_are_deduplicated_and_conflicts_are_quarantined(
    spark, table, tmp_path
):
    first = (1, "k", [B])
    second = (2, "k", [C])
    third = (3, "k", [B])
    conflicting = (1, "k", [A, A])
    for delivery in (
        [first, second],
        [first, first, second],
        [second, third],
        [conflicting],
        [conflicting],
        [],
    ):
        source_path = write_parquet_file(
            tmp_path / "late.parquet", delivery, SCHEMAS["late_bundles"]
        )
        bundles.append_late_batches(spark, source_path, table.path)
    assert_rows_equal(table.read(), [("k", [A, B, C, B])])
    assert_rows_equal(
        table.quarantine("batches-conflicts").read(), [(*conflicting, "seq_reused")]
    )


def test_redelivered_edits_are_deduplicated(spark, table, tmp_path):
    edits = [
        (1, "k", "append", None, B),
        (2, "k", "remove", 0, None),
        (3, "k", "append", None, C),
    ]
    for delivery in (edits[:2], [edits[1], edits[1]], edits[1:]):
        source_path = write_parquet_file(
            tmp_path / "edits.parquet", delivery, SCHEMAS["bundle_edits"]
        )
        bundles.apply_edits(spark, source_path, table.path)
    assert_rows_equal(table.read(), [("k", [B, C])])
