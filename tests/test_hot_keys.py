"""Tests that ordered operations and joins stay correct and balanced when a hot key holds a third of the rows."""

from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linebook.operators.bundles import merge_bundles, pack_days
from linebook.operators.edits import edit_bundles
from linebook.operators.lists import join_pieces
from linebook.operators.merge_rules import UnionCallsBySeq
from linebook.operators.ordering import top_n_per_group, order_rows, number_rows
from linebook.operators.packed import flat_to_packed, pack_cells, get_rejected_appends
from linebook.operators.sampling import SAMPLES_PER_TASK, sample_keys
from linebook.operators.series import load_series
from linebook.operators.skew import salted_join
from linebook.sources.datasets import SCHEMAS
from tests.support import plain
from tests.support.frames import (
    NO_COALESCE_CONF,
    TIME_ZONE,
    assert_rows_equal,
    make_dataframe,
    get_max_partition_fraction,
    get_physical_plan,
    record,
    settings,
    task_totals,
    collect_tuples,
)


def skewed(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame where a third of the keys are `hot` and a sixth are null. Some values are also null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN concat('é', id % 997) END AS key"
    return spark.range(num_rows).selectExpr(
        "xxhash64(id) AS id", key_expr, "if(id % 41 = 0, id, NULL) AS value"
    )


@pytest.mark.parametrize("count", [0, 1, 2, 30, 3_000])
@pytest.mark.parametrize("group", [[], ["key"]])
def test_order_rows_matches_native_window(spark, tiny_tasks, count, group):
    df = skewed(spark, count)
    amount = F.col("id") % 100
    window = Window.partitionBy(*group).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.sum(amount).over(window),
        F.last("value", ignorenulls=True).over(preceding_window),
    )

    ordered = (
        order_rows(df, ["id"], group)
        .with_running_sum("sum", amount)
        .with_previous("before", F.col("value"))
    )
    assert_rows_equal(ordered.to_frame(), collect_tuples(expected_df))


def test_order_rows_is_correct_with_unrepresentative_sample(spark, tiny_tasks):
    df = skewed(spark, 500)
    constant_key_df = df.filter("key = 'hot'").withColumn("id", F.lit(7).cast("long"))
    ordered = order_rows(df, ["id"], ["key"], like=constant_key_df)
    expected_df = df.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows_equal(
        ordered.with_running_sum("number", F.lit(1)).to_frame(),
        collect_tuples(expected_df),
    )


def test_number_rows_handles_invalid_utf8_group_keys(spark, tiny_tasks):
    # Synthetic keys: two invalid UTF-8 bytes, and the replacement character that both decode to.
    key_expr = "string(unhex(CASE WHEN id % 50 = 0 THEN 'EFBFBD' WHEN id % 2 = 0 THEN 'FF' ELSE '80' END)) AS key"
    df = spark.range(600).selectExpr("id", key_expr)
    expected_df = df.select(
        F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1, "id"
    )
    assert_rows_equal(
        number_rows(df, ["id"], ["key"]).drop("key"), collect_tuples(expected_df)
    )


def test_number_rows_returns_sorted_output(spark, tiny_tasks):
    numbered_rows = collect_tuples(number_rows(skewed(spark, 500).select("id"), ["id"]))
    assert numbered_rows == list(
        enumerate(sorted(row_id for _, row_id in numbered_rows))
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_number_rows_distributes_hot_key_across_partitions(spark, group):
    assert (
        get_max_partition_fraction(number_rows(skewed(spark, 60_000), ["id"], group))
        < 0.2
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in get_physical_plan(
        top_n_per_group(skewed(spark, 10), 3, ["id"], ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("right_keys", [["hot", "hot", "é5", None], ["é5"]])
def test_salted_join_matches_native_join(spark, tiny_tasks, how, right_keys):
    left = skewed(spark, 600)
    right = spark.range(1).select(F.posexplode(F.lit(right_keys)).alias("tag", "key"))
    assert_rows_equal(
        salted_join(left, right, ["key"], ["id"], how),
        collect_tuples(left.join(right, "key", how)),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left = skewed(spark, 60_000)
    right = skewed(spark, 3_000).groupBy("key").count()
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_broadcast_or_aqe_conf):
        assert get_max_partition_fraction(left.join(right, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(
                salted_join(left, right, ["key"], ["id"], "left")
            )
            < 0.25
        )


def test_salted_join_broadcasts_only_within_size_threshold(spark):
    left = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        salted_join(left, spark.range(100), ["id"], ["id"], "left")
    )
    assert "Broadcast" not in get_physical_plan(
        salted_join(left, spark.range(10**10), ["id"], ["id"], "left")
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        salted_join(spark.range(1), spark.range(1), ["id"], ["id"], "full")


def test_sample_size_is_bounded_for_large_input(spark):
    sample = sample_keys(spark.range(5_000_000))
    assert len(sample.keys) == sample.tasks * SAMPLES_PER_TASK
    assert sample.tasks == max(8, spark.sparkContext.defaultParallelism)


def test_hot_day_key_is_packed_in_chunks_and_reassembled(spark, tiny_tasks):
    dates = [f"20171214{minute // 60:02d}{minute % 60:02d}00" for minute in range(600)]
    records = [
        record(seq, pnum="hot" if seq % 2 else f"p{seq}", date=date)
        for seq, date in enumerate(dates)
    ]
    calls_by_day_key = defaultdict(list)
    for _, _, pnum, *call in records:
        calls_by_day_key[plain.day_key(pnum, call[1])].append(tuple(call))
    expected_cells = [
        (key, len(calls), plain.pack(calls)) for key, calls in calls_by_day_key.items()
    ]

    records_df = make_dataframe(spark, records[::-1] + records[:100])
    flat_df = load_series(records_df, TIME_ZONE)
    for actual_df, expected in (
        (pack_days(records_df, TIME_ZONE), calls_by_day_key.items()),
        (pack_cells(records_df, TIME_ZONE), expected_cells),
        (pack_cells(records_df, TIME_ZONE, in_key_ranges=False), expected_cells),
        (flat_to_packed(flat_df, TIME_ZONE), expected_cells),
    ):
        assert "piece" in get_physical_plan(actual_df)
        assert_rows_equal(actual_df, expected)


def test_pack_cells_without_range_partitioning_does_not_recompute_stages(spark):
    records_df = make_dataframe(
        spark, [record(seq, pnum=str(seq % 50)) for seq in range(200)]
    )
    with task_totals(spark) as metrics:
        pack_cells(records_df, TIME_ZONE, in_key_ranges=False).collect()
    assert metrics["fetched"] == metrics["sent"] > 0


def test_get_rejected_appends_distributes_duplicates_across_partitions(
    spark, tiny_tasks
):
    duplicates_df = (
        spark.range(3_000, numPartitions=32)
        .crossJoin(F.broadcast(make_dataframe(spark, [record(1)])))
        .drop("id")
    )
    blocked_keys_df = make_dataframe(
        spark, [(plain.day_key("a", "20171214080000"),)], "rowkey string"
    )
    with settings(spark, NO_COALESCE_CONF):
        assert (
            get_max_partition_fraction(
                get_rejected_appends(duplicates_df, blocked_keys_df, TIME_ZONE)
            )
            < 0.4
        )


@pytest.mark.parametrize("module", ["bundles", "edits", "merge_rules"])
def test_hot_bundle_appends_are_deduplicated_and_sorted_across_partitions(
    spark, tiny_tasks, module
):
    new_calls = [
        (seq, "hot" if seq % 3 == 0 else f"k{seq % 100}", (str(seq), "", "", ""))
        for seq in range(3_000)
    ]
    calls_by_key = defaultdict(list)
    for _, key, call in new_calls:
        calls_by_key[key].append(call)
    bundles_df = make_dataframe(
        spark, [(key, None) for key in calls_by_key], SCHEMAS["day_bundles"]
    )
    appends = [
        (seq, key, "append", None, call)
        for seq, key, call in new_calls[::-1] + new_calls[:500]
    ]
    edits_df = make_dataframe(spark, appends, SCHEMAS["bundle_edits"])
    batches_df = edits_df.select("seq", "rowkey", F.array("detail").alias("calls"))
    operators = {
        "bundles": lambda: merge_bundles(bundles_df, batches_df),
        "edits": lambda: edit_bundles(bundles_df, edits_df).bundles,
        "merge_rules": lambda: UnionCallsBySeq()
        .combine(batches_df.withColumn("_seqs", F.array("seq")))
        .drop("_seqs"),
    }
    join_patch = mock.patch(
        f"linebook.operators.{module}.join_pieces", wraps=join_pieces
    )
    with settings(spark, NO_COALESCE_CONF), join_patch as join_spy:
        assert_rows_equal(operators[module](), calls_by_key.items())
        chunks_df = join_spy.call_args.args[0].filter("rowkey = 'hot'")
        assert (
            get_max_partition_fraction(
                chunks_df, weight=f"size({chunks_df.columns[-1]})"
            )
            < 0.25
        )
