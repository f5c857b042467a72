"""Corrections to the calls inside day bundles.

An edit has `seq`, `rowkey`, `op`, a zero-based position `pos` and a call `detail`:

    set     replace the call at `pos`          remove  delete the call at `pos`
    insert  put `detail` at `pos`, 0 to size   patch   overwrite the fields that `detail` supplies
    append  add `detail` at the end            clear   empty the list
"""

from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linebook.functions.wire import is_complete
from linebook.model import KEY
from linebook.operators import edit_replay
from linebook.operators.lists import collect_chunks, join_pieces, with_chunk_id
from linebook.operators.ordering import order_rows
from linebook.operators.puts import apply_puts
from linebook.operators.skew import HotKeys
from linebook.workspace import materialize

# Serialize the replay module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(edit_replay)

EDIT_COLUMNS = ("seq", KEY, "op", "pos", "detail")
OPS = ("set", "insert", "append", "remove", "clear", "patch")
OPS_WITH_POSITION = ("set", "insert", "remove", "patch")
OPS_WITH_CALL = ("set", "insert", "append")


class EditResult(NamedTuple):
    """All bundles after the edits, and the skipped edits with the reason in `problem`."""

    bundles: DataFrame
    skipped: DataFrame


def edit_bundles(bundles: DataFrame, edits: DataFrame) -> EditResult:
    """Deduplicate edits and apply them sequentially in ascending `seq` order.

    Appends and clears use built-in operators and run in parallel even for a single key. Only positional edits, each
    of which depends on the edits before it, are streamed through Python.
    """
    keys = bundles.select(KEY, F.lit(True).alias("known"))
    deduplicated = edits.select(*EDIT_COLUMNS).dropDuplicates(["seq"])
    joined = HotKeys(edits, [KEY]).join(
        deduplicated, keys, spread_by=["seq"], how="left"
    )
    checked = materialize(
        joined.select(*EDIT_COLUMNS, _validation_error().alias("problem")),
        "checked-edits",
    )
    valid_edits = checked.where(F.col("problem").isNull()).drop("problem")

    initial_bundles = bundles.select(KEY, "calls").join(
        valid_edits.select(KEY).distinct(), KEY, "left_semi"
    )
    steps = materialize(_with_lookahead(valid_edits, initial_bundles), "edit-steps")
    append_runs = _collect_append_runs(steps)
    results = materialize(
        _replay(steps, append_runs.where(F.col("needed_at").isNotNull())),
        "replayed-edits",
    )

    # The final list is the replay result, if any, followed by the calls appended after all other edits.
    replayed = results.where(F.col("seq").isNull()).select(KEY, "calls")
    trailing_runs = append_runs.where(F.col("needed_at").isNull()).select(
        KEY, "piece", "calls"
    )
    edited = join_pieces(trailing_runs.unionByName(replayed, allowMissingColumns=True))
    out_of_range = results.where(F.col("seq").isNotNull()).select(
        *EDIT_COLUMNS, F.lit("bad_position")
    )
    return EditResult(
        apply_puts(bundles, edited),
        checked.where(F.col("problem").isNotNull()).union(out_of_range),
    )


def _validation_error() -> Column:
    """Return an edit's validation error, using only checks that do not depend on the list's contents."""
    op, position = F.col("op"), F.col("pos")
    return (
        F.when(F.col("known").isNull(), "unknown_key")
        .when(op.isNull() | ~op.isin(*OPS), "unknown_op")
        .when(
            op.isin(*OPS_WITH_POSITION) & (position.isNull() | (position < 0)),
            "bad_position",
        )
        .when(
            op.isin(*OPS_WITH_CALL) & ~is_complete(F.col("detail")), "incomplete_call"
        )
    )


def _with_lookahead(edits: DataFrame, initial_bundles: DataFrame) -> DataFrame:
    """Union the edits with the stored lists, as steps with a null `seq`, and add lookahead columns per key.

    `cleared_at` is the `seq` of the next clear, and `needed_at` is the `seq` of the next positional edit.
    """

    def with_sort_keys(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"is_start": F.col("seq").isNull(), "countdown": F.bitwise_not("seq")}
        )

    steps = edits.unionByName(initial_bundles, allowMissingColumns=True)
    return (
        order_rows(
            with_sort_keys(steps),
            order=["is_start", "countdown"],
            group=[KEY],
            like=with_sort_keys(edits),
        )
        .with_previous("cleared_at", F.when(F.col("op") == "clear", F.col("seq")))
        .with_previous(
            "needed_at", F.when(F.col("op").isin(*OPS_WITH_POSITION), F.col("seq"))
        )
        .to_frame()
        .select(*steps.columns, "cleared_at", "needed_at")
    )


def _collect_append_runs(steps: DataFrame) -> DataFrame:
    """Collect consecutive appends into chunks, dropping calls that are cleared before a positional edit needs them.

    The stored list counts as the first append, and a clear as an empty one, so a list that ends empty has a chunk too.
    """
    op = F.col("op")
    appends = steps.where(op.isNull() | op.isin("append", "clear"))
    live_appends = appends.where(
        F.col("cleared_at").isNull() | (F.col("needed_at") < F.col("cleared_at"))
    )
    added_calls = F.when(op == "append", F.array("detail")).otherwise(
        F.coalesce("calls", F.array())
    )
    chunks = collect_chunks(
        with_chunk_id(live_appends),
        "seq",
        added_calls,
        group=[KEY, "cleared_at", "needed_at"],
    )
    return chunks.withColumn("calls", F.flatten("items")).drop("items")


def _replay(steps: DataFrame, append_runs: DataFrame) -> DataFrame:
    """Return the out-of-range edits and, with a null `seq`, each list's state after its last positional edit.

    A `clear` resets the list, so the segments between clears are independent and can run in different tasks.
    """
    positional = steps.where(F.col("op").isin(*OPS_WITH_POSITION)).drop("needed_at")
    schema = positional.drop("cleared_at").schema.toNullable()
    return (
        positional.unionByName(
            append_runs.withColumnRenamed("needed_at", "seq"), allowMissingColumns=True
        )
        .repartition(KEY, "cleared_at")
        .sortWithinPartitions(
            KEY, "cleared_at", "seq", F.col("op").isNotNull(), "piece"
        )
        .mapInArrow(partial(edit_replay.replay, schema=to_arrow_schema(schema)), schema)
    )
