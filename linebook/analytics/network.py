"""Build graphs from call records as distinct (`src`, `dst`) edges. Call dates are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.functions.cells import is_non_empty
from linebook.operators.calls import is_incoming, is_outgoing
from linebook.operators.skew import HotKeys
from linebook.workspace import materialize


def subscribers(records: DataFrame) -> DataFrame:
    """Return the distinct non-empty subscriber numbers as `number`."""
    return (
        records.filter(is_non_empty("pnum"))
        .select(F.col("pnum").alias("number"))
        .distinct()
    )


def build_call_edges(records: DataFrame) -> DataFrame:
    """Build distinct caller-to-callee edges, regardless of which party recorded the call."""
    caller = F.when(is_outgoing(), F.col("pnum")).otherwise(F.col("dnum"))
    callee = F.when(is_outgoing(), F.col("dnum")).otherwise(F.col("pnum"))
    directed = _filter_valid_endpoints(records).filter(is_outgoing() | is_incoming())
    return directed.select(caller.alias("src"), callee.alias("dst")).distinct()


def build_mutual_edges(records: DataFrame) -> DataFrame:
    """Build bidirectional edges between subscribers who each have an outgoing call to the other."""
    is_ascending = F.col("pnum") < F.col("dnum")
    pairs = (
        _filter_valid_endpoints(records)
        .filter(is_outgoing())
        .groupBy(
            F.least("pnum", "dnum").alias("src"),
            F.greatest("pnum", "dnum").alias("dst"),
        )
        .agg((F.bool_or(is_ascending) & F.bool_or(~is_ascending)).alias("mutual"))
    )
    return _to_bidirectional_edges(pairs.filter("mutual"))


def build_contact_edges(records: DataFrame) -> DataFrame:
    """Build bidirectional edges between subscribers who appear in the same record, regardless of call type."""
    contacts = _filter_valid_endpoints(records).select("pnum", "dnum").distinct()
    subscriber_numbers = materialize(subscribers(records).toDF("dnum"), "subscribers")
    internal_contacts = HotKeys(records, ["dnum"]).join(
        contacts, subscriber_numbers, spread_by=["pnum"], how="left_semi"
    )
    pairs = internal_contacts.select(
        F.least("pnum", "dnum").alias("src"), F.greatest("pnum", "dnum").alias("dst")
    )
    return _to_bidirectional_edges(pairs.distinct())


def _filter_valid_endpoints(records: DataFrame) -> DataFrame:
    return records.filter(
        is_non_empty("pnum") & is_non_empty("dnum") & (F.col("pnum") != F.col("dnum"))
    )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.stack(F.lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    )
