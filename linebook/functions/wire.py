"""Packed-day wire format: a list of calls serialised as Protocol Buffers (proto2).

    message Call { required string dnum = 1; required string date = 2;
                   required string length = 3; required string type = 4; }
    message Day  { repeated Call calls = 1; }

Encoding uses only built-in expressions. No built-in can parse length prefixes, so decoding passes Arrow
batches to `wire_reader`. Concatenating two packed days produces a valid packed day.
"""

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linebook.functions import ColumnOrName, as_column, wire_reader
from linebook.functions.cells import all_present
from linebook.model import CALL_FIELDS, CALL_LIST

# Pickle the decoder by value with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(wire_reader)

_DECODED_SCHEMA = StructType(
    [StructField("status", StringType()), StructField("calls", CALL_LIST)]
)
_VARINT_SHIFTS = [0, 7, 14, 21, 28]


def is_complete(call: Column) -> Column:
    """Check whether all required fields of a call struct are non-null. Never returns null."""
    return all_present(call[name] for name in CALL_FIELDS)


def encode_call() -> Column:
    """Encode the non-null `dnum`, `date`, `length` and `type` columns as a single-call packed day of string type.

    Spark concatenates and compares strings bytewise without validation, so they can hold binary length prefixes.
    """
    return F.expr(_encode_call_sql(CALL_FIELDS))


def encode_day(calls: str) -> Column:
    """Encode an array column of complete calls as a packed day, with ordered fields and minimal length prefixes."""
    frames = F.expr(
        f"transform(`{calls}`, call -> {_encode_call_sql([f'call.{name}' for name in CALL_FIELDS])})"
    )
    return F.array_join(frames, "").cast("binary")


def decode_day(cell: ColumnOrName) -> Column:
    """Decode a packed day into `struct<status, calls>`; see `wire_reader.decode_cells`."""
    decode_udf = F.arrow_udf(wire_reader.decode_cells, _DECODED_SCHEMA)
    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when filtering on status.
    return decode_udf.asNondeterministic()(cell)


def is_corrupt(status: ColumnOrName) -> Column:
    """Check whether a `decode_day` status indicates a malformed or incomplete cell."""
    return as_column(status).isin(wire_reader.MALFORMED, wire_reader.INCOMPLETE)


def framed_size(size: Column) -> Column:
    """Return the encoded size of a field with a `size`-byte payload, including its tag and length prefix."""
    prefix_size = (
        F.when(size < 2**7, 1)
        .when(size < 2**14, 2)
        .when(size < 2**21, 3)
        .when(size < 2**28, 4)
    )
    return size + prefix_size.otherwise(5) + 1


def _encode_call_sql(fields: Sequence[str]) -> str:
    """Build SQL that encodes a call as field 1 of `Day`, with a fast path for the usual one-byte length prefixes."""
    sizes = [f"octet_length({field})" for field in fields]

    def build_frame(encode_length: Callable[[str], str], body_size: str) -> str:
        tags = [
            f"char({number * 8 + wire_reader.LENGTH_DELIMITED})"
            for number in wire_reader.FIELDS
        ]
        body = (
            f"{tag}, {encode_length(size)}, {field}"
            for tag, size, field in zip(tags, sizes, fields)
        )
        return f"concat({tags[0]}, {encode_length(body_size)}, {', '.join(body)})"

    short_size = f"({' + '.join(sizes)} + {2 * len(fields)})"
    general_size = " + ".join(
        f"{size} + {_varint_size_sql(size)} + 1" for size in sizes
    )
    return f"if({short_size} < 128, {build_frame('char({})'.format, short_size)}, {build_frame(_varint_sql, general_size)})"


def _varint_size_sql(number: str) -> str:
    return f"int((length(bin({number})) + 6) div 7)"


def _varint_sql(number: str) -> str:
    shifted = [f"shiftright({number}, {shift})" for shift in _VARINT_SHIFTS]
    octets = ", ".join(f"least({value}, {value} % 128 + 128)" for value in shifted)
    return f"string(substr(unhex(format_string('{'%02x' * len(shifted)}', {octets})), 1, {_varint_size_sql(number)}))"
