"""Plain Python reference implementations of row keys, packed days and edits, used to verify the Spark jobs."""

import re
from datetime import datetime, timedelta, timezone
from functools import cache

import pytest

from tests.support.frames import read_dataset_rows

FIELDS = ("dnum", "date", "length", "type")
NULL_CALL = (None, None, None, None)


def parse_timestamp(date: str | None) -> datetime | None:
    """Parse a yyyyMMddHHmmss string as a UTC+8 timestamp, or return None if it is invalid."""
    if date is None or not re.fullmatch("[0-9]{14}", date) or date < "19700102000000":
        return None
    try:
        parts = [
            int(date[:4]),
            *(int(date[offset : offset + 2]) for offset in range(4, 14, 2)),
        ]
        return datetime(*parts, tzinfo=timezone(timedelta(hours=8)))
    except ValueError:
        return None


def key(subscriber: str, date: str) -> str:
    return f"{subscriber}_{2**63 - 1 - 1000 * int(parse_timestamp(date).timestamp())}"


def day_key(subscriber: str, date: str) -> str:
    return key(subscriber, date[:8] + "000000")


def extract_subscriber(rowkey: str) -> str | None:
    match = re.fullmatch("(.+)_[0-9]{19}", rowkey, re.DOTALL)
    return match[1] if match else None


def call_of(row: dict | None) -> tuple:
    return tuple(row[name] for name in FIELDS) if row else NULL_CALL


def read_valid_calls(data_dir: str) -> list[dict]:
    """Return the raw records that have a subscriber number and a valid date, deduplicated by `seq`."""
    records = {row["seq"]: row for row in read_dataset_rows(data_dir, "call_records")}
    return [
        row for row in records.values() if row["pnum"] and parse_timestamp(row["date"])
    ]


def talk(call: dict) -> int | None:
    return (
        int(call["length"])
        if re.fullmatch("[0-9]{1,9}", call["length"] or "")
        else None
    )


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number: int, payload: bytes | str) -> bytes:
    payload = payload.encode() if isinstance(payload, str) else payload
    return encode_varint(field_number * 8 + 2) + encode_varint(len(payload)) + payload


def pack_call(call: tuple) -> bytes:
    return b"".join(
        field(field_number, value)
        for field_number, value in enumerate(call, 1)
        if value is not None
    )


def pack(calls: list[tuple]) -> bytes:
    return b"".join(field(1, pack_call(call)) for call in calls)


def unpack(cell: bytes) -> tuple[str, list[tuple]]:
    """Decode a packed day with the official protobuf library and return its status and calls."""
    day_message = _build_day_message_class()()
    try:
        day_message.MergeFromString(cell)
    except pytest.importorskip("google.protobuf.message").DecodeError:
        return "malformed", []
    if not day_message.IsInitialized():
        return "incomplete", []
    calls = [
        tuple(getattr(call, name).decode("utf-8", "replace") for name in FIELDS)
        for call in day_message.calls
    ]
    return "ok" if calls else "empty", calls


def apply_edit(
    calls: list[tuple], op: str | None, pos: int | None, detail: tuple
) -> list[tuple] | None:
    """Return the call list after applying one edit, or None if the edit should be skipped."""
    is_complete = None not in detail
    if op == "clear":
        return []
    if op == "append" and is_complete:
        return [*calls, detail]
    if op == "insert" and is_complete and pos in range(len(calls) + 1):
        return [*calls[:pos], detail, *calls[pos:]]
    if pos not in range(len(calls)):
        return None
    patched = tuple(old if new is None else new for old, new in zip(calls[pos], detail))
    replacement = {
        "remove": [],
        "patch": [patched],
        "set": [detail] if is_complete else None,
    }.get(op)
    return (
        None if replacement is None else [*calls[:pos], *replacement, *calls[pos + 1 :]]
    )


@cache
def _build_day_message_class() -> type:
    descriptor_pb2 = pytest.importorskip("google.protobuf.descriptor_pb2")
    field_proto = descriptor_pb2.FieldDescriptorProto
    schema = descriptor_pb2.FileDescriptorProto(name="day.proto", syntax="proto2")
    call_proto = schema.message_type.add(name="Call")
    for field_number, name in enumerate(FIELDS, 1):
        call_proto.field.add(
            name=name,
            number=field_number,
            type=field_proto.TYPE_BYTES,
            label=field_proto.LABEL_REQUIRED,
        )
    day_proto = schema.message_type.add(name="Day")
    day_proto.field.add(
        name="calls",
        number=1,
        type=field_proto.TYPE_MESSAGE,
        type_name=".Call",
        label=field_proto.LABEL_REPEATED,
    )
    return pytest.importorskip("google.protobuf.message_factory").GetMessages([schema])[
        "Day"
    ]
