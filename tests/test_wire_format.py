"""Tests for the wire format of daily call bundles. All corrupted bytes in this file are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from linebook.operators.packed import decode_bundles, encode_bundles
from linebook.sources.datasets import SCHEMAS
from tests.support import plain
from tests.support.frames import assert_rows_equal, make_dataframe, get_physical_plan

CALL = ("17700000001", "20171214080000", "42", "1")
PACKED_CALL = plain.pack_call(CALL)


def test_encoding_matches_known_bytes(spark):
    bundles = [
        ("a", [CALL]),
        ("b", [("7", "", "5", "1")]),
        ("c", []),
        ("d", None),
        ("e", [CALL, None]),
    ]
    bundles.append(("f", [("7", None, "5", "1")]))
    assert_rows_equal(
        encode_bundles(make_dataframe(spark, bundles, SCHEMAS["day_bundles"])),
        [
            (
                "a",
                1,
                bytes.fromhex(
                    "0a240a0b3137373030303030303031120e32303137313231343038303030301a023432220131"
                ),
            ),
            ("b", 1, bytes.fromhex("0a0b0a013712001a0135220131")),
            ("c", 0, b""),
            ("d", 0, b""),
            ("e", 2, None),
            ("f", 1, None),
        ],
    )


def test_round_trip_at_length_prefix_boundaries(spark):
    sizes = [
        0,
        1,
        118,
        119,
        120,
        127,
        128,
        129,
        255,
        256,
        16_383,
        16_384,
        2**21 - 1,
        2**21,
    ]
    bundles = [
        (
            str(size),
            [("x" * size, "", "", ""), ("é😀\x00\n", "ü" * (size // 2), "", "1")],
        )
        for size in sizes
    ]
    encoded_df = encode_bundles(make_dataframe(spark, bundles, SCHEMAS["day_bundles"]))
    assert_rows_equal(
        encoded_df, [(key, 2, plain.pack(calls)) for key, calls in bundles]
    )
    assert_rows_equal(
        decode_bundles(encoded_df), [(key, "ok", calls, None) for key, calls in bundles]
    )


@st.composite
def damaged_cells(draw) -> bytes:
    field_values = st.one_of(
        st.text(max_size=4), st.binary(max_size=4), st.just("x" * 130)
    )
    cell = bytearray(
        plain.pack(
            draw(
                st.lists(
                    st.tuples(field_values, field_values, field_values, field_values),
                    max_size=3,
                )
            )
        )
    )
    for _ in range(draw(st.integers(0, 2))):
        offset = draw(st.integers(0, len(cell)))
        cell[offset : offset + draw(st.integers(0, 2))] = draw(st.binary(max_size=2))
    return bytes(cell)


def test_status_filter_does_not_decode_twice(spark):
    cells_df = make_dataframe(spark, [("a", b"")], "rowkey string, day_phone binary")
    assert (
        get_physical_plan(decode_bundles(cells_df).filter("status = 'ok'")).count(
            ") ArrowEvalPython"
        )
        == 1
    )
