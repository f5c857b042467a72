import pytest

from linebook.operators.lines import (
    PERSON_LINES,
    LineFormat,
    find_dropped_lines,
    filter_arity,
    format_lines,
    parse_lines,
)
from linebook.operators.puts import build_copy_puts, apply_puts, upsert
from tests.support.frames import assert_rows_equal, make_dataframe

PERSON_SCHEMA = "rowkey string, name string, age string"
LINES = [
    "1001,ann,30,170",
    "1001,bea,31,171",
    "1002,cy,40,",
    "1003,di,50,160,,",
    "1004,,,180",
]
LINES += ['1005,"e,f",20,150', ",gil,20,150", ",,,", "", ""]


@pytest.fixture
def lines(spark):
    return make_dataframe(spark, [(line,) for line in LINES], "value string")


def test_upsert_overwrites_only_supplied_cells(spark):
    base_df = make_dataframe(
        spark, [("k", "ann", "30"), ("untouched", None, None)], PERSON_SCHEMA
    )
    changes = [
        (3, "k", "", None, None),
        (2, "k", "bea", "31", None),
        (1, "new", None, None, "70"),
        (4, "no cells", None, None, None),
    ]
    puts_df = make_dataframe(
        spark, changes, f"seq bigint, {PERSON_SCHEMA}, weight string"
    )
    expected = [
        ("k", "", "31", None),
        ("untouched", None, None, None),
        ("new", None, None, "70"),
    ]
    assert_rows_equal(upsert(base_df, puts_df), expected)
    assert_rows_equal(upsert(upsert(base_df, puts_df), puts_df), expected)


def test_copy_writes_nulls_as_empty_strings_unless_keep_absent(spark):
    source_df = make_dataframe(
        spark, [("k", "ann", None), ("bare", None, None)], PERSON_SCHEMA
    )
    target_df = make_dataframe(spark, [("k", "x", "9")], PERSON_SCHEMA)
    assert_rows_equal(
        apply_puts(target_df, build_copy_puts(source_df, ["name", "age"])),
        [("k", "ann", ""), ("bare", "", "")],
    )
    assert_rows_equal(
        apply_puts(
            target_df, build_copy_puts(source_df, ["name", "age"], keep_absent=True)
        ),
        [("k", "ann", "9")],
    )


def test_parse_lines_keeps_max_valid_line_per_key(lines):
    expected = [
        ("1001", "bea", "31", "171"),
        ("1003", "di", "50", "160"),
        ("1004", "", "", "180"),
    ]
    assert_rows_equal(parse_lines(lines, PERSON_LINES), expected)


def test_field_count_ignores_trailing_empty_fields(lines):
    assert_rows_equal(
        filter_arity(lines, LineFormat.of(["name", "age"])), [("1002,cy,40,",)]
    )


def test_dropped_lines_include_rejection_reason(lines):
    assert_rows_equal(
        find_dropped_lines(lines, PERSON_LINES),
        [
            ("1002,cy,40,", 3, "too_few", 1),
            ('1005,"e,f",20,150', 5, "too_many", 1),
            (",gil,20,150", 4, "empty_key", 1),
            (",,,", 0, "too_few", 1),
            ("", 0, "too_few", 2),
        ],
    )


@pytest.mark.parametrize("separator", ["|", ".", "\t", "\\", " ", "，"])
def test_parse_lines_supports_custom_separator_and_key_field(spark, separator):
    lines_df = make_dataframe(
        spark, [(separator.join(["ann", "k", "a,b", ""]),)], "value string"
    )
    line_format = LineFormat(
        {"name": 0, "alias": 0, "note": 2},
        field_count=3,
        key_field=1,
        separator=separator,
    )
    assert_rows_equal(parse_lines(lines_df, line_format), [("k", "ann", "ann", "a,b")])


@pytest.mark.parametrize(
    "mistake", [{"separator": "::"}, {"key_field": 2}, {"columns": {"rowkey": 1}}]
)
def test_rejects_invalid_line_format(mistake):
    with pytest.raises(ValueError):
        LineFormat(**{"columns": {"name": 1}, "field_count": 2} | mistake)


def test_exported_cells_are_neither_quoted_nor_trimmed(spark):
    df = make_dataframe(spark, [("k", ' a,"b" ', None), ("l", "", "")], PERSON_SCHEMA)
    assert_rows_equal(format_lines(df, ["name", "age"]), [(' a,"b" ,null',), (",",)])
