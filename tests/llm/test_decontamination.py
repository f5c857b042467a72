"""Tests for benchmark decontamination. The questions and the people in them are fictional."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linebook.llm import decontamination, queries
from linebook.llm.canonical import NAME, NUMBER, UNIT, WORD, Tokens
from linebook.llm.decontamination import drop_contaminated, find_benchmark_overlaps
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support.frames import assert_rows_equal, read_dataset_rows, make_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "{} walks {} {} to the market and {} walks {} {} to the same place. How much farther does {} walk than {}?"
ORIGINAL = QUESTION.format("Alice", 12, "miles", "Bob", 5, "miles", "Alice", "Bob")
SHORT = "Name the longest river on earth."
NUMBERS = "2 3 5 7 11 13 17 19 23 29 31 37 41 43 47"
BENCHMARK = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, SHORT),
    (3, NUMBERS),
    (4, None),
    (5, ""),
    (6, "the market"),
]

# Each text with its expected (item ID, matched tokens, changed slots), or None if it is uncontaminated.
CASES = [
    (ORIGINAL, (1, 24, 0)),
    (ORIGINAL.upper(), (1, 24, 0)),
    ("“" + ORIGINAL.lower().replace(" ", " ") + "”", (1, 24, 0)),
    (
        QUESTION.format(
            "Émile", "1,250.5", "km", "Dana", "seven", "km", "Émile", "Dana"
        ),
        (1, 24, 8),
    ),
    (
        QUESTION.format(
            "Ann Jo Lee",
            "twenty-five",
            "km",
            "Jean-Luc",
            "3/4",
            "km",
            "Ann Jo Lee",
            "Jean-Luc",
        ),
        (1, 24, 8),
    ),
    (
        QUESTION.format(
            "Ann Lee", "2 million", "km", "Lee Ann", 9, "km", "Ann Lee", "Lee Ann"
        ),
        (1, 24, 8),
    ),
    (QUESTION.format("Ann Lee", 3, "km", "Dana", 9, "km", "Ann Roe", "Dana"), None),
    (ORIGINAL.replace(" ", " ✅", 20), (1, 24, 0)),
    (" ".join(ORIGINAL.split()[:13]), (1, 13, 0)),
    (" ".join(ORIGINAL.split()[:12]), None),
    (QUESTION.format("Carl", 3, "km", "Dana", 9, "km", "Erin", "Fred"), None),
    (QUESTION.format("Carl", 3, "km", "Carl", 9, "km", "Carl", "Carl"), None),
    (QUESTION.format("Carl", 3, "km", "Dana", 9, "hours", "Carl", "Dana"), None),
    (
        QUESTION.format("Alice", 12, "miles", "Bob", 5, "miles", "Alice", "Fred"),
        (1, 23, 0),
    ),
    (ORIGINAL.replace("5 miles", "5 long miles"), (1, 23, 0)),
    (SHORT, (2, 6, 0)),
    (NUMBERS, (3, 15, 0)),
    (" ".join(map(str, range(40))), None),
]


def test_classifies_tokens_by_kind():
    kinds = Tokens.of(
        pa.array(["How far is Zoë's 3.5km, ten", "miles per day IN Ávila?"])
    ).kinds.tolist()
    assert kinds == [
        WORD,
        WORD,
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        NUMBER,
        WORD,
        WORD,
        WORD,
        WORD,
        NAME,
    ]


def test_merges_multi_token_names_and_numbers_but_not_lists():
    tokens = Tokens.of(
        pa.array(["Ann Lee, Bob. Al has 2 dozen at 9:30 or 1 2 Max", "Roe"])
    ).with_whole_slots()
    expected = [
        b"ann lee",
        b"bob",
        b"al",
        b"has",
        b"2 dozen",
        b"at",
        b"9:30",
        b"or",
        b"1",
        b"2",
        b"max",
        b"roe",
    ]
    assert (
        tokens.texts.cut(tokens.spans.starts, tokens.spans.ends).to_pylist() == expected
    )
    assert tokens.spans.counts.tolist() == [11, 1]


@given(st.lists(st.text() | st.text("İȺKẞǅ.1a €—ⒶↃ😀") | st.text("Aa -1/"), max_size=3))
def test_template_is_independent_of_batching(texts):
    def build_templates(batch: list[str]) -> list[list[tuple]]:
        tokens = Tokens.of(pa.array(batch, pa.string()))
        return [
            list(zip(variant.template(), variant.values))
            for variant in (tokens, tokens.with_whole_slots())
        ]

    unbatched = [build_templates([text]) for text in texts]
    assert build_templates(texts) == [
        [token for templates in unbatched for token in templates[variant]]
        for variant in range(2)
    ]


def test_flags_quotes_and_consistent_rewrites_but_not_near_misses(spark, tiny_tasks):
    rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, 30)} {text} {generate_prose(doc_id + 50, 30)}",
        )
        for doc_id, (text, _) in enumerate(CASES)
    ]
    result = sorted(
        find_benchmark_overlaps(
            documents(spark, rows), make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA)
        ).collect()
    )
    overlaps = [
        [
            (item.item_id, item.matched_tokens, item.changed_slots)
            for item in row.overlaps
        ]
        for row in result
    ]
    assert overlaps == [[overlap] if overlap else [] for _, overlap in CASES]
    assert [row.contaminated for row in result] == [
        bool(overlap) for _, overlap in CASES
    ]


def test_reports_item_with_multi_token_names_once_whether_quoted_or_rewritten(spark):
    item = QUESTION.format(
        "Ann Jo Lee", "twenty five", "km", "Bo Roe", 5, "km", "Ann Jo Lee", "Bo Roe"
    )
    docs = documents(spark, enumerate([item, item.upper(), ORIGINAL]))
    result = find_benchmark_overlaps(
        docs, make_dataframe(spark, [(1, item)], ITEMS_SCHEMA)
    ).selectExpr("doc_id", "inline(overlaps)")
    assert_rows_equal(result, [(0, 1, 31, 31, 0), (1, 1, 31, 31, 0), (2, 1, 24, 24, 7)])


def test_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    prefix = "which of the following statements is true of the text below"
    candidate_counts = []
    items = [
        (item_id, f"{prefix} {generate_prose(item_id, 9)}") for item_id in range(200)
    ]
    rows = [
        (doc_id, f"{prefix} said nobody {generate_prose(doc_id + 500, 30)}")
        for doc_id in range(200)
    ]
    rows += [(-1, items[7][1]), (-2, " ".join(items[8][1].split()[:13]))]

    def record_candidate_count(matches, original=decontamination._consistent_matches):
        candidate_counts.append(matches.count())
        return original(matches)

    monkeypatch.setattr(decontamination, "_consistent_matches", record_candidate_count)
    result = find_benchmark_overlaps(
        documents(spark, rows), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result.selectExpr("doc_id", "inline(overlaps)"),
        [(-1, 7, 20, 20, 0), (-2, 8, 20, 13, 0)],
    )
    assert candidate_counts[0] < len(rows)


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [
        (106, ORIGINAL),
        (None, f"{generate_prose(1, 50_000)} {SHORT}"),
        (7, SHORT),
        (7, SHORT),
    ]
    docs = with_clashing_columns(documents(spark, edge_case_rows() + contaminated_rows))
    clean_docs = drop_contaminated(docs, make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA))
    assert clean_docs.columns == docs.columns
    assert_rows_equal(clean_docs.select("doc_id", "text"), edge_case_rows())


def test_empty_tables_and_clashing_columns(spark):
    result = find_benchmark_overlaps(
        with_clashing_columns(documents(spark, edge_case_rows())),
        make_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert_preserves_columns(result, "overlaps")
    assert_rows_equal(
        result.select("contaminated", "overlaps").distinct(), [(False, [])]
    )
    assert_rows_equal(
        find_benchmark_overlaps(
            documents(spark, []), make_dataframe(spark, BENCHMARK, ITEMS_SCHEMA)
        ),
        [],
    )
    with pytest.raises(ValueError, match="window"):
        find_benchmark_overlaps(
            documents(spark, []), make_dataframe(spark, [], ITEMS_SCHEMA), window=2
        )


def test_query_flags_sample_documents_containing_benchmark_items(spark, samples):
    def normalize(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    data_dir = str(samples / "sf0.01")
    items = [normalize(row["text"]) for row in read_dataset_rows(data_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_dataset_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.benchmark_overlaps(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
