from collections import Counter
from random import Random

import duckdb
import pytest

from linebook.llm import queries
from linebook.llm.substrings import remove_repeated_passages
from linebook.plans.expected import expected_sql
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
    split_words,
)
from tests.support.frames import assert_rows_equal, write_parquet_file


def assert_matches_brute_force(rows: list, window: int) -> None:
    tokenized_texts = [split_words(row.text) for row in rows]
    ngram_counts = Counter(
        tuple(words[start : start + window])
        for words in tokenized_texts
        for start in range(len(words) - window + 1)
    )
    for row, words in zip(rows, tokenized_texts):
        starts = [
            start
            for start in range(len(words) - window + 1)
            if ngram_counts[tuple(words[start : start + window])] > 1
        ]
        removed = {index for start in starts for index in range(start, start + window)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [
            index for span in row.removed_spans for index in range(*span)
        ] == sorted(removed)
        assert split_words(row.kept_text) == [
            word for index, word in enumerate(words) if index not in removed
        ]
        assert removed or row.kept_text == row.text


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 60), (6, 4), (17, 2)])
def test_removes_overlapping_repeats_in_small_vocabulary_texts(
    spark, tiny_tasks, window, vocabulary
):
    rng = Random(window)
    texts = [
        "".join(
            f"w{rng.randrange(vocabulary)}{rng.choice([' ', '  ', chr(10)])}"
            for _ in range(rng.randrange(70))
        )
        for _ in range(80)
    ]
    rows = remove_repeated_passages(
        documents(spark, enumerate(texts)), window, shard_bytes=1_000
    ).collect()
    assert len(rows) == len(texts) and 0 < sum(row.n_removed for row in rows) < sum(
        row.n_words for row in rows
    )
    assert_matches_brute_force(rows, window)


def test_handles_boundary_length_intra_document_and_frequent_repeats(spark):
    common_passage = generate_prose(1, 50)
    long_passage = generate_prose(2, 2_500)
    texts = [
        f"{generate_prose(seed, 20)} {common_passage if seed % 3 == 0 else ''} {generate_prose(-seed - 500, 9)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"{marker} {generate_prose(size, size)} {marker}"
        for size in (34, 35)
        for marker in "AB"
    ]
    texts += [
        f"{generate_prose(3, 40)} between {generate_prose(3, 40)}",
        "a " * 35,
        "b " * 36,
        common_passage.upper(),
        f"x {long_passage}",
        f"{long_passage} y",
    ]
    texts += [f"{marker} {'z' * 400_000} {generate_prose(4, 34)}" for marker in "CD"]
    rows = remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    assert_matches_brute_force(rows, 35)


def test_preserves_whitespace_around_removed_spans(spark):
    docs = documents(spark, [(1, " one\n\nx y\tz  two\n"), (2, "three x y z\n")])
    result = remove_repeated_passages(docs, window=3).select("doc_id", "kept_text")
    assert_rows_equal(result, [(1, " one\n\ntwo\n"), (2, "three ")])


def test_handles_edge_case_rows_and_empty_input(spark):
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, edge_case_rows()))
    )
    assert_preserves_columns(result, "n_words")
    assert_matches_brute_force(result.collect(), 35)
    assert_rows_equal(remove_repeated_passages(documents(spark, [])), [])


@pytest.mark.parametrize("table", ["sample", "odd"])
def test_query_matches_reference_sql(spark, samples, tmp_path, table):
    edge_case_texts = [
        None,
        "",
        f" \v{generate_prose(1, 40)}\f a b \r\n c\x1f ",
        f"d\t\te {generate_prose(1, 40)}  f\n",
    ]
    write_parquet_file(
        tmp_path / "documents.parquet", enumerate(edge_case_texts), DOCS_SCHEMA
    )
    data_dir = samples / "sf0.01" if table == "sample" else tmp_path
    connection = duckdb.connect()
    connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
        "documents"
    )
    expected = connection.execute(expected_sql(queries.passage_removals)).fetchall()
    assert_rows_equal(queries.passage_removals(spark, str(data_dir)), expected)
