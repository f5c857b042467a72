import itertools
import subprocess
import sys
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from linebook.llm.arrays import Texts, hash_words, text_slices
from linebook.llm.components import find_component_roots
from linebook.llm.frames import sample_labelled_documents, store, streaming_cogroup
from linebook.llm.quality_features import text_features
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    min_node_per_component,
    split_words,
)
from tests.support.frames import (
    assert_rows_equal,
    make_dataframe,
    settings,
    collect_tuples,
)


@given(st.lists(st.none() | st.text("ab é\n\t\x00日")), st.integers(0, 2))
def test_word_splitting_and_hashing_are_context_independent(column, offset):
    texts = Texts.of(pa.array(column, pa.string())[offset:])
    words = texts.words()
    expected = [split_words(text) for text in column[offset:]]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = list(itertools.chain(*expected))
    assert np.array_equal(texts.hashes(words), hash_words(flat_words))
    assert len(set(texts.hashes(words))) == len(set(flat_words))


def test_slices_cover_all_texts_without_splitting_them():
    column = pa.array(["a" * 30, None, "b" * 500, "", "c" * 90, "d" * 90])
    assert [
        text
        for row_slice in text_slices(column, 100)
        for text in column[row_slice].to_pylist()
    ] == column.to_pylist()


def test_connected_components_of_chain_star_and_pairs_with_small_tasks(spark):
    chain_nodes = Random(1).sample(range(-500, 500), 1_000)
    star_edges = [(9_000, leaf) for leaf in range(1_000, 1_500)]
    edges = [
        *itertools.pairwise(chain_nodes),
        *star_edges,
        (2_001, 2_000),
        (7_000, 7_000),
    ]
    expected = min_node_per_component(itertools.chain(*edges), edges)
    roots = find_component_roots(
        make_dataframe(spark, edges, "a bigint, b bigint"), links_per_task=500
    )
    assert_rows_equal(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_streaming_cogroup_groups_by_key_across_batches(spark):
    def count_rows(buffered, batches):
        table = pa.Table.from_batches(batches)
        yield pa.record_batch(
            {
                "key": [table["key"][0]],
                "held": [len(buffered)],
                "streamed": [len(table)],
            }
        )

    buffered, streamed = (
        spark.range(count).selectExpr(f"id % 3 + {min_key} AS key")
        for count, min_key in ((21, 0), (30, 1))
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        result = streaming_cogroup(
            buffered, streamed, "key", count_rows, "key long, held long, streamed long"
        )
        assert_rows_equal(result, [(1, 7, 10), (2, 7, 10), (3, 0, 10)])


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(400)])
    labels = make_dataframe(
        spark,
        [(doc_id, doc_id % 4 or None) for doc_id in range(400)] * 2 + [(None, 1)],
        LABELS_SCHEMA,
    )
    sample = collect_tuples(sample_labelled_documents(docs, labels, 30))
    assert 15 < len(sample) <= 30 and all(label == 1 for *_, label in sample)
    assert_rows_equal(
        sample_labelled_documents(docs.repartition(5), labels.repartition(3), 30),
        sample,
    )


def test_store_writes_to_checkpoint_dir_and_preserves_session_config(spark):
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in store(spark.range(3), "step").inputFiles()
    )
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    program = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']))"
    program += "; assert 'linebook' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", program],
        input=cloudpickle.dumps(text_features),
        cwd=tmp_path,
        check=True,
    )
