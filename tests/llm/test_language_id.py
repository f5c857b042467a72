"""Tests for language identification, using synthetic languages."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from linebook.llm import queries
from linebook.llm.language_id import (
    WINDOW_BYTES,
    ByteNetwork,
    split_into_windows,
    fit_language_network,
    identify_languages,
)
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support.frames import assert_rows_equal, read_dataset_rows, make_dataframe

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "forward": "ka lo mi tu".split(),
    "shifted": "ko li mu ta".split(),
    "cyrillic": "да не мы ту".split(),
}


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (seed, generate_prose(seed, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(60)
    ]
    rows += [(doc_id, text, None) for doc_id, text in edge_case_rows()] + [
        (1, None, "silent"),
        (None, "123", "silent"),
    ]
    return fit_language_network(
        with_clashing_columns(make_dataframe(spark, rows, LABELLED_SCHEMA)),
        max_windows=500,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained = ByteNetwork.untrained(["a", "b", "c"], rng)
    network = ByteNetwork(
        untrained.languages,
        *(parameter.astype(float) for parameter in untrained.parameters),
    )
    windows = rng.integers(97, 123, (5, 20)).astype(np.uint8)
    targets = np.array([0, 1, 2, 0, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), targets]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, targets)
    ):
        step = 1e-7 * rng.standard_normal(parameter.shape) * (gradient != 0)
        baseline_loss = compute_loss()
        parameter += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        parameter -= step


def test_windows_cover_each_text_without_crossing_boundaries():
    texts = ["a" * (WINDOW_BYTES - 1), generate_prose(1, 300), "b" * WINDOW_BYTES]
    windows, offsets = split_into_windows(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            windows[start:end, :WINDOW_BYTES].tobytes().rstrip(b"\0")
            == f"{text}\n".encode()
        )


def test_classifies_unseen_documents_using_full_text(spark, network):
    cases = [
        (generate_prose(seed, 15, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 110)
    ]
    cases += [
        (generate_prose(1, 30, SYLLABLES["cyrillic"]).upper(), "cyrillic"),
        ("12 + 3 = 15 😀 —", "und"),
    ]
    cases += [
        (
            f"{generate_prose(1, 20_000, SYLLABLES['forward'])} {generate_prose(2, 30_000, SYLLABLES['shifted'])}",
            "shifted",
        )
    ]
    predictions = identify_languages(
        documents(spark, enumerate(text for text, _ in cases)), network
    )
    assert_rows_equal(predictions.select("text", "lang_pred"), cases)


def test_handles_edge_case_rows_and_empty_input(spark, network):
    assert network.languages == sorted(SYLLABLES)
    predictions = identify_languages(
        with_clashing_columns(documents(spark, edge_case_rows())), network
    )
    assert_preserves_columns(predictions, "score")
    for row in predictions.collect():
        assert (row.lang_pred == "und") == (row.score == 0) == (
            not (row.text or "").strip()
        ) and row.score <= 1
    untrained = fit_language_network(make_dataframe(spark, [], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "text")]), untrained),
        [(1, "text", "und", 0.0)],
    )
    assert_rows_equal(identify_languages(documents(spark, []), network), [])


def test_tie_resolves_to_first_language(network):
    uniform_network = replace(
        network, output=0 * network.output, output_bias=0 * network.output_bias
    )
    (prediction,) = uniform_network.predict(pa.array(["text"])).to_pylist()
    assert prediction == {"language": "cyrillic", "probability": pytest.approx(1 / 3)}


def test_query_is_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    languages = {
        row["doc_id"]: row["lang"] for row in read_dataset_rows(data_dir, "documents")
    }
    rows = queries.language_predictions(spark, data_dir).collect()
    assert len(rows) == len(languages)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
