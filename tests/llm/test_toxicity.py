"""Tests for toxicity scoring and deobfuscation. The insults and their obfuscated forms are synthetic test data."""

import itertools
import re
import tracemalloc
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linebook.llm import queries
from linebook.llm.arrays import Texts
from linebook.llm.deobfuscation import _char_ngrams, fit_character_model, build_lattice
from linebook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    assert_preserves_columns,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support.frames import (
    assert_rows_equal,
    read_dataset_rows,
    make_dataframe,
    write_parquet_file,
    collect_tuples,
)

INSULTS = ["idiot", "stupid", "loser", "fool", "worthless"]


def make_text(seed: int, insults: list[str]) -> str:
    words = [*generate_prose(seed, 60).split(), "really", "crétin", "дурак", *insults]
    return " ".join(Random(seed).sample(words, len(words)))


ROWS = [
    (seed, make_text(seed, Random(seed).choices(INSULTS, k=0 if seed % 4 else 2)))
    for seed in range(600)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = make_dataframe(
        spark, [(seed, int(seed % 4 == 0)) for seed, _ in ROWS], LABELS_SCHEMA
    )
    return fit_toxicity_model(documents(spark, ROWS), labels)


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("you 1d10t!", "you idiot!"),
        ("1oser and w0rthle$$", "loser and worthless"),
        ("so s t u p i d, really", "so stupid, really"),
        ("l.0.s.3.r", "loser"),
        ("s t u p i d f o o l", "stupid fool"),
        ("stuuuupiiid fooooool", "stupid fool"),
        ("an iddiot", "an idiot"),
        ("STUP!D", "STUPID"),
        ("c r é t i n", "crétin"),
        ("crééééétin or cré71n", "crétin or crétin"),
        ("д у р а к, дурааааак", "дурак, дурак"),
        ("i - d - i - o - t", "idiot"),
        ("s t u p i d  f o o l", "stupid  fool"),
        ("l\u200bo\u200bs\u200be\u200br and f👏o👏o👏l", "loser and fool"),
        ("i*d*i*o*t, st*pid", "idiot, stupid"),
        ("“1d10t”", "“idiot”"),
        ("\u0456d\u0456\u043et and l\u03bfs\u0435r", "idiot and loser"),
        ("STU\u03a1ID w0rthl\u0435ss", "STUPID worthless"),
        ("f \u043e \u043e l", "fool"),
        ("д" + "ypa" + "к", "дурак"),
        ("сор, око и κακο", "сор, око и κακο"),
        ("2017年3月 — «café» ☕", "2017年3月 — «café» ☕"),
        (
            "In 2017, 3 of 4 paid $5!!! Café fool***",
            "In 2017, 3 of 4 paid $5!!! Café fool***",
        ),
    ],
)
def test_restores_obfuscated_words_and_preserves_other_text(model, disguised, plain):
    assert model.characters.restore(
        pa.array(["x", disguised, None, "l0ser"])
    ).to_pylist() == ["x", plain, "", "loser"]


@given(st.text("loé1s3!. ", min_size=1, max_size=6))
def test_viterbi_finds_minimum_cost_path(model, segment):
    def compute_path_cost(path: tuple) -> float:
        candidate = Texts.of(
            pa.array([b"".join(re.sub(rb"[. ]+", b" ", text) for text, _ in path)])
        )
        return sum(cost for _, cost in path) + float(
            model.characters.costs[_char_ngrams(candidate, slice(None))].sum()
        )

    paths = list(itertools.product(*build_lattice(segment.encode())))
    decoded = model.characters.decode(segment.encode())
    decoded_cost = min(
        compute_path_cost(path)
        for path in paths
        if b"".join(text for text, _ in path) == decoded
    )
    assert decoded_cost == pytest.approx(min(map(compute_path_cost, paths)), abs=1e-3)


@given(st.lists(st.text("aab1!$ .\néé—😡日дα"), max_size=4))
def test_deobfuscation_is_independent_of_batching(model, texts):
    unbatched = [
        model.characters.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert (
        model.characters.restore(pa.array(texts, pa.string())).to_pylist() == unbatched
    )


def test_deobfuscates_very_long_word_in_bounded_memory(model):
    tracemalloc.start()
    try:
        (restored,) = model.characters.restore(
            pa.array(["é" + "1d10té" * 20_000 + " l0ser"])
        ).to_pylist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        restored.count("idioté") > 19_900
        and restored.endswith(" loser")
        and peak_bytes < 10_000_000
    )


def test_character_probabilities_sum_to_one_even_without_training_data(spark, model):
    for char_model in (model.characters, fit_character_model(documents(spark, []))):
        assert np.allclose(
            np.exp(-char_model.costs.reshape(-1, 32)).sum(axis=1), 1, atol=1e-4
        )


def test_obfuscated_insults_score_the_same_as_plain_insults(spark, model):
    insults = [[], ["idiot", "stupid"], ["1d10t", "5tup1d"], ["i d i o t", "stuuupid"]]
    texts = [f"{generate_prose(1_000, 60)} {' and '.join(words)}" for words in insults]
    texts.append(f"{generate_prose(1_001, 50_000)} idiot loser fool")
    clean_score, plain_score, *other_scores = (
        row.score
        for row in score_toxicity(documents(spark, enumerate(texts)), model).collect()
    )
    assert (
        clean_score < 0.1
        and plain_score > 0.9
        and other_scores[:2] == [pytest.approx(plain_score)] * 2
        and other_scores[2] > 0.5
    )


def test_non_ascii_punctuation_and_emoji_do_not_affect_score(model):
    variants = [
        "idiot stupid",
        "“idiot” «stupid»",
        "¡idiot—stupid…",
        "😡idiot\u00a0stupid❗\ufe0f",
    ]
    plain_score, *other_scores = model.score(
        pa.array([f"{generate_prose(1_000, 60)} {variant}" for variant in variants])
    ).to_pylist()
    assert plain_score > 0.9 and other_scores == [pytest.approx(plain_score)] * 3


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    labels = make_dataframe(
        spark,
        [(100, 0), (101, 0), (103, 0), (105, 1), (105, 0), (106, None), (None, 1)],
        LABELS_SCHEMA,
    )
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    assert_preserves_columns(scored, "score")
    assert all(0 < row.score < 0.5 for row in scored.collect())

    untrained = fit_toxicity_model(
        documents(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_toxicity(documents(spark, [(1, None)]), untrained), [(1, None, "", 0.5)]
    )
    assert_rows_equal(score_toxicity(documents(spark, []), untrained), [])


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(data_dir, flip: bool) -> list[tuple]:
        write_parquet_file(data_dir / "documents.parquet", ROWS[:200], DOCS_SCHEMA)
        labels = [
            (seed, int((seed % 4 == 0) != (flip and zlib.crc32(b"%d" % seed) % 5 == 0)))
            for seed in range(200)
        ]
        write_parquet_file(
            data_dir / "labels.parquet", labels, "doc_id bigint, toxic int"
        )
        return sorted(collect_tuples(queries.toxicity_scores(spark, str(data_dir))))

    assert compute_scores(tmp_path / "true", flip=False) == compute_scores(
        tmp_path / "flipped", flip=True
    )


def test_query_is_accurate_on_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_dataset_rows(data_dir, "labels")
    }
    rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in rows if labels[row.doc_id]]) > 0.85
    assert np.mean([row.predicted for row in rows if not labels[row.doc_id]]) < 0.01
