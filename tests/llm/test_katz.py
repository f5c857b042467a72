import json
import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from linebook.llm import queries
from linebook.llm.katz import KatzModel, fit_katz_model, good_turing_losses
from linebook.llm.katz_scoring import score_texts
from linebook.llm.ngrams import (
    argsort_hashes,
    assign_buckets,
    ngrams_by_order,
    packed,
    tokenize,
    unpack_columns,
)
from tests.llm.corpus import (
    documents,
    lower_ascii,
    edge_case_rows,
    with_clashing_columns,
    split_words,
)
from tests.support.frames import assert_rows_equal, read_dataset_rows, make_dataframe

START, END = " start", " end"


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for offset in range(order):
                    self.followers[context[offset:]][word] += 1
        self.words, self.total = self.followers[()], self.followers[()].total()
        count_of_counts = np.zeros((order, 8), int)
        for context, word_counts in self.followers.items():
            for count in word_counts.values():
                count_of_counts[len(context), min(count, 7)] += 1
        self.losses = [good_turing_losses(row).tolist() for row in count_of_counts]
        self.shares, self.alpha = cache(self.shares), cache(self.alpha)

    def events(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_words(lower_ascii(text)) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def shares(self, context: tuple) -> dict[str, float]:
        word_counts = self.followers.get(context, Counter())
        total = word_counts.total()
        discounts = self.losses[len(context)]
        return {
            word: (count - discounts[min(count, 6)]) / total
            for word, count in word_counts.items()
        }

    def alpha(self, context: tuple) -> float:
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.shares(context))
            if context
            else 0
        )
        return (1 - math.fsum(self.shares(context).values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: str) -> float:
        if word in self.shares(context):
            return self.shares(context)[word]
        return self.alpha(context) * (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.words) + 1)
        )

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        events = self.events(text)
        smoothed_total = self.total + 0.5 * (len(self.words) + 1)
        log_prob = sum(math.log10(self.probability(*event)) for event in events)
        unigram_log_prob = sum(
            math.log10((self.words[word] + 0.5) / smoothed_total) for _, word in events
        )
        return (
            doc_id,
            len(events),
            sum(word in self.words for _, word in events),
            log_prob,
            unigram_log_prob,
        )


def zipf_texts(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = zipf_texts(1, 300)
    rows = list(enumerate(train_texts[:30] + zipf_texts(2, 120)))
    model = fit_katz_model(
        documents(spark, enumerate(train_texts)), order, block_bytes=4_000
    )
    reference = ReferenceKatz(train_texts, order)
    scores = score_texts(
        documents(spark, rows), model, block_bytes=500, passes=2 if order == 2 else 1
    )
    assert_rows_equal(scores, [reference.row(*row) for row in rows])


def test_argsort_hashes_sorts_keys_differing_only_in_low_bits():
    rng = np.random.default_rng(0)
    keys = rng.choice(rng.integers(-(2**63), 2**63, 20), 1_000) ^ rng.integers(
        0, 50, 1_000
    )
    assert np.array_equal(keys[argsort_hashes(keys)], np.sort(keys))


def test_save_and_load_preserves_scores(spark, tmp_path):
    train_texts = zipf_texts(1, 50)
    rows = list(enumerate(zipf_texts(2, 20)))
    fit_katz_model(documents(spark, enumerate(train_texts))).save(f"{tmp_path}/model")
    scores = score_texts(
        documents(spark, rows), KatzModel.load(spark, f"{tmp_path}/model")
    )
    assert_rows_equal(scores, [ReferenceKatz(train_texts, 2).row(*row) for row in rows])


def test_loads_legacy_model_with_array_columns(spark, tmp_path):
    reference, (unigrams, bigrams) = ReferenceKatz(["a b"], 2), ngrams_by_order(
        *tokenize(pa.array(["a b"])), 2
    )
    legacy_schema = "prefix array<long>, suffix array<long>, count array<long>, suffix_count array<long>"
    for order, ngrams in enumerate((unigrams, bigrams), 1):
        row = (
            ngrams.prefixes.tolist(),
            ngrams.suffixes.tolist(),
            [1] * 3,
            [order - 1] * 3,
        )
        make_dataframe(spark, [row], legacy_schema).write.parquet(
            f"{tmp_path}/ngrams/order={order}"
        )
    backoff_weights = zip(
        bigrams.prefixes.tolist(),
        (math.log10(reference.alpha((word,))) for word in (START, "a", "b")),
    )
    make_dataframe(spark, backoff_weights, "prefix long, backoff double").write.parquet(
        f"{tmp_path}/backoffs/order=1"
    )
    metadata = {
        "texts": 1,
        "tokens": 3,
        "vocabulary": 3,
        "losses": reference.losses,
        "unseen_mass": reference.alpha(()),
    }
    (tmp_path / "model.json").write_text(json.dumps({"buckets": 2} | metadata))

    rows = [(1, "a b"), (2, "b a new")]
    scores = score_texts(documents(spark, rows), KatzModel.load(spark, str(tmp_path)))
    assert_rows_equal(scores, [reference.row(*row) for row in rows])


def test_packed_entries_use_about_nine_bytes_and_preserve_counts():
    keys = np.sort(np.random.default_rng(0).integers(-(2**63), 2**63, 5_000))
    counts = np.ones(5_000, np.int64)
    counts[::1_000] = [0, 254, 255, 256, 2**40]
    batch = pa.record_batch(packed(assign_buckets(keys, 7), key=keys, count=counts))
    assert batch["key"].type == pa.binary() and batch.nbytes < 9.2 * len(keys)
    chunked_table = pa.Table.from_batches([batch[:3], batch[3:]])
    assert np.array_equal(unpack_columns(chunked_table, "key", "count"), [keys, counts])


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceKatz(zipf_texts(1, 300) + ["always together"] * 9, order=3)
    for context in [
        (START, START),
        (START, "always"),
        ("w1", "w1"),
        ("w2", "w3"),
        ("new", "w1"),
        ("new", "new"),
    ]:
        oov_mass = (len(reference.words) + 1) * reference.probability(context, "new")
        assert oov_mass + sum(
            reference.probability(context, word) for word in reference.words
        ) == pytest.approx(1, abs=1e-12)


def test_discounts_reserve_good_turing_unseen_mass():
    count_of_counts = np.array([0, 1000, 300, 150, 90, 60, 42, 500])
    discounts = good_turing_losses(count_of_counts)
    assert count_of_counts[1:6] @ discounts[1:6] == pytest.approx(count_of_counts[1])
    assert 1 - discounts[1] == pytest.approx((2 * 300 / 1000 - 0.252) / (1 - 0.252))
    assert good_turing_losses(np.zeros(8, int))[1:6].tolist() == [0.5] * 5


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    reference = ReferenceKatz([row[1] for row in edge_case_rows()], 2)
    scores = sorted(
        score_texts(docs, fit_katz_model(docs)).collect(),
        key=lambda row: (row[3], row[0] or 0),
    )
    expected = sorted(
        (reference.row(*row) for row in edge_case_rows()),
        key=lambda row: (row[3], row[0] or 0),
    )
    assert [tuple(row) for row in scores] == [pytest.approx(row) for row in expected]

    untrained = fit_katz_model(documents(spark, []))
    assert_rows_equal(
        score_texts(documents(spark, [(1, "a b")]), untrained), [(1, 3, 0, 0.0, 0.0)]
    )
    assert_rows_equal(score_texts(documents(spark, []), untrained), [])


def test_query_fits_on_training_split_only(spark, samples):
    data_dir = str(samples / "sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_dataset_rows(data_dir, "documents")
    }
    rows = [
        (doc_id, text, zlib.crc32(b"%d" % doc_id) % 5 == 1)
        for doc_id, text in texts.items()
    ]
    reference = ReferenceKatz(
        [text for _, text, held_out in rows if not held_out], order=2
    )
    scored = [
        (reference.row(doc_id, text), held_out) for doc_id, text, held_out in rows
    ]
    expected = [
        (row[0], held_out, *row[1:3], reference.total, row[4], row[3])
        for row, held_out in scored
    ]
    assert_rows_equal(queries.language_model_scores(spark, data_dir), expected)
