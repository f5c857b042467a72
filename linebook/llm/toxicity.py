"""Toxicity scoring that is robust to leetspeak, homoglyphs, spacing and repetition.

Each text is first restored by `linebook.llm.deobfuscation`, then scored by logistic regression over toxic terms
(*cues*): words and word prefixes that are far more common in toxic training texts than in clean ones. Each term has a
presence and a density feature, so an insult is not diluted in a long text and an incidental match has little weight.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.llm.arrays import (
    LETTERS,
    Texts,
    combine,
    find_run_boundaries,
    to_list_array,
    lookup_sorted,
    sigmoid,
    to_struct_array,
)
from linebook.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    restored_text,
)
from linebook.llm.frames import (
    Batches,
    collect_examples,
    slice_batches_by_text_size,
    sample_labelled_documents,
    store,
    task_count,
    make_text_udf,
    valid_text,
)
from linebook.llm.parameters import load_parameters, save_parameters

MAX_TRAINING_ROWS = 20_000
MAX_TOXIC_TERMS = 50_000

# Collect at most this many terms per training example, the most significant first. Scoring uses all of them.
TOXIC_TERMS_PER_EXAMPLE = 128

_PREFIX_BYTES = (4, 5, 6, 7)
_MIN_SIGNIFICANCE = 12.0
_MIN_LIFT = 4.0
_FILTER_SIZE = 1 << 20

# Densities are per hundred words. This smoothing term is added to each word count so short texts do not dominate.
_EXTRA_WORDS = 50

_L2_PENALTY = 0.3
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class Cues:
    """The toxic term vocabulary: sorted `hashes`, their significance `ranks`, and a prefilter on their low bits."""

    hashes: np.ndarray
    ranks: np.ndarray
    may_be_cue: np.ndarray

    @classmethod
    def ranked(cls, hashes: np.ndarray) -> "Cues":
        ranks = np.argsort(hashes)
        return cls(
            hashes[ranks],
            ranks,
            np.bincount(hashes % _FILTER_SIZE, minlength=_FILTER_SIZE) > 0,
        )

    def find(self, restored: pa.Array) -> pa.ListArray:
        """Return the `rank` and `density` of the toxic terms in each text, most significant first."""
        hashes, text_idx, word_counts = _extract_terms(restored)
        candidates = np.flatnonzero(self.may_be_cue[hashes & (_FILTER_SIZE - 1)])
        ranks = lookup_sorted(hashes[candidates], self.hashes, self.ranks, missing=-1)
        pairs, counts = np.unique(
            (text_idx[candidates] << 32 | ranks)[ranks >= 0], return_counts=True
        )
        text_idx, ranks = np.divmod(pairs, 1 << 32)
        densities = np.sqrt(100 * counts / (word_counts[text_idx] + _EXTRA_WORDS))
        return to_list_array(
            np.searchsorted(text_idx, np.arange(len(restored) + 1)),
            to_struct_array(rank=ranks, density=densities),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. `weights` holds the intercept, then each term's presence and density weights, by rank."""

    characters: CharacterModel
    cues: Cues
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = _design_matrix(
            self.cues.find(self.characters.restore(texts))
        )
        return pa.array(
            sigmoid(np.bincount(rows, self.weights[columns] * values, len(texts))),
            pa.float64(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        ranked_hashes = self.cues.hashes[np.argsort(self.cues.ranks)]
        save_parameters(
            spark,
            path,
            {
                "characters": self.characters.costs,
                "cues": ranked_hashes,
                "weights": self.weights,
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        params = load_parameters(spark, path)
        return cls(
            CharacterModel(params["characters"]),
            Cues.ranked(params["cues"]),
            params["weights"],
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on at most `max_rows` labelled ones.

    `labels` has a `doc_id` and a `label` (1 for toxic). Null labels are ignored, and examples are deduplicated by
    text and label. With no training examples, every text scores 0.5.
    """
    char_model = fit_character_model(docs)
    sample = (
        sample_labelled_documents(docs, labels, max_rows)
        .select("label", "text")
        .distinct()
        .repartition(task_count(docs))
    )
    restored = restored_text(valid_text(), char_model).alias("text")
    sample = store(
        sample.select("label", F.xxhash64("text").alias("text_hash"), restored),
        "restored-examples",
    )
    vocabulary = _select_toxic_terms(sample)
    matches = make_text_udf(
        vocabulary.find, "array<struct<rank: long, density: double>>"
    )("text")
    top_matches = F.slice(matches, 1, TOXIC_TERMS_PER_EXAMPLE).alias("cues")
    examples = collect_examples(
        sample.select("text_hash", "label", top_matches), max_rows
    )
    weights = _fit_weights(
        examples["cues"].combine_chunks(),
        examples["label"].to_numpy(),
        len(vocabulary.hashes),
    )
    return ToxicityModel(char_model, vocabulary, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `restored_text` and `score`, the probability that the text is toxic. Unused columns are not computed.

    Both depend only on the text. A null text is treated as empty, and scores like any text without toxic terms.
    """
    score = make_text_udf(model.score, "double")(valid_text())
    return docs.withColumns(
        {"restored_text": restored_text(valid_text(), model.characters), "score": score}
    )


def _extract_terms(restored: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and text index of every lowercased word and word prefix, and each text's word count."""
    texts = Texts.of(pc.utf8_lower(restored)).without_symbols()
    words = texts.words(LETTERS)
    word_text_idx = words.owners
    lengths = words.ends - words.starts
    leading_bytes = texts.octets()[words.starts]
    hashes = [texts.hashes(words)]
    text_idx = [word_text_idx]
    for size in _PREFIX_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        hashes.append(
            combine(
                leading_bytes[eligible] << np.uint64(64 - 8 * size), np.uint64(size)
            )
        )
        text_idx.append(word_text_idx[eligible])
    return np.concatenate(hashes).view(np.int64), np.concatenate(text_idx), words.counts


def _count_terms(batches: Batches) -> Batches:
    """Emit each term's `toxic` and `clean` document frequency, pre-aggregated over batches of a few megabytes."""
    for batch in slice_batches_by_text_size(batches, size=1 << 21):
        hashes, text_idx, _ = _extract_terms(batch["text"])
        encoded = pa.array(hashes).dictionary_encode()
        pairs = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | text_idx)
        term_idx, text_idx = np.divmod(pairs[find_run_boundaries(pairs)[:-1]], 1 << 32)
        counts = np.bincount(
            2 * term_idx + batch["label"].to_numpy()[text_idx],
            minlength=2 * len(encoded.dictionary),
        )
        yield pa.record_batch(
            {"term": encoded.dictionary, "toxic": counts[1::2], "clean": counts[::2]}
        )


def _select_toxic_terms(sample: DataFrame) -> Cues:
    """Select terms that are several times as frequent in toxic texts as in clean ones, ranked by G-test statistic."""
    n_toxic, n_clean = sample.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not n_toxic or not n_clean:
        return Cues.ranked(np.zeros(0, np.int64))
    counts = sample.select("label", "text").mapInArrow(
        _count_terms, "term long, toxic long, clean long"
    )
    terms = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood(n_pos: Column, n_neg: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (n_pos + n_neg))).otherwise(0.0)
            for count in (n_pos, n_neg)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    significance = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    selected = terms.filter(
        (toxic / n_toxic >= _MIN_LIFT * clean / n_clean)
        & (significance >= _MIN_SIGNIFICANCE)
    )
    return Cues.ranked(
        selected.orderBy(significance.desc(), "term")
        .limit(MAX_TOXIC_TERMS)
        .toArrow()["term"]
        .to_numpy()
    )


def _design_matrix(matches: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse feature matrix in COO format: row indices, column indices and values."""
    ranks, densities = (field.to_numpy() for field in matches.flatten().flatten())
    rows = np.arange(len(matches))
    match_rows = pc.list_parent_indices(matches).to_numpy()
    columns = np.concatenate([np.zeros_like(rows), 1 + 2 * ranks, 2 + 2 * ranks])
    values = np.concatenate([np.ones(len(rows) + len(ranks)), densities])
    return np.concatenate([rows, match_rows, match_rows]), columns, values


def _fit_weights(
    matches: pa.ListArray, labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Fit ridge logistic regression by projected RMSProp. Term weights are non-negative, so no word masks an insult."""
    rows, columns, values = _design_matrix(matches)
    weights = np.zeros(1 + 2 * vocab_size)
    squared_grads = np.full(1 + 2 * vocab_size, 1e-9)
    weights[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(np.bincount(rows, weights[columns] * values, len(labels))) - labels
        )
        gradient = np.bincount(columns, errors[rows] * values, len(weights)).astype(
            float
        )
        gradient[1:] += _L2_PENALTY * weights[1:]
        # Decay the accumulator, or large early gradients would stall updates for frequent terms.
        squared_grads = 0.95 * squared_grads + gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_grads + 1.0)
        weights[1:] = np.maximum(weights[1:], 0)
    return weights
