"""An interpretable quality classifier: a generalised additive model with pairwise interactions.

The log-odds of good quality are a sum of lookup table entries, with one table per feature and per selected feature
pair. The tables are learnt by cyclic gradient boosting of shallow trees (Lou, Caruana, Gehrke and Hooker,
"Accurate intelligible models with pairwise interactions", 2013). Spark computes the features and scores;
only the features of a bounded sample are collected to the driver for training.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linebook.llm.arrays import to_list_array, sigmoid
from linebook.llm.frames import (
    collect_examples,
    sample_labelled_documents,
    make_text_udf,
    text_or_empty,
)
from linebook.llm.parameters import load_parameters, save_parameters
from linebook.llm.quality_features import FEATURES, text_features

MAX_TRAINING_ROWS = 50_000
BINS = 32
PAIRS = 6
CYCLES = 40

_LEARNING_RATE = 0.03

# L2 regularisation added to each leaf's weight, which shrinks leaves with few rows towards 0.
_LEAF_PENALTY = 5.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Bin `edges` for each feature and a log-odds lookup table for each term (one or two feature indices)."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]
    training_rows: int

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with one row per feature."""
        return np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bins[list(term)])]
        return sigmoid(logits)

    def save(self, spark: SparkSession, path: str) -> None:
        edges = {f"edges {feature}": edges for feature, edges in enumerate(self.edges)}
        tables = {
            " ".join(map(str, term)): table for term, table in self.tables.items()
        }
        metadata = {
            "features": len(edges),
            "terms": list(tables),
            "training_rows": self.training_rows,
        }
        save_parameters(
            spark, path, metadata | edges | tables | {"intercept": self.intercept}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        parameters = load_parameters(spark, path)
        edges = [
            parameters[f"edges {feature}"] for feature in range(parameters["features"])
        ]
        tables = {
            tuple(map(int, term.split())): parameters[term]
            for term in parameters["terms"]
        }
        return cls(
            edges,
            float(parameters["intercept"]),
            tables,
            int(parameters["training_rows"]),
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit the model on at most `max_rows` documents that have a `doc_id` and `label` (1 for good quality) in `labels`.

    Null labels are ignored and duplicate rows count once. With no training examples, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * len(FEATURES), text_features(texts).ravel()
        )

    features = make_text_udf(extract_features, "array<float>")(text_or_empty()).alias(
        "features"
    )
    examples = collect_examples(
        sample_labelled_documents(docs, labels, max_rows).select(
            "doc_id", "label", features
        ),
        max_rows,
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability of good quality. It depends only on the text; null text is treated as empty."""
    score_udf = make_text_udf(
        lambda texts: pa.array(model.probabilities(text_features(texts))), "double"
    )
    return docs.withColumn("score", score_udf(text_or_empty()))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    num_pairs: int = PAIRS,
    num_cycles: int = CYCLES,
) -> AdditiveModel:
    """Boost the main effects, then the `num_pairs` pairwise interactions that best explain the residuals."""
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    model = AdditiveModel(
        [_compute_bin_edges(values) for values in features.T],
        intercept,
        {},
        len(labels),
    )
    bins = model.bins(features)
    logits = np.full(len(labels), intercept)

    def fit_tree(term: Term) -> tuple[np.ndarray, np.ndarray, float]:
        """Fit a tree for `term` and return each row's flat table index, the tree as a lookup table, and its gain."""
        shape = (BINS,) * len(term)
        flat_indices = np.ravel_multi_index(tuple(bins[list(term)]), shape)
        predicted = sigmoid(logits)
        residuals, weights = (
            np.bincount(flat_indices, values, BINS ** len(term)).reshape(shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        tree = (
            _fit_single_feature_tree(residuals, weights, depth=2)
            if len(term) == 1
            else _fit_pair_tree(residuals, weights)
        )
        return flat_indices, tree, float((tree * residuals).sum())

    def boost(terms: list[Term]) -> None:
        for term in terms * num_cycles:
            flat_indices, tree, _ = fit_tree(term)
            model.tables[term] = model.tables.get(term, 0) + _LEARNING_RATE * tree
            logits[:] += _LEARNING_RATE * tree.ravel()[flat_indices]

    boost([(feature,) for feature in range(len(bins))])
    boost(
        sorted(combinations(range(len(bins)), 2), key=lambda pair: -fit_tree(pair)[2])[
            :num_pairs
        ]
    )
    return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile and equal-width bin edges, so that gaps between clusters of values are also split."""
    if not len(values):
        return np.zeros(0)
    fractions = np.linspace(0, 1, BINS // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.005, 0.995])
    return np.unique(
        np.concatenate([np.quantile(values, fractions), low + fractions * (high - low)])
    )


def _compute_split_gains(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin along the last axis."""
    residuals = residuals.cumsum(axis=-1)
    weights = weights.cumsum(axis=-1)
    right_gains = (residuals[..., -1:] - residuals) ** 2 / (
        weights[..., -1:] - weights + _LEAF_PENALTY
    )
    return residuals**2 / (weights + _LEAF_PENALTY) + right_gains


def _fit_single_feature_tree(
    residuals: np.ndarray, weights: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree on one feature and return its value for each bin. Leaf values are Newton steps."""
    if depth == 0 or len(residuals) < 2:
        return np.full(
            len(residuals), residuals.sum() / (weights.sum() + _LEAF_PENALTY)
        )
    gains = _compute_split_gains(residuals, weights)
    best_splits = np.flatnonzero(gains == gains.max())
    split = best_splits[len(best_splits) // 2] + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(residuals[side], weights[side], depth - 1)
            for side in np.s_[:split, split:]
        ]
    )


def _fit_pair_tree(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits the root on one of two features and each child on the other."""

    def fit_rows_first(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
        left_sums = residuals.cumsum(axis=0), weights.cumsum(axis=0)
        right_sums = tuple(sums[-1] - sums for sums in left_sums)
        split = (
            _compute_split_gains(*left_sums).max(axis=1)
            + _compute_split_gains(*right_sums).max(axis=1)
        ).argmax()
        left, right = (
            _fit_single_feature_tree(side[0][split], side[1][split], depth=1)
            for side in (left_sums, right_sums)
        )
        return np.where(np.arange(BINS)[:, None] <= split, left, right)

    trees = fit_rows_first(residuals, weights), fit_rows_first(residuals.T, weights.T).T
    return max(trees, key=lambda tree: (tree * residuals).sum())
