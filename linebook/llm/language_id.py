"""Language identification with a small byte-level convolutional network.

Bytes are embedded, convolved with filters of several widths, max-pooled over each window and fed into a softmax over
the languages. The network is trained with NumPy on a bounded sample of windows. Spark then splits each full text into
fixed-length windows, classifies them in batches and averages their probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linebook.llm.arrays import (
    LETTERS,
    Texts,
    counts_to_offsets,
    ranges,
    to_struct_array,
)
from linebook.llm.frames import collect_examples, make_text_udf, valid_text
from linebook.llm.parameters import load_parameters, save_parameters

UNDETERMINED = "und"

MAX_TRAINING_WINDOWS = 40_000
MAX_LANGUAGES = 1_000

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
TRAINING_STEPS = 800

_WINDOWS_PER_TEXT = 4
_BATCH_WINDOWS = 32
_LEARNING_RATE = 0.02
_WIDEST = max(FILTER_WIDTHS)

# Filters are padded to the maximum width so one matrix product applies them all. This mask keeps the padding at zero.
_FILTER_MASK = np.arange(_WIDEST).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)

_IS_LETTER = np.isin(np.arange(256), list(LETTERS))


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier: its class labels (`languages`) and its parameters."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> "ByteNetwork":
        filter_count = _FILTER_MASK.shape[1]
        parameters = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
            np.zeros(filter_count),
            rng.normal(0, 0.1, (filter_count, len(languages))),
            np.zeros(len(languages)),
        )
        return cls(
            languages, *(parameter.astype(np.float32) for parameter in parameters)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        save_parameters(spark, folder, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ByteNetwork":
        parameters = load_parameters(spark, folder)
        return cls(**parameters | {"languages": parameters["languages"].tolist()})

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window of bytes."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each of `parameters`."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        window_indices, filter_indices = np.ogrid[
            : len(windows), : feature_maps.shape[2]
        ]
        hidden, logit_grad = self._classify(
            feature_maps[max_positions, window_indices, filter_indices]
        )
        logit_grad[np.arange(len(windows)), targets] -= 1
        logit_grad /= len(windows)
        hidden_grad = logit_grad @ self.output.T * (hidden > 0)

        # Max pooling backpropagates each filter's gradient only to its argmax position.
        filter_grad = (
            np.einsum("wfp,wf->pf", patches[max_positions, window_indices], hidden_grad)
            * _FILTER_MASK
        )
        patch_bytes = windows[
            window_indices[..., None], max_positions[..., None] + np.arange(_WIDEST)
        ]
        flat_indices = patch_bytes[..., None].astype(
            np.int64
        ) * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
        patch_grad = hidden_grad[..., None] * self.filters.T
        embedding_grad = np.bincount(
            flat_indices.ravel(), patch_grad.ravel(), self.embedding.size
        ).reshape(256, -1)
        return [
            embedding_grad,
            filter_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def predict(self, column: pa.Array) -> pa.StructArray:
        """Return each text's most likely `language` and its `probability`, weighting windows by letter count."""
        predictions = np.full(len(column), len(self.languages))
        probability = np.zeros(len(column))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
        )
        if self.languages and len(valid_rows):
            windows, offsets = split_into_windows(column.take(valid_rows))
            batches = np.array_split(windows, -(-len(windows) // _BATCH_WINDOWS))
            letter_counts = _IS_LETTER[windows].sum(axis=1, keepdims=True)
            scores = np.add.reduceat(
                np.concatenate([*map(self.probabilities, batches)]) * letter_counts,
                offsets[:-1],
            )
            predictions[valid_rows], probability[valid_rows] = scores.argmax(
                axis=1
            ), scores.max(axis=1) / scores.sum(axis=1)
        return to_struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            probability=probability,
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and then by window."""
        patch_bytes = sliding_window_view(windows.T, _WIDEST, axis=0)
        patches = self.embedding.take(patch_bytes, axis=0).reshape(
            -1, len(self.filters)
        )
        shape = (len(patch_bytes), len(windows), -1)
        return patches.reshape(shape), (patches @ self.filters).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_network(
    docs: DataFrame, max_windows: int = MAX_TRAINING_WINDOWS
) -> ByteNetwork:
    """Train on at most `max_windows` windows sampled from anywhere in the `text` of documents that have a `lang`.

    The sample is balanced across languages as far as the data allows. Rows with a null `lang` or without letters
    are ignored, and duplicate texts count once. Only the `MAX_LANGUAGES` most frequent labels are used.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), valid_text()
    )
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(MAX_LANGUAGES)
        .toArrow()
    )
    texts_per_language = max(
        1, max_windows // (_WINDOWS_PER_TEXT * max(len(counts), 1))
    )
    sampled_docs = labelled.join(
        F.broadcast(docs.sparkSession.createDataFrame(counts)), "lang"
    ).filter(F.pmod(F.xxhash64("text"), "count") < texts_per_language)
    max_start = F.greatest(F.length("text") - WINDOW_BYTES // 2, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text", "draw"), max_start) + 1, WINDOW_BYTES
    ).alias("excerpt")
    samples = sampled_docs.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(_WINDOWS_PER_TEXT)))
    )
    examples = collect_examples(
        samples.select("lang", excerpt).filter(F.col("excerpt").rlike(r"\p{L}")),
        max_windows,
    )
    return train_network(
        examples["excerpt"].combine_chunks(), examples["lang"].to_pylist()
    )


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `lang_pred` and its probability, `score`. Both depend only on the text, and ties go to the first language.

    Null texts and texts without letters get `und` with score 0, as do all texts if the network has no languages.
    """
    predicted = make_text_udf(
        network.predict, "struct<language: string, probability: double>"
    )(valid_text())
    return docs.withColumns(
        {"lang_pred": predicted["language"], "score": predicted["probability"]}
    )


def train_network(
    excerpts: pa.Array, languages: list[str], steps: int = TRAINING_STEPS
) -> ByteNetwork:
    """Fit the network to the first window of each excerpt with Adam. Training is deterministic."""
    rng = np.random.default_rng(0)
    classes, targets = np.unique(np.array(languages, object), return_inverse=True)
    network = ByteNetwork.untrained(classes.tolist(), rng)
    if not len(classes):
        return network
    windows, offsets = split_into_windows(excerpts)
    windows = windows[offsets[:-1]]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in network.parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
        # Randomly truncate about half of the windows to simulate short texts and the ends of long ones.
        length_mask = np.arange(windows.shape[1]) < rng.integers(
            8, 2 * WINDOW_BYTES, (_BATCH_WINDOWS, 1)
        )
        gradients = network.gradients(
            windows[batch_indices] * length_mask, targets[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            network.parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def split_into_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split lowercased texts into zero-padded byte windows. Return the windows and each text's offset into them.

    Windows overlap just enough for the widest filter to cover every byte sequence once.
    """
    texts = Texts.of(pc.utf8_lower(column))
    counts = -(-np.diff(texts.bounds) // WINDOW_BYTES)
    starts = np.repeat(texts.bounds[:-1], counts) + WINDOW_BYTES * ranges(
        np.zeros_like(counts), counts
    )
    width = WINDOW_BYTES + _WIDEST - 1
    windows = sliding_window_view(
        np.frombuffer(texts.data + bytes(width), np.uint8), width
    )[starts]
    in_bounds = (
        np.arange(width) < (np.repeat(texts.bounds[1:], counts) - starts)[:, None]
    )
    return windows * in_bounds, counts_to_offsets(counts)
