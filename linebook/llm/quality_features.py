"""Language-agnostic, document-level features that distinguish prose from low-quality text."""

import numpy as np
import pyarrow as pa

from linebook.llm.arrays import (
    DIGITS,
    LETTERS,
    NON_ASCII,
    UPPER_CASE,
    WHITE_SPACE,
    Texts,
    find_run_boundaries,
    rolling_reduce,
)

_PUNCTUATION = b".,;:'\"()-"
_EXCLAMATIONS = b"!?"
_SYMBOLS = bytes(
    set(range(128)) - set(LETTERS + DIGITS + WHITE_SPACE + _PUNCTUATION + _EXCLAMATIONS)
)

_BYTE_RATIO_FEATURES = {
    "letter_share": LETTERS,
    "upper_case_share": UPPER_CASE,
    "non_ascii_share": NON_ASCII,
    "digit_share": DIGITS,
    "punctuation_share": _PUNCTUATION,
    "exclamation_share": _EXCLAMATIONS,
    "symbol_share": _SYMBOLS,
}

FEATURES = (
    *_BYTE_RATIO_FEATURES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "non_letter_word_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "closed_line_share",
)


def text_features(column: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text. All features are 0 for an empty text."""
    texts = Texts.of(column)
    features = _byte_features(texts) | _word_features(texts.lowered())
    features |= _line_features(texts, features["words"])
    return np.column_stack([features[name] for name in FEATURES]).astype(np.float32)


def _byte_features(texts: Texts) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.bounds)
    flat_indices = np.repeat(np.arange(len(texts)) * 256, sizes) + texts.codes
    counts = np.bincount(flat_indices, minlength=256 * len(texts)).reshape(-1, 256)
    counts[:, ord("\n")] -= 1
    totals = np.maximum(sizes - 1, 1)
    frequencies = counts / totals[:, None]
    entropy = -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(axis=1)
    ratios = {
        name: counts[:, list(byte_class)].sum(axis=1) / totals
        for name, byte_class in _BYTE_RATIO_FEATURES.items()
    }
    return ratios | {"byte_entropy": entropy}


def _word_features(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    text_indices = words.owners
    lengths = words.ends - words.starts
    hashes = texts.hashes(words)
    bigrams = words.window_starts(2)
    trigrams = words.window_starts(3)
    duplicate_ratio, top_word_ratio = _repetition_ratios(
        hashes, text_indices, len(texts)
    )
    return {
        "words": words.counts,
        "mean_word_length": _mean_per_text(lengths, text_indices, len(texts)),
        "short_word_share": _mean_per_text(lengths <= 3, text_indices, len(texts)),
        "long_word_share": _mean_per_text(lengths > 15, text_indices, len(texts)),
        "non_letter_word_share": _mean_per_text(
            ~texts.is_among(LETTERS)[words.starts], text_indices, len(texts)
        ),
        "repeated_word_share": duplicate_ratio,
        "top_word_share": top_word_ratio,
        "stutter_share": _mean_per_text(
            hashes[bigrams] == hashes[bigrams + 1], text_indices[bigrams], len(texts)
        ),
        "repeated_trigram_share": _repetition_ratios(
            rolling_reduce(hashes, 3)[trigrams], text_indices[trigrams], len(texts)
        )[0],
    }


def _line_features(texts: Texts, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    lines = texts.spans(~texts.is_among(b"\r\n"))
    has_terminal_punctuation = np.isin(texts.codes[lines.ends - 1], list(b".?\"'"))
    return {
        "words_per_line": word_counts / np.maximum(lines.counts, 1),
        "repeated_line_share": _repetition_ratios(
            texts.hashes(lines), lines.owners, len(texts)
        )[0],
        "closed_line_share": _mean_per_text(
            has_terminal_punctuation, lines.owners, len(texts)
        ),
    }


def _mean_per_text(
    values: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the mean of each text's integer values. `text_indices` must be sorted in ascending order."""
    bounds = np.searchsorted(text_indices, np.arange(num_texts + 1))
    prefix_sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds]
    return np.diff(prefix_sums) / np.maximum(np.diff(bounds), 1)


def _repetition_ratios(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier one and the most frequent item's share."""
    index_bits = np.uint64(20)
    run_bounds = find_run_boundaries(
        np.sort(
            text_indices.view(np.uint64) << np.uint64(64) - index_bits
            | hashes >> index_bits
        )
    )
    run_text_indices = text_indices[run_bounds[:-1]]
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, np.diff(run_bounds))
    totals = np.bincount(text_indices, minlength=num_texts)
    return (totals - np.bincount(run_text_indices, minlength=num_texts)) / np.maximum(
        totals, 1
    ), max_counts / np.maximum(totals, 1)
