"""Restore words obfuscated by leetspeak, homoglyphs, spacing or repetition, using a noisy channel model.

Each character in a suspicious span may decode to itself, to a letter that it resembles, or to nothing. This
gives a lattice of candidates. The Viterbi algorithm finds the path that minimises channel cost plus surprisal
under a character n-gram model of the corpus. Ordinary words have only one decoding, so they are skipped in bulk.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linebook.llm.arrays import (
    DIGITS,
    LETTERS,
    LOWER_CASE,
    UPPER_CASE,
    Spans,
    Texts,
    counts_to_offsets,
    is_symbol,
    find_true_runs,
)
from linebook.llm.frames import (
    Batches,
    slice_batches_by_text_size,
    make_text_udf,
    text_or_empty,
)

# Maps each leetspeak character to the letters it can replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "*": "aeiou",
}

# Maps each Latin letter to the Cyrillic and Greek letters that resemble it in upper or lower case.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "e": "еε",
    "h": "нη",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ην",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "уυ",
    "z": "ζ",
}

# A gap between spaced-out letters is up to `MAX_GAP_BYTES` bytes of these separators or of any non-ASCII symbols.
SEPARATORS = b" .-_~/"
MAX_GAP_BYTES = 4

ORDER = 4

# Channel costs, in nats to match the character model.
_SUBSTITUTION_COST = 1.0
_LITERAL_LEET_CHAR_COST = 5.0
_DROPPED_DOUBLE_COST = 6.0
_KEPT_SEPARATOR_COST = 5.0
_DROPPED_FILLER_COST = 0.3
_DROPPED_STAR_COST = 2.0

# A doubled letter is suspicious only if its surprisal under the character model exceeds this many nats.
_UNUSUAL_DOUBLE_COST = 8.0

# The model's alphabet: non-alphanumeric (0), case-insensitive a-z, the lead byte of any other letter (27), and digits.
# UTF-8 continuation bytes are spread over all nonzero symbols, with the same symbol for both cases of Latin-1.
_SYMBOL_BITS = 5
_ALPHABET_SIZE = 1 << _SYMBOL_BITS
_BYTE_TO_SYMBOL = {
    byte: 1 + index % 26 for index, byte in enumerate(LOWER_CASE + UPPER_CASE)
}
_BYTE_TO_SYMBOL |= dict.fromkeys(range(0xC0, 0x100), 27) | dict.fromkeys(DIGITS, 28)
_BYTE_TO_SYMBOL |= {
    byte: 1 + byte % _ALPHABET_SIZE % (_ALPHABET_SIZE - 1) for byte in range(0x80, 0xC0)
}
_SYMBOL_TABLE = bytes(_BYTE_TO_SYMBOL.get(byte, 0) for byte in range(256))
_LEET_CHARS = "".join(LEETSPEAK).encode()
_CONTEXT_MASK = _ALPHABET_SIZE ** (ORDER - 1) - 1

# Accented Latin, Greek, Cyrillic, Hebrew and Arabic letters take two bytes. Scripts that take more are left unchanged.
_TWO_BYTE_LEADS = bytes(range(0xC2, 0xE0))
_GREEK_AND_CYRILLIC_LEADS = range(0xCE, 0xD2)
_CHARACTER_PATTERN = re.compile(rb"[\xc0-\xff][\x80-\xbf]*|.", re.DOTALL)

# A lattice takes hundreds of bytes per character, so spans far longer than any word are decoded in segments.
_SEGMENT_PATTERN = re.compile(rb".{1,4096}[\x80-\xbf]*", re.DOTALL)

DecodingCandidates = list[tuple[bytes, float]]


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model: each symbol's cost given the previous three, indexed by four packed 5-bit symbols."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-gram counts using Witten-Bell interpolation across all orders."""
        counts = counts.reshape((_ALPHABET_SIZE,) * ORDER)
        probabilities = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
        for order in range(1, ORDER + 1):
            ngram_counts = counts.sum(axis=tuple(range(ORDER - order)))
            num_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probabilities = (ngram_counts + num_types * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_types
            )
        return cls(-np.log(probabilities).astype(np.float32).ravel())

    def restore(self, column: pa.Array) -> pa.Array:
        """Replace each suspicious span in the texts with its most likely decoding."""
        texts = Texts.of(column)
        starts, ends = self._suspicious_stretches(texts.without_symbols())
        spans = texts.cut(starts, ends).to_pylist()
        decode = cache(self.decode)
        decoded = {
            span: b"".join(map(decode, _SEGMENT_PATTERN.findall(span)))
            for span in set(spans)
        }
        unchanged = texts.cut(
            np.append(0, ends), np.append(starts, len(texts.data))
        ).to_pylist()
        data = (
            b"".join(prefix + decoded[span] for prefix, span in zip(unchanged, spans))
            + unchanged[-1]
        )
        offset_shifts = np.cumsum(
            [0, *(len(decoded[span]) - len(span) for span in spans)]
        )
        restored = Texts(
            data, texts.bounds + offset_shifts[np.searchsorted(starts, texts.bounds)]
        )
        return restored.cut(restored.bounds[:-1], restored.bounds[1:] - 1).view(
            pa.string()
        )

    def decode(self, span: bytes) -> bytes:
        """Return the minimum-cost (Viterbi) decoding of a span delimited by word boundaries."""
        costs = memoryview(self.costs)
        # Best path to each n-gram context: its cost, and its text as a linked list of backpointers.
        best_paths = {0: (0.0, None)}
        for candidates in [*build_lattice(span), [(b" ", 0.0)]]:
            next_paths = {}
            encoded = [
                (candidate, _encode_symbols(candidate), cost)
                for candidate, cost in candidates
            ]
            for context, (cost, path) in best_paths.items():
                for candidate, symbols, channel_cost in encoded:
                    state, total = context, cost + channel_cost
                    for symbol in symbols:
                        ngram = state << _SYMBOL_BITS | symbol
                        state = ngram & _CONTEXT_MASK if symbol else 0
                        total = total + costs[ngram]
                    if state not in next_paths or total < next_paths[state][0]:
                        next_paths[state] = (total, (candidate, path))
            best_paths = next_paths
        path = min(best_paths.values(), key=itemgetter(0))[1][1]
        parts = []
        while path:
            parts.append(path[0])
            path = path[1]
        return b"".join(reversed(parts))

    def _suspicious_stretches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of spaced-out runs and of words with leetspeak, mixed scripts or unusual repeats."""
        texts = texts.lowered()
        words = texts.words(LETTERS + _LEET_CHARS)
        two_byte_starts = np.flatnonzero(texts.is_among(_TWO_BYTE_LEADS))
        is_letter = texts.is_among(LOWER_CASE).copy()
        is_letter[two_byte_starts] = is_letter[two_byte_starts + 1] = True
        positions = (
            _find_leetspeak_positions(texts, is_letter),
            _find_script_changes(texts, two_byte_starts),
            self._odd_repeats(texts, two_byte_starts),
        )
        flagged = np.unique(
            np.searchsorted(words.ends, np.concatenate(positions), "right")
        )
        starts, ends = _find_spaced_letter_runs(texts, words, is_letter)
        return np.sort(np.append(words.starts[flagged], starts)), np.sort(
            np.append(words.ends[flagged], ends)
        )

    def _odd_repeats(self, texts: Texts, two_byte_starts: np.ndarray) -> np.ndarray:
        """Return the positions of tripled letters and of doubled letters that are unlikely under the model."""
        codes = texts.codes
        octets = texts.octets()
        repeat_positions = []
        ascii_doubles = np.flatnonzero(
            (codes[:-1] == codes[1:]) & texts.is_among(LOWER_CASE)[:-1]
        )
        for size, positions in ((1, ascii_doubles), (2, two_byte_starts)):
            first, second, third = (
                octets[positions].view(f"<u{size}").reshape(-1, 8 // size).T[:3]
            )
            positions, is_triple = (
                positions[first == second],
                (first == third)[first == second],
            )
            surprisal = sum(
                self.costs[_char_ngrams(texts, positions + size + offset)]
                for offset in range(size)
            )
            repeat_positions.append(
                positions[is_triple | (surprisal > _UNUSUAL_DOUBLE_COST)]
            )
        return np.concatenate(repeat_positions)


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a model on within-word character n-gram counts. The counts fit in 8 MB regardless of corpus size."""

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(_ALPHABET_SIZE**ORDER, np.int64)
        for batch in slice_batches_by_text_size(batches):
            np.add.at(
                counts,
                _char_ngrams(Texts.of(batch["text"]).without_symbols(), slice(None)),
                1,
            )
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    return CharacterModel.from_counts(
        np.bincount(totals["gram"].to_numpy(), totals["count"], _ALPHABET_SIZE**ORDER)
    )


def restored_text(text: Column, model: CharacterModel) -> Column:
    """Restore obfuscated words in valid UTF-8 text. Other text is unchanged, and null becomes an empty string."""
    return make_text_udf(model.restore, "string")(text)


def build_lattice(span: bytes) -> list[DecodingCandidates]:
    """Return the candidate decodings and their costs for each character, treating each gap as a single token."""
    tokens, gaps = [], set()
    for is_gap, characters in groupby(
        _CHARACTER_PATTERN.findall(span),
        lambda char: char in SEPARATORS or is_symbol(char),
    ):
        tokens += [b"".join(characters)] if is_gap else characters
        gaps.update(tokens[-1:] if is_gap else ())
    trailing_punct_start = len(tokens) - len(span) + len(span.rstrip(b"!|+*"))
    match_case = bytes.upper if span.isupper() else bytes.lower
    min_gap_width = min(map(len, gaps), default=0)

    lattice = []
    homoglyphs = _homoglyph_candidates(span)
    for character, run in groupby(
        tokens, lambda token: token.decode(errors="replace").lower()
    ):
        run = list(run)
        for run_index, token in enumerate(run):
            in_word = len(lattice) < trailing_punct_start
            candidates = [
                (
                    token,
                    (
                        _LITERAL_LEET_CHAR_COST
                        if in_word and token in _LEET_CHARS
                        else 0.0
                    ),
                )
            ]
            candidates += [
                (match_case(letter.encode()), _SUBSTITUTION_COST)
                for letter in LEETSPEAK.get(chr(token[0]), "")
            ]
            candidates += homoglyphs.get(character, [])
            if token in gaps:
                # The longer a run of single characters, the less likely they are separate words. However, a gap
                # that is wider than the others may be a real word boundary.
                keep_cost = (
                    _KEPT_SEPARATOR_COST * min(1, len(tokens) / 15)
                    if len(token) == min_gap_width
                    else 0.0
                )
                candidates = [(token, keep_cost), (b"", _DROPPED_FILLER_COST)]
            elif run_index and in_word:
                # The second character of a run costs the most to drop, since many words have double letters.
                double_cost = (
                    _DROPPED_DOUBLE_COST / (len(run) - 1) if run_index == 1 else 0.0
                )
                candidates.append((b"", double_cost + _DROPPED_FILLER_COST))
            elif token == b"*" and in_word:
                candidates.append((b"", _DROPPED_STAR_COST))
            lattice.append(candidates)
    return lattice


def _homoglyph_candidates(span: bytes) -> dict[str, DecodingCandidates]:
    """Return the `HOMOGLYPHS` substitutions for each letter if the span mixes Latin with Greek or Cyrillic."""
    if span.isascii() or not any(byte in _GREEK_AND_CYRILLIC_LEADS for byte in span):
        return {}
    if not any(byte in LOWER_CASE for byte in span.lower()):
        return {}
    candidates = defaultdict(list)
    match_case = str.upper if span.isupper() else str.lower
    for latin, homoglyphs in HOMOGLYPHS.items():
        for homoglyph in homoglyphs:
            candidates[homoglyph].append(
                (match_case(latin).encode(), _SUBSTITUTION_COST)
            )
            candidates[latin].append(
                (match_case(homoglyph).encode(), _SUBSTITUTION_COST)
            )
    return candidates


def _find_script_changes(texts: Texts, two_byte_starts: np.ndarray) -> np.ndarray:
    """Return the positions of Greek or Cyrillic letters adjacent to a letter in a-z."""
    positions = two_byte_starts[
        np.isin(texts.codes[two_byte_starts], _GREEK_AND_CYRILLIC_LEADS)
    ]
    return positions[
        np.isin(texts.codes[[positions - 1, positions + 2]], list(LOWER_CASE)).any(
            axis=0
        )
    ]


def _find_leetspeak_positions(texts: Texts, is_letter: np.ndarray) -> np.ndarray:
    """Return the positions where a `LEETSPEAK` character and a letter are adjacent."""
    repeats = np.append(texts.codes[:-1] == texts.codes[1:], [False, False])
    # At the end of a word, exclamation marks, asterisks and long runs of one character are emphasis, not leetspeak.
    is_leet_suffix = texts.is_among(DIGITS + b"@$") & ~(repeats[:-1] & repeats[1:])
    return np.flatnonzero(
        texts.is_among(_LEET_CHARS)[:-1] & is_letter[1:]
        | is_letter[:-1] & is_leet_suffix[1:]
    )


def _find_spaced_letter_runs(
    texts: Texts, words: Spans, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of runs of three or more spaced-out characters with at least two letters."""
    single_chars = np.flatnonzero(
        words.ends - words.starts == 1 + texts.is_among(_TWO_BYTE_LEADS)[words.starts]
    )
    starts = words.starts[single_chars]
    ends = words.ends[single_chars]
    is_separator = texts.is_among(SEPARATORS)
    continues_run = starts[1:] - ends[:-1] <= MAX_GAP_BYTES
    for offset in range(MAX_GAP_BYTES):
        continues_run &= is_separator[np.minimum(ends[:-1] + offset, starts[1:] - 1)]
    (first, last), cumulative_letters = find_true_runs(
        continues_run
    ), counts_to_offsets(is_letter[starts])
    is_spaced_run = (last - first >= 2) & (
        cumulative_letters[last + 1] - cumulative_letters[first] >= 2
    )
    return starts[first[is_spaced_run]], ends[last[is_spaced_run]]


def _encode_symbols(token: bytes) -> bytes:
    """Encode a character or gap in the model's alphabet. A gap of any width becomes one boundary symbol."""
    return (
        bytes(1)
        if token and (token[0] in SEPARATORS or is_symbol(token))
        else token.translate(_SYMBOL_TABLE)
    )


def _char_ngrams(texts: Texts, positions: np.ndarray | slice) -> np.ndarray:
    """Return the packed n-gram ending at each position, padded with boundary symbols before the start of a word."""
    symbols = np.frombuffer(
        bytes(ORDER - 1) + texts.data.translate(_SYMBOL_TABLE), np.uint8
    )
    ngrams = symbols[ORDER - 1 :][positions].astype(np.int32)
    in_word = True
    for lag in range(1, ORDER):
        previous = symbols[ORDER - 1 - lag : -lag][positions] * in_word
        in_word = previous > 0
        ngrams |= previous.astype(np.int32) << lag * _SYMBOL_BITS
    return ngrams
