"""Encode full texts as token ids with the `tokenizers` library."""

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from linebook.llm.arrays import Texts, counts_to_offsets, ranges

MAX_REMEMBERED_WORDS = 2_000_000

_ENCODINGS_PER_CALL = 200
_WORDS_PER_ENCODING = 100

# Used to detect whether a tokenizer's output depends on whitespace or on adjacent words.
_PROBE_TEXT = " Of the  two\tcafés, it's\n\nin New York .\r\n12 3 (a) ́b 日本 語 "


class Encoder:
    """Encodes texts as token ids, without special tokens.

    Many tokenizers discard whitespace and tokenize each word independently. For those, each distinct word is encoded
    once and cached by its hash, which is many times faster than encoding the full text and gives the same ids.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets, including the final end offset."""
        if not self._works_by_word:
            ids, counts = self._encode_each(column.fill_null("").to_pylist())
            return ids, counts_to_offsets(counts)
        texts = Texts.of(column)
        words = texts.words()
        encoded = pa.array(texts.hashes(words)).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy()
        word_idx = np.zeros(len(unique_hashes), np.int64)
        word_idx[inverse] = np.arange(len(inverse))
        order = np.argsort(unique_hashes)
        cache_idx = np.zeros(len(unique_hashes), np.int64)
        sorted_idx = word_idx[order]
        cache_idx[order] = self._remember(
            unique_hashes[order],
            texts,
            words.starts[sorted_idx],
            words.ends[sorted_idx],
        )
        starts = self._starts[cache_idx][inverse]
        counts = self._counts[cache_idx][inverse]
        return (
            self._ids[ranges(starts, counts)],
            counts_to_offsets(counts)[words.bounds],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _works_by_word(self) -> bool:
        return np.array_equal(
            self._encode_each([_PROBE_TEXT])[0],
            self._encode_each(_PROBE_TEXT.split())[0],
        )

    @cached_property
    def _line_feed_id(self) -> int:
        """Register the newline as its own token, so that lines are encoded independently, and return its id."""
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return self._tokenizer.token_to_id("\n")

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._counts = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _remember(
        self, hashes: np.ndarray, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index. `hashes` must be ascending."""
        if (
            len(self._hashes) > MAX_REMEMBERED_WORDS
            or len(self._ids) > 8 * MAX_REMEMBERED_WORDS
        ):
            self._forget()
        cache_idx = np.searchsorted(self._hashes, hashes)
        is_new = cache_idx == np.searchsorted(self._hashes, hashes, "right")
        ids, counts = self._encode_words(texts, starts[is_new], ends[is_new])
        self._hashes = np.insert(self._hashes, cache_idx[is_new], hashes[is_new])
        self._starts = np.insert(
            self._starts,
            cache_idx[is_new],
            len(self._ids) + counts_to_offsets(counts)[:-1],
        )
        self._counts = np.insert(self._counts, cache_idx[is_new], counts)
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx + counts_to_offsets(is_new)[:-1]

    def _encode_words(
        self, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_each`, but batch words into newline-delimited chunks to amortise per-encoding overhead."""
        newline_id = self._line_feed_id
        sizes = ends - starts + 1
        lines = texts.codes[ranges(starts, sizes)]
        offsets = counts_to_offsets(sizes)
        lines[offsets[1:] - 1] = ord("\n")
        chunks = np.split(lines, offsets[_WORDS_PER_ENCODING:-1:_WORDS_PER_ENCODING])
        ids, _ = self._encode_each([chunk.tobytes().decode() for chunk in chunks])
        line_ends = np.flatnonzero(ids == newline_id)
        return np.delete(ids, line_ends), np.diff(line_ends, prepend=-1) - 1

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts and the token count of each."""
        id_lists = []
        for start in range(0, len(texts), _ENCODINGS_PER_CALL):
            batch = texts[start : start + _ENCODINGS_PER_CALL]
            id_lists += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64
        )
