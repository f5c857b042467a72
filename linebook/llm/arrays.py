"""NumPy and Arrow helpers for vectorized processing of text batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
DIGITS = b"0123456789"
LOWER_CASE = b"abcdefghijklmnopqrstuvwxyz"
UPPER_CASE = LOWER_CASE.upper()
NON_ASCII = bytes(range(128, 256))
LETTERS = LOWER_CASE + UPPER_CASE + NON_ASCII
NOT_WHITE_SPACE = bytes(byte for byte in range(256) if byte not in WHITE_SPACE)

# Unicode blocks that contain punctuation, symbols, invisible marks and emoji rather than letters.
SYMBOL_BLOCKS = (
    (0x80, 0xBF),
    (0x2000, 0x20FF),
    (0x2180, 0x2BFF),
    (0x3000, 0x303F),
    (0xFE00, 0xFE3F),
    (0x1F000, 0x1FFFF),
)

# Bytes of text to process at a time, chosen so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The first two UTF-8 bytes of a character determine whether it is in `SYMBOL_BLOCKS`.
_SYMBOL_PREFIXES = {
    chr(code).encode()[:2]
    for first, last in SYMBOL_BLOCKS
    for code in range(first, last + 1)
}


@dataclass(frozen=True)
class Spans:
    """Byte ranges, such as words, in a batch of texts. Text `i` has the spans at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` spans that fits within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))


@dataclass(frozen=True)
class Texts:
    """Newline-terminated UTF-8 texts in a contiguous buffer. Text `i` starts at byte offset `bounds[i]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            terminated.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b"",
            offsets,
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def without_symbols(self) -> "Texts":
        """Replace each byte of the characters in `SYMBOL_BLOCKS` with a space, preserving byte offsets."""
        starts = np.flatnonzero(
            self.is_among(bytes({prefix[0] for prefix in _SYMBOL_PREFIXES}))
        )
        if not len(starts):
            return self
        prefixes = np.frombuffer(b"".join(_SYMBOL_PREFIXES), "<u2")
        codes = self.codes.copy()
        positions = starts[np.isin(self.octets()[starts].astype(np.uint16), prefixes)]
        while len(positions):
            codes[positions] = ord(" ")
            positions = positions[codes[positions + 1] >> 6 == 0b10] + 1
        return Texts(codes.tobytes(), self.bounds)

    def is_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in `byte_set`."""
        lookup_table = np.zeros(256, np.uint8)
        lookup_table[np.frombuffer(byte_set, np.uint8)] = 1
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)

    def spans(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask`, which must be false for newlines."""
        starts, ends = find_true_runs(mask)
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> Spans:
        return self.spans(self.is_among(word_bytes))

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian uint64."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))

    def hashes(self, spans: Spans, seed: int = 1) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span."""
        octets = self.octets()
        lengths = spans.ends - spans.starts
        salt = mix64(np.array([seed], np.uint64))
        first_blocks = octets[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = combine(mix64(first_blocks ^ salt), lengths.view(np.uint64))

        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_blocks)
        offsets = 8 * ranges(np.ones_like(long_spans), extra_blocks)
        blocks = (
            octets[spans.starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        np.add.at(
            hashes, span_ids, combine(mix64(blocks ^ salt), ~offsets.view(np.uint64))
        )
        return hashes

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte ranges into an Arrow binary array."""
        return pa.array(
            [
                self.data[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )


def is_symbol(character: bytes) -> bool:
    """Return whether `Texts.without_symbols` replaces the character with spaces."""
    return character[:2] in _SYMBOL_PREFIXES


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Hash each word, producing the same values as `Texts.hashes`."""
    texts = Texts.of(pa.array(list(words), pa.string()))
    return texts.hashes(
        Spans(texts.bounds[:-1], texts.bounds[1:] - 1, np.arange(len(texts) + 1))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _HASH_MULTIPLIER + second)


def rolling_reduce(values: np.ndarray, width: int, reducer=combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, by default to a hash. Each step up to doubles the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(starts[i], starts[i] + counts[i])` for all `i`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray, missing=0
) -> np.ndarray:
    """Look up the value for each key by binary search, returning `missing` for unmatched keys."""
    if not len(sorted_keys):
        return np.full(len(keys), missing, values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], missing)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array where row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into consecutive slices of whole texts. A slice exceeds `size` bytes by at most its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    boundaries = find_run_boundaries(counts_to_offsets(lengths)[:-1] // size).tolist()
    return map(slice, boundaries[:-1], boundaries[1:])
