"""Normalize texts to canonical templates by replacing numbers, units and names with typed placeholders."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linebook.llm.arrays import (
    DIGITS,
    LETTERS,
    LOWER_CASE,
    NON_ASCII,
    UPPER_CASE,
    Spans,
    Texts,
    combine,
    hash_words,
    lookup_sorted,
)

WORD, NUMBER, UNIT, NAME = range(4)

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Plurals formed with -s are also matched.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg milligram gram kilogram ounce oz pound lb ton tonne ml l milliliter millilitre liter litre pint
    quart gallon second sec minute min hour hr day week month year cent dollar euro yen yuan rupee percent degree
    celsius fahrenheit kelvin mph kph volt watt joule newton calorie acre hectare
""".split()

# Common sentence-initial words, which are not treated as names even when capitalized.
SENTENCE_OPENERS = """
    an the this that these those there he she it we you they his her its their my our your how what which who whom
    whose when where why if in on at by for from to of with after before during each every all some and but or so then
    is are was were do does did can will would has have had let find given suppose assume compute calculate solve
""".split()

_OPENER_KIND = 4
_KNOWN_KINDS = (
    dict.fromkeys(SENTENCE_OPENERS, _OPENER_KIND)
    | dict.fromkeys((unit + suffix for unit in UNITS for suffix in ("", "s")), UNIT)
    | dict.fromkeys(NUMBER_WORDS, NUMBER)
)
_KNOWN_HASHES, _FIRST_PLACES = np.unique(hash_words(_KNOWN_KINDS), return_index=True)
_KINDS_BY_HASH = np.array(list(_KNOWN_KINDS.values()), np.int8)[_FIRST_PLACES]
_KNOWN_HASH_BITMAP = np.bincount(_KNOWN_HASHES.astype(np.uint16), minlength=1 << 16) > 0
_PLACEHOLDER_HASHES = hash_words(["", "<number>", "<unit>", "<name>"])


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts, with the span, lowercase hash and kind of each token."""

    texts: Texts
    spans: Spans
    values: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Tokens":
        """Tokenize valid UTF-8 into runs of letters and numbers like `1,250.5`; all other characters are delimiters.

        A token is tagged as a unit if it is a known unit directly after a number, and as a name if it starts with
        an uppercase letter followed by a lowercase letter.
        """
        original = Texts.of(column)
        lowered = Texts.of(pc.utf8_lower(column))
        spans = _token_spans(lowered)
        original_starts = _token_spans(original).starts
        hashes = lowered.hashes(spans)

        known_kinds = np.zeros(len(hashes), np.int8)
        candidates = np.flatnonzero(_KNOWN_HASH_BITMAP[hashes.astype(np.uint16)])
        known_kinds[candidates] = lookup_sorted(
            hashes[candidates], _KNOWN_HASHES, _KINDS_BY_HASH
        )
        is_number = lowered.is_among(DIGITS)[spans.starts] | (known_kinds == NUMBER)
        after_number = np.zeros(len(hashes) + 1, bool)
        after_number[1:] = is_number
        after_number[spans.bounds] = False

        kinds = np.zeros(len(hashes), np.int8)
        kinds[
            _is_capitalised(original, original_starts, lowered, spans.starts)
            & (known_kinds != _OPENER_KIND)
        ] = NAME
        kinds[(known_kinds == UNIT) & after_number[:-1]] = UNIT
        kinds[is_number] = NUMBER
        return cls(lowered, spans, hashes, kinds)

    def with_plain_names(self) -> "Tokens":
        """Retag names as ordinary words to make the template case-insensitive."""
        return replace(
            self, kinds=np.where(self.kinds == NAME, np.int8(WORD), self.kinds)
        )

    def with_whole_slots(self) -> "Tokens":
        """Merge each multi-token name or number (`Mary Jane`, `twenty-five`, `2 million`, `3/4`) into one token."""
        spans, kinds = self.spans, self.kinds
        to_merge = 1 + np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD))
        to_merge = to_merge[spans.starts[to_merge] - spans.ends[to_merge - 1] == 1]
        seps = self.texts.codes[spans.ends[to_merge - 1]]
        is_digit = self.texts.is_among(DIGITS)[spans.starts[to_merge]]
        to_merge = to_merge[
            np.where(is_digit, np.isin(seps, list(b"/:")), np.isin(seps, list(b" -")))
        ]

        target_indices = to_merge - 1 - np.arange(len(to_merge))
        part_indices = np.arange(len(to_merge)) - np.searchsorted(
            target_indices, target_indices
        )
        hashes = np.delete(self.values, to_merge)
        np.add.at(
            hashes,
            target_indices,
            combine(self.values[to_merge], part_indices.view(np.uint64)),
        )
        offsets = spans.bounds - np.searchsorted(to_merge, spans.bounds)
        merged_spans = Spans(
            np.delete(spans.starts, to_merge),
            np.delete(spans.ends, to_merge - 1),
            offsets,
        )
        return replace(
            self, spans=merged_spans, values=hashes, kinds=np.delete(kinds, to_merge)
        )

    def template(self) -> np.ndarray:
        """Return the token hashes, substituting placeholder hashes for numbers, units and names."""
        return np.where(
            self.kinds == WORD, self.values, _PLACEHOLDER_HASHES[self.kinds]
        )


def _token_spans(texts: Texts) -> Spans:
    is_letter = texts.without_symbols().is_among(LETTERS)
    is_digit = texts.is_among(DIGITS).copy()
    is_digit[1:-1] |= texts.is_among(b".,")[1:-1] & is_digit[:-2] & is_digit[2:]
    char_classes = is_letter.view(np.int8) - is_digit.view(np.int8)
    boundaries = np.flatnonzero(np.diff(char_classes, prepend=np.int8(0)) != 0)
    tokens = np.flatnonzero(char_classes[boundaries] != 0)
    return Spans(
        boundaries[tokens],
        boundaries[tokens + 1],
        np.searchsorted(boundaries[tokens], texts.bounds),
    )


def _is_capitalised(
    original: Texts, starts: np.ndarray, lowered: Texts, lowered_starts: np.ndarray
) -> np.ndarray:
    """Flag tokens that start with a one- or two-byte uppercase letter followed by any letter other than A-Z."""
    is_lower_or_non_ascii = original.is_among(LOWER_CASE + NON_ASCII)
    mask = original.is_among(UPPER_CASE)[starts] & is_lower_or_non_ascii[starts + 1]
    multibyte = np.flatnonzero(original.codes[starts] >= 0x80)
    case_changed = (
        original.codes[starts[multibyte] + 1]
        != lowered.codes[lowered_starts[multibyte] + 1]
    )
    mask[multibyte] = case_changed & is_lower_or_non_ascii[starts[multibyte] + 2]
    return mask
