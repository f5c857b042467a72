"""Template-based licence scanning: a match requires all of a template's mandatory words to appear exactly.

All templates are compiled into one acyclic word-level automaton with shared prefixes. Each task advances all candidate
matches in a batch together, state by state, so the scan needs no shuffle and no per-word Python loop.
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebook.llm.arrays import (
    DIGITS,
    LETTERS,
    Texts,
    hash_words,
    to_list_array,
    to_struct_array,
)
from linebook.llm.frames import make_text_udf, text_or_empty
from linebook.llm.license_templates import TEMPLATES, Template

_MARKUP_TOKEN = re.compile(r"<\w+:[1-9]\d*>|[\[\]()|<>]|[0-9A-Za-z\x80-\U0010ffff]+")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
_MATCH_SCHEMA = (
    "struct<template: int, label: string, confidence: double, start: long, end: long>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add `n_words`, `matches`, the distinct sorted `licenses`, and `score` (the highest confidence, or 0 if no match).

    Words are runs of digits, ASCII letters and non-ASCII characters; the case of A to Z is ignored. A match has the
    index of its `template`, its `label` and `confidence`, and its `start` and exclusive `end` as zero-based word
    offsets. Only the longest match per template and start is kept, and matches are sorted by start and template. Null
    and empty texts have no words and no matches. Each row's result depends only on its text.
    """
    automaton = TokenAutomaton(templates)
    result = make_text_udf(
        automaton.scan, f"struct<n_words: long, matches: array<{_MATCH_SCHEMA}>>"
    )(text_or_empty())
    scanned = docs.withColumns(
        {"n_words": result["n_words"], "matches": result["matches"]}
    )
    return scanned.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(F.col("matches")["label"])),
            "score": F.coalesce(
                F.array_max(F.col("matches")["confidence"]), F.lit(0.0)
            ),
        }
    )


@dataclass
class _State:
    """An automaton state with word-hash, wildcard and epsilon (`free`) transitions, all to higher-numbered states."""

    on_word: dict[np.uint64, int] = field(default_factory=dict)
    on_any: list[int] = field(default_factory=list)
    free: list[int] = field(default_factory=list)
    accepts: list[int] = field(default_factory=list)


class TokenAutomaton:
    """A word-level nondeterministic finite automaton (NFA) compiled from templates."""

    def __init__(self, templates: Sequence[Template]):
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._confidences = np.array(
            [template.confidence for template in templates], float
        )
        self._states = [_State()]
        self._known_steps: dict[tuple, int] = {}
        for index, template in enumerate(templates):
            alternatives = _parse_alternatives(
                iter(_MARKUP_TOKEN.findall(template.markup)), closer=None
            )
            if not _has_mandatory_word(alternatives):
                raise ValueError(
                    f"a template for {template.label} can match without any mandatory word"
                )
            for elements in alternatives:
                self._states[self._add_sequence(0, elements)].accepts.append(index)

    def scan(self, column: pa.Array) -> pa.Array:
        texts = Texts.of(column).lowered()
        words = texts.words(LETTERS + DIGITS)
        text_ends = np.repeat(words.bounds[1:], words.counts)
        candidates = np.concatenate(
            [np.zeros((3, 0), np.int64), *self._run(texts.hashes(words), text_ends)],
            axis=1,
        )
        candidates = candidates[
            :, np.lexsort((-candidates[2], candidates[1], candidates[0]))
        ]
        starts, template_ids, ends = candidates[
            :, np.diff(candidates[:2], prepend=-1).any(axis=0)
        ]
        match_offsets = np.searchsorted(starts, words.bounds)
        text_starts = np.repeat(words.bounds[:-1], np.diff(match_offsets))
        matches = to_struct_array(
            template=template_ids.astype(np.int32),
            label=self._labels.take(template_ids),
            confidence=self._confidences[template_ids],
            start=starts - text_starts,
            end=ends - text_starts,
        )
        return to_struct_array(
            n_words=words.counts, matches=to_list_array(match_offsets, matches)
        )

    def _run(
        self, word_hashes: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the start, template and end of all matches. A match starting at word `i` must end by `text_ends[i]`."""
        pending, state_heap = defaultdict(list), []

        def enqueue(state: int, starts: np.ndarray, positions: np.ndarray) -> None:
            if len(starts):
                if state not in pending:
                    heapq.heappush(state_heap, state)
                pending[state].append((starts, positions))

        all_positions = np.arange(len(word_hashes))
        enqueue(0, all_positions, all_positions)
        while state_heap:
            state = self._states[state_heap[0]]
            starts, positions = _merged(pending.pop(heapq.heappop(state_heap)))
            yield from (
                np.stack([starts, np.full_like(starts, template_id), positions])
                for template_id in state.accepts
            )
            for target in state.free:
                enqueue(target, starts, positions)
            has_next_word = positions < text_ends[starts]
            starts, positions = starts[has_next_word], positions[has_next_word]
            for target in state.on_any:
                enqueue(target, starts, positions + 1)
            next_hashes = word_hashes[positions]
            for word_hash, target in state.on_word.items():
                matched_indices = np.flatnonzero(next_hashes == word_hash)
                enqueue(target, starts[matched_indices], positions[matched_indices] + 1)

    def _add_sequence(self, state: int, elements: tuple) -> int:
        for element in elements:
            if (state, element) not in self._known_steps:
                self._known_steps[state, element] = self._add_element(state, element)
            state = self._known_steps[state, element]
        return state

    def _add_element(self, state: int, element: str | int | tuple) -> int:
        """Add a word, wildcard or alternation to the automaton and return its end state."""
        if isinstance(element, str):
            transitions, (word_hash,) = self._states[state].on_word, hash_words(
                [element]
            )
            if word_hash not in transitions:
                transitions[word_hash] = self._new_state()
            return transitions[word_hash]
        if isinstance(element, int):
            exit_states = [self._new_state() for _ in range(element)]
            for source, target in zip([state, *exit_states], exit_states):
                self._states[source].on_any.append(target)
        else:
            exit_states = [
                self._add_sequence(state, alternative) for alternative in element
            ]
        end_state = self._new_state()
        for source in exit_states:
            self._states[source].free.append(end_state)
        return end_state

    def _new_state(self) -> int:
        self._states.append(_State())
        return len(self._states) - 1


def _merged(
    partial_matches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge and deduplicate the (start, position) pairs of the partial matches that reached one state."""
    if len(partial_matches) == 1:
        return partial_matches[0]
    return np.divmod(
        np.unique(
            np.concatenate(
                [starts << 32 | positions for starts, positions in partial_matches]
            )
        ),
        1 << 32,
    )


def _parse_alternatives(tokens: Iterator[str], closer: str | None) -> tuple:
    """Parse the alternatives up to `closer`. Each is a tuple of words, wildcard lengths and nested alternations."""
    alternatives = [[]]
    while (token := next(tokens, None)) != closer:
        if token in (None, "]", ")", "<", ">"):
            raise ValueError(
                f"a template has an unbalanced or malformed region at {token or 'its end'}"
            )
        if token == "|":
            alternatives.append([])
        elif token in _CLOSING_BRACKETS:
            alternatives[-1].append(
                _parse_alternatives(tokens, _CLOSING_BRACKETS[token])
                + (((),) if token == "[" else ())
            )
        elif token.startswith("<"):
            alternatives[-1].append(int(token[:-1].partition(":")[2]))
        else:
            alternatives[-1].append(token.encode().lower().decode())
    return tuple(map(tuple, alternatives))


def _has_mandatory_word(element: str | int | tuple) -> bool:
    if isinstance(element, tuple):
        return all(
            any(map(_has_mandatory_word, alternative)) for alternative in element
        )
    return isinstance(element, str)
