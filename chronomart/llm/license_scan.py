"""License detection by matching marked-up templates, compiled into one word-level automaton.

A text matches where a template's required words appear exactly and in order. The markup is:

- ``<<beginOptional>> ... <<endOptional>>``: text that may be omitted as a whole. It can be nested.
- ``<<var;name="...";match="...">>``: a replaceable region. ``match`` is either literal alternatives
  separated by ``|``, or ``.+``, ``.*`` or ``.{m,n}`` for as many arbitrary words as could fit, up
  to ``MAX_REPLACEABLE_WORDS``.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null text is
treated as empty. Every input row gets its own result, even if its id is null or duplicated.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chronomart.llm.arrays import (
    lengths_to_offsets,
    find_parent_indices,
    concat_ranges,
    build_record_lists,
    mark_run_starts,
)
from chronomart.llm.automata import (
    Fragment,
    PositionAutomatonBuilder,
    either,
    members,
    optional,
)
from chronomart.llm.license_templates import TEMPLATES, Template
from chronomart.llm.shards import Columns, map_texts, unpack_passthrough_columns
from chronomart.llm.words import ALPHANUMERIC, split_words

MAX_REPLACEABLE_WORDS = 20

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH_ATTRIBUTE = re.compile(r'var;.*?match="(.*?)"(;.*)?', re.DOTALL)
_FREE_TEXT = re.compile(r"\.(?:(?P<star>\*)|\+|\{(?P<least>\d+),(?P<most>\d+)\})")

# Special symbols outside the template vocabulary; -1 marks an out-of-vocabulary word.
_ANY_WORD, _END_OF_TEXT = -2, -3


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Find license template matches in each document, without a shuffle.

    Returns ``doc_id``, ``n_words`` and ``matches`` (``label``, ``weight``, ``start``, ``end``).
    Positions are zero-based word offsets, with ``end`` exclusive. Matches are sorted by start, and
    each is as long as its template allows.
    """
    matches_field = (
        "matches array<struct<label string, weight double, start long, end long>>"
    )
    return unpack_passthrough_columns(
        map_texts(
            docs, _WordAutomaton(templates).scan, f"n_words long, {matches_field}"
        )
    )


class _WordAutomaton:
    def __init__(self, templates: Sequence[Template]):
        self.templates = templates
        self._positions, self._words, final_states = (
            PositionAutomatonBuilder(_END_OF_TEXT),
            {},
            {},
        )
        for template_id, template in enumerate(templates):
            fragment = self._compile(template.markup)
            start_symbols = [
                self._positions.labels[state] for state in members(fragment.first)
            ]
            if fragment.optional or _ANY_WORD in start_symbols:
                raise ValueError(
                    f"the template {template.label} must begin with fixed wording"
                )
            self._positions.connect(1, fragment.first)
            final_states |= dict.fromkeys(members(fragment.last), template_id)

        self.symbols = np.array(self._positions.labels)
        transitions = [
            sorted(members(follow_set), key=self.symbols.item)
            for follow_set in self._positions.follow
        ]
        self.targets = np.array(
            [state for states in transitions for state in states], np.int64
        )
        self.move_offsets = lengths_to_offsets([len(states) for states in transitions])
        self.accepted = np.array(
            [final_states.get(state, -1) for state in range(len(transitions))]
        )
        self.vocabulary = pa.array(list(self._words), pa.binary())

    def scan(self, texts: pa.Array) -> Columns:
        words = split_words(texts, ALPHANUMERIC)
        tokens = np.insert(
            words.ids_in(self.vocabulary), words.offsets[1:], _END_OF_TEXT
        )
        offsets = words.offsets + np.arange(len(words.offsets))
        template_ids, starts, ends = _keep_longest_matches(self._run(tokens))
        doc_indices = find_parent_indices(offsets, starts)
        return words.counts, build_record_lists(
            len(texts),
            doc_indices,
            label=pa.array([t.label for t in self.templates], pa.string()).take(
                template_ids
            ),
            weight=np.array([t.weight for t in self.templates], float)[template_ids],
            start=starts - offsets[doc_indices],
            end=ends - offsets[doc_indices],
        )

    def _run(self, tokens: np.ndarray) -> np.ndarray:
        """Run the automaton from all candidate starts; return template ids, starts and ends."""
        start_symbols = self.symbols[self.targets[: self.move_offsets[1]]]
        starts = np.flatnonzero(np.isin(tokens, start_symbols))
        low, high = (
            np.searchsorted(start_symbols, tokens[starts], side)
            for side in ("left", "right")
        )
        match_batches = [np.empty((3, 0), np.int64)]
        length = 0
        while len(starts):
            starts, states = (
                starts.repeat(high - low),
                self.targets[concat_ranges(low, high - low)],
            )
            actual = tokens[starts + length]
            expected = self.symbols[states]
            is_match = (actual == expected) | (
                (expected == _ANY_WORD) & (actual != _END_OF_TEXT)
            )
            active_runs = np.unique(
                starts[is_match] * len(self.symbols) + states[is_match]
            )
            (starts, states), length = (
                np.divmod(active_runs, len(self.symbols)),
                length + 1,
            )
            template_ids = self.accepted[states]
            match_batches.append(
                np.stack([template_ids, starts, starts + length])[:, template_ids >= 0]
            )
            low = self.move_offsets[states]
            high = self.move_offsets[states + 1]
        return np.concatenate(match_batches, axis=1)

    def _compile(self, markup: str) -> Fragment:
        prefix, *parts = _TAG.split(markup)
        region_stack = [[self._wording(prefix)]]
        for tag, literal in zip(parts[0::2], parts[1::2]):
            if tag.startswith("beginOptional"):
                region_stack.append([])
            elif tag == "endOptional" and len(region_stack) > 1:
                region = self._positions.sequence(region_stack.pop())
                region_stack[-1].append(optional(region))
            elif attribute := _MATCH_ATTRIBUTE.fullmatch(tag):
                region_stack[-1].append(self._replaceable(attribute[1]))
            else:
                raise ValueError(f"unexpected markup: <<{tag}>>")
            region_stack[-1].append(self._wording(literal))
        if len(region_stack) > 1:
            raise ValueError("unexpected end of markup inside an optional region")
        return self._positions.sequence(region_stack[0])

    def _wording(self, text: str) -> Fragment:
        words = split_words(pa.array([text]), ALPHANUMERIC)
        return self._positions.sequence(
            self._positions.symbol(self._words.setdefault(word, len(self._words)))
            for word in words.vocabulary.take(words.ids).to_pylist()
        )

    def _replaceable(self, pattern: str) -> Fragment:
        if not (wildcard := _FREE_TEXT.fullmatch(pattern)):
            return either(*map(self._wording, pattern.split("|")))
        max_words = (
            (int(wildcard["most"]) + 1) // 2
            if wildcard["most"]
            else MAX_REPLACEABLE_WORDS
        )
        fragment = Fragment()
        for _ in range(min(max_words, MAX_REPLACEABLE_WORDS)):
            fragment = self._positions.sequence(
                [self._positions.symbol(_ANY_WORD), optional(fragment)]
            )
        return (
            optional(fragment)
            if wildcard["star"] or wildcard["least"] == "0"
            else fragment
        )


def _keep_longest_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the longest of each template's matches that share a start or end, sorted by start."""
    matches = matches[:, np.lexsort((-matches[2], matches[1], matches[0]))]
    matches = matches[:, mark_run_starts(matches[0], matches[1])]
    matches = matches[:, mark_run_starts(matches[0], matches[2])]
    return matches[:, np.argsort(matches[1], kind="stable")]
