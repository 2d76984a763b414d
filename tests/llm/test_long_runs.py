"""Test that chunking long runs of non-whitespace text does not change pre-tokenization."""

import random
from dataclasses import replace
from unittest.mock import Mock

import pytest

from chronomart.llm.vocabulary import CHUNK_CHARACTERS, load_vocabulary

# Synthetic fragments whose pre-tokenization depends on context: contractions, special tokens that
# only appear after lowercasing, combining marks, composable Hangul jamo, and final sigma.
FRAGMENTS = [
    *"aslS7'!<|>東Σİ😀  ̸̣́각ো",
    *("'ll", "'RE", "<|endoftext|>", "<|ENDOFTEXT|>", "endoftext"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def test_chunked_pre_tokenization_matches_unchunked(vocabulary):
    rng = random.Random(21)
    for _ in range(400):
        fragments = rng.sample(FRAGMENTS, rng.randint(1, 5))
        repeat_counts = rng.choices([1, 2, 90], [30, 5, 1], k=300)
        text = "".join(rng.choice(fragments) * count for count in repeat_counts)
        expected = vocabulary.pre_tokens(text, stretch=len(text))
        assert vocabulary.pre_tokens(text, stretch=rng.randrange(1, 40)) == expected


@pytest.mark.parametrize("unit", ["a", "!", "7", "東京。", "aGk3+/", "é", "it's"])
def test_long_runs_are_normalised_in_chunks(vocabulary, unit):
    spy_vocabulary = replace(vocabulary, normalizer=Mock(wraps=vocabulary.normalizer))
    text = unit * (3 * CHUNK_CHARACTERS // len(unit))
    assert spy_vocabulary.pre_tokens(text) == vocabulary.pre_tokens(
        text, stretch=len(text)
    )
    calls = spy_vocabulary.normalizer.normalize_str.call_args_list
    assert max(len(call.args[0]) for call in calls) < 1.1 * CHUNK_CHARACTERS
