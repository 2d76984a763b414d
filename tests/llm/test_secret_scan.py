"""Secret scanning tests. All credentials in this module are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronomart.llm import queries
from chronomart.llm.automata import compile_matcher, compile_start_finder
from chronomart.llm.secret_scan import RULES, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    read_stored_rows,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PLAIN_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]

patterns = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", "(?i:C)", "."]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}c".format,
        inner,
        st.sampled_from(["*", "+", "?", "{2}", "{1,3}", "{2,}"]),
    ),
    max_leaves=4,
)


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in PLAIN_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@settings(deadline=None, max_examples=60)
@given(st.lists(patterns, min_size=1, max_size=2), st.text("abc", max_size=10))
def test_automata_match_python_regex(expressions, text):
    finder = compile_start_finder(expressions)
    data = text.encode()
    is_match_start = finder.accepts[
        finder.states(np.frombuffer(data[::-1], np.uint8))[::-1]
    ]
    for pattern_index, expression in enumerate(expressions):
        matcher = compile_matcher(expression)
        for start in range(len(text)):
            ends = [
                end
                for end in range(start, len(text) + 1)
                if re.fullmatch(expression, text[start:end])
            ]
            assert is_match_start[start, pattern_index] == bool(ends)
            assert matcher.longest_match(data, start, len(data)) == max(
                ends, default=start
            )


def test_automata_are_minimal():
    assert len(compile_matcher("(a|b)*abb").moves) == 4 + 1
    assert len(compile_matcher("a|aa|aaa+").moves) == len(compile_matcher("a+").moves)


@pytest.mark.parametrize("expression", [r"\bkey", "a(?=b)", r"(a)\1", "a+?"])
def test_rejects_unsupported_regex_features(expression):
    with pytest.raises(re.error):
        compile_matcher(expression)


def test_spans_match_brute_force(spark):
    rng = random.Random(12)
    fragments = [
        "token",
        "Api_Key",
        "SECRET",
        "=",
        "=",
        ":",
        " ",
        '"',
        "AKIA",
        "ABC123",
        "deadbeef" * 2,
    ]
    fragments += ["é", "😀", "x", "\n", "toKen"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(300)))) for n in range(300)
    ] + EDGE_CASE_ROWS
    docs += [(301, "é" * 99_000 + "passwd" + " " * 900 + "=a" * 999)]
    docs += [(300, "token=token: abcdefghij"), (302, "f" * 20), (303, "f" * 20)]
    actual = find_secrets(create_corpus(spark, docs), RULES[:3]).collect()
    assert to_multiset(
        (row.doc_id, tuple(map(tuple, row.secrets))) for row in actual
    ) == to_multiset((doc_id, brute_force(text)) for doc_id, text in docs)


def test_detects_service_credential_formats(spark):
    samples = {
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 20,
        "google": "AIza" + "X" * 35,
        "stripe": "sk_live_" + "X" * 24,
        "jwt": "eyJxx.eyJxx.xxxx",
        "bearer": "Authorization: Bearer " + "X" * 20,
        "url_password": "://someone:xxxxxx@",
        "private_key": "-----BEGIN PRIVATE KEY-----\nXXXX\n-----END PRIVATE KEY-----",
    }
    docs = create_corpus(
        spark, [(0, f"é {sample} ghp_short") for sample in samples.values()]
    )
    assert to_multiset(
        secret for row in find_secrets(docs).collect() for secret in row.secrets
    ) == to_multiset((kind, 2, 2 + len(sample)) for kind, sample in samples.items())


def test_redaction_changes_only_secrets(spark):
    text = f'é token = "{"a" * 40}" and AKIA{"X" * 16}'
    docs = create_corpus(spark, [(1, text), (2, "b" * 32), *EDGE_CASE_ROWS])
    expected = [
        (1, 'é token = "[REDACTED]" and [REDACTED]'),
        (2, "[REDACTED]"),
        *EDGE_CASE_ROWS,
    ]
    assert redact_secrets(docs).columns == docs.columns
    assert to_multiset(redact_secrets(docs)) == to_multiset(
        create_corpus(spark, expected)
    )


def test_handles_empty_input(spark):
    assert find_secrets(create_corpus(spark, [])).count() == 0


def test_job_matches_brute_force(spark, medium_tables):
    expected = []
    for doc_id, text in read_stored_rows(spark, medium_tables):
        spans = brute_force(text)
        counts = [sum(span[0] == kind for span in spans) for kind, _, _ in PLAIN_RULES]
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert to_multiset(queries.secret_spans(spark, medium_tables)) == to_multiset(
        expected
    )
