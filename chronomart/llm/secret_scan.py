"""Detect and redact credentials using one deterministic finite automaton (DFA) for all rules.

The combined DFA scans each shard once in reverse, marking every offset at which a match of any rule
starts. The cost per byte is independent of the number of rules. Only the marked offsets are
rescanned, to find where their matches end. No shuffle is required.

Null text is treated as empty. Every input row produces one output row, even if its id is null or
duplicated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from chronomart.llm.arrays import (
    merge_ranges,
    find_parent_indices,
    to_byte_buffers,
    build_record_lists,
    mark_run_starts,
)
from chronomart.llm.automata import SEPARATOR, compile_matcher, compile_start_finder
from chronomart.llm.shards import Columns, map_texts, unpack_passthrough_columns


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches ``context`` followed by ``secret``, both regexes over bytes.

    A rule's matches are leftmost-longest and non-overlapping. Matches whose secret is shorter than
    ``least_bytes`` are then dropped.
    """

    kind: str
    secret: str
    least_bytes: int = 1
    context: str = ""


# Assignments to credential-like names, long hex strings and publicly documented token formats.
RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("github", r"(gh[pousr]|github_pat)_\w+", 40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("google", r"AIza[\w-]+", 39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 32),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+"),
    SecretRule(
        "bearer", r"[\w.~+/=-]+", 16, context=r"(?i:authorization: *(bearer|basic) +)"
    ),
    SecretRule("url_password", r"[\w.~%!$&*+=-]+@", 4, context=r"://[\w.~%+-]+:"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*KEY-----)?",
    ),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, the ``kind``, ``start`` and ``end`` of each match.

    Offsets are zero-based code points, end exclusive. Matches are ordered by start, then by rule.
    """
    schema_ddl = "secrets array<struct<kind string, start long, end long>>"
    return unpack_passthrough_columns(
        map_texts(docs, _Scanner(rules).locate, schema_ddl)
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``docs`` with ``placeholder``, preserving its context.

    Overlapping secrets are merged. If ``length_column`` is given, it is updated with the new
    character count for rows whose text changed.
    """
    scanner = _Scanner(rules)
    scanned = map_texts(
        docs, lambda texts: scanner.redact(texts, placeholder), "new string", ["*"]
    )
    redacted_row = col("row").withField("text", coalesce("new", "row.text"))
    if length_column:
        length = coalesce(F.length("new"), col("row")[length_column])
        redacted_row = redacted_row.withField(length_column, length)
    return scanned.select(redacted_row.alias("row")).select("row.*")


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self.rules = rules
        self.finder = compile_start_finder(patterns)
        self.matchers = [compile_matcher(pattern) for pattern in patterns]
        self.contexts = [compile_matcher(rule.context) for rule in rules]

    def locate(self, texts: pa.Array) -> Columns:
        data, offsets, (starts, rule_indices, _, ends) = self._scan(texts)
        row_indices = find_parent_indices(offsets, starts)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (offsets[row_indices], starts, ends)
        )
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_indices)
        spans = {
            "kind": kinds,
            "start": starts - text_starts,
            "end": ends - text_starts,
        }
        return [build_record_lists(len(texts), row_indices, **spans)]

    def redact(self, texts: pa.Array, placeholder: str) -> Columns:
        """Return the redacted texts, with null for texts that contain no secrets."""
        data, offsets, (_, _, starts, ends) = self._scan(texts)
        starts, ends = merge_ranges(starts, ends)
        row_indices = find_parent_indices(offsets, starts)
        run_starts = np.flatnonzero(mark_run_starts(row_indices))
        redacted = [None] * len(texts)
        for row, spans in zip(
            row_indices[run_starts],
            np.split(np.column_stack([starts, ends]), run_starts[1:]),
        ):
            unredacted_spans = np.r_[
                offsets[row], spans.ravel(), offsets[row + 1] - 1
            ].reshape(-1, 2)
            parts = (
                data[start:end].tobytes().decode(errors="replace")
                for start, end in unredacted_spans
            )
            redacted[row] = placeholder.join(parts)
        return [redacted]

    def _scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the delimited byte buffer, text offsets and sorted matches in columnar form."""
        data, offsets = to_byte_buffers(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        return (
            data,
            offsets,
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 4).T,
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, secret_start, end)`` for each match."""
        states = self.finder.states(data[::-1])[::-1]
        match_starts = np.flatnonzero(self.finder.accepts.any(axis=1)[states])
        rule_mask = self.finder.accepts[states[match_starts]]
        content = data.tobytes()
        for rule_index, rule in enumerate(self.rules):
            end = 0
            for start in match_starts[rule_mask[:, rule_index]].tolist():
                if start >= end:
                    end = self.matchers[rule_index].longest_match(
                        content, start, len(content)
                    )
                    secret_start = self.contexts[rule_index].longest_match(
                        content, start, end - 1
                    )
                    if end - secret_start >= rule.least_bytes:
                        yield start, rule_index, secret_start, end
