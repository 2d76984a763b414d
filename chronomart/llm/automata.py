"""Finite automata compiled from regular expressions, stored as arrays and run over whole shards."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _compiler, _parser

import numpy as np

# Delimits the texts in a shard. This byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF

# A shard is split into lanes of this length, which are scanned together in one vectorised pass.
LANE_BYTES = 250


def members(bitset: int) -> Iterator[int]:
    """Yield the indices of the set bits, highest first."""
    while bitset:
        yield (index := bitset.bit_length() - 1)
        bitset ^= 1 << index


@dataclass(frozen=True)
class Fragment:
    """A subexpression, with bitsets of the positions at which it can begin and end."""

    first: int = 0
    last: int = 0
    optional: bool = True


class PositionAutomatonBuilder:
    """Builds a position automaton (Glushkov, 1961): one state per symbol, no epsilon transitions.

    A transition goes to any state in ``follow`` whose label matches the input. State 0 is the
    start state.
    """

    def __init__(self, start_label):
        self.labels, self.follow = [start_label], [0]

    def symbol(self, label) -> Fragment:
        position_bit = 1 << len(self.labels)
        self.labels.append(label)
        self.follow.append(0)
        return Fragment(position_bit, position_bit, False)

    def sequence(self, fragments: Iterable[Fragment]) -> Fragment:
        combined = Fragment()
        for fragment in fragments:
            self.connect(combined.last, fragment.first)
            combined = Fragment(
                combined.first | (fragment.first if combined.optional else 0),
                fragment.last | (combined.last if fragment.optional else 0),
                combined.optional and fragment.optional,
            )
        return combined

    def repeated(self, fragment: Fragment) -> Fragment:
        self.connect(fragment.last, fragment.first)
        return fragment

    def connect(self, sources: int, targets: int) -> None:
        for position in members(sources):
            self.follow[position] |= targets


def either(*fragments: Fragment) -> Fragment:
    first = reduce(or_, (f.first for f in fragments))
    last = reduce(or_, (f.last for f in fragments))
    return Fragment(first, last, any(fragment.optional for fragment in fragments))


def optional(fragment: Fragment) -> Fragment:
    return either(fragment, Fragment())


@dataclass(frozen=True)
class Automaton:
    """A minimal deterministic finite automaton (DFA) over bytes.

    ``classes`` maps bytes to columns of the transition table ``moves``. ``accepts`` has a row per
    state and a column per pattern. No accepting state is reachable from the ``dead`` state.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        Each lane is first scanned speculatively from the start state. Its actual entry state is
        then propagated from the previous lane until the states converge, usually in a few bytes.
        """
        size, num_classes = len(data), self.moves.shape[1]
        class_ids = data.tobytes().translate(self.classes) + bytes(-size % LANE_BYTES)
        class_ids = np.frombuffer(class_ids, np.uint8)
        steps = np.ascontiguousarray(class_ids.reshape(-1, LANE_BYTES).T)
        visited = np.empty(steps.shape, np.int32)
        state = np.int32(self.start)
        for step, step_class_ids in enumerate(steps):
            state = visited[step] = self.moves.take(
                state * num_classes + step_class_ids
            )
        visited = visited.T.ravel()[:size]

        offsets = np.arange(LANE_BYTES, size, LANE_BYTES)
        while len(offsets):
            corrected_states = self.moves[visited[offsets - 1], class_ids[offsets]]
            changed = corrected_states != visited[offsets]
            visited[offsets] = corrected_states
            offsets = offsets[changed & (offsets < size - 1)] + 1
        return visited

    def longest_match(self, data: bytes, start: int, limit: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        state, end = self.start, start
        for offset in range(start, limit):
            state = self.moves.item(state, self.classes[data[offset]])
            if state == self.dead:
                break
            if self.accepts.item(state, 0):
                end = offset + 1
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts the strings matching a pattern."""
    return _compile([pattern], backward_search=False)


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile one DFA that, run backwards, accepts each pattern wherever a match of it starts."""
    return _compile(patterns, backward_search=True)


def _compile(patterns: Sequence[str], backward_search: bool) -> Automaton:
    builder = PositionAutomatonBuilder(np.full(256, backward_search))
    builder.connect(1, 1)
    final_sets = []
    for pattern in patterns:
        tree = _parser.parse(pattern.encode())
        fragment = _translate_regex(builder, tree, tree.state.flags, backward_search)
        builder.connect(1, fragment.first)
        final_sets.append(fragment.last)
    return _minimise(_determinise(builder, final_sets))


def _translate_regex(
    builder: PositionAutomatonBuilder, tree, flags: int, reverse: bool
) -> Fragment:
    """Add an ``re`` parse tree to the builder. Reject anchors, lookaround and lazy quantifiers."""

    def visit(subtree, flags=flags):
        return _translate_regex(builder, subtree, flags, reverse)

    def visit_node(opcode, value):
        match opcode.name, value:
            case (("LITERAL" | "NOT_LITERAL" | "IN" | "ANY"), _):
                byte_pattern = _parser.SubPattern(_parser.State(), [(opcode, value)])
                matches = _compiler.compile(byte_pattern, flags).findall(
                    bytes(range(SEPARATOR))
                )
                return builder.symbol(np.isin(np.arange(256), list(b"".join(matches))))
            case "SUBPATTERN", (_, added_flags, removed_flags, inner):
                return visit(inner, (flags | added_flags) & ~removed_flags)
            case "BRANCH", (_, branches):
                return either(*map(visit, branches))
            case "MAX_REPEAT", (min_count, _parser.MAXREPEAT, inner):
                loop = builder.repeated(visit(inner))
                required = [visit(inner) for _ in range(min_count - 1)]
                return builder.sequence(
                    [*required, loop if min_count else optional(loop)]
                )
            case "MAX_REPEAT", (min_count, max_count, inner):
                optional_tail = Fragment()
                for _ in range(max_count - min_count):
                    optional_tail = optional(
                        builder.sequence([visit(inner), optional_tail])
                    )
                return builder.sequence(
                    [*(visit(inner) for _ in range(min_count)), optional_tail]
                )
        raise re.error(f"{opcode.name} cannot be compiled into an automaton")

    return builder.sequence(
        visit_node(*node) for node in list(tree)[:: -1 if reverse else 1]
    )


def _determinise(
    builder: PositionAutomatonBuilder, final_sets: Sequence[int]
) -> Automaton:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    signatures, classes = np.unique(
        np.array(builder.labels).T, axis=0, return_inverse=True
    )
    class_masks = [
        sum(1 << int(pos) for pos in np.flatnonzero(sig)) for sig in signatures
    ]
    subsets = [0, 1]
    state_ids = {0: 0, 1: 1}
    transitions = []
    for subset in subsets:
        reachable = reduce(or_, (builder.follow[pos] for pos in members(subset)), 0)
        for target in (reachable & mask for mask in class_masks):
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
            transitions.append(state_ids[target])
    accepts = np.array(
        [[bool(subset & final) for final in final_sets] for subset in subsets]
    )
    table = np.array(transitions).reshape(len(subsets), -1)
    return Automaton(bytes(classes.ravel().tolist()), table, accepts, start=1, dead=0)


def _minimise(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm: partition states by acceptance, then by transitions."""
    signatures, num_blocks = automaton.accepts, 0
    while True:
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        blocks = blocks.ravel().astype(np.int32)
        if len(representatives) == num_blocks:
            transitions = blocks[automaton.moves[representatives]]
            accepts = automaton.accepts[representatives]
            start, dead = blocks[[automaton.start, automaton.dead]].tolist()
            return Automaton(automaton.classes, transitions, accepts, start, dead)
        signatures = np.column_stack([blocks, blocks[automaton.moves]])
        num_blocks = len(representatives)
