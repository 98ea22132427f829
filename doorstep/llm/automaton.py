"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, character classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{m,n}`` quantifiers. They
must be ASCII; ``.`` and negated classes match single UTF-8 bytes. Anchors, lookaround, backreferences
and lazy quantifiers cannot be expressed in this automaton and are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np

SEPARATOR = b"\xff"
"""Delimiter between texts. This byte never occurs in UTF-8, and no pattern matches it."""

_LANE_BYTES = 256
_TOKEN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\(\?:|\{\d*,?\d*\}|.", re.DOTALL
)
_UNSUPPORTED = re.compile(r"[$^?*+]|\{.*|\\[ABZb1-9]")
_QUANTIFIER_RANGES = {"?": "{0,1}", "*": "{0,}", "+": "{1,}"}


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state."""

    classes: bytes
    """Maps each byte to its equivalence class, which is its column in the transition table ``moves``."""
    moves: np.ndarray
    accepts: np.ndarray
    """For each state, a bitmask of the patterns it accepts."""
    dead: int
    """The dead state, from which no match is reachable, or -1 if there is none."""

    def ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of the matches that begin at ``start``, shortest first."""
        state = 0
        for position in range(start, len(data) + 1):
            if self.accepts.item(state):
                yield position
            if position == len(data) or state == self.dead:
                return
            state = self.moves.item(state, self.classes[data[position]])

    def scan(self, data: bytes) -> np.ndarray:
        """Return the ``accepts`` bitmask of the state reached after each byte.

        The data is split into lanes that are scanned in lockstep, each speculatively from the start state. A lane
        whose actual initial state differs is rescanned until it converges with its earlier trace, usually within a word.
        """
        padded = (data + SEPARATOR * (-len(data) % _LANE_BYTES)).translate(self.classes)
        columns = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        flat_transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        trace = np.empty(columns.shape, np.int32)
        states = np.zeros(columns.shape[1], np.int32)
        lanes = np.arange(columns.shape[1])
        for step, column in enumerate(columns):
            states = trace[step] = flat_transitions.take(states * n_classes + column)
        while (lanes := lanes[lanes + 1 < columns.shape[1]]).size:
            states, lanes = trace[-1, lanes], lanes + 1
            for step, column in enumerate(columns):
                states = self.moves[states, column[lanes]]
                differs = states != trace[step, lanes]
                states, lanes = states[differs], lanes[differs]
                if not lanes.size:
                    break
                trace[step, lanes] = states
        return self.accepts.take(trace).T.ravel()[: len(data)]


def compile_patterns(
    patterns: Sequence[tuple[str, bool]],
    search: bool = False,
    backwards: bool = False,
    max_states: int = 100_000,
) -> Automaton:
    """Compile up to 64 ``(pattern, ignore_case)`` pairs into one DFA by subset construction and minimisation.

    With ``search``, a match may begin at any byte. With ``backwards``, the DFA matches reversed input.
    """
    if len(patterns) > 64:
        raise ValueError("One automaton takes at most 64 patterns")
    nfa = _PositionNfa(len(patterns), backwards)
    start = reduce(
        or_,
        (
            nfa.link(_parse_pattern(*pattern), 1 << bit)
            for bit, pattern in enumerate(patterns)
        ),
        0,
    )
    byte_masks = [
        sum(1 << bit for bit, byte_set in nfa.takes.items() if byte in byte_set)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))

    subsets = [start]
    state_ids = {start: 0}
    transitions = []
    for subset in subsets:
        for class_mask in class_masks:
            target = reduce(
                or_,
                map(nfa.follows.get, _iter_set_bits(subset & class_mask)),
                start if search else 0,
            )
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            transitions.append(state_ids[target])
        if len(subsets) > max_states:
            raise ValueError(
                f"The patterns need over {max_states} states; use + in place of long counts"
            )

    pattern_mask = (1 << len(patterns)) - 1
    accepts = np.array(
        [subset & pattern_mask for subset in subsets], np.min_scalar_type(pattern_mask)
    )
    return _minimise_dfa(
        bytes(map(class_masks.index, byte_masks)),
        np.reshape(transitions, (len(subsets), -1)),
        accepts,
    )


def _minimise_dfa(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Merge equivalent states by partition refinement, starting from the partition induced by ``accepts``."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    n_blocks = 0
    while n_blocks <= blocks.max():
        n_blocks = blocks.max() + 1
        blocks = np.unique(
            np.column_stack([blocks, blocks[transitions]]), axis=0, return_inverse=True
        )[1].ravel()
    rep_states = np.sort(np.unique(blocks, return_index=True)[1])
    transitions = np.argsort(blocks[rep_states])[
        blocks[transitions[rep_states]]
    ].astype(np.int32)
    accepts = accepts[rep_states]
    dead_states = np.flatnonzero(
        (transitions == np.arange(len(rep_states))[:, None]).all(axis=1)
        & (accepts == 0)
    )
    return Automaton(
        classes, transitions, accepts, int(dead_states[0]) if dead_states.size else -1
    )


class _PositionNfa:
    """A position NFA, with one state per literal or character class. Sets of states are bitmasks.

    The lowest bits are the accept flags, one per pattern. The next bit is a placeholder for a loop's
    entry states while its body is being linked.
    """

    def __init__(self, n_patterns: int, backwards: bool) -> None:
        self.takes: dict[int, frozenset[int]] = {}
        self.follows: dict[int, int] = {}
        self._loop_bit = n_patterns
        self._backwards = backwards

    def link(self, node: tuple, follow_mask: int) -> int:
        """Add the states of ``node``, connect its exits to ``follow_mask``, and return the bitmask of its entry states."""
        node_type, body = node
        bit = self._loop_bit + 1 + len(self.takes)
        if node_type == "byte":
            self.takes[bit], self.follows[bit] = body, follow_mask
            return 1 << bit
        if node_type == "either":
            return reduce(or_, (self.link(child, follow_mask) for child in body))
        if node_type == "chain":
            for child in body if self._backwards else reversed(body):
                follow_mask = self.link(child, follow_mask)
            return follow_mask
        loop_mask = 1 << self._loop_bit
        entry_mask = self.link(body, loop_mask) & ~loop_mask | follow_mask
        for state, successors in self.follows.items():
            if state >= bit and successors & loop_mask:
                self.follows[state] = successors & ~loop_mask | entry_mask
        return entry_mask


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _parse_pattern(pattern: str, ignore_case: bool) -> tuple:
    """Parse a pattern into a syntax tree, using ``re`` to validate the syntax and expand character classes to bytes."""
    flags = re.IGNORECASE if ignore_case else 0
    re.compile(pattern.encode("ascii"))
    group_stack: list[list[list[tuple]]] = [[[]]]
    quantifier_allowed = False
    for token in _TOKEN.findall(f"({pattern})"):
        sequence = group_stack[-1][-1]
        quantifier = re.fullmatch(
            r"\{(\d+)(,?)(\d*)\}", _QUANTIFIER_RANGES.get(token, token)
        )
        if token in ("(", "(?:"):
            group_stack.append([[]])
        elif token == "|":
            group_stack[-1].append([])
        elif token == ")":
            alternatives = [("chain", alternative) for alternative in group_stack.pop()]
            group_stack[-1][-1].append(("either", alternatives))
        elif quantifier and quantifier_allowed:
            operand = sequence.pop()
            min_count = int(quantifier[1])
            sequence += [operand] * min_count
            if quantifier[2] and not quantifier[3]:
                sequence.append(("loop", operand))
            sequence += [("either", [operand, ("chain", [])])] * (
                int(quantifier[3] or min_count) - min_count
            )
        elif _UNSUPPORTED.fullmatch(token):
            raise ValueError(f"{token!r} in {pattern!r} is not supported")
        else:
            atom = re.compile(token.encode(), flags)
            sequence.append(
                (
                    "byte",
                    frozenset(
                        byte
                        for byte in range(SEPARATOR[0])
                        if atom.match(bytes([byte]))
                    ),
                )
            )
        quantifier_allowed = not quantifier and token not in ("(", "(?:", "|")
    return group_stack[0][0][0]
