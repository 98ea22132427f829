"""Test the multi-pattern automaton against Python's ``re`` module."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.automaton import compile_patterns

ATOMS = st.sampled_from(["a", "b", "C", "[ab]", "[^a]", r"\d", "."])
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{2,}"]),
        ),
    ),
    max_leaves=4,
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(PATTERNS, st.booleans()), min_size=1, max_size=3),
    st.text("abcC1\n", max_size=8),
)
def test_backward_scan_finds_match_positions_for_each_pattern(patterns, text):
    data = text.encode()
    match_masks = compile_patterns(patterns, search=True, backwards=True).scan(
        data[::-1]
    )[::-1]
    for bit, (pattern, ignore_case) in enumerate(patterns):
        regex = re.compile(pattern.encode(), re.IGNORECASE if ignore_case else 0)
        assert [bool(mask >> bit & 1) for mask in match_masks] == [
            bool(regex.match(data, pos)) for pos in range(len(data))
        ]
        expected_ends = [
            end for end in range(len(data) + 1) if regex.fullmatch(data[:end])
        ]
        assert (
            list(compile_patterns([(pattern, ignore_case)]).ends(data, 0))
            == expected_ends
        )


def test_scan_propagates_state_across_lanes():
    data = b"x" * 300 + b"<" + b" " * 2000 + b">" + b" " * 700 + b">"
    assert compile_patterns([("< *>", False)], search=True).scan(data).nonzero()[
        0
    ].tolist() == [2301]


def test_equivalent_patterns_compile_to_same_minimal_automaton():
    for pattern in ("(a|b)*abb", "(a*b*)*ab{2}", "[ab]*a(bb|bb)"):
        assert len(compile_patterns([(pattern, False)]).moves) == 5


@pytest.mark.parametrize("pattern", ["^a", "a$", r"\bword", "a+?", "(?=a)b", r"(a)\1"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError, match="not supported"):
        compile_patterns([(pattern, False)])


def test_raises_when_max_states_exceeded():
    with pytest.raises(ValueError, match="states"):
        compile_patterns([("a[ab]{20}", False)], search=True, max_states=1000)
