"""Infer a probabilistic automaton that models the format of a set of strings.

The algorithm builds a prefix tree and merges states with statistically equivalent suffix
distributions (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state
merging method", ICGI 1994). Each transition covers a character class and tracks per-character
counts, so a fixed prefix stays literal while a random body collapses into a loop.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

_END = ""
# Character classes used in credential alphabets. Any other character forms its own class.
_CHAR_CLASSES = (
    "0123456789",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
# Log-probability of a character class that was never observed in a state.
_UNSEEN_LOG_PROB = math.log(1e-6)


@dataclass(frozen=True)
class Automaton:
    """Maps each state and character to a log-probability and next state. The start state is 0."""

    moves: Sequence[Mapping[str, tuple[float, int]]]
    shortest: int

    def log_likelihood(self, text: str) -> float:
        """Return the log-probability of the full text, or -inf if shorter than every example."""
        if len(text) < self.shortest:
            return -math.inf
        total, state = 0.0, 0
        for char in (*text, _END):
            log_prob, state = self.moves[state].get(char, (_UNSEEN_LOG_PROB, state))
            total += log_prob
        return total

    def to_json(self) -> str:
        """Serialize the automaton to JSON."""
        return json.dumps(vars(self))

    @classmethod
    def from_json(cls, text: str) -> Automaton:
        """Deserialize an automaton from the output of :meth:`to_json`."""
        return cls(**json.loads(text))


@dataclass(eq=False)
class _State:
    characters: Counter = field(default_factory=Counter)
    classes: Counter = field(default_factory=Counter)
    following: dict[str, _State] = field(default_factory=dict)


def infer_automaton(examples: Collection[str], significance: float = 0.01) -> Automaton:
    """Merge each prefix tree state, most frequent first, into the closest compatible kept state."""
    states = [_build_prefix_tree(examples)]
    while frontier := [
        (s, c)
        for s in states
        for c, child in s.following.items()
        if child not in states
    ]:
        parent, char_class = max(frontier, key=lambda edge: edge[0].classes[edge[1]])
        state = parent.following[char_class]
        compatible = [
            other for other in states if _are_compatible(other, state, significance)
        ]
        if compatible:
            parent.following[char_class] = min(
                compatible, key=lambda other: _max_frequency_difference(other, state)
            )
            _merge_states(parent.following[char_class], state)
        else:
            states.append(state)
    return Automaton(
        [_compute_transitions(s, states) for s in states], min(map(len, examples))
    )


def _build_prefix_tree(examples: Collection[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in (*example, _END):
            char_class = _CHAR_TO_CLASS.get(char, char)
            state.characters[char] += 1
            state.classes[char_class] += 1
            if char != _END:
                state = state.following.setdefault(char_class, _State())
    return root


def _are_compatible(state: _State, subtree: _State, significance: float) -> bool:
    """Check that every pair of corresponding states is within the Hoeffding bound."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(state, subtree)]
    while pairs:
        first, second = pairs.pop()
        if _max_frequency_difference(first, second) > scale * sum(
            s.classes.total() ** -0.5 for s in (first, second)
        ):
            return False
        common_classes = [c for c in second.following if c in first.following]
        pairs += [(first.following[c], second.following[c]) for c in common_classes]
    return True


def _max_frequency_difference(first: _State, second: _State) -> float:
    """Return the largest difference in relative frequency of any character or character class."""
    first_total = first.classes.total()
    second_total = second.classes.total()
    return max(
        abs(left[key] / first_total - right[key] / second_total)
        for left, right in (
            (first.classes, second.classes),
            (first.characters, second.characters),
        )
        for key in left.keys() | right.keys()
    )


def _merge_states(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.characters.update(source.characters)
        target.classes.update(source.classes)
        for char_class, child in source.following.items():
            if target.following.setdefault(char_class, child) is not child:
                pairs.append((target.following[char_class], child))


def _compute_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[float, int]]:
    """Compute transitions, spreading one pseudocount over each class to avoid zero probability."""
    transitions = {}
    for char_class, count in state.classes.items():
        next_state = states.index(state.following.get(char_class, state))
        chars = list(char_class) or [_END]
        for char in chars:
            prob_in_class = (state.characters[char] + 1 / len(chars)) / (count + 1)
            transitions[char] = (
                math.log(count / state.classes.total() * prob_in_class),
                next_state,
            )
    return transitions
