"""Fuzzy-match a word against a lexicon by edit distance, in time independent of the lexicon size.

The Levenshtein automata of all terms are combined over a trie, so terms with a common prefix share
states (Schulz and Mihov, 2002). A position is a trie node paired with the edit count needed to
reach it. Sets of positions form the states of a lazily built DFA; once a transition is cached,
each character costs one dictionary lookup.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

# A term ending in this wildcard is a stem: it matches any word with that prefix.
STEM_WILDCARD = "*"
# Minimum term lengths that allow one and two edits respectively. Stems allow at most one edit.
WORD_EDIT_LENGTHS = (4, 8)
STEM_EDIT_LENGTHS = (6,)
_MAX_STATES = 200_000


def max_edit_distance(term: str) -> int:
    """Return the maximum Levenshtein distance allowed for a match of `term`."""
    min_lengths = (
        STEM_EDIT_LENGTHS if term.endswith(STEM_WILDCARD) else WORD_EDIT_LENGTHS
    )
    return sum(
        len(term.removesuffix(STEM_WILDCARD)) >= length for length in min_lengths
    )


@dataclass(slots=True)
class _TrieNode:
    """A trie node. `budget` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, int] = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    budget: int = 0


@dataclass(slots=True)
class _State:
    """A DFA state: minimum edits per reachable trie node, plus end-of-word and prefix matches."""

    positions: dict[int, int]
    matches: dict[str, int]
    stems: dict[str, int]
    moves: dict[str, "_State"] = field(default_factory=dict)


class EditAutomaton:
    """Levenshtein automaton that matches words against a fixed set of terms."""

    def __init__(self, terms: Iterable[str]):
        self._trie = [_TrieNode()]
        for term in terms:
            self._insert(term)
        self._forget_states()

    def matches(self, word: str) -> dict[str, int]:
        """Return each term that `word` matches, mapped to its minimum edit distance."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state, dead_state = self._start, self._dead
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if state is dead_state:
                break
        return state.matches

    def _insert(self, term: str) -> None:
        path = [self._trie[0]]
        for char in term.removesuffix(STEM_WILDCARD):
            if char not in path[-1].children:
                path[-1].children[char] = len(self._trie)
                self._trie.append(_TrieNode())
            path.append(self._trie[path[-1].children[char]])
        path[-1].terms.append(term)
        for node in path:
            node.budget = max(node.budget, max_edit_distance(term))

    def _forget_states(self) -> None:
        self._states: dict[tuple, _State] = {}
        self._dead = self._state([], {})
        self._start = self._state([(0, 0)], {})

    def _move(self, state: _State, char: str) -> _State:
        """Compute and cache the transition on `char` as a match, insertion or substitution."""
        frontier = []
        for node_id, edits in state.positions.items():
            node = self._trie[node_id]
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.budget:
                frontier += [
                    (next_id, edits + 1)
                    for next_id in (node_id, *node.children.values())
                ]
        state.moves[char] = self._state(frontier, state.stems)
        return state.moves[char]

    def _state(self, frontier: list[tuple[int, int]], stems: dict[str, int]) -> _State:
        """Get or create the state for `frontier` and all positions reachable by deletions."""
        positions: dict[int, int] = {}
        while frontier:
            node_id, edits = frontier.pop()
            node = self._trie[node_id]
            if edits < positions.get(node_id, node.budget + 1):
                positions[node_id] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = (frozenset(positions.items()), frozenset(stems.items()))
        if key not in self._states:
            state = self._states[key] = _State(positions, dict(stems), dict(stems))
            for node_id, edits in positions.items():
                for term in self._trie[node_id].terms:
                    distances = (
                        state.stems if term.endswith(STEM_WILDCARD) else state.matches
                    )
                    if edits <= distances.get(term, max_edit_distance(term)):
                        distances[term] = edits
        return self._states[key]
