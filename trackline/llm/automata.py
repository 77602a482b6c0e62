"""Word lists as finite automata, and their words that are one edit apart."""

from collections.abc import Iterator


class Acceptor:
    """The smallest automaton that accepts exactly the given distinct words, which are
    in code-point order. Each state knows how many words can follow it, so a path gives
    the place of its word in the list."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.words: list[int] = []
        self._known: dict[tuple, int] = {}
        # States on the path of the last word; they can still get new arcs.
        path: list[tuple[bool, dict[str, int]]] = [(False, {})]
        last = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(path, last, shared)
            path += [(False, {}) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[tuple[bool, dict[str, int]]], word: str, length: int) -> None:
        """Settle the states of ``path`` beyond the first ``length`` letters."""
        while len(path) > length + 1:
            state = self._state(*path.pop())
            path[-1][1][word[len(path) - 1]] = state

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        """The state with these arcs. States that accept the same endings are one."""
        key = (final, *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.next)
            self.next.append(arcs)
            self.final.append(final)
            self.words.append(final + sum(self.words[to] for to in arcs.values()))
        return self._known[key]

    def arcs(self, state: int, place: int) -> Iterator[tuple[str, int, int]]:
        """Letters that may follow, with the state each leads to and the place of its
        first word, if ``place`` is that of the first word here."""
        place += self.final[state]
        for letter, to in self.next[state].items():
            yield letter, to, place
            place += self.words[to]


def one_edit_pairs(acceptor: Acceptor) -> Iterator[tuple[int, int]]:
    """Places of all pairs of words of which one edit turns the first into the second:
    a letter inserted, or replaced by a later one. Each pair comes once.

    This walks the acceptor composed with a one-edit transducer and with the acceptor
    again. The transducer copies letters, edits where the two words first differ, and
    copies the rest.
    """
    same = [(acceptor.start, 0)]
    while same:
        state, place = same.pop()
        arcs = list(acceptor.arcs(state, place))
        same += [(to, at) for _, to, at in arcs]
        for i, (letter, to, at) in enumerate(arcs):
            for _, other, other_at in arcs[i + 1 :]:
                yield from _same_endings(acceptor, to, at, other, other_at)
            # Inserted: the first word goes on from here, not with the same letter.
            if acceptor.final[state] and acceptor.final[to]:
                yield place, at
            after = {a: (b, c) for a, b, c in acceptor.arcs(to, at)}
            for a, b, c in arcs:
                if a != letter and a in after:
                    yield from _same_endings(acceptor, b, c, *after[a])


def _same_endings(acceptor: Acceptor, left: int, left_at: int, right: int, right_at: int) -> Iterator[tuple[int, int]]:
    """Places of the pairs of words that go on alike from two states."""
    open_pairs = [(left, left_at, right, right_at)]
    while open_pairs:
        left, left_at, right, right_at = open_pairs.pop()
        if left == right:
            yield from ((left_at + i, right_at + i) for i in range(acceptor.words[left]))
            continue
        if acceptor.final[left] and acceptor.final[right]:
            yield left_at, right_at
        after = {a: (b, c) for a, b, c in acceptor.arcs(right, right_at)}
        open_pairs += [(b, c, *after[a]) for a, b, c in acceptor.arcs(left, left_at) if a in after]
