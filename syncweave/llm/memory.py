"""What a task remembers of the words that it has encoded."""

from __future__ import annotations

from collections.abc import Iterable


class Memory:
    """Codes of words in two generations, so that frequent words stay while memory is bounded.

    ``known`` serves look-ups.  Once it is full it becomes the older generation, from which words
    return when they are used again; the rest goes at the next turn.
    """

    def __init__(self, most: int):
        self.most, self.known, self.older = most, {}, {}

    def missing(self, words: Iterable[str]) -> list[str]:
        """The words without a code.  All others are in ``known`` until the next call."""
        wanted = set(words)
        if len(self.known) > self.most:
            self.known, self.older = {}, self.known
        new = []
        for word in wanted.difference(self.known):
            code = self.older.get(word)
            if code is None:
                new.append(word)
            else:
                self.known[word] = code
        return new
