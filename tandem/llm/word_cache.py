"""Token ids of texts, remembered word by word."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from itertools import chain

import numpy as np


class WordCache(dict):
    """Turns sequences of words into token ids; each distinct word is encoded once.

    `encode` gets a list of new words and returns the ids of each. Beyond `limit`
    distinct words the cache starts afresh, so memory stays bounded; results are the same.
    """

    def __init__(self, encode: Callable[[list], Sequence[Sequence[int]]], dtype: type, limit: int = 1_500_000) -> None:
        self.encode, self.limit, self.dtype = encode, limit, dtype
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list = []
        self.used = 0
        self.ids = np.zeros(1 << 16, self.dtype)
        self.ends = np.zeros(1 << 16, np.int64)

    def __missing__(self, word: Hashable) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at

    def _learn(self) -> None:
        found = self.encode(self.new)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), self.dtype, int(sizes.sum()))
        first = len(self) - len(found)
        while len(self.ids) < self.used + len(flat):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.ends) < len(self) + 1:
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[self.used:self.used + len(flat)] = flat
        self.ends[first + 1:len(self) + 1] = self.used + np.cumsum(sizes)
        self.used += len(flat)
        self.new = []

    def ids_of(self, words: list) -> np.ndarray:
        """The ids of all words, one after the other."""
        return self.ids_and_ends(words)[0]

    def ids_and_ends(self, words: list, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and the number of ids up to the end of each word.

        A text that repeats its words may give each once, and in `order` their places in the list.
        """
        if len(self) > self.limit:
            self.reset()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self._learn()
        if order is not None:
            at = at[order]
        starts = self.ends[at]
        sizes = self.ends[at + 1] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(total)], ends
