"""Publish a table of counts with its totals so that no hidden count can be worked out.

Counts and totals form a flow: the grand total splits into row totals, these into cells, which
join again in column totals. A hidden number can have another value exactly if some of the flow can
be led around it, through hidden numbers only. Such a detour is kept as a witness for each
hidden number, and numbers are shown as long as every hidden one keeps a detour.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable

Key = tuple[Hashable, ...]
# Entries are named by level: ("all",), ("row", r), ("column", c) and ("cell", r, c).
ALL: Key = ("all",)


def with_totals(cells: dict[tuple[Hashable, Hashable], int]) -> dict[Key, int]:
    """Cells, totals by row and column, and the grand total."""
    out: dict[Key, int] = {}
    for (row, column), n in cells.items():
        for key in (("cell", row, column), ("row", row), ("column", column), ALL):
            out[key] = out.get(key, 0) + n
    return out


def _ends(key: Key) -> tuple[Key, Key]:
    """The places between which an entry flows."""
    level = key[0]
    if level == "cell":
        return ("r", key[1]), ("c", key[2])
    if level == "row":
        return ("start",), ("r", key[1])
    if level == "column":
        return ("c", key[1]), ("end",)
    return ("end",), ("start",)


class _Hidden:
    """The hidden entries as a graph in which flow can be led around."""

    def __init__(self, values: dict[Key, int]):
        self.values = values
        self.near: dict[Key, dict[Key, tuple[Key, bool]]] = {}
        self.users: dict[Key, set[Key]] = {key: set() for key in values}
        self.detours: dict[Key, set[Key]] = {}
        for key in values:
            self._add(key)

    def _add(self, key: Key) -> None:
        a, b = _ends(key)
        self.near.setdefault(a, {})[b] = (key, True)
        self.near.setdefault(b, {})[a] = (key, self.values[key] > 1)  # counts are 1 at least, so only larger ones can fall

    def _remove(self, key: Key) -> None:
        a, b = _ends(key)
        del self.near[a][b], self.near[b][a]

    def _path(self, start: Key, end: Key, without: Key) -> set[Key] | None:
        came: dict[Key, tuple[Key, Key] | None] = {start: None}
        queue = deque([start])
        while queue:
            at = queue.popleft()
            if at == end:
                used = set()
                while came[at]:
                    at, key = came[at]
                    used.add(key)
                return used
            for to, (key, open_) in self.near[at].items():
                if open_ and key != without and to not in came:
                    came[to] = (at, key)
                    queue.append(to)
        return None

    def detour(self, key: Key) -> set[Key] | None:
        """Other hidden entries that can make up for a change of this one; None if its value is fixed."""
        a, b = _ends(key)
        more = self._path(b, a, key)
        return more if more is not None or self.values[key] == 1 else self._path(a, b, key)

    def keep(self, key: Key, detour: set[Key]) -> None:
        for used in self.detours.get(key, ()):
            self.users[used].discard(key)
        self.detours[key] = detour
        for used in detour:
            self.users[used].add(key)

    def show(self, key: Key, threshold: int) -> bool:
        """Show an entry unless that would fix the value of a hidden one below the threshold.

        Larger hidden ones whose values it fixes are shown as well.
        """
        shown, before, turn = [], {}, [key]
        while turn:
            key = turn.pop()
            if key in shown:
                continue
            self._remove(key)
            shown.append(key)
            for other in self.users[key] - set(shown):
                detour = self.detour(other)
                if detour is not None:
                    before.setdefault(other, self.detours[other])
                    self.keep(other, detour)
                elif self.values[other] >= threshold:
                    turn.append(other)
                else:
                    for gone in shown:
                        self._add(gone)
                    for changed, detour in before.items():
                        self.keep(changed, detour)
                    return False
        for key in shown:
            self.keep(key, set())
            del self.detours[key]
        return True


def hidden_counts(values: dict[Key, int], threshold: int) -> set[Key]:
    """Entries to hide: all below the threshold, and as many others as protect those.

    Every hidden entry can have at least two values that fit the shown ones, for someone who
    knows that counts are 1 or more and add up. Showing any other entry of at least the threshold
    would fix a hidden one. Totals are shown first, then the larger counts.
    """
    graph = _Hidden(values)
    for key in values:
        detour = graph.detour(key)
        if detour is None:
            raise ValueError("every entry needs its totals")
        graph.keep(key, detour)
    levels = {"all": 0, "row": 1, "column": 1, "cell": 2}
    order = sorted((k for k, n in values.items() if n >= threshold), key=lambda k: (levels[k[0]], -values[k], repr(k)))
    shown = True
    while shown:  # an entry that had to stay hidden may be free once others are shown
        shown = [key for key in order if key in graph.detours and graph.show(key, threshold)]
    return set(graph.detours)
