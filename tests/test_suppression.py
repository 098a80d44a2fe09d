"""Hidden counts cannot be derived, and none is hidden needlessly, by trying all tables that fit."""

import itertools
import random

import pytest

from tandem.operators.suppression import hidden_counts, with_totals


def possible_values(values, hidden, most=9):
    """All values that each hidden entry takes in tables of counts from 1 to `most` that fit the shown ones."""
    cells = [k for k in values if k[0] == "cell"]
    found = {k: set() for k in hidden}
    for counts in itertools.product(*[range(1, most + 1) if k in hidden else [values[k]] for k in cells]):
        table = with_totals({k[1:]: n for k, n in zip(cells, counts)})
        if all(table[k] == n for k, n in values.items() if k not in hidden):
            for k in hidden:
                found[k].add(table[k])
    return found


@pytest.mark.parametrize("seed", range(40))
def test_no_hidden_count_can_be_derived(seed):
    draw = random.Random(seed)
    places = [(r, c) for r in range(draw.randint(1, 3)) for c in range(draw.randint(1, 2))]
    cells = {p: draw.choice([1, 1, 2, 3, 4, 5]) for p in places if draw.random() < 0.85} or {(0, 0): 2}
    values, threshold = with_totals(cells), 3
    hidden = hidden_counts(values, threshold)
    assert hidden >= {k for k, n in values.items() if n < threshold}
    assert all(len(v) > 1 for v in possible_values(values, hidden).values())
    for key in hidden:
        if values[key] >= threshold:  # showing one more would give a hidden one away
            assert any(len(v) < 2 for v in possible_values(values, hidden - {key}).values())


def test_nothing_is_hidden_when_all_counts_are_large():
    assert hidden_counts(with_totals({(r, c): 200 + c for r in "abc" for c in range(4)}), 110) == set()


def test_one_small_cell_hides_a_square():
    cells = {(r, c): 500 for r in "abc" for c in "xyz"} | {("a", "x"): 5}
    hidden = hidden_counts(with_totals(cells), 110)
    assert ("cell", "a", "x") in hidden and len(hidden) <= 4 and ("all",) not in hidden


def test_empty_table():
    assert hidden_counts({}, 110) == set()
