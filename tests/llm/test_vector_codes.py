"""Vector codes against a plain k-means in whole numbers, on small vectors made up for the tests."""

import math
import random

import numpy as np
import pytest

from tandem.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, row long, code string, key string"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks of (id, vector) rows, one by one."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for _, v in kept] for p in range(parts)]
    books = [points[:entries] for points in cut]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min((distance(x, c), i) for i, c in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for x in cut[p]:
                groups.setdefault(nearest(x, books[p])[1], []).append(x)
            books[p] = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else entry
                        for i, entry in enumerate(books[p])]
    found = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(kept))]
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)}, books


def vectors():
    """Clustered vectors with copies, and unusable ones."""
    draw = random.Random(3)
    centres = [[draw.uniform(-1, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i * 7 % 701, [float(np.float32(c + draw.gauss(0, 0.1))) for c in centres[i % 9]]) for i in range(600)]
    rows += [(1000 + i, rows[5][1]) for i in range(300)]
    return rows + [(2000, None), (2001, [None] * 8), (2002, [math.nan] * 8), (-5, [math.inf] + [0.0] * 7)]


@pytest.mark.parametrize("entries", [256, 7])
def test_codes_equal_a_plain_search(spark, entries):
    rows = vectors()
    table = spark.createDataFrame([(i, v, i % 3 or None, 0, "x", "y") for i, v in rows], SCHEMA).repartition(6)
    found, books = vector_codes.compress(table, entries=entries)
    expected, plain_books = plain_codes(rows, entries=entries)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == expected
    assert books.tolist() == plain_books
    assert found.count() == 900


def test_repeated_rows_and_few_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, 1, 0, "", ""), (1, [0.5] * 8, 1, 0, "", ""), (None, [-0.5] * 8, None, 0, "", "")], SCHEMA)
    found, books = vector_codes.compress(table)
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found.collect()) == [(0, "02020202", 0), (1, "00000000", 0), (1, "00000000", 0)]
    assert books.shape == (4, 3, 2)


@pytest.mark.parametrize("rows", [[], [(1, None, 1, 0, "", "")]])
def test_no_usable_vectors_give_no_rows(spark, rows):
    found, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
    assert found.count() == 0 and books.size == 0


def test_vectors_of_mixed_lengths_are_refused(spark):
    table = spark.createDataFrame([(1, [0.5] * 8, 1, 0, "", ""), (2, [0.5] * 12, 1, 0, "", "")], SCHEMA)
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(table)


def test_curve_visits_every_cell_by_steps_of_one():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = vector_codes.hilbert_index(cells, 3)
    path = cells[np.argsort(order)]
    assert sorted(order) == list(range(512)) and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shortlist_holds_every_nearest_entry():
    draw = np.random.default_rng(5)
    for _ in range(50):
        book = draw.integers(-40, 40, (30, 3))
        points = draw.integers(-6, 6, (40, 3)) + draw.integers(-30, 30, 3)
        short = vector_codes.shortlist(points.min(axis=0), points.max(axis=0), book)
        index, _ = vector_codes.nearest_entries(points, book)
        assert set(index) <= set(short)


def test_corpus_embeddings_sum_errors_by_label(spark, sf0001):
    rows = vector_codes.embedding_codes(spark, sf0001).collect()
    table = {r.vec_id: r for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    expected, books = plain_codes([(r.vec_id, r.embedding) for r in table.values()])
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected
    sums = {}
    for i, (_, error) in expected.items():
        sums[table[i].label] = sums.get(table[i].label, 0) + error
    assert all(r.label_error == sums[table[r.vec_id].label] for r in rows)
    assert {r.codebooks_sha256 for r in rows} == {vector_codes.codebooks_digest(np.array(books))}
