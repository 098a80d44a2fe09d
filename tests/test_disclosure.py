"""Risky column sets and k-anonymous groups against plain versions, on rows made up for the tests."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tandem.operators.disclosure import anonymous_groups, latest_with_ties, risky_sets
from tandem.plans import governance

COLUMNS = ["b", "a", "c", "d"]


def plain_risky(rows, share):
    people = {r[0] for r in rows}
    found = {}
    for size in range(1, len(COLUMNS) + 1):
        for names in itertools.combinations(sorted(COLUMNS), size):
            if any(set(f) <= set(names) for f in found):
                continue
            holders = defaultdict(set)
            for r in rows:
                holders[tuple(r[1 + COLUMNS.index(c)] for c in names)].add(r[0])
            single = {next(iter(h)) for h in holders.values() if len(h) == 1}
            if len(single) > share * len(people):
                found[names] = len(single)
    return found, len(people)


@pytest.mark.parametrize("share", [0.0, 0.05, 0.4])
def test_risky_sets_equal_all_sets_tried(spark, share):
    draw = random.Random(4)
    rows = [(i % 190, draw.choice([None, 1, 2]), draw.randint(0, 12), draw.choice("xyz"), draw.choice(["", None, "é", "é"])) for i in range(200)]
    table = spark.createDataFrame(rows + rows[:5], "id long, b int, a int, c string, d string")
    found, people = risky_sets(table, "id", COLUMNS, share)
    assert (dict(found), people) == plain_risky(rows, share)


def test_tied_latest_records_all_count(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "c"), (2, 1, "d")], "id long, created_at long, x string")
    assert sorted(r.x for r in latest_with_ties(rows).collect()) == ["a", "b", "d"]


def people(n, seed=1):
    draw = random.Random(seed)
    rows = [(f"u{draw.randint(0, int(n * 0.97))}", draw.choice([None, *range(18, 70)]), draw.choice(["France", "Peru", "Peru", "Peru", "Togo", "Japan"]))
            for _ in range(n)]
    return rows


@pytest.mark.parametrize("k", [1, 7, 40, 601])
def test_groups_hold_k_people_and_cannot_be_split(spark, k):
    table = spark.createDataFrame(people(600), "unit string, age int, country string")
    rows = anonymous_groups(table, "unit", k).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.age_from, r.age_to, tuple(r.countries)].append(r)
    assert len(rows) == (600 if k <= 40 else 0)
    low = lambda age: -1 if age is None else age
    for (first, last, countries), own in groups.items():
        ages = sorted({low(r.age) for r in own})
        assert (low(first), low(last), countries) == (ages[0], ages[-1], tuple(sorted({r.country for r in own})))
        sides = [lambda r, a=a: low(r.age) <= a for a in ages] + [lambda r, c=c: r.country == c for c in countries]
        assert len({r.unit for r in own}) >= k
        for side in sides:
            assert min(len({r.unit for r in own if side(r)}), len({r.unit for r in own if not side(r)})) < k


def test_groups_lose_less_than_fixed_age_bands(spark, data_dir):
    """Average width of the released ages against bands of ten years by country, of which many are too small."""
    root = f"{data_dir}/sf0.1"
    rows = governance.k_anonymous_customers(spark, root, "test-salt")
    sizes = rows.groupBy("age_from", "age_to", "countries").agg(F.count_distinct("hashed_email").alias("n")).agg(F.min("n"), F.count("*")).first()
    users = spark.read.parquet(f"{root}/shop_users.parquet")
    bands = users.groupBy(F.floor(F.col("age") / 10), "country").agg(F.count_distinct("email").alias("n")).where("n >= 110").count()
    assert sizes[0] >= 110 and sizes[1] > bands


def test_risky_sets_of_customers(spark, sf0001):
    rows = governance.risky_column_sets(spark, sf0001, ["gender", "age", "country", "street_address"]).collect()
    assert "street_address" in {r.column_set for r in rows} and all(r.singled_out > 0.01 * r.customers for r in rows)
