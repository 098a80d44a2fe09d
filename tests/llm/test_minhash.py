"""Fingerprints against the true share of common shingles, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tandem.llm import minhash

SCHEMA = "a string, b string, fingerprint_words string, words string"


def shingles(text, size=5):
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def pairs():
    """Texts of many lengths, of which the second keeps a part of the first."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    rows = []
    for length in (8, 40, 300, 3000):
        for kept in (0.0, 0.3, 0.6, 0.9, 1.0):
            for _ in range(25):
                text = [word() for _ in range(length)]
                cut = int(length * kept)
                rows.append((" ".join(text), " ".join(text[:cut] + [word() for _ in range(length - cut)])))
    return rows


def compared(spark, rows):
    table = spark.createDataFrame([(a, b, "x", "y") for a, b in rows], SCHEMA)
    both = minhash.with_fingerprint(minhash.with_fingerprint(table, "a", "left"), "b", "right")
    return both.select("a", "b", minhash.likeness("left", "right").alias("like"), minhash.as_text("left").alias("text"),
                       minhash.as_text("right").alias("other"), "words", "fingerprint_words").collect()


def test_likeness_is_close_to_the_true_share(spark):
    by_length = {}
    for r in compared(spark, pairs()):
        x, y = shingles(r.a), shingles(r.b)
        by_length.setdefault(len(r.a.split()), []).append(r.like - len(x & y) / len(x | y))
    for length, errors in by_length.items():
        assert abs(sum(errors) / len(errors)) < (0.04 if length > 8 else 0.08)
        assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < (0.05 if length > 40 else 0.2)


def test_odd_texts(spark):
    rows = [(None, ""), (" \t\n", None), ("One", "one"), ("a b", "a  b\n"), ("x" * 100_000, "x" * 100_000), (None, "one two three"),
            ("ab " * 200_000, "ab " * 6)]
    got = compared(spark, rows)
    assert [r.like for r in got[:5]] == [1.0] * 5 and got[5].like < 0.15 and got[6].like == 1.0
    assert got[0].text == "0" * 256 and got[0].words == "y" and got[0].fingerprint_words == "x"
    assert all(len(r.text) == 256 for r in got) and all((r.text == r.other) == (r.like == 1.0) for r in got)


def test_empty_table(spark):
    assert compared(spark, []) == []


@pytest.mark.parametrize("filled", [1, 5, 60])
def test_fingerprints_do_not_depend_on_partitions(spark, filled):
    text = " ".join(f"w{i}" for i in range(filled + 4))
    table = spark.createDataFrame([(text,)], "text string")
    first, again = (minhash.with_fingerprint(t).select(F.col("fingerprint")).first()[0] for t in (table, table.repartition(3)))
    assert first == again and any(first)
