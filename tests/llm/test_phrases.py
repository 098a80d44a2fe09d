"""Phrase mining against a plain count of all phrases, on small texts made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tandem.llm import phrases

SCHEMA = "doc_id long, text string, lang string, group string, n long"


def plain_phrases(docs, min_count, top):
    counts, sizes = Counter(), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for m in range(1, 6):
                counts.update((lang, tuple(words[i:i + m])) for i in range(len(words) - m + 1))
    often = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= min_count}
    found = {}
    for (lang, words), a in often.items():
        if any(g == lang and len(w) > len(words) and b >= a and any(w[i:i + len(words)] == words for i in range(len(w)))
               for (g, w), b in often.items()):
            continue
        n = sizes[lang]
        cuts = [(1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        row = (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], n)
        found.setdefault(lang, []).append(row)
    return sorted((lang, i + 1, p.decode(), -a, l, r, n, -s) for lang, rows in found.items()
                  for i, (s, a, p, l, r, n) in enumerate(sorted(rows)[:top]))


def texts():
    draw = random.Random(11)
    words = ["new", "York", "city", "of", "light", "Ärger", "ärger", "中文", "\x1cx", "a", "the", "river"]
    piece = lambda: " ".join(draw.choices(words, weights=range(1, 13), k=draw.randint(0, 12)))
    docs = [("".join(piece() + draw.choice([". ", "\n", "\x0b", " ; ", ",", " \t"]) for _ in range(6)), draw.choice(["en", "de", None, "und"]))
            for _ in range(150)]
    docs += [(None, "en"), ("", None), (" . ", "fr"), ("one two three four five six seven eight " * 900, "long")]
    return docs + docs[:20]


@pytest.mark.parametrize("slot_bits", [4, 20])  # with 16 slots, every sequence passes the filter
def test_phrases_equal_a_plain_count(spark, slot_bits, monkeypatch):
    monkeypatch.setattr(phrases, "_SECTION", 500)
    docs = spark.createDataFrame([(i, t, lang, "x", 0) for i, (t, lang) in enumerate(texts())], SCHEMA).repartition(5)
    found = phrases.best_phrases(phrases.phrase_counts(docs, min_count=5, slot_bits=slot_bits), top=40).collect()
    assert sorted(map(tuple, found)) == plain_phrases(texts(), 5, 40)


def test_large_counts_are_exact(spark):
    a, l, r, n = 10**12, 3 * 10**12 + 1, 2 * 10**12 + 7, 10**15 + 3
    counts = spark.createDataFrame([("en", 0, "", n), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)],
                                   "group string, size int, phrase string, n long")
    assert [x.score for x in phrases.best_phrases(counts).collect()] == [1000 * a * n // (l * r)]


def test_empty_tables_and_rare_words_give_no_phrases(spark, tmp_path):
    for rows in ([], [(1, "a b c", "en", "x", 0)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        docs.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        assert phrases.corpus_phrases(spark, str(tmp_path)).count() == 0
