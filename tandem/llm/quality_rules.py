"""Quality filter by weak supervision: rules vote or abstain, and expectation-maximisation weighs them."""

from __future__ import annotations

import re
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.llm.common import stored, utf8

WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_ODD_END = re.compile(rb"[#*$%&|<>!?]+(?=[\x20\x09-\x0D]|\Z)")

# Measures taken of each text.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper",
            "n_marks", "n_odd_ends", "n_echoes", "n_distinct")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of `window` words found twice or more in the text, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = (runs ^ ids[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    order = np.sort(runs)
    if not (order[1:] == order[:-1]).any():
        return 0
    # Equal hashes only point at candidates: number the words, then runs of 2, 4 and 8, exactly.
    number: dict[bytes, int] = {}
    exact, length = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)), 1
    while length < window:
        step = min(length, window - length)
        exact = np.unique(exact[:len(exact) - step] * (len(words) + 1) + exact[step:], return_inverse=True)[1]
        length += step
    twice = np.bincount(exact)[exact] > 1
    ends = np.zeros(len(words) + 1, np.int64)
    ends[:n] += twice
    ends[window:] -= twice
    return int((np.cumsum(ends) > 0).sum())


def measures_of(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = text.split()
    body = b"".join(words)
    chars = body.decode("utf-8", "replace")
    lines = [line for line in text.split(b"\n") if line.split()]
    symbols = len(body) - len(body.translate(None, _SYMBOLS))
    marks = body.count(b"!") + body.count(b"?")
    return (len(words), len(chars), symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines),
            _capitals(chars), marks, len(_ODD_END.findall(text)) if symbols or marks else 0,
            sum(map(eq, words, words[1:])), len(set(words)))


def _capitals(chars: str) -> int:
    lower = chars.lower()
    if len(lower) != len(chars):  # some capitals become two characters
        return sum(c.isupper() for c in chars)
    points = [np.frombuffer(c.encode("utf-32-le", "surrogatepass"), np.uint32) for c in (chars, lower)]
    return int((points[0] != points[1]).sum())


def _measure(texts: pa.Array) -> pa.Array:
    rows = np.array([measures_of(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(MEASURES))], list(MEASURES))


def base_failed(m: Column) -> Column:
    """Hard limits: fewer than 20 words, or over 30% of the words in repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def rules(m: Column) -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains. Every kind of junk draws objections from two rules or more."""

    def vote(share: Column, good: float, bad: float) -> Column:
        return F.when(share >= bad, -1).when(share <= good, 1).otherwise(0)

    words = F.greatest(m["n_words"], F.lit(1))
    mean = m["word_chars"] / words
    variety = m["n_distinct"] / F.sqrt(words)
    return {
        "word_length": F.when((mean < 2) | (mean > 15), -1).when((mean >= 3) & (mean <= 10), 1).otherwise(0),
        "symbols": vote(m["n_symbols"] / words, 0.01, 0.1),
        "odd_word_ends": vote(m["n_odd_ends"] / words, 0.02, 0.15),
        "capitals": vote(m["n_upper"] / F.greatest(m["word_chars"], F.lit(1)), 0.1, 0.3),
        "exclamations": vote(m["n_marks"] / words, 0.05, 0.2),
        "echoes": vote(m["n_echoes"] / words, 0.05, 0.2),
        "variety": F.when(variety < 2.5, -1).when(variety >= 3.5, 1).otherwise(0),
        "repeated_passages": vote(m["n_repeat_words"] / words, 0.0, 0.25),
        "repeated_lines": F.when(m["n_lines"] < 4, 0).otherwise(
            vote(m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.1, 0.4)),
    }


def rated(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct column with the text's measures and its votes; a column of that name is replaced.

    A null text counts as empty: no words, so it fails the hard limits.
    """
    measure = F.arrow_udf(_measure, f"struct<{', '.join(f'{m}: long' for m in MEASURES)}>")
    measured = docs.withColumn(into, measure(utf8(text)))
    votes = F.array(*[v.cast("int") for v in rules(F.col(into)).values()])
    return measured.withColumn(into, F.col(into).withField("votes", votes))


def learn_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Estimate each rule's accuracy by expectation-maximisation; return log odds.

    patterns: one row per distinct combination of votes; counts: documents with it.
    A rule that votes is right with one probability on good and another on bad
    documents; abstaining says nothing. Returns the prior log odds of good and, for
    each rule, what a vote of -1, 0 or 1 adds to them. The first guess takes a
    document as bad if any rule objects, and an objection can never speak for a
    document, so the classes do not swap.
    """
    bad_votes, good_votes = (patterns < 0).astype(float), (patterns > 0).astype(float)
    good = np.where(bad_votes.any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        objects = []  # for good and for bad documents: how often each rule objects when it votes
        for share in (counts * good, counts * (1 - good)):
            against, in_favour = share @ bad_votes, share @ good_votes
            objects.append((against + 1) / (against + in_favour + 2))
        on_good = np.minimum(objects[0], objects[1])
        against = np.log(on_good) - np.log(objects[1])
        in_favour = np.log1p(-on_good) - np.log1p(-objects[1])
        prior = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        new = 1 / (1 + np.exp(-np.clip(prior + bad_votes @ against + good_votes @ in_favour, -500, 500)))
        done, good = np.abs(new - good).max() < 1e-9, new
        if done:
            break
    return float(prior), np.column_stack([against, np.zeros_like(against), in_favour])


def with_posterior(rated_docs: DataFrame, column: str = "quality") -> DataFrame:
    """Add the fields `probability` (of being good) and `kept` to the struct column.

    The votes of all documents that pass the hard limits are counted by combination, of
    which there are 3 to the number of rules at most; only these counts reach the driver.
    """
    seen = rated_docs.where(~base_failed(F.col(column))).groupBy(F.col(column)["votes"].alias("votes")).count().collect()
    m = F.col(column)
    if not seen:
        return rated_docs.withColumn(column, m.withField("probability", F.lit(0.0)).withField("kept", F.lit(False)))
    prior, weights = learn_weights(np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], float))
    odds = F.lit(prior)
    for i, (bad, none, good) in enumerate(weights.tolist()):
        vote = m["votes"][i]
        odds = odds + F.when(vote < 0, bad).when(vote > 0, good).otherwise(none)
    probability = 1 / (1 + F.exp(-odds))
    return rated_docs.withColumn(column, m.withField("probability", probability)
                                 .withField("kept", ~base_failed(m) & (probability >= 0.5)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents that pass the hard limits and are probably good, with all their columns.

    The rated documents are written once, so no text is measured twice.
    """
    name = "_quality"
    while name in docs.columns:
        name += "_"
    judged = with_posterior(stored(rated(docs, text, name), "rated"), name)
    return judged.where(F.col(name)["kept"]).drop(name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures, probability and verdict of every document of the corpus."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    judged = with_posterior(stored(rated(docs).select("doc_id", "quality"), "rated"))
    q = F.col("quality")
    return judged.select("doc_id", q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"),
                         q["n_symbols"].alias("n_symbols"), q["n_dup_lines"].alias("n_dup_lines"),
                         q["n_repeat_words"].alias("n_repeat_words"), base_failed(q).alias("base_failed"),
                         q["kept"].alias("kept"), q["probability"].alias("probability"))
