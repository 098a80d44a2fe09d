"""Phrases whose words stand together more often than chance would have it.

Only one window starts at each word: the longest one, padded where its piece of text ends.
Spark's ROLLUP then sums the windows by ever shorter beginnings, which gives the counts of all
shorter phrases without listing those anywhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandem.llm.common import stored, utf8
from tandem.sources.storage import written_once

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# Before phrases are counted, pairs and triples of words are counted in 2**SLOT_BITS slots each. All tasks
# know the slots that reach the minimum, as bitmaps of 32 MB whatever the size of the corpus.
SLOT_BITS = 28
FILTERED = (2, 3)

# Phrases never cross these characters.
_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_END = b"\xff"  # occurs in no UTF-8 text
_MARK_ENDS = bytes.maketrans(_ENDS, _END * len(_ENDS))
_AFTER_END = re.compile(rb"[" + _ENDS + rb"]")
_SECTION = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _sections(text: bytes) -> Iterator[bytes]:
    """A text in sections of about a megabyte, cut only where no phrase crosses."""
    at = 0
    while len(text) - at > _SECTION and (end := _AFTER_END.search(text, at + _SECTION)):
        yield text[at:end.end()]
        at = end.end()
    yield text[at:]


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, list]]:
    """Words of many texts at once: (ids, group of each word, words by id, groups). Id 0 ends a piece."""

    def block() -> tuple:
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), np.repeat(owners, sizes), encoded.dictionary, list(groups)

    words, sizes, owners, groups, held = [_END], [1], [0], {"": 0}, 0
    for batch in batches:
        for group, text in zip(batch.column("group").to_pylist(), batch.column("text")):
            for section in _sections(text.as_py()):
                found = section.lower().translate(_MARK_ENDS).replace(_END, b" \xff ").split()
                words += found
                words.append(_END)
                sizes.append(len(found) + 1)
                owners.append(groups.setdefault(group, len(groups)))
                held += len(section)
                if held > _SECTION:
                    yield block()
                    words, sizes, owners, groups, held = [_END], [1], [0], {"": 0}, 0
    yield block()


def _slots(ids: np.ndarray, group: np.ndarray, words: pa.Array, groups: list, bits: int, filters: list) -> list[np.ndarray]:
    """Slot of the 2 words from each position on, of the 3 words, and so on; -1 where no phrase can be frequent.

    There is one more entry than filters: a sequence is given up if a shorter one inside it is in no full slot.
    """
    digest = lambda items: np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))
    own, sequence = digest(words.to_pylist())[ids], digest(groups)[group]
    able, found = ids > 0, []
    for size in range(2, len(filters) + 3):
        sequence = (sequence[:-1] + own[size - 2:-1]) * _MIX[0] if size == 2 else sequence[:-1]
        sequence = (sequence ^ own[size - 1:]) * _MIX[1]
        able = able[:-1] & able[1:]
        slots = np.where(able, (sequence >> np.uint64(64 - bits)).astype(np.int64), -1)
        found.append(slots)
        if size - 2 < len(filters):
            able = able & (filters[size - 2][slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
    return found


def _count_slots(bits: int, known: list):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [f.value for f in known]
        for block in _word_blocks(batches):
            slots, n = np.unique(_slots(*block, bits, filters)[-1], return_counts=True)
            new = slots >= 0
            yield pa.RecordBatch.from_arrays([pa.array(slots[new]), pa.array(n[new])], ["slot", "n"])

    return run


def full_slots(texts: DataFrame, min_count: int, bits: int, known: list) -> np.ndarray:
    """Bitmap of the slots hit at least `min_count` times by sequences one word longer than the known filters'.

    A sequence that occurs that often has its slot set. Few others do, while there are
    not many more words than slots times `min_count`.
    """
    slots = texts.mapInArrow(_count_slots(bits, known), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    full = slots.where(F.col("n") >= min_count).select((F.col("slot") + 1).alias("slot"))
    maps = full.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros(max(1 << bits - 3, 4096), np.uint8)
    for r in maps.toLocalIterator():
        bitmap[(r.bucket - 1) * 4096:r.bucket * 4096] = np.frombuffer(r.bits, np.uint8)
    return bitmap


def _windows(known: list, bits: int, longest: int):
    """The longest window at each word, cut before the first pair or triple that is too rare for any phrase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [f.value for f in known]
        names = ["group", *(f"w{i}" for i in range(1, longest + 1)), "n"]
        for ids, group, words, groups in _word_blocks(batches):
            frequent = []  # by size from 2 on: does a frequent sequence start here?
            for slots, bitmap in zip(_slots(ids, group, words, groups, bits, filters), filters):
                full = (slots >= 0) & (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
                frequent.append(np.r_[full, np.zeros(len(ids) + longest - len(full), bool)])
            length = np.ones(len(ids), np.int64)
            more = np.ones(len(ids), bool)
            for size in range(2, longest + 1):  # the last words of a window must be frequent together
                known_size = min(size, len(filters) + 1)
                more = more & frequent[known_size - 2][size - known_size:][:len(ids)]
                length += more
            named = pa.array(groups, pa.string())
            alone = np.flatnonzero((length == 1) & (ids > 0))
            single, n = np.unique(group[alone] * len(words) + ids[alone], return_counts=True)
            none = pa.nulls(len(n), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [named.take(pa.array(single // len(words))), words.take(pa.array(single % len(words))), *[none] * (longest - 1), pa.array(n)],
                names)
            first = np.flatnonzero(length > 1)
            columns = [words.take(pa.array(ids[np.minimum(first + i, len(ids) - 1)], mask=length[first] <= i)) for i in range(longest)]
            yield pa.RecordBatch.from_arrays(
                [named.take(pa.array(group[first])), *columns, pa.array(np.ones(len(first), np.int64))], names)

    return run


def phrase_counts(docs: DataFrame, group: str = "lang", text: str = "text", longest: int = LONGEST,
                  min_count: int = MIN_COUNT, slot_bits: int = SLOT_BITS) -> DataFrame:
    """Occurrences of words and phrases by group: (group, size, phrase, n).

    Words and phrases below `min_count` are left out. The row of size 0 counts all words of the group.
    Null texts have no words; groups without words give no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(group), F.lit("und")).alias("group"), utf8(text).alias("text"))
    known: list = []
    for _ in FILTERED:
        known.append(spark.sparkContext.broadcast(full_slots(texts, min_count, slot_bits, known)))
    columns = [f"w{i}" for i in range(1, longest + 1)]
    windows = texts.mapInArrow(_windows(known, slot_bits, longest),
                               f"group string, {', '.join(f'{c} binary' for c in columns)}, n long")
    sums = windows.rollup("group", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    size = F.lit(longest) - F.bit_count("summed")
    words = F.array_compact(F.array(*[F.col(c).cast("string") for c in columns]))
    found = sums.select("group", size.alias("size"), words.alias("words"), "n")
    return found.where((F.col("size") >= 0) & (F.size("words") == F.col("size")) & ((F.col("n") >= min_count) | (F.col("size") == 0))
                       ).select("group", "size", F.concat_ws(" ", "words").alias("phrase"), "n")


def best_phrases(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The phrases of each group that hold together best: (group, rank, phrase, a, l, r, n, score).

    A phrase is as strong as its weakest cut: with a occurrences, n words in all and parts that occur l and r
    times, a cut scores floor(1000 * a * n / (l * r)). Phrases that only occur inside a longer one are left out.
    """
    words = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    phrases = counts.where("size > 1").select("group", "size", "phrase", words.alias("words"), F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "group", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    known = lambda side, n: counts.where("size > 0").select("group", F.col("phrase").alias(side), F.col("n").alias(n))
    all_words = counts.where("size = 0").select("group", "n")
    scored = cuts.join(known("left", "l"), ["group", "left"]).join(known("right", "r"), ["group", "right"]).join(all_words, "group")
    # Decimals hold the products exactly: 1000 * a * n stays below 10^38 for up to 10^17 words.
    score = F.expr("(cast(a as decimal(19, 0)) * n * 1000) div (cast(l as decimal(19, 0)) * r)")
    weakest = scored.withColumn("score", score).groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select("group", F.col("a").alias("longer"), F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    outer = inner.groupBy("group", "phrase").agg(F.max("longer").alias("longer"))
    own = weakest.join(outer, ["group", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    counts = phrase_counts(spark.read.parquet(f"{root}/documents.parquet"))
    with written_once(counts, "phrase-counts") as path:
        found = best_phrases(spark.read.schema(counts.schema).parquet(path))
        return stored(found.withColumnRenamed("group", "lang"), "phrases")
