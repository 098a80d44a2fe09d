"""Fingerprints of documents whose agreement tells how many word shingles two texts share.

One hash of each shingle is enough: its upper bits choose a bin, and each bin keeps its
smallest hash. Bins without a shingle borrow from another bin, each in a fixed random order of its own,
so alike texts borrow alike. Of every bin only the low bits are stored.
All of it runs inside Spark's SQL functions.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.llm.common import BLANKS

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
STORED_BITS = 4
# Bins that an empty bin asks one by one before it looks at all filled ones.
TRIES = 24

_PER_LONG = 64 // STORED_BITS
_REST = (1 << 64 - BIN_BITS) - 1
_BLANK = "\x20\x09\x0a\x0b\x0c\x0d"


def _lenders() -> list[list[int]]:
    """For each try, the bin that every bin asks."""
    draw = random.Random(BINS)
    orders = [draw.sample(range(BINS), TRIES) for _ in range(BINS)]
    return [list(column) for column in zip(*orders)]


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of a text column: 256 bins of 4 bits, packed into an array of 16 longs.

    Letters are lower-cased. Texts with fewer words than a shingle are one shingle. Null, empty and
    blank texts have no shingles and a fingerprint of zeros. Equal texts have equal fingerprints.
    """
    words, hashes, bins = f"{into}_words", f"{into}_hashes", f"{into}_bins"
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_BLANK))
    docs = docs.withColumn(words, F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS)))

    # Each bin also gets the largest hash it can hold, so that none is missing after sorting.
    guards = F.array(*[F.lit((b << 64 - BIN_BITS) | _REST).cast("long") for b in range(-BINS // 2, BINS // 2)])
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1)))
    shingles = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, shingle_words)]))
    docs = docs.withColumn(hashes, F.sort_array(F.concat(shingles, guards)))

    bin_of = lambda h: F.shiftright(h, 64 - BIN_BITS)
    smallest = F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1))))
    docs = docs.withColumn(bins, F.transform(smallest, lambda h: F.when(h.bitwiseAND(F.lit(_REST)) != _REST, h)))

    # Tries are made in turn and end at the first filled bin.
    tries = [F.array(*map(F.lit, column)) for column in _lenders()]
    filled = F.filter(bins, lambda h: h.isNotNull())
    last = lambda i: F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(i, bin_of(h)), h.alias("h"))))["h"]
    full = F.transform(bins, lambda h, i: F.coalesce(h, *[F.get(bins, F.get(t, i)) for t in tries], last(i), F.lit(0).cast("long")))
    docs = docs.withColumn(bins, full)
    low = lambda h: h.bitwiseAND(F.lit((1 << STORED_BITS) - 1).cast("long"))
    packed = F.transform(F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)), lambda j: F.aggregate(
        F.slice(bins, j * _PER_LONG + 1, F.lit(_PER_LONG)), F.lit(0).cast("long"), lambda acc, h: F.shiftleft(acc, STORED_BITS).bitwiseOR(low(h))))
    return docs.withColumn(into, packed).drop(words, hashes, bins)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1.

    Unlike bins still agree in their stored bits once in 16 times, which is taken out. For texts with
    half of their shingles in common, the standard error is 0.03.
    """
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    ones = F.lit(sum(1 << i for i in range(0, 64, STORED_BITS)))

    def unlike(i: int) -> Column:
        differ = a[i].bitwiseXOR(b[i])
        any_bit = reduce(Column.bitwiseOR, [F.shiftright(differ, j) for j in range(1, STORED_BITS)], differ)
        return F.bit_count(any_bit.bitwiseAND(ones))

    agree = 1 - reduce(Column.__add__, map(unlike, range(BINS // _PER_LONG))) / F.lit(float(BINS))
    chance = 1 / (1 << STORED_BITS)
    return F.greatest((agree - chance) / (1 - chance), F.lit(0.0))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0")), ""))
