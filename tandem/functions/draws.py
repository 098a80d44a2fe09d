"""Repeatable pseudo-random draws computed from data, not from partitioning.

`F.rand(seed)` depends on how rows are split into partitions, so a rerun
after a repartition draws differently. A draw here is a hash of the seed, a
tag naming its purpose and the row's key: the same inputs give the same
value on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_BITS = 32


def _digest(tag: str, key: Column, seed: int | str) -> Column:
    return F.sha2(F.concat(F.lit(f"{seed}:{tag}:"), key.cast("string")), 256)


def draw(tag: str, key: Column | str, seed: int | str) -> Column:
    """Integer in [0, 2^32): the first 8 hex digits of sha256('seed:tag:key')."""
    col = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substr(_digest(tag, col, seed), F.lit(1), F.lit(8)), 16, 10).cast("bigint")


def uniform_open(tag: str, key: Column | str, seed: int | str) -> Column:
    """Double in (0, 1) from 52 bits of the digest."""
    col = F.col(key) if isinstance(key, str) else key
    bits = F.conv(F.substr(_digest(tag, col, seed), F.lit(1), F.lit(13)), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2**52))


def choice(tag: str, key: Column | str, seed: int | str, values: list) -> Column:
    """One of `values`, uniformly, by the draw."""
    d = draw(tag, key, seed)
    return F.element_at(F.array(*[F.lit(v) for v in values]), (d % len(values) + 1).cast("int"))


def date_between(tag: str, key: Column | str, seed: int | str, start: str, days: int) -> Column:
    """Uniform date in [start, start + days)."""
    d = draw(tag, key, seed)
    return F.date_add(F.lit(start).cast("date"), (d % days).cast("int"))


def uuid4(tag: str, key: Column | str, seed: int | str) -> Column:
    """Version-4 UUID in canonical lower-case text, derived from the digest."""
    col = F.col(key) if isinstance(key, str) else key
    h = _digest(tag, col, seed)

    def part(pos: int, n: int) -> Column:
        return F.substr(h, F.lit(pos), F.lit(n))

    variant_index = (F.conv(part(17, 1), 16, 10).cast("int") % 4) + 1
    variant = F.substr(F.lit("89ab"), variant_index, F.lit(1))
    return F.concat_ws(
        "-",
        part(1, 8),
        part(9, 4),
        F.concat(F.lit("4"), part(14, 3)),
        F.concat(variant, part(18, 3)),
        part(21, 12),
    )
