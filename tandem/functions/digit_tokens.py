"""Tokens that look like the numbers they stand for, and can be turned back with the key.

A number's digits are cut in two halves that take turns in being shifted by a keyed hash of
the other one (a Feistel network). Each step can be undone, so numbers of a length and tokens of that length
correspond one to one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tandem.functions.crypto import hmac_sha256

ROUNDS = 10


def _keyed(key: bytes, *parts: Column) -> Column:
    """Whole number below 2^60 from an HMAC of the parts."""
    message = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substr(F.hex(hmac_sha256(F.encode(message, "UTF-8"), key)), F.lit(1), F.lit(15)), 16, 10).cast("long")


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10.0), digits).cast("long")


def _permuted(digits: Column, key: bytes, back: bool) -> Column:
    """Another text of as many digits; `back` undoes it."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    number = lambda text: F.coalesce(text.try_cast("long"), F.lit(0).cast("long"))
    state = lambda x, y, nx, ny: F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"), nx.cast("int").alias("nx"), ny.cast("int").alias("ny"))

    def forth_step(s: Column, i: Column) -> Column:
        return state(s["y"], F.pmod(s["x"] + _keyed(key, i, s["ny"], s["y"]), _power(s["nx"])), s["ny"], s["nx"])

    def back_step(s: Column, i: Column) -> Column:
        return state(F.pmod(s["y"] - _keyed(key, i, s["nx"], s["x"]), _power(s["ny"])), s["x"], s["ny"], s["nx"])

    turns = F.sequence(F.lit(ROUNDS), F.lit(1)) if back else F.sequence(F.lit(1), F.lit(ROUNDS))
    start = state(number(F.left(digits, half)), number(F.right(digits, size - half)), half, size - half)
    text = F.aggregate(turns, start, back_step if back else forth_step,
                       lambda s: F.concat(F.lpad(s["x"].cast("string"), s["nx"], "0"), F.lpad(s["y"].cast("string"), s["ny"], "0")))
    # A single digit has no halves: its token is its rank among the keyed hashes of all ten.
    ten = F.sequence(F.lit(0), F.lit(9))
    rank = lambda d: F.size(F.filter(ten, lambda other: _keyed(key, other) < _keyed(key, d)))
    one = number(digits)
    single = F.filter(ten, lambda d: rank(d) == one)[0] if back else rank(one)
    return F.when(size == 1, single.cast("string")).otherwise(text)


def _signed(text: Column, key: bytes, back: bool) -> Column:
    digits = F.ltrim(text, F.lit("-"))
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), _permuted(digits, key, back))


def number_token(number: Column, key: bytes) -> Column:
    """Token of a whole number: as many digits, leading zeros kept, a minus sign in front; NULL stays NULL."""
    return _signed(number.cast("string"), key, back=False)


def token_number(token: Column, key: bytes) -> Column:
    """The number of a token made with the same key."""
    return _signed(token, key, back=True).cast("long")
