"""Pseudonymisation: salted hashes on both sides, the partner hash function, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.functions.hashing import normalized_hash, salted_hash


def with_hashed_email(df: DataFrame, salt: str, email: str = "email", out: str = "hashed_email",
                      normalize: bool = False) -> DataFrame:
    """Add (or replace) the salted hash of the email column."""
    fn = normalized_hash if normalize else salted_hash
    return df.withColumn(out, fn(F.col(email), salt))


def fill_hashes(df: DataFrame, salt: str, overwrite: bool = False) -> DataFrame:
    """Add `hashed_email` if absent and fill only its NULLs (or every value with `overwrite`).

    Existing values stay, even if made with another salt; a NULL email keeps
    a NULL hash. `_filled` marks the rows this call changed.
    """
    new = salted_hash(F.col("email"), salt)
    if "hashed_email" not in df.columns:
        df = df.withColumn("hashed_email", F.lit(None).cast("string"))
    old = F.col("hashed_email")
    value = new if overwrite else F.coalesce(old, new)
    changed = (old.isNull() & new.isNotNull()) | (F.lit(overwrite) & ~old.eqNullSafe(new))
    cols = [value.alias(c) if c == "hashed_email" else F.col(c) for c in df.columns]
    return df.select(*cols, changed.alias("_filled"))


def coverage(df: DataFrame, col: str = "hashed_email") -> DataFrame:
    """total_rows, hashed_rows and unique_hashes of one table (copies count)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.col(col)).alias("hashed_rows"),
        F.count_distinct(F.col(col)).alias("unique_hashes"),
    )


def hash_audit(df: DataFrame, salt: str) -> DataFrame:
    """Coverage of stored hashes, plus hashes made with another salt and missing ones."""
    expected = salted_hash(F.col("email"), salt)
    stored = F.col("hashed_email")
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(stored).alias("hashed_rows"),
        F.count_distinct(stored).alias("unique_hashes"),
        F.count_if(stored.isNotNull() & ~stored.eqNullSafe(expected)).alias("stale_hashes"),
        F.count_if(stored.isNull() & F.col("email").isNotNull()).alias("missing_hashes"),
    )


class HashFunction:
    """The partner's on-demand hash function: table of emails in, (email, hashed_email) out.

    The salt stays inside the function and is never returned. Output has one
    row per input row, duplicates kept; no fan-out.
    """

    def __init__(self, salt: str, owner: str = "provider"):
        if not salt:
            raise ValueError("a non-empty salt is required")
        self._salt = salt
        self.owner = owner

    def __call__(self, table: DataFrame) -> DataFrame:
        if "email" not in table.columns:
            raise ValueError("the hash function needs a table with an email column")
        if dict(table.dtypes)["email"] != "string":
            raise ValueError("the email column must be a string")
        return table.select(F.col("email"), salted_hash(F.col("email"), self._salt).alias("hashed_email"))

    def __repr__(self) -> str:
        return f"HashFunction(owner={self.owner!r})"


# The only routine a provider may offer in the clean room.
OFFERED_FUNCTIONS = ("hash_tvf",)


def offer_function(name: str, salt: str) -> HashFunction:
    if name not in OFFERED_FUNCTIONS:
        raise ValueError(f"only {list(OFFERED_FUNCTIONS)} may be offered, not {name!r}")
    return HashFunction(salt)


def join_back(table: DataFrame, fn: HashFunction, distinct: bool = False) -> DataFrame:
    """Attach the function's output to its own input by byte-equal email.

    Duplicates are kept on both sides, so an email held by k rows yields k*k
    rows; NULL emails never match. With `distinct`, the function's output is
    reduced to distinct (email, hash) pairs first: each input row then gets
    its hash once, which is all that distinct counts need, and no email
    multiplies its rows.
    """
    hashed = fn(table).withColumnRenamed("email", "_h_email")
    if distinct:
        hashed = hashed.distinct()
    return table.join(hashed, table["email"] == hashed["_h_email"], "inner").drop("_h_email")
