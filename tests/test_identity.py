"""Salted hashes, filling and auditing stored hashes, and the partner hash function."""

import pytest
from pyspark.sql import functions as F

from tandem.functions.hashing import normalized_hash, salted_hash
from tandem.operators.identity import HashFunction, fill_hashes, hash_audit, join_back, offer_function

SALT = "test-salt"


def test_hash_vectors(spark):
    df = spark.createDataFrame([("a@example.com",), ("A@example.com",), ("",), (None,)], "email string")
    got = [r.h for r in df.select(salted_hash(F.col("email"), SALT).alias("h")).collect()]
    assert got == [
        "ywYviCOZCCH/eo6e5gd1bEz1OAzI/ddyNapm1EHGKBY=",
        "Xw+Pom+lmuLp+NXLJtVyo/m/B3V7Bb2MeCLA1hYfAII=",
        "CHKANX39xaMXfhe3Qkx9+x6rLQi6O+3rJD3FHVwY3Ig=",
        None,
    ]


def test_hash_requires_a_salt():
    with pytest.raises(ValueError):
        salted_hash(F.col("email"), "")


def test_normalized_hash_laws(spark):
    df = spark.createDataFrame([(" A@Example.com\t",), ("a@example.com",), ("é@x.io",), ("é@x.io",)],
                               "email string")
    got = [r.h for r in df.select(normalized_hash(F.col("email"), SALT).alias("h")).collect()]
    assert got[0] == got[1] == "ywYviCOZCCH/eo6e5gd1bEz1OAzI/ddyNapm1EHGKBY="
    assert got[2] != got[3]


def test_fill_keeps_fills_and_leaves_null(spark):
    df = spark.createDataFrame([("a@example.com", "kept"), ("a@example.com", None), (None, None)],
                               "email string, hashed_email string")
    got = [(r.hashed_email, r._filled) for r in fill_hashes(df, SALT).collect()]
    assert got == [("kept", False), ("ywYviCOZCCH/eo6e5gd1bEz1OAzI/ddyNapm1EHGKBY=", True), (None, False)]
    added = fill_hashes(df.drop("hashed_email"), SALT)
    assert added.where("_filled").count() == 2


def test_audit_counts_stale_and_missing(spark):
    good = "ywYviCOZCCH/eo6e5gd1bEz1OAzI/ddyNapm1EHGKBY="
    df = spark.createDataFrame(
        [("a@example.com", good), ("a@example.com", good), ("b@example.com", "other-salt"), ("c@example.com", None)],
        "email string, hashed_email string",
    )
    r = hash_audit(df, SALT).collect()[0]
    assert (r.total_rows, r.hashed_rows, r.unique_hashes, r.stale_hashes, r.missing_hashes) == (4, 3, 2, 1, 1)


def test_hash_function_keeps_duplicates_and_refuses_bad_input(spark):
    fn = HashFunction(SALT)
    df = spark.createDataFrame([("a@example.com",), ("a@example.com",), (None,)], "email string")
    assert fn(df).count() == 3
    with pytest.raises(ValueError):
        fn(df.withColumnRenamed("email", "mail"))
    with pytest.raises(ValueError):
        offer_function("any_other_routine", SALT)
    assert SALT not in repr(fn)


def test_join_back_fans_out_k_squared(spark):
    users = spark.createDataFrame([(1, "same@example.com"), (2, "same@example.com"), (3, None), (4, "x@example.com")],
                                  "id long, email string")
    out = join_back(users, HashFunction(SALT))
    assert out.count() == 2 * 2 + 1
    assert out.columns == ["id", "email", "hashed_email"]
