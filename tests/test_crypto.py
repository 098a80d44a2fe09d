"""Deterministic tokens: joinable, reversible, authenticated, and kept out of plans."""

import hashlib
import hmac
import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tandem.functions.crypto import decrypt_token, encrypt_token, hmac_sha256, protect_keys

# Made-up keys for the test.
ENC = bytes(range(32))
MAC = bytes(range(100, 132))


def test_hmac_matches_python(spark):
    df = spark.createDataFrame([("a@example.com",), ("é@x.io",)], "email string")
    got = [bytes(r.m) for r in df.select(hmac_sha256(F.encode("email", "UTF-8"), MAC).alias("m")).collect()]
    assert got == [hmac.new(MAC, e.encode(), hashlib.sha256).digest() for e in ["a@example.com", "é@x.io"]]


def test_tokens_join_and_round_trip(spark):
    emails = ["a@example.com", "a@example.com", "A@example.com", "é@x.io", None]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    tok = df.select("email", encrypt_token(F.col("email"), ENC, MAC).alias("t"))
    rows = tok.collect()
    assert rows[0].t == rows[1].t and rows[0].t != rows[2].t and rows[4].t is None
    for r in rows[:4]:
        assert len(r.t) == 2 * (28 + len(r.email.encode()))
        iv = hmac.new(MAC, r.email.encode(), hashlib.sha256).digest()[:12]
        assert r.t.startswith(iv.hex())
    back = tok.select("email", decrypt_token(F.col("t"), ENC).alias("d")).collect()
    assert all(r.email == r.d for r in back)


def test_tampered_token_fails(spark):
    df = spark.createDataFrame([("a@example.com",)], "email string")
    t = df.select(encrypt_token(F.col("email"), ENC, MAC).alias("t")).collect()[0].t
    flipped = t[:-1] + ("0" if t[-1] != "0" else "1")
    bad = spark.createDataFrame([(flipped,)], "t string")
    with pytest.raises(Exception):
        bad.select(decrypt_token(F.col("t"), ENC)).collect()
    other_key = bytes(32)
    with pytest.raises(Exception):
        spark.createDataFrame([(t,)], "t string").select(decrypt_token(F.col("t"), other_key)).collect()


def test_keys_do_not_appear_in_plans(spark):
    protect_keys(spark, ENC, MAC)
    df = spark.createDataFrame([("a@example.com",)], "email string")
    out = io.StringIO()
    with redirect_stdout(out):
        df.select(encrypt_token(F.col("email"), ENC, MAC)).explain(True)
    text = out.getvalue().lower()
    assert ENC.hex() not in text and MAC.hex() not in text
    assert "redacted" in text


def test_keys_must_be_32_bytes():
    with pytest.raises(ValueError):
        encrypt_token(F.col("email"), b"short", MAC)
