"""Sensitive-data detectors on texts made up for the test, with results written by hand."""

import time

import pytest
from pyspark.sql import functions as F

from tandem.functions.detectors import detector
from tandem.operators.protect import redact

CASES = {
    "EMAIL_ADDRESS": {
        "write to a.b+c@example.com now": True, "a@b": False, "a@b.c": False, "a@.com": False, "@b.com": False,
        "é@bücher.de": True, "a@b..com": False, "a@b.co1": True, "a@@b.com": False, "x a@b-c.org.": True,
    },
    "CREDIT_CARD_NUMBER": {
        "order 12 4111 1111 1111 1111": True, "4111-1111-1111-1111": True, "4111111111111112": False,
        "44111111111111111": False, "4111111111111111 99": True, "4111  1111 1111 1111": False,
    },
    "IPV4_ADDRESS": {"at 10.0.0.255.": False, "at 10.0.0.255!": True, "256.1.1.1": False, "1.2.3.4.5": False},
}


@pytest.mark.parametrize("kind", CASES)
def test_contains(spark, kind):
    df = spark.createDataFrame(list(CASES[kind].items()), "text string, want boolean")
    assert df.where(detector(kind).contains(F.col("text")) != F.col("want")).collect() == []


def test_neighbouring_emails_are_all_redacted(spark):
    text, count = redact("text")
    df = spark.createDataFrame([("a@b.com,c@d.org a@b.com.e@f.net",)], "text string").select(text, count.alias("n"))
    assert tuple(df.first()) == ("[EMAIL],[EMAIL] [EMAIL][EMAIL]", 4)


def test_time_grows_with_the_length_alone(spark):
    long = ["x@" + "a." * 100_000, "b" * 1_000_000, "a@" * 100_000, "x@" + "ab." * 100_000 + "com"]
    df = spark.createDataFrame([(t,) for t in long], "text string")
    began = time.time()
    found = [r[0] for r in df.select(detector("EMAIL_ADDRESS").contains(F.col("text"))).collect()]
    assert found == [False, False, False, True]
    assert time.time() - began < 20
