"""Digit tokens can be turned back and hide neighbours; near emails are found from keyed codes."""

import random

import pytest
from pyspark.sql import functions as F

from tandem.functions.digit_tokens import number_token, token_number
from tandem.operators.policy import PolicyError
from tandem.operators.sharing import share_provider_users
from tandem.plans import governance, identity

# Keys made up for the tests.
KEY, OTHER = b"k" * 32, b"o" * 32


def test_tokens_keep_length_and_sign_and_turn_back(spark):
    numbers = [*range(-120, 1200), 9223372036854775807, -9223372036854775808, 7000000000001, None]
    table = spark.createDataFrame([(n,) for n in numbers], "n long").select("n", number_token(F.col("n"), KEY).alias("t"), number_token(F.col("n"), OTHER).alias("o"))
    rows = table.withColumn("back", token_number(F.col("t"), KEY)).collect()
    assert all(r.back == r.n for r in rows)
    assert all(len(r.t) == len(str(r.n)) and (r.t[0] == "-") == (r.n < 0) for r in rows if r.n is not None)
    assert len({r.t for r in rows}) == len(numbers) and sum(r.t == r.o for r in rows) < 60


def test_neighbours_have_unlike_tokens(spark):
    rows = spark.range(7_000_000_000_000, 7_000_000_000_400).select(number_token(F.col("id"), KEY).alias("t")).collect()
    same = [sum(x == y for x, y in zip(a.t, b.t)) for a, b in zip(rows, rows[1:])]
    assert 0.9 < sum(same) / len(same) < 1.7  # 13 digits agree by chance 1.3 times


def test_accounts_under_tokens(spark, sf0001):
    rows = governance.tokenized_accounts(spark, sf0001).collect()
    paid = {r.provider_user_id: r.n for r in spark.read.parquet(f"{sf0001}/wallet_transactions.parquet").groupBy("provider_user_id").agg(
        F.count_distinct("transaction_id").alias("n")).collect()}
    assert len(rows) == spark.read.parquet(f"{sf0001}/wallet_users.parquet").count()
    assert all(r.restored_id == r.provider_user_id and r.payment_count == paid.get(r.provider_user_id, 0) for r in rows)
    assert any(r.payment_count for r in rows)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_planted_errors_are_found(spark, tmp_path):
    draw = random.Random(9)
    word = lambda n: "".join(draw.choices("abcdeé.", k=n))
    emails = [f"{word(draw.randint(2, 6))}@{word(2)}" for _ in range(150)] + ["", None, "a"]

    def typo(e):
        i = draw.randrange(len(e) + 1)
        return draw.choice([e[:i] + "x" + e[i:], e[:i] + e[i + 1:], e[:i] + "b" + e[i + 1:], e.upper() + " "])

    partner = [typo(e) if e else e for e in emails]
    spark.createDataFrame([(i, e, "2025-01-01") for i, e in enumerate(emails)], "id long, email string, created_at string").write.parquet(f"{tmp_path}/shop_users.parquet")
    spark.createDataFrame(list(enumerate(partner)), "provider_user_id long, email string").write.parquet(f"{tmp_path}/wallet_users.parquet")
    found = {(r.id, r.provider_user_id): r.similarity for r in identity.near_email_matches(spark, str(tmp_path)).collect()}
    clean = lambda e: e.strip(" \t\r\n").lower()
    for i, a in enumerate(emails):
        for j, b in enumerate(partner):
            distance = 9 if a is None or b is None else edits(clean(a), clean(b))
            assert (i, j) in found or distance > 1
            assert (i, j) not in found or (distance <= 2 and (found[i, j] == 1) == (distance == 0))


def test_thresholded_accounts_are_refused(spark, sf0001):
    accounts = share_provider_users(spark.read.parquet(f"{sf0001}/wallet_users.parquet"), "test-salt")
    with pytest.raises(PolicyError):
        identity.near_email_matches(spark, sf0001, accounts=accounts)
