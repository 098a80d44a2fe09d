"""Stand-in wallet tables derived from a random half of the merchant's live orders.

The draws are hashes of the seed and the row key (see `tandem.functions.draws`),
so the same seed and input give the same tables on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tandem.functions.draws import choice, date_between, draw, uuid4
from tandem.operators.sampling import exact_sample, global_rank

# Values the derived accounts take, drawn uniformly.
ACCOUNT_TIERS = ["Free", "Premium", "Business"]
BIRTH_START = "1950-01-01"
# Days from 1950-01-01 up to and including 2005-12-30.
BIRTH_DAYS = 20453

PROVIDER_USERS_SCHEMA = T.StructType([
    T.StructField("provider_user_id", T.LongType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("date_of_birth", T.DateType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("account_tier", T.StringType(), True),
    T.StructField("is_verified_user", T.BooleanType(), True),
])

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), False),
    T.StructField("order_id", T.LongType(), False),
    T.StructField("provider_user_id", T.LongType(), False),
    T.StructField("transaction_amount", T.DoubleType(), True),
    T.StructField("transaction_timestamp", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
])


def draw_orders(base_orders: DataFrame, seed: int | str = 42, fraction: float = 0.5) -> DataFrame:
    """The shared draw of base orders behind both derived tables."""
    return exact_sample(base_orders, "order_id", fraction, seed, tag="sample")


def provider_users(drawn: DataFrame, seed: int | str = 42) -> DataFrame:
    """One account per distinct non-NULL email of the drawn orders.

    city comes from the email's drawn order with the highest order_id;
    ids are 1..N; birth date, tier and verified flag are seeded draws.
    """
    per_email = (
        drawn.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.max_by("city", "order_id").alias("city"))
    )
    accounts = global_rank(per_email, draw("id", "email", seed), "email", name="provider_user_id")
    return accounts.select(
        "provider_user_id",
        "email",
        date_between("dob", "email", seed, BIRTH_START, BIRTH_DAYS).alias("date_of_birth"),
        "city",
        choice("tier", "email", seed, ACCOUNT_TIERS).alias("account_tier"),
        ((draw("verified", "email", seed) % 2) == 0).alias("is_verified_user"),
    )


def provider_transactions(drawn: DataFrame, accounts: DataFrame, seed: int | str = 42) -> DataFrame:
    """One payment per drawn order with an email, linked to the account of that email."""
    linked = drawn.where(F.col("email").isNotNull()).join(
        accounts.select("email", "provider_user_id"), "email", "inner"
    )
    return linked.select(
        uuid4("txn", "order_id", seed).alias("transaction_id"),
        "order_id",
        "provider_user_id",
        F.col("total_price").cast("double").alias("transaction_amount"),
        F.col("created_at").alias("transaction_timestamp"),
        "status",
    )
