"""The listings each party publishes into the clean room."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.functions.hashing import salted_hash
from tandem.operators.policy import (
    Policy,
    Shared,
    merchant_users_policy,
    open_exchange,
    provider_users_policy,
    transactions_policy,
)

WALLET_USER_COLUMNS = ("provider_user_id", "date_of_birth", "city", "account_tier", "is_verified_user")


def share_provider_users(wallet_users: DataFrame, salt: str, allow_egress: bool = False,
                         policy: Policy | None = None) -> Shared:
    """Wallet accounts with the email replaced by its salted hash; thresholded, joinable on the hash.

    Any stored hash is replaced, so both parties hash with the same salt.
    """
    view = wallet_users.select(*WALLET_USER_COLUMNS, salted_hash(F.col("email"), salt).alias("hashed_email"))
    return Shared(view, policy or provider_users_policy(allow_egress))


def share_transactions(transactions: DataFrame, allow_egress: bool = False) -> Shared:
    """Wallet payments, unchanged, joinable only on order_id."""
    return Shared(transactions, transactions_policy(allow_egress))


def share_merchant_users(users: DataFrame, salt: str, allow_egress: bool = False) -> Shared:
    """Merchant customers with email replaced by its salted hash, joinable only on the hash."""
    cols = [c for c in users.columns if c not in ("email", "hashed_email")]
    view = users.select(*cols, salted_hash(F.col("email"), salt).alias("hashed_email"))
    return Shared(view, merchant_users_policy(allow_egress))


def share_open(df: DataFrame, name: str) -> Shared:
    """A table read through an open exchange: no copy, no rules, egress allowed."""
    return Shared(df, open_exchange(name))
