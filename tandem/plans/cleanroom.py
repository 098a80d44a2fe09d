"""Clean-room analyses between the merchant and the e-wallet provider.

Each job builds the listings (`share_*`) the way their owners publish them
and then runs the subscriber's query through the policy operators, so a
query that breaks a rule fails while its plan is built.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.hashing import salted_hash
from tandem.functions.secrets import resolve_salt
from tandem.functions.time import SEPTEMBER, TRAINING_DAY, TimeRange, as_range, utc_date
from tandem.operators.analyses import (
    age_band,
    count_customers,
    list_overlap,
    match_accounts,
    segment_spend,
    shopping_profiles,
    spend_per_customer,
)
from tandem.operators.identity import join_back, offer_function
from tandem.operators.policy import (
    DEFAULT_THRESHOLD,
    PolicyError,
    Released,
    Shared,
    release,
    required_threshold,
    restricted_join,
    threshold_aggregate,
)
from tandem.operators.sharing import share_merchant_users, share_open, share_provider_users, share_transactions
from tandem.operators.snapshot import snapshot_orders
from tandem.operators.suppression import hidden_counts, with_totals
from tandem.plans.common import latest_customers, merchant_customers
from tandem.session import path_token, work_dir
from tandem.sources.tables import Tables

# Daily sketches keep up to 2**SKETCH_BITS hashes each; beyond that many customers, the standard error is 0.8%.
SKETCH_BITS = 14


def _segmentation(spark: SparkSession, root: str, keys_u: tuple[str, ...], keys_p: tuple[str, ...],
                  salt: str | None, range: TimeRange | None, threshold: int, default: TimeRange = TRAINING_DAY,
                  by_day: bool = False, payments: DataFrame | None = None) -> Released:
    """Spend and customers of shared customers per group of merchant and wallet attributes."""
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, default)
    customers = merchant_customers(t, rng, salt, columns=("email", *keys_u)).select("id", "hashed_email", *keys_u)
    accounts = share_provider_users(t.wallet_users, salt)
    matched = match_accounts(customers, accounts).map(lambda df: df.select("id", "hashed_email", *keys_u, *keys_p))
    orders = snapshot_orders(t.shop_orders.select("order_id", "user_id", "created_at"), rng)
    extra: tuple[str, ...] = ()
    if by_day:
        orders = orders.withColumn("order_date", utc_date(spark, "created_at"))
        extra = ("order_date",)
    spend = spend_per_customer(orders, share_transactions(t.wallet_transactions if payments is None else payments), extra)
    return segment_spend(matched, spend, [*extra, *keys_u, *keys_p], threshold)


def customer_segmentation(spark: SparkSession, root: str, salt: str | None = None,
                          range: TimeRange | None = None, threshold: int = DEFAULT_THRESHOLD,
                          payments: DataFrame | None = None) -> DataFrame:
    """Average payment and customer count per wallet tier for shared customers.

    Tiers with fewer than `threshold` distinct matched emails are suppressed;
    rows are ordered by average payment, highest first. The provider
    publishes its accounts with a threshold of 110; a query may raise but not lower it.
    `payments` take the place of the stored ones.
    """
    out = _segmentation(spark, root, (), ("account_tier",), salt, range, threshold, payments=payments)
    return out.df.select("account_tier", "average_order_value", "number_of_customers").orderBy(
        F.desc_nulls_last("average_order_value")
    )


def segmentation_by_tier_and_verified(spark: SparkSession, root: str, salt: str | None = None,
                                      range: TimeRange | None = None,
                                      threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Customer segmentation per (tier, verified flag), each group judged on its own."""
    out = _segmentation(spark, root, (), ("account_tier", "is_verified_user"), salt, range, threshold)
    return out.df.select(
        "account_tier", "is_verified_user", "average_order_value", "number_of_customers"
    ).orderBy(F.desc_nulls_last("average_order_value"))


def tier_spend_by_traffic_source(spark: SparkSession, root: str, salt: str | None = None,
                                 range: TimeRange | None = None,
                                 threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Average payment and customers per (merchant traffic source, wallet tier)."""
    out = _segmentation(spark, root, ("traffic_source",), ("account_tier",), salt, range, threshold)
    return out.df.select("traffic_source", "account_tier", "average_order_value", "number_of_customers")


def tier_spend_by_country(spark: SparkSession, root: str, salt: str | None = None,
                          range: TimeRange | None = None, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Average payment and customers per (merchant customer country, wallet tier)."""
    out = _segmentation(spark, root, ("country",), ("account_tier",), salt, range, threshold)
    return out.df.select("country", "account_tier", "average_order_value", "number_of_customers")


def tier_spend_by_day(spark: SparkSession, root: str, salt: str | None = None,
                      range: TimeRange | None = None, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Daily average payment and customers per wallet tier over a month (UTC order dates)."""
    out = _segmentation(spark, root, (), ("account_tier",), salt, range, threshold, default=SEPTEMBER,
                        by_day=True)
    return out.df.select("order_date", "account_tier", "average_order_value", "number_of_customers")


def _matched(spark: SparkSession, root: str, salt: str | None, range: TimeRange | None,
             keys_u: tuple[str, ...], keys_p: tuple[str, ...]):
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, TRAINING_DAY)
    customers = merchant_customers(t, rng, salt, columns=("email", *keys_u)).select("id", "hashed_email", *keys_u)
    accounts = share_provider_users(t.wallet_users, salt)
    return match_accounts(customers, accounts).map(
        lambda df: df.select("id", "hashed_email", "provider_user_id", *keys_u, *keys_p)
    )


def verified_user_counts(spark: SparkSession, root: str, salt: str | None = None,
                         range: TimeRange | None = None, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Shared customers per wallet verification flag; small groups suppressed one by one."""
    matched = _matched(spark, root, salt, range, (), ("is_verified_user",))
    return count_customers(matched, ["is_verified_user"], "id", threshold).df


def verified_user_counts_tvf(spark: SparkSession, root: str, salt: str | None = None,
                             range: TimeRange | None = None,
                             threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Verified counts for merchant users holding no stored hashes.

    The merchant's snapshot users are hashed by the provider's offered hash
    function and matched back by email. Matching back the function's
    distinct (email, hash) pairs gives every user its hash once, so the k*k
    fan-out of shared emails never arises; distinct counts are the same.
    """
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, TRAINING_DAY)
    users = merchant_customers(t, rng, None, columns=("email",)).select("id", "email")
    hashed = join_back(users, offer_function("hash_tvf", salt), distinct=True).select("id", "hashed_email")
    accounts = share_provider_users(t.wallet_users, salt)
    matched = match_accounts(hashed, accounts)
    return count_customers(matched, ["is_verified_user"], "id", threshold).df


def overlap_demographics(spark: SparkSession, root: str, salt: str | None = None,
                         range: TimeRange | None = None, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Age band and gender of shared customers; distinct wallet accounts per group."""
    matched = _matched(spark, root, salt, range, ("age", "gender"), ()).map(
        lambda df: df.withColumn("age_band", age_band(F.col("age")))
    )
    return count_customers(matched, ["age_band", "gender"], "provider_user_id", threshold).df


def user_enrichment(spark: SparkSession, root: str, salt: str | None = None,
                    range: TimeRange | None = None) -> DataFrame:
    """Provider view: merchant demographics of each wallet account that is a merchant customer.

    The merchant's view carries only a join rule on the hash, so its rows may
    be released after that join.
    """
    return _enrichment(spark, root, salt, range).df


def _enrichment(spark: SparkSession, root: str, salt: str | None, range: TimeRange | None,
                allow_egress: bool = False) -> Released:
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, TRAINING_DAY)
    cols = ("email", "age", "gender", "country", "traffic_source")
    merchant_view = share_merchant_users(merchant_customers(t, rng, None, columns=cols), salt, allow_egress)
    own = t.wallet_users.select("provider_user_id", "email")
    own = own.withColumn("hashed_email", salted_hash(F.col("email"), salt))
    joined = restricted_join(own.select("provider_user_id", "hashed_email"), merchant_view, "hashed_email")
    rows = joined.map(
        lambda df: df.select(
            "provider_user_id",
            "age",
            "gender",
            F.col("country").alias("merchant_customer_country"),
            "traffic_source",
        ).distinct()
    )
    return release(rows)


def transaction_verification(spark: SparkSession, root: str, range: TimeRange | None = None,
                             payments: DataFrame | None = None) -> DataFrame:
    """Merchant orders of the range that the wallet processed, each once. `payments` take the place of the stored ones."""
    t = Tables(spark, root)
    rng = as_range(range, TRAINING_DAY)
    orders = snapshot_orders(t.shop_orders.select("order_id", "created_at"), rng).select("order_id")
    return list_overlap(orders, share_transactions(t.wallet_transactions if payments is None else payments), "order_id").df


def overlap_size(spark: SparkSession, root: str, salt: str | None = None,
                 threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Number of customers both parties hold, released only if it reaches the threshold."""
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    customers = latest_customers(t, salt, columns=("email",)).select("hashed_email")
    matched = match_accounts(customers, share_provider_users(t.wallet_users, salt))
    out = threshold_aggregate(matched, [], {"overlap_customers": F.count_distinct("hashed_email")}, threshold)
    return out.df


def salt_rotation_overlap(spark: SparkSession, root: str, old_salt: str | None = None, new_salt: str | None = None,
                          threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Shared customers counted under the old salt and after every hash was remade with a new one.

    The counts are equal unless a rotation loses matches. Without `new_salt`, a random one is tried.
    No row if either count is below the threshold.
    """
    before = overlap_size(spark, root, old_salt, threshold).toDF("overlap_before")
    after = overlap_size(spark, root, new_salt or secrets.token_hex(16), threshold).toDF("overlap_after")
    return before.withColumn("row", F.lit(1)).join(after.withColumn("row", F.lit(1)), "row").drop("row")


def customer_overlap_list(spark: SparkSession, root: str, salt: str | None = None,
                          accounts: Shared | None = None) -> DataFrame:
    """Hashed emails of customers held by both parties, through an open exchange.

    Passing the accounts through a thresholded clean-room view is refused.
    """
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    customers = latest_customers(t, salt, columns=("email",)).select("hashed_email")
    if accounts is None:
        wallet = t.wallet_users.select("email")
        wallet = wallet.select(salted_hash(F.col("email"), salt).alias("hashed_email"))
        accounts = share_open(wallet, "wallet_users")
    return list_overlap(customers, accounts, "hashed_email").df


def account_shopping_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shopping pattern of each wallet account that is a merchant customer, over all time.

    The merchant's whole tables are read in place through an open exchange, so accounts
    match on the email itself. Accounts without live orders stay, with counts of 0.
    """
    t = Tables(spark, root)
    profiles = share_open(shopping_profiles(t.shop_orders, t.shop_order_items, t.shop_users), "merchant_tables")
    return release(restricted_join(t.wallet_users.select("provider_user_id", "email"), profiles, "email")).df.drop("email")


def shared_customers_with_totals(spark: SparkSession, root: str, salt: str | None = None,
                                 threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Shared customers by country and wallet tier with all totals; counts that could give a small group away are NULL.

    A shared email counts once, with the country of its first customer id and the tier of its first account.
    The counts, one per country and tier, are few; which to hide is decided on the driver.
    """
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    customers = latest_customers(t, salt, columns=("email", "country")).groupBy("hashed_email").agg(F.min_by("country", "id").alias("country"))
    matched = match_accounts(customers, share_provider_users(t.wallet_users, salt)).map(
        lambda df: df.groupBy("hashed_email", "country").agg(F.min_by("account_tier", "provider_user_id").alias("account_tier")))
    least = required_threshold(matched, threshold)
    counts = matched.df.groupBy("country", "account_tier").agg(F.count("*").alias("n")).collect()
    values = with_totals({(r.country, r.account_tier): r.n for r in counts})
    hidden = hidden_counts(values, least)
    names = {"row": lambda key: ("country", key[1], None), "column": lambda key: ("tier", None, key[1]),
             "cell": lambda key: ("cell", *key[1:]), "all": lambda key: ("all", None, None)}
    rows = [(*names[key[0]](key), None if key in hidden else n) for key, n in values.items()]
    return spark.createDataFrame(rows, "level string, country string, account_tier string, customers long")


# Sets of UTC days that the overlap is asked for by default.
DAY_SETS = {
    "month": [f"2025-09-{day:02d}" for day in range(1, 31)],
    "weekends": [f"2025-09-{day:02d}" for day in (6, 7, 13, 14, 20, 21, 27, 28)],
    "snapshots": ["2025-09-23", "2025-09-24"],
}


def store_daily_overlaps(spark: SparkSession, root: str, path: str, salt: str | None = None, allow_egress: bool = True) -> DataFrame:
    """Write one sketch per UTC day and tier of the shared customers who ordered on that day.

    Refused unless the accounts' listing allows egress.
    """
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    ordered = t.shop_orders.select(F.col("user_id").alias("id"), utc_date(spark, "created_at").alias("day")).distinct()
    customers = latest_customers(t, salt, columns=("email",)).select("id", "hashed_email").join(ordered, "id").select("hashed_email", "day")
    matched = match_accounts(customers, share_provider_users(t.wallet_users, salt, allow_egress))
    sketches = matched.df.groupBy("day", "account_tier").agg(F.theta_sketch_agg("hashed_email", SKETCH_BITS).alias("customers"))
    return Released(sketches, matched.policies).export(path)


def overlap_on_days(sketches: DataFrame, questions: dict[str, Sequence[str]], threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Shared customers with an order on any day of each set, per tier, from the stored sketches alone.

    Numbers are exact up to 2**SKETCH_BITS customers and within 5% beyond. Groups below the threshold are left out.
    """
    if threshold < DEFAULT_THRESHOLD:
        raise PolicyError(f"threshold {threshold} is below the minimum of {DEFAULT_THRESHOLD}")
    asked = sketches.sparkSession.createDataFrame([(name, day) for name, days in questions.items() for day in set(days)], "question string, day string")
    found = sketches.join(asked.withColumn("day", F.col("day").cast("date")), "day").groupBy("question", "account_tier").agg(
        F.theta_sketch_estimate(F.theta_union_agg("customers", SKETCH_BITS)).cast("double").alias("shared_customers"))
    return found.where(F.col("shared_customers") >= threshold)


def overlap_for_any_days(spark: SparkSession, root: str, salt: str | None = None, questions: dict[str, Sequence[str]] | None = None,
                         threshold: int = DEFAULT_THRESHOLD, store: str | None = None, allow_egress: bool = True) -> DataFrame:
    """Shared customers per tier who ordered on any chosen set of UTC days, answered from stored daily summaries."""
    path = store or work_dir(spark, "daily-overlaps", path_token(root))
    return overlap_on_days(store_daily_overlaps(spark, root, path, salt, allow_egress), questions or DAY_SETS, threshold)


def share_provider_users_view(spark: SparkSession, root: str, salt: str | None = None) -> DataFrame:
    """The wallet accounts listing as its owner sees it."""
    t = Tables(spark, root)
    return share_provider_users(t.wallet_users, resolve_salt(spark, salt)).owner_view()


def share_transactions_view(spark: SparkSession, root: str) -> DataFrame:
    """The wallet payments listing as its owner sees it: the table unchanged."""
    return share_transactions(Tables(spark, root).wallet_transactions).owner_view()


def share_merchant_users_view(spark: SparkSession, root: str, salt: str | None = None,
                              range: TimeRange | None = None) -> DataFrame:
    """The merchant's snapshot customers listing, email replaced by its hash."""
    t = Tables(spark, root)
    rng = as_range(range, TRAINING_DAY)
    return share_merchant_users(merchant_customers(t, rng), resolve_salt(spark, salt)).owner_view()


def preview_shared_view(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Up to n rows of the payments listing; thresholded listings refuse previews."""
    return share_transactions(Tables(spark, root).wallet_transactions).preview(n)


def export_result(spark: SparkSession, root: str, path: str | None = None, fmt: str = "parquet",
                  salt: str | None = None, allow_egress: bool = True) -> DataFrame:
    """Save the enrichment result, refused unless every input allows egress.

    The merchant listing is published here with egress on; with
    `allow_egress=False` (the clean-room default) nothing is written.
    """
    result = _enrichment(spark, root, salt, None, allow_egress=allow_egress)
    target = path or work_dir(spark, "exports", path_token(root), "user_enrichment")
    return result.export(target, fmt)


__all__ = [
    "PolicyError",
    "customer_segmentation",
    "segmentation_by_tier_and_verified",
    "tier_spend_by_traffic_source",
    "tier_spend_by_country",
    "tier_spend_by_day",
    "verified_user_counts",
    "verified_user_counts_tvf",
    "overlap_demographics",
    "user_enrichment",
    "transaction_verification",
    "overlap_size",
    "customer_overlap_list",
    "account_shopping_profile",
    "shared_customers_with_totals",
    "overlap_for_any_days",
    "share_provider_users_view",
    "share_transactions_view",
    "share_merchant_users_view",
    "preview_shared_view",
    "export_result",
]
