"""Differentially private releases of customer counts and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.secrets import protect, resolve_salt
from tandem.functions.time import SEPTEMBER, TRAINING_DAY, TimeRange, as_range
from tandem.operators.analyses import AMOUNT_DECIMAL, match_accounts, spend_per_customer
from tandem.operators.derive import ACCOUNT_TIERS
from tandem.operators.dp import (
    bound_groups_per_unit,
    fresh_seed,
    laplace,
    noisy_counts_and_sums,
    noisy_group_measures,
    noisy_medians,
    one_group_per_unit,
    public_groups,
)
from tandem.operators.ledger import PrivacyLedger
from tandem.operators.policy import restricted_join
from tandem.operators.sharing import share_provider_users, share_transactions
from tandem.operators.snapshot import latest_per_key, snapshot_orders
from tandem.plans.common import merchant_customers
from tandem.session import path_token, work_dir
from tandem.sources.storage import replace_table
from tandem.sources.tables import Tables

# Clamp bounds of one customer's total spend in a release.
SPEND_BOUNDS = (0.0, 1000.0)


def dp_aggregate(spark: SparkSession, root: str, epsilon: float = 1.0, seed: str | int | None = None) -> DataFrame:
    """Noisy count of merchant customers per country over the public list of granted countries."""
    t = Tables(spark, root)
    groups = t.reader_grants.select("country").where(F.col("country").isNotNull()).distinct()
    latest = latest_per_key(t.shop_users.select("id", "created_at", "country"))
    per_unit = latest.select(F.col("id").alias("unit"), "country").where(F.col("country").isNotNull())
    return noisy_counts_and_sums(per_unit, groups, "country", epsilon, seed)


def _matched(t: Tables, salt: str, rng: TimeRange, keys_p: tuple[str, ...]):
    customers = merchant_customers(t, rng, salt, columns=("email",)).select("id", "hashed_email")
    accounts = share_provider_users(t.wallet_users, salt)
    return match_accounts(customers, accounts).map(lambda df: df.select("id", "hashed_email", *keys_p))


def dp_customer_segmentation(spark: SparkSession, root: str, salt: str | None = None,
                             range: TimeRange | None = None, epsilon: float = 1.0,
                             seed: str | int | None = None) -> DataFrame:
    """Noisy customer counts and noisy clamped spend per wallet tier (Free, Premium, Business)."""
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, TRAINING_DAY)
    matched = _matched(t, salt, rng, ("account_tier",))
    orders = snapshot_orders(t.shop_orders.select("order_id", "user_id", "created_at"), rng)
    spend = spend_per_customer(orders, share_transactions(t.wallet_transactions))
    joined = restricted_join(matched, spend, [("id", "user_id")]).df
    per_unit = one_group_per_unit(
        joined.select("hashed_email", "account_tier", F.col("_spend").cast(AMOUNT_DECIMAL).alias("_spend")),
        "hashed_email", "account_tier", "_spend",
    )
    groups = public_groups(spark, "account_tier", ACCOUNT_TIERS, "string")
    return noisy_counts_and_sums(per_unit, groups, "account_tier", epsilon, seed, with_sum=SPEND_BOUNDS)


def _mean_payments(spark: SparkSession, root: str, salt: str | None, range: TimeRange | None) -> DataFrame:
    """Mean payment of each matched email that has one, in one tier only: (account_tier, mean)."""
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, SEPTEMBER)
    orders = snapshot_orders(t.shop_orders.select("order_id", "user_id", "created_at"), rng)
    spend = spend_per_customer(orders, share_transactions(t.wallet_transactions))
    joined = restricted_join(_matched(t, salt, rng, ("account_tier",)), spend, [("id", "user_id")]).df
    by_tier = joined.where("_payments > 0 and account_tier is not null").groupBy("hashed_email", "account_tier").agg(
        (F.sum("_spend").cast("double") / F.sum("_payments")).alias("mean"))
    return by_tier.groupBy("hashed_email").agg(F.min(F.struct("account_tier", "mean")).alias("u")).select("u.*")


def dp_average_payment(spark: SparkSession, root: str, salt: str | None = None, range: TimeRange | None = None,
                       epsilon: float = 1.0, seed: str | int | None = None) -> DataFrame:
    """Noisy number of shared customers and noisy average payment per wallet tier, each customer weighing the same.

    A customer is a matched email with a payment; it counts in one tier, with the mean of
    its payments clamped to SPEND_BOUNDS. One customer moves the count by 1 and the
    sum of distances from the middle of the bounds by half their width at most; each gets
    half of epsilon.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    seed = fresh_seed() if seed is None else seed
    protect(spark, str(seed))
    units = _mean_payments(spark, root, salt, range)
    low, high = SPEND_BOUNDS
    middle = (low + high) / 2
    value = F.least(F.greatest("mean", F.lit(low)), F.lit(high))
    exact = units.groupBy("account_tier").agg(F.count("*").alias("n"), F.sum(value - middle).alias("off"))
    out = public_groups(spark, "account_tier", ACCOUNT_TIERS, "string").join(exact, "account_tier", "left")
    tier = F.col("account_tier")
    count = F.coalesce("n", F.lit(0)) + laplace(2 / epsilon, tier, seed, "dp-count")
    off = F.coalesce("off", F.lit(0.0)) + laplace(2 * (high - middle) / epsilon, tier, seed, "dp-mean")
    mean = middle + off / F.greatest(F.lit(1.0), count)
    return out.select("account_tier", count.alias("noisy_customers"),
                      F.least(F.greatest(mean, F.lit(low)), F.lit(high)).alias("noisy_average_payment"))


def dp_median_payment(spark: SparkSession, root: str, salt: str | None = None, range: TimeRange | None = None,
                      epsilon: float = 1.0, seed: str | int | None = None) -> DataFrame:
    """Noisy median payment per wallet tier for shared customers, each customer weighing the same.

    Customers and their payments are those of `dp_average_payment`.
    """
    units = _mean_payments(spark, root, salt, range)
    groups = public_groups(spark, "account_tier", ACCOUNT_TIERS, "string")
    return noisy_medians(units, groups, "account_tier", "mean", SPEND_BOUNDS, epsilon, seed).withColumnRenamed(
        "noisy_median", "noisy_median_payment")


def dp_verified_user_counts(spark: SparkSession, root: str, salt: str | None = None,
                            range: TimeRange | None = None, epsilon: float = 1.0,
                            seed: str | int | None = None) -> DataFrame:
    """Noisy count of shared customers per verification flag (true, false)."""
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, TRAINING_DAY)
    matched = _matched(t, salt, rng, ("is_verified_user",)).df
    per_unit = one_group_per_unit(matched, "hashed_email", "is_verified_user")
    groups = public_groups(spark, "is_verified_user", [True, False], "boolean")
    return noisy_counts_and_sums(per_unit, groups, "is_verified_user", epsilon, seed)


def _calendar_days(rng: TimeRange) -> list:
    """The UTC calendar days of a range of whole days (a small, public list)."""
    from datetime import date, timedelta

    first, last = date.fromisoformat(rng.start[:10]), date.fromisoformat(rng.end[:10])
    return [first + timedelta(days=i) for i in range((last - first).days)]


def dp_tier_spend_by_day(spark: SparkSession, root: str, salt: str | None = None,
                         range: TimeRange | None = None, epsilon: float = 1.0, max_days: int | None = None,
                         seed: str | int | None = None) -> DataFrame:
    """Noisy daily customer counts and clamped spend per wallet tier over a month.

    Public groups are every UTC day of the range times the three tiers, so
    every group appears. A matched email counts in one tier, on all its days; its
    spend per day is clamped to [0, 1000]. Noise scales with the number of days. A lower
    `max_days` gives less noise but counts each email on that many of its days only,
    chosen by a seeded draw.
    """
    from tandem.functions.time import utc_date

    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, SEPTEMBER)
    seed = seed if seed is not None else fresh_seed()
    days = _calendar_days(rng)
    max_days = max_days or len(days)
    matched = _matched(t, salt, rng, ("account_tier",))
    orders = snapshot_orders(t.shop_orders.select("order_id", "user_id", "created_at"), rng).withColumn(
        "order_date", utc_date(spark, "created_at"))
    spend = spend_per_customer(orders, share_transactions(t.wallet_transactions), ["order_date"])
    joined = restricted_join(matched, spend, [("id", "user_id")]).df
    tiers = joined.groupBy("hashed_email").agg(F.min("account_tier").alias("_tier"))
    rows = joined.join(tiers, "hashed_email").where(F.col("account_tier") == F.col("_tier")).select(
        "hashed_email", "order_date", "account_tier", F.col("_spend").cast("double").alias("_spend"))
    per_unit = bound_groups_per_unit(rows, "hashed_email", ["order_date", "account_tier"], "_spend",
                                     max_days, seed)
    groups = spark.createDataFrame([(d, tier) for d in days for tier in ACCOUNT_TIERS],
                                   "order_date date, account_tier string")
    return noisy_group_measures(per_unit, groups, ["order_date", "account_tier"], epsilon, max_days, seed,
                                with_sum=SPEND_BOUNDS)


# Releases that may be requested under a budget, each taking (spark, root, salt, epsilon).
BUDGETED = {
    "dp_aggregate": lambda spark, root, salt, epsilon: dp_aggregate(spark, root, epsilon),
    "dp_customer_segmentation": lambda spark, root, salt, epsilon: dp_customer_segmentation(spark, root, salt, epsilon=epsilon),
    "dp_verified_user_counts": lambda spark, root, salt, epsilon: dp_verified_user_counts(spark, root, salt, epsilon=epsilon),
    "dp_average_payment": lambda spark, root, salt, epsilon: dp_average_payment(spark, root, salt, epsilon=epsilon),
    "dp_median_payment": lambda spark, root, salt, epsilon: dp_median_payment(spark, root, salt, epsilon=epsilon),
    "dp_tier_spend_by_day": lambda spark, root, salt, epsilon: dp_tier_spend_by_day(spark, root, salt, epsilon=epsilon),
}
REQUESTS = (("dp_customer_segmentation", 1), ("dp_verified_user_counts", 1), ("dp_customer_segmentation", 1.5),
            ("dp_aggregate", 1), ("dp_aggregate", 0.5))


def budgeted_releases(spark: SparkSession, root: str, salt: str | None = None, budget: float | str = 3,
                      requests: tuple[tuple[str, float | str], ...] = REQUESTS, ledger: str | None = None,
                      output: str | None = None) -> DataFrame:
    """Answer (query, epsilon) requests in order while their epsilons fit the budget that the data still has.

    The budget is one for all jobs and runs: the folder `ledger` keeps what is spent. A release is
    recorded there before it is computed and written to `output`/request_no=<n>/<query>, so a failure may cost budget but
    never shows a result that is not accounted for. A request that does not fit is refused, spends
    nothing and writes nothing; smaller ones after it may still fit.
    """
    unknown = {query for query, _ in requests} - set(BUDGETED)
    if unknown:
        raise ValueError(f"not a differentially private release: {sorted(unknown)}")
    book = PrivacyLedger(spark, ledger or work_dir(spark, "privacy-ledger", path_token(root)), budget)
    output = output or work_dir(spark, "private-releases", path_token(root))
    rows = []
    for number, (query, epsilon) in enumerate(requests, 1):
        released = book.spend(query, epsilon)
        if released:
            replace_table(BUDGETED[query](spark, root, salt, float(epsilon)), f"{output}/request_no={number}/{query}")
        rows.append((number, query, float(epsilon), "released" if released else "refused", float(book.spent())))
    return spark.createDataFrame(rows, "request_no long, query string, epsilon double, status string, spent_epsilon double")
