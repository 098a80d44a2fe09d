"""Joint analyses: overlaps, enrichment and thresholded segmentation.

Segmentation joins four tables: merchant customers u, wallet accounts p
(on the salted email hash), merchant orders o (o.user_id = u.id) and wallet
payments t (t.order_id = o.order_id). Payments are first joined to orders
and summed per customer, which collapses a hot customer (a reseller with a
tenth of all orders) in the map-side partial aggregate before any join on
the customer id; the group mean is then sum of sums over sum of counts,
exactly the mean over the joined rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.operators.policy import Released, Restricted, Shared, release, restricted_join, threshold_aggregate
from tandem.operators.snapshot import exclude_status, latest_per_key

# Payment amounts are summed exactly, then divided as doubles.
AMOUNT_DECIMAL = "decimal(38,10)"


def match_accounts(customers: DataFrame | Shared, accounts: DataFrame | Shared,
                   on: str = "hashed_email") -> Restricted:
    """Customers of one party matched to accounts of the other on the salted hash.

    NULL hashes never match. A shared email gives one row per customer.
    """
    return restricted_join(customers, accounts, on)


def spend_per_customer(orders: DataFrame, payments: Shared | DataFrame,
                       keys: Sequence[str] = ()) -> Restricted:
    """Sum and count of payment amounts per customer (and extra order-side keys).

    Payments join orders only on order_id; exact repeated payment rows (which
    share a transaction_id, hence an order_id) count once. De-duplicating on
    (order_id, transaction_id) reuses the join's partitioning on order_id
    when the join is a sort-merge join.
    """
    o = orders.select("order_id", "user_id", *keys)
    paid = restricted_join(o, payments, "order_id")
    group = ["user_id", *keys]

    def per_customer(df: DataFrame) -> DataFrame:
        return (
            df.dropDuplicates(["order_id", "transaction_id"])
            .groupBy(*group)
            .agg(
                F.sum(F.col("transaction_amount").cast(AMOUNT_DECIMAL)).alias("_spend"),
                F.count("transaction_amount").alias("_payments"),
            )
        )

    return paid.map(per_customer)


def segment_spend(matched: Restricted, spend: Restricted, keys: Sequence[str],
                  threshold: int | None = None, customer_id: str = "id") -> Released:
    """Average payment and distinct customers per group, small groups suppressed."""
    joined = restricted_join(matched, spend, [(customer_id, "user_id")])
    aggs = {
        "average_order_value": F.try_divide(F.sum("_spend").cast("double"), F.sum("_payments").cast("double")),
        "number_of_customers": F.count_distinct(F.col(customer_id)),
    }
    return threshold_aggregate(joined, list(keys), aggs, threshold)


def count_customers(matched: Restricted, keys: Sequence[str | Column], customer_id: str,
                    threshold: int | None = None) -> Released:
    """Distinct customers per group, small groups suppressed."""
    return threshold_aggregate(
        matched, list(keys), {"number_of_customers": F.count_distinct(F.col(customer_id))}, threshold
    )


def list_overlap(left: DataFrame | Shared, right: DataFrame | Shared, key: str) -> Released:
    """Distinct keys held by both sides; NULL never matches (unlike `intersect`)."""
    r = restricted_join(left.select(key) if isinstance(left, DataFrame) else left,
                        right, key)
    return release(r.map(lambda df: df.select(key).distinct()))


def shopping_profiles(orders: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    """What the holders of each customer email bought: order_count, product_count, total_spend, last_order_at.

    Live orders with at least one item count, repeated item rows once. Each order gives one
    row per product and one of its own, without a product, that carries its spend. These are summed per
    customer and product before they meet the customers, so a hot customer is spread
    over its products and all figures come from one scan.
    """
    lines = items.select("order_id", "id", "product_id", "sale_price").repartition("order_id").groupBy("order_id", "id").agg(
        F.first("product_id", ignorenulls=True).alias("product_id"), F.first("sale_price", ignorenulls=True).alias("price"))
    baskets = lines.groupBy("order_id").agg(F.sum(F.col("price").cast("decimal(18,2)")).alias("spend"),
                                            F.collect_set("product_id").alias("products"))
    live = exclude_status(orders).select("order_id", "user_id", "created_at").join(baskets, "order_id")
    own_row = F.array(F.lit(None).cast("long"))
    bought = live.select("user_id", "created_at", "spend", F.explode(F.concat("products", own_row)).alias("product_id"))
    own = F.col("product_id").isNull()
    per_product = bought.groupBy("user_id", "product_id").agg(
        F.count_if(own).alias("orders"), F.sum(F.when(own, F.col("spend"))).alias("spend"), F.max("created_at").alias("last"))
    customers = latest_per_key(users.select("id", "created_at", "email")).where(F.col("email").isNotNull()).select("id", "email")
    per_email = customers.join(per_product, F.col("id") == F.col("user_id"), "left").groupBy("email", "product_id").agg(
        F.sum("orders").alias("orders"), F.sum("spend").alias("spend"), F.max("last").alias("last"))
    return per_email.groupBy("email").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"), F.count("product_id").alias("product_count"),
        F.sum("spend").cast("double").alias("total_spend"), F.max("last").alias("last_order_at"))


def age_band(age: Column) -> Column:
    """'<18', '18-29', '30-39', '40-49', '50-59', '60+'; NULL stays NULL."""
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < 18, F.lit("<18"))
        .when(age < 30, F.lit("18-29"))
        .when(age < 40, F.lit("30-39"))
        .when(age < 50, F.lit("40-49"))
        .when(age < 60, F.lit("50-59"))
        .otherwise(F.lit("60+"))
    )
