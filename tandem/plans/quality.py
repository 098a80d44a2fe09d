"""Monitoring jobs over the raw merchant and wallet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.time import INFERENCE_DAY, TRAINING_DAY, TimeRange, as_range
from tandem.operators.quality import count_unlinked, duplicate_records, shared_emails
from tandem.operators.snapshot import latest_per_key
from tandem.sources.tables import Tables


def dedupe_users(spark: SparkSession, root: str) -> DataFrame:
    """Newest record of every merchant customer id, all columns unchanged."""
    return latest_per_key(Tables(spark, root).shop_users)


def duplicate_user_records(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids with several records, to explain and monitor de-duplication."""
    return duplicate_records(Tables(spark, root).shop_users)


def shared_email_report(spark: SparkSession, root: str) -> DataFrame:
    """Emails used by more than one merchant customer (latest records, byte-exact)."""
    latest = latest_per_key(Tables(spark, root).shop_users.select("id", "created_at", "email"))
    return shared_emails(latest)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the links between merchant and wallet tables; five checks, zeros kept."""
    t = Tables(spark, root)
    orders = t.shop_orders.select("order_id", "user_id")
    items = t.shop_order_items.select("id", "order_id")
    users = t.shop_users.select("id")
    accounts = t.wallet_users.select("provider_user_id")
    payments = t.wallet_transactions.select("transaction_id", "order_id", "provider_user_id")
    checks = [
        ("items_without_order", count_unlinked(items, "order_id", orders, "order_id", "id")),
        ("orders_without_items", count_unlinked(orders, "order_id", items, "order_id")),
        ("orders_without_customer", count_unlinked(orders, "user_id", users, "id")),
        ("payments_without_account",
         count_unlinked(payments, "provider_user_id", accounts, "provider_user_id", "transaction_id")),
        ("payments_for_other_orders", count_unlinked(payments, "order_id", orders, "order_id", "transaction_id")),
    ]
    frames = [df.select(F.lit(name).alias("check_name"), F.col(df.columns[0]).cast("bigint").alias("violations"))
              for name, df in checks]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def repeat_customers_across_snapshots(spark: SparkSession, root: str, training: TimeRange | None = None,
                                      inference: TimeRange | None = None) -> DataFrame:
    """Customers ordering on both the training and the inference day, with order counts."""
    t = Tables(spark, root)
    train = as_range(training, TRAINING_DAY)
    infer = as_range(inference, INFERENCE_DAY)
    orders = t.shop_orders.select("user_id", "created_at").where(train.contains("created_at") |
                                                                 infer.contains("created_at"))
    counts = orders.groupBy("user_id").agg(
        F.count_if(train.contains("created_at")).alias("training_orders"),
        F.count_if(infer.contains("created_at")).alias("inference_orders"),
    )
    return counts.where((F.col("training_orders") > 0) & (F.col("inference_orders") > 0))


def payment_reconciliation(spark: SparkSession, root: str, range: TimeRange | None = None) -> DataFrame:
    """Compare the wallet's payments with each merchant order total of the range.

    One row per order of the range that has item rows: order_total (items,
    copies once), paid_amount and payments (distinct transactions; repeated
    rows once) and reconciliation: 'unpaid', 'partial', 'exact' or 'over'.
    Payments come through the payments listing, joined only on order_id;
    unpaid orders are found on the merchant's own side by an anti-join with
    the released paid order ids, so no outer join touches the listing.
    """
    from tandem.operators.policy import release, restricted_join
    from tandem.operators.sharing import share_transactions
    from tandem.operators.snapshot import order_totals, snapshot_items, snapshot_orders

    t = Tables(spark, root)
    rng = as_range(range, TRAINING_DAY)
    orders = snapshot_orders(t.shop_orders.select("order_id", "created_at"), rng).select("order_id")
    totals = order_totals(snapshot_items(t.shop_order_items.select("id", "order_id", "sale_price"), orders))
    totals = totals.select("order_id", F.col("total_price").cast("decimal(18,2)").alias("order_total"))
    paid = restricted_join(totals, share_transactions(t.wallet_transactions), "order_id").map(
        lambda df: df.dropDuplicates(["transaction_id"])
        .groupBy("order_id", "order_total")
        .agg(F.sum(F.col("transaction_amount").cast("decimal(38,10)")).alias("paid"),
             F.count("transaction_id").alias("payments"))
    )
    paid_df = release(paid).df
    unpaid = totals.join(paid_df.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_total", F.lit(None).cast("decimal(38,10)").alias("paid"), F.lit(0).cast("bigint").alias("payments"))
    both = paid_df.unionByName(unpaid)
    state = (
        F.when(F.col("payments") == 0, F.lit("unpaid"))
        .when(F.col("paid").isNull() | F.col("order_total").isNull(), F.lit("partial"))
        .when(F.col("paid") < F.col("order_total"), F.lit("partial"))
        .when(F.col("paid") == F.col("order_total"), F.lit("exact"))
        .otherwise(F.lit("over"))
    )
    return both.select(
        "order_id",
        F.col("order_total").cast("double").alias("order_total"),
        F.col("paid").cast("double").alias("paid_amount"),
        F.col("payments").cast("bigint").alias("payments"),
        state.alias("reconciliation"),
    )


def feed_lateness(spark: SparkSession, root: str, late_after_hours: float = 24.0) -> DataFrame:
    """Delays of the wallet feed per UTC day of receipt.

    For the good lines received each day: lines, late_lines (received more
    than `late_after_hours` after the payment time), max_delay_hours and
    redelivered (lines whose transaction_id was received earlier).
    """
    from pyspark.sql import Window

    from tandem.functions.time import utc_date
    from tandem.sources.feed import parse_feed

    parsed = parse_feed(Tables(spark, root).wallet_feed)
    good = parsed.where(~F.col("_blank") & F.col("_reason").isNull()).select(
        "transaction_id", "feed_file", "line_no", "received_at", "transaction_timestamp")
    first = Window.partitionBy("transaction_id").orderBy("received_at", "feed_file", "line_no")
    delay = (F.col("received_at").cast("double") - F.col("transaction_timestamp").cast("double")) / 3600.0
    marked = good.withColumn("_n", F.row_number().over(first)).withColumn("_delay", delay)
    return marked.groupBy(utc_date(spark, "received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") > F.lit(late_after_hours)).alias("late_lines"),
        F.max("_delay").alias("max_delay_hours"),
        F.count_if(F.col("_n") > 1).alias("redelivered"),
    )
