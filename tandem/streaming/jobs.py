"""Streaming jobs.

Each reads its input as a file stream and writes with a checkpoint under
the cluster's checkpoint folder, so a stopped job resumes where it left
off without losing or repeating rows. With the default available-now
trigger a run processes what has arrived and stops; pass
`trigger={"processingTime": "1 minute"}` to keep it running.

Sinks: stateless jobs append to a parquet file sink (exactly once through
its commit log). Jobs that pick from a batch's state or replace their result per batch
use `foreachBatch` and write each batch to a folder named after its batch
id, so a replayed batch overwrites its own folder instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tandem import __version__
from tandem.functions.secrets import resolve_salt
from tandem.functions.time import TRAINING_DAY, TimeRange, as_range
from tandem.operators.analyses import AMOUNT_DECIMAL, match_accounts
from tandem.operators.policy import DEFAULT_THRESHOLD, PolicyError, restricted_join
from tandem.operators.protect import deidentify, mask_by_role
from tandem.operators.sharing import share_provider_users, share_transactions
from tandem.operators.snapshot import snapshot_orders
from tandem.plans.common import merchant_customers
from tandem.session import path_token, stream_checkpoint, work_dir
from tandem.sources.feed import PAYMENT_FIELDS, PAYMENTS_SCHEMA, QUARANTINE_SCHEMA, parse_feed, quarantined
from tandem.sources.storage import latest_version, path_exists, written_once
from tandem.sources.tables import Tables
from tandem.streaming.sources import run, stream_table

AVAILABLE_NOW = {"availableNow": True}


def _paths(spark: SparkSession, root: str, job: str, out: str | None, checkpoint: str | None):
    """Default output and checkpoint folders; the library version keeps a changed
    query from resuming from an older, incompatible checkpoint."""
    token = path_token(root)
    name = f"{job}-v{__version__}"
    return (out or work_dir(spark, "streams", token, name),
            checkpoint or stream_checkpoint(spark, token, name))


def _append(df: DataFrame, name: str, out: str, checkpoint: str, trigger: dict) -> None:
    query = (df.writeStream.queryName(name).format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint).trigger(**trigger).start())
    run(query)


def stream_deidentified_users(spark: SparkSession, root: str, salt: str | None = None,
                              keep: tuple[str, ...] = ("age", "country"), out: str | None = None,
                              checkpoint: str | None = None, trigger: dict | None = None) -> DataFrame:
    """De-identified view of each arriving customer record, appended; nothing held back."""
    salt = resolve_salt(spark, salt)
    out, checkpoint = _paths(spark, root, "deidentified_users", out, checkpoint)
    view = deidentify(stream_table(spark, root, "shop_users"), salt, keep)
    _append(view, "stream_deidentified_users", out, checkpoint, trigger or AVAILABLE_NOW)
    return spark.read.parquet(out)


def stream_masked_users(spark: SparkSession, root: str, role: str = "analyst", salt: str | None = None,
                        out: str | None = None, checkpoint: str | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Role-based masking of each arriving customer record, appended."""
    salt = resolve_salt(spark, salt)
    out, checkpoint = _paths(spark, root, f"masked_users_{role}", out, checkpoint)
    masked = mask_by_role(stream_table(spark, root, "shop_users"), role, salt)
    _append(masked, "stream_masked_users", out, checkpoint, trigger or AVAILABLE_NOW)
    return spark.read.parquet(out)


def stream_order_overlap(spark: SparkSession, root: str, range: TimeRange | None = None,
                         out: str | None = None, checkpoint: str | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Merchant orders of the range, each emitted once when its first payment arrives.

    Streaming de-duplication keeps one state entry per emitted order id,
    bounded by the orders of the range.
    """
    t = Tables(spark, root)
    rng = as_range(range, TRAINING_DAY)
    out, checkpoint = _paths(spark, root, f"order_overlap_{rng.label()}", out, checkpoint)
    orders = snapshot_orders(t.shop_orders.select("order_id", "created_at"), rng).select("order_id")
    payments = share_transactions(stream_table(spark, root, "wallet_transactions"))
    seen = restricted_join(orders, payments, "order_id").df.select("order_id").dropDuplicates(["order_id"])
    _append(seen, "stream_order_overlap", out, checkpoint, trigger or AVAILABLE_NOW)
    return spark.read.parquet(out)


def stream_customer_segmentation(spark: SparkSession, root: str, salt: str | None = None,
                                 range: TimeRange | None = None, threshold: int = DEFAULT_THRESHOLD,
                                 out: str | None = None, checkpoint: str | None = None,
                                 trigger: dict | None = None) -> DataFrame:
    """Tier segmentation kept current as payments stream in.

    Payments are de-duplicated on transaction_id, joined to the fixed
    snapshot orders and summed per customer in Spark's checkpointed state, so
    a customer with very many payments is summed before it meets a join.
    Customers are matched to accounts once a run. Each batch joins the sums
    to the matches, applies the threshold and writes the per-tier result as
    a new version; readers take the newest complete version, so no group
    under the threshold is ever visible.
    """
    if threshold < DEFAULT_THRESHOLD:
        raise PolicyError(f"threshold {threshold} is below the minimum of {DEFAULT_THRESHOLD}")
    t = Tables(spark, root)
    salt = resolve_salt(spark, salt)
    rng = as_range(range, TRAINING_DAY)
    out, checkpoint = _paths(spark, root, f"customer_segmentation_{rng.label()}", out, checkpoint)
    customers = merchant_customers(t, rng, salt, columns=("email",)).select("id", "hashed_email")
    matched = match_accounts(customers, share_provider_users(t.wallet_users, salt)).df.select(
        "id", "hashed_email", "account_tier")
    orders = snapshot_orders(t.shop_orders.select("order_id", "user_id", "created_at"), rng).select(
        "order_id", "user_id")
    payments = share_transactions(stream_table(spark, root, "wallet_transactions"))
    paid = restricted_join(orders, payments, "order_id").df
    fresh = paid.dropDuplicates(["transaction_id"])
    state = fresh.groupBy("user_id").agg(
        F.sum(F.col("transaction_amount").cast(AMOUNT_DECIMAL)).alias("_spend"),
        F.count("transaction_amount").alias("_payments"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = (
            batch.join(batch.sparkSession.read.parquet(matches), F.col("user_id") == F.col("id"))
            .groupBy("account_tier")
            .agg(F.try_divide(F.sum("_spend").cast("double"), F.sum("_payments").cast("double"))
                 .alias("average_order_value"),
                 F.count_distinct("id").alias("number_of_customers"),
                 F.count_distinct("hashed_email").alias("_units"))
            .where(F.col("_units") >= F.lit(threshold))
            .drop("_units")
        )
        result.coalesce(1).write.mode("overwrite").parquet(f"{out}/v={batch_id}")

    with written_once(matched, "matched-customers") as matches:
        query = (state.writeStream.queryName("stream_customer_segmentation").outputMode("complete")
                 .foreachBatch(publish).option("checkpointLocation", checkpoint)
                 .trigger(**(trigger or AVAILABLE_NOW)).start())
        run(query)
    latest = latest_version(spark, out)
    if latest is None:
        return spark.createDataFrame([], "account_tier string, average_order_value double, "
                                         "number_of_customers bigint")
    return spark.read.parquet(latest[1]).orderBy(F.desc_nulls_last("average_order_value"))


def stream_feed_load(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the payment feed continuously with the batch load's rules.

    Good lines are de-duplicated on transaction_id: the state store holds one entry
    for each transaction, so a batch reads nothing that earlier ones have written. Within
    a batch, the earliest received line wins; copies in later batches add nothing.
    Bad lines go to the quarantine in a query of their own. A replay after a failure
    rewrites the folder of its batch.
    """
    out, checkpoint = _paths(spark, root, "feed", out, checkpoint)
    payments_path = f"{out}/payments"
    parsed = parse_feed(stream_table(spark, root, "wallet_feed", max_files_per_trigger))
    good = parsed.where(~F.col("_blank") & F.col("_reason").isNull())
    # All rows of a batch have the same current time, also when the batch is replayed.
    seen = good.withColumn("_batch_time", F.current_timestamp()).groupBy("transaction_id").agg(
        F.min_by(F.struct(*[f for f in PAYMENT_FIELDS if f != "transaction_id"]),
                 F.struct("received_at", "feed_file", "line_no")).alias("_payment"),
        F.min("_batch_time").alias("_first_batch"), F.max("_batch_time").alias("_last_batch"))

    def load(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select("transaction_id", "_payment.*")
        new.select(*PAYMENT_FIELDS).write.mode("overwrite").parquet(f"{payments_path}/batch={batch_id}")

    payments = (seen.writeStream.queryName("stream_feed_load").outputMode("update").foreachBatch(load)
                .option("checkpointLocation", f"{checkpoint}/payments").trigger(**(trigger or AVAILABLE_NOW)).start())
    run(payments, _quarantine(parsed, out, checkpoint, trigger))
    if not path_exists(spark, payments_path):
        return spark.createDataFrame([], PAYMENTS_SCHEMA)
    return spark.read.parquet(payments_path).select(*PAYMENT_FIELDS)


def _quarantine(parsed: DataFrame, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start appending the bad lines of a parsed feed to the quarantine."""
    return (quarantined(parsed).writeStream.queryName("stream_feed_quarantine").format("parquet").outputMode("append")
            .option("path", f"{out}/quarantine").option("checkpointLocation", f"{checkpoint}/quarantine")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def stream_feed_quarantine(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Lines the streaming feed load rejects, with their reasons, kept up to date on their own.

    Output and checkpoint are not those of the load, so both may run at the same time.
    Once every line has arrived this equals the batch quarantine: each bad
    delivery listed once, blank lines left out.
    """
    out, checkpoint = _paths(spark, root, "feed_quarantine", out, checkpoint)
    run(_quarantine(parse_feed(stream_table(spark, root, "wallet_feed")), out, checkpoint, trigger))
    if not path_exists(spark, f"{out}/quarantine"):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/quarantine")
