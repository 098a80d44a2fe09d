"""The partnership's four questions together, and the refresh that answers them with the newest payments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.secrets import resolve_salt
from tandem.functions.time import SEPTEMBER, TimeRange, as_range
from tandem.operators.policy import DEFAULT_THRESHOLD, PolicyError
from tandem.plans import cleanroom
from tandem.plans.feed import load_feed, loaded_payments
from tandem.session import path_token, work_dir
from tandem.sources.feed import PAYMENT_FIELDS
from tandem.sources.storage import replace_table
from tandem.sources.tables import Tables, table_path


def use_case_answers(spark: SparkSession, root: str, salt: str, range: TimeRange, threshold: int,
                     payments: DataFrame | None = None) -> DataFrame:
    """Answers to the four clean-room questions: use_case, segment, result_count and average_order_value.

    `segment` is the tier or verification flag of a released group; groups under the threshold are
    absent. The two questions that list rows give their number. `payments` take the place of the stored ones.
    """
    none, found = F.lit(None), F.count("*").alias("n")

    def answer(use_case: str, df: DataFrame, segment: Column, count: str, average: Column) -> DataFrame:
        return df.select(F.lit(use_case).alias("use_case"), segment.cast("string").alias("segment"),
                         F.col(count).alias("result_count"), average.cast("double").alias("average_order_value"))

    return reduce(DataFrame.unionByName, [
        answer("transaction_verification", cleanroom.transaction_verification(spark, root, range, payments).agg(found),
               none, "n", none),
        answer("customer_segmentation", cleanroom.customer_segmentation(spark, root, salt, range, threshold, payments),
               F.col("account_tier"), "number_of_customers", F.col("average_order_value")),
        answer("verified_user_counts", cleanroom.verified_user_counts(spark, root, salt, range, threshold),
               F.col("is_verified_user"), "number_of_customers", none),
        answer("user_enrichment", cleanroom.user_enrichment(spark, root, salt, range).agg(found),
               none, "n", none),
    ])


def merge_payments(recorded: DataFrame, loaded: DataFrame) -> DataFrame:
    """Recorded payments, each once, and the loaded ones whose transaction_id is not on record."""
    recorded = recorded.select(*PAYMENT_FIELDS)
    new = loaded.select(*PAYMENT_FIELDS).join(recorded, "transaction_id", "left_anti")
    return recorded.unionByName(new).dropDuplicates(["transaction_id"])


def partnership_refresh(spark: SparkSession, root: str, salt: str | None = None, range: TimeRange | None = None,
                        threshold: int = DEFAULT_THRESHOLD, out: str | None = None) -> DataFrame:
    """Load the wallet's payment feed, add it to the payments on record and answer the four questions anew.

    Writes `payments` and `quarantine` as the feed load does, and all payments together as
    `wallet_transactions.parquet`. The answers read that table, so refreshing again with
    the same feed gives the same answers.
    """
    if threshold < DEFAULT_THRESHOLD:
        raise PolicyError(f"threshold {threshold} is below the minimum of {DEFAULT_THRESHOLD}")
    salt, rng = resolve_salt(spark, salt), as_range(range, SEPTEMBER)
    out = out or work_dir(spark, "refresh", path_token(root))
    t = Tables(spark, root)
    loaded = loaded_payments(spark, load_feed(spark, t.wallet_feed, out))
    merged = table_path(out, "wallet_transactions")
    replace_table(merge_payments(t.wallet_transactions, loaded), merged)
    return use_case_answers(spark, root, salt, rng, threshold, spark.read.parquet(merged))
