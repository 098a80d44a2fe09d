"""Loading the wallet payment feed into a typed table with a quarantine beside it."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tandem.session import path_token, work_dir
from tandem.sources.feed import PAYMENTS_SCHEMA, QUARANTINE_SCHEMA, good_payments, parse_feed, quarantined
from tandem.sources.storage import (load_json_lines, path_exists, remove_folder, replace_table, write_json_lines,
                                    write_typed_table)
from tandem.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLoad:
    payments_path: str
    quarantine_path: str
    loaded: int
    quarantined: int


def load_feed(spark: SparkSession, feed: DataFrame, out: str) -> FeedLoad:
    """Write the typed payments table and the quarantine, replacing earlier contents.

    Empty input is a no-op: nothing is rewritten.
    """
    payments_path, quarantine_path = f"{out}/payments", f"{out}/quarantine"
    if feed.isEmpty():
        loaded = spark.read.parquet(payments_path).count() if path_exists(spark, payments_path) else 0
        bad = spark.read.parquet(quarantine_path).count() if path_exists(spark, quarantine_path) else 0
        return FeedLoad(payments_path, quarantine_path, loaded, bad)
    parsed = parse_feed(feed).persist()  # both tables are written from one parse
    try:
        write_typed_table(good_payments(parsed), payments_path, PAYMENTS_SCHEMA, "payments")
        write_typed_table(quarantined(parsed), quarantine_path, QUARANTINE_SCHEMA, "quarantine")
    finally:
        parsed.unpersist()
    report = FeedLoad(payments_path, quarantine_path, spark.read.parquet(payments_path).count(),
                      spark.read.parquet(quarantine_path).count())
    log.info("feed load: %d payments loaded, %d lines quarantined", report.loaded, report.quarantined)
    return report


def loaded_payments(spark: SparkSession, report: FeedLoad) -> DataFrame:
    """Payments of a load; none if no feed has ever held a line."""
    path = report.payments_path
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PAYMENTS_SCHEMA)


def _out(spark: SparkSession, root: str, out: str | None, job: str) -> str:
    return out or work_dir(spark, "feed", path_token(root), job)


def provider_feed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed payments from the raw feed: one row per transaction_id among good lines."""
    report = load_feed(spark, Tables(spark, root).wallet_feed, _out(spark, root, out, "payments_load"))
    return loaded_payments(spark, report)


def feed_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Feed lines the load rejects, with the reason for each."""
    report = load_feed(spark, Tables(spark, root).wallet_feed, _out(spark, root, out, "quarantine_load"))
    path = report.quarantine_path
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], QUARANTINE_SCHEMA)


WALLET_USERS_SCHEMA = T.StructType([
    T.StructField("provider_user_id", T.LongType(), False), T.StructField("email", T.StringType(), False),
    T.StructField("date_of_birth", T.DateType()), T.StructField("city", T.StringType()),
    T.StructField("account_tier", T.StringType()), T.StructField("is_verified_user", T.BooleanType()),
    T.StructField("hashed_email", T.StringType()),
])


def jsonl_bulk_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hand the wallet's payments and accounts over as JSON-lines files and load them into typed tables.

    Returns the payments as loaded. A line that does not fit the schema fails the job. An
    empty table leaves the earlier one as it is. The staged files are removed, also after an error.
    """
    target = _out(spark, root, out, "bulk_load")
    staged = f"{target}/staged-{uuid.uuid4().hex}"
    t = Tables(spark, root)
    try:
        for name, schema in (("wallet_users", WALLET_USERS_SCHEMA), ("wallet_transactions", PAYMENTS_SCHEMA)):
            rows = t.get(name).select(*schema.fieldNames())
            if rows.isEmpty():
                continue
            write_json_lines(rows, f"{staged}/{name}")
            replace_table(load_json_lines(spark, f"{staged}/{name}", schema, name), f"{target}/{name}")
            log.info("bulk load: %d rows in %s", spark.read.parquet(f"{target}/{name}").count(), name)
    finally:
        remove_folder(spark, staged)
    path = f"{target}/wallet_transactions"
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], PAYMENTS_SCHEMA)
