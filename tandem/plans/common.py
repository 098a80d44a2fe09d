"""Inputs shared by the jobs: snapshot customers, hashed views, loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tandem.functions.hashing import salted_hash
from tandem.functions.time import TimeRange
from tandem.operators.snapshot import latest_per_key, snapshot_orders, snapshot_users
from tandem.sources.tables import Tables


def merchant_customers(t: Tables, rng: TimeRange, salt: str | None = None,
                       columns: tuple[str, ...] | None = None) -> DataFrame:
    """Snapshot customers of the range (latest record of each customer with an order).

    With a salt, `hashed_email` is added; `columns` prunes the customer
    record before ranking so that the scan reads only what is used.
    """
    users = t.shop_users
    if columns is not None:
        keep = ["id", "created_at", *[c for c in columns if c not in ("id", "created_at")]]
        if salt is not None and "email" not in keep:
            keep.append("email")
        users = users.select(*keep)
    snap = snapshot_users(users, snapshot_orders(t.shop_orders.select("user_id", "created_at"), rng))
    if salt is not None:
        snap = snap.withColumn("hashed_email", salted_hash(F.col("email"), salt))
    return snap


def latest_customers(t: Tables, salt: str | None = None, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Latest record of every merchant customer id over the whole table."""
    users = t.shop_users
    if columns is not None:
        keep = ["id", "created_at", *[c for c in columns if c not in ("id", "created_at")]]
        users = users.select(*keep)
    latest = latest_per_key(users)
    if salt is not None:
        latest = latest.withColumn("hashed_email", salted_hash(F.col("email"), salt))
    return latest


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
