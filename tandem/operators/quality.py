"""Data-quality reports: duplicate records, shared emails, broken links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_records(users: DataFrame, key: str = "id", ts: str = "created_at") -> DataFrame:
    """Ids with several rows: rows, distinct versions, newest time, tie on the newest.

    Three aggregations, each with a map-side partial step, so an id holding
    a large share of all rows never lands whole in one task: whole rows
    (exact copies collapse; NULLs equal NULLs), then (id, time), then id.
    `max_by` carries the number of versions at the newest time through the
    partial aggregates.
    """
    versions = users.groupBy(*users.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_time = versions.groupBy(key, ts).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    per_id = per_time.groupBy(key).agg(
        F.sum("_rows").alias("record_count"),
        F.sum("_versions").alias("version_count"),
        F.max(ts).alias("newest_created_at"),
        F.max_by("_versions", ts).alias("_at_newest"),
    )
    return per_id.where(F.col("record_count") > 1).select(
        key,
        F.col("record_count").cast("bigint").alias("record_count"),
        F.col("version_count").cast("bigint").alias("version_count"),
        "newest_created_at",
        F.coalesce(F.col("_at_newest") >= 2, F.lit(False)).alias("tied_newest"),
    )


def shared_emails(latest_users: DataFrame) -> DataFrame:
    """Emails held by at least two distinct ids (byte-exact), with their id count."""
    return (
        latest_users.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count_distinct("id").alias("customer_count"))
        .where(F.col("customer_count") >= 2)
    )


def missing_references(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """References of child rows that match no parent row, NULL included, each with its number of `rows`.

    Rows are counted per reference before the join, so one that very many rows share is a single row there.
    """
    return child.groupBy(fk).agg(F.count(F.lit(1)).alias("rows")).join(
        parent.select(F.col(pk).alias(fk)).distinct(), fk, "left_anti")


def count_unlinked(child: DataFrame, fk: str, parent: DataFrame, pk: str, key: str | None = None) -> DataFrame:
    """Number of child rows, or of distinct values of `key`, whose reference matches no parent row."""
    missing = missing_references(child, fk, parent, pk)
    if key is None:
        return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)))
    lost = missing.select(F.col(fk).alias("_missing"))
    return child.join(lost, F.col(fk).eqNullSafe(F.col("_missing")), "left_semi").agg(F.count_distinct(key))
