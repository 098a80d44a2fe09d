"""Consistent merchant snapshots: orders of a range, their items and customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.time import TimeRange

# Order statuses that do not count as live sales (compared exactly).
DEAD_STATUSES = ("Cancelled", "Returned")


def in_range(df: DataFrame, rng: TimeRange, ts: str = "created_at") -> DataFrame:
    """Rows with start <= ts < end; pushed into the parquet scan as a range filter."""
    return df.where(rng.contains(ts))


def exclude_status(df: DataFrame, statuses: Sequence[str] = DEAD_STATUSES, col: str = "status") -> DataFrame:
    """Drop rows whose status is one of `statuses`, and rows with NULL status."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*statuses))


def latest_per_key(df: DataFrame, key: str = "id", ts: str = "created_at") -> DataFrame:
    """Newest record of each key, all columns unchanged.

    Ties on the timestamp are broken by the remaining columns in ascending
    order, so the winner is stable across runs and partitionings. Catalyst
    plans `row_number() = 1` as a window group limit, which keeps only the
    top row per key before and after the shuffle.
    """
    others = [c for c in df.columns if c not in (key, ts)]
    order: list[Column] = [F.col(ts).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in others]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Collapse exact copies; when copies are known to share `key`, dedupe on it alone."""
    return df.dropDuplicates([key]) if key else df.dropDuplicates()


def snapshot_orders(orders: DataFrame, rng: TimeRange) -> DataFrame:
    """Every order created in the range, any status."""
    return in_range(orders, rng)


def snapshot_items(items: DataFrame, snap_orders: DataFrame) -> DataFrame:
    """Item rows of the snapshot orders, exact copies kept once."""
    keys = snap_orders.select("order_id").distinct()
    return distinct_rows(items.join(keys, "order_id", "left_semi"), "id")


def referenced_ids(snap_orders: DataFrame, col: str = "user_id", as_name: str = "id") -> DataFrame:
    """Distinct customer ids referenced by orders.

    The distinct runs before the semi-join so that a hot customer (a reseller
    with a tenth of all orders) collapses to one row in the map-side partial
    aggregate instead of skewing the join.
    """
    return snap_orders.select(F.col(col).alias(as_name)).where(F.col(as_name).isNotNull()).distinct()


def snapshot_users(users: DataFrame, snap_orders: DataFrame) -> DataFrame:
    """Latest record of each customer with an order in the snapshot.

    The semi-join restricts users before ranking, so only referenced ids are
    shuffled for the window.
    """
    wanted = referenced_ids(snap_orders)
    return latest_per_key(users.join(wanted, "id", "left_semi"))


def order_totals(items: DataFrame) -> DataFrame:
    """Total sale price per order; exact copies counted once; NULL prices ignored.

    Copies share their line id and so their order_id: after one shuffle on
    order_id, collapsing copies (order_id, id) and summing per order both
    reuse that partitioning, so the largest table is shuffled once. Prices
    are summed as DECIMAL(18,2) so the total does not depend on the order of
    addition, then returned as double.
    """
    lines = (
        items.select("order_id", "id", "sale_price")
        .repartition("order_id")
        .groupBy("order_id", "id")
        .agg(F.first("sale_price", ignorenulls=True).alias("sale_price"))
    )
    return lines.groupBy("order_id").agg(
        F.sum(F.col("sale_price").cast("decimal(18,2)")).cast("double").alias("total_price")
    )


def base_order_totals(orders: DataFrame, items: DataFrame, users: DataFrame, rng: TimeRange) -> DataFrame:
    """One row per live order of the range with its customer's email and city and its total.

    An order needs at least one item row and a customer record; the customer's
    latest record supplies email and city.
    """
    live = exclude_status(in_range(orders, rng)).select("order_id", "user_id", "status", "created_at")
    live_items = items.join(live.select("order_id"), "order_id", "left_semi")
    totals = order_totals(live_items)
    customers = snapshot_users(users.select("id", "email", "city", "created_at"), live).select(
        F.col("id").alias("user_id"), "email", "city"
    )
    return (
        live.join(totals, "order_id", "inner")
        .join(customers, "user_id", "inner")
        .select("order_id", "user_id", "email", "city", "status", "total_price", "created_at")
    )
