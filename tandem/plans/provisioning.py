"""Snapshots and derived partner datasets, written as tables.

Jobs that write take an output folder; by default it lies under the work
folder (`tandem.session.work_dir`), one subfolder per input root.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tandem.functions.secrets import resolve_salt
from tandem.functions.time import INFERENCE_DAY, TRAINING_DAY, TimeRange, as_range
from tandem.operators.as_of import as_of_join
from tandem.operators.derive import (
    PROVIDER_USERS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    draw_orders,
    provider_transactions,
    provider_users,
)
from tandem.operators.identity import coverage, with_hashed_email
from tandem.operators.sampling import dense_ids, exact_sample
from tandem.operators.snapshot import (
    base_order_totals as _base_order_totals,
    latest_per_key,
    snapshot_items,
    snapshot_orders,
    snapshot_users,
)
from tandem.session import checkpoint_dir, path_token, work_dir
from tandem.sources.storage import replace_table, row_counts, write_typed_table, written_once
from tandem.sources.tables import Tables


HASHED_EMAIL = StructField("hashed_email", StringType())
# Tables of a generated data set: the merchant's snapshot and the stand-in wallet tables.
MERCHANT_DATASET = ("orders", "order_items", "users")
PROVIDER_DATASET = ("provider_users", "transactions")


def _out(spark: SparkSession, root: str, out: str | None, *parts: str) -> str:
    return out or work_dir(spark, "datasets", path_token(root), *parts)


def _hashed(df: DataFrame, salt: str | None) -> DataFrame:
    return df if salt is None else with_hashed_email(df, salt)


def write_merchant_snapshot(spark: SparkSession, root: str, rng: TimeRange, paths: dict[str, str],
                            salt: str | None = None) -> None:
    """Write orders, then items and users derived from the written orders, to the paths of their names.

    With a salt, users also store `hashed_email`.
    """
    t = Tables(spark, root)
    replace_table(snapshot_orders(t.shop_orders, rng), paths["orders"])
    written = spark.read.parquet(paths["orders"])
    replace_table(snapshot_items(t.shop_order_items, written), paths["order_items"])
    replace_table(_hashed(snapshot_users(t.shop_users, written), salt), paths["users"])


def merchant_snapshot(spark: SparkSession, root: str, range: TimeRange | None = None,
                      out: str | None = None) -> DataFrame:
    """Consistent, de-duplicated snapshot of orders, order items and customers for a range.

    Orders of the range (any status); their item rows, exact copies once;
    the latest record of each ordering customer. Returns (table_name, row_count).
    """
    rng = as_range(range, TRAINING_DAY)
    target = _out(spark, root, out, "snapshot", rng.label())
    paths = {name: f"{target}/{name}" for name in MERCHANT_DATASET}
    write_merchant_snapshot(spark, root, rng, paths)
    return row_counts(spark, paths)


def base_order_totals(spark: SparkSession, root: str, range: TimeRange | None = None) -> DataFrame:
    """Live orders of the range with customer email and city and the order's total price."""
    t = Tables(spark, root)
    rng = as_range(range, TRAINING_DAY)
    return _base_order_totals(t.shop_orders, t.shop_order_items, t.shop_users, rng)


def orders_as_placed(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the customer record that was valid when it was placed; NULLs if there was none yet."""
    t = Tables(spark, root)
    orders = t.shop_orders.select("order_id", "user_id", F.col("created_at").alias("ordered_at"))
    records = t.shop_users.select(F.col("id").alias("user_id"), F.col("created_at").alias("record_created_at"), "email", "city", "state", "country")
    return as_of_join(orders, records, "user_id", "ordered_at", "record_created_at", ["email", "city", "state", "country"])


def exact_half_sample(spark: SparkSession, root: str, range: TimeRange | None = None,
                      fraction: float = 0.5, seed: int | str = 42) -> DataFrame:
    """Exactly floor(n * fraction) of the live base orders, repeatably.

    Ranking reads the orders twice, so they are checkpointed: the raw tables are scanned once.
    """
    checkpoint_dir(spark)
    return exact_sample(base_order_totals(spark, root, range).checkpoint(), "order_id", fraction, seed)


def dense_provider_ids(spark: SparkSession, root: str, seed: int | str = 42) -> DataFrame:
    """Gap-free ids 1..N for the distinct emails of the latest customer records."""
    t = Tables(spark, root)
    latest = latest_per_key(t.shop_users.select("id", "created_at", "email"))
    return dense_ids(latest, "email", name="dense_id", seed=seed).select("email", "dense_id")


@contextmanager
def _drawn_orders(spark: SparkSession, base: DataFrame, seed: int | str) -> Iterator[DataFrame]:
    """The random half of the base orders. Both are written once and removed when the block ends."""
    with written_once(base, "base-orders") as orders:
        with written_once(draw_orders(spark.read.parquet(orders), seed), "drawn-orders") as drawn:
            yield spark.read.parquet(drawn)


def write_dataset(spark: SparkSession, root: str, rng: TimeRange, paths: dict[str, str],
                  seed: int | str = 42, salt: str | None = None) -> None:
    """Write the merchant snapshot of a range and the wallet tables derived from it to the paths of their names.

    The base orders come from the written snapshot, so the raw tables are scanned
    once, and both wallet tables from one draw. With a salt, both customer tables
    also store `hashed_email`.
    """
    write_merchant_snapshot(spark, root, rng, paths, salt)
    base = _base_order_totals(*(spark.read.parquet(paths[name]) for name in MERCHANT_DATASET), rng)
    schema = PROVIDER_USERS_SCHEMA if salt is None else StructType([*PROVIDER_USERS_SCHEMA, HASHED_EMAIL])
    with _drawn_orders(spark, base, seed) as drawn:
        write_typed_table(_hashed(provider_users(drawn, seed), salt), paths["provider_users"], schema, "provider_users")
        accounts = spark.read.parquet(paths["provider_users"])
        write_typed_table(provider_transactions(drawn, accounts, seed), paths["transactions"], TRANSACTIONS_SCHEMA,
                          "transactions")


def derive_provider_users(spark: SparkSession, root: str, range: TimeRange | None = None,
                          seed: int | str = 42, out: str | None = None) -> DataFrame:
    """Stand-in wallet accounts, one per distinct email of the drawn live orders; written.

    Only this table is written; the draw is repeatable, so the payments job
    derives the same accounts from the same draw.
    """
    rng = as_range(range, TRAINING_DAY)
    path = f"{_out(spark, root, out, 'provider', rng.label())}/provider_users"
    with _drawn_orders(spark, base_order_totals(spark, root, rng), seed) as drawn:
        write_typed_table(provider_users(drawn, seed), path, PROVIDER_USERS_SCHEMA, "provider_users")
    return spark.read.parquet(path)


def derive_provider_transactions(spark: SparkSession, root: str, range: TimeRange | None = None,
                                 seed: int | str = 42, out: str | None = None) -> DataFrame:
    """Stand-in wallet payments, one per drawn live order with an email; written."""
    rng = as_range(range, TRAINING_DAY)
    path = f"{_out(spark, root, out, 'provider', rng.label())}/transactions"
    with _drawn_orders(spark, base_order_totals(spark, root, rng), seed) as drawn:
        accounts = provider_users(drawn, seed)
        write_typed_table(provider_transactions(drawn, accounts, seed), path, TRANSACTIONS_SCHEMA, "transactions")
    return spark.read.parquet(path)


def _write_datasets(spark: SparkSession, root: str, training: TimeRange | None, inference: TimeRange | None,
                    seed: int | str, out: str, salt: str | None = None) -> dict[str, dict[str, str]]:
    """Write the data sets of both days; returns the paths of their tables by snapshot and name."""
    written = {}
    for label, rng, suffix in (
        ("training", as_range(training, TRAINING_DAY), ""),
        ("inference", as_range(inference, INFERENCE_DAY), "_inference"),
    ):
        written[label] = {name: f"{out}/{name}{suffix}" for name in (*MERCHANT_DATASET, *PROVIDER_DATASET)}
        write_dataset(spark, root, rng, written[label], seed, salt)
    return written


def train_inference_datasets(spark: SparkSession, root: str, training: TimeRange | None = None,
                             inference: TimeRange | None = None, seed: int | str = 42,
                             out: str | None = None) -> DataFrame:
    """Snapshot plus derived provider tables for a training and an inference day.

    Ten tables, five per snapshot; inference names carry `_inference`. The
    draws of the two days are independent because their orders differ.
    """
    written = _write_datasets(spark, root, training, inference, seed, _out(spark, root, out, "train_inference"))
    return reduce(DataFrame.unionByName, (
        row_counts(spark, paths).select(F.lit(label).alias("snapshot"), "table_name", "row_count")
        for label, paths in written.items()))


def generate_hashed_datasets(spark: SparkSession, root: str, salt: str | None = None,
                             training: TimeRange | None = None, inference: TimeRange | None = None,
                             seed: int | str = 42, out: str | None = None) -> DataFrame:
    """The training and inference data sets with a salted hash of every customer's email, ready to share.

    Writes the tables of `train_inference_datasets`, with `hashed_email` added to
    users and provider_users, and returns the hash coverage of these four as stored.
    """
    salt = resolve_salt(spark, salt)
    written = _write_datasets(spark, root, training, inference, seed, _out(spark, root, out, "hashed"), salt)
    return reduce(DataFrame.unionByName, (
        coverage(spark.read.parquet(paths[name])).select(
            F.lit(label).alias("snapshot"), F.lit(name).alias("table_name"), "total_rows", "hashed_rows", "unique_hashes")
        for label, paths in written.items() for name in ("users", "provider_users")))
