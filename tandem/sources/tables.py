"""Named tables of both parties, read from a folder of parquet datasets.

A party's data lives under one root folder, one dataset per table named
`<table>.parquet` (a file or a folder of part files). Reading is lazy, so
Catalyst pushes filters and column pruning into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MERCHANT_TABLES = ("shop_users", "shop_orders", "shop_order_items")
WALLET_TABLES = ("wallet_users", "wallet_transactions", "wallet_feed")
GOVERNANCE_TABLES = ("reader_grants", "column_tags")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a party."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: `Tables(spark, root).shop_users`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)


def register_views(spark: SparkSession, root: str, names: tuple[str, ...]) -> list[str]:
    """Open-exchange access: expose each table of a partner's dataset as a temp view."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)
