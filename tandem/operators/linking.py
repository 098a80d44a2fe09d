"""Groups of members that belong together through any chain of links."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tandem.session import checkpoint_dir
from tandem.sources.storage import remove_folder


def links_by_value(members: DataFrame, member: str, value: str) -> DataFrame:
    """Links (a, b) between each member and the smallest one with the same value; NULL links nothing.

    A value that n members share gives n - 1 links, not all pairs.
    """
    held = members.where(F.col(value).isNotNull()).select(F.col(member).alias("a"), value).distinct()
    shared = held.groupBy(value).agg(F.min("a").alias("b"), F.max("a").alias("_last")).where("b != _last")
    return held.join(shared, value).where("a != b").select("a", "b")


def _to_smallest(links: DataFrame) -> DataFrame:
    """One round: every member's larger neighbours move to its smallest neighbour, then its smaller ones do."""
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("to"))
    upper = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
    least = upper.groupBy("a").agg(F.min("b").alias("to"))
    lower = upper.join(least, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
    return lower.union(least.select("a", F.col("to").alias("b"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every linked member has one link, to a member that has none of its own."""
    ends = links.select("a").union(links.select("b").distinct())
    return ends.groupBy("a").count().where("count > 1").isEmpty()


@contextmanager
def linked_groups(links: DataFrame) -> Iterator[DataFrame]:
    """(a, b): every linked member `a` but the smallest of its group, and that smallest member `b`.

    `links` (a, b) may repeat and point either way; members are of any type with an order. Each round is
    written to the shared checkpoint folder and read back, and the round before removed, so a lost
    executor costs one round. The rows can be read until the block ends. Joins are between the links and
    one row for each member, so adaptive execution can split those of a member with very many links.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_dir(spark)}/linked-{uuid.uuid4().hex[:12]}"
    step = 0

    def written(df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{step}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{step}")

    try:
        now = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        while not _settled(now):
            step += 1
            now = written(_to_smallest(now))
            remove_folder(spark, f"{folder}/{step - 1}")
        yield now
    finally:
        remove_folder(spark, folder)
