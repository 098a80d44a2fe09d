"""What the text operators share: words, column clean-up and tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.session import checkpoint_dir

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return. `bytes.split()` splits at exactly these.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def utf8(text: str = "text") -> Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def word_count(text: str = "text") -> Column:
    """Number of words of a text column; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """A column name beginning with `name` of which no column of the table is a continuation."""
    while any(c.lower().startswith(name.lower()) for c in df.columns):
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back.

    Later steps then read files that every executor reaches, so a lost executor
    costs no recomputation. Each call writes a folder of its own; the folders
    stay until the checkpoint folder is cleared, as results read them lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, *order: str, into: str = "position") -> DataFrame:
    """Number rows from 0 in the order of the given columns, without sorting in one task.

    Rows are dealt out by ranges of the order, sorted and written once; a row's number
    is its place in its range plus the sizes of the ranges before. Only one row for
    each range, not each row, meets in a single task and is broadcast.
    """
    part, place = f"{into}_part", f"{into}_place"
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumns({part: F.spark_partition_id(), place: F.monotonically_increasing_id()}), "ranges")
    sizes = ranges.groupBy(part).agg(F.min(place).alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(part)) - F.col("n")
    shifts = sizes.select(part, (before - F.col("first")).alias("shift"))
    return ranges.join(F.broadcast(shifts), part).withColumn(into, F.col(place) + F.col("shift")).drop(
        part, place, "shift")
