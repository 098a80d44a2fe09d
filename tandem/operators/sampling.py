"""Exact samples and gap-free ids without a single-partition sort.

Both need each row's position in a global order. `global_rank` gets it in
two passes over a hash-partitioned copy: rows are bucketed on the top bits
of a uniform draw, each bucket is ranked by a window in its own task, and a
running total over the per-bucket counts (at most 2^bits rows, broadcast)
shifts each bucket's ranks into place. Buckets are uniform because the draw
is a hash, so no task holds more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tandem.functions.draws import DRAW_BITS, draw

DEFAULT_BUCKET_BITS = 12


def global_rank(
    df: DataFrame,
    draw_col: Column,
    key_col: Column | str,
    name: str = "rank",
    bits: int = DEFAULT_BUCKET_BITS,
    with_total: str | None = None,
) -> DataFrame:
    """Add `name` = 1-based row number in (draw, key) order over the whole frame.

    `draw_col` must be a 32-bit non-negative integer; `key_col` breaks ties.
    The input is read twice, for the per-bucket counts and for the ranks: pass
    a stored table if it is costly to compute.
    """
    key = F.col(key_col) if isinstance(key_col, str) else key_col
    shift = DRAW_BITS - bits
    bucketed = (
        df.withColumn("_draw", draw_col)
        .withColumn("_bucket", F.shiftright(F.col("_draw"), shift).cast("int"))
        .repartition("_bucket")
    )
    in_bucket = Window.partitionBy("_bucket").orderBy("_draw", key)
    ranked = bucketed.withColumn("_local", F.row_number().over(in_bucket))
    counts = ranked.groupBy("_bucket").agg(F.max("_local").alias("_n"))
    ordered = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(ordered) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(everything).alias("_total"),
    )
    out = ranked.join(F.broadcast(offsets), "_bucket", "inner").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("bigint")
    )
    drop = ["_draw", "_bucket", "_local", "_offset"]
    if with_total:
        out = out.withColumnRenamed("_total", with_total)
    else:
        drop.append("_total")
    return out.drop(*drop)


def exact_sample(
    df: DataFrame,
    key: str,
    fraction: float = 0.5,
    seed: int | str = 42,
    tag: str = "sample",
) -> DataFrame:
    """Exactly floor(n * fraction) rows, uniformly without replacement, repeatably.

    The rows with the smallest draws are kept; `key` must be unique. The
    result depends only on the seed and the rows, not on partitioning.
    `df.sample` is Bernoulli and does not return an exact count.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    ranked = global_rank(df, draw(tag, key, seed), key, name="_sample_rank", with_total="_sample_n")
    keep = F.col("_sample_rank") <= F.floor(F.col("_sample_n") * F.lit(fraction))
    return ranked.where(keep).drop("_sample_rank", "_sample_n")


def dense_ids(
    df: DataFrame,
    key: str,
    name: str = "dense_id",
    seed: int | str = 42,
    tag: str = "id",
) -> DataFrame:
    """Gap-free ids 1..N over the distinct values of `key`, in a seeded random order.

    `monotonically_increasing_id` leaves gaps and `zipWithIndex` needs an RDD;
    this stays in the DataFrame API and repeats for the same seed and input.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return global_rank(keys, draw(tag, key, seed), key, name=name)
