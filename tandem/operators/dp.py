"""Differentially private counts and sums with bounded contributions.

Follows Wilson et al., "Differentially Private SQL with Bounded User
Contribution" (2020): each privacy unit contributes to one group only, its
value is clamped to public bounds, groups come from a public list (so group
presence leaks nothing), and Laplace noise is scaled by the sensitivity over
the share of epsilon spent on each measure.

Noise comes from a keyed hash of the group and a seed, so it is the same on
any partitioning. Without a seed a fresh random one is drawn per call; a
fixed seed is for tests only, since a known seed cancels the privacy.
Floating-point Laplace sampling has known weaknesses (Mironov, 2012).
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tandem.functions.secrets import protect
from tandem.functions.draws import uniform_open


def fresh_seed() -> str:
    return secrets.token_hex(16)


def laplace(scale: float, key: Column, seed: str | int, tag: str) -> Column:
    """Laplace(0, scale) noise, one independent value per key."""
    u = uniform_open(tag, key, seed) - F.lit(0.5)
    return F.lit(-scale) * F.signum(u) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(u))


def error_bound(scale: float, failure: float = 1e-6) -> float:
    """|noise| stays below this with probability at least 1 - failure."""
    return scale * math.log(1.0 / failure)


def public_groups(spark: SparkSession, name: str, values: Sequence, dtype: str) -> DataFrame:
    """A small, fixed list of group keys as a DataFrame."""
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def one_group_per_unit(rows: DataFrame, unit: str, group: str, value: str | None = None) -> DataFrame:
    """Bound contributions: each unit keeps one group (the smallest non-NULL key)
    and the sum of its values over its rows."""
    aggs = [F.min(group).alias(group)]
    if value is not None:
        aggs.append(F.sum(value).alias("_unit_value"))
    return rows.groupBy(unit).agg(*aggs).where(F.col(group).isNotNull())


def bound_groups_per_unit(rows: DataFrame, unit: str, groups: Sequence[str], value: str | None,
                          max_groups: int, seed: str | int) -> DataFrame:
    """Bound contributions: each unit keeps at most `max_groups` of its groups.

    Per (unit, group) the unit's values are summed; if a unit touches more
    groups, a seeded draw picks which ones it keeps (uniform, repeatable for
    a seed). The window is partitioned by unit and limited per unit, so a
    unit with many groups is cut down before and after the shuffle.
    """
    if max_groups < 1:
        raise ValueError("max_groups must be at least 1")
    aggs = [F.sum(value).alias("_unit_value")] if value is not None else [F.count(F.lit(1)).alias("_rows")]
    per_group = rows.where(F.col(unit).isNotNull()).groupBy(unit, *groups).agg(*aggs)
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(g).cast("string"), F.lit("")) for g in groups])
    order = uniform_open("dp-keep", F.concat_ws("\u0001", F.col(unit).cast("string"), key), seed)
    w = Window.partitionBy(unit).orderBy(order, key)
    kept = per_group.withColumn("_keep", F.row_number().over(w)).where(F.col("_keep") <= max_groups)
    return kept.drop("_keep", "_rows")


def noisy_group_measures(
    per_unit_group: DataFrame,
    groups_df: DataFrame,
    groups: Sequence[str],
    epsilon: float,
    max_groups: int,
    seed: str | int | None,
    with_sum: tuple[float, float] | None = None,
) -> DataFrame:
    """Noisy unit counts (and clamped sums) per public group, units bounded to `max_groups` groups.

    One unit changes at most `max_groups` groups by at most 1 (count) or
    max(|lower|, |upper|) (sum), so the noise scales with `max_groups` over
    each measure's share of epsilon.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    seed = fresh_seed() if seed is None else seed
    protect(per_unit_group.sparkSession, str(seed))
    eps_each = epsilon / (2 if with_sum else 1)
    aggs = [F.count(F.lit(1)).alias("_count")]
    if with_sum:
        lo, hi = with_sum
        clamped = F.least(F.greatest(F.col("_unit_value").cast("double"), F.lit(float(lo))), F.lit(float(hi)))
        aggs.append(F.sum(F.coalesce(clamped, F.lit(0.0))).alias("_sum"))
    exact = per_unit_group.groupBy(*groups).agg(*aggs)
    out = groups_df.join(exact, list(groups), "left")
    key = F.concat_ws("\u0001", *[F.coalesce(F.col(g).cast("string"), F.lit("<null>")) for g in groups])
    cols = [*[F.col(g) for g in groups],
            (F.coalesce(F.col("_count"), F.lit(0)).cast("double")
             + laplace(max_groups / eps_each, key, seed, "dp-count")).alias("noisy_customers")]
    if with_sum:
        lo, hi = with_sum
        sensitivity = max(abs(lo), abs(hi)) * max_groups
        cols.append((F.coalesce(F.col("_sum"), F.lit(0.0)) + laplace(sensitivity / eps_each, key, seed, "dp-sum"))
                    .alias("noisy_total_spend"))
    return out.select(*cols)


def noisy_counts_and_sums(
    per_unit: DataFrame,
    groups: DataFrame,
    group: str,
    epsilon: float,
    seed: str | int | None,
    with_sum: tuple[float, float] | None = None,
) -> DataFrame:
    """Noisy distinct-unit counts (and clamped sums) for every public group.

    epsilon is split equally between the measures; the count has
    sensitivity 1 and the sum max(|lower|, |upper|).
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    seed = fresh_seed() if seed is None else seed
    protect(per_unit.sparkSession, str(seed))
    measures = 2 if with_sum else 1
    eps_each = epsilon / measures
    aggs = [F.count(F.lit(1)).alias("_count")]
    if with_sum:
        lo, hi = with_sum
        clamped = F.least(F.greatest(F.col("_unit_value").cast("double"), F.lit(float(lo))), F.lit(float(hi)))
        aggs.append(F.sum(F.coalesce(clamped, F.lit(0.0))).alias("_sum"))
    exact = per_unit.groupBy(group).agg(*aggs)
    # Public groups drive the result: every group appears, even with count 0.
    out = groups.join(exact, group, "left")
    key = F.coalesce(F.col(group).cast("string"), F.lit("<null>"))
    cols = [F.col(group),
            (F.coalesce(F.col("_count"), F.lit(0)).cast("double") + laplace(1.0 / eps_each, key, seed, "dp-count"))
            .alias("noisy_customers")]
    if with_sum:
        lo, hi = with_sum
        sensitivity = max(abs(lo), abs(hi))
        cols.append((F.coalesce(F.col("_sum"), F.lit(0.0)) + laplace(sensitivity / eps_each, key, seed, "dp-sum"))
                    .alias("noisy_total_spend"))
    return out.select(*cols)


def noisy_medians(units: DataFrame, groups: DataFrame, group: str, value: str, bounds: tuple[int, int], epsilon: float,
                  seed: str | int | None = None) -> DataFrame:
    """A differentially private median per public group, as the middle of an interval of width 1: (group, noisy_median).

    Values are clamped to whole `bounds`. By the exponential mechanism, an interval is the likelier the
    fewer units would have to move for it to hold the median. One unit changes that number by a half,
    so it is weighed with epsilon in full. The best of (weight + Gumbel noise) is a draw by
    these weights. Only the intervals, not the units, are drawn for and ranked.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    spark = units.sparkSession
    seed = fresh_seed() if seed is None else seed
    protect(spark, str(seed))
    low, high = map(int, bounds)
    clamped = F.least(F.greatest(F.floor(value), F.lit(low)), F.lit(high - 1)).cast("long")
    counts = units.groupBy(group, clamped.alias("_at")).agg(F.count("*").alias("_n"))
    grid = groups.select(group, F.explode(F.sequence(F.lit(low).cast("long"), F.lit(high - 1).cast("long"))).alias("_at"))
    own = Window.partitionBy(group)
    upto = own.orderBy("_at")
    n = F.coalesce("_n", F.lit(0))
    placed = grid.join(counts, [group, "_at"], "left").select(
        group, "_at", F.sum(n).over(upto).alias("_upto"), (F.sum(n).over(own) - F.sum(n).over(upto) + n).alias("_from"),
        (F.sum(n).over(own) / 2).alias("_half"))
    missing = F.greatest(F.lit(0.0), F.col("_half") - F.col("_upto"), F.col("_half") - F.col("_from"))
    gumbel = -F.log(-F.log(uniform_open("dp-median", F.concat_ws("\u0001", group, "_at"), seed)))
    return placed.groupBy(group).agg((F.max_by("_at", gumbel - missing * epsilon) + 0.5).alias("noisy_median"))
