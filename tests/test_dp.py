"""Differentially private releases: public groups, bounded error, noise distribution."""

import math

from pyspark.sql import functions as F

from tandem.operators.dp import bound_groups_per_unit, error_bound, laplace, noisy_counts_and_sums, one_group_per_unit
from tandem.plans import privacy


def test_noise_distribution(spark):
    n = 20000
    df = spark.range(n).select(laplace(2.0, F.col("id").cast("string"), "seed", "t").alias("x"))
    stats = df.agg(F.avg("x").alias("m"), F.avg(F.abs("x")).alias("a"), F.max(F.abs("x")).alias("mx")).collect()[0]
    assert abs(stats.m) < 0.1
    assert abs(stats.a - 2.0) < 0.1  # E|X| = scale
    assert stats.mx < error_bound(2.0, 1e-6) * 1.5


def test_every_public_group_appears_and_units_count_once(spark):
    rows = spark.createDataFrame(
        [("u1", "a", 5.0), ("u1", "b", 2000.0), ("u2", "a", -3.0), ("u3", None, 1.0)],
        "unit string, g string, v double",
    )
    per_unit = one_group_per_unit(rows, "unit", "g", "v")
    groups = spark.createDataFrame([("a",), ("b",), ("c",)], "g string")
    out = {r.g: r for r in noisy_counts_and_sums(per_unit, groups, "g", 1e9, "seed", (0.0, 1000.0)).collect()}
    assert set(out) == {"a", "b", "c"}
    # u1 counts once, in group a, with its total 2005 clamped to 1000; u2 is clamped to 0.
    assert round(out["a"].noisy_customers) == 2 and round(out["a"].noisy_total_spend) == 1000
    assert round(out["b"].noisy_customers) == 0 and round(out["c"].noisy_customers) == 0


def test_dp_jobs_stay_within_the_error_bound(spark, sf001):
    exact = {r.country: r.n for r in spark.read.parquet(f"{sf001}/shop_users.parquet")
             .groupBy("id").agg(F.max_by("country", "created_at").alias("country"))
             .groupBy("country").agg(F.count("*").alias("n")).collect()}
    noisy = privacy.dp_aggregate(spark, sf001, epsilon=1.0, seed="t1").collect()
    grants = {r.country for r in spark.read.parquet(f"{sf001}/reader_grants.parquet").collect()}
    assert {r.country for r in noisy} == grants
    bound = math.log(1e6)
    for r in noisy:
        assert abs(r.noisy_customers - exact.get(r.country, 0)) <= bound
    again = privacy.dp_aggregate(spark, sf001, epsilon=1.0, seed="t1").collect()
    assert sorted(noisy) == sorted(again)
    fresh = privacy.dp_aggregate(spark, sf001, epsilon=1.0).collect()
    assert sorted(fresh) != sorted(noisy)


def test_dp_segmentation_groups(spark, sf001):
    out = privacy.dp_customer_segmentation(spark, sf001, seed="t2").collect()
    assert sorted(r.account_tier for r in out) == ["Business", "Free", "Premium"]
    flags = privacy.dp_verified_user_counts(spark, sf001, seed="t3").collect()
    assert sorted(r.is_verified_user for r in flags) == [False, True]


def test_units_keep_at_most_max_groups(spark):
    rows = spark.createDataFrame([("u1", f"g{i}", 1.0) for i in range(10)] + [("u1", "g0", 2.0), ("u2", "g1", 5.0)],
                                 "unit string, g string, v double")
    kept = bound_groups_per_unit(rows, "unit", ["g"], "v", 3, "seed")
    got = {(r.unit, r.g): r._unit_value for r in kept.collect()}
    assert sum(1 for u, _ in got if u == "u1") == 3
    assert got[("u2", "g1")] == 5.0
    if ("u1", "g0") in got:
        assert got[("u1", "g0")] == 3.0
    again = {(r.unit, r.g) for r in bound_groups_per_unit(rows.repartition(3), "unit", ["g"], "v", 3, "seed").collect()}
    assert again == set(got)


def test_daily_dp_segmentation_covers_every_public_group(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    out = privacy.dp_tier_spend_by_day(spark, root, epsilon=1e9, max_days=31, seed="t4").collect()
    assert len(out) == 30 * 3
    joined = cleanroom_rows(spark, root)
    exact = {}
    for unit, day, tier in joined:
        exact.setdefault((day, tier), set()).add(unit)
    for r in out:
        assert round(r.noisy_customers) == len(exact.get((r.order_date, r.account_tier), ()))


def cleanroom_rows(spark, root):
    """(matched email, order day, tier) of every paid snapshot order, each email in its smallest tier."""
    from tandem.functions.hashing import salted_hash
    from tandem.functions.time import SEPTEMBER
    from tandem.operators.snapshot import latest_per_key

    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in
         ("shop_users", "shop_orders", "wallet_users", "wallet_transactions")}
    orders = t["shop_orders"].where(SEPTEMBER.contains("created_at"))
    users = latest_per_key(t["shop_users"].join(orders.select(F.col("user_id").alias("id")).distinct(), "id",
                                                "left_semi").select("id", "created_at", "email"))
    users = users.select("id", salted_hash(F.col("email"), "test-salt").alias("h"))
    wallet = t["wallet_users"].select(salted_hash(F.col("email"), "test-salt").alias("h"), "account_tier")
    tiers = users.join(wallet, "h").where(F.col("account_tier").isNotNull())
    smallest = tiers.groupBy("h").agg(F.min("account_tier").alias("account_tier"))
    paid = orders.join(t["wallet_transactions"].select("order_id").distinct(), "order_id", "left_semi")
    rows = (tiers.join(smallest, ["h", "account_tier"]).join(paid, F.col("id") == F.col("user_id"))
            .select("h", F.to_date("created_at").alias("d"), "account_tier").distinct().collect())
    return [(r.h, r.d, r.account_tier) for r in rows]
